"""Reports and maintenance jobs over the stored contact, enrolment and attribute tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactflow.functions.cleaning import strip_space

ATTRIBUTES = ("nivel", "puntos", "segmento", "canal", "comentario")


def campaign_enrolment_summary(campania_eos: DataFrame, empresarios: DataFrame) -> DataFrame:
    """Per campaign: enrolments, distinct contacts, known contacts and their countries.

    Enrolments are first reduced to one row per (campaign, contact), so the
    join with the contact table and the distinct counts work on pairs.
    """
    pairs = campania_eos.groupBy("id_campania", "id_empresario").agg(F.count(F.lit(1)).alias("n"))
    known = empresarios.select("id_empresario", "id_pais", F.lit(True).alias("__known"))
    j = pairs.join(known, "id_empresario", "left")
    return j.groupBy("id_campania").agg(
        F.sum("n").cast("bigint").alias("inscripciones"),
        F.count(F.lit(1)).alias("contactos"),
        F.count(F.col("__known")).alias("conocidos"),
        F.count_distinct(F.when(F.col("__known"), F.col("id_pais"))).alias("paises"))


def campaign_overlap(campania_eos: DataFrame) -> DataFrame:
    """Pairs of campaigns a < b with the number of distinct contacts in both.

    Contacts are grouped by the set of campaigns they are in, and each
    distinct set is counted once before its campaign pairs are listed, so
    the pair expansion runs per distinct set, not per contact.
    """
    sets = (campania_eos.select("id_empresario", "id_campania").distinct()
            .groupBy("id_empresario").agg(F.array_sort(F.collect_set("id_campania")).alias("s")))
    weighted = sets.filter(F.size("s") >= 2).groupBy("s").agg(F.count(F.lit(1)).alias("w"))
    a = weighted.select("s", "w", F.posexplode("s").alias("ia", "campania_a"))
    pairs = a.select("w", "campania_a", F.explode(F.slice("s", F.col("ia") + 2, F.size("s"))).alias("campania_b"))
    return pairs.groupBy("campania_a", "campania_b").agg(F.sum("w").cast("bigint").alias("compartidos"))


def contacts_never_enrolled(empresarios: DataFrame, campania_eos: DataFrame) -> DataFrame:
    """Stored contacts that no enrolment names."""
    return (empresarios.join(campania_eos.select("id_empresario"), "id_empresario", "left_anti")
            .select("id_empresario", "id_pais", "id_centro_alta"))


def contact_last_campaign(campania_eos: DataFrame) -> DataFrame:
    """Per enrolled contact: campaign and id of its newest enrolment, and campaigns count."""
    per_pair = campania_eos.groupBy("id_empresario", "id_campania").agg(
        F.max("id_campania_eo").alias("top"))
    return per_pair.groupBy("id_empresario").agg(
        F.max_by("id_campania", "top").alias("ultima_campania"),
        F.max("top").alias("ultimo_id"),
        F.count(F.lit(1)).alias("campanias"))


def email_domain_summary(empresarios: DataFrame) -> DataFrame:
    """Contacts per email domain (text after the last '@'), case-insensitive."""
    dom = F.lower(strip_space(F.substring_index(F.col("mail"), "@", -1)))
    return (empresarios.filter(F.col("mail").contains("@")).select(dom.alias("dominio"))
            .filter(F.col("dominio") != "").groupBy("dominio")
            .agg(F.count(F.lit(1)).alias("contactos")))


def signups_per_centre_month(empresarios: DataFrame) -> DataFrame:
    """Sign-ups per centre and month (first day of the month)."""
    return (empresarios.filter(F.col("fecha_alta").isNotNull())
            .groupBy("id_centro_alta", F.trunc(F.to_date("fecha_alta"), "month").alias("mes"))
            .agg(F.count(F.lit(1)).alias("altas")))


def top_centres_per_country(empresarios: DataFrame, centros: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` centres with most stored contacts in each country."""
    counts = (empresarios.filter(F.col("id_pais").isNotNull() & F.col("id_centro_alta").isNotNull())
              .groupBy("id_pais", "id_centro_alta").agg(F.count(F.lit(1)).alias("contactos")))
    w = Window.partitionBy("id_pais").orderBy(F.desc("contactos"), F.asc("id_centro_alta"))
    ranked = counts.withColumn("rango", F.row_number().over(w)).filter(F.col("rango") <= top)
    names = (centros.select(F.col("id_centro").alias("id_centro_alta"), "nombre_centro"))
    return ranked.join(names, "id_centro_alta", "left").select(
        "id_pais", F.col("rango").cast("int"), "id_centro_alta", "nombre_centro", "contactos")


def discount_by_country(empresarios: DataFrame) -> DataFrame:
    """Discount statistics of stored contacts per country (null country is a group)."""
    return empresarios.groupBy("id_pais").agg(
        F.count(F.lit(1)).alias("contactos"),
        F.count("descuento").alias("con_descuento"),
        F.avg(F.col("descuento").cast("double")).alias("promedio"),
        F.max("descuento").alias("maximo"))


def enrolment_attributes_wide(detalle_contactos: DataFrame) -> DataFrame:
    """One wide row of the five attributes per enrolment; the smallest value wins
    a conflict, and ``conflictos`` counts attributes with several distinct values."""
    d = detalle_contactos
    aggs = []
    for a in ATTRIBUTES:
        v = F.when(F.col("nombre_detalle") == a, F.col("valor_detalle"))
        aggs += [F.min(v).alias(a), F.max(v).alias(f"__max_{a}")]
    g = d.groupBy("id_campania_eo").agg(*aggs)
    conflicts = sum(F.coalesce((F.col(a) != F.col(f"__max_{a}")).cast("int"), F.lit(0))
                    for a in ATTRIBUTES)
    return g.select("id_campania_eo", *ATTRIBUTES, conflicts.cast("int").alias("conflictos"))


def attribute_profile(detalle_contactos: DataFrame) -> DataFrame:
    """Per attribute name: rows, null values, distinct values and enrolments."""
    return detalle_contactos.groupBy("nombre_detalle").agg(
        F.count(F.lit(1)).alias("filas"),
        F.count(F.when(F.col("valor_detalle").isNull(), 1)).alias("nulos"),
        F.count_distinct("valor_detalle").alias("distintos"),
        F.count_distinct("id_campania_eo").alias("inscripciones"))


def orphan_enrolments(campania_eos: DataFrame, empresarios: DataFrame) -> DataFrame:
    """Enrolments whose contact is not stored."""
    return (campania_eos.join(empresarios.select("id_empresario"), "id_empresario", "left_anti")
            .select("id_campania_eo", "id_empresario", "id_campania"))


def orphan_details(detalle_contactos: DataFrame, campania_eos: DataFrame) -> DataFrame:
    """Attribute rows pointing to a missing enrolment, per enrolment id."""
    orphans = detalle_contactos.join(campania_eos.select("id_campania_eo"), "id_campania_eo", "left_anti")
    return orphans.groupBy("id_campania_eo").agg(
        F.count(F.lit(1)).alias("filas"), F.count_distinct("nombre_detalle").alias("atributos"))


def duplicate_enrolments(campania_eos: DataFrame) -> DataFrame:
    """Contacts enrolled more than once in the same campaign."""
    g = campania_eos.groupBy("id_empresario", "id_campania").agg(
        F.count(F.lit(1)).alias("inscripciones"), F.min("id_campania_eo").alias("primer_id"),
        F.max("id_campania_eo").alias("ultimo_id"))
    return g.filter(F.col("inscripciones") >= 2)


def merge_duplicate_enrolments(campania_eos: DataFrame) -> DataFrame:
    """Maps every enrolment of a repeated (contact, campaign) to the lowest id of its group."""
    groups = (duplicate_enrolments(campania_eos)
              .select("id_empresario", "id_campania", F.col("primer_id").alias("id_conservado")))
    return campania_eos.join(groups, ["id_empresario", "id_campania"], "inner").select(
        "id_campania_eo", "id_conservado")


def dedupe_detail_rows(detalle_contactos: DataFrame) -> DataFrame:
    """The distinct attribute rows (nulls equal to each other)."""
    return detalle_contactos.select("nombre_detalle", "valor_detalle", "id_campania_eo").distinct()


def campaign_country_coverage(campanias_paises: DataFrame, campania_eos: DataFrame,
                              empresarios: DataFrame) -> DataFrame:
    """Registered campaign countries versus the countries of enrolled contacts."""
    enrolled = campania_eos.select("id_campania", "id_empresario").distinct()
    countries = enrolled.join(empresarios.select("id_empresario", "id_pais"), "id_empresario", "inner") \
        .filter(F.col("id_pais").isNotNull())
    contact_side = countries.groupBy("id_campania", "id_pais").agg(
        F.count(F.lit(1)).alias("contactos"))
    registered = campanias_paises.select("id_campania", "id_pais").distinct().withColumn("__reg", F.lit(True))
    j = contact_side.join(registered, ["id_campania", "id_pais"], "full_outer")
    out = j.filter(F.col("__reg").isNull() | F.col("contactos").isNull())
    return out.select(
        "id_campania", "id_pais",
        F.when(F.col("__reg").isNull(), F.lit("sin_registro")).otherwise(F.lit("sin_contactos")).alias("estado"),
        F.coalesce(F.col("contactos"), F.lit(0)).cast("bigint").alias("contactos"))


def campaign_contact_sheet(campania_eos: DataFrame, empresarios: DataFrame,
                           detalle_contactos: DataFrame, paises: DataFrame,
                           campaign: int = 68) -> DataFrame:
    """The calling sheet of one campaign: enrolments, stored contact data, country
    name and the five attributes in columns."""
    enrol = campania_eos.filter(F.col("id_campania") == campaign).select("id_campania_eo", "id_empresario")
    attrs = enrolment_attributes_wide(
        detalle_contactos.join(enrol.select("id_campania_eo"), "id_campania_eo", "left_semi")).drop("conflictos")
    contacts = empresarios.select("id_empresario", "nombre", "mail", "telefono", "celular", "id_pais")
    names = (paises.select("id_pais", F.col("nombre").alias("pais")))
    j = (enrol.join(contacts, "id_empresario", "left").join(names, "id_pais", "left")
         .join(attrs, "id_campania_eo", "left"))
    return j.select("id_campania_eo", "id_empresario", "nombre", "mail", "telefono", "celular", "pais",
                    *ATTRIBUTES)


def campaign_contact_sample(campania_eos: DataFrame, size: int = 100) -> DataFrame:
    """A uniform random sample of up to ``size`` enrolments per campaign.

    Each row draws a random number and the ``size`` smallest per campaign are
    kept; Spark plans this as a group limit applied in every task before the
    shuffle, so a large campaign sends only ``size`` rows per task.
    """
    w = Window.partitionBy("id_campania").orderBy("__r", "id_campania_eo")
    return (campania_eos.withColumn("__r", F.rand()).withColumn("__n", F.row_number().over(w))
            .filter(F.col("__n") <= size).select("id_campania_eo", "id_campania", "id_empresario"))


def repoint_details(detalle_contactos: DataFrame, mapping: DataFrame) -> DataFrame:
    """Attribute rows moved to the kept enrolment of their (contact, campaign) group,
    with rows that become exact repeats removed."""
    moved = (detalle_contactos.join(mapping, "id_campania_eo", "left")
             .select("nombre_detalle", "valor_detalle",
                     F.coalesce(F.col("id_conservado"), F.col("id_campania_eo")).alias("id_campania_eo")))
    return moved.distinct()


def repoint_calls(calls: DataFrame, mapping: DataFrame) -> DataFrame:
    """The call log with every call of a duplicate enrolment moved to the kept one."""
    j = calls.join(mapping, "id_campania_eo", "left")
    return j.select(*[F.coalesce(F.col("id_conservado"), F.col(c)).alias(c) if c == "id_campania_eo"
                      else F.col(c) for c in calls.columns])
