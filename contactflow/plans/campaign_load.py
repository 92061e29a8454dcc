"""Loading campaign files into the contact, enrolment, attribute and country tables.

A campaign file arrives as rows of ``carga_campania``: ten contact columns,
five free-form attribute columns and the file metadata (``archivo``,
``fila``, ``id_campania``, ``subido_en``). A load

1. rejects a whole file when any non-missing discount is not a whole number,
   and quarantines lines without a contact key;
2. cleans the first line of every key in each accepted file, resolves the
   country and sign-up centre names to ids and upserts the contact table
   (the last file holding a key wins, and it replaces the whole record);
3. appends one enrolment per kept line with new dense ids in file order;
4. appends each line's attributes, linked to every new enrolment of the same
   key in the same file;
5. inserts the campaign-country pairs that are not yet registered.

Every step is a DataFrame plan; no row reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contactflow.functions.cleaning import (
    clamp_enum, is_bad_date, is_blank, is_missing, is_whole_number, null_if_in,
    parse_timestamp, strip_literal, to_nullable_long,
)
from contactflow.operators.dedup import dedup_by_key
from contactflow.operators.lookups import lookup_id, lookup_scoped_id
from contactflow.operators.mutations import insert_if_absent, insert_with_keys, upsert
from contactflow.operators.reshape import unpivot_attributes

# The free-form attribute columns of a campaign file, in file order.
ATTRIBUTES = ("nivel", "puntos", "segmento", "canal", "comentario")
# The contact table's columns, key first.
CONTACT_COLUMNS = ("id_empresario", "nombre", "mail", "telefono", "celular", "id_pais",
                   "descuento", "fecha_alta", "sexo", "id_centro_alta")
CONTACT_VALUES = CONTACT_COLUMNS[1:]
# The raw text columns of a file line that describe the contact.
RAW_CONTACT = ("id_empresario", "nombre", "mail", "telefono", "celular", "pais", "descuento",
               "fecha_alta", "sexo", "centro_alta")
# Files are applied in upload order; the name breaks ties.
FILE_ORDER = ("subido_en", "archivo")
LINE_ORDER = ("subido_en", "archivo", "fila")


# --------------------------------------------------------------------------- validation

def bad_discount(line: DataFrame | None = None) -> Column:
    """A line whose discount is present but not a whole number."""
    return ~is_missing("descuento") & ~is_whole_number("descuento")


def file_verdicts(lines: DataFrame) -> DataFrame:
    """One row per file: ``archivo`` and ``aceptado`` (false when any discount is bad)."""
    return lines.groupBy("archivo").agg((~F.bool_or(bad_discount())).alias("aceptado"))


def rejected_files(lines: DataFrame) -> DataFrame:
    """Names of files with a bad discount: a row for each at most, so joins broadcast
    them and a huge file's lines are never shuffled by its name."""
    return lines.filter(bad_discount()).select("archivo").distinct()


def accepted_lines(lines: DataFrame) -> DataFrame:
    """The lines of files without a bad discount."""
    return lines.join(F.broadcast(rejected_files(lines)), "archivo", "left_anti")


def kept_lines(lines: DataFrame) -> DataFrame:
    """Lines a load applies: accepted files, contact key neither null nor empty."""
    return accepted_lines(lines).filter(~is_blank("id_empresario"))


def load_rejects(lines: DataFrame) -> DataFrame:
    """Lines a load does not apply, with the reason: ``bad_discount`` for every line
    of a rejected file, ``no_key`` for keyless lines of other files."""
    bad_files = rejected_files(lines).withColumn("__bad", F.lit(True))
    tagged = lines.select("archivo", "fila", "id_empresario").join(F.broadcast(bad_files), "archivo", "left")
    reason = (F.when(F.col("__bad"), F.lit("bad_discount"))
              .when(is_blank("id_empresario"), F.lit("no_key")))
    return (tagged.select("archivo", "fila", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


# --------------------------------------------------------------------------- cleaning

def clean_contacts(lines: DataFrame, paises: DataFrame, centros: DataFrame,
                   keep: Sequence[str] = ()) -> DataFrame:
    """The ten clean contact columns of each line, plus the columns in ``keep``.

    Text cells that are missing-value tokens become ``''`` (name, mail,
    phones); commas leave the name; country and centre names resolve to the
    lowest matching id (the centre only within the row's country); the
    discount becomes a bigint when whole; the date parses in the accepted
    layouts; sex keeps only the three stored values.
    """
    def blank_if_missing(c: str) -> Column:
        return F.when(is_missing(c), F.lit("")).otherwise(F.col(c))

    base = lines.select(
        *[F.col(k) for k in keep if k not in RAW_CONTACT],
        F.col("id_empresario"),
        F.when(is_missing("nombre"), F.lit("")).otherwise(strip_literal("nombre")).alias("nombre"),
        blank_if_missing("mail").alias("mail"),
        blank_if_missing("telefono").alias("telefono"),
        blank_if_missing("celular").alias("celular"),
        F.col("pais").alias("__pais"),
        to_nullable_long("descuento").alias("descuento"),
        parse_timestamp("fecha_alta").alias("fecha_alta"),
        clamp_enum("sexo").alias("sexo"),
        F.col("centro_alta").alias("__centro"),
    )
    with_country = lookup_id(base, paises, "__pais", "nombre", "id_pais")
    with_centre = lookup_scoped_id(with_country, centros, "id_pais", "__centro", "id_pais",
                                   "nombre_centro", "id_centro", out_col="id_centro_alta")
    return with_centre.select(*[k for k in keep if k not in RAW_CONTACT], *CONTACT_COLUMNS)


def clean_contact_fields(lines: DataFrame, paises: DataFrame, centros: DataFrame) -> DataFrame:
    """Every line's ten contact columns cleaned, without deduplication, for review."""
    keyed = lines.withColumn("id_empresario", null_if_in("id_empresario"))
    return clean_contacts(keyed, paises, centros, keep=("archivo", "fila"))


def prepare_contacts(lines: DataFrame, paises: DataFrame, centros: DataFrame) -> DataFrame:
    """One clean record per file and contact key: the key's first line in the file.

    Every file counts here (no discount validation); keyless lines are dropped.
    """
    keyed = lines.filter(~is_blank("id_empresario"))
    first = dedup_by_key(keyed.select("archivo", "fila", *RAW_CONTACT), ["archivo", "id_empresario"],
                         ["fila"], keep="first")
    return clean_contacts(first, paises, centros, keep=("archivo",))


def file_records(lines: DataFrame, paises: DataFrame, centros: DataFrame) -> DataFrame:
    """The clean record each accepted file gives each of its keys, with the file's
    ``archivo`` and ``subido_en``: the key's first line in that file."""
    first = dedup_by_key(kept_lines(lines).select("archivo", "subido_en", "fila", *RAW_CONTACT),
                         ["archivo", "id_empresario"], ["fila"], keep="first")
    return clean_contacts(first, paises, centros, keep=("archivo", "subido_en"))


def winning_records(lines: DataFrame, paises: DataFrame, centros: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One clean record per key: the first line of the key in the last accepted file
    (by upload time, then name) that holds it. ``keep`` may name columns of ``FILE_ORDER``.

    A single grouped ``max_by`` on (file order, -line) picks the line before
    any cleaning, so lookups run once per contact, not once per line.
    """
    kept = kept_lines(lines).select("subido_en", "archivo", "fila", *RAW_CONTACT)
    order = F.struct(F.col("subido_en"), F.col("archivo"), -F.col("fila"))
    winner = dedup_by_key(kept, ["id_empresario"], [order], keep="last")
    return clean_contacts(winner, paises, centros, keep)


def load_contacts(lines: DataFrame, paises: DataFrame, centros: DataFrame,
                  empresarios: DataFrame) -> DataFrame:
    """New state of the contact table after loading every file."""
    return upsert(empresarios.select(*CONTACT_COLUMNS), winning_records(lines, paises, centros),
                  ["id_empresario"])


# --------------------------------------------------------------------------- enrolments

def new_enrolments(lines: DataFrame, campania_eos: DataFrame, first_only: bool = False) -> DataFrame:
    """The enrolments a load appends, with ``archivo`` and ``fila`` of their line.

    Every kept line gives one enrolment (repeated keys and re-sent files
    included) unless ``first_only``, which keeps a key's first line per file.
    Ids continue from the largest stored id in (upload time, file, line) order.
    """
    kept = kept_lines(lines).select("subido_en", "archivo", "fila", "id_empresario", "id_campania")
    if first_only:
        kept = dedup_by_key(kept, ["archivo", "id_empresario"], ["fila"], keep="first")
    return insert_with_keys(campania_eos, kept, "id_campania_eo", LINE_ORDER)


def attribute_columns(lines: DataFrame, n_contact: int = 10) -> tuple[str, ...]:
    """The free-form attribute columns of a wide campaign file: every column after
    the first ``n_contact``, except the file metadata."""
    meta = {"archivo", "fila", "id_campania", "subido_en", "source_file"}
    return tuple(c for c in [c for c in lines.columns if c not in meta][n_contact:])


def new_details(lines: DataFrame, enrolments: DataFrame,
                attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Attribute rows of the new enrolments.

    Each kept line's attributes are linked to every new enrolment of the
    same key from the same file, the line's own included: a key on k lines
    of a file gives (attributes)·k² rows.
    The join is on (file, key), so its work grows with the file, and a hot
    key is split by adaptive skew handling.
    """
    kept = kept_lines(lines).select("archivo", "id_empresario", *attributes)
    ids = enrolments.select("archivo", "id_empresario", "id_campania_eo")
    linked = kept.join(ids, ["archivo", "id_empresario"], "inner")
    return unpivot_attributes(linked, ["id_campania_eo"], attributes).select(
        "nombre_detalle", "valor_detalle", "id_campania_eo")


def campaign_countries(lines: DataFrame, paises: DataFrame, campanias_paises: DataFrame) -> DataFrame:
    """Campaign-country pairs after a load: the stored pairs plus every country
    named exactly by a kept line of an accepted file (all ids of a repeated name)."""
    named = kept_lines(lines).select("pais", "id_campania").distinct()
    dim = (paises.select(F.col("nombre").alias("pais"), "id_pais"))
    pairs = named.join(dim, "pais", "inner").select("id_pais", "id_campania")
    stored = campanias_paises.select("id_pais", "id_campania").distinct()
    return insert_if_absent(stored, pairs, ["id_pais", "id_campania"])


def first_only_enrolments(lines: DataFrame, campania_eos: DataFrame,
                          attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """The first line (lowest fila) of every key in every accepted file, with its
    new enrolment id and its attribute columns: each key is enrolled once per file."""
    kept = kept_lines(lines)
    first = dedup_by_key(kept.select("subido_en", "archivo", "fila", "id_empresario", "id_campania",
                                     *attributes),
                         ["archivo", "id_empresario"], ["fila"], keep="first")
    return insert_with_keys(campania_eos, first, "id_campania_eo", LINE_ORDER)


def first_only_details(numbered: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """The attribute rows of ``first_only_enrolments``."""
    return unpivot_attributes(numbered, ["id_campania_eo", "id_campania", "id_empresario"], attributes)


@dataclass
class CampaignLoad:
    """The new states and appended rows of one load."""

    contacts: DataFrame
    enrolments: DataFrame
    details: DataFrame
    countries: DataFrame
    rejects: DataFrame


def load_campaign(lines: DataFrame, paises: DataFrame, centros: DataFrame, empresarios: DataFrame,
                  campania_eos: DataFrame, campanias_paises: DataFrame,
                  duplicates: str = "keep", attributes: Sequence[str] | None = None) -> CampaignLoad:
    """All outputs of loading the files in ``lines``.

    The enrolment ids are materialised once (checkpointed inside the id
    assignment), so the enrolment and attribute outputs see the same ids.
    ``duplicates="first"`` enrols each key once per file. ``attributes``
    defaults to every column after the ten contact columns.
    """
    attributes = tuple(attributes) if attributes is not None else attribute_columns(lines)
    enrol = new_enrolments(lines, campania_eos, first_only=(duplicates == "first"))
    detail_lines = lines
    if duplicates == "first":
        firsts = dedup_by_key(kept_lines(lines), ["archivo", "id_empresario"], ["fila"], keep="first")
        detail_lines = firsts
    return CampaignLoad(
        contacts=load_contacts(lines, paises, centros, empresarios),
        enrolments=enrol.select("id_campania_eo", "id_empresario", "id_campania"),
        details=new_details(detail_lines, enrol, attributes),
        countries=campaign_countries(lines, paises, campanias_paises),
        rejects=load_rejects(lines),
    )


def write_campaign_load(result: CampaignLoad, campania_eos: DataFrame,
                        detalle_contactos: DataFrame, out_dir: str) -> dict[str, str]:
    """Writes the new table states to fresh folders under ``out_dir``.

    The old tables are only read, never overwritten, so a failed load leaves
    them intact; the caller switches to the new folders once all succeed.
    """
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in
             ("empresarios", "campania_eos", "detalle_contactos", "campanias_paises", "rechazos")}
    result.contacts.write.mode("errorifexists").parquet(paths["empresarios"])
    campania_eos.select("id_campania_eo", "id_empresario", "id_campania").unionByName(
        result.enrolments).write.mode("errorifexists").parquet(paths["campania_eos"])
    detalle_contactos.select("nombre_detalle", "valor_detalle", "id_campania_eo").unionByName(
        result.details).write.mode("errorifexists").parquet(paths["detalle_contactos"])
    result.countries.write.mode("errorifexists").parquet(paths["campanias_paises"])
    result.rejects.write.mode("errorifexists").parquet(paths["rechazos"])
    return paths


# --------------------------------------------------------------------------- audits

def file_reconciliation(lines: DataFrame, empresarios: DataFrame) -> DataFrame:
    """Per file: accepted or not, lines, kept lines, keys, keys new to the contact
    table and attribute rows produced (5 · Σ k²); counts are 0 for a rejected file."""
    verdicts = file_verdicts(lines)
    totals = lines.groupBy("archivo").agg(F.count(F.lit(1)).alias("lineas"))
    per_key = (kept_lines(lines).groupBy("archivo", "id_empresario")
               .agg(F.count(F.lit(1)).alias("k")))
    known = empresarios.select("id_empresario").distinct().withColumn("__known", F.lit(True))
    per_key = per_key.join(known, "id_empresario", "left")
    per_file = per_key.groupBy("archivo").agg(
        F.sum("k").alias("conservadas"),
        F.count(F.lit(1)).alias("claves"),
        F.count(F.when(F.col("__known").isNull(), 1)).alias("nuevas"),
        (F.sum(F.col("k") * F.col("k")) * len(ATTRIBUTES)).alias("detalles"))
    out = verdicts.join(totals, "archivo").join(per_file, "archivo", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "archivo", "aceptado", F.col("lineas").cast("bigint"),
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
          for c in ("conservadas", "claves", "nuevas", "detalles")])


_COMPARED = CONTACT_VALUES


def _as_text(c: str, dtype: str) -> Column:
    if dtype.startswith("timestamp"):
        return F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss")
    return F.col(c).cast("string")


def contact_changes(lines: DataFrame, paises: DataFrame, centros: DataFrame,
                    empresarios: DataFrame) -> DataFrame:
    """Old and new value of every stored contact column a load changes.

    Only keys already stored count; null equals null and differs from ''.
    Values are shown as text (timestamps as yyyy-MM-dd HH:mm:ss).
    """
    new = winning_records(lines, paises, centros)
    old = empresarios.select(*CONTACT_COLUMNS)
    types = dict(old.dtypes)
    j = old.alias("o").join(new.alias("n"), "id_empresario", "inner")
    changes = F.array(*[
        F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")),
               F.struct(F.lit(c).alias("columna"),
                        _as_text(f"o.{c}", types[c]).alias("antes"),
                        _as_text(f"n.{c}", types[c]).alias("despues")))
        for c in _COMPARED])
    exploded = j.select("id_empresario", F.explode(F.array_compact(changes)).alias("ch"))
    return exploded.select("id_empresario", "ch.columna", "ch.antes", "ch.despues")


def contact_history(lines: DataFrame, paises: DataFrame, centros: DataFrame,
                    empresarios: DataFrame) -> DataFrame:
    """Versioned history of every contact record with validity intervals.

    The stored row is the first version (no file, no start). Each accepted
    file, in upload order, adds a version when its record differs from the
    one before in any of the nine value columns (null equals null).
    """
    stored = empresarios.select(
        *CONTACT_COLUMNS, F.lit(None).cast("string").alias("archivo"),
        F.lit(None).cast("timestamp_ntz").alias("valido_desde"), F.lit(0).alias("__seq"))
    files = file_records(lines, paises, centros).select(
        *CONTACT_COLUMNS, "archivo", F.col("subido_en").cast("timestamp_ntz").alias("valido_desde"),
        F.lit(1).alias("__seq"))
    allv = stored.unionByName(files)
    w = Window.partitionBy("id_empresario").orderBy("__seq", "valido_desde", "archivo")
    values = F.struct(*[F.col(c) for c in CONTACT_VALUES])
    marked = allv.withColumn("__prev", F.lag(values).over(w)).withColumn(
        "__new", F.col("__prev").isNull() | ~values.eqNullSafe(F.col("__prev")))
    versions = marked.filter("__new").drop("__prev", "__new")
    w2 = Window.partitionBy("id_empresario").orderBy("__seq", "valido_desde", "archivo")
    return versions.withColumn("valido_hasta", F.lead("valido_desde").over(w2)).select(
        "id_empresario", "archivo", "valido_desde", "valido_hasta", *CONTACT_VALUES)


def file_quality_report(lines: DataFrame, paises: DataFrame) -> DataFrame:
    """Per file, counts of the defects a load must handle."""
    names = (paises.select(F.col("nombre").alias("pais")).distinct()
                              .withColumn("__known", F.lit(True)))
    tagged = lines.join(names, "pais", "left")
    per_key = (tagged.filter(~is_missing("id_empresario"))
               .groupBy("archivo", "id_empresario").agg(F.count(F.lit(1)).alias("k"))
               .groupBy("archivo").agg(F.sum(F.col("k") - 1).alias("clave_repetida")))
    counts = tagged.groupBy("archivo").agg(
        F.min("id_campania").alias("id_campania"),
        F.count(F.lit(1)).alias("filas"),
        F.count(F.when(is_missing("id_empresario"), 1)).alias("sin_clave"),
        F.count(F.when(~is_missing("pais") & F.col("__known").isNull(), 1)).alias("pais_desconocido"),
        F.count(F.when(is_bad_date("fecha_alta"), 1)).alias("fecha_invalida"),
        F.count(F.when(bad_discount(), 1)).alias("descuento_invalido"),
        F.count(F.when(is_missing("mail"), 1)).alias("sin_mail"))
    out = counts.join(per_key, "archivo", "left")
    return out.select("archivo", "id_campania", "filas", "sin_clave",
                      F.coalesce(F.col("clave_repetida"), F.lit(0)).cast("bigint").alias("clave_repetida"),
                      "pais_desconocido", "fecha_invalida", "descuento_invalido", "sin_mail")


def unknown_centre_names(lines: DataFrame, paises: DataFrame, centros: DataFrame) -> DataFrame:
    """Centre names that do not exist in the line's resolved country, and whether
    the name exists in another country."""
    resolved = lookup_id(lines.filter(~is_blank("centro_alta")).select("pais", "centro_alta"),
                         paises, "pais", "nombre", "id_pais").filter(F.col("id_pais").isNotNull())
    counted = resolved.groupBy("id_pais", "centro_alta").agg(F.count(F.lit(1)).alias("filas"))
    pairs = (centros.select("id_pais", F.col("nombre_centro").alias("centro_alta"))
                              .distinct())
    missing = counted.join(pairs, ["id_pais", "centro_alta"], "left_anti")
    elsewhere = missing.join((centros.select(
        F.col("id_pais").alias("__other"), F.col("nombre_centro").alias("centro_alta"))),
        "centro_alta", "left")
    return (elsewhere.groupBy("id_pais", "centro_alta", "filas")
            .agg(F.coalesce(F.bool_or(F.col("__other") != F.col("id_pais")), F.lit(False))
                 .alias("en_otro_pais"))
            .select("id_pais", "centro_alta", F.col("filas").cast("bigint"), "en_otro_pais"))


def repeated_keys_in_files(lines: DataFrame) -> DataFrame:
    """Keys listed more than once in a file, and whether those lines disagree."""
    payload = F.to_json(F.struct(*[F.col(c) for c in RAW_CONTACT[1:] + ATTRIBUTES]))
    grouped = (lines.filter(~is_blank("id_empresario")).withColumn("__v", payload)
               .groupBy("archivo", "id_empresario")
               .agg(F.count(F.lit(1)).alias("lineas"), F.min("fila").alias("primera_fila"),
                    (F.min("__v") != F.max("__v")).alias("difieren")))
    return grouped.filter(F.col("lineas") >= 2)


def resent_files(lines: DataFrame) -> DataFrame:
    """Files that repeat an earlier one under another name, with the first such file.

    Copies have the same campaign and the same lines, to the letter; null and '' differ.
    A file is known by the sum of its different lines' digests, so no task sees a whole file.
    """
    content = F.sha2(F.to_json(F.struct("id_campania", "fila", *RAW_CONTACT, *ATTRIBUTES)), 256)
    different = lines.groupBy("archivo", content.alias("digest")).agg(F.min("subido_en").alias("subido_en"), F.count(F.lit(1)).alias("n"))
    parts = [F.sum(F.conv(F.substring("digest", at, 15), 16, 10).cast("decimal(20,0)")).alias(f"part{at}") for at in (1, 16, 31)]
    same = [f"part{at}" for at in (1, 16, 31)]
    files = different.groupBy("archivo").agg(F.min("subido_en").alias("subido_en"), F.sum("n").alias("lineas"), *parts)
    firsts = files.groupBy(*same).agg(F.min(F.struct(*FILE_ORDER))["archivo"].alias("original"))
    return files.join(firsts, same).filter("archivo != original").select("archivo", "original", "lineas")


def unpivot_campaign_attributes(lines: DataFrame) -> DataFrame:
    """Every line's five attribute cells as name/value rows, nulls kept."""
    return unpivot_attributes(lines, ["archivo", "fila", "id_empresario"], ATTRIBUTES)
