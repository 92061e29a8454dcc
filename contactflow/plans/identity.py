"""Finding stored contacts that are probably one person, and merging them.

Contacts are linked when they share a normalised email address (trimmed,
lower case) or a phone number (its ASCII digits, at least seven, where the
landline of one may match the mobile of another). Groups are the connected
components of those links. A separate job pairs contacts of one country
whose normalised names are nearly identical (trigram Jaccard similarity).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactflow.functions.cleaning import ascii_digits, collapse_space, strip_space
from contactflow.operators.components import connected_components
from contactflow.session import new_work_path

MIN_PHONE_DIGITS = 7
LONG_NAME = 40


def identity_keys(empresarios: DataFrame) -> DataFrame:
    """(``id_empresario``, ``key``) for every usable email and phone of a contact."""
    mail = F.lower(strip_space(F.col("mail")))
    mails = empresarios.select("id_empresario", F.concat(F.lit("m:"), mail).alias("key")).filter(
        mail.isNotNull() & (mail != ""))
    phones = empresarios.select("id_empresario", F.explode(F.array(
        ascii_digits("telefono"), ascii_digits("celular"))).alias("d")).filter(
        F.length("d") >= MIN_PHONE_DIGITS).select("id_empresario", F.concat(F.lit("p:"), F.col("d")).alias("key"))
    return mails.unionByName(phones)


def contact_identity_clusters(empresarios: DataFrame) -> DataFrame:
    """Every contact with its group (smallest id of its component) and the group size."""
    labels = connected_components(empresarios.select(F.col("id_empresario").alias("node")),
                                  identity_keys(empresarios).withColumnRenamed("id_empresario", "node"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("tamano"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("id_empresario"), F.col("label").alias("grupo"), "tamano")


_VALUE_COLS = ("nombre", "mail", "telefono", "celular", "id_pais", "descuento", "fecha_alta", "sexo",
               "id_centro_alta")


def merge_contact_clusters(empresarios: DataFrame, campania_eos: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One surviving record per identity group, and the enrolments re-pointed to it.

    The survivor keeps the group's id (its smallest member id). Each column
    takes the survivor's own value when it is set (not null, not ''), else
    the value of the lowest-id member that has one. Enrolments of any
    member move to the survivor; ``id_empresario_original`` keeps the old key.
    """
    groups = contact_identity_clusters(empresarios)
    members = empresarios.join(groups, "id_empresario")

    def filled(c: str) -> Column:
        usable = F.col(c).isNotNull() & (F.col(c).cast("string") != "")
        return F.min_by(F.when(usable, F.col(c)), F.when(usable, F.col("id_empresario"))).alias(c)

    survivors = members.groupBy(F.col("grupo").alias("id_empresario")).agg(
        *[filled(c) for c in _VALUE_COLS], F.first("tamano").alias("miembros"))
    text_cols = ("nombre", "mail", "telefono", "celular")
    survivors = survivors.select(
        "id_empresario",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) if c in text_cols else
          (F.coalesce(F.col(c), F.lit("Default")).alias(c) if c == "sexo" else F.col(c)) for c in _VALUE_COLS],
        "miembros")
    repointed = campania_eos.join(groups.select("id_empresario", "grupo"), "id_empresario", "left").select(
        "id_campania_eo", F.coalesce(F.col("grupo"), F.col("id_empresario")).alias("id_empresario"),
        F.col("id_empresario").alias("id_empresario_original"), "id_campania")
    return survivors, repointed


def name_form(c: Column) -> Column:
    """Lower case, trimmed, inner white-space runs collapsed to one space."""
    return F.lower(strip_space(collapse_space(c)))


def _gram_rows(people: DataFrame, form: Column) -> DataFrame:
    """One row per position of every three-character substring of ``form``
    (a gram repeated in one name gives several rows; names under three
    characters give none). Built from ``explode`` over a sequence so it stays
    in generated code."""
    n = F.length(form)
    return (people.withColumn("__form", form)
            .withColumn("__i", F.explode(F.when(n >= 3, F.sequence(F.lit(1), n - 2))))
            .withColumn("gram", F.expr("substring(__form, __i, 3)")).drop("__form", "__i"))


def _key_places(n: int, m: int, threshold: float) -> np.ndarray | None:
    """Which of a name's ``n`` grams make up its keys for names of ``m`` grams; one key a row.

    Two similar names share at least ``need`` grams. The first ``deep`` of these, rarest first,
    lie among the first ``n - need + deep`` grams of either name, so both choose them for a key.
    """
    need = max(1, math.ceil(threshold * (n + m) / (1 + threshold) - 1e-9))
    if need > min(n, m):
        return None
    spare = max(n, m) - need
    deep = max(d for d in range(1, min(need, 4) + 1) if d == 1 or math.comb(spare + d, d) <= 21)
    return np.array(list(combinations(range(n - need + deep), deep)))


def _name_keys(threshold: float):
    """Keys of each name, of which similar names have one in common.

    Several rare grams make a key, so few other names share it. Names with a partner of more than
    ``LONG_NAME`` grams also take single grams, which keeps the keys in proportion to the name.
    """
    def places(n: int) -> Iterator[tuple[int, np.ndarray]]:
        largest = math.floor(n / threshold + 1e-9)
        for m in range(math.ceil(n * threshold - 1e-9), min(largest, LONG_NAME) + 1) if n <= LONG_NAME else ():
            at = _key_places(n, m, threshold)
            if at is not None:
                yield min(n, m) * (LONG_NAME + 1) + max(n, m), at
        if largest > LONG_NAME:
            yield 0, np.arange(min(n, n - math.ceil(n * threshold - 1e-9) + 1))[:, None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).value_lengths().to_numpy()
            hashes, starts = batch.column(2).flatten().to_numpy(), np.cumsum(sizes) - sizes
            for n in np.unique(sizes):
                rows = np.flatnonzero(sizes == n)
                own = hashes[starts[rows][:, None] + np.arange(n)]
                for kind, at in places(int(n)):
                    keys = own[:, at].sum(axis=2) + kind
                    names = batch.select([0, 1]).take(pa.array(np.repeat(rows, len(at))))
                    yield pa.RecordBatch.from_arrays(
                        [*names.columns, pa.array(np.full(keys.size, n, np.int32)), pa.array(keys.ravel())], ["name", "id_pais", "n", "key"])
    return run


def similar_contact_names(empresarios: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of contacts of one country whose name trigram sets have Jaccard similarity
    at least ``threshold``, with the exact similarity.

    Contacts with equal gram sets count as one name until the end. Names are compared when
    they share a key made of several of their rarest grams (``_name_keys``), which every
    similar pair does, so no pair is missed and few others are compared.
    """
    spark = empresarios.sparkSession
    people = empresarios.filter(F.col("id_pais").isNotNull() & F.col("id_empresario").isNotNull()).select("id_empresario", "id_pais", "nombre")
    exploded = _gram_rows(people, name_form(F.col("nombre"))).drop("nombre")
    freq = exploded.groupBy("gram").agg(F.count(F.lit(1)).alias("f"))
    ordered = exploded.join(freq, "gram").groupBy("id_empresario", "id_pais").agg(
        F.array_sort(F.collect_set(F.struct("f", "gram", F.xxhash64("gram").alias("hash")))).alias("o"))
    path = new_work_path(spark, "contact-names")
    (ordered.select("id_empresario", "id_pais", F.col("o.gram").alias("grams"), F.col("o.hash").alias("hashes"))
     .withColumn("name", F.min("id_empresario").over(Window.partitionBy("id_pais", "grams"))).write.parquet(path))
    contacts = spark.read.parquet(path)
    names = contacts.filter(F.col("name") == F.col("id_empresario"))

    keys = names.select("name", "id_pais", "hashes").mapInArrow(
        _name_keys(threshold), T.StructType([contacts.schema["name"], contacts.schema["id_pais"]]).add("n", "integer").add("key", "long"))
    a, b = keys.alias("a"), keys.alias("b")
    pairs = (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.id_pais") == F.col("b.id_pais"))
                    & ((F.col("a.n") < F.col("b.n")) | ((F.col("a.n") == F.col("b.n")) & (F.col("a.name") < F.col("b.name"))))
                    & (F.col("a.n") >= F.col("b.n") * threshold - 1e-9))
             .select(F.struct("a.name", "a.id_pais").alias("a"), F.struct("b.name", "b.id_pais").alias("b")).distinct())
    grams = names.select(F.struct("name", "id_pais").alias("name"), "grams")
    sim = (F.size(F.array_intersect("ga", "gb")) / F.size(F.array_union("ga", "gb"))).cast("double")
    alike = (pairs.join(grams.toDF("a", "ga"), "a").join(grams.toDF("b", "gb"), "b")
             .select("a", "b", sim.alias("similitud")).filter(F.col("similitud") >= threshold))

    members = contacts.select(F.struct("name", "id_pais").alias("name"), "id_empresario")
    first, second = members.toDF("a", "id_a"), members.toDF("b", "id_b")
    others = alike.join(first, "a").join(second, "b").select(
        F.least("id_a", "id_b").alias("id_a"), F.greatest("id_a", "id_b").alias("id_b"), "similitud")
    same = first.join(second, (F.col("a") == F.col("b")) & (F.col("id_a") < F.col("id_b"))).select("id_a", "id_b", F.lit(1.0).alias("similitud"))
    return others.unionByName(same)
