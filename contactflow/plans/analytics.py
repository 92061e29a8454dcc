"""Approximate reports over large tables, and name folding for data-quality hints."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactflow.functions.cleaning import is_missing


def call_duration_quantiles(calls: DataFrame, campania_eos: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per campaign: answered calls and approximate p50, p90 and p99 talk time in seconds.

    ``percentile_approx`` keeps a mergeable quantile summary per campaign,
    so a large campaign is summarised in every task before the shuffle.
    """
    answered = calls.filter((F.col("resultado") == "contestada") & F.col("fin").isNotNull())
    j = answered.join(campania_eos.select("id_campania_eo", "id_campania"), "id_campania_eo", "inner")
    d = j.select("id_campania", F.expr("CAST(timestampdiff(SECOND, inicio, fin) AS BIGINT)").alias("s"))
    g = d.groupBy("id_campania").agg(F.count(F.lit(1)).alias("llamadas"),
                                     F.percentile_approx("s", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return g.select("id_campania", "llamadas", *[F.col("q")[i].cast("bigint").alias(n)
                                                 for i, n in enumerate(("p50", "p90", "p99"))])


def approx_contacts_called(calls: DataFrame, campania_eos: DataFrame, log2_size: int = 14) -> DataFrame:
    """Approximate distinct contacts called per campaign and month.

    The sketches hold 2 ** ``log2_size`` registers (a standard error of about 0.8%)
    and are exact for small groups.

    Calls are reduced to distinct (enrolment, month) pairs before the join,
    so repeated calls to one enrolment never cross the shuffle twice.
    """
    called = (calls.filter(F.col("id_campania_eo").isNotNull())
              .select("id_campania_eo", F.trunc(F.to_date("inicio"), "month").alias("mes")).distinct())
    j = called.join(campania_eos.select("id_campania_eo", "id_campania", "id_empresario"), "id_campania_eo")
    return j.groupBy("id_campania", "mes").agg(F.hll_sketch_estimate(F.hll_sketch_agg("id_empresario", F.lit(log2_size))).alias("contactos"))


def heavy_hitters(df: DataFrame, group: str, value: str, share: float = 0.0075, tracked: int = 10_000) -> DataFrame:
    """Values that make up at least ``share`` of their group's non-null rows, with their
    approximate count ``veces``.

    Each task tracks at most ``tracked`` values of a group; no more than
    1 / ``share`` values can be reported.
    """
    top = F.expr(f"approx_top_k(`{value}`, {int(1 / share) + 1}, {tracked})")
    return (df.filter(F.col(value).isNotNull()).groupBy(group)
            .agg(top.alias("__top"), F.count(F.lit(1)).alias("__n"))
            .select(group, "__n", F.explode("__top").alias("__t"))
            .filter(F.col("__t.count") >= F.col("__n") * share)
            .select(group, F.col("__t.item").alias(value), F.col("__t.count").alias("veces")))


def attribute_heavy_hitters(detalle_contactos: DataFrame) -> DataFrame:
    """The most frequent values of each attribute, from one pass over the rows."""
    return heavy_hitters(detalle_contactos, "nombre_detalle", "valor_detalle")


def fold_name(text: str | None) -> str | None:
    """Trimmed, lower-cased text without accents (combining marks dropped after NFD)."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text.strip().lower())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def fold_names(s: pd.Series) -> pd.Series:
    return s.map(fold_name)


def unknown_country_names(lines: DataFrame, paises: DataFrame) -> DataFrame:
    """Country names in campaign files that match no country exactly, with their
    frequency and the lowest country id they match once case, accents and
    surrounding spaces are ignored.

    Names are counted first, so the folding helper runs once per distinct
    unknown name, never per file line.
    """
    named = lines.filter(~is_missing("pais")).groupBy("pais").agg(F.count(F.lit(1)).alias("filas"))
    unknown = named.join(paises.select(F.col("nombre").alias("pais")), "pais", "left_anti")
    folded_dim = (paises.select(fold_names(F.col("nombre")).alias("__f"), "id_pais")
                  .groupBy("__f").agg(F.min("id_pais").alias("id_sugerido")))
    return (unknown.withColumn("__f", fold_names(F.col("pais")))
            .join((folded_dim), "__f", "left")
            .select("pais", "filas", "id_sugerido"))
