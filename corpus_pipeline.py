"""From crawled documents to token ids, in five stages.

Each stage takes ``(spark, docs, folder)``: the documents that the stage before has
kept, and the folder of the other tables. All but the last return documents with
the columns they came with. ``run`` writes every stage's result to the shared
folder before the next one starts, so a stopped run loses one stage at most.

Documents need a unique ``doc_id``, ``text`` and, for the language stage, ``lang``; other
columns come through unchanged, whatever their names. A null text has no letters, so the
language stage drops it; later stages given one keep it. Empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.llm.decontaminate import find_benchmark_items
from contactflow.llm.language import identify_languages, learn_languages
from contactflow.llm.near_duplicates import near_duplicates
from contactflow.llm.repeated_passages import drop_repeated_passages
from contactflow.llm.storage import staged
from contactflow.llm.tokenize import encode_documents, ranks_file

# Columns that a stage adds for itself.
_LEFT, _MISSING = "__left_of_text", "__text_missing"


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters and those far from every language of the labelled ones."""
    judged = identify_languages(docs, learn_languages(docs))
    return docs.join(judged.filter("not rejected").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id stays."""
    return docs.join(near_duplicates(docs).filter("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that occurred earlier out of the texts; documents with nothing else left go.

    ``n_chars``, if there is one, follows the text. A character that a cut has split is dropped. What
    the operator leaves of a text replaces it, so the old texts aren't moved again.
    """
    kept = F.col("kept_bytes").cast("string")
    valid = F.coalesce(F.try_validate_utf8(kept), F.regexp_replace(F.make_valid_utf8(kept), "\ufffd", ""))
    cut = F.col("n_removed") > 0
    left = drop_repeated_passages(docs).select("doc_id", F.struct(cut.alias("cut"), F.when(cut, valid).otherwise(kept).alias("text")).alias(_LEFT))
    # names of other columns can't clash with the struct's fields
    joined = (docs.withColumn(_MISSING, F.col("text").isNull()).drop("text").join(left, "doc_id")
              .filter(~F.col(_LEFT)["cut"] | (F.trim(F.col(_LEFT)["text"]) != ""))
              .withColumn("text", F.when(~F.col(_MISSING), F.col(_LEFT)["text"])))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(F.col(_LEFT)["cut"], F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return joined.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    leaks = find_benchmark_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    return encode_documents(docs, ranks_file())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
