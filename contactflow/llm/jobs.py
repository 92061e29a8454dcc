"""Ready-made jobs over a folder of tables: ``documents``, ``pages`` and ``benchmark``.

Each takes the session and the folder and returns the operator's result for the
whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.llm.decontaminate import find_benchmark_items
from contactflow.llm.html_text import page_texts
from contactflow.llm.language import identify_languages, learn_languages
from contactflow.llm.near_duplicates import near_duplicates
from contactflow.llm.quality import judge_quality
from contactflow.llm.ranked_search import search
from contactflow.llm.repeated_passages import drop_repeated_passages
from contactflow.llm.similarity_join import similarity_join
from contactflow.llm.tokenize import encode_documents, ranks_file
from contactflow.llm.url_filter import Rule, filter_urls, labelled_urls
from contactflow.llm.warc import archive_pages

#: Which sites may be crawled, by host and start of the path.
URL_RULES = [Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"), Rule("allow", "org/fr/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back."""
    return archive_pages(_table(spark, folder, "pages"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return near_duplicates(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of each document, and digests of its token ids and of the text they decode to."""
    return encode_documents(_table(spark, folder, "documents"), ranks_file(), columns=("ids_sha256", "decoded_sha256"))


def held_out(id_col: str = "doc_id"):
    """A quarter of all documents, by a checksum of the id, that language models never learn from."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(4)) == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; ``held_out`` ones show how well the models do on texts unseen."""
    docs = _table(spark, folder, "documents")
    model = learn_languages(docs.filter(~held_out()))
    return identify_languages(docs, model).withColumn("held_out", held_out()).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of each page."""
    return page_texts(_table(spark, folder, "pages"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be used."""
    return filter_urls(_table(spark, folder, "pages"), URL_RULES, labelled_urls(spark))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts that describe each document's quality, and whether it passes all rules."""
    return judge_quality(_table(spark, folder, "documents"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occurred earlier."""
    return drop_repeated_passages(_table(spark, folder, "documents")).drop("kept_bytes")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, to see what a corpus holds near it."""
    return search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents joined with all that share at least 80% of their five-word shingles."""
    return similarity_join(_table(spark, folder, "documents"))
