"""Joins documents whose word n-grams are alike, by groups and matrices of tokens.

Two documents are linked when the sets of their word shingles (tokens here) have a
Jaccard similarity of at least ``percent`` / 100. All links between different texts
count, and none is missed:

1. Documents with equal sets are one class from here on.
2. Similar classes are put in groups: among the holders of a token, each is compared
   with the one that shares most with the corpus, and true links join groups. A family of
   thousands of edited copies becomes one group, and its members need no more comparing.
3. Documents that still share enough with other groups are compared with these on whole
   sets, family by family (``group_links``).

The first tokens in hash order settle most documents before any whole set is moved: if
two sets have ``need`` tokens in common, the first ``extra`` of these lie among the first
``n - need + extra`` of each set.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactflow.llm.group_links import links_between_groups
from contactflow.llm.picked_rows import marked, whole_sets, without
from contactflow.llm.storage import staged
from contactflow.llm.text import shingle_sets
from contactflow.operators.components import connected_components

#: One of so many tokens counts as ``extra``.
SHARE = 10


def _starts(words: int, percent: int):
    """Id, set size, digest of the set and its first tokens, for each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, starts = [], [], [np.zeros(0, np.int64)]
            for own in shingle_sets(batch.column(1), words):
                n = len(own)
                sizes.append(n)
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                starts.append(own[: n + -percent * n // 100 + -(-n // SHARE)].copy())
            ends = np.cumsum([len(x) for x in starts]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(starts)))], ["id", "n", "digest", "start"])
    return run


def _need(n: str, percent: int) -> Column:
    """How many tokens a set of ``n`` shares with any that it is linked to, at least."""
    return F.ceil(percent * F.col(n) / 100)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    shared = F.size(F.array_intersect("x", "y")).cast("long")
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("tokens").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("tokens").alias("y")), "b")
            .filter(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b"))


def _grouped(links: DataFrame) -> DataFrame:
    """``id`` and ``group``, the smallest id that links lead to."""
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("key")).union(links.select("b", "b")).distinct()
    return connected_components(ends.select("node").distinct(), ends).toDF("id", "group")


def _holders(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """The first tokens of documents that other documents have too, with their count; few others are moved for it."""
    def tokens(rows: DataFrame) -> DataFrame:
        return rows.select("id", "n", F.explode("start").alias("token"))

    repeated = staged(tokens(without(docs.select("id", "n", "start"), copies)).groupBy("token").agg(F.count(F.lit(1)).alias("times"))
                      .filter("times > 1"), "repeated-tokens")
    return marked(tokens(docs), repeated.select("token"), key="token").join(repeated, "token").join(copies, "id", "left_anti")


def _first_pairs(holders: DataFrame, percent: int) -> DataFrame:
    """Each holder of a token with that holder who shares most, if these share enough of their tokens."""
    spread = holders.groupBy("id").agg(F.sum(F.log("times")).alias("spread"))
    leaders = (holders.join(spread, "id").groupBy("token").agg(F.max(F.struct("spread", -F.col("id"))).alias("top"))
               .select("token", (-F.col("top.col2")).alias("leader")))
    return (holders.join(leaders, "token").filter("id <> leader").groupBy("id", "n", "leader").agg(F.count(F.lit(1)).alias("shared"))
            .filter(F.col("shared") >= F.ceil(_need("n", percent) / SHARE))
            .select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct())


def _in_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    return rows.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))


def _of_several(rows: DataFrame) -> DataFrame:
    """Tokens that more than one group holds."""
    return (rows.groupBy("token").agg(F.min("group").alias("lo"), F.max("group").alias("hi"), F.count(F.lit(1)).alias("times"))
            .filter("lo < hi").select("token", "times"))


def _undecided(texts: DataFrame, holders: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Whole sets of documents whose first tokens leave room for a link to another group."""
    starts = _in_groups(holders.drop("times"), groups)
    waiting = staged(starts.join(_of_several(starts), "token", "left_semi").groupBy("id", "n").agg(F.count(F.lit(1)).alias("shared"))
                     .filter(F.col("shared") >= F.ceil(_need("n", percent) / SHARE)).select("id"), "undecided")
    return staged(whole_sets(texts, waiting, words).join(waiting, "id", "left_semi"), "undecided-sets")


def similarity_join(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: its id, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    ``docs`` needs a unique bigint id; its other columns are ignored. A-Z is read as
    a-z. A document with fewer than ``words`` words has one shingle of all of them. Null,
    empty and white-space texts have none and are linked to nothing. An empty table gives an
    empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    all_docs = staged(texts.mapInArrow(_starts(words, percent), "id long, n long, digest binary, start array<long>"), "first-tokens")
    classes = staged(all_docs.filter("n > 0").groupBy("digest").agg(F.min("id").alias("id")), "equal-sets")
    copies = staged(all_docs.select(F.col("id").alias("doc"), "digest").join(classes, "digest").filter("doc > id").select(F.col("doc").alias("id")), "copies")
    holders = staged(_holders(all_docs, copies), "token-holders")

    pairs = staged(_first_pairs(holders, percent), "first-pairs")
    ends = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    links = staged(_linked(pairs, whole_sets(texts, ends, words), percent), "first-links")
    groups = staged(_grouped(links), "similar-groups")
    more = staged(links_between_groups(_undecided(texts, holders, groups, words, percent), groups, percent), "links-across")
    if not more.isEmpty():
        groups = _grouped(links.union(more))

    return (all_docs.select(F.col("id").alias("doc"), "n", "digest").join(classes, "digest", "left").join(groups, "id", "left")
            .select(F.col("doc").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.coalesce("group", "id")).otherwise(F.col("doc")).alias("component_id")))
