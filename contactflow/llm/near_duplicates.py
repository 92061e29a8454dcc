"""Near-duplicate documents by bottom-k sketches, verified on whole shingle sets.

Two documents are linked when the sets of their word shingles have a Jaccard
similarity of at least ``percent`` / 100; linked documents form groups,
transitively. The work goes in these steps:

1. One hash function maps every shingle to 64 bits. A document's sketch is the
   ``k`` smallest of its hashes. Documents with equal sets (by a 128-bit digest
   of the whole set) are one class from here on, so thousands of copies cost one.
2. Inverted lists of the retained values show which classes overlap. A list is
   never turned into pairs: each list names one hub, the member whose values are
   most widely shared, and every member is compared with the hub alone. The
   original of a large family of edited copies is such a hub.
3. The ``k`` smallest values of two joined sketches estimate the similarity of
   the pair and drop hopeless ones, with a margin of ``MARGIN`` standard errors.
   The rest is decided exactly, on the whole sets.
4. Members that a hub does not link may still be linked to each other. Classes
   whose sketch largely occurs in other groups are compared exactly on whole sets
   (``group_links``).

Nothing is capped or sampled. Every join is on a shingle or a document id, so
Spark can split a hot key.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.llm.group_links import links_between_groups
from contactflow.llm.picked_rows import marked, whole_sets, without
from contactflow.llm.storage import staged
from contactflow.llm.text import shingle_sets
from contactflow.operators.components import connected_components

MARGIN = 4.5


def _sketcher(words: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, sketches = [], [], []
            for own in shingle_sets(batch.column(1), words):
                sizes.append(len(own))
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                sketches.append(own[:k])
            at = np.concatenate(([0], np.cumsum([len(x) for x in sketches]))).astype(np.int32)
            values = np.concatenate(sketches) if sketches else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(at), pa.array(values))], ["id", "n", "digest", "sketch"])
    return run


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    shared = F.size(F.array_intersect("sa", "sb")).cast("long")
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("tokens").alias("sa")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("tokens").alias("sb")), "b")
            .withColumn("shared", shared)
            .filter(100 * F.col("shared") >= percent * (F.size("sa") + F.size("sb") - F.col("shared")))
            .select("a", "b"))


def _groups(links: DataFrame) -> DataFrame:
    """``id`` and ``group`` (its smallest member) of everything that a link touches."""
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("key")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("key"))).distinct()
    return connected_components(ends.select("node").distinct(), ends).select(
        F.col("node").alias("id"), F.col("label").alias("group"))


def _hub_pairs(lists: DataFrame) -> DataFrame:
    """Every member of an inverted list paired with the list's hub."""
    weight = lists.groupBy("id").agg(F.sum(F.log("members")).alias("weight"))
    hubs = (lists.join(weight, "id").groupBy("value")
            .agg(F.max(F.struct("weight", -F.col("id"))).alias("hub"))
            .select("value", (-F.col("hub.col2")).alias("hub")))
    pairs = lists.join(hubs, "value").filter(F.col("id") != F.col("hub"))
    return pairs.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()


def _estimated(pairs: DataFrame, sketched: DataFrame, percent: int, k: int) -> DataFrame:
    """Pairs whose sizes and joined sketches do not rule the similarity out."""
    sizes = sketched.select("id", "n")
    alike = staged(pairs.join(sizes.toDF("a", "na"), "a").join(sizes.toDF("b", "nb"), "b")
                   .filter(100 * F.least("na", "nb") >= percent * F.greatest("na", "nb")).select("a", "b"), "pairs-of-like-size")
    sketches = marked(sketched.select("id", "sketch"), _ends(alike))
    joined = F.slice(F.array_sort(F.array_union("ka", "kb")), 1, k)
    share = F.size(F.array_intersect(F.array_intersect("u", "ka"), "kb")) / F.size("u")
    p = percent / 100
    return (alike.join(sketches.toDF("a", "ka"), "a").join(sketches.toDF("b", "kb"), "b")
            .withColumn("u", joined)
            .filter(share >= p - MARGIN * math.sqrt(p * (1 - p) / k))
            .select("a", "b"))


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("id")).union(pairs.select(F.col("b").alias("id"))).distinct()


def _across_groups(texts: DataFrame, lists: DataFrame, sketched: DataFrame, groups: DataFrame,
                   words: int, percent: int, k: int) -> DataFrame:
    """Links between different groups that no hub has shown."""
    p = percent / 100
    least = p - MARGIN * math.sqrt(p * (1 - p) / k)
    named = lists.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    spread = named.groupBy("value").agg(F.min("group").alias("lo"), F.max("group").alias("hi")).filter("lo < hi")
    open_ids = staged(named.join(spread, "value", "left_semi").groupBy("id").agg(F.count(F.lit(1)).alias("open"))
                      .join(sketched.select("id", "n"), "id")
                      .filter(F.col("open") >= least * F.least("n", F.lit(k))).select("id"), "open-ids")
    sets = staged(whole_sets(texts, open_ids, words).join(open_ids, "id", "left_semi"), "open-sets")
    return links_between_groups(sets, groups, percent)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 75, k: int = 64) -> DataFrame:
    """Per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    ``docs`` needs a unique bigint id; its other columns are ignored. A-Z is
    read as a-z. A document with fewer than ``words`` words has one shingle of
    all of them. Null, empty and white-space texts have none and stay alone.
    ``component_id`` is the smallest id in the document's group, and ``kept``
    tells whether that is the document itself. An empty table gives an empty
    result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = staged(texts.mapInArrow(_sketcher(words, k), "id long, n long, digest binary, sketch array<long>"), "sketches")
    classes = staged(sketched.filter("n > 0").groupBy("digest").agg(F.min("id").alias("first")), "set-classes")
    copies = staged(sketched.select("id", "digest").join(classes, "digest").filter("id > first").select("id"), "copies")
    values = without(sketched.select("id", "sketch"), copies).select("id", F.explode("sketch").alias("value"))
    repeated = values.groupBy("value").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    lists = staged(values.join(repeated, "value"), "inverted-lists")

    pairs = staged(_estimated(_hub_pairs(lists), sketched, percent, k), "candidates")
    links = staged(_verified(pairs, whole_sets(texts, _ends(pairs), words), percent), "links")
    groups = staged(_groups(links), "groups")
    more = staged(_across_groups(texts, lists, sketched, groups, words, percent, k), "more-links")
    if not more.isEmpty():
        groups = _groups(links.unionByName(more))

    return (sketched.select("id", "n", "digest").join(classes, "digest", "left")
            .withColumn("first", F.coalesce(F.when(F.col("n") > 0, F.col("first")), "id"))
            .join(groups.select(F.col("id").alias("first"), "group"), "first", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("group", "first").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
