"""Links between groups of similar documents, decided on whole token sets.

Two documents are linked when their sets have a Jaccard similarity of at least
``percent`` / 100. Links inside a group are known; this finds what joins groups:

1. Tokens that one group alone holds can't link two groups. Counting the others rules
   most documents out.
2. Linked documents have one of their rarest such tokens in common. Every token names a
   family, by the first of its holders in hash order, so the thousands of tokens that a
   large family of edited copies has in common name very few.
3. Families are compared in blocks, by products of 0/1 matrices. A pair of documents never
   becomes a row: a large family costs a row for each document and block, and
   each block returns no more links than it has documents.

Nothing is capped or sampled, and no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.llm.storage import staged

#: Half a block holds about so many documents and tokens at most.
DOCUMENTS, TOKENS = 1024, 1 << 20
#: Tokens with more holders in a block are counted by matrix products, so many at once.
FREQUENT, WIDTH = 32, 2048


def _overlaps(sizes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """How many tokens each two sets have in common; ``tokens`` has the sets one after the other."""
    m = len(sizes)
    _, code, times = np.unique(tokens, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(m), sizes)
    order = np.argsort(code, kind="stable")
    code, row = code[order], row[order]
    often = times[code] > FREQUENT
    common = np.zeros(m * m, np.float32)
    rare_code, rare_row = code[~often], row[~often]
    for step in range(1, FREQUENT):
        same = rare_code[step:] == rare_code[:-step]
        if not same.any():
            break
        np.add.at(common, rare_row[:-step][same] * m + rare_row[step:][same], 1)
    common = common.reshape(m, m)
    common += common.T.copy()
    column, row = np.unique(code[often], return_inverse=True)[1], row[often]
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, WIDTH):
        part = slice(*np.searchsorted(column, [lo, lo + WIDTH]))
        held = np.zeros((m, WIDTH), np.float32)
        held[row[part], column[part] - lo] = 1
        common += held @ held.T
    return common


def _spanning(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect all that ``linked`` connects, fewer than there are documents."""
    waiting = linked.any(axis=1)
    for first in np.flatnonzero(waiting):
        reached = [first] if waiting[first] else []
        waiting[first] = False
        while reached:
            at = reached.pop()
            found = np.flatnonzero(linked[at] & waiting)
            waiting[found] = False
            reached.extend(found)
            yield from ((at, other) for other in found)


def _block_links(percent: int):
    def run(block: pa.Table) -> pa.Table:
        ids, group, n = (block.column(c).to_numpy() for c in ("id", "group", "n"))
        own = block.column("own").combine_chunks()
        common = _overlaps(own.value_lengths().to_numpy(), own.flatten().to_numpy())
        linked = ((100 + percent) * common.astype(np.int64) >= percent * (n[:, None] + n)) & (group[:, None] != group)
        links = np.array(list(_spanning(linked)), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links].min(axis=1), "b": ids[links].max(axis=1)})
    return run


def links_between_groups(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all documents of different groups that links connect.

    ``sets`` has ``id`` and ``tokens``, each token once; ``groups`` has ``id`` and ``group``,
    the smallest id in it. A document without a group is one of its own. Repeated rows count once.
    """
    grouped = sets.join(groups, "id", "left").select("id", F.coalesce("group", "id").alias("group"), F.size("tokens").cast("long").alias("n"), "tokens")
    cells = grouped.select("id", "group", "n", F.explode("tokens").alias("token"))
    shared = (cells.groupBy("token").agg(F.min("group").alias("lo"), F.max("group").alias("hi"), F.min("n").alias("smallest"),
                                         F.count(F.lit(1)).alias("holders"), F.min(F.xxhash64("id")).alias("family"))
              .filter("lo < hi").drop("lo", "hi"))
    # what all other groups hold of a document bounds what one of them holds, and so the size of a partner
    least = f"cast(ceil({percent} * n / 100) as int)"
    open_docs = staged(cells.join(shared, "token").groupBy("id", "group", "n")
                       .agg(F.array_sort(F.collect_set(F.struct("holders", "token", "family"))).alias("rare"), F.min("smallest").alias("smallest"))
                       .withColumn("largest", F.floor(F.size("rare") * (100 + percent) / percent) - F.col("n"))
                       .filter((F.size("rare") >= F.expr(least)) & (F.col("largest") >= F.col("smallest")) & (100 * F.col("largest") >= percent * F.col("n")))
                       .select("id", "group", "n", F.col("rare.token").alias("own"),
                               F.array_distinct(F.expr(f"slice(rare.family, 1, size(rare) - {least} + 1)")).alias("families")), "open-documents")
    members = open_docs.select("id", "group", F.size("own").alias("held"), F.explode("families").alias("family"))
    # each two parts of a family make a block
    parts = (members.groupBy("family").agg(F.min("group").alias("lo"), F.max("group").alias("hi"), F.count(F.lit(1)).alias("many"), F.sum("held").alias("cells"))
             .filter("lo < hi").select("family", F.ceil(F.greatest(F.col("many") / DOCUMENTS, F.col("cells") / TOKENS)).alias("parts")))
    part = F.pmod(F.xxhash64("id", "family"), "parts")
    others = F.when(F.col("parts") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), F.col("part")))
    blocks = (members.join(parts, "family").withColumn("part", part).select("id", "family", "part", F.explode(others).alias("other"))
              .select("id", "family", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y")))
    return (blocks.join(open_docs.drop("families"), "id").groupBy("family", "x", "y")
            .applyInArrow(_block_links(percent), "a long, b long").distinct())
