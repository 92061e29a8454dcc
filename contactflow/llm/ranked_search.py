"""The best documents of a corpus for each query text, by the words they share.

A rare word counts more than a common one, a repeated word counts with falling
returns, and long documents need more matches (see ``weights`` and ``impacts``).
All of it is integer arithmetic, so equal scores are truly equal.

1. One pass over the corpus keeps, for each document, its length and how often it
   holds each word that occurs in a query. The other words never matter.
2. The counts give every word its weight.
3. Documents are dealt into shards as they lie. Each shard lists, for each word, the
   documents that hold it, highest impact first. The lists of a query are read from
   the top, a block at a time (no random access: NRA). What was read bounds every
   document's score from below, and the last value read in each list bounds what may
   still come. Reading goes on until no other document can reach the best ones and
   these have their final scores.
4. The scores reached in one shard are the ones to beat in the next shard of the
   same task, so most shards are left after their first blocks. Every task hands on
   ``k`` documents for each query, and Spark ranks them.

Queries are read in blocks of at most ``block_bytes`` of text, so what is sent to the
executors is bounded; each block reads the corpus once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactflow.llm.storage import staged
from contactflow.llm.text import Words, text_bytes, words

#: A shard also ends once it has so many list entries.
SHARD_ENTRIES = 1 << 22
FIRST_BLOCK = 256
_ROWS = 256
#: Impacts stay below 2 ** 36: 10 ** 6 for a document times a weight of 1000 * ln(10 ** 28) at most.
_IMPACT_BITS = 36

# Words are runs of ASCII letters, digits and anything outside ASCII; all else is a gap.
_GAPS = np.arange(256, dtype=np.uint8)
_GAPS[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


def _terms(column: pa.Array) -> Words:
    data, offsets = text_bytes(column)
    return words(_GAPS[data], offsets)


class Queries:
    """A block of query texts as numbers of the distinct words they hold."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        found = _terms(pa.array(texts, pa.string()))
        self.ids = ids
        self.vocabulary, term = np.unique(found.hash, return_inverse=True)
        cuts = np.searchsorted(found.doc, np.arange(len(ids) + 1))
        self.terms = [np.unique(term[a:b], return_counts=True) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _counter(vocabulary):
    """For each document: its number of words, and the query words in it with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            for lo in range(0, batch.num_rows, _ROWS):
                part = batch.slice(lo, _ROWS)
                found = _terms(part.column(1))
                at = np.minimum(np.searchsorted(known, found.hash), len(known) - 1)
                hit = known[at] == found.hash
                held, times = np.unique(found.doc[hit] * len(known) + at[hit], return_counts=True)
                ends = np.searchsorted(held, np.arange(part.num_rows + 1) * len(known)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.bincount(found.doc, minlength=part.num_rows), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(held % len(known), pa.int32())),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(times, pa.int32()))], ["doc", "n", "terms", "times"])
    return run


def weights(holders: np.ndarray, docs: int) -> np.ndarray:
    """A word's weight from the number of documents that hold it: 0 when nearly all do."""
    return np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * int(n) + 1))) for n in holders], np.int64)


def impacts(times: np.ndarray, n: np.ndarray, docs: int, total: int) -> np.ndarray:
    """What ``times`` occurrences are worth in documents of ``n`` words; the mean length is total / docs."""
    length = 100 - 25 + 25 * n * docs // total
    return 1_000_000_000 * times // (1000 * times + 12 * length)


class Shard:
    """Lists of documents by word, highest impact first."""

    def __init__(self, docs: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int):
        self.docs = docs
        order = np.argsort((term.astype(np.int64) << _IMPACT_BITS) - impact, kind="stable")
        self._doc, self._impact = doc[order], impact[order]
        self._at = np.searchsorted(term[order], np.arange(n_terms + 1))

    def lists(self, terms: np.ndarray, times: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        cuts = [(slice(self._at[t], self._at[t + 1]), q) for t, q in zip(terms, times, strict=True)]
        return [(self._doc[cut], self._impact[cut] * q) for cut, q in cuts if cut.start < cut.stop]


def best_of_lists(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Documents with their final scores, among them the ``k`` best of at least ``least`` and all that tie with these."""
    lower = np.zeros(n_docs, np.int64)
    seen = np.zeros((len(lists), n_docs), bool)
    left = np.array([scores[0] for _, scores in lists], np.int64)  # the most that each list can still add
    at, step = 0, FIRST_BLOCK
    # until no document outside those seen can be among the best
    while left.sum() >= least:
        for i, (docs, scores) in enumerate(lists):
            part = docs[at: at + step]
            lower[part] += scores[at: at + step]
            seen[i, part] = True
            left[i] = scores[at + step - 1] if at + step < len(docs) else 0
        at, step = at + step, 2 * step
        if n_docs > k:
            least = max(least, int(np.partition(lower, n_docs - k)[n_docs - k]))
    own = np.flatnonzero((lower > 0) & (lower + left.sum() >= least))
    # until the scores of all that can still be among the best are final
    while True:
        upper = lower[own] + left @ ~seen[:, own]
        if len(own) > k:
            least = max(least, int(np.partition(lower[own], len(own) - k)[len(own) - k]))
        own, upper = own[upper >= least], upper[upper >= least]
        if np.array_equal(upper, lower[own]):
            return own, upper
        wanted = np.zeros(n_docs, bool)
        wanted[own] = True
        for i, (docs, scores) in enumerate(lists):
            if left[i]:
                part = docs[at: at + step]
                hit = wanted[part]
                lower[part[hit]] += scores[at: at + step][hit]
                seen[i, part[hit]] = True
                left[i] = scores[at + step - 1] if at + step < len(docs) else 0
        at, step = at + step, 2 * step


def _shards(batches: Iterator[pa.RecordBatch], weight: np.ndarray, docs: int, total: int, shard_docs: int) -> Iterator[Shard]:
    parts: list[tuple[np.ndarray, ...]] = []

    def shard() -> Shard:
        ids, doc, term, impact = (np.concatenate(x) for x in zip(*parts, strict=True))
        return Shard(ids, doc, term, impact, len(weight))

    held = entries = 0
    for batch in batches:
        n, many = batch.column(1).to_numpy(), batch.column(2).value_lengths().to_numpy()
        term, times = (batch.column(i).flatten().to_numpy() for i in (2, 3))
        impact = weight[term] * impacts(times.astype(np.int64), np.repeat(n, many), docs, total)
        worth = impact > 0
        parts.append((batch.column(0).to_numpy(), np.repeat(np.arange(held, held + len(n)), many)[worth], term[worth], impact[worth]))
        held, entries = held + len(n), entries + len(term)
        if held >= shard_docs or entries >= SHARD_ENTRIES:
            yield shard()
            parts.clear()
            held = entries = 0
    if parts:
        yield shard()


def _ranker(queries, weight: np.ndarray, docs: int, total: int, k: int, shard_docs: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = queries.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(known.ids)
        for shard in _shards(batches, weight, docs, total, shard_docs):
            for q, (terms, times) in enumerate(known.terms):
                lists = shard.lists(terms, times)
                if not lists:
                    continue
                ids, scores = best[q]
                own, new = best_of_lists(lists, len(shard.docs), k, int(scores[-1]) if len(scores) == k else 1)
                ids, scores = np.concatenate((ids, shard.docs[own])), np.concatenate((scores, new))
                order = np.lexsort((ids, -scores))[:k]
                best[q] = ids[order], scores[order]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(known.ids, np.int64), [len(ids) for ids, _ in best])),
             *(pa.array(np.concatenate([pair[i] for pair in best] or [np.zeros(0, np.int64)])) for i in (0, 1))], ["query", "doc", "score"])
    return run


def search(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id",
           query_text_col: str = "text", k: int = 20, block_bytes: int = 8 << 20, shard_docs: int = 1 << 15) -> DataFrame:
    """The ``k`` best documents for each query: both ids, ``rank`` from 1 and ``score``.

    Documents without any word of a query are no answers, so a query can have fewer
    than ``k``, or none. Equal scores rank by document id. A-Z is read as a-z. Null
    and empty texts hold no words. Both ids are bigints, the documents' unique; of
    queries with the same id, the one whose text sorts first counts. Other columns
    are ignored. Empty tables give an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    asked = (queries.select(F.col(query_col).cast("long").alias("query"), F.col(query_text_col).alias("text"))
             .filter("query is not null and text is not null").groupBy("query").agg(F.min("text").alias("text")))
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (block_bytes // 2) + 1
    found = [spark.createDataFrame([], "query long, doc long, score long")]
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).collect()
        known = Queries([r["query"] for r in rows], [r["text"] for r in rows])
        if not len(known.vocabulary):
            continue
        counted = staged(texts.mapInArrow(_counter(spark.sparkContext.broadcast(known.vocabulary)),
                                          "doc long, n long, terms array<int>, times array<int>"), "query-words")
        n_docs, total = counted.filter("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
        if not n_docs:
            continue
        holders = np.zeros(len(known.vocabulary), np.int64)
        for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row for each query word at most
            holders[row["term"]] = row["count"]
        found.append(counted.mapInArrow(_ranker(spark.sparkContext.broadcast(known), weights(holders, n_docs), n_docs, total, k, shard_docs),
                                        "query long, doc long, score long"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))
    return (reduce(DataFrame.unionByName, found).withColumn("rank", rank).filter(F.col("rank") <= k)
            .select(F.col("query").alias(query_col), "rank", F.col("doc").alias(id_col), "score"))
