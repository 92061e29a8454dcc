"""Finds benchmark items in a corpus, word for word, edited or paraphrased.

1. Pairs of neighbouring words are counted over the whole corpus. A copy that scores
   ``least`` keeps a known number of its item's pairs, whatever the edits, so each
   item may leave its most common ones out and the rarer pairs become its seeds.
2. Where enough seeds of an item lie as close together as a copy's would, the stretch
   of the document around them is cut out. Its length is bounded by the item's.
3. Smith-Waterman alignment of the words scores the stretch: two for a match,
   minus one for a replaced, missing or added word. An item counts as leaked when
   the score is at least ``least`` of what a full copy has.

Items are read in blocks of at most ``block_bytes`` of text, so what is sent to the
executors is bounded however long the benchmark is; each block reads the corpus once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.llm.text import Words, sequence_hash, text_bytes, words

SEED = 2
MATCH, OTHER = 2, -1
_ROWS = 128
#: Words whose seeds are looked up at once, so that memory doesn't grow with a document.
_STEP = 1 << 16


class Items:
    """A block of benchmark items and the places of their pairs of words."""

    def __init__(self, ids: list[int], texts: list[str], least: float):
        data, offsets = text_bytes(pa.array(texts, pa.string()))
        found = words(data, offsets)
        self.ids = np.array(ids, np.int64)
        cuts = np.searchsorted(found.doc, np.arange(len(ids) + 1))
        self.words = [found.hash[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        self.sizes = np.diff(cuts)
        #: Words that a copy can have added, or lack, and still score ``least``.
        self.room = np.floor(MATCH * (1 - least) * self.sizes / -OTHER + 1e-9).astype(np.int64)
        # k matching words in r runs lose at least r - 1 points, so k - r pairs, at least this many, are whole
        whole = np.ceil((MATCH * least - 1) * self.sizes - 1 - 1e-9).astype(np.int64)
        self.needed = np.maximum((whole + 1) // 2, 2)
        self._spare = np.maximum(whole - self.needed, 0)
        hashes, at = _seeds(found)
        self._place(hashes, found.doc[at], at - cuts[found.doc[at]])

    def _place(self, hashes: np.ndarray, item: np.ndarray, at: np.ndarray) -> None:
        order = np.argsort(hashes, kind="stable")
        self._hash, self._item, self._at = hashes[order], item[order], at[order]
        self.seeds = np.unique(self._hash)

    def keep_rare(self, counts: np.ndarray) -> None:
        """Leaves out each item's most common pairs, as many as a copy can spare; ``counts`` are those of ``seeds``."""
        often = counts[np.searchsorted(self.seeds, self._hash)]
        order = np.lexsort((self._at, -often, self._item))
        item = self._item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        kept = order[rank >= self._spare[item]]
        self._place(self._hash[kept], self._item[kept], self._at[kept])

    def places(self, hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, position in the item and position in the text for each pair of equal seeds."""
        lo, hi = np.searchsorted(self._hash, hashes), np.searchsorted(self._hash, hashes, "right")
        many = hi - lo
        own = np.repeat(lo - np.cumsum(many) + many, many) + np.arange(many.sum())
        return self._item[own], self._at[own], np.repeat(at, many)


def _seeds(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all pairs of neighbouring words within a document, and their first word's number."""
    runs = sequence_hash(found.hash, SEED)
    own = np.flatnonzero(found.doc[: len(runs)] == found.doc[SEED - 1:]) if len(runs) else np.zeros(0, np.int64)
    return runs[own], own


def _known(seeds: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash stands in the sorted seeds, and whether it is one of them."""
    where = np.minimum(np.searchsorted(seeds, hashes), len(seeds) - 1)
    return where, seeds[where] == hashes


def align(item: np.ndarray, passage: np.ndarray, from_start: bool = False) -> tuple[int, int, int]:
    """The best local alignment's score and how far it reaches in the item and the passage.

    ``from_start``: only alignments that begin with the first word of both.
    """
    steps = np.arange(len(passage) + 1)
    row = OTHER * steps if from_start else np.zeros(len(passage) + 1, np.int64)
    best, item_end, end = 0, 0, 0
    for n, word in enumerate(item, 1):
        new = row + OTHER if from_start else np.maximum(row + OTHER, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, OTHER))
        new = np.maximum.accumulate(new - OTHER * steps) + OTHER * steps  # words added in the passage
        at = int(new.argmax())
        if new[at] > best:
            best, item_end, end = int(new[at]), n, at
        row = new
    return best, item_end, end


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, Words]]:
    for batch in batches:
        for lo in range(0, batch.num_rows, _ROWS):
            part = batch.slice(lo, _ROWS)
            data, offsets = text_bytes(part.column(1))
            yield part.column(0).to_numpy(), offsets, words(data, offsets)


def _counter(seeds):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(seeds.value), np.int64)
        for _, _, found in _batches(batches):
            where, hit = _known(seeds.value, _seeds(found)[0])
            counts += np.bincount(where[hit], minlength=len(counts))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["seed", "n"])
    return run


def _stretches(known: Items, doc: np.ndarray, item: np.ndarray, begin: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Document, item, first and last word of each stretch that may hold a copy.

    ``begin`` is where the item would start if it were lined up with a seed. Within a
    copy it moves by the words added or missing, so by ``room`` at most.
    """
    order = np.lexsort((begin, item, doc))
    doc, item, begin = doc[order], item[order], begin[order]
    room = known.room[item]
    last = np.arange(len(doc)) + known.needed[item] - 1
    inside = np.minimum(last, len(doc) - 1)
    enough = (last == inside) & (doc[inside] == doc) & (item[inside] == item) & (begin[inside] - begin <= room)
    step = room[enough] + 1
    found = np.unique(np.stack([doc[enough], item[enough], begin[enough] // step * step], 1), axis=0)
    room = known.room[found[:, 1]]
    yield from zip(found[:, 0].tolist(), found[:, 1].tolist(), (found[:, 2] - room).tolist(),
                   (found[:, 2] + known.sizes[found[:, 1]] + 2 * room).tolist(), strict=True)


def _searcher(items, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = items.value
        span = int((known.sizes + known.room).max())
        for ids, offsets, found in _batches(batches):
            hashes, at = _seeds(found)
            _, hit = _known(known.seeds, hashes)
            hashes, at = hashes[hit], at[hit]
            best: dict[tuple[int, int], tuple[float, int, int]] = {}
            bounds = np.searchsorted(found.doc, np.arange(len(ids) + 1))
            for first in range(0, len(found.doc), _STEP):
                part = slice(*np.searchsorted(at, (first, first + _STEP + span)))
                item, item_at, own = known.places(hashes[part], at[part])
                for doc, i, lo, hi in _stretches(known, found.doc[own], item, own - item_at):
                    lo, hi = max(lo, int(bounds[doc])), min(hi, int(bounds[doc + 1]))
                    passage = found.hash[lo:hi]
                    if np.isin(known.words[i], passage).sum() < least * known.sizes[i] - 1e-9:
                        continue
                    score, item_end, end = align(known.words[i], passage)
                    share = score / (MATCH * int(known.sizes[i]))
                    if share >= least and share > best.get((doc, i), (0.0,))[0]:
                        _, _, length = align(known.words[i][:item_end][::-1], passage[:end][::-1], from_start=True)
                        start = lo + end - length
                        best[doc, i] = (share, int(found.start[start] - offsets[doc]), int(found.end[lo + end - 1] - offsets[doc]))
            if best:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[d] for d, _ in best], pa.int64()), pa.array([known.ids[i] for _, i in best], pa.int64()),
                     *(pa.array(x) for x in zip(*best.values(), strict=True))], ["doc", "item", "score", "start_byte", "end_byte"])
    return run


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text", least: float = 0.6,
                         block_bytes: int = 32 << 20) -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns: both ids, ``score`` (1 for a full copy), and the bytes of the
    document from ``start_byte`` to before ``end_byte`` that hold the best match.
    Upper and lower case A-Z are alike. Null and empty texts match nothing, nor do
    items of fewer than three words. A copy has to keep two pairs of neighbouring
    words, which at a ``least`` of 0.6 only those of items of up to ten words can
    lack. Repeated items are each reported.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).filter(
        "item is not null and text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // (block_bytes // 2) + 1
    schema = "doc long, item long, score double, start_byte long, end_byte long"
    results = [spark.createDataFrame([], schema)]
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        known = Items([r["item"] for r in rows], [r["text"] for r in rows], least)
        if not len(known.seeds):
            continue
        found = (texts.mapInArrow(_counter(spark.sparkContext.broadcast(known.seeds)), "seed long, n long")
                 .groupBy("seed").agg(F.sum("n").alias("n")).toArrow())
        counts = np.zeros(len(known.seeds), np.int64)
        counts[found["seed"].to_numpy()] = found["n"].to_numpy()
        known.keep_rare(counts)
        results.append(texts.mapInArrow(_searcher(spark.sparkContext.broadcast(known), least), schema))
    return reduce(DataFrame.unionByName, results).withColumnsRenamed({"doc": id_col, "item": item_col})
