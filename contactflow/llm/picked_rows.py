"""Picks a few rows of a large table where they lie, instead of shuffling the table for a join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.llm.text import shingle_sets


def marked(rows: DataFrame, ids: DataFrame, keep: bool = True, then=iter, schema=None, key: str = "id") -> DataFrame:
    """Rows whose ``key`` may be in ``ids``, found where they lie; without ``keep``, the rows surely not in it.

    ``then`` turns the batches of these rows into ones of ``schema``, in the same Python process.

    A bitmap of hashed ids, 32 MB at most however many there are, goes to every
    task. A few percent of other rows look like members, more in a corpus that
    fills the bitmap, so callers settle membership by a join.
    """
    bits = min(1 << 28, 1 << max(20, (16 * ids.count()).bit_length()))
    place = F.pmod(F.xxhash64(key), F.lit(bits))
    parts = (ids.select(F.bitmap_bucket_number(place + 1).alias("part"), F.bitmap_bit_position(place + 1).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    bitmap = np.zeros(bits // 8, np.uint8)
    for part in parts:
        found = np.frombuffer(part["bits"], np.uint8)
        at = (part["part"] - 1) * len(found)
        bitmap[at: at + len(found)] = found
    held = rows.sparkSession.sparkContext.broadcast(bitmap)

    def found_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(batch.num_columns - 1).to_numpy()
            member = (held.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
            yield batch.select(range(batch.num_columns - 1)).filter(pa.array(member == keep))

    return rows.withColumn("place", place).mapInArrow(lambda batches: then(found_in(batches)), schema or rows.schema)


def without(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose id is not in ``ids``; if these are few, nearly all rows stay where they lie."""
    return marked(rows, ids, keep=False).unionByName(marked(rows, ids).join(ids, "id", "left_anti"))


def whole_sets(texts: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """Whole shingle sets of the documents in ``ids`` and of a few others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                sets = list(shingle_sets(part.column(1), words))
                ends = np.concatenate(([0], np.cumsum([len(x) for x in sets]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets)))], ["id", "tokens"])

    return marked(texts, ids, then=run, schema="id long, tokens array<long>")
