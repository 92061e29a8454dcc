"""Removes passages that already occurred earlier in the corpus, byte for byte.

A byte goes when some string of ``length`` bytes covers it that also starts
earlier: in a document with a smaller id, or earlier in the same one. Texts are
judged as UTF-8 bytes on the input, and no match crosses documents.

Suffix arrays find the repeats. One array over the whole corpus would not fit a
machine, so every window of ``length`` bytes is sent to a shard by its content,
and equal windows meet in one shard:

1. The anchor of a window is its k-gram with the smallest hash. Neighbouring
   windows mostly share theirs and form a segment. Segments travel as digests, a
   few bytes each, packed by shard; segments that are equal as a whole are
   settled there, since all windows of a later copy have an earlier equal.
2. Where one anchor has different segments, the first copy of each is fetched
   from its document. A shard's segments are joined to one string whose suffixes
   are sorted by induced sorting, and the permuted common prefixes tell which
   windows are equal; all but the earliest are repeats.
3. The repeats are brought back to their documents and cut out.

A passage in a third of all documents costs one segment for each map task,
because copies are settled before the shuffle. The ends of such a passage differ
from document to document around one anchor; ``_crowded_anchors`` finds these
anchors on a sample, and their windows are dealt out one by one by their own
first and last bytes. That only steers where windows meet: every window is
compared in any case.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.llm.storage import staged
from contactflow.llm.suffix_array import permuted_common_prefixes, suffix_array
from contactflow.llm.text import RunHashes, mix, text_bytes
from contactflow.session import shuffle_partitions

GRAM = 24
SLICE = 1 << 19
_AT = np.uint64((1 << 20) - 1)
_STEP = np.uint64(0x9FB21C651E98DF25)

SEGMENT = np.dtype([("anchor", "u8"), ("digest", "u8"), ("doc", "i8"), ("start", "i8"), ("count", "i8")])


def _segments_of(data: np.ndarray, ends: np.ndarray, length: int, crowded: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, digest, first window and number of windows of each segment in a slice."""
    n, gram = len(data), min(GRAM, length)
    digest = RunHashes(data)
    grams = digest.grams(gram)
    keys = (grams & ~_AT) | np.arange(len(grams), dtype=np.uint64)
    width, many = length - gram + 1, n - length + 1
    blocks = np.full((len(keys) // width + 2, width), ~np.uint64(0))
    blocks.ravel()[: len(keys)] = keys
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:many]
    behind = np.minimum.accumulate(blocks, axis=1).ravel()[width - 1: width - 1 + many]
    anchor_at = (np.minimum(ahead, behind) & _AT).astype(np.int64)
    whole = np.ones(many, bool)  # windows that do not run over a document's end
    for end in ends:
        whole[max(0, end - length + 1): end] = False
    cut = np.flatnonzero((anchor_at[1:] != anchor_at[:-1]) | (whole[1:] != whole[:-1])) + 1
    start = np.concatenate(([0], cut))
    stop = np.concatenate((cut, [many]))
    start, stop = start[whole[start]], stop[whole[start]]
    anchor = grams[anchor_at[start]]
    if len(crowded) and (hot := np.isin(anchor, crowded)).any():
        runs = (stop - start)[hot]
        own = np.repeat(start[hot] - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
        ends_of = mix(digest(own, own + gram) * _STEP + digest(own + length - gram, own + length))
        anchor = np.concatenate((anchor[~hot], ends_of))
        start, stop = np.concatenate((start[~hot], own)), np.concatenate((stop[~hot], own + 1))
    return anchor, mix(digest(start, stop + length - 1) ^ (stop - start).astype(np.uint64) * _STEP), start, stop - start


def _segments(ids: np.ndarray, column: pa.Array, length: int, crowded: np.ndarray) -> np.ndarray:
    """All segments of a batch of documents."""
    data, offsets = text_bytes(column)
    found, row = [], 0
    while row < len(ids):
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE, "right")) - 1)
        upto = min(upto, len(ids))
        lo, end = int(offsets[row]), int(offsets[upto])
        while end - lo >= length:  # a long document takes several slices; each window lies in one
            hi = min(end, lo + SLICE + length - 1)
            ends = offsets[row + 1: upto + 1] - lo if hi == end else np.zeros(0, np.int64)
            anchor, digest, start, count = _segments_of(data[lo:hi], ends, length, crowded)
            part = np.empty(len(anchor), SEGMENT)
            doc = np.searchsorted(offsets, start + lo, "right") - 1
            part["anchor"], part["digest"], part["count"] = anchor, digest, count
            part["doc"], part["start"] = ids[doc], start + lo - offsets[doc]
            found.append(part)
            if hi == end:
                break
            lo = hi - length + 1
        row = upto
    return np.concatenate(found) if found else np.empty(0, SEGMENT)


def _later_copies(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by anchor, digest and place, and which in that order are not the first of their kind."""
    order = np.lexsort((segments["start"], segments["doc"], segments["digest"], segments["anchor"]))
    anchor, digest = segments["anchor"][order], segments["digest"][order]
    return order, np.concatenate(([False], (anchor[1:] == anchor[:-1]) & (digest[1:] == digest[:-1])))[: len(order)]


def _packed(shard: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each shard, holding its part of every column as bytes."""
    order = np.argsort(shard, kind="stable")
    names, first = np.unique(shard[order], return_index=True)
    cuts = np.append(first, len(order))
    parts = {k: v[order] for k, v in columns.items()}
    return pa.RecordBatch.from_arrays(
        [pa.array(names.astype(np.int32))] + [
            pa.array([v[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()) for v in parts.values()],
        ["shard", *parts])


def _unpacked(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


PACKED = "shard int, anchor binary, digest binary, doc binary, start binary, count binary"
PLACES = "doc long, start long, count long, anchor long"


def _digester(length: int, shards: int, crowded: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segments = _segments(batch.column(0).to_numpy(), batch.column(1), length, crowded)
            order, later = _later_copies(segments)
            # a settled copy only passes through, as digest 0 and in any shard
            segments["digest"][order[later]] = 0
            shard = np.where(segments["digest"] == 0, segments["start"] // length + segments["doc"],
                             (segments["anchor"] >> np.uint64(8)).astype(np.int64)) % shards
            segments["anchor"][segments["digest"] == 0] = 0
            yield _packed(shard, {k: segments[k] for k in SEGMENT.names})
    return run


def _places(segments: np.ndarray, asked: np.ndarray) -> pa.Table:
    return pa.table({"doc": segments["doc"], "start": segments["start"], "count": segments["count"],
                     "anchor": pa.array(segments["anchor"].view(np.int64), mask=~asked)})


def _settle(table: pa.Table) -> pa.Table:
    """Later copies of whole segments, and (with their anchor) those to be compared in full."""
    columns = [_unpacked(table, k, SEGMENT[k]) for k in SEGMENT.names]
    segments = np.empty(len(columns[0]), SEGMENT)
    for k, v in zip(SEGMENT.names, columns, strict=True):
        segments[k] = v
    settled = segments[segments["digest"] == 0]
    segments = segments[segments["digest"] != 0]
    order, later = _later_copies(segments)
    segments = segments[order]
    firsts = segments[~later]
    same = firsts["anchor"][1:] == firsts["anchor"][:-1]
    contested = firsts[np.concatenate((same, [False])) | np.concatenate(([False], same))] if len(firsts) else firsts
    found = np.concatenate((settled, segments[later], contested))
    return _places(found, np.arange(len(found)) >= len(found) - len(contested))


def _fetcher(length: int, shards: int):
    """Cuts the segments to compare out of their texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            asked = batch.column(2)
            each = asked.flatten()
            rows = np.repeat(np.arange(batch.num_rows), np.diff(asked.offsets.to_numpy()))
            start, count, anchor = (each.field(i).to_numpy() for i in range(3))
            shard = (anchor.view(np.uint64) >> np.uint64(8)).astype(np.int64) % shards
            order = np.argsort(shard, kind="stable")
            start, count, rows, shard = start[order], count[order], rows[order], shard[order]
            at, size = offsets[rows] + start, count + length - 1
            texts = data[np.repeat(at - np.cumsum(size) + size, size) + np.arange(size.sum())]
            names, first = np.unique(shard, return_index=True)
            cuts, text_cuts = np.append(first, len(shard)), np.concatenate(([0], np.cumsum(size)))
            packed = _packed(shard, {"doc": batch.column(0).to_numpy()[rows], "start": start, "count": count})
            text = pa.array([texts[text_cuts[a]: text_cuts[b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())
            yield packed.append_column("text", text)
    return run


def _repeats(length: int):
    """Windows of a shard's segments that also start earlier, by its suffix array."""
    def run(table: pa.Table) -> pa.Table:
        doc, start, count = (_unpacked(table, k, np.int64) for k in ("doc", "start", "count"))
        text = _unpacked(table, "text", np.uint8)
        size = count + length - 1
        # symbols: 0 ends the string, 1 ends a segment, others are bytes
        string = np.ones(len(text) + len(size) + 1, np.uint16)
        begin = np.cumsum(size + 1) - size - 1
        string[np.arange(len(text)) + np.repeat(np.arange(len(size)), size)] = text.astype(np.uint16) + 2
        string[-1] = 0
        array = suffix_array(string)
        shared = permuted_common_prefixes(string, array)
        group = np.cumsum(shared[array] < length)
        segment = np.full(len(string), -1, np.int32)
        windows = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
        segment[windows] = np.repeat(np.arange(len(count)), count)
        in_window = segment[array] >= 0
        array, group = array[in_window], group[in_window]
        repeated = np.concatenate(([False], group[1:] == group[:-1]))
        repeated |= np.append(repeated[1:], False)
        array, group = array[repeated], group[repeated]
        own = segment[array]
        place = start[own] + array - begin[own]
        order = np.lexsort((place, doc[own], group))
        group, own, place = group[order], own[order], place[order]
        later = np.concatenate(([False], group[1:] == group[:-1]))[: len(group)]
        own_doc, place = doc[own[later]], place[later]
        order = np.lexsort((place, own_doc))
        own_doc, place = own_doc[order], place[order]
        new = np.flatnonzero(np.concatenate(([True], (own_doc[1:] != own_doc[:-1]) | (place[1:] != place[:-1] + 1)))[: len(place)])
        return pa.table({"doc": own_doc[new], "start": place[new], "count": np.diff(np.append(new, len(place)))})
    return run


def _cutter(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            found = batch.column(2)
            places, at = found.flatten(), found.offsets.to_numpy()
            start, count = places.field(0).to_numpy(), places.field(1).to_numpy()
            removed, spans, kept = [], [], []
            for row in range(batch.num_rows):
                text = data[offsets[row]: offsets[row + 1]]
                lo, hi = at[row] - at[0], at[row + 1] - at[0]
                if lo == hi:
                    removed.append(0), spans.append(0), kept.append(text.tobytes())
                    continue
                depth = np.zeros(len(text) + 1, np.int64)
                np.add.at(depth, start[lo:hi], 1)
                np.add.at(depth, start[lo:hi] + count[lo:hi] + length - 1, -1)
                gone = np.cumsum(depth[:-1]) > 0
                removed.append(int(gone.sum()))
                spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                kept.append(text[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string()), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_bytes"])
    return run


def _crowded_anchors(texts: DataFrame, length: int, probe: float, share: float) -> np.ndarray:
    """Anchors around which more than ``share`` of the probed documents differ; at most segments / share of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segments = _segments(batch.column(0).to_numpy(), batch.column(1), length, np.zeros(0, np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(segments[k].view(np.int64)) for k in ("anchor", "digest")], ["anchor", "digest"])
    probed = texts.sample(probe, seed=7)
    least = max(30, share * probed.select("id").count())
    found = (probed.mapInArrow(run, "anchor long, digest long").distinct().groupBy("anchor").count()
             .filter(F.col("count") > least).select("anchor").toPandas())
    return found["anchor"].to_numpy(np.int64).view(np.uint64)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100,
                           probe: float = 0.02, share: float = 0.02) -> DataFrame:
    """Per document: its id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept_bytes``.

    ``docs`` needs a unique bigint id; other columns are ignored. Null texts
    count as empty. ``n_spans`` is the number of maximal removed runs,
    ``kept_bytes`` what is left, joined; a cut may fall inside a character.
    ``probe`` and ``share`` only steer how crowded places are dealt out.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    shards = 2 * shuffle_partitions(spark)
    crowded = _crowded_anchors(texts, length, probe, share)
    places = staged(texts.mapInArrow(_digester(length, shards, crowded), PACKED)
                    .groupBy("shard").applyInArrow(_settle, PLACES), "segments")
    asked = (places.filter("anchor is not null").groupBy(F.col("doc").alias("id"))
             .agg(F.collect_list(F.struct("start", "count", "anchor")).alias("asked")))
    compared = (texts.join(asked, "id").select("id", "text", "asked")
                .mapInArrow(_fetcher(length, shards), "shard int, doc binary, start binary, count binary, text binary")
                .groupBy("shard").applyInArrow(_repeats(length), "doc long, start long, count long"))
    repeats = (places.filter("anchor is null").select("doc", "start", "count").unionByName(compared)
               .groupBy(F.col("doc").alias("id")).agg(F.collect_list(F.struct("start", "count")).alias("repeats")))
    empty = F.array().cast("array<struct<start:bigint,count:bigint>>")
    return (texts.join(repeats, "id", "left").select("id", "text", F.coalesce("repeats", empty).alias("repeats"))
            .mapInArrow(_cutter(length), "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_bytes binary")
            .withColumnRenamed("id", id_col))
