"""Language identification with interpolated Kneser-Ney character models.

One model of four-character sequences is learnt for each language from a bounded
sample of labelled documents. Letters are lower-cased and everything else is one
space. A sequence is a 64-bit key of four 16-bit characters; the keys of each
order lie in an array sorted by hash, with the log-probabilities of all languages
side by side, so one lookup scores a position in every language. The language
with the lowest cross-entropy per character wins.

A text is rejected when even the winner's cross-entropy is far above what that
language's held-back sample texts show. Short texts vary more and are allowed a
larger excess.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 4
UNKNOWN = "und"
_BITS = np.uint64(16)
_PIECE = 1 << 18


def _symbols() -> np.ndarray:
    """The 16-bit symbol of each character up to U+FFFF: its lower case, or 0 if it is no letter."""
    found = np.zeros(0x10000, np.uint16)
    for code in range(0x10000):
        c = chr(code)
        if c.isalpha():
            low = c.lower()
            found[code] = ord(low) if len(low) == 1 and ord(low) < 0x10000 else code
    return found


_SYMBOL = _symbols()


def _hash(keys: np.ndarray) -> np.ndarray:
    """One-to-one, so equal hashes are equal keys."""
    x = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def character_keys(text: str) -> np.ndarray:
    """The key of every position's last four symbols; empty when there is no letter."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = _SYMBOL[np.minimum(codes, 0xFFFF)]
    if len(codes) and codes.max() > 0xFFFF:
        beyond = np.flatnonzero(codes > 0xFFFF)
        symbols[beyond] = [0xFFFF if chr(c).isalpha() else 0 for c in codes[beyond]]
    solid = symbols > 0
    keep = solid.copy()
    keep[1:] |= solid[:-1]  # the first of several spaces
    symbols = symbols[keep].astype(np.uint64)
    if not solid.any():
        return np.zeros(0, np.uint64)
    padded = np.concatenate((np.zeros(ORDER - 1, np.uint64), symbols))
    keys = np.zeros(len(symbols), np.uint64)
    for i in range(ORDER):
        keys = (keys << _BITS) | padded[i: i + len(symbols)]
    return keys


class SortedTable:
    """Rows of numbers by 64-bit key, in one array sorted by the keys' hashes."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashes = _hash(keys)
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], ~np.uint64(0))
        self.values = np.concatenate((values[order], np.zeros((1, values.shape[1]), values.dtype)))
        bits = max(1, int(len(keys)).bit_length() + 1)
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(hashes[order] >> self.shift, np.arange((1 << bits) + 1, dtype=np.uint64)).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row numbers, -1 where a key is missing."""
        hashes = _hash(keys)
        at = self.first[hashes >> self.shift]
        there = self.hashes[at]
        lower = np.flatnonzero(there < hashes)
        while len(lower):
            at[lower] += 1
            lower = lower[self.hashes[at[lower]] < hashes[lower]]
        at[self.hashes[at] != hashes] = -1
        at[at == len(self.hashes) - 1] = -1
        return at


@dataclass
class LanguageModel:
    """Log2 probabilities by order, log2 back-off weights by context length, and rejection bounds."""

    languages: list[str]
    probabilities: list[SortedTable]
    backoffs: list[SortedTable]
    unseen: np.ndarray
    usual: np.ndarray | None = None
    furthest: np.ndarray | None = None

    def bits(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """For every position and language, log2 of the probability of its last symbol."""
        if not order:
            return np.broadcast_to(self.unseen, (len(keys), len(self.languages)))
        mask = np.uint64((1 << (16 * order)) - 1)
        table = self.probabilities[order - 1]
        at = table.find(keys & mask)
        found = table.values[at]
        missing = np.flatnonzero(at < 0)
        if len(missing):
            context = self.backoffs[order - 1]
            held = context.find((keys[missing] & mask) >> _BITS)
            weight = np.where(held[:, None] >= 0, context.values[held], 0)
            found[missing] = weight + self.bits(keys[missing], order - 1)
        return found

    def entropy(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy in bits a character for each text and language, and the texts' lengths."""
        total, length = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        waiting: list[np.ndarray] = []
        rows: list[int] = []

        def score() -> None:
            if not waiting:
                return
            sizes = np.array([len(x) for x in waiting])
            bits = self.bits(np.concatenate(waiting))
            np.add.at(total, rows, np.add.reduceat(bits, np.cumsum(sizes) - sizes, axis=0, dtype=np.float64))
            np.add.at(length, rows, sizes)
            waiting.clear(), rows.clear()

        held = 0
        for row, text in enumerate(texts):
            keys = character_keys(text or "")
            for lo in range(0, len(keys), _PIECE):
                waiting.append(keys[lo: lo + _PIECE])
                rows.append(row)
                held += len(waiting[-1])
                if held >= _PIECE:
                    score()
                    held = 0
        score()
        return -total / np.maximum(length, 1)[:, None], length

    def judge(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score from 0 to 1 and whether the text is rejected."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        entropy, length = self.entropy(texts)
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(texts)), best]
        # the winner's share of the likelihood, over no more characters than a short phrase has
        share = 1 / np.exp2((lowest[:, None] - entropy) * np.minimum(length, 20)[:, None]).sum(axis=1)
        rejected = length == 0
        if self.usual is not None:
            rejected |= self._excess(lowest, length, best) > self.furthest[best]
        return ([self.languages[b] if n else UNKNOWN for b, n in zip(best, length, strict=True)],
                np.where(length > 0, share, 0.0), rejected)

    def _excess(self, entropy: np.ndarray, length: np.ndarray, language: np.ndarray) -> np.ndarray:
        return (entropy - self.usual[language]) / np.sqrt(1 + 50 / np.maximum(length, 1))

    def calibrate(self, texts: list[str], slack: float) -> None:
        """Sets how far above its usual entropy a text may lie: ``slack`` times all but 0.1% of these."""
        entropy, length = self.entropy(texts)
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(texts)), best]
        n = len(self.languages)
        own = [(best == k) & (length > 0) for k in range(n)]
        self.usual = np.array([np.median(lowest[x]) if x.any() else 0.0 for x in own])
        excess = self._excess(lowest, length, best)
        self.furthest = np.array([slack * max(0.5, float(np.quantile(excess[x], 0.999))) if x.any() else np.inf for x in own])


def _grams(table: pd.DataFrame, order: int) -> pd.DataFrame:
    """Continuation counts: how many different symbols stand before each shorter sequence."""
    shorter = (table["key"].to_numpy() & np.uint64((1 << (16 * order)) - 1))
    return pd.DataFrame({"language": table["language"], "key": shorter, "count": 1}).groupby(["language", "key"], as_index=False).sum()


def kneser_ney(counts: pd.DataFrame, languages: list[str]) -> LanguageModel:
    """Models of all languages from counts of four-symbol keys (columns language, key, count)."""
    tables = {ORDER: counts}
    for order in range(ORDER - 1, 0, -1):
        tables[order] = _grams(tables[order + 1], order)
    symbols = max(2, tables[1]["key"].nunique() + 1)
    model = LanguageModel(languages, [], [], np.full(len(languages), -np.log2(symbols), np.float32))
    for order in range(1, ORDER + 1):
        table = tables[order]
        keys = np.unique(table["key"].to_numpy())
        contexts = np.unique(keys >> _BITS)
        lower = np.exp2(model.bits(keys, order - 1))
        value = np.zeros((len(keys), len(languages)))
        backoff = np.zeros((len(contexts), len(languages)))
        context_at = np.searchsorted(contexts, keys >> _BITS)
        for k in range(len(languages)):
            own = table[table["language"] == k]
            count = np.zeros(len(keys))
            count[np.searchsorted(keys, own["key"].to_numpy())] = own["count"]
            once, twice = (count == 1).sum(), (count == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.75
            total = np.bincount(context_at, count, len(contexts))
            kinds = np.bincount(context_at, count > 0, len(contexts))
            weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            value[:, k] = np.maximum(count - discount, 0) / np.maximum(total, 1)[context_at] + weight[context_at] * lower[:, k]
            backoff[:, k] = weight
        model.probabilities.append(SortedTable(keys, np.log2(value).astype(np.float32)))
        model.backoffs.append(SortedTable(contexts, np.log2(backoff).astype(np.float32)))
    return model


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    per_language: int = 2000, slack: float = 2.0) -> LanguageModel:
    """Models from about ``per_language`` documents of each language, drawn evenly by a hash of the id.

    Rows without a language or text are passed over. A fifth of the sample is
    held back to set the rejection bounds. The sample's size bounds what reaches
    the driver: counts of character sequences, and the held-back texts.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter(
        "lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], [], [], np.zeros(0))
    draw = F.pmod(F.xxhash64(F.col("id"), F.lit("draw")), F.lit(1_000_000)) / 1_000_000
    share = F.element_at(F.create_map(*(F.lit(x) for k in languages for x in (k, per_language / sizes[k]))), F.col("lang"))
    number = F.element_at(F.create_map(*(F.lit(x) for i, k in enumerate(languages) for x in (k, i))), F.col("lang"))
    held_back = F.pmod(F.xxhash64(F.col("id"), F.lit("held back")), F.lit(5)) == 0
    drawn = rows.filter(draw < share).select("text", number.alias("language"), held_back.alias("held_back"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            which = batch.column(1).to_numpy()
            texts = batch.column(0)
            for k in np.unique(which):
                keys = [character_keys(texts[int(i)].as_py()) for i in np.flatnonzero(which == k)]
                found, many = np.unique(np.concatenate(keys), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), k, np.int32)), pa.array(found.view(np.int64)), pa.array(many)],
                                                 ["language", "key", "count"])

    learnt = drawn.filter("not held_back").select("text", "language")
    counts = (learnt.mapInArrow(count, "language int, key long, count long").groupBy("language", "key")
              .agg(F.sum("count").alias("count")).toPandas())
    counts["key"] = counts["key"].to_numpy(np.int64).view(np.uint64)
    model = kneser_ney(counts, languages) if len(counts) else LanguageModel([], [], [], np.zeros(0))
    others = [r["text"] for r in drawn.filter("held_back").select("text").toLocalIterator()]
    if others and model.languages:
        model.calibrate(others, slack)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``lang_pred``, ``score`` and ``rejected``.

    Texts that are null or hold no letter are ``und`` with score 0, and rejected.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                language, score, rejected = held.value.judge(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(language, pa.string()), pa.array(score), pa.array(rejected)],
                                                 ["id", "lang_pred", "score", "rejected"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "id long, lang_pred string, score double, rejected boolean").withColumnRenamed("id", id_col))
