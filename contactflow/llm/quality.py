"""Quality rules for documents, run as a short-circuit cascade.

Every document gets a few base counts over its whole text. Documents that pass
the base rule then meet further rules, each of which may reject. Rules differ in
cost and in how much they reject, so both are measured on a sample, and the rules
run in the order of rejections per second, each counted on what the rules before
it leave over. A document leaves the cascade at its first rejection, and later
rules never see its text. The order changes the cost, never a verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.llm.text import RunHashes, Words, mix, sequence_hash, text_bytes, words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
_SLICE = 1 << 20


def _table(characters: str) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters.encode())] = True
    return found


_IS_SYMBOL, _IS_SPACE = _table(SYMBOLS), _table(" \t\n\v\f\r")


class Texts:
    """Some documents and what the rules have counted in them so far."""

    def __init__(self, column: pa.Array):
        self.column = column
        self.data, self.offsets = text_bytes(column)

    def __len__(self) -> int:
        return len(self.column)

    def only(self, rows: np.ndarray) -> Texts:
        """The chosen documents, with their counts."""
        chosen = Texts(self.column.filter(pa.array(rows)))
        for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"):
            if name in self.__dict__:
                chosen.__dict__[name] = self.__dict__[name][rows]
        return chosen

    def _sum(self, flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[self.offsets])

    @cached_property
    def words(self) -> Words:
        return words(self.data, self.offsets, fold=False)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.bincount(self.words.doc, minlength=len(self))

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Code points in words: bytes that are neither white space nor continue a character."""
        return self._sum(~_IS_SPACE[self.data] & ((self.data & 0xC0) != 0x80))

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self._sum(_IS_SYMBOL[self.data])

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Document and hash of every line that holds a word."""
        breaks = np.flatnonzero(self.data == 0x0A)
        start = np.union1d(self.offsets[:-1][np.diff(self.offsets) > 0], breaks + 1)
        start = start[start < len(self.data)]
        bounds = np.union1d(breaks, self.offsets)
        end = bounds[np.searchsorted(bounds, start)]
        same = end == start  # at a document's first byte the bound itself is found
        end[same & (self.data[start] != 0x0A)] = bounds[np.searchsorted(bounds, start[same & (self.data[start] != 0x0A)], "right")]
        solid = np.concatenate(([0], np.cumsum(~_IS_SPACE[self.data])))
        full = solid[end] > solid[start]
        start, end = start[full], end[full]
        return np.searchsorted(self.offsets, start, "right") - 1, mix(RunHashes(self.data)(start, end) ^ (end - start).astype(np.uint64))

    @cached_property
    def n_lines(self) -> np.ndarray:
        return np.bincount(self._lines[0], minlength=len(self))

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line."""
        doc, line = self._lines
        order = np.lexsort((line, doc))
        doc, line = doc[order], line[order]
        return np.bincount(doc[1:][(doc[1:] == doc[:-1]) & (line[1:] == line[:-1])], minlength=len(self))

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words in three-word windows that the text holds at least twice."""
        found = self.words
        runs = sequence_hash(found.hash, 3)
        own = np.flatnonzero(found.doc[: len(runs)] == found.doc[2:]) if len(runs) else np.zeros(0, np.int64)
        keys = mix(runs[own] + found.doc[own].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = own[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]] if len(own) else own
        covered = np.zeros(len(found.hash), bool)
        for i in range(3):
            covered[twice + i] = True
        return np.bincount(found.doc[covered], minlength=len(self))


Rule = Callable[[Texts], np.ndarray]


def base_failed(t: Texts) -> np.ndarray:
    """Too short, or more than half of its words stand in repeated windows."""
    return (t.n_words < MIN_WORDS) | (100 * t.n_repeat_words > 50 * t.n_words)


def many_symbols(t: Texts) -> np.ndarray:
    """More than one mark-up symbol for every five words."""
    return 5 * t.n_symbols > t.n_words


def many_repeated_lines(t: Texts) -> np.ndarray:
    """More than 30% of the lines repeat an earlier one."""
    return (t.n_dup_lines >= 2) & (100 * t.n_dup_lines > 30 * t.n_lines)


def odd_word_length(t: Texts) -> np.ndarray:
    """A mean word length that prose does not have."""
    return (t.word_chars < 2 * t.n_words) | (t.word_chars > 15 * t.n_words)


def few_letters(t: Texts) -> np.ndarray:
    """Less than 60% of the characters in words are letters."""
    signs = t._sum(_IS_OTHER[t.data])
    return 100 * signs > 40 * t.word_chars


def one_word_dominates(t: Texts) -> np.ndarray:
    """A single word makes up over 30% of the text."""
    found = t.words
    order = np.lexsort((found.hash, found.doc))
    doc, word = found.doc[order], found.hash[order]
    new = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (word[1:] != word[:-1])))[: len(doc)])
    most = np.zeros(len(t), np.int64)
    np.maximum.at(most, doc[new], np.diff(np.append(new, len(doc))))
    return 100 * most > 30 * t.n_words


_IS_OTHER = _table("".join(map(chr, range(33, 127)))) & ~_table("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
RULES: tuple[Rule, ...] = (many_symbols, many_repeated_lines, odd_word_length, few_letters, one_word_dominates)


def order_rules(texts: pa.Array, rules: tuple[Rule, ...] = RULES) -> tuple[Rule, ...]:
    """The rules by rejections per second on ``texts``, each measured on what the ones before leave."""
    left = Texts(texts)
    if len(left):
        left = left.only(~base_failed(left))
    waiting, order = list(rules), []
    while waiting:
        gains = []
        for rule in waiting:
            fresh = Texts(left.column)
            fresh.__dict__.update({k: v for k, v in left.__dict__.items() if k.startswith("n_") or k == "word_chars"})
            began = time.perf_counter()
            rejected = rule(fresh)
            gains.append((rejected.sum() / (time.perf_counter() - began + 1e-9), rejected))
        best = max(range(len(waiting)), key=lambda i: gains[i][0])
        order.append(waiting.pop(best))
        left = left.only(~gains[best][1])
    return tuple(order)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of about a megabyte of text; a longer document is a part of its own."""
    _, offsets = text_bytes(batch.column(1))
    row = 0
    while row < batch.num_rows:
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _SLICE, "right")) - 1)
        yield batch.slice(row, min(upto, batch.num_rows) - row)
        row = upto


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES,
                  sample: int = 500) -> DataFrame:
    """Per document: its id, the base counts, ``base_failed`` and ``kept``.

    Null and empty texts have counts of 0 and fail the base rule. About ``sample``
    documents, drawn by a hash of the id, set the order of ``rules``.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    total = texts.select("id").count()
    drawn = texts.filter(F.pmod(F.xxhash64("id"), F.lit(max(1, total // sample))) == 0).select("text").toArrow().column(0)
    order = order_rules(drawn.combine_chunks(), rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                t = Texts(part.column(1))
                failed = base_failed(t)
                counts = [t.n_words, t.word_chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words]
                rows = np.flatnonzero(~failed)
                left = t.only(~failed)
                for rule in order:
                    if not len(rows):
                        break
                    passed = ~rule(left)
                    if not passed.all():
                        rows, left = rows[passed], left.only(passed)
                kept = np.zeros(len(t), bool)
                kept[rows] = True
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, counts), pa.array(failed), pa.array(kept)],
                                                 ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"])

    return texts.mapInArrow(run, "id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
                                 " base_failed boolean, kept boolean").withColumnRenamed("id", id_col)
