"""Conversations from messages that quote each other, as in mail and forums.

A reply repeats what it answers in lines that start with ``>``, deeper quotes with
more of them. The quotes are parsed by level, the passages one level down are
normalised and hashed, and the hashes are joined to the messages that wrote them.
The message with most of the quoted words is the parent. Following parents to the
first message gives each conversation, in which every message comes after the one
it answers and keeps only its own words.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.llm.storage import staged

_MARKS = re.compile(r"[ \t]*((?:>[ \t]?)+)")
#: Lines such as "On Monday, Ann wrote:" just before a quote.
_ATTRIBUTION = re.compile(r"\S.{0,200}\b(?:wrote|writes|schrieb|escribió|a écrit)\s?:\s*$", re.I)


def quote_levels(text: str) -> list[tuple[int, str]]:
    """Each line's quote level and the line without its marks."""
    found = []
    for line in text.split("\n"):
        marks = _MARKS.match(line)
        found.append((marks[1].count(">"), line[marks.end():]) if marks else (0, line))
    return found


def own_text(lines: list[tuple[int, str]]) -> str:
    """The lines at level 0, without attributions and the blank lines around quotes."""
    kept: list[str] = []
    for i, (level, line) in enumerate(lines):
        if level:
            continue
        following = next((x for x, y in lines[i + 1:i + 3] if x or y.strip()), 0)
        if not (following and _ATTRIBUTION.match(line)):
            kept.append(line)
    return re.sub(r"\n{3,}", "\n\n", "\n".join(kept)).strip()


def passages(lines: list[str]) -> dict[bytes, int]:
    """Hashes of the normalised whole passage and of its lines, with their numbers of words."""
    split = [line.casefold().split() for line in lines]
    found = {}
    for words in (*split, [w for line in split for w in line]):
        if words:
            found[hashlib.blake2b(" ".join(words).encode("utf-8", "surrogatepass"), digest_size=12).digest()] = len(words)
    return found


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("passage", pa.binary()), ("words", pa.int32())]))
    for batch in batches:
        own, wrote, quoted = [], [], []
        for text in batch.column(2).to_pylist():
            lines = quote_levels(text or "")
            own.append(own_text(lines))
            wrote.append([{"passage": k, "words": n} for k, n in passages(own[-1].split("\n")).items()])
            answered = own_text([(level - 1, line) for level, line in lines if level])
            quoted.append([{"passage": k, "words": n} for k, n in passages(answered.split("\n")).items()])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(own, pa.string()), pa.array(wrote, kind), pa.array(quoted, kind)],
            ["id", "place", "text", "wrote", "quoted"])


def link_quotes(messages: DataFrame, id_col: str = "message_id", text_col: str = "text", place_col: str | None = None) -> DataFrame:
    """Per message: its id, ``conversation_id``, ``depth``, ``parent_id`` and ``text`` without quotes.

    Ids are unique bigints and rise with time. Only earlier messages are quoted;
    of several with the same passage the earliest counts, within the same
    ``place_col`` (a mailing list or board) if one is named. ``conversation_id`` is
    the first message's id and ``depth`` the number of messages answered before, so
    ordering by (``conversation_id``, ``depth``, id) puts every reply after what it
    answers. A message that quotes nothing known starts a conversation. A null
    text is empty.
    """
    place = F.col(place_col).cast("string") if place_col else F.lit("")
    kind = "array<struct<passage:binary,words:int>>"
    parsed = staged(messages.select(F.col(id_col).cast("long").alias("id"), F.coalesce(place, F.lit("")).alias("place"), F.col(text_col).alias("text"))
                    .mapInArrow(_parse, f"id long, place string, text string, wrote {kind}, quoted {kind}"), "messages")
    sources = (parsed.select("id", "place", F.explode("wrote").alias("w")).groupBy("place", F.col("w.passage").alias("passage"))
               .agg(F.min("id").alias("source")))
    quotes = parsed.select("id", "place", F.explode("quoted").alias("q")).select("id", "place", "q.passage", "q.words")
    parents = (quotes.join(sources, ["place", "passage"]).filter("source < id").groupBy("id", "source").agg(F.sum("words").alias("words"))
               .groupBy("id").agg(F.max_by("source", F.struct("words", "source")).alias("parent")))
    # each round doubles how far a message sees: to its ancestor 2, 4, 8, ... replies up; those that see a first message rest
    seen = staged(parsed.select("id").join(parents, "id", "left").select(
        "id", "parent", F.coalesce("parent", "id").alias("first"), F.col("parent").isNotNull().cast("int").alias("depth"),
        F.col("parent").isNotNull().alias("climbs")), "replies")
    while not seen.filter("climbs").isEmpty():
        up = seen.select(F.col("id").alias("first"), F.col("first").alias("further"), F.col("depth").alias("more"))
        seen = staged(seen.filter("climbs").join(up, "first").select(
            "id", "parent", F.col("further").alias("first"), (F.col("depth") + F.col("more")).alias("depth"), (F.col("more") > 0).alias("climbs"))
            .unionByName(seen.filter("not climbs")), "replies")
    return (parsed.select("id", "text").join(seen, "id")
            .select(F.col("id").alias(id_col), F.col("first").alias("conversation_id"), "depth", F.col("parent").alias("parent_id"), "text"))
