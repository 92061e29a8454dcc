"""Repairs the structure of conversations with the cheapest edits.

Chat models train on conversations in which a user and an assistant take turns, with
one system message before them at most. Logged conversations break that: turns are
lost, sent twice, empty or cut off. Each row can be kept (K), given the role of user or
assistant (R, cost 1) or deleted (D, 2), and an empty message can be inserted anywhere
(I, 5). Blank rows and repeats of an earlier row have to go; a row that ends without
``.``, ``!`` or ``?`` was cut off and costs 5 more unless it is deleted.

1. Rows are sorted over the whole table and cut into runs of ``RUN`` at most, so a
   conversation of any length is spread over tasks. A letter stands for each row from here
   on: its role and its fault.
2. The cheapest edits come from iterative-deepening A*: a depth-first search that tries
   edits in alphabetical order within a bound on the cost, which then rises to the next
   cost that could do. What is known to fail from a place is kept for the next rounds.
   The first way through is the cheapest, and the first in the alphabet of those. Long
   conversations are searched in pieces, between all states that a piece can begin
   and end in.
3. The edits return to the rows, which never left their place.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.llm.storage import staged
from contactflow.session import shuffle_partitions

RUN_BITS = 7  # rows of a run: 2 ** 7
PIECE = 64
SPACE = " \t\n\x0b\x0c\r"

#: A row's letter: its role's initial, in capitals if the row was cut off; ``-`` if it has to go.
OTHER_ROLE, MUST_GO = "o", "-"
#: What may follow each state: nothing yet, after the system, after the user, after the assistant.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The only role that an inserted or renamed row can have in each state.
ROLE = "uuau"
DONE = (0, 3)


@lru_cache(1 << 16)
def _search(rows: str, state: int, ends: tuple[int, ...], last: bool) -> tuple[int, tuple[str, ...]] | None:
    """Cost and edits of the cheapest way from ``state`` over ``rows`` into one of ``ends``; none if there is no way.

    Inserted rows stand before the row they precede, so only the ``last`` piece ends with any.
    """
    rest = [0]  # what the rows from here on cost at least: faulty ones are deleted at best
    for row in reversed(rows):
        rest.append(rest[-1] + (0 if row.islower() else 2))
    rest.reverse()
    fails: dict[tuple[int, int], float] = {}  # what more is needed from here, as far as is known
    path: list[str] = []

    def missing(at: int, state: int, budget: float) -> float:
        """0 if there is a way within the budget, which ``path`` then holds backwards; else the least that is missing."""
        need = max(rest[at], fails.get((at, state), 0))
        if need > budget:
            return need - budget
        if at == len(rows) and state in ends:
            return 0
        role, lack = ROLE[state], math.inf
        for edit, cost, to, then in _edits(rows, at, state, role, last):
            short = missing(to, then, budget - cost)
            if not short:
                path.append(edit)
                return 0
            lack = min(lack, short)
        fails[at, state] = budget + lack
        return lack

    bound: float = rest[0]
    while short := missing(0, state, bound):
        bound += short
        if bound > 2 * len(rows) + 20:  # an end that can be reached costs no more: one row kept, the others deleted, three inserted
            return None
    return int(bound), tuple(reversed(path))


def _edits(rows: str, at: int, state: int, role: str, last: bool) -> Iterator[tuple[str, int, int, int]]:
    """Edits in alphabetical order: name with new role, cost, next row, next state."""
    row = rows[at] if at < len(rows) else ""
    if row:
        yield "D", 2, at + 1, state
    if row or last:
        yield "I" + role, 5, at, NEXT[state][role]
    if row and row != MUST_GO:
        cut = 5 if row.isupper() else 0
        if row.lower() in NEXT[state]:
            yield "K", cut, at + 1, NEXT[state][row.lower()]
        if row.lower() != role:
            yield "R" + role, 1 + cut, at + 1, NEXT[state][role]


def cheapest_edits(rows: str) -> tuple[int, list[str]]:
    """Cost and edits of a whole conversation; ``I`` and ``R`` name the new role's initial."""
    pieces = [rows[i: i + PIECE] for i in range(0, len(rows), PIECE)] or [""]
    after: dict[int, int] = dict.fromkeys(DONE, 0)  # cost from each state to the end
    steps: list[dict[int, tuple[tuple[str, ...], int]]] = []
    for i, piece in reversed(list(enumerate(pieces))):
        last = i == len(pieces) - 1
        found: dict[int, tuple[int, str, tuple[str, ...], int]] = {}
        for state in range(4) if i else (0,):
            ways = []
            for ends in [DONE] if last else [(end,) for end in after]:
                way = _search(piece, state, ends, last)
                if way:
                    # no piece's edits begin another's, so comparing them piece by piece is enough
                    ways.append((way[0] + after[ends[0]], "".join(e[0] for e in way[1]), way[1], ends[0]))
            if ways:
                found[state] = min(ways)
        after = {state: way[0] for state, way in found.items()}
        steps.append({state: way[2:] for state, way in found.items()})
    state, edits = 0, []
    for step in reversed(steps):
        own, state = step[state]
        edits += own
    return after[0], edits


def _by_row(edits: list[str], rows: int) -> list[str]:
    """The edits of each row, with those inserted before it; the last row also has those after it."""
    out = [""]
    for edit in edits:
        if out[-1] and out[-1][-1 if out[-1][-1].isupper() else -2] != "I" and len(out) < rows:
            out.append("")
        out[-1] += edit
    return out


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: list[tuple] = []
        for conversation, runs in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            rows = "".join(run["rows"] for run in runs)
            roles = "".join(run["roles"] for run in runs)
            cost, edits = cheapest_edits(rows)
            illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
            own, at = _by_row(edits, len(rows)), 0
            for run in runs:
                summary = (cost, "".join(e[0] for e in edits), illegal) if not at else (None, None, None)
                out.append((conversation, run["first"], own[at: at + len(run["rows"])], *summary))
                at += len(run["rows"])
        columns = zip(*out, strict=True) if out else [[]] * 6
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), t) for c, t in zip(columns, (batch.column(0).type, pa.int64(), pa.list_(pa.string()), pa.int64(), pa.string(), pa.int64()), strict=True)],
            ["conversation", "first", "edits", "cost", "audit", "illegal"])


class Repair(NamedTuple):
    """``conversations``: a row for each, with its faults and edits. ``rows``: the repaired rows."""

    conversations: DataFrame
    rows: DataFrame


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> Repair:
    """Conversations with the cheapest edits that give them a proper structure.

    Rows go by turn, null first; rows of one turn by role and text. Nulls count as
    empty text, and a null conversation id as an id of its own. Only the initial of a role
    counts. Other columns are ignored, and an empty table gives empty results.

    ``conversations`` has the id, ``gaps`` (turn numbers missing between the first and the
    last), ``blank``, ``duplicate`` and ``truncated`` (rows by their first fault), ``illegal``
    (neighbours whose roles may not follow each other), ``cost`` and ``audit`` (the edits'
    initials). ``rows`` has the id, ``place`` and ``step`` (their order), role and text.
    """
    spark = turns.sparkSession
    plain = turns.select(F.col(conv_col).alias("conversation"), F.col(turn_col).alias("turn"),
                         F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    # the start of a text sorts as the text does and keeps the sample of the ranges small
    placed = staged(plain.repartitionByRange(shuffle_partitions(spark), "conversation", "turn", "role", F.substring("text", 1, 64))
                    .sortWithinPartitions("conversation", "turn", "role", "text")
                    .withColumn("place", F.monotonically_increasing_id()), "ordered-turns")

    seen = F.rtrim(F.col("text"), F.lit(SPACE))
    facts = placed.select("conversation", "turn", "place", F.substring("role", 1, 1).alias("initial"), (seen == "").alias("blank"),
                          (~F.right(seen, F.lit(1)).isin(".", "!", "?")).alias("cut_off"),
                          F.unhex(F.md5(F.concat("role", F.lit("\0"), "text"))).alias("digest"))
    repeats = (facts.filter("not blank").groupBy("conversation", "digest").agg(F.min("place").alias("original"), F.count(F.lit(1)).alias("times"))
               .filter("times > 1").select(F.col("conversation").alias("in"), F.col("digest").alias("same"), "original"))
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise(OTHER_ROLE)
    judged = (facts.join(repeats, F.col("conversation").eqNullSafe(F.col("in")) & (F.col("digest") == F.col("same")), "left")
              .withColumn("duplicate", ~F.col("blank") & F.coalesce(F.col("place") > F.col("original"), F.lit(False)))
              .withColumn("truncated", ~F.col("blank") & ~F.col("duplicate") & F.col("cut_off"))
              .withColumn("role", role)
              .withColumn("row", F.when(F.col("blank") | F.col("duplicate"), MUST_GO).when(F.col("truncated"), F.upper("role")).otherwise(F.col("role"))))
    in_order = F.array_sort(F.collect_list(F.struct("place", "row", "role")))
    runs = (judged.groupBy("conversation", F.shiftright("place", RUN_BITS).alias("run"))
            .agg(F.min("place").alias("first"), in_order.alias("own"), *[F.count_if(F.col(c)).alias(c) for c in ("blank", "duplicate", "truncated")])
            .withColumn("rows", F.array_join("own.row", "")).withColumn("roles", F.array_join("own.role", "")).drop("own"))
    whole = staged(runs.groupBy("conversation").agg(
        F.array_sort(F.collect_list(F.struct("first", "rows", "roles"))).alias("runs"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")]), "conversation-runs")
    kind = placed.schema["conversation"].dataType.simpleString()
    edited = staged(whole.select("conversation", "runs").repartition(shuffle_partitions(spark)).mapInArrow(
        _repair, f"conversation {kind}, first long, edits array<string>, cost long, audit string, illegal long"), "conversation-edits")

    gaps = placed.groupBy("conversation").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))

    def of(other: DataFrame, name: str) -> DataFrame:
        return other.withColumnRenamed("conversation", name)

    conversations = (of(gaps, conv_col)
                     .join(of(whole.drop("runs"), "c1"), F.col(conv_col).eqNullSafe(F.col("c1")))
                     .join(of(edited.filter("cost is not null").drop("first", "edits"), "c2"), F.col(conv_col).eqNullSafe(F.col("c2")))
                     .select(conv_col, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))

    own = of(edited.select("conversation", "first", "edits"), "c1")
    run = (F.shiftright("place", RUN_BITS) == F.shiftright("first", RUN_BITS)) & F.col("conversation").eqNullSafe(F.col("c1"))
    edit = F.get("edits", (F.col("place") - F.col("first")).cast("int"))
    named = F.when(F.substring("edit", 2, 1) == "u", "user").otherwise("assistant")
    rows = (placed.join(own, run)
            .select("conversation", "place", "role", "text", F.posexplode(F.regexp_extract_all(edit, F.lit("[A-Z][a-z]?"), F.lit(0))).alias("step", "edit"))
            .filter("edit != 'D'")
            .select(F.col("conversation").alias(conv_col), "place", "step", F.when(F.col("edit") == "K", F.col("role")).otherwise(named).alias(role_col),
                    F.when(~F.col("edit").startswith("I"), F.col("text")).otherwise("").alias(text_col)))
    return Repair(conversations, rows)


def conversation_digests(rows: DataFrame, order: tuple[str, ...] = ("place", "step"), conv_col: str = "conv_id",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Each conversation's ``sha256``, of its ``role:text`` rows in order, joined by line ends.

    A digest reads its text in order, so a conversation is one task's work, but rows
    stream through it and are never held together.
    """
    kind = rows.schema[conv_col].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for conversation, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if running is None or conversation != current:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = conversation, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(line.encode())
            yield _pairs(done, batch.column(0).type)
            kept = batch.column(0).type
        if running is not None:
            yield _pairs([(current, running.hexdigest())], kept)

    def _pairs(done: list[tuple], key: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], key), pa.array([d[1] for d in done], pa.string())], [conv_col, "sha256"])

    return (rows.repartition(conv_col).sortWithinPartitions(conv_col, *order)
            .select(conv_col, F.concat(role_col, F.lit(":"), text_col).alias("line"))
            .mapInArrow(digest, f"`{conv_col}` {kind}, sha256 string"))
