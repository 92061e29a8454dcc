"""Conversation repair against an exhaustive search. All chat turns are made up for the test."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from contactflow.llm import conversation_repair
from contactflow.llm.conversation_repair import cheapest_edits, conversation_digests, repair_conversations

TURNS = "conv_id long, turn long, role string, text string, place string, run long, edits string"  # names that the repair uses inside


def _by_cost(rows):
    """The cheapest edits by Dijkstra's algorithm over whole edit strings, ties by alphabet."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if (at, roles) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((at, roles))
        for role in "ua":
            heapq.heappush(heap, (cost + 5, audit + "I", at, roles + role))
        if at < len(rows):
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, roles))
            if rows[at] != "-":
                cut = 5 * rows[at].isupper()
                heapq.heappush(heap, (cost + cut, audit + "K", at + 1, roles + rows[at].lower()))
                for role in "ua":
                    heapq.heappush(heap, (cost + cut + 1, audit + "R", at + 1, roles + role))


@pytest.mark.parametrize("piece", [2, 3, 64])
def test_edits_are_the_cheapest_and_first(monkeypatch, piece):
    monkeypatch.setattr(conversation_repair, "PIECE", piece)
    rnd = random.Random(piece)
    for rows in ["", "s", "u", "a", "-", "S", "o", "sua", "uaua", *("".join(rnd.choices("suaoSUAO-", [2, 6, 6, 1, 1, 2, 2, 1, 2], k=rnd.randrange(9))) for _ in range(400))]:
        cost, edits = cheapest_edits(rows)
        assert (cost, "".join(e[0] for e in edits)) == _by_cost(rows), rows


def _repaired(turns):
    """What a repair should say of the turns of one conversation, and its repaired rows."""
    turns = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in turns))
    numbers = {t for known, t, _, _ in turns if known}
    faults, rows, seen = {"blank": 0, "duplicate": 0, "truncated": 0}, "", set()
    for _, _, role, text in turns:
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        shown = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None
        if fault:
            faults[fault] += 1
        seen.add((role, text))
        rows += {"blank": "-", "duplicate": "-", "truncated": initial.upper(), None: initial}[fault]
    initials = [(r or " ")[0] for _, _, r, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = _by_cost(rows)
    out, at = [], 0
    for edit in audit:
        due = "user" if not out or out[-1][0][0] in "sa" else "assistant"
        if edit in "KR":
            out.append((turns[at][2] if edit == "K" else due, turns[at][3]))
        elif edit == "I":
            out.append((due, ""))
        at += edit != "I"
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *faults.values(), illegal, cost, audit), out


def _conversations():
    rnd = random.Random(8)
    texts = ["Hello.", "Yes!", "Is it?", "cut o", "", " \n", "Fine. ", "été", "a\nb."]
    for conversation in [*range(60), None]:
        for _ in range(rnd.choice([1, 2, 5, 8])):
            yield (conversation, rnd.choice([None, *range(9)]), rnd.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]), rnd.choice([*texts, None]))


def test_repair_equals_exhaustive_search(spark, monkeypatch):
    rows = [*_conversations()]
    monkeypatch.setattr(conversation_repair, "RUN_BITS", 1)  # runs of two rows
    own = defaultdict(list)
    for conversation, *turn in rows:
        own[conversation].append(turn)
    want = {c: _repaired(turns) for c, turns in own.items()}
    repaired = repair_conversations(spark.createDataFrame([(*r, "clash", 1, None) for r in rows], TURNS).repartition(3))
    assert {r[0]: tuple(r[1:]) for r in repaired.conversations.collect()} == {c: w[0] for c, w in want.items()}
    found = defaultdict(list)
    for r in repaired.rows.orderBy("conv_id", "place", "step").collect():
        found[r.conv_id].append((r.role, r.text))
    assert found == {c: w[1] for c, w in want.items() if w[1]}
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired.rows).collect()}
    assert digests == {c: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in w[1]).encode()).hexdigest() for c, w in want.items() if w[1]}


def test_long_conversation_and_empty_table(spark):
    turns = [(1, i, "user" if i % 2 else "system", f"Turn {i}." + " long" * (i % 50) + "!") for i in range(5000)]
    repaired = repair_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    row = repaired.conversations.first()
    assert (row.gaps, row.illegal, row.cost) == (0, 2499, 2501) and row.audit.startswith("KK") and len(row.audit) == 5000
    assert repaired.rows.count() == 5000 - row.audit.count("D")
    empty = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert empty.conversations.isEmpty() and empty.rows.isEmpty() and conversation_digests(empty.rows).isEmpty()
