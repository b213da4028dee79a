"""Repairs against trying every edit; all turns here are made up."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from segmint.llm import conversations
from segmint.llm.conversations import Turn, align
from segmint.llm.queries import conversation_repairs

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
SPACE = " \t\n\x0b\f\r"


def _cheapest(turns: tuple[Turn, ...]) -> tuple[int, str]:
    """Least cost and edits over all repairs, by trying each edit at each place of the grammar."""

    @cache
    def rest(i: int, place: str, inserted: int) -> tuple[int, str]:
        ways = [(0, "")] if i == len(turns) and place in "^a" else []
        expected = {"^": "u", "s": "u", "u": "a", "a": "u"}[place]
        if inserted < 3:
            cost, edits = rest(i, expected, inserted + 1)
            ways.append((cost + 3, "I" + edits))
        if i < len(turns):
            cost, edits = rest(i + 1, place, 0)
            ways.append((cost + 4, "D" + edits))
            if not turns[i].must_go:
                if turns[i].initial == expected or place == "^" and turns[i].initial == "s":
                    cost, edits = rest(i + 1, turns[i].initial, 0)
                    ways.append((cost + turns[i].extra, "K" + edits))
                cost, edits = rest(i + 1, expected, 0)
                ways.append((cost + turns[i].extra + 3, "R" + edits))
        return min(ways, default=(10**9, ""))

    for i in range(len(turns), 0, -1):  # from the end, so that no call goes deep
        for place in "^sua":
            rest(i, place, 0)
    return rest(0, "^", 0)


def _plain(rows) -> tuple:
    """The expected result for the turns of one conversation."""
    rows = [(turn, role or " ", text or " ") for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, hashlib.md5(f"{len(r[1])} {r[1]}{r[2]}".encode()).hexdigest()))
    faults, turns, seen = [], [], set()
    for _, role, text in rows:
        body = text.rstrip(SPACE)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        turns.append(Turn(role[:1], fault in ("blank", "duplicate"), 3 * (fault == "truncated")))
    cost, audit = _cheapest(tuple(turns))
    lines, place, left = [], "^", list(rows)
    for edit in audit:
        name = {"u": "assistant"}.get(place, "user")
        _, role, text = (None, name, "") if edit == "I" else left.pop(0)
        if edit != "D":
            lines.append(f"{role if edit == 'K' else name}:{text}")
            place = lines[-1][0]
    numbers = [turn for turn, *_ in rows if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def _some_turns(rng: random.Random, n: int) -> list[tuple]:
    rows = []
    for turn in range(n):
        role = rng.choices(["user" if turn % 2 else "assistant", "assistant" if turn % 2 else "user", "system", "tool", None], [2, 9, 1, 1, 0.3])[0]
        text = rng.choices([f"Line {turn}.", f"line {turn}", "Same again!", " \n", None, f"Ä {turn}? \t"], [9, 2, 1, 1, 0.5, 2])[0]
        rows += [(rng.choice([turn, turn, turn, turn + 1, None]), role, text)] * rng.choice([0, 1, 1, 1, 1, 1, 2])
    return rows


@pytest.mark.parametrize("piece", [3, 200])
def test_equals_trying_every_edit(spark, monkeypatch, piece):
    monkeypatch.setattr(conversations, "PIECE_TURNS", piece)
    rng = random.Random(piece)
    by_id = {i: _some_turns(rng, rng.choice([1, 2, 3, 4, 5, 8, 13])) for i in range(150)}
    by_id[150] = _some_turns(rng, 400)  # spread over several tasks
    by_id[151] = []
    rows = [(i, *row, "own") for i, turns in by_id.items() for row in turns]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    everyone = spark.createDataFrame([(i,) for i in by_id], "conv_id long")
    found = {r[0]: tuple(r[1:]) for r in conversation_repairs(turns, everyone).collect()}
    assert found.keys() == by_id.keys()
    for i, own in by_id.items():
        assert found[i] == _plain(own), own


def test_ties_take_the_least_edits():
    assert align([Turn("u", False, 0)], "^", "^a") == {("^", "^"): (4, "D"), ("^", "a"): (3, "KI")}
    # Giving the first turn another role costs as much as putting one in before it and one between.
    assert align([Turn("a", False, 0), Turn("a", False, 0)], "^", "a") == {("^", "a"): (3, "RK")}
    assert align([Turn("u", False, 0), Turn("u", False, 0)], "^", "a") == {("^", "a"): (3, "KR")}


def test_no_turns_and_null_ids(spark):
    table = spark.createDataFrame([(None, 0, "user", "Hi.", ""), (None, 1, "assistant", "Yes.", "")], SCHEMA)
    row = conversation_repairs(table, table).first()
    assert (row["conv_id"], row["audit"], row["cost"]) == (None, "KK", 0)
    assert row["repaired_sha256"] == hashlib.sha256(b"user:Hi.\nassistant:Yes.").hexdigest()
    assert conversation_repairs(table.limit(0), table.limit(0)).count() == 0
