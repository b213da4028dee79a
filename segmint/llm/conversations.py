"""Repair of conversations whose turns don't follow the order of roles.

A sound conversation is empty, or has an optional system turn and then user and
assistant in alternation, ending with the assistant. Turns are kept, given the
other role, deleted or inserted at the least total cost. The turns are aligned
with every feasible length of the alternation at once, over the band of lengths
that the cost of a first, simple repair allows; equally cheap alignments are
read back and told apart by their edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Edits are named by their initials. Of equally cheap repairs, the one whose initials sort first is taken.
DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3

# Where a repair stands: at the start of the alternation, or behind a turn with this role initial.
START = "^"
_NEXT = {START: "u", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}
_LEGAL = {"su", "ua", "au"}
_FAR = 1 << 60

# So many turns are aligned at once; longer conversations are aligned piece by piece.
PIECE_TURNS = 200

_SPACES = " \t\n\x0b\f\r"
_MOST = (1 << 63) - 1


@dataclass(frozen=True)
class Turn:
    initial: str
    must_go: bool  # blank or said before
    extra: int  # what it costs to leave it in


class _Alignment:
    """Costs of aligning the turns from each one on with the last characters of an alternation that ends with ``end``."""

    def __init__(self, turns: list[Turn], end: str):
        self.turns, self.end = turns, end
        free = [0]
        for turn in reversed(turns):
            free.append(free[-1] + (not turn.must_go))
        free.reverse()
        spare = _simple_cost(turns) - DELETE_COST * (len(turns) - free[0])
        self.rows: list[dict[int, int]] = [{} for _ in range(len(turns) + 1)]
        for i in range(len(turns), -1, -1):
            # Outside the band, deletions or insertions alone cost more than the simple repair.
            for left in range(max(0, free[i] - spare // DELETE_COST), free[i] + spare // INSERT_COST + 1):
                cost = 0 if i == len(turns) and not left else _FAR
                for _, j, to, step in self._moves(i, left):
                    cost = min(cost, step + self.rows[j].get(to, _FAR))
                self.rows[i][left] = cost

    def _expects(self, left: int) -> str:
        """The role initial of the first of the last ``left`` characters."""
        return self.end if left % 2 else _NEXT[self.end]

    def _moves(self, i: int, left: int) -> Iterator[tuple[str, int, int, int]]:
        """Edits possible at turn ``i``, by initial: edit, next turn, characters that remain, cost."""
        turn = self.turns[i] if i < len(self.turns) else None
        if turn:
            yield DELETE, i + 1, left, DELETE_COST
        if left:
            yield INSERT, i, left - 1, INSERT_COST
            if turn and not turn.must_go:
                if turn.initial == self._expects(left):
                    yield KEEP, i + 1, left - 1, turn.extra
                else:
                    yield REROLE, i + 1, left - 1, turn.extra + REROLE_COST

    def best(self, i: int, place: str) -> tuple[int, str]:
        """The cheapest alignment from turn ``i`` and ``place`` on, over all lengths."""
        lengths = [n for n in self.rows[i] if (self._expects(n) == _NEXT[place] if n else place == self.end)]
        cost = min((self.rows[i][n] for n in lengths), default=_FAR)
        if cost >= _FAR:
            return _FAR, ""
        return cost, min(self._edits(i, n) for n in lengths if self.rows[i][n] == cost)

    def _edits(self, i: int, left: int) -> str:
        edits = []
        while i < len(self.turns) or left:
            edit, i, left = next(
                (edit, j, to) for edit, j, to, step in self._moves(i, left) if step + self.rows[j].get(to, _FAR) == self.rows[i][left]
            )
            edits.append(edit)
        return "".join(edits)


def _simple_cost(turns: list[Turn]) -> int:
    """What it costs at most to give each turn its role in the alternation, from any place to any end."""
    costs = []
    for expected in "ua":
        cost = 2 * INSERT_COST
        for turn in turns:
            if turn.must_go:
                cost += DELETE_COST
            else:
                cost += turn.extra + REROLE_COST * (turn.initial != expected)
                expected = _NEXT[expected]
        costs.append(cost)
    return max(costs)


def align(turns: list[Turn], places: str, ends: str) -> dict[tuple[str, str], tuple[int, str]]:
    """Cost and edits of the cheapest repair from each of ``places`` to each of ``ends``, where there is one."""
    tables = {end: _Alignment(turns, end) for end in ends if end in "ua"}
    system = [k for k, turn in enumerate(turns) if turn.initial == "s" and not turn.must_go] if START in places else []
    found = {}
    for place in places:
        for end in ends:
            ways = [tables[end].best(0, place)] if end in tables else []
            if place == end and end not in tables:
                ways.append((DELETE_COST * len(turns), DELETE * len(turns)))
            for k in system if place == START and end != START else []:
                # Nothing can stand before a system turn that stays.
                before = DELETE_COST * k + turns[k].extra
                if ways and before > min(ways)[0]:
                    break
                later = len(turns) - k - 1
                cost, edits = tables[end].best(k + 1, "s") if end in tables else (DELETE_COST * later, DELETE * later)
                ways.append((before + cost, DELETE * k + KEEP + edits))
            if ways and min(ways)[0] < _FAR:
                found[place, end] = min(ways)
    return found


@dataclass
class _Part:
    """The turns of one conversation that a task has met in a row."""

    places: str
    first_turn: int | None = None
    last_turn: int | None = None
    turns: int = 0
    first: str | None = None
    last: str | None = None
    illegal: int = 0
    faults: dict[str, int] = field(default_factory=lambda: dict.fromkeys(_FAULTS, 0))
    waiting: list[Turn] = field(default_factory=list)
    ways: dict[tuple[str, str], tuple[int, str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.ways = {(p, p): (0, "") for p in self.places}

    def add(self, turn: int | None, initial: str, fault: str | None) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        if self.first is None:
            self.first = initial
        else:
            self.illegal += self.last + initial not in _LEGAL
        self.last = initial
        if fault:
            self.faults[fault] += 1
        self.waiting.append(Turn(initial, fault in ("blank", "duplicate"), TRUNCATED_COST * (fault == "truncated")))
        if len(self.waiting) > PIECE_TURNS:
            self.settle("^sua")

    def settle(self, ends: str) -> None:
        """Align the waiting turns and append the result to what is known."""
        piece = align(self.waiting, "".join(sorted({end for _, end in self.ways})), ends)
        self.ways = join_ways(self.ways, piece)
        self.waiting = []

    def row(self, conversation, part: int, ends: str) -> tuple:
        self.settle(ends)
        ways = [{"place": p, "end": e, "cost": c, "edits": edits} for (p, e), (c, edits) in self.ways.items()]
        return (conversation, part, self.first_turn, self.last_turn, self.turns, self.first, self.last, self.illegal,
                *self.faults.values(), ways)


_FAULTS = ("blank", "duplicate", "truncated")
_PART_COLUMNS = (
    "part int, first_turn long, last_turn long, turns long, first string, last string, illegal long, blank long, "
    "duplicate long, truncated long, ways array<struct<place: string, end: string, cost: long, edits: string>>"
)


def join_ways(before: dict, after: dict) -> dict:
    """The cheapest repairs of two stretches of turns together.

    The edits of a stretch determine where its repair ends and what it costs, so no
    edits of equal cost begin with one another, and the least edits of both parts make the least of the whole.
    """
    joined: dict[tuple[str, str], tuple[int, str]] = {}
    for (place, middle), (cost, edits) in before.items():
        for (start, end), (more, later) in after.items():
            if start == middle:
                way = (cost + more, edits + later)
                joined[place, end] = min(joined.get((place, end), way), way)
    return joined


def _facts(turns: DataFrame) -> DataFrame:
    """Turns with null role and text as one space, and ``_said``, a digest that tells equal turns."""
    return turns.select("conv_id", F.col("turn").cast("long"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))).withColumn(
        "_said", F.md5(F.concat(F.length("role"), F.lit(" "), "role", "text"))
    )


def audit_conversations(turns: DataFrame) -> DataFrame:
    """The faults of each conversation and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or
    text counts as one space. A conversation's turns are taken by ``turn``,
    nulls first, those with equal numbers in an order set by their content. The first fault of a turn counts: ``blank``
    (only white space), ``duplicate`` (same role and text as an earlier one) or
    ``truncated`` (doesn't end with a full stop, question or exclamation mark).
    Blank turns and duplicates are deleted; a truncated one costs more to keep.

    Returns ``conv_id``, ``gaps`` (missing turn numbers), the three counts,
    ``illegal`` (neighbours whose roles can't follow each other), ``cost`` and
    ``audit``: D, I, K or R for each turn deleted, inserted, kept or given
    another role. Only one row for each turn number and content is sorted, by range, so one long
    conversation is spread over tasks; each aligns its part from and to every place that it could have in the whole.
    """
    last = F.substring(F.rtrim("text", F.lit(_SPACES)), -1, 1)
    said = _facts(turns).select(
        "conv_id", "turn", "_said", F.substring("role", 1, 1).alias("initial"),
        F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated").alias("fault"),
    ).groupBy("conv_id", "turn", "_said", "initial", "fault").agg(F.count("*").alias("copies"))
    at = F.struct(F.col("turn").isNotNull(), "turn")
    earliest = said.groupBy(F.col("conv_id").alias("_of"), F.col("_said").alias("_what")).agg(F.min(at).alias("_at"))
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, "
    ordered = (
        said.join(earliest, said.conv_id.eqNullSafe(earliest._of) & (said._said == earliest._what))
        .select("conv_id", "turn", "_said", "initial", "fault", "copies", (at != F.col("_at")).alias("again"))
        .repartitionByRange("conv_id", "turn", "_said").sortWithinPartitions("conv_id", "turn", "_said")
    )
    parts = ordered.mapInArrow(_align_parts, schema + _PART_COLUMNS)
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(
        _join_parts, schema + "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    )


def _align_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align what this task has of each conversation; only its first and last one can go on in another task."""
    number = TaskContext.get().partitionId()
    current, part = None, None
    for batch in batches:
        done = []
        for conversation, turn, _, initial, fault, copies, again in zip(*(c.to_pylist() for c in batch.columns)):
            if part is None or conversation != current:
                if part is not None:
                    done.append(part.row(current, number, "^a"))
                current, part = conversation, _Part("^sua" if part is None else START)
            for copy in range(copies):
                repeated = "duplicate" if (again or copy) and fault != "blank" else fault
                part.add(turn, initial, repeated)
        if done:
            yield _batch(done, batch.schema.field(0).type)
    if part is not None:
        yield _batch([part.row(current, number, "^sua")], batch.schema.field(0).type)


def _batch(parts: list[tuple], conversation: pa.DataType) -> pa.RecordBatch:
    way = pa.struct([("place", pa.string()), ("end", pa.string()), ("cost", pa.int64()), ("edits", pa.string())])
    text, number = pa.string(), pa.int64()
    types = [conversation, pa.int32(), *[number] * 3, text, text, *[number] * 4, pa.list_(way)]
    names = ["conv_id", *(c.split()[0] for c in _PART_COLUMNS.split(", ")[:11])]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*parts), types)], names)


def _join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation from its parts in order."""
    whole: dict | None = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            ways = {(w["place"], w["end"]): (w["cost"], w["edits"]) for w in row["ways"]}
            if whole is None or row["conv_id"] != whole["conv_id"]:
                if whole is not None:
                    done.append(_finished(whole))
                whole = row | {"ways": ways}
                continue
            whole["ways"] = join_ways(whole["ways"], ways)
            whole["illegal"] += row["illegal"] + (whole["last"] + row["first"] not in _LEGAL)
            whole["last"] = row["last"]
            for fault in _FAULTS:
                whole[fault] += row[fault]
            if row["turns"]:
                whole["turns"] += row["turns"] - (whole["last_turn"] == row["first_turn"])
                whole["first_turn"] = row["first_turn"] if whole["first_turn"] is None else whole["first_turn"]
                whole["last_turn"] = row["last_turn"]
        if done:
            yield pa.RecordBatch.from_pylist(done, _audit_schema(batch))
    if whole is not None:
        yield pa.RecordBatch.from_pylist([_finished(whole)], _audit_schema(batch))


def _audit_schema(batch: pa.RecordBatch) -> pa.Schema:
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return pa.schema([batch.schema.field("conv_id"), *((n, pa.int64()) for n in numbers), ("audit", pa.string())])


def _finished(whole: dict) -> dict:
    cost, audit = min(way for (place, end), way in whole["ways"].items() if place == START and end in (START, "a"))
    gaps = whole["last_turn"] - whole["first_turn"] + 1 - whole["turns"] if whole["turns"] else 0
    return {k: whole[k] for k in ("conv_id", *_FAULTS, "illegal")} | {"gaps": min(gaps, _MOST), "cost": cost, "audit": audit}


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place`` (from 0), ``role`` and ``text``.

    ``audits`` comes from ``audit_conversations`` of the same turns. Each conversation passes through one
    task in order and batch by batch; only its audit, a letter for each turn, is held.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    edits = audits.select("conv_id", F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("turn"),
                          F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"), F.lit("").alias("_said"))
    said = _facts(turns).select("conv_id", F.lit(1).alias("_kind"), "turn", "role", "text", "_said")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "place", "role", "text"]
        types = None
        editor = _Editor(None, "")
        for batch in batches:
            types = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string()]
            for conversation, is_turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "_kind", "role", "text"))):
                if is_turn:
                    editor.take(role, text)
                else:
                    editor.insert()
                    editor = _Editor(conversation, text, editor.out)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(editor.columns(), types)], names)
        if types:
            editor.insert()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(editor.columns(), types)], names)

    return (
        edits.unionByName(said).repartition("conv_id").sortWithinPartitions("conv_id", "_kind", "turn", "_said")
        .mapInArrow(apply, f"conv_id {kind}, place long, role string, text string")
    )


class _Editor:
    """Applies the edits of one conversation to its turns as they come."""

    def __init__(self, conversation, edits: str, out: list[tuple] | None = None):
        self.conversation, self.edits, self.out = conversation, edits, out or []
        self.at, self.place, self.kept = 0, START, 0

    def _put(self, role: str, text: str) -> None:
        self.out.append((self.conversation, self.kept, role, text))
        self.place, self.kept = role[:1], self.kept + 1

    def insert(self) -> None:
        """Put in the turns that are missing before the next one, or at the end."""
        while self.edits[self.at : self.at + 1] == INSERT:
            self._put(_ROLES[_NEXT[self.place]], "")
            self.at += 1

    def take(self, role: str, text: str) -> None:
        self.insert()
        edit = self.edits[self.at]
        self.at += 1
        if edit != DELETE:
            self._put(role if edit == KEEP else _ROLES[_NEXT[self.place]], text)

    def columns(self) -> list[list]:
        done, self.out = self.out, []
        return [list(c) for c in zip(*done)] or [[], [], [], []]


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's ``role:text`` lines, for ``repaired`` as ``repair_conversations`` returns it."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for conversation, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if not place:
                    if running:
                        done.append((current, running.hexdigest()))
                    current, running = conversation, hashlib.sha256()
                running.update(f"{chr(10) * bool(place)}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays(_columns(done, batch.schema.field(0).type), ["conv_id", "sha256"])
        if running:
            yield pa.RecordBatch.from_arrays(_columns([(current, running.hexdigest())], batch.schema.field(0).type), ["conv_id", "sha256"])

    return repaired.mapInArrow(digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")


def _columns(rows: list[tuple], kind: pa.DataType) -> list[pa.Array]:
    return [pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())]
