"""Least-cost repair of conversations whose turns are missing, repeated or mislabelled.

A sound conversation has roles ``(s?(ua)+)?``: an optional system turn, then user and
assistant in turn.  Reading roles moves between four states: nothing read yet, after
the system turn, after a user, after an assistant.  Every turn is kept, given another
role or deleted, and empty turns may be inserted before it.

The repair is found by Hirschberg's divide and conquer.  The costs of reaching each
state from the front and of finishing from it at the back meet in the middle of the
conversation; the best crossing splits it into two smaller problems.  So only
cost vectors are held, never a table of all turns.  Of equally cheap repairs, the one
whose audit (the initials of its edits in order) comes first in ASCII order wins.  Every
turn adds one piece to an audit, and no piece begins another, so it is enough to carry
the order of the four states' audits along with their costs.

A conversation may be of any size.  All turns are sorted over the cluster, which cuts
long conversations into one part per partition.  The same meeting in the middle
over the parts' cost tables, one small table per partition, gives the states in which
the parts meet.  Each part is then repaired on its own.  Texts take no part in that:
they are joined to the finished edits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow.config import shuffle_partitions
from tasteflow.llm.common import cut_lineage

#: Cost of each edit, and what a truncated turn adds unless it is deleted.
COSTS, TRUNCATED = {"K": 0, "R": 3, "D": 4, "I": 3}, 3
ROLES = {"u": "user", "a": "assistant"}
INITIALS, FAULTS = "?sua", ("", "blank", "duplicate", "truncated")
START, SYSTEM, USER, ASSISTANT = range(4)
SOUND_ENDS = (START, ASSISTANT)
_READ = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
END = len(INITIALS) * len(FAULTS)

EDITS = pa.schema(
    {"conv_id": pa.int64(), "place": pa.int64(), "row_id": pa.int64(), "edit": pa.string(), "new_role": pa.string(), "fault": pa.string(), "illegal": pa.bool_()}
)

#: What one turn, or a run of turns, can do: from a state to others, each at a cost and
#: with a key that puts the edits of equal cost in order.
Moves = list[dict[int, tuple[int, object]]]


def _moves(kind: int) -> Moves:
    """Ways over one turn of a kind (``initial + 4 * fault``), or over the end of the conversation."""
    initial, fault = INITIALS[kind % 4], kind // 4
    table: Moves = []
    for start in range(4):
        found: dict[int, tuple[int, object]] = {}
        state, spent, inserted = start, 0, ""
        for _ in range(3):
            due = "a" if state == USER else "u"
            if kind == END:
                ways = [(state, spent, inserted)]
            else:
                ways = [(state, spent + COSTS["D"], inserted + "D")]
                if FAULTS[fault] not in ("blank", "duplicate"):
                    extra = spent + (TRUNCATED if FAULTS[fault] == "truncated" else 0)
                    ways.append((_READ[state, due], extra + COSTS["R"], inserted + "R"))
                    if (state, initial) in _READ:
                        ways.append((_READ[state, initial], extra + COSTS["K"], inserted + "K"))
            for end, cost, audit in ways:
                found[end] = min(found.get(end, (cost, audit)), (cost, audit))
            state, spent, inserted = _READ[state, due], spent + COSTS["I"], inserted + "I"
        table.append(found)
    return table


MOVES = [_moves(kind) for kind in range(END + 1)]


def reached(steps: Iterable[Moves], start: int) -> dict[int, tuple[int, int]]:
    """Per state that can be reached from ``start``: the least cost, and the place of its audit among the states'."""
    front = {start: (0, 0)}
    for moves in steps:
        best: dict[int, tuple] = {}
        for state, (cost, place) in front.items():
            for end, (more, key) in moves[state].items():
                way = (cost + more, place, key)
                if end not in best or way < best[end]:
                    best[end] = way
        places = {way[1:]: n for n, way in enumerate(sorted(best.values(), key=lambda way: way[1:]))}
        front = {end: (way[0], places[way[1:]]) for end, way in best.items()}
    return front


def remaining(steps: list[Moves], goals: Iterable[int]) -> dict[int, int]:
    """Per state from which one of ``goals`` can be reached: the least cost."""
    back = dict.fromkeys(goals, 0)
    for moves in reversed(steps):
        costs = {start: [more + back[end] for end, (more, _) in moves[start].items() if end in back] for start in range(4)}
        back = {start: min(found) for start, found in costs.items() if found}
    return back


def crossings(steps: list[Moves], start: int, goals: Iterable[int]) -> list[int]:
    """The state after every step of the cheapest way from ``start`` to a goal, first in audit order."""
    if len(steps) == 1:
        return [min((way, end) for end, way in steps[0][start].items() if end in goals)[1]]
    middle = len(steps) // 2
    front, back = reached(steps[:middle], start), remaining(steps[middle:], goals)
    met = min((cost + back[state], place, state) for state, (cost, place) in front.items() if state in back)[2]
    return crossings(steps[:middle], start, [met]) + crossings(steps[middle:], met, goals)


@lru_cache(maxsize=1 << 14)
def _short_repair(kinds: bytes, start: int, goals: tuple[int, ...]) -> tuple[str, ...]:
    return _repair(kinds, start, goals)


def _repair(kinds: bytes, start: int, goals: tuple[int, ...]) -> tuple[str, ...]:
    """Per turn the edits before and at it: ``I`` and ``R`` are followed by the new role's initial."""
    steps, pieces = [MOVES[kind] for kind in kinds], []
    for moves, end in zip(steps, crossings(steps, start, goals)):
        state, piece = start, ""
        for edit in moves[start][end][1]:
            if edit in "IR":
                due = "a" if state == USER else "u"
                state, edit = _READ[state, due], edit + due
            piece += edit
        pieces.append(piece)
        start = end
    return tuple(pieces)


def repair(kinds: bytes, start: int = START, goals: tuple[int, ...] = SOUND_ENDS) -> tuple[str, ...]:
    return (_short_repair if len(kinds) <= 32 else _repair)(kinds, start, goals)


def _runs(batches: Iterable[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """A partition's turns, their kinds, and where each conversation begins (and the last one ends)."""
    table = pa.Table.from_batches(batches)
    owner = pc.fill_null(table.column("conv_id"), np.iinfo(np.int64).min).to_numpy()
    cuts = np.flatnonzero(owner[1:] != owner[:-1]) + 1
    return table, table.column("kind").to_numpy().astype(np.uint8), np.concatenate(([0], cuts, [len(owner)]))


def _outer_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost tables of a partition's first and last conversation, which may go on in its neighbours."""
    held = [batch for batch in batches if len(batch)]
    if held:
        table, kinds, bounds = _runs(held)
        found = []
        for run in sorted({0, len(bounds) - 2}):
            steps = [MOVES[kind] for kind in kinds[bounds[run] : bounds[run + 1]].tolist()]
            ways = [(start, end, *way) for start in range(4) for end, way in reached(steps, start).items()]
            part, owner = TaskContext.get().partitionId(), table.column("conv_id")[int(bounds[run])].as_py()
            found.append({"part": part, "run": run, "conv_id": owner, "last_kind": int(kinds[bounds[run + 1] - 1]), "ways": [list(way) for way in ways]})
        yield pa.RecordBatch.from_pylist(found)


def _meeting_states(parts: list) -> dict[tuple[int, int], tuple]:
    """Per part of a cut conversation: its first state, its goals, whether it is the last, and the kind before it."""
    met, at = {}, 0
    parts = sorted(parts, key=lambda part: (part.part, part.run))
    while at < len(parts):
        end = at + 1
        while end < len(parts) and parts[end].conv_id == parts[at].conv_id:
            end += 1
        if end - at > 1:
            tables: list[Moves] = []
            for part in parts[at:end]:
                tables.append([{to: (cost, place) for start, to, cost, place in part.ways if start == state} for state in range(4)])
            states = [START, *crossings([*tables, MOVES[END]], START, SOUND_ENDS)]
            for n, part in enumerate(parts[at:end]):
                last = at + n + 1 == end
                goals = SOUND_ENDS if last else (states[n + 1],)
                met[part.part, part.run] = states[n], goals, last, parts[at + n - 1].last_kind if n else None
        at = end
    return met


def _edits(table: pa.Table, kinds: np.ndarray, bounds: np.ndarray, part: int, met: dict) -> pa.RecordBatch:
    """One row per turn and inserted turn of a partition, in order."""
    ids, owners, rows = table.column("row_id").to_pylist(), table.column("conv_id").to_pylist(), []
    for run, (begin, stop) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        start, goals, last, before = met.get((part, run), (START, SOUND_ENDS, True, None))
        own = kinds[begin:stop].tobytes()
        for n, piece in enumerate(repair(own + bytes([END] * last), start, goals)):
            for edit, role in zip(piece, piece[1:] + " "):
                place = (part << 33) + len(rows)
                if edit == "I":
                    rows.append((owners[begin], place, None, edit, ROLES[role], "", False))
                elif edit in "KRD":
                    illegal = before is not None and INITIALS[before % 4] + INITIALS[own[n] % 4] not in ("su", "ua", "au")
                    rows.append((owners[begin], place, ids[begin + n], edit, ROLES[role] if edit == "R" else None, FAULTS[own[n] // 4], illegal))
                    before = own[n]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), EDITS.types)], schema=EDITS)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row per turn and per inserted turn: ``conv_id``, ``place`` (ascending in
    repaired order), ``turn`` (null if inserted), ``edit`` (``K`` keep, ``R`` give another role, ``D``
    delete, ``I`` insert), ``cost``, ``fault``, ``illegal``, and ``role`` and ``text`` after the edit.  ``fault``
    is the turn's first of: ``blank`` (only ASCII white space), ``duplicate`` (an earlier turn has
    its role and text), ``truncated`` (does not end in ``.``, ``!`` or ``?``), else empty.  ``illegal`` marks
    a turn whose role may not follow the one before it.

    Blank and duplicate turns are always deleted.  Turns go by ``turn``, nulls first; equal
    ones by role and text, so the order of rows never matters.  A null role or text counts
    as one space.  Other columns are ignored, and no rows give no rows.
    """
    spaced = [F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")]
    stored = cut_lineage(turns.select("conv_id", "turn", *spaced).withColumn("row_id", F.monotonically_increasing_id()))
    content = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")).alias("content")
    first = F.substring("role", 1, 1)
    initial = F.when(first == "s", 1).when(first == "u", 2).when(first == "a", 3).otherwise(0)
    blank, complete = ~F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    state = F.when(blank, 1).when(complete, 0).otherwise(3).alias("state")
    narrow = stored.select("conv_id", "turn", "role", F.substring("text", 1, 32).alias("opening"), content, "row_id", initial.alias("initial"), state)
    originals = narrow.groupBy("conv_id", "content").agg(F.min(F.struct("turn", "row_id")).alias("first"))
    known = narrow.join(originals.select("first.row_id", F.lit(True).alias("original")), "row_id", "left")
    fault = F.when((F.col("state") != 1) & F.col("original").isNull(), 2).otherwise(F.col("state"))
    order = ["conv_id", "turn", "role", "opening", "content", "row_id"]
    ranged = known.select(*order, (F.col("initial") + 4 * fault).alias("kind")).repartitionByRange(shuffle_partitions(turns.sparkSession), *order)
    ordered = cut_lineage(ranged.sortWithinPartitions(*order).select("conv_id", "row_id", "kind"))
    met = _meeting_states(ordered.mapInArrow(_outer_parts, "part bigint, run bigint, conv_id bigint, last_kind bigint, ways array<array<bigint>>").collect())

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if len(batch)]
        if held:
            yield _edits(*_runs(held), TaskContext.get().partitionId(), met)

    edits = ordered.mapInArrow(edit, "conv_id bigint, place bigint, row_id bigint, edit string, new_role string, fault string, illegal boolean")
    cost = F.element_at(F.create_map(*(F.lit(x) for pair in COSTS.items() for x in pair)), F.col("edit"))
    kept_truncated = (F.col("fault") == "truncated") & (F.col("edit") != "D")
    return edits.join(stored.drop("conv_id"), "row_id", "left").select(
        "conv_id", "place", "turn", "edit", (cost + F.when(kept_truncated, TRUNCATED).otherwise(0)).alias("cost"),
        "fault", "illegal", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
