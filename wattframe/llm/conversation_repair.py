"""Repairs the structure of conversations with the cheapest edits.

A sound conversation may begin with a system turn; after that, user and assistant take turns, and the
assistant has the last word. Turns can be kept, given another role, deleted or inserted, each at a
cost. The states "n turns read, last role r" and the edits between them form a lattice, and the
best repair is its cheapest path.

Two searches run towards each other, one from the beginning and one from the end, each taking the
cheapest open state first. Once they have met, they go on until no open pair of states can equal the
best path, so that all of the cheapest paths are compared. Of those, the one whose edits come
first in the alphabet wins.

A conversation of any length is cut into parts of a bounded number of turns. Each part is searched
for every role before it and after it, and the parts are then put together. Their texts move
once, and are read as a stream.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from wattframe.llm.storage import saved

KEEP, RENAME, DELETE, INSERT = "KRDI"
# Costs of a new role, of a deletion, of an inserted turn, and of leaving a text that breaks off.
RENAMED, DELETED, INSERTED, BROKEN_OFF = 3, 4, 3, 3
# Turns in one part of a conversation.
PART = 500
SPACES = " \t\n\x0b\x0c\r"
NEWLINE = "\n"

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
FAULTS = (None, "blank", "duplicate", "truncated")
# The roles by their initials; a lattice state is the last role, 0 for none yet.
ROLES = "_sua"
NAMES = (None, "system", "user", "assistant")
FOLLOWS = {(0, 1), (0, 2), (1, 2), (2, 3), (3, 2)}
LAST = (0, 3)
END = -1


def _answer(state: int) -> int:
    """The role, user or assistant, that can stand after a state."""
    return 3 if state == 2 else 2


def turn_code(initial: str, fault: int) -> str:
    """One letter for all that matters about a turn."""
    return chr(ord("A") + 4 * max(ROLES.find(initial or "_"), 0) + fault)


def _edits(code: str) -> list[tuple[int, str, int, int]]:
    """(state before, edit, cost, state after) for a turn."""
    role, fault = divmod(ord(code) - ord("A"), 4)
    found = [(state, DELETE, DELETED, state) for state in range(4)]
    if fault in (SOUND, TRUNCATED):
        more = BROKEN_OFF if fault == TRUNCATED else 0
        found += [(state, KEEP, more, role) for state in range(4) if (state, role) in FOLLOWS]
        found += [(state, RENAME, RENAMED + more, _answer(state)) for state in range(4)]
    return found


CODES = [chr(ord("A") + i) for i in range(16)]
# The edits that lead out of a state (0) and into a state (1), with the state at their other end.
EDGES = [{(c, s): [(e, w, (b, a)[side]) for a, e, w, b in _edits(c) if (a, b)[side] == s] for c in CODES for s in range(4)} for side in (0, 1)]
INSERTS = [{s: [_answer(s)] for s in range(4)}, {s: [p for p in range(4) if _answer(p) == s] for s in range(4)}]


@lru_cache(100_000)
def cheapest_edits(codes: str, before: int = 0, after: int = END) -> tuple[int, str] | None:
    """The least (cost, edits) that lead through some turns from state ``before`` to state ``after``.

    ``END`` stands for the end of the conversation. Turns are inserted behind the last one only there,
    so that the edits of two neighbouring parts can be told apart.
    """
    n, infinite = len(codes), float("inf")
    open_states = [[(0, 0, "", (0, before))], [(0, 0, "", (n, state)) for state in (LAST if after == END else (after,))]]
    closed: list[dict] = [{}, {}]
    best = (infinite, "")
    while any(open_states):
        tops = [states[0][0] if states else infinite for states in open_states]
        if sum(tops) > best[0]:
            break
        side = min((0, 1), key=lambda s: (tops[s], len(closed[s])))
        cost, turns, edits, place = heappop(open_states[side])
        if place in closed[side]:
            continue
        closed[side][place] = cost, edits
        at, state = place
        steps = [(INSERT, INSERTED, (at, other)) for other in INSERTS[side][state]] if at < n or after == END else []
        if 0 <= at - side < n:
            steps += [(edit, more, (at + 1 - 2 * side, other)) for edit, more, other in EDGES[side][codes[at - side], state]]
        for edit, more, other in steps:
            total, path = cost + more, (edit + edits if side else edits + edit)
            if other in closed[1 - side]:
                rest = closed[1 - side][other]
                best = min(best, (total + rest[0], rest[1] + path if side else path + rest[1]))
            if other not in closed[side]:
                # Free edits always pass a turn, so states of equal cost come in the order of their turns.
                heappush(open_states[side], (total, abs(other[0] - n * side), path, other))
    return None if best[0] == infinite else best


PLACE = ["conv_id", "turn", "role", "start", "digest"]


def _described(turns: DataFrame) -> DataFrame:
    """The turns with their place in the conversation and their own faults; missing roles and texts are one space."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.rtrim(text, F.lit(SPACES)).alias("_trimmed"))
    fault = F.when(F.col("_trimmed") == "", BLANK).when(~F.right("_trimmed", F.lit(1)).isin(*".!?"), TRUNCATED).otherwise(SOUND)
    return rows.select(
        "conv_id",
        "turn",
        "role",
        F.substring("text", 1, 32).alias("start"),
        F.md5(F.concat(F.md5(F.col("role").cast("binary")), "text").cast("binary")).alias("digest"),
        "text",
        fault.alias("fault"),
    )


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 1000, chars: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """The rows in batches of bounded length and text."""
    some, n = [], 0
    for row in rows:
        some.append(row)
        n += len(row.get("text") or "")
        if len(some) == size or n > chars:
            yield pa.RecordBatch.from_pylist(some, schema)
            some, n = [], 0
    if some:
        yield pa.RecordBatch.from_pylist(some, schema)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[dict]]:
    """The rows of each conversation from sorted batches, read as they come."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return (turns for _, turns in groupby(rows, key=lambda row: row["conv_id"]))


def _cut(turns: Iterator[dict], size: int) -> Iterator[dict]:
    """One conversation in parts of up to ``size`` turns."""
    part, codes, first = {}, [], False
    for row in turns:
        if row["fault"] < 0:  # this is where its role and text are seen first
            first = True
            continue
        again = BLANK if row["fault"] == BLANK else DUPLICATE
        for i in range(row["n"]):
            if len(codes) == size:
                yield {**part, "codes": "".join(codes)}
                codes = []
            if not codes:
                part = {**{c: row[c] for c in PLACE}, "skip": i}
            codes.append(turn_code(row["role"][:1], row["fault"] if first and not i else again))
        first = False
    if codes:
        yield {**part, "codes": "".join(codes)}


def _parts(rows: DataFrame, size: int) -> DataFrame:
    """The conversations in parts of up to ``size`` turns: the place of the first one, ``skip`` and ``codes``.

    ``skip`` counts equal turns at that place which belong to earlier parts. ``part`` numbers the
    parts in order; ``whole`` tells those that are surely all of their conversation.
    """
    counted = rows.groupBy(*PLACE, "fault").agg(F.count("*").alias("n"))
    first = F.min(F.struct(F.col("turn").isNotNull(), "turn"))["turn"]
    firsts = counted.groupBy("conv_id", "role", "start", "digest").agg(first.alias("turn"))
    marked = counted.union(firsts.select(*PLACE, F.lit(-1), F.lit(0)))
    ordered = marked.repartitionByRange(*PLACE).sortWithinPartitions(*PLACE, "fault")
    kind = StructType([*ordered.select(*PLACE).schema, StructField("skip", LongType()), StructField("codes", StringType()), StructField("whole", BooleanType())])
    schema = to_arrow_schema(kind)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        # The first and the last conversation of a partition can reach into its neighbours.
        held, inner = None, False
        for turns in _conversations(batches):
            if held:
                yield held
            found = _cut(turns, size)
            one, two = next(found), next(found, None)
            held = None if two else {**one, "whole": inner}
            if two:
                yield from ({**part, "whole": False} for part in chain([one, two], found))
            inner = True
        if held:
            yield {**held, "whole": False}

    cut = ordered.mapInArrow(lambda batches: _batches(parts(batches), schema), kind)
    return saved(cut.withColumn("part", F.monotonically_increasing_id()), "parts")


def _ways(parts: DataFrame) -> DataFrame:
    """The cheapest edits of each part for every state before and after it; ``rank`` orders those from one state."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                rows = []
                for before in range(4):
                    found = [(cheapest_edits(part["codes"], before, after), after) for after in (0, 1, 2, 3, END)]
                    ways = sorted((edits, cost, after) for (cost, edits), after in (f for f in found if f[0]))
                    rows += [(part["conv_id"], part["part"], before, after, cost, rank, edits) for rank, (edits, cost, after) in enumerate(ways)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    names = ["conv_id", "part", "before", "after", "cost", "rank", "edits"]
    kind = parts.schema["conv_id"].dataType.simpleString()
    return parts.select("conv_id", "part", "codes").mapInArrow(search, f"conv_id {kind}, part long, before long, after long, cost long, rank long, edits string")


def _path(ways: pa.Table) -> pa.Table:
    """The way to take through each part of one conversation: ``part``, ``before`` and ``after``."""
    parts = [list(rows) for _, rows in groupby(sorted(ways.to_pylist(), key=lambda w: w["part"]), key=lambda w: w["part"])]
    states, steps = {0: (0, 0)}, []  # of each state the cost and the place in alphabetical order
    for i, part in enumerate(parts):
        last, best = i == len(parts) - 1, {}
        for way in part:
            if way["before"] in states and (way["after"] == END) == last:
                cost, order = states[way["before"]]
                label = (cost + way["cost"], order, way["rank"], way["before"])
                best[way["after"]] = min(best.get(way["after"], label), label)
        orders = sorted((label[1:3], state) for state, label in best.items())
        states = {state: (best[state][0], order) for order, (_, state) in enumerate(orders)}
        steps.append({state: label[3] for state, label in best.items()})
    taken, after = [], END
    for part, step in zip(reversed(parts), reversed(steps)):
        taken.append({"part": part[0]["part"], "before": step[after], "after": after})
        after = step[after]
    return pa.Table.from_pylist(taken, pa.schema([(c, pa.int64()) for c in ("part", "before", "after")]))


def repair_conversations(turns: DataFrame, part_size: int = PART) -> DataFrame:
    """Every edit that makes the conversations sound, in order: ``conv_id``, ``step``, ``edit``, ``fault``,
    ``turn``, ``old_role``, ``role`` and ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns go by
    ``turn``, missing ones first, then by role and text. ``edit`` is K (kept), R (kept with another role), D
    (deleted) or I (inserted); role and text are null in deleted turns. ``fault`` is blank, duplicate
    (role and text occurred before), truncated (does not end in a full stop, ! or ?) or null. Missing
    roles and texts count as one space. An empty table gives no rows. The rows of a conversation are next
    to each other and in order.
    """
    rows = _described(turns)
    parts = _parts(rows, part_size)
    split = saved(_ways(parts.where("NOT whole")), "ways")
    taken = split.drop("edits").groupBy("conv_id").applyInArrow(_path, "part long, before long, after long")
    edits = split.join(taken, ["part", "before", "after"]).select("part", "edits")
    plans = parts.join(edits, "part", "left").select(*PLACE, "skip", "codes", "edits", F.lit(None).cast("string").alias("text"))
    texts = rows.select(*PLACE, F.lit(None).cast("long").alias("skip"), F.lit(None).cast("string").alias("codes"), F.lit(None).cast("string").alias("edits"), "text")
    # The plan of a part comes right before its first turn.
    ordered = plans.union(texts).repartition("conv_id").sortWithinPartitions(*PLACE, F.asc_nulls_last("skip"))
    fields = {f.name: f for f in ordered.schema}
    text = [StructField(c, StringType()) for c in ("edit", "fault", "old_role", "role", "text")]
    kind = StructType([fields["conv_id"], StructField("step", LongType()), text[0], text[1], fields["turn"], *text[2:]])
    schema = to_arrow_schema(kind)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for turns in _conversations(batches):
            plans, codes, edits, state, step, blank = deque(), iter(()), iter(()), 0, 0, {}
            for row in chain(turns, [None]):
                if row and row["codes"]:
                    plans.append((row["codes"], row["edits"] or cheapest_edits(row["codes"])[1]))
                    blank = {"conv_id": row["conv_id"], "turn": None, "old_role": None, "fault": None, "text": ""}
                    continue
                code = next(codes, None) if row else None
                if row and code is None:
                    codes, edits = map(iter, plans.popleft())
                    code = next(codes)
                for edit in edits:
                    step += 1
                    if edit != INSERT:
                        role, fault = divmod(ord(code) - ord("A"), 4)
                        new = {KEEP: row["role"], RENAME: NAMES[_answer(state)], DELETE: None}[edit]
                        yield {"conv_id": row["conv_id"], "step": step, "edit": edit, "fault": FAULTS[fault], "turn": row["turn"], "old_role": row["role"], "role": new, "text": row["text"] if new is not None else None}
                        state = {KEEP: role, RENAME: _answer(state), DELETE: state}[edit]
                        break
                    state = _answer(state)
                    yield {**blank, "step": step, "edit": edit, "role": NAMES[state]}

    return ordered.mapInArrow(lambda batches: _batches(apply(batches), schema), kind)


def summarize_repairs(repairs: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_conversations`, whose rows must still be in order.

    ``gaps`` counts the turn numbers that are missing between the first and the last, ``blank``,
    ``duplicate`` and ``truncated`` the faults, ``illegal`` the neighbours whose roles cannot follow each other.
    ``cost`` and ``audit`` are those of the edits, ``repaired_sha256`` is the digest of the sound
    conversation, one ``role:text`` after the other with line ends between them.
    """
    counts = ["gaps", *FAULTS[1:], "illegal", "cost"]
    kind = StructType([repairs.schema["conv_id"], *(StructField(c, LongType()) for c in counts), *(StructField(c, StringType()) for c in ("audit", "repaired_sha256"))])
    schema = to_arrow_schema(kind)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for steps in _conversations(batches):
            total, audit, digest, first, numbers, last, before = dict.fromkeys(counts, 0), [], hashlib.sha256(), True, 0, None, None
            for row in steps:
                edit, turn, fault = row["edit"], row["turn"], row["fault"]
                audit.append(edit)
                total["cost"] += {KEEP: 0, RENAME: RENAMED, DELETE: DELETED, INSERT: INSERTED}[edit]
                if fault:
                    total[fault] += 1
                    total["cost"] += BROKEN_OFF if fault == "truncated" and edit != DELETE else 0
                if edit != INSERT:
                    initial = row["old_role"][:1]
                    total["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
                    before = initial
                    if turn is not None and turn != last:
                        lowest, last, numbers = (turn if last is None else lowest), turn, numbers + 1
                if edit != DELETE:
                    digest.update(f"{'' if first else NEWLINE}{row['role']}:{row['text']}".encode())
                    first = False
            total["gaps"] = int(last - lowest) + 1 - numbers if numbers else 0
            yield {"conv_id": row["conv_id"], **total, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

    return repairs.mapInArrow(lambda batches: _batches(summarize(batches), schema), kind)


def repair_report(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """The repairs of ``turns`` for every ``conv_id`` of ``conversations``, also for those without turns."""
    found = summarize_repairs(repair_conversations(turns))
    empty = {c: 0 for c in found.columns[1:-2]} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return conversations.select("conv_id").distinct().join(found, "conv_id", "left").fillna(empty)
