"""Repair of conversations: the cheapest edits that make the turns of each one alternate.

A sound conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn. Four states say what may follow: nothing yet, after
a system turn, after a user turn, after an assistant turn. For every row, a
vector holds the least cost from each state to the end of the conversation.

The vectors are computed from the last row back, but stored only at
checkpoints, which lie further apart as the conversation grows: about the
square root of its length in number and in distance. A forward pass then
recomputes one block of vectors at a time and writes out the edits, so that a
task holds one block of rows, however long a conversation is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.llm.tables import stored

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
#: Added for every cut-off text that stays.
TRUNCATED_COST = 3

#: The state after a kept turn, by the first letter of its role and the state before.
_KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
#: The state after the only turn that may be put in, and that turn's role by the new state.
_NEXT = (2, 2, 3, 2)
_ROLES = {2: "user", 3: "assistant"}
#: Costs at the end of a conversation: a pair must be completed.
_END = (0, 6, 3, 0)
#: Rows of the first block; later ones grow with the square root of the position.
_BLOCK = 64

ROW = "conv_id long, turn long, role string, text string, fault string, block long, position long"
REPAIRED = "conv_id long, turn long, role string, text string, fault string, edit string, new_role string"


@lru_cache(maxsize=1 << 16)
def _before(initial: str, fault: str | None, after: tuple[int, ...]) -> tuple[tuple[int, ...], list[tuple[str, int]]]:
    """Costs before a row from those after it, and each state's edits up to that row with the state they lead to.

    Costs are relative to the least one. Among equally cheap edits, the first letter in ASCII order wins.
    """
    ways: list[list[tuple[int, str, int]]] = []
    for state in range(4):
        own = [(COSTS[DELETE] + after[state], DELETE, state)]
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED_COST if fault == "truncated" else 0
            kept = _KEPT.get(initial, {}).get(state)
            if kept is not None:
                own.append((extra + after[kept], KEEP, kept))
            own.append((COSTS[REROLE] + extra + after[_NEXT[state]], REROLE, _NEXT[state]))
        ways.append(own)
    costs = [min(own)[0] for own in ways]
    for _ in range(3):
        costs = [min(cost, COSTS[INSERT] + costs[_NEXT[state]]) for state, cost in enumerate(costs)]
    edits = []
    for state in range(4):
        letters = ""
        while True:
            tight = [(edit, new) for cost, edit, new in ways[state] if cost == costs[state]]
            if costs[state] == COSTS[INSERT] + costs[_NEXT[state]]:
                tight.append((INSERT, _NEXT[state]))
            edit, state = min(tight)
            letters += edit
            if edit != INSERT:
                break
        edits.append((letters, state))
    least = min(costs)
    return tuple(cost - least for cost in costs), edits


def marked_turns(turns: DataFrame) -> DataFrame:
    """Order the turns of each conversation and name the first fault of each.

    Turns are in order of ``turn`` (nulls first), then role and text. Faults:
    ``blank`` (no text), ``duplicate`` (role and text were there before),
    ``truncated`` (the text doesn't end with ``.``, ``!`` or ``?``).
    """
    order = [F.col(c).asc_nulls_first() for c in ("turn", "role", "text")]
    blanks = r"[\x20\x09-\x0D]"
    repeat = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(order[0])) > 1
    fault = (F.when(~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("_repeat"), "duplicate")
             .when(~F.col("text").rlike(rf"[.!?]{blanks}*\z"), "truncated"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(order)) - 1
    return (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .withColumn("_repeat", repeat).withColumn("position", place.cast("long"))
            .select("conv_id", "turn", "role", "text", fault.alias("fault"),
                    F.floor(F.sqrt(F.col("position") / _BLOCK)).alias("block"), "position"))


def _checkpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk back through conversations; give each block but the last the costs after its last row."""
    current, last_block, costs = None, None, _END
    for batch in batches:
        found = []
        for conversation, block, initial, fault in zip(*[column.to_pylist() for column in batch.columns[:4]]):
            if (conversation,) != current:
                current, last_block, costs = (conversation,), block, _END
            if block != last_block:
                found.append((conversation, block, costs))
                last_block = block
            costs = _before(initial, fault, costs)[0]
        columns = list(zip(*found)) or [(), (), ()]
        yield pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                               pa.array(columns[2], pa.list_(pa.int64()))], ["conv_id", "block", "ahead"])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk forward, one block at a time; a block with costs after it starts with them."""
    current, state, found = None, 0, []
    ends = {1: [2, 3], 2: [3]}

    def put_in(conversation: int, states: list[int]) -> None:
        found.extend((conversation, None, None, "", None, INSERT, _ROLES[x]) for x in states)

    def flush() -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * 7
        found.clear()
        kinds = [pa.int64(), pa.int64(), *[pa.string()] * 5]
        return pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, kinds)],
                               ["conv_id", "turn", "role", "text", "fault", "edit", "new_role"])

    for (conversation, _), rows in groupby(_rows(batches), lambda row: (row[0], row[5])):
        if current != (conversation,):
            if current:
                put_in(*current, ends.get(state, []))
            current, state = (conversation,), 0
        block = list(rows)
        costs = tuple(block[0][7]) if block[0][7] is not None else _END
        block = [row for row in block if row[7] is None]
        ways = []
        for row in reversed(block):
            costs, edits = _before((row[2] or "")[:1], row[4], costs)
            ways.append(edits)
        for (_, turn, role, text, fault, *_), edits in zip(block, reversed(ways)):
            letters, after = edits[state]
            for _ in letters[:-1]:
                state = _NEXT[state]
                put_in(conversation, [state])
            edit = letters[-1]
            new_role = {DELETE: None, KEEP: role}.get(edit, _ROLES.get(after))
            found.append((conversation, turn, role, text, fault, edit, new_role))
            state = after
        if len(found) >= 4096:
            yield flush()
    if current:
        put_in(*current, ends.get(state, []))
    yield flush()


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation, one row for each, in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. ``edit`` is ``D`` (the turn goes; blank and repeated ones
    must), ``I`` (an empty turn is put in), ``K`` (it stays) or ``R`` (it gets
    the other role). ``new_role`` is the role afterwards, null for turns that
    go. Rows of one conversation lie in one partition, in order. Turns put in
    have no ``turn``, ``role`` or ``fault``. A null role fits nowhere, and a
    null text is blank.
    """
    marked = stored(marked_turns(turns))
    codes = marked.select("conv_id", "block", F.coalesce(F.substring("role", 1, 1), F.lit("")).alias("initial"),
                          "fault", "position")
    ahead = (codes.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("position"))
             .mapInArrow(_checkpoints, "conv_id long, block long, ahead array<long>"))
    ahead = ahead.select("conv_id", *[F.lit(None).cast(kind).alias(name) for name, kind in
                                      (("turn", "long"), ("role", "string"), ("text", "string"), ("fault", "string"))],
                         "block", F.lit(-1).cast("long").alias("position"), "ahead")
    rows = marked.withColumn("ahead", F.lit(None).cast("array<long>")).unionByName(ahead)
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "block", "position")
            .mapInArrow(_repair, REPAIRED))


def repair_summaries(turns: DataFrame) -> DataFrame:
    """One row for each conversation with turns: its faults, the cost and letters of the edits, and a digest.

    ``gaps`` counts the numbers missing between the first and the last turn,
    ``illegal`` the neighbouring turns whose roles can't follow each other.
    ``repaired_sha256`` is taken of the lines ``role:text`` after the repair.
    A digest needs its rows in order, so one task reads a conversation through,
    without keeping it.
    """
    return repaired_turns(turns).mapInArrow(_summaries, SUMMARY)


SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import hashlib

    found = []
    for conversation, rows in groupby(_rows(batches), lambda row: row[0]):
        faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        digest, letters, before, separator = hashlib.sha256(), [], None, ""
        first = last = None
        cost = illegal = turns = 0
        for _, turn, role, text, fault, edit, new_role in rows:
            letters.append(edit)
            cost += COSTS[edit]
            if edit != INSERT:
                initial = (role or "")[:1]
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                if fault:
                    faults[fault] += 1
                    cost += TRUNCATED_COST * (fault == "truncated" and edit != DELETE)
                if turn is not None and turn != last:
                    first, last, turns = turn if first is None else first, turn, turns + 1
            if edit != DELETE:
                digest.update(f"{separator}{new_role}:{text}".encode())
                separator = "\n"
        gaps = last - first + 1 - turns if turns else 0
        found.append((conversation, gaps, *faults.values(), illegal, cost, "".join(letters), digest.hexdigest()))
        if len(found) >= 4096:
            yield _summary(found)
            found = []
    yield _summary(found)


def _summary(found: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*found)) or [()] * 9
    names = [part.split()[0] for part in SUMMARY.split(", ")]
    kinds = [*[pa.int64()] * 7, pa.string(), pa.string()]
    return pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, kinds)], names)
