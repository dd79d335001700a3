"""Repair of conversations whose turns are missing, repeated, cut off or in the wrong role.

A well-formed conversation has at most one system turn, then user and assistant turns in
alternation, an assistant turn last. The cheapest edits that lead there are a shortest path
through a lattice: a node stands for the number of turns read and the role written last, an
arc for an edit. Bertsekas' auction algorithm finds it: a path grows along the arc that its
last node's price allows, or the price rises and the path shrinks by a node. Settled prices
are distances to the end, so every cheapest path runs over tight arcs (price = cost + next
price), and the first of them by letter at each node spells the first of all cheapest repairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}

#: Added for a turn that is cut off and stays.
TRUNCATED_COST = 5

#: What may follow each role initial ("" before the first turn), and what an insert or new role writes there.
_FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
_WRITES = {"": "u", "s": "u", "u": "a", "a": "u"}
_STATES = ("", "s", "u", "a")
_ROLES = {"u": "user", "a": "assistant"}
_BLANK = r"\x20\x09-\x0D"


def _arcs(turns: list[tuple[str, str | None]], at: int, state: str) -> Iterator[tuple[str, int, int, str]]:
    """Edits from a node by letter: the letter, its cost, and the turns read and role written after it."""
    if at < len(turns):
        initial, fault = turns[at]
        yield DELETE, COSTS[DELETE], at + 1, state
    yield INSERT, COSTS[INSERT], at, _WRITES[state]
    if at < len(turns) and fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        if initial and initial in _FOLLOWS[state]:
            yield KEEP, COSTS[KEEP] + extra, at + 1, initial
        yield REROLE, COSTS[REROLE] + extra, at + 1, _WRITES[state]


def cheapest_edits(turns: list[tuple[str, str | None]]) -> list[tuple[str, str]]:
    """Edits (letter, role initial after it) that repair turns given as (role initial, fault).

    Of the cheapest repairs, the one whose letters come first. Origins are taken from the last
    turn back, so each path ends at a settled node after a few steps, however long a conversation is.
    """
    price = [dict.fromkeys(_STATES, 0) for _ in range(len(turns) + 1)]
    settled = {(len(turns), ""), (len(turns), "a")}
    for origin in ((at, state) for at in range(len(turns), -1, -1) for state in _STATES):
        path = [origin]
        while path[-1] not in settled:
            at, state = path[-1]
            lowest, *node = min((cost + price[to][then], to, then) for _, cost, to, then in _arcs(turns, at, state))
            if price[at][state] < lowest:
                price[at][state] = lowest
                if len(path) > 1:
                    path.pop()
            else:
                path.append(tuple(node))
        settled.update(path)
        if origin[1] == _STATES[-1]:
            settled = {node for node in settled if node[0] <= origin[0]}
    at, state, edits = 0, "", []
    while at < len(turns) or state not in ("", "a"):
        for letter, cost, to, then in _arcs(turns, at, state):
            if price[at][state] == cost + price[to][then]:
                at, state = to, then
                edits.append((letter, state))
                break
    return edits


def _edit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each edit of each conversation; turns come in order, conversation by conversation."""

    def rows(conv_id, turns: list[tuple[str, str | None]]) -> pa.RecordBatch:
        edits = cheapest_edits(turns)
        places, read = [], 0
        for letter, _ in edits:
            read += letter != INSERT
            places.append(None if letter == INSERT else read)
        new = [_ROLES[state] if letter in (INSERT, REROLE) else None for letter, state in edits]
        columns = [pa.array([conv_id] * len(edits), id_type), pa.array(range(1, len(edits) + 1), pa.int64()), pa.array(places, pa.int64()), pa.array([e for e, _ in edits], pa.string()), pa.array(new, pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["conv_id", "step", "place", "edit", "new_role"])

    current, turns = None, []
    for batch in batches:
        id_type = batch["conv_id"].type
        for conv_id, initial, fault in zip(*(batch[c].to_pylist() for c in ("conv_id", "initial", "fault")), strict=True):
            if turns and conv_id != current:
                yield rows(current, turns)
                turns = []
            current = conv_id
            turns.append((initial, fault))
    if turns:
        yield rows(current, turns)


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, and the turns after them.

    `turns` has a row for each turn: conv_id, turn, role, text. Turns go by `turn`, nulls first,
    ties by role and text. Null roles and texts count as one space; other columns are ignored.
    A turn's first fault counts: 'blank' (no visible character), 'duplicate' (role and text came
    before in the conversation), 'truncated' (doesn't end in . ! or ?). Blank and duplicate turns
    must go. Roles go by their first letter; a role other than system, user or assistant can't stay.

    Returns a row for each edit: conv_id, step (from 1), edit (K keep, R give another role, D delete,
    I insert an empty turn), role and text after it (deleted turns: as they were), and turn,
    given_role and fault of the turn it reads (null for inserts). An empty table gives none.
    """
    said = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    said = said.repartition("conv_id")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    fault = (
        F.when(~F.col("text").rlike(f"[^{_BLANK}]"), "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?][{_BLANK}]*\z"), "truncated")
    )
    marked = said.withColumn("copy", copy).withColumn("place", place.cast("long")).withColumn("fault", fault).drop("copy")
    in_order = marked.select("conv_id", "place", F.substring("role", 1, 1).alias("initial"), "fault").repartition("conv_id").sortWithinPartitions("conv_id", "place")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    edits = in_order.mapInArrow(_edit_rows, f"conv_id {id_type}, step long, place long, edit string, new_role string")
    both = edits.join(marked, ["conv_id", "place"], "left")
    return both.select(
        "conv_id", "step", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        "turn", F.col("role").alias("given_role"), "fault",
    )


class _Summary:
    """What the edits of one conversation amount to, without keeping its texts."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal, self.cost, self.audit, self.digest = 0, 0, [], hashlib.sha256()
        self.turns, self.lowest, self.highest, self.seen, self.before, self.kept = 0, None, None, None, None, 0

    def add(self, edit: str, role: str, text: str, turn: int | None, given: str | None, fault: str | None) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
        if edit != DELETE:
            self.digest.update((("\n" if self.kept else "") + f"{role}:{text}").encode())
            self.kept += 1
        if edit == INSERT:
            return
        if fault:
            self.faults[fault] += 1
        if self.before is not None and self.before + given[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = given[:1]
        if turn is not None:
            self.lowest = turn if self.lowest is None else self.lowest
            self.turns += turn != self.highest
            self.highest = turn

    def row(self) -> dict:
        gaps = 0 if self.lowest is None else self.highest - self.lowest + 1 - self.turns
        return {"gaps": gaps, **self.faults, "illegal": self.illegal, "cost": self.cost, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


_SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, summary = None, None
    for batch in batches:
        done = []
        for conv_id, *cells in zip(*(batch[c].to_pylist() for c in ("conv_id", "edit", "role", "text", "turn", "given_role", "fault")), strict=True):
            if summary is None or conv_id != current:
                if summary is not None:
                    done.append({"conv_id": current, **summary.row()})
                current, summary = conv_id, _Summary()
            summary.add(*cells)
        if done:
            yield pa.RecordBatch.from_pylist(done)
    if summary is not None:
        yield pa.RecordBatch.from_pylist([{"conv_id": current, **summary.row()}])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """For each different conv_id of `conversations`: faults of its turns, the repair and its cost, a digest of the result.

    gaps counts turn numbers that are missing between the lowest and the highest, illegal the neighbours
    whose roles may not follow each other. A conversation without turns has zeros and an empty result.
    One task reads a conversation in order, since its digest is one running hash; it keeps a letter for each edit.
    """
    edits = repair_turns(turns).repartition("conv_id").sortWithinPartitions("conv_id", "step")
    found = edits.mapInArrow(_summaries, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {_SUMMARY}")
    whole = conversations.select("conv_id").distinct().join(found, "conv_id", "left")
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return whole.select("conv_id", *(F.coalesce(c, F.lit(empty.get(c, 0))).alias(c) for c in found.columns[1:]))
