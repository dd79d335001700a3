"""Repair of conversations against trying every sequence of edits, on made-up turns."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from functools import cache

from locus.llm.turn_repair import cheapest_edits, repair_report, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string, fault string, step long"


def best(turns) -> tuple[int, str, str]:
    """Cost, letters and role initials of the best repair, from all of them (inserts: two in a row at most)."""

    @cache
    def rest(at: int, initials: str, inserts: int) -> list[tuple[int, str, str]]:
        found = [(0, "", initials)] if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials) else []
        tries = []
        if inserts < 2:
            tries += [(5, "I", at, initials + r, inserts + 1) for r in "ua"]
        if at < len(turns):
            initial, fault = turns[at]
            tries.append((2, "D", at + 1, initials, 0))
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault == "truncated" else 0
                tries += [(extra, "K", at + 1, initials + initial, 0)] + [(1 + extra, "R", at + 1, initials + r, 0) for r in "ua"]
        for cost, letter, to, then, k in tries:
            if re.fullmatch("s?(ua)*u?", then):
                found += [(cost + c, letter + w, i) for c, w, i in rest(to, then, k)]
        return sorted(found)[:1]

    return rest(0, "", 0)[0]


def cost_of(turns, edits) -> int:
    read = iter(turns)
    total = 0
    for letter, _ in edits:
        fault = None if letter == "I" else next(read)[1]
        total += {"D": 2, "I": 5, "K": 0, "R": 1}[letter] + (5 if fault == "truncated" and letter != "D" else 0)
    return total


def test_first_of_the_cheapest_edits():
    kinds = [(r, f) for r in "suax" for f in (None, "truncated", "duplicate")]
    cases = [*itertools.product(kinds, repeat=2)] + [tuple(random.Random(i).choices(kinds + kinds[::3] * 4, k=i % 7 + 1)) for i in range(600)]
    for turns in cases:
        cost, letters, initials = best(turns)
        edits = cheapest_edits(list(turns))
        assert ("".join(e for e, _ in edits), cost_of(turns, edits)) == (letters, cost), turns
        assert "".join(s for e, s in edits if e != "D") == initials
    assert cheapest_edits([]) == []


def test_long_conversation():
    assert cheapest_edits([("u", None), ("a", None)] * 20000) == [("K", "u"), ("K", "a")] * 20000


def test_report(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Yes. "),
        (2, 5, "user", "Why?"), (2, 5, "user", "Why?"), (2, 7, "tool", "So."), (2, None, None, None),
        (3, 1, "user", " \n"), (3, 2, "user", "Cut of"),
        (4, None, "assistant", "é" * 100_000 + "."),
    ]
    df = spark.createDataFrame([(*r, "x", 9) for r in rows], SCHEMA).repartition(3)
    asked = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5)], "conv_id long")
    found = {r.conv_id: r for r in repair_report(df, asked).collect()}

    def digest(*turns: str) -> str:
        return hashlib.sha256("\n".join(turns).encode()).hexdigest()

    assert tuple(found[1]) == (1, 0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hi!", "assistant:Yes. "))
    assert tuple(found[2]) == (2, 1, 1, 1, 0, 3, 5, "DKDR", digest("user:Why?", "assistant:So."))
    assert tuple(found[3]) == (3, 0, 1, 0, 1, 1, 4, "DD", digest())
    assert tuple(found[4]) == (4, 0, 0, 0, 0, 0, 2, "D", digest())
    assert tuple(found[5]) == (5, 0, 0, 0, 0, 0, 0, "", digest())
    assert repair_turns(df).where("conv_id = 2").orderBy("step").select("edit", "role", "given_role", "fault").collect()[3] == ("R", "assistant", "tool", None)
    assert repair_report(df.limit(0), asked.limit(0)).count() == 0
