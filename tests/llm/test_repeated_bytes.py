"""Suffix arrays against plain sorting, and removal of repeated bytes against looking up every window of made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from locus.llm.repeated_bytes import remove_repeated_bytes
from locus.llm.suffix_arrays import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, kept string, spans long, version int"


def test_suffix_arrays():
    rng = np.random.default_rng(1)
    for n in range(400):
        s = np.tile(rng.integers(0, (1, 2, 3, 200)[n % 4], n % 40).astype(np.uint8), n % 5 + 1)
        letters = s.tolist()
        order = suffix_array(s)
        assert order.tolist() == sorted(range(len(s)), key=lambda i: letters[i:])
        assert suffix_array(s.astype(np.int64) + 2000).tolist() == order.tolist()
        previous, same = common_prefixes(s, order)
        for a, b in zip(order[:-1].tolist(), order[1:].tolist(), strict=True):
            k = 0
            while max(a, b) + k < len(s) and letters[a + k] == letters[b + k]:
                k += 1
            assert (previous[b], same[b]) == (a, k)


def expected(rows, length):
    """Every window of every text, looked up among all others."""
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    uses = Counter(t[p : p + length] for _, t in texts for p in range(len(t) - length + 1))
    out = Counter()
    for i, t in texts:
        gone = bytearray(len(t))
        for p in range(len(t) - length + 1):
            if uses[t[p : p + length]] > 1:
                gone[p : p + length] = b"\1" * length
        runs = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out[i, bytes(b for b, g in zip(t, gone) if not g), len(t), sum(gone), runs] += 1
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, a passage that many share, repeats inside a text, one letter only, and odd ones."""
    rng = random.Random(5)

    def text(n: int) -> str:
        return "".join(rng.choices("abcdeé ", k=n))

    base, passage = text(300), text(90)
    texts = [None, "", "a", "é" * 20, "x" * 700, "xy" * 150, "\n" + base, base, base[:150] + "Z" + base[151:], text(50) * 3, text(9000)]
    texts += [text(rng.randrange(60)) + passage + text(rng.randrange(60)) for _ in range(60)]
    texts += [text(rng.randrange(120)) for _ in range(40)]
    out = [(i, t, "clash", 1, 2) for i, t in enumerate(texts)]
    return out + out[-3:] + [(7, "another text under a number that is taken " + passage, "clash", 1, 2)]


@pytest.mark.parametrize("shard", [1500, 4 << 20])
def test_same_as_looking_up_every_window(spark, rows, shard):
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = Counter((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeated_bytes(df, length=40, shard_bytes=shard).collect())
    assert found == expected(rows, 40)


def test_text_of_several_chunks(spark):
    long = "".join(random.Random(8).choices("abcdefghij", k=2_300_000))
    rows = [(1, long, "", 0, 0), (2, "k" + long[1_048_000:1_049_200] + "k", "", 0, 0), (3, long[2_299_500:], "", 0, 0)]
    found = {r.doc_id: (r.n_removed, r.n_spans) for r in remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: (1700, 2), 2: (1200, 1), 3: (500, 1)}


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], SCHEMA)).count() == 0
