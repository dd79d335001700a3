"""Collocations against counting every phrase of small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from locus.llm import collocations as module
from locus.llm.collocations import collocations

SCHEMA = "doc_id long, lang string, text string, word string, n long"


def expected(rows, least, covered, top):
    """Phrases of each language, from counting all of them."""
    counts: dict[str, Counter] = {}
    for _, lang, text, *_ in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        kept = []
        for p, a in f.items():
            if len(p) == 1 or a < least:
                continue
            longer = [q for q, b in f.items() if len(p) == 2 and len(q) == 3 and p in (q[:2], q[1:]) and b >= least and 100 * b >= covered * a]
            if not longer:
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], start=1):
            out.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up texts in two languages and none, with set phrases, repeated rows and odd texts."""
    rng = random.Random(3)
    out = [(1, "xa", None, "w", 1), (2, None, "", "w", 1), (3, None, "Lone", "w", 1), (4, "xb", " .,\t;\n!", "w", 1), (5, "xa", "so so " * 400, "w", 1)]
    for i in range(6, 160):
        words = []
        while len(words) < 40:
            words += rng.choice([["New", "york", "city"], ["in", "Spite", "of"], ["été", "na"], [rng.choice("abcdefgh")], ["x" * rng.randrange(1, 5)]])
        text = "".join(w + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n", " "]) for w in words)
        out.append((i, rng.choice(["xa", "xb", None]), text, "w", 1))
    return out + out[-20:]


@pytest.mark.parametrize("part", [50, 1 << 21])
def test_same_as_counting_every_phrase(spark, rows, part):
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = {tuple(r) for r in collocations(df, least=5, top=25, part_suffixes=part).collect()}
    assert found == expected(rows, 5, 50, 25)
    assert len(found) > 50


def test_empty_table(spark, rows):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_task_sends_its_suffixes_slice_by_slice(monkeypatch):
    """What a task holds depends on the slice, not on how many texts come in one batch."""
    monkeypatch.setattr(module, "SLICE_BYTES", 1000)
    texts = pa.record_batch({"lang": ["xa"] * 50, "text": [f"w{i} and then some more of it " * 10 for i in range(50)]})
    sent = list(module._suffixes(4, np.array([], np.uint64))(iter([texts])))
    assert len(sent) >= 10
    suffixes = sum(int(np.frombuffer(n.as_buffer(), np.int32).sum()) for batch in sent for n in batch["n"])
    assert suffixes == 50 * 70
