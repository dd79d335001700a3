"""The chain from raw documents to token ids, on made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru", "te") for b in ("ra", "n", "sto", "l") for c in ("pe", "xi", "d", "")]


@pytest.fixture(scope="module")
def case(spark, tmp_path_factory):
    """Documents with copies, a shared passage, benchmark text and odd texts; and what each should become."""
    rng = random.Random(3)

    def words(n: int) -> list[str]:
        return rng.choices(WORDS, k=n)

    base, passage, item = words(80), words(30), words(20)
    near = [*base[:40], "other", *base[41:]]
    first, second = words(40), words(40)
    texts = {1: base, 2: base, 3: near, 10: first + passage, 11: second + passage, 20: words(20) + item + words(20), 40: words(20000), 41: words(50)}
    rows = [(i, " ".join(t), None if i == 41 else "aa", "s", None) for i, t in texts.items()]
    rows += [(30, None, None, None, None), (31, "", "aa", None, 0), (32, "12 3 !", None, "s", 6)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, " ".join(item)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {1: base, 10: first + passage, 11: second, 40: texts[40], 41: texts[41]}


def test_every_stage_takes_effect(spark, case):
    folder, expected = case
    done = corpus_pipeline.run(spark, folder)
    assert done.columns == ["doc_id", "text", "lang", "source", "n_chars", "ids", "n_tokens", "intact"]
    rows = {r.doc_id: r for r in done.collect()}
    assert {i: r.text.split() for i, r in rows.items()} == expected
    assert all(r.lang == "aa" and r.intact and r.n_tokens == len(r.ids) > 0 for r in rows.values())
    assert rows[11].n_chars == len(rows[11].text)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_with_odd_rows(spark, case, name, stage):
    """No rows, rows with nulls alone, whole rows repeated, and a column whose name an operator uses."""
    folder, _ = case
    empty = spark.createDataFrame([], SCHEMA)
    assert stage(spark, empty, folder).count() == 0
    rows = [(1, None, None, None, None), (2, "", None, None, None), (5, "Kara lo mi", "aa", "s", 10), (5, "Kara lo mi", "aa", "s", 10)]
    odd = spark.createDataFrame([(*r, "mine") for r in rows], SCHEMA + ", n_words string")
    out = stage(spark, odd, folder)
    assert out.columns[:6] == odd.columns
    assert [r.text for r in out.collect() if r.doc_id == 5] == ["Kara lo mi"] * 2
