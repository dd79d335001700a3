"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import re
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from locus.llm import byte_bpe, chat, decontamination, language, nearest, passages, quality, similar_sets, toxicity, url_lists

DOCS = "doc_id long, text string, n_words string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so", "vi", "na") for b in ("ra", "n", "sto", "l", "pe", "xi")]


def fold(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Made-up documents: random ones, exact and near copies, shared passages, repeats, and odd ones."""
    rng = random.Random(7)

    def words(n: int) -> list[str]:
        return rng.choices(WORDS, k=n)

    base, passage = words(120), words(45)
    rows: list[str | None] = [None, "", " \n\t ", "kara", "Kara", " été \U0001f642", "lo " * 90, "ab cd ef " * 60, " ".join(words(6000))]
    rows += [" ".join(base)] * 4
    for edits in (1, 2, 3, 4, 6, 9, 14):
        own = base.copy()
        for at in rng.sample(range(120), edits):
            own[at] = rng.choice(WORDS).upper()
        rows.append("\n".join(own))
    rows += [" ".join(words(30) + passage + words(rng.randrange(40))) for _ in range(8)]
    rows += [" ".join(words(rng.randrange(1, 12))) for _ in range(25)]
    rows += ["a b c d e f g", "a b c d e f g h", "a b c d e f"]
    ids = list(range(100, 100 + len(rows)))
    rng.shuffle(ids)
    return list(zip(ids, rows, strict=True))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in texts], DOCS).repartition(5)


def test_repeated_passages(spark, docs, texts):
    seen: set[tuple[str, ...]] = set()
    expected = {}
    for doc, text in sorted(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        expected[doc] = (len(words), len(gone), [w for i, w in enumerate(words) if i not in gone])
    rows = passages.remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in rows} == expected
    assert any(removed for _, removed, _ in expected.values())
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0


def similar_groups(texts: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    """The number of shingles and the group of each text, from comparing all pairs."""
    sets = {}
    for doc, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", fold(text))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    group = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {d: (len(sets[d]), group[d]) for d in sets}


def test_similar_groups(spark, docs, texts):
    rows = similar_sets.group_similar(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == similar_groups(texts)
    assert similar_sets.group_similar(docs.limit(0)).count() == 0


def test_small_sets_that_share_one_pair(spark, monkeypatch):
    """Made-up copies of a short text with five words of their own each, where sets of up to 40 shingles publish pairs."""
    monkeypatch.setattr(similar_sets, "largest_small_set", lambda *_: 40)
    base = " ".join(WORDS[:21])
    rows = [(0, base)] + [(i, " ".join([base, *(f"own{i}x{k}" for k in range(5))])) for i in range(1, 31)]
    found = similar_sets.group_similar(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    expected = similar_groups(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert {group for _, group in expected.values()} == {0}


def test_long_inverted_lists_and_blocks(spark, monkeypatch):
    """Many near copies, with lists and blocks so short that they are split."""
    monkeypatch.setattr(similar_sets, "BLOCK", 8)
    rng = random.Random(3)
    base = rng.choices(WORDS, k=200)
    rows = [(i, " ".join(w if at != 5 * i % 200 else f"own{i}" for at, w in enumerate(base))) for i in range(40)]
    found = similar_sets.group_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0} and len(found) == 40


@pytest.mark.parametrize("part_bytes", [decontamination.PART_BYTES, 90])
def test_benchmark_passages(spark, docs, texts, part_bytes):
    long = next(t for _, t in texts if t and len(t) > 9000).split()
    items = [("b", " ".join(long[40:70]).upper()), ("a", " ".join(long[60:75])), ("short", "Kara!"), (None, "lo lo"), ("none", None), ("far", "word " * 20)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    pattern, windows = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), []
    for item, text in items:
        words = pattern.findall(fold(text))
        size = min(13, len(words))
        windows += [(item, words[i : i + size]) for i in range(len(words) - size + 1) if size]
    marked = decontamination.find_benchmark_passages(docs.union(docs.limit(5)), benchmark, part_bytes=part_bytes).collect()
    assert len(marked) == len(texts) + 5
    for r in marked:
        words, hit, found = pattern.findall(fold(dict(texts)[r.doc_id])), set(), set()
        for item, window in windows:
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found |= {item} - {None}
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    assert decontamination.find_benchmark_passages(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_token_ids(spark, texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = {token: i for i, token in enumerate(byte_bpe.read_ranks(path))}
    other = tiktoken.Encoding("other", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = texts + [(1, "<|endoftext|> it's 12345  \r\n\n x\x00漢字"), (2, "a" * 3000)]
    encoded = byte_bpe.encode_texts(spark.createDataFrame(rows, "doc_id long, text string"), path, verify=True)
    for r in byte_bpe.decode_ids(encoded, path).collect():
        assert r.intact and r.ids == other.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()


def test_chat_examples(spark):
    """Made-up turns with nulls, ties and markers inside texts."""
    rows = [(1, 0, "system", "be\\brief <|end|>"), (1, 1, "user", "hi <|turn|>"), (1, 2, "assistant", "yes\\"), (1, 3, "user", None), (1, 4, "assistant", "<\\|"), (1, 5, "user", "bye"), (2, None, None, None)]
    examples = chat.assistant_examples(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    one = sorted((r for r in examples.collect() if r.conv_id == 1), key=lambda r: r.example)
    assert [r.text[r.loss_from : r.loss_to] for r in one] == ["yes\\\\", "<\\\\|", ""]
    assert all(b.text.startswith(a.text) for a, b in zip(one, one[1:], strict=False))
    back = {r.conv_id: r for r in chat.read_back(examples).collect()}
    said = "".join(f"{role or ''}\n{text or ''}\n" for conv, _, role, text in rows if conv == 1)
    loss = "yes\\<\\|"
    digest = spark.range(1).select(F.sha2(F.lit(said), 256), F.sha2(F.lit(loss), 256)).first()
    assert (back[1].n_turns, back[1].turns_sha256, back[1].loss_chars, back[1].loss_sha256) == (6, digest[0], len(loss), digest[1])
    assert (back[2].n_turns, back[2].loss_chars) == (1, 0)


@pytest.mark.parametrize("limits", [{}, {"block": 40, "query_block": 7, "leaf": 8}])
def test_nearest(spark, limits):
    rng = np.random.default_rng(5)
    vectors = np.floor(200 * (rng.integers(0, 4, (600, 1)) + rng.normal(size=(600, 6)) / 4))
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (910, [1.0, None]), (920, [float("nan")] * 6)]
    found = nearest.nearest_vectors(spark.createDataFrame(rows, "id long, vector array<double>"), F.col("id") % 10 == 0, k=4, **limits)
    expected = set()
    for q in range(0, 600, 10):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(600), -scores)).tolist() if i != q][:4]
        expected |= {(q, n + 1, i, int(scores[i])) for n, i in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == expected


def test_vectors_of_many_widths(spark, monkeypatch):
    """Made-up vectors: widths that no pivot has, empty vectors, one vector alone, and no rows."""
    monkeypatch.setattr(nearest, "PIVOTS", 3)
    rows = [(i, [float(i)] * (i % 4)) for i in range(40)] + [(100, [1.0] * 9)]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    expected = set()
    for q, v in rows:
        scores = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i) for i, w in rows if len(w) == len(v) and i != q)
        expected |= {(q, n + 1, i, int(-s)) for n, (s, i) in enumerate(scores[:2])}
    assert {tuple(r) for r in nearest.nearest_vectors(vectors, F.lit(True), k=2, block=5, leaf=2).collect()} == expected
    assert nearest.nearest_vectors(vectors.limit(0), F.lit(True)).count() == 0


def test_url_lists(spark):
    def day(n: int) -> datetime:
        return datetime(2024, 1, n)

    changes = [("bad.org", "block", day(2)), ("bad.org", "remove", day(6)), ("ok.bad.org", "allow", day(3)), ("site.net/ads/", "block", day(1)), (None, "block", day(1)), ("x.org", "odd", day(1))]
    captures = [(1, "http://bad.org/", day(1)), (2, "HTTPS://www.Bad.org:80/a", day(2)), (3, "http://ok.bad.org/?q", day(4)), (4, "http://bad.org", day(6)), (5, "http://site.net/ads/1.html", day(9)), (6, "http://site.net/adsense", day(9)), (7, None, day(3)), (8, "http://bad.org", None)]
    found = url_lists.filter_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"), spark.createDataFrame(changes, "entry string, action string, changed_at timestamp"))
    assert {r.page_id: (r.blocked, r.entry) for r in found.collect()} == {1: (False, None), 2: (True, "bad.org"), 3: (False, "ok.bad.org"), 4: (False, None), 5: (True, "site.net/ads"), 6: (False, None), 7: (False, None), 8: (False, None)}


def test_learned_scores(spark):
    """Held-out accuracy on the small documents table."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = language.language_report(spark, root).join(docs, "doc_id").where("held_out")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scores = quality.quality_report(spark, root).withColumnRenamed("quality", "points").join(labels, "doc_id")
    means = {r.quality: r.points for r in scores.groupBy("quality").agg(F.avg("points").alias("points")).collect()}
    assert means[1] > means[0] + 0.3
    toxic = toxicity.toxicity_report(spark, root).join(labels, "doc_id").groupBy("toxic").agg(F.avg("score").alias("score")).collect()
    assert {r.toxic: r.score for r in toxic}[1] > 2 * {r.toxic: r.score for r in toxic}[0]


def test_rare_toxic_words_count(spark, monkeypatch):
    """Made-up texts: a word that one toxic text has once speaks for toxicity, however few words are sent to every task."""
    rows = [(f"{a}{b} kitchen{a}", 0) for a in WORDS for b in WORDS[:20]] + [("kitchenware kitchenzork", 1), ("lora lora mipe", 1)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    texts = spark.createDataFrame([(1, "Kitchenzork!"), (1, "kitchenkara kitchenzork kitchenzork unseen"), (None, None), (2, "kitchenkara lora mipe")], "doc_id long, text string")
    found = []
    for most in (1_000_000, 60, 0):
        monkeypatch.setattr(toxicity, "COMMON_WORDS", most)
        scored = toxicity.language_ratio(texts, toxicity.learn_toxicity(labelled)).collect()
        found.append(sorted((r.words, r.ratio) for r in scored))
    assert dict(found[0])[1] > 0
    for other in found[1:]:
        assert np.allclose(other, found[0])


def test_slight_evidence_counts(spark):
    """Made-up texts: a word that toxic texts have only somewhat more often still tells its text from others."""
    rows = [("mora kelo", 0)] * 60 + [("mora tuvi", 0)] * 20 + [("mora tuvi", 1)] * 50 + [("mora kelo", 1)] * 30
    model = toxicity.learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    ratio = {r.doc_id: r.ratio for r in toxicity.language_ratio(spark.createDataFrame([(1, "tuvi"), (2, "kelo")], "doc_id long, text string"), model).collect()}
    assert ratio[1] > 0 > ratio[2]


def test_languages_with_many_copies(spark, monkeypatch):
    """Made-up texts: thousands of copies of one text leave room for the others of its language."""
    monkeypatch.setattr(language, "SAMPLE", 20)
    rows = [("kara lomi", "a")] * 4000 + [(f"kara {w} lora", "a") for w in WORDS[:5]] + [(f"zyx quv {i} wyz", "b") for i in range(30)]
    names, weights = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    texts = spark.createDataFrame([(1, "kara lora"), (2, "quv wyz")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.predict_language(texts, (names, weights)).collect()} == {1: "a", 2: "b"}


def test_quality_sample_is_bounded(spark, monkeypatch):
    """Made-up texts: null texts aren't learned from, and copies come as one text with their number."""
    learned = []

    def fit(features, labels, **options):
        learned.append((len(features), options.get("counts")))
        return toxicity.fit_logistic(features, labels, **options)

    monkeypatch.setattr(quality, "fit_logistic", fit)
    rows = [None] * 300 + ["kara lomi, sto."] * 300 + [f"{a} {b} Xi{a}." for a in WORDS[:15] for b in WORDS[:20]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string")
    for most, expected in ((50, 50), (1000, 301)):
        monkeypatch.setattr(quality, "SAMPLE", most)
        assert quality.score_quality(docs).where("quality > 0").count() == 600
        assert learned[-1][0] == expected
    counts = learned[-1][1]
    assert np.isclose(counts.max() / counts.min(), 300)


def test_scores_without_evidence(spark):
    rows = spark.createDataFrame([(1, None, "en"), (2, "", None), (3, "123 !", "en")], "doc_id long, text string, lang string")
    empty = rows.limit(0)
    for learned in (rows, empty):
        assert {r.lang_pred for r in language.predict_language(rows, language.learn_languages(learned)).collect()} == {"und"}
    assert quality.score_quality(empty).count() == 0 and quality.score_quality(rows).where("doc_id < 3 AND quality = 0").count() == 2
    labels = spark.createDataFrame([(1, 1), (3, None)], "doc_id long, toxic int")
    assert {r.score for r in toxicity.score_toxicity(rows, labels, F.lit(False)).collect()} == {0.0}
