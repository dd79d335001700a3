"""Text quality without hand-made labels.

Heuristic labellers look at a text and say good, bad or nothing. Expectation-maximisation
over how often each combination of votes occurs estimates how accurate each labeller is
and how many texts are good, which gives every combination a probability. A linear scorer
over hashed word shapes learns these, so that texts no labeller judged get a score, too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locus.llm.frames import map_batches, one_of_each, table, with_columns_from
from locus.llm.toxicity import fit_logistic
from locus.llm.words import SPACES, Words, mix, range_codes, split_words, text_slices

SHAPE_BITS = 10
#: Texts from which the linear scorer learns.
SAMPLE = 5000

_KIND = np.full(256, ord("a"), dtype=np.uint8)
_KIND[:128] = [ord("A") if chr(b).isupper() else ord("a") if chr(b).islower() else ord("0") if chr(b).isdigit() else b for b in range(128)]
_SHAPE_CODES = mix(_KIND.astype(np.uint64) + np.uint64(1)) | np.uint64(1)


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def votes(words: Words) -> np.ndarray:
    """A row of votes for each text: 1 good, 0 bad, -1 no opinion.

    The labellers look at the number of words, their mean length, the share of symbols,
    of capitals and of repeated neighbours, and at how words end and how many end a sentence.
    """
    n, kinds = words.counts, _KIND[words.data]
    size = np.maximum(1, np.diff(words.text_at))
    many = np.maximum(1, n)
    symbols = _per_text(np.isin(words.data, list(b"#$%&*|<>{}=~^")), words.text_at) / size
    capitals = _per_text(kinds == ord("A"), words.text_at) / size
    length = _per_text(words.end - words.begin, words.first) / many
    again = np.zeros(len(words.codes), dtype=bool)
    again[1:] = words.codes[1:] == words.codes[:-1]
    again = _per_text(again, words.first) / many
    last = kinds[words.end - 1]
    letters = _per_text((last == ord("a")) | np.isin(last, list(b",.")), words.first) / many
    stops = _per_text(last == ord("."), words.first) / many

    def vote(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
        return np.where(n == 0, 0, np.where(bad, 0, np.where(good, 1, -1)))

    return np.stack(
        [
            vote(n >= 60, n < 8),
            vote((length > 3.5) & (length < 8.5), (length < 2) | (length > 14)),
            vote(symbols < 0.002, symbols > 0.02),
            vote(capitals < 0.06, capitals > 0.25),
            vote(again < 0.02, again > 0.15),
            vote(letters > 0.97, letters < 0.7),
            vote((stops > 0.02) & (stops < 0.2), (stops == 0) & (n > 40)),
        ],
        axis=1,
    )


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability that a text is good for each pattern of votes, by expectation-maximisation.

    Labellers err independently, each at a rate of its own for good and for bad texts.
    The start takes majorities as right, so `good` keeps its meaning.
    """
    given = patterns >= 0
    good = (1 + (patterns == 1).sum(axis=1)) / (2 + given.sum(axis=1))
    good = np.clip(good**3 / (good**3 + (1 - good) ** 3), 0.02, 0.98)
    for _ in range(rounds):
        weight = np.stack([1 - good, good]) * counts
        share = (weight.sum(axis=1) + 1) / (weight.sum() + 2)
        yes = (weight @ (patterns == 1) + 1) / (weight @ given + 2)
        evidence = np.log(share)[:, None] + np.where(patterns == 1, np.log(yes)[:, None], 0).sum(axis=2) + np.where(patterns == 0, np.log(1 - yes)[:, None], 0).sum(axis=2)
        good = 1 / (1 + np.exp(np.clip(evidence[0] - evidence[1], -30, 30)))
    return good


def _shapes(words: Words) -> np.ndarray:
    """For each text, the share of its words in each bucket of hashed shapes (letters, capitals, digits and marks)."""
    size = 1 << SHAPE_BITS
    codes = range_codes(_SHAPE_CODES[words.data], words.begin, words.end)
    codes[1:] ^= (words.codes[1:] == words.codes[:-1]).astype(np.uint64) << np.uint64(63)
    bucket = (codes >> np.uint64(64 - SHAPE_BITS)).astype(np.int64)
    texts = len(words.first) - 1
    return np.bincount(words.owner * size + bucket, minlength=texts * size).reshape(texts, size) / np.maximum(1, words.counts)[:, None]


def _parts(texts: pa.Array):
    for row, to, data, at in text_slices(texts):
        for begin in range(0, to - row, 500):
            own = at[begin : begin + 501]
            yield split_words(data[own[0] : own[-1]], own - own[0], SPACES)


def _vote_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    cast = np.concatenate([votes(words) for words in _parts(batch.column("text"))])
    return pa.record_batch({"votes": pa.array(["".join("01-"[v] for v in row) for row in cast.tolist()], pa.string())})


def _sample_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    both = [(votes(words), _shapes(words).astype(np.float32)) for words in _parts(batch.column("text"))]
    rows = [("".join("01-"[v] for v in row.tolist()), shape.tobytes()) for cast, shapes in both for row, shape in zip(cast, shapes, strict=True)]
    return pa.record_batch({"votes": pa.array([r[0] for r in rows], pa.string()), "shapes": pa.array([r[1] for r in rows], pa.binary()), "copies": batch.column("copies")})


def score_quality(docs: DataFrame) -> DataFrame:
    """Add `quality` (0 to 1, higher is better) to the columns of `docs` but its text.

    Votes are counted over all texts. The linear scorer learns from SAMPLE different texts,
    or all if there are fewer: the first in the order of their hashes, each weighted by its
    number of copies. Null and wordless texts score 0. A column `quality` is replaced.
    """
    texts = docs.select("text")
    rows = map_batches(texts, _vote_rows, "votes string").groupBy("votes").count().orderBy("votes").collect()
    weights = np.zeros((1 << SHAPE_BITS) + 1)
    if rows:
        patterns = np.array([["01-".index(c) if c != "-" else -1 for c in r["votes"]] for r in rows], dtype=np.int64)
        good = dict(zip((r["votes"] for r in rows), estimate_accuracies(patterns, np.array([r["count"] for r in rows], dtype=float)), strict=True))
        coded = texts.where("text IS NOT NULL").withColumn("code", F.xxhash64("text"))
        chosen = coded.groupBy("code").agg(F.count("*").alias("copies")).orderBy("code").limit(SAMPLE)
        sample = map_batches(one_of_each(coded, chosen), _sample_rows, "votes string, shapes binary, copies long").collect()
        if sample:
            shapes = np.frombuffer(b"".join(r["shapes"] for r in sample), dtype=np.float32).reshape(len(sample), -1).astype(float)
            copies = np.array([r["copies"] for r in sample], dtype=float)
            weights = fit_logistic(shapes, np.array([good[r["votes"]] for r in sample]), ridge=0.05, counts=copies / copies.mean())

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = []
        for words in _parts(batch.column("text")):
            points = _shapes(words) @ weights[:-1] + weights[-1]
            scores.append(np.where(words.counts > 0, 1 / (1 + np.exp(-np.clip(points, -30, 30))), 0.0))
        return pa.record_batch({"row": batch.column("row"), "quality": pa.array(np.concatenate(scores))})

    rows = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), "text")
    return with_columns_from(map_batches(rows, each, f"row {rows.schema['row'].dataType.simpleString()}, quality double"), {"quality": "quality"})


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document."""
    return score_quality(table(spark, data_dir, "documents").select("doc_id", "text"))
