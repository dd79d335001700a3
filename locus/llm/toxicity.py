"""Toxicity from two Kneser-Ney language models, one of toxic and one of ordinary texts.

Both models predict a word by its opening letters first, then the whole word after such
an opening; compounds and inflected forms of one stem thus count together. What a class
has seen is discounted, and the mass taken off goes to counts that both classes share:
how many different words have that opening, and how often each follows it. A rare
expression gets nearly equal likelihoods, while stems that toxic texts use again and
again stand out. A text's log-likelihoods are compared word by word; the cubes of these
log ratios are averaged, so every word counts, and a few strong ones aren't drowned by many
that differ by chance.

Openings and words are hashed to BITS bits each. Every word of the labelled texts counts,
also one seen once. The most frequent are sent to every task one by one; the others are
sent as an array in which words of equal hash share their mean.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locus.llm.frames import map_batches, table, with_columns_from
from locus.llm.language import held_out
from locus.llm.words import PUNCTUATION, Words, mix, opening_codes, split_words, text_slices
from locus.session import reliable_checkpoint

BITS = 19
OPENING = 6
#: Words that are sent to every task one by one, at most.
COMMON_WORDS = 1_000_000
#: Size, as a power of two, of the array for all other words.
OTHER_BITS = 23
#: Labels sent to every task, at most; more of them are joined with the texts by a shuffle.
SENT_LABELS = 4_000_000
#: Scored texts from which the threshold is learned.
CALIBRATION = 20_000


def _coded(words: Words) -> np.ndarray:
    """opening << BITS | word for each word."""
    opening, word = (x >> np.uint64(64 - BITS) for x in (opening_codes(words, OPENING), words.codes))
    return (opening << np.uint64(BITS) | word).astype(np.int64)


def _places(codes: np.ndarray) -> np.ndarray:
    """The place of each word in the array for uncommon words."""
    return (mix(codes.astype(np.uint64)) >> np.uint64(64 - OTHER_BITS)).astype(np.int32)


def _count(batch: pa.RecordBatch) -> pa.RecordBatch:
    toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
    codes, sides = [], []
    for row, _, data, at in text_slices(batch.column("text")):
        words = split_words(data, at, PUNCTUATION, lower=True)
        codes.append(_coded(words))
        sides.append(toxic[row + words.owner])
    words, place = np.unique(np.concatenate(codes), return_inverse=True)
    counts = np.bincount(2 * place + np.concatenate(sides), minlength=2 * len(words)).reshape(-1, 2)
    return pa.record_batch({"word": pa.array(words), "ordinary": pa.array(counts[:, 0]), "toxic": pa.array(counts[:, 1])})


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What Kneser-Ney smoothing takes off counts of 0, 1, 2 and more, from how many counts there are of 1 to 4."""
    n = np.maximum(1, np.bincount(np.minimum(counts, 5), minlength=6)[1:5]).astype(float)
    base = n[0] / (n[0] + 2 * n[1])
    steps = [i + 1 - (i + 2) * base * n[i + 1] / n[i] for i in range(3)]
    return np.array([0.0, *(min(i + 0.95, max(0.5, step)) for i, step in enumerate(steps))])


@dataclass
class Openings:
    """For each opening: its log ratio of toxic to ordinary likelihood, and for both classes how often it occurs and how many words have it."""

    ratios: np.ndarray
    seen: np.ndarray
    different: np.ndarray

    def word_ratios(self, words: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Log ratios of whole words, from how often each class has them."""
        of = words >> BITS
        common = own.sum(axis=0) / self.seen.sum(axis=0)[of]
        after = []
        for side in (0, 1):
            total = np.maximum(1.0, self.seen[side][of])
            free = np.where(self.seen[side][of] > 0, 0.75 * self.different[side][of] / total, 1)
            after.append(np.maximum(0, own[side] - 0.75) / total + free * common)
        return self.ratios[of] + np.log(after[1] / after[0])


@dataclass
class ToxicityModel:
    """What each opening says for toxicity (its cubed log ratio), and what whole words say beyond their openings.

    `words` are the common ones, in order, and `more` what they add. `others` has what the
    other words add, by place; it is None if all words are common.
    """

    openings: np.ndarray
    words: np.ndarray
    more: np.ndarray
    others: np.ndarray | None


def learn_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit both models to `text` with `toxic` (0 or 1). Rows with a null in either are left out."""
    labelled = labelled.select("text", "toxic").dropna()
    counts = map_batches(labelled, _count, "word long, ordinary long, toxic long").groupBy("word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    counts = reliable_checkpoint(counts)
    totals = counts.groupBy(F.shiftright("word", BITS).alias("opening")).agg(F.sum("ordinary"), F.sum("toxic"), F.count_if(F.col("ordinary") > 0), F.count_if(F.col("toxic") > 0)).toArrow()
    sums = np.zeros((4, 1 << BITS))
    sums[:, totals.column(0).to_numpy()] = [c.to_numpy() for c in totals.columns[1:]]
    seen, different = sums[:2], sums[2:]

    shared = different.sum(axis=0) / max(1.0, different.sum())
    likely = np.zeros((2, 1 << BITS))
    for side in (0, 1):
        own = seen[side].astype(np.int64)
        kept, total = own - _discounts(own)[np.minimum(own, 3)], max(1.0, own.sum())
        likely[side] = kept / total + (1 - kept.sum() / total) * shared
    # an opening that neither class has says nothing
    openings = Openings(np.log(np.where(shared > 0, likely[1], 1) / np.where(shared > 0, likely[0], 1)), seen, different)
    sent = labelled.sparkSession.sparkContext.broadcast(openings)

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        codes, *own = (batch.column(c).to_numpy() for c in ("word", "ordinary", "toxic"))
        more = sent.value.word_ratios(codes, np.stack(own)) ** 3 - sent.value.ratios[codes >> BITS] ** 3
        columns = {"word": codes, "more": more, "seen": own[0] + own[1], "place": _places(codes)}
        return pa.record_batch({name: pa.array(values) for name, values in columns.items()})

    words = reliable_checkpoint(map_batches(counts, each, "word long, more double, seen long, place int"))
    # words are common from a power of two on, so that they needn't be sorted
    digits = F.length(F.bin("seen"))
    least, many = 65, 0
    for r in sorted(words.groupBy(digits.alias("digits")).count().collect(), reverse=True):
        many += r["count"]
        if many > COMMON_WORDS:
            break
        least = r["digits"]
    common = words.where(digits >= least).select("word", "more").toArrow().sort_by("word")
    others = None
    if many > COMMON_WORDS:
        mean = F.sum(F.col("seen") * F.col("more")) / F.sum("seen")
        shared = words.where(digits < least).groupBy("place").agg(mean.cast("float").alias("more")).toArrow()
        others = np.zeros(1 << OTHER_BITS, dtype=np.float32)
        others[shared.column("place").to_numpy()] = shared.column("more").to_numpy()
    return ToxicityModel(openings.ratios**3, common.column("word").to_numpy(), common.column("more").to_numpy(), others)


def language_ratio(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `ratio`, the mean cubed log ratio of the words, and `words`, their number, to the columns of `docs` but its text."""
    sent = docs.sparkSession.sparkContext.broadcast((model.openings, np.append(model.words, -1), np.append(model.more, 0), model.others))

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        totals, counts = [], []
        openings, common, more, others = sent.value
        for _, _, data, at in text_slices(batch.column("text")):
            words = split_words(data, at, PUNCTUATION, lower=True)
            codes = _coded(words)
            place = np.searchsorted(common[:-1], codes)
            beyond = np.where(common[place] == codes, more[place], 0 if others is None else others[_places(codes)])
            total = np.append(0.0, np.cumsum(openings[codes >> BITS] + beyond))
            totals.append(total[words.first[1:]] - total[words.first[:-1]])
            counts.append(words.counts)
        total, count = np.concatenate(totals), np.concatenate(counts)
        return pa.record_batch({"row": batch.column("row"), "ratio": pa.array(total / np.maximum(1, count)), "words": pa.array(count)})

    rows = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), "text")
    scored = map_batches(rows, each, f"row {rows.schema['row'].dataType.simpleString()}, ratio double, words long")
    return with_columns_from(scored, {"ratio": "ratio", "words": "words"})


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3, counts: np.ndarray | float = 1.0) -> np.ndarray:
    """Weights and, last, the intercept of a logistic regression, by Newton's method. `counts` says how much each row counts."""
    x = np.column_stack([features, np.ones(len(features))])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (counts * (labels - p)) - ridge * w)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, apart) -> DataFrame:
    """Score every document for toxicity, learning from the labelled ones where `apart` is false.

    `docs` has doc_id and text, `labels` has doc_id and toxic; `apart` is a condition on
    doc_id. Three quarters of the labelled documents train the language models, the
    others (at most CALIBRATION of them) turn ratios into probabilities, so the threshold
    comes from texts that the models haven't seen.

    Returns the columns of `docs` without its text, and `score` (0 to 1) and `predicted`
    (1 from 0.5 on). Null and wordless texts get the score of a text without evidence.
    With one class of labels or none, every text scores 0.
    """
    known = reliable_checkpoint(labels.select("doc_id", "toxic").dropna().dropDuplicates(["doc_id"]).where(~apart))
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    texts = docs.select("doc_id", "text").where(~apart & ~fold)
    model = learn_toxicity(texts.join(F.broadcast(known) if known.count() <= SENT_LABELS else known, "doc_id"))
    ratios = reliable_checkpoint(language_ratio(docs, model))
    rows = ratios.where(~apart & fold).join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(CALIBRATION).select("ratio", "words", "toxic").toArrow()
    ratio, words, toxic = (rows.column(c).to_numpy().astype(float) for c in ("ratio", "words", "toxic"))
    if not 0 < toxic.sum() < len(toxic):
        return ratios.drop("ratio", "words").withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})
    by_ratio, by_evidence, start = fit_logistic(np.column_stack([ratio, ratio * np.sqrt(words)]), toxic)
    points = F.lit(float(by_ratio)) * F.col("ratio") + F.lit(float(by_evidence)) * F.col("ratio") * F.sqrt("words") + F.lit(float(start))
    score = 1 / (1 + F.exp(-points))
    return ratios.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")}).drop("ratio", "words")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from labels of those that aren't held out."""
    apart = held_out(5, 0)
    scored = score_toxicity(table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "labels"), apart)
    return scored.select("doc_id", apart.alias("held_out"), "score", "predicted")
