"""Language of texts by string kernels.

Two texts are alike as far as the same character sequences occur in both (a blended
spectrum of lengths 1 to LONGEST; how often doesn't count). A sample of texts serves
as landmarks (Nyström), ridge regression over the similarities to them gives one
scorer for each language. A text's similarities are products of its presence vector
with those of the landmarks, so landmarks and regression weights fold into one matrix
and a batch of texts is scored by one product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from locus.llm.frames import map_batches, one_of_each, table, with_columns_from
from locus.llm.words import text_slices

LONGEST = 3
BITS = 16
#: Texts learned from and landmarks for each language.
SAMPLE, LANDMARKS = 400, 50
RIDGE = 1e-3
#: Texts scored by one product.
ROWS = 64

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32


def _presence(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A row for each text with a 1 for every sequence of 1 to LONGEST bytes in it, scaled to length 1."""
    letters = _FOLD[data]
    out = np.zeros((len(at) - 1, 1 << BITS), dtype=np.float32)
    code = np.zeros(len(letters), dtype=np.uint32)
    for length in range(1, LONGEST + 1):
        code = code[: len(letters) - length + 1] * np.uint32(257) + letters[length - 1 :] if len(letters) >= length else code[:0]
        bucket = (code + np.uint32(length)) * np.uint32(2654435769) >> np.uint32(32 - BITS)
        for i in range(len(at) - 1):
            out[i, bucket[at[i] : max(at[i], at[i + 1] - length + 1)]] = 1
    return out / np.sqrt(np.maximum(1, out.sum(axis=1, keepdims=True)))


def _blocks(texts: pa.Array):
    for row, to, data, at in text_slices(texts):
        for i in range(0, to - row, ROWS):
            own = at[i : i + ROWS + 1]
            yield _presence(data[own[0] : own[-1]], own - own[0])


def _packed(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = [np.packbits(row > 0).tobytes() for block in _blocks(batch.column("text")) for row in block]
    return pa.record_batch({"label": batch.column("label"), "presence": pa.array(rows, pa.binary())})


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their weights for presence vectors, from `text` and `lang`.

    Learns from SAMPLE different texts of each language, or all if it has fewer: the first
    in the order of their hashes, so that equal inputs give equal models however they are
    partitioned. Copies of a text count once.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select(F.col("lang").alias("label"), "text", F.xxhash64("text").alias("code"))
    place = F.row_number().over(Window.partitionBy("label").orderBy("code"))
    chosen = labelled.select("label", "code").distinct().withColumn("place", place).where(F.col("place") <= SAMPLE).drop("place")
    rows = map_batches(one_of_each(labelled, chosen), _packed, "label string, presence binary").collect()
    if not rows:
        return [], np.zeros((1 << BITS, 0), dtype=np.float32)
    names = sorted({r["label"] for r in rows})
    rows.sort(key=lambda r: (r["label"], r["presence"]))
    rows = [r for r in rows if any(r["presence"])]
    packed = np.frombuffer(b"".join(r["presence"] for r in rows), dtype=np.uint8).reshape(len(rows), -1)
    labels = np.array([names.index(r["label"]) for r in rows], dtype=np.int64)

    def vectors(which: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(packed[which], axis=1).astype(np.float32)
        return bits / np.sqrt(bits.sum(axis=1, keepdims=True))

    chosen = np.concatenate([np.flatnonzero(labels == i)[:: max(1, int((labels == i).sum()) // LANDMARKS)] for i in range(len(names))]).astype(np.int64)
    landmarks = vectors(chosen)
    similar = np.concatenate([vectors(np.arange(i, min(i + ROWS, len(rows)))) @ landmarks.T for i in range(0, len(rows), ROWS)] or [np.zeros((0, 0))]).astype(np.float64)
    # languages weigh alike, however many texts they have
    weight = 1 / np.maximum(1, np.bincount(labels, minlength=len(names)))[labels][:, None]
    target = np.eye(len(names))[labels]
    among = (landmarks @ landmarks.T).astype(np.float64)
    solved = np.linalg.lstsq(similar.T @ (weight * similar) + RIDGE * among, similar.T @ (weight * target), rcond=1e-10)[0]
    return names, (landmarks.T @ solved).astype(np.float32)


def predict_language(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Add `lang_pred` and `score` (0 to 1) to the columns of `docs`, from `text` alone.

    Whole texts are read. A null text and one without any letter get `und` and score 0,
    as does every text if the model knows no language. Columns of these names are
    replaced.
    """
    names, weights = model
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = np.concatenate([block @ sent.value for block in _blocks(batch.column("row").field("text"))])
        best = scores.argmax(axis=1)
        return pa.record_batch({"row": batch.column("row"), "best": pa.array(np.array(names, dtype=object)[best], pa.string()), "points": pa.array(np.clip(scores.max(axis=1), 0, 1).astype(np.float64))})

    rows = docs.select(F.struct("*").alias("row"))
    kind = rows.schema["row"].dataType.simpleString()
    has_letter = F.coalesce(F.col("row.text").rlike(r"\p{L}"), F.lit(False))
    if names:
        rows = map_batches(rows, each, f"row {kind}, best string, points double")
    else:
        rows = rows.select("row", F.lit("und").alias("best"), F.lit(0.0).alias("points"))
    found = rows.select("row", F.when(has_letter, F.col("best")).otherwise("und").alias("best"), F.when(has_letter, F.col("points")).otherwise(0.0).alias("points"))
    return with_columns_from(found, {"lang_pred": "best", "score": "points"})


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from learning, by the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those that aren't held out."""
    docs = table(spark, data_dir, "documents")
    apart = held_out(4, 2)
    model = learn_languages(docs.where(~apart).select("text", "lang"))
    return predict_language(docs.select("doc_id", apart.alias("held_out"), "text"), model).select("doc_id", "held_out", "lang_pred", "score")
