"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, data_dir) and returns a DataFrame with the columns of
`docs` (doc_id, text, lang, source, n_chars); the last adds token ids. `run` writes every
stage as Parquet and reads it again for the next.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locus.llm.byte_bpe import encode_texts
from locus.llm.decontamination import find_benchmark_passages
from locus.llm.frames import table
from locus.llm.language import learn_languages, predict_language
from locus.llm.passages import remove_repeated_passages
from locus.llm.similar_sets import group_similar
from locus.session import ensure_checkpoint_dir


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without language (null, or no letter) and fill in a missing `lang`."""
    known = predict_language(docs, learn_languages(docs)).where("lang_pred != 'und'")
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    others = group_similar(docs).where("component_id < doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document that has nothing else goes."""
    cut = remove_repeated_passages(docs).where("n_removed = 0 OR n_removed < n_words")
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return find_benchmark_passages(docs, table(spark, data_dir, "benchmark")).where("NOT contaminated").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add token ids, their number, and whether they decode to the very text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_texts(docs, ranks, verify=True).select(*docs.columns, "ids", F.size("ids").alias("n_tokens"), "intact")


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's output stays in a new folder of the checkpoint folder."""
    docs = table(spark, data_dir, "documents")
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
