"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def map_batches(df: DataFrame, each: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply `each` to every Arrow batch; a batch for which it returns None gives no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = each(batch)
            if out is not None and out.num_rows:
                yield out

    return df.mapInArrow(run, schema)


def one_of_each(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """The columns of `chosen` with their `text`, once for each row, however many copies `texts` has.

    `chosen` has few rows, each with the `code` of a text; columns that both have must agree.
    """
    shared = [c for c in chosen.columns if c in texts.columns]
    return texts.join(F.broadcast(chosen), shared).groupBy(*chosen.columns).agg(F.min("text").alias("text"))


def with_columns_from(df: DataFrame, wanted: dict[str, str]) -> DataFrame:
    """`df` with the struct column `row` opened and the columns in `wanted` (new name -> column) put over it.

    A column of the row that has the name of a new one gives way to it.
    """
    kept = [F.col("row").getField(f.name).alias(f.name) for f in df.schema["row"].dataType.fields if f.name not in wanted]
    return df.select(*kept, *(F.col(c).alias(name) for name, c in wanted.items()))
