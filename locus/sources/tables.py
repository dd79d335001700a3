"""Readers for the landed tables and helpers for line identity and order.

Every row-level table carries `source_file` and `line_no`; rows with equal
values are copies of one delivered line (a file loaded twice). Order-dependent
rules ("first seen", "first non-null") use the line order `(source_file,
line_no)`, never the physical row order, so results do not depend on
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_KEY = ("source_file", "line_no")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(table_path(data_dir, name))


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per delivered line: repeated loads of a line collapse to one.

    Copies are identical, so any copy may survive; the aggregation is partial
    on the map side, so a file loaded many times is combined before the shuffle.
    """
    return df.dropDuplicates(list(LINE_KEY))


def line_label() -> Column:
    """'source_file#line_no', the label under which a line is reported."""
    return F.concat(F.col("source_file"), F.lit("#"), F.col("line_no").cast("string"))


def line_order() -> Column:
    """A comparable struct that sorts lines in (source_file, line_no) order."""
    return F.struct(F.col("source_file").alias("f"), F.col("line_no").alias("l"))


def rank_in_blocks(
    df: DataFrame, keys: list[str], block: Column, order: list[Column], name: str
) -> DataFrame:
    """Add `name`, the 1-based rank of each row within its key, by (block, order).

    `block` must not decrease along the order (for example a range of line
    numbers or a day). Block sizes per key (a small table) give each block its
    offset, and a window inside each (key, block), never larger than one
    block, gives the rank within it, so a key holding a large share of rows is
    spread over many tasks. The offsets join is left to adaptive execution,
    which broadcasts the offsets when their measured size is small.
    """
    with_blk = df.withColumn("__blk", block)
    sizes = with_blk.groupBy(*keys, "__blk").agg(F.count(F.lit(1)).alias("__n"))
    before = (Window.partitionBy(*keys) if keys else Window).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "__blk", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    inner = Window.partitionBy(*keys, "__blk").orderBy(*order)
    return (
        with_blk.join(offsets, [*keys, "__blk"])
        .withColumn(name, F.col("__off") + F.row_number().over(inner))
        .drop("__blk", "__off")
    )


def rank_lines(df: DataFrame, name: str = "ord", block_bits: int = 16) -> DataFrame:
    """Add the 1-based rank of each line in (source_file, line_no) order, with no gaps.

    `df` must hold one row per line. A single window over the whole table would
    run in one task, so lines are cut into blocks of 2**block_bits consecutive
    line numbers per file (see rank_in_blocks); a file holding a large share of
    all lines is spread over many blocks and tasks.
    """
    blk = F.struct(F.col("source_file").alias("f"), F.floor(F.col("line_no") / F.lit(1 << block_bits)).cast("bigint").alias("b"))
    return rank_in_blocks(df, [], blk, [F.col("source_file"), F.col("line_no")], name)
