"""Reader for delivered CSV files: many files in nested folders, each with its own column order.

A quoted field may hold line breaks, so where a record starts depends on all quotes before it.
Files are still read in blocks by many tasks: a first pass counts the quotes of each block, and
their running sum per file (a row for each block) tells whether a block starts inside a field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from locus import config
from locus.functions.text import strip_ws

_BOM = "\ufeff"

#: Fields that the parser makes room for in a record. More than that in one record is an error.
MOST_FIELDS = 1 << 18


def _read_lines(spark: SparkSession, folder: str, name_pattern: str) -> DataFrame:
    """The lines of all files, with the block of the file that holds them and their order in it."""
    lines = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", name_pattern)
        .option("ignoreCorruptFiles", True)
        .option("lineSep", "\n")
        .text(folder)
    )
    return lines.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        "value",
    )


def _file_name(path: str) -> Column:
    """The plain file name at the end of an encoded path."""
    return F.url_decode(F.replace(F.element_at(F.split(path, "/"), -1), F.lit("+"), F.lit("%2B")))


def _one_slash(path: str) -> Column:
    """A path with one slash after its scheme; listings and scans write this differently."""
    return F.regexp_replace(path, "^([^/:]+:)/+", "$1/")


def _mark_lines(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Add quotes (in the line), odd (whether the quotes before it in its block are odd) and starts.

    starts is a pair: the records begun in the block up to this line, if the block starts outside a
    field, and if it starts inside one. Blank lines between records begin none.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    marked = lines.select("path", "block", "at", *keep, quotes.cast("long").alias("quotes"), F.rtrim(F.replace("value", F.lit("\r"))).eqNullSafe("").alias("blank"))
    so_far = Window.partitionBy("path", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = marked.withColumn("odd", (F.sum("quotes").over(so_far) - F.col("quotes")) % 2)
    starts = [F.sum(((F.col("odd") == inside) & ~F.col("blank")).cast("long")).over(so_far) for inside in (0, 1)]
    return marked.withColumn("starts", F.array(*starts))


def _blocks(lines: DataFrame) -> DataFrame:
    """A row for each block: whether it starts inside a field, the records before it, and what is wrong with its file."""
    sized = lines.withColumn("bytes", F.octet_length("value") + 1).withColumn("valid", F.expr("is_valid_utf8(value)"))
    blocks = _mark_lines(sized, ["bytes", "valid"]).groupBy("path", "block").agg(
        F.sum("quotes").alias("quotes"), F.max("starts").alias("starts"), F.sum("bytes").alias("bytes"), F.bool_and("valid").alias("valid"),
        F.max(F.get("starts", 0)).alias("outside"), F.max(F.get("starts", 1)).alias("inside"),
    )
    file = Window.partitionBy("path")
    before = file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("odd_start", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    blocks = blocks.withColumn("records", F.when(F.col("odd_start") == 0, F.col("outside")).otherwise(F.col("inside")))
    problem = F.when(~F.bool_and("valid").over(file), "not UTF-8").when(F.sum("quotes").over(file) % 2 == 1, "quote never closed")
    return blocks.select(
        "path", "block", "odd_start", "bytes", "records", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("records_before"), problem.alias("problem")
    )


def file_report(spark: SparkSession, folder: str, name_pattern: str = "*.csv") -> DataFrame:
    """What was found under `folder`: path, source_file, bytes, records (without the header) and problem.

    problem is null for a file that was read, else 'not UTF-8', 'quote never closed', 'empty', or
    'unreadable' for one that storage gave in part or not at all. Such files give no records.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", name_pattern).load(folder)
    # Scans leave out empty files; the list of files, which the session holds already, has them.
    listed = spark.createDataFrame([(path,) for path in found.inputFiles()], "path string").withColumn("path", _one_slash("path"))
    listed = listed.join(found.select(_one_slash("_metadata.file_path").alias("path"), F.col("length").alias("bytes")), "path", "left").fillna(0, "bytes")
    read = _blocks(_read_lines(spark, folder, name_pattern)).groupBy("path").agg(F.sum("records").alias("records"), F.sum("bytes").alias("read"), F.first("problem").alias("problem"))
    read = read.withColumn("path", _one_slash("path"))
    problem = (
        F.when(F.col("bytes") == 0, "empty")
        .when(F.col("read").isNull() | (F.col("read") + len(_BOM.encode()) < F.col("bytes")), "unreadable")
        .otherwise(F.col("problem"))
    )
    records = F.when(problem.isNull(), F.greatest(F.col("records") - 1, F.lit(0)))
    return listed.join(read, "path", "left").select("path", _file_name("path").alias("source_file"), "bytes", records.alias("records"), problem.alias("problem"))


def _records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """path, record (0: the header) and its text. Only records of several lines are gathered by a shuffle of their own."""
    known = blocks.where("problem IS NULL").select("path", "block", "odd_start", "records_before")
    placed = _mark_lines(lines, ["value"]).join(known, ["path", "block"])
    started = F.col("records_before") + F.get("starts", F.col("odd_start").cast("int")) - 1
    inside = F.col("odd") != F.col("odd_start")
    placed = placed.select("path", "block", "at", started.alias("record"), "value", inside.alias("inside"), "blank", (F.col("quotes") % 2 == 1).alias("opens")).where("inside OR NOT blank")
    whole = placed.where("NOT inside AND NOT opens").select("path", "record", "value")
    parts = placed.where("inside OR opens").groupBy("path", "record").agg(F.array_sort(F.collect_list(F.struct("block", "at", "value"))).alias("parts"))
    joined = parts.select("path", "record", F.array_join(F.transform("parts", lambda p: p.value), "\n").alias("value"))
    return whole.unionByName(joined).withColumn("value", F.regexp_replace("value", r"\r\z", ""))


def _cells(text: Column, width: int) -> Column:
    """The fields of a record as an array of `width`; fields that it lacks are null."""
    options = {"escape": '"', "multiLine": "true", "maxColumns": str(MOST_FIELDS)}
    fields = F.from_csv(text, ", ".join(f"c{i} string" for i in range(width)), options)
    return F.array(*(fields.getField(f"c{i}") for i in range(width)))


def read_csv_lines(
    spark: SparkSession, folder: str, columns: list[str] | None = None, name_pattern: str = "*.csv", missing: tuple[str, ...] = config.CSV_MISSING_TOKENS
) -> DataFrame:
    """All records of the CSV files under `folder` and its subfolders, as text.

    Returns source_file (the file's name), line_no (from 1, header not counted) and `columns`,
    by default every header that occurs. Each file's own header says where a column stands; of a
    repeated header the first counts, and a column that a file lacks is null. Text stays as written,
    but fields that are empty or one of the `missing` tokens are null. Files with a problem give no
    records; `file_report` names them.
    """
    lines = _read_lines(spark, folder, name_pattern)
    records = _records(lines, _blocks(lines))
    bar = F.regexp_replace(F.col("value"), f"^{_BOM}", "")
    first = records.where("record = 0").select("path", bar.alias("value"))
    # A header has at most one field more than it has commas.
    width = (first.agg(F.max(F.length("value") - F.length(F.replace("value", F.lit(","))))).first()[0] or 0) + 1
    headers = first.select("path", F.transform(_cells(F.col("value"), width), lambda c: strip_ws(c)).alias("header"))
    if columns is None:
        columns = sorted(r[0] for r in headers.select(F.explode("header").alias("h")).where("h != ''").distinct().collect())
    places = headers.select("path", F.array(*(F.array_position("header", F.lit(c)).cast("int") - 1 for c in columns)).alias("places"))
    rows = records.where("record > 0").join(places, "path").select("path", "record", "places", _cells(F.col("value"), width).alias("cells"))

    def cell(i: int) -> Column:
        found = F.when(F.get("places", F.lit(i)) >= 0, F.get("cells", F.get("places", F.lit(i))))
        return F.when(~found.isin("", *missing), found)

    return rows.select(_file_name("path").alias("source_file"), F.col("record").alias("line_no"), *(cell(i).alias(c) for i, c in enumerate(columns)))
