"""Reports over every delivery at once, whatever its table: quality, master-list checks and the place reference."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from locus import config
from locus.functions import classify
from locus.operators import places, quality
from locus.plans.catalog import LANDED_TABLES
from locus.plans.institutions import file_themes
from locus.plans.place_lists import DEFAULT_RUN_TIME
from locus.sources import writers
from locus.sources.tables import distinct_lines, read_table

SURVEY_PLACES = {"district": "district_name", "subcounty": "sub_county", "parish": "parish", "village": "village"}


def landed_lines(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The distinct lines of every landed table, with headers in lower case."""
    tables = {t: read_table(spark, data_dir, t) for t in LANDED_TABLES}
    return {t: distinct_lines(df.toDF(*(c.lower() for c in df.columns))).withColumn("dataset", F.lit(t)) for t, df in tables.items()}


def place_records(lines: dict[str, DataFrame]) -> DataFrame:
    """dataset, source_file and the four place levels of every line; a level that a table lacks is null."""

    def level(df: DataFrame, name: str) -> Column:
        return (F.col(name) if name in df.columns else F.lit(None).cast("string")).alias(name)

    parts = [df.select("dataset", "source_file", *(level(df, lv) for lv in config.LEVELS)) for df in lines.values()]
    return reduce(DataFrame.unionByName, parts)


def quality_parts(lines: dict[str, DataFrame], master: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What delivery_quality reads: totals, coordinate statuses and percentage counts of the catalog's files."""
    data_type = classify.data_type(F.col("file_name"), F.col("columns"), F.col("first_row"))
    files = catalog.select(F.col("file_name").alias("source_file"), data_type.alias("data_type")).join(file_themes(catalog), "source_file")
    checked = places.check_deliveries(place_records(lines), master)
    total = F.col("valid_records") + F.col("invalid_records")
    totals = checked.select("dataset", "source_file", "valid_records", total.alias("total_records")).join(files, "source_file")
    coordinates = quality.coordinate_status(lines["health_survey"]).groupBy("dataset", "source_file", "status").agg(F.count(F.lit(1)).alias("lines"))
    return totals, coordinates, quality.percentages_by_file(aggregated_cells(lines, files), ("dataset", "source_file"))


def aggregated_cells(lines: dict[str, DataFrame], files: DataFrame) -> DataFrame:
    """Possible percentages in the files that hold aggregated data."""
    keys = ("dataset", "source_file", "line_no")
    wanted = files.where("data_type = 'aggregated'").select("source_file")
    return reduce(DataFrame.unionByName, [quality.percentage_cells(df.join(wanted, "source_file", "left_semi"), keys) for df in lines.values()])


def offending_values(lines: dict[str, DataFrame], master: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every value that fails a check of the quality report: dataset, source_file, line_no, check, column_name and value."""
    keys = ("dataset", "source_file", "line_no")
    found = []
    for df in lines.values():
        checked = places.validate_against_master(df, master)
        levels = [lv for lv in config.LEVELS if lv in df.columns]
        bad = F.array(*(F.when(F.array_contains("missing_levels", lv), F.struct(F.lit(lv).alias("column_name"), F.col(lv).alias("value"))) for lv in levels))
        found.append(checked.select(*keys, F.lit("location").alias("check"), F.inline(F.array_compact(bad))))
    survey = quality.coordinate_status(lines["health_survey"]).where("status != 'valid'")
    pair = F.concat_ws(", ", "geo_points_latitude", "geo_points_longitude")
    found.append(survey.select(*keys, F.lit("coordinates").alias("check"), F.col("status").alias("column_name"), pair.alias("value")))
    data_type = classify.data_type(F.col("file_name"), F.col("columns"), F.col("first_row"))
    cells = aggregated_cells(lines, catalog.select(F.col("file_name").alias("source_file"), data_type.alias("data_type")))
    chosen = quality.percentages_by_file(cells, ("dataset", "source_file")).where("valid < checked").select("dataset", "source_file", "column_name")
    outside = ~F.coalesce(quality.read_decimal("value").between(0, 100), F.lit(False))
    found.append(cells.join(chosen, ["dataset", "source_file", "column_name"], "left_semi").where(outside).select(*keys, F.lit("percentage").alias("check"), "column_name", "value"))
    return reduce(DataFrame.unionByName, found)


def run_quality_report(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write `report/` (one folder per delivery), `offending/` (the values behind it) and `master_check/` under `out_dir`."""
    paths = {k: f"{out_dir.rstrip('/')}/{k}" for k in ("report", "offending", "master_check")}
    lines, master, catalog = landed_lines(spark, data_dir), read_table(spark, data_dir, "master_names"), read_table(spark, data_dir, "file_catalog")
    delivery_quality_report(spark, data_dir).write.mode("errorifexists").partitionBy("dataset", "source_file").json(paths["report"])
    writers.write_version(offending_values(lines, master, catalog), paths["offending"])
    writers.write_version(master_check_report(spark, data_dir), paths["master_check"])
    return paths


def run_place_reference(spark: SparkSession, data_dir: str, store: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> str:
    """Merge the places of all datasets into `store` as a new version, and return its folder.

    A version has `names` (the master list with the names found), `codes` (the map from unified codes
    to paths, new paths over stored ones) and, written last, `published`: readers take the latest
    version that has it, so they never see names without their codes. `store` may be empty; the
    master list then comes from the landed tables. Merging the same records again adds nothing.
    """
    found = build_place_reference(spark, data_dir)
    stored = latest_reference(spark, store)
    master = spark.read.parquet(f"{stored}/names") if stored else read_table(spark, data_dir, "master_names")
    names = places.update_master_names(master, places.reference_names(found), F.lit(run_time))
    codes = found.select("unified_code", *config.LEVELS)
    if stored:
        codes = codes.unionByName(spark.read.parquet(f"{stored}/codes").join(codes, "unified_code", "left_anti"))
    number = int(stored.rpartition("-")[2]) + 1 if stored else 1
    folder = f"{store.rstrip('/')}/version-{number:06d}"
    writers.write_version(names, f"{folder}/names")
    writers.write_version(codes, f"{folder}/codes")
    writers.write_version(spark.range(1).select(F.lit(run_time).alias("run_time")), f"{folder}/published")
    return folder


def latest_reference(spark: SparkSession, store: str) -> str | None:
    """The folder of the latest published version in `store`, or None."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{store.rstrip('/')}/version-*/published/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return max((f.getPath().getParent().getParent().toString() for f in found or []), default=None)


# Jobs over a folder of landed tables ---------------------------------------


def master_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and invalid records of each delivery, its places that the master list lacks, and what to do."""
    return places.check_deliveries(place_records(landed_lines(spark, data_dir)), read_table(spark, data_dir, "master_names"))


def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, theme, record count, pass rates, score and advice for each delivery in the catalog."""
    parts = quality_parts(landed_lines(spark, data_dir), read_table(spark, data_dir, "master_names"), read_table(spark, data_dir, "file_catalog"))
    return quality.delivery_quality(*parts)


def build_place_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place that any dataset names, under its unified code, with the datasets that name it."""
    survey = read_table(spark, data_dir, "school_survey").select(F.lit("school_survey").alias("dataset"), *(F.col(c).alias(lv) for lv, c in SURVEY_PLACES.items()))
    return places.place_reference(place_records(landed_lines(spark, data_dir)).drop("source_file").unionByName(survey))
