"""Place-list jobs: names found in a survey, master-list updates, variant folding, codes without a tree."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locus.operators import places
from locus.sources import writers
from locus.sources.tables import distinct_lines, read_table

# Run time stamped on a merged master list when the caller passes none.
DEFAULT_RUN_TIME = dt.datetime(2025, 1, 1, 0, 0, 0)


def extract_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed place names per level found in the health survey."""
    return places.extract_places(read_table(spark, data_dir, "health_survey"))


def place_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """One path record per health survey line that names any level."""
    return places.place_paths(distinct_lines(read_table(spark, data_dir, "health_survey")))


def update_master_names(spark: SparkSession, data_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """The master list merged with the places of the health survey, restamped with the run time."""
    master = read_table(spark, data_dir, "master_names")
    found = places.extract_places(read_table(spark, data_dir, "health_survey"))
    return places.update_master_names(master, found, F.lit(run_time))


def resolve_place_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct place names per level after folding town council, subcounty and health centre spellings."""
    return places.resolve_place_variants(read_table(spark, data_dir, "health_survey"))


def unified_place_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A country-wide code for every place path named in the health survey."""
    return places.unified_place_codes(read_table(spark, data_dir, "health_survey"))


def abbreviation_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abbreviation codes for health survey lines, built without a hierarchy."""
    lines = distinct_lines(read_table(spark, data_dir, "health_survey"))
    coded = places.abbreviation_codes(lines.select("source_file", "line_no", "district", "subcounty", "parish", "village"))
    return coded.select("source_file", "line_no", "district", "subcounty", "parish", "village", "location_code")


def run_master_update(
    spark: SparkSession, master: DataFrame, lines: DataFrame, out_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME
) -> str:
    """Merge a batch's places into the master list and write it as a new version under `out_dir`."""
    path = f"{out_dir.rstrip('/')}/master_names"
    merged = places.update_master_names(master, places.extract_places(lines), F.lit(run_time))
    writers.write_version(merged.select("level", "name", "last_updated", "is_new"), path)
    return path
