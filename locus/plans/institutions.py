"""Aggregated institution counts: clean places, code to subcounty or district, tag the theme, check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locus.functions import classify, text
from locus.functions.values import blank_text_nulls
from locus.operators import places
from locus.operators.location_codes import clean_and_code_places
from locus.sources import area_tree as tree_io
from locus.sources import writers
from locus.sources.tables import distinct_lines, read_table

OUTPUT_COLUMNS = ("source_file", "line_no", "district", "subcounty", "year", "level", "total", "location_code", "thematic_area")


def file_themes(catalog: DataFrame) -> DataFrame:
    """Thematic area of each delivered file (source_file, thematic_area)."""
    return catalog.select(
        F.col("file_name").alias("source_file"),
        classify.theme(F.col("file_name"), F.col("columns"))["thematic_area"].alias("thematic_area"),
    )


def clean_counts(lines: DataFrame, nodes: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per line: places cleaned, coded two levels deep, tagged with its file's theme."""
    df = clean_and_code_places(
        distinct_lines(lines),
        nodes,
        ["district", "subcounty"],
        clean=lambda level, c: text.clean_place_name(c),
        tuple_source=lines,
    )
    df = df.join(file_themes(catalog), "source_file", "left")
    return blank_text_nulls(df)


def distinct_counts_of(lines: DataFrame) -> DataFrame:
    """Per delivery: distinct cleaned subcounties, years and levels (nulls not counted)."""
    return lines.groupBy("source_file").agg(
        F.countDistinct(text.clean_place_name("subcounty")).alias("subcounties"),
        F.countDistinct("year").alias("years"),
        F.countDistinct("level").alias("levels"),
    )


def run_institution_counts(
    spark: SparkSession, lines: DataFrame, tree: DataFrame, catalog: DataFrame, master: DataFrame, out_dir: str
) -> dict[str, str]:
    """Run the job and write `cleaned_csv/`, `master_check/` and `distinct_counts/` under `out_dir`."""
    base = out_dir.rstrip("/")
    paths = {k: f"{base}/{k}" for k in ("cleaned_csv", "master_check", "distinct_counts")}
    cleaned = clean_counts(lines, tree_io.flatten_tree(tree), catalog)
    writers.write_csv(cleaned, paths["cleaned_csv"], quote_all=True)
    writers.write_version(places.validate_against_master(distinct_lines(lines), master), paths["master_check"])
    writers.write_version(distinct_counts_of(lines), paths["distinct_counts"])
    return paths


def process_institution_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Institution counts with cleaned places, subcounty or district codes and the file's theme."""
    nodes = tree_io.flatten_tree(read_table(spark, data_dir, "area_tree"))
    df = clean_counts(read_table(spark, data_dir, "institution_counts"), nodes, read_table(spark, data_dir, "file_catalog"))
    return df.select(*OUTPUT_COLUMNS)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subcounties, years and levels in each institution count delivery."""
    return distinct_counts_of(read_table(spark, data_dir, "institution_counts"))
