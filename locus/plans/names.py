"""Cleaning jobs for single columns: names, places, keys, missing values and counts.

Each job reads the landed tables under `data_dir` and applies one column rule
to the whole table; they are the building blocks the pipelines compose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locus import config
from locus.functions import text
from locus.functions.values import blank_text_nulls, coerce_staff_counts as coerce_counts, null_missing_tokens
from locus.plans.health import officer_columns
from locus.sources.tables import distinct_lines, rank_lines, read_table


def camel_case_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """School names of the survey in camel case (short upper-case abbreviations kept)."""
    s = read_table(spark, data_dir, "school_survey")
    return s.select("record_id", text.camel_case("name_of_the_school").alias("name"))


def clean_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """District, subcounty and parish of enrolment lines: trimmed, camel case, town councils spelled out."""
    lines = distinct_lines(read_table(spark, data_dir, "enrolment_primary"))
    return lines.select(
        "source_file", "line_no", *[text.clean_place_name(c).alias(c) for c in ("district", "subcounty", "parish")]
    )


def clean_facility_officer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility and officer columns of the health survey in camel case."""
    lines = distinct_lines(read_table(spark, data_dir, "health_survey"))
    cols = officer_columns(lines)
    return lines.select("source_file", "line_no", *[text.camel_case(c).alias(c) for c in cols])


def strip_place_qualifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed subcounty and parish names of enrolment lines with qualifiers stripped."""
    lines = read_table(spark, data_dir, "enrolment_primary")
    names = lines.select(
        F.explode(
            F.array(
                F.struct(F.lit("subcounty").alias("level"), text.strip_ws("subcounty").alias("name")),
                F.struct(F.lit("parish").alias("level"), text.strip_ws("parish").alias("name")),
            )
        ).alias("n")
    ).select("n.*").filter(F.col("name").isNotNull()).distinct()
    stripped = F.when(F.col("level") == "subcounty", text.strip_subcounty_qualifier("name")).otherwise(
        text.strip_parish_qualifier("name")
    )
    return names.withColumn("stripped", stripped)


def clean_survey_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """School survey places with level words deleted everywhere."""
    s = read_table(spark, data_dir, "school_survey")
    src = {"district": "district_name", "subcounty": "sub_county", "parish": "parish", "village": "village"}
    return s.select("record_id", *[text.survey_place(lv, F.col(c)).alias(lv) for lv, c in src.items()])


def clean_school_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """School names of the survey with the usual abbreviations spelled out."""
    s = read_table(spark, data_dir, "school_survey")
    return s.select("record_id", text.school_name("name_of_the_school").alias("school_name"))


def normalize_facility_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health facility names normalised for key building."""
    lines = distinct_lines(read_table(spark, data_dir, "health_survey"))
    return lines.select("source_file", "line_no", text.normalize_facility_name("health_facility_name").alias("normalized_name"))


def facility_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable facility keys from the normalised name and the raw subcounty."""
    lines = distinct_lines(read_table(spark, data_dir, "health_survey"))
    return lines.select("source_file", "line_no", text.facility_id("health_facility_name", "subcounty").alias("facility_id"))


def clean_text_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health survey with null and missing-value tokens written as '' in text columns."""
    return blank_text_nulls(read_table(spark, data_dir, "health_survey"))


def coerce_staff_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven staff count answers as whole numbers, junk and blanks as 0."""
    lines = distinct_lines(read_table(spark, data_dir, "health_survey"))
    return coerce_counts(lines).select("source_file", "line_no", *config.STAFF_COLUMNS)


def load_lines(lines: DataFrame) -> DataFrame:
    """Landed lines: repeats dropped, missing-value tokens as null, 1-based line order `ord`."""
    return rank_lines(null_missing_tokens(distinct_lines(lines)), "ord")


def load_enrolment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary enrolment lines loaded once each, with missing tokens as null and their line order."""
    df = load_lines(read_table(spark, data_dir, "enrolment_primary"))
    cols = [
        "source_file", "line_no", "district", "county", "subcounty", "parish", "school_name", "ownership", "year",
        "gender", "p1", "p2", "p3", "p4", "p5", "p6", "p7", "subtotal", "ord",
    ]
    return df.select(*cols)
