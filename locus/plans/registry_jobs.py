"""Registry jobs: upserts from the school survey, duplicate reports, dedup and re-keying."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locus.functions import text
from locus.operators import registry
from locus.sources.tables import read_table

UPSERT_COLUMNS = (
    "facility_id", "district", "county", "subcounty", "parish", "village", "school_name", "ownership",
    "institution_type", "thematic_area", "latitude", "longitude", "location_code", "origin", "submission_id",
)


def survey_batch(survey: DataFrame) -> DataFrame:
    """Registry rows of school survey submissions, fields as given, keyed by name and subcounty."""
    return survey.select(
        text.facility_id(F.col("name_of_the_school"), F.col("sub_county")).alias("facility_id"),
        F.col("district_name").alias("district"),
        F.col("sub_county").alias("subcounty"),
        F.col("parish"),
        F.col("village"),
        F.col("name_of_the_school").alias("school_name"),
        F.col("school_type").alias("ownership"),
        F.col("geo_location_latitude").alias("latitude"),
        F.col("geo_location_longitude").alias("longitude"),
        F.col("record_id").alias("submission_id"),
    )


def registry_replace_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry after upserting the survey batch: stored rows it does not carry, plus the batch."""
    stored = read_table(spark, data_dir, "facility_registry")
    batch = survey_batch(read_table(spark, data_dir, "school_survey"))
    return registry.replace_upsert(stored, batch).select(*UPSERT_COLUMNS)


def upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many survey batch rows are new facilities and how many update stored ones."""
    stored = read_table(spark, data_dir, "facility_registry")
    batch = survey_batch(read_table(spark, data_dir, "school_survey"))
    return registry.upsert_counts(stored, batch)


def duplicate_registry_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each facility_id stored more than once, with its count and subcounties."""
    return registry.duplicate_ids(read_table(spark, data_dir, "facility_registry")).select(
        "facility_id", "copies", "subcounties", "rows_removed"
    )


def dedupe_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored registry row per facility_id."""
    reg = read_table(spark, data_dir, "facility_registry")
    return registry.dedupe(reg).select(*reg.columns)


def rekey_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry re-keyed to name-and-subcounty IDs, one row per new ID."""
    rekeyed = registry.rekey(read_table(spark, data_dir, "facility_registry"))
    return registry.dedupe(rekeyed.drop("old_facility_id")).select("facility_id", "school_name", "subcounty")
