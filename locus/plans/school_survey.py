"""Primary-school survey export: prune and rename, clean, code, key, and merge into the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locus.functions import text
from locus.functions.values import blank_text_nulls
from locus.operators import places, quality, registry
from locus.operators.area_tree import batch_places, extend_tree
from locus.operators.location_codes import assign_location_codes, join_places, place_tuples
from locus.session import reliable_checkpoint
from locus.plans.health import tree_names
from locus.sources import area_tree as tree_io
from locus.sources import writers
from locus.sources.tables import rank_in_blocks, read_table

#: Row numbers of a stored registry that are ranked together.
ROWS_IN_BLOCK = 1 << 16

# Survey question headers of the export and their short names.
SURVEY_RENAMES = {
    "district_name": "district",
    "sub_county": "subcounty",
    "parish": "parish",
    "village": "village",
    "name_of_the_school": "school_name",
    "school_type": "ownership",
    "geo_location_latitude": "latitude",
    "geo_location_longitude": "longitude",
    "total_number_of_learners": "total_learners",
    "number_of_boys": "boys_count",
    "number_of_girls": "girls_count",
    "number_of_learners_with_disabilities": "disabled_learners",
    "total_number_of_teachers": "total_teachers",
    "number_of_male_teachers": "male_teachers",
    "number_of_female_teachers": "female_teachers",
    "number_of_teachers_on_government_payroll": "govt_payroll_teachers",
    "number_of_classroom_blocks": "classroom_blocks",
    "number_of_toilets": "total_toilets",
    "separate_toilets_for_boys_and_girls": "separate_gender_toilets",
    "water_available_at_the_school": "water_available",
    "school_has_electricity": "electricity_available",
    "school_has_computer_lab": "ict_lab_available",
    "pupil_text_book_ratio": "pupil_textbook_ratio",
}

# Header patterns of form metadata and media dropped from the export; a column
# is dropped when its lower-cased header equals or contains one, except that
# coordinate columns are kept.
EXCLUDED_PATTERNS = (
    "photo", "image", "_url", "_uuid", "validation_status", "submission_status", "submitted_by", "form_version",
    "tags", "row_index", "pre_primary", "geo_location_altitude", "geo_location_precision",
)


def prune(survey: DataFrame, renames: dict[str, str] = SURVEY_RENAMES, excluded: tuple[str, ...] = EXCLUDED_PATTERNS) -> DataFrame:
    """Drop metadata and photo columns, then rename the survey questions present."""
    def dropped(c: str) -> bool:
        low = c.lower()
        if "latitude" in low or "longitude" in low:
            return False
        return any(p == low or p in low for p in excluded) or low == "geo_location"

    kept = survey.drop(*[c for c in survey.columns if dropped(c)])
    return kept.withColumnsRenamed({k: v for k, v in renames.items() if k in kept.columns})


def clean_batch(pruned: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned, coded and keyed school rows, and the tree extended with their places.

    The tree is extended before coding, so new places get their own codes.
    """
    cols = ["district", "subcounty", "parish", "village"]
    order = F.struct(F.col("submission_time").alias("t"), F.col("record_id").alias("r"))
    tuples = reliable_checkpoint(place_tuples(pruned, cols, order))
    cleaned = tuples.select(
        *[F.col(c).alias(f"__raw_{c}") for c in cols], *[text.survey_place(c, F.col(c)).alias(c) for c in cols], "__first", "__last"
    )
    extended = extend_tree(nodes, batch_places(tree_names(cleaned), F.col("__first"), F.col("__last")))
    coded = join_places(pruned, assign_location_codes(cleaned, extended), cols, [*cols, "location_code"])
    coded = coded.withColumn("school_name", text.school_name("school_name"))
    keyed = coded.withColumns(
        {
            "facility_id": text.facility_id(F.col("school_name"), F.col("subcounty")),
            "thematic_area": F.lit("education"),
            "institution_type": F.lit("Primary"),
        }
    )
    return keyed, extended


def clean_registry(registry_rows: DataFrame) -> DataFrame:
    """School names and places of a whole registry in the spelling of the survey."""
    levels = ("district", "subcounty", "parish", "village")
    return registry_rows.withColumns({"school_name": text.school_name("school_name"), **{c: text.survey_place(c, F.col(c)) for c in levels}})


def merge_into_registry(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Field-level merge of the batch into the stored registry (k-th row of an ID onto k-th row).

    A registry that keeps its order in `row_no` is matched by it, and inserted rows are numbered after
    the last one, by submission. The whole result is cleaned, stored rows too, unless the registry was empty.
    """
    ordered = "row_no" in stored.columns
    cols = [c for c in stored.columns if c != "row_no"]
    incoming = blank_text_nulls(batch.select(*[c for c in cols if c in batch.columns], "submission_time", "record_id"))
    merged = registry.field_merge(
        stored,
        incoming,
        stored_order=[F.col(c) for c in (["row_no"] if ordered else ("location_code", "school_name", "district", "subcounty", "parish", "village", "ownership"))],
        batch_order=[F.col("submission_time"), F.col("record_id")],
        touched={"institution_type": F.lit("Primary")},
        stored_block=F.floor(F.col("row_no") / F.lit(ROWS_IN_BLOCK)) if ordered else None,
        batch_block=F.to_date("submission_time"),
    )
    if ordered:
        last = stored.agg(F.max("row_no")).first()[0] or 0
        new = rank_in_blocks(merged.where("row_no IS NULL"), [], F.to_date("submission_time"), [F.col("submission_time"), F.col("record_id")], "__n")
        merged = merged.where("row_no IS NOT NULL").unionByName(new.withColumn("row_no", F.col("__n").cast("bigint") + last).drop("__n"))
    return merged if stored.isEmpty() else clean_registry(merged)


def run_school_survey(
    spark: SparkSession, survey: DataFrame, tree: DataFrame, stored: DataFrame, master: DataFrame, out_dir: str
) -> dict[str, str]:
    """Run the school survey job and write its outputs under `out_dir`.

    Writes `area_tree/` (the tree extended with the survey's places, one JSON document)
    and `registry/` (the stored registry with the survey merged in), whose codes belong
    together; `coordinates/` (status of each submission), `coordinate_counts/` and
    `score/` (rates, score and recommendations). Returns the written paths.
    """
    paths = {k: f"{out_dir.rstrip('/')}/{k}" for k in ("area_tree", "registry", "coordinates", "coordinate_counts", "score")}
    pruned = prune(survey)
    batch, extended = clean_batch(pruned, tree_io.flatten_tree(tree))
    tree_io.write_tree_json(tree_io.nest_tree(extended), paths["area_tree"])
    writers.write_version(merge_into_registry(batch, stored).select(*stored.columns), paths["registry"])
    lines = pruned.withColumn("source_file", F.lit("school_survey"))
    coordinates = quality.coordinate_status(lines, "latitude", "longitude")
    writers.write_version(coordinates.select("record_id", "latitude", "longitude", "status"), paths["coordinates"])
    writers.write_version(quality.status_counts(coordinates), paths["coordinate_counts"])
    score = quality.quality_score(places.validate_against_master(lines, master), coordinates)
    writers.write_version(quality.with_recommendations(score), paths["score"])
    return paths


def prune_school_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """The school survey export without metadata and photo columns, questions renamed."""
    return prune(read_table(spark, data_dir, "school_survey"))


def merge_school_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry after merging the cleaned, coded school survey field by field."""
    nodes = tree_io.flatten_tree(read_table(spark, data_dir, "area_tree"))
    batch, _ = clean_batch(prune(read_table(spark, data_dir, "school_survey")), nodes)
    return merge_into_registry(batch, read_table(spark, data_dir, "facility_registry"))


def merge_survey_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered registry after merging the school survey as delivered: keyed by name and subcounty, not coded."""
    batch = prune(read_table(spark, data_dir, "school_survey"))
    keyed = batch.withColumn("facility_id", text.facility_id(F.col("school_name"), F.col("subcounty")))
    return merge_into_registry(keyed, read_table(spark, data_dir, "ordered_registry"))


def school_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate status of each school survey submission."""
    pruned = prune(read_table(spark, data_dir, "school_survey"))
    return quality.coordinate_status(pruned, "latitude", "longitude").select("record_id", "status")
