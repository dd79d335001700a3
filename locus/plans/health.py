"""Health facility survey: clean a delivery, extend the place tree, code, key, validate, register.

`clean_facilities` builds the cleaned table and the extended tree as lazy
DataFrames; `run_facility_cleaning` also writes every output (new tree
version, registry version, cleaned CSV, quality report) under an output folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locus import config
from locus.functions import classify, text
from locus.functions.headers import standardize_dataframe_headers
from locus.functions.values import blank_text_nulls
from locus.operators import duplicates, places, quality, registry
from locus.operators.area_tree import batch_places, extend_tree
from locus.operators.location_codes import assign_location_codes, join_places, place_tuples
from locus.session import reliable_checkpoint
from locus.sources import area_tree as tree_io
from locus.sources import writers
from locus.sources.tables import distinct_lines, line_order, read_table

PLACE_COLUMNS = ("district", "subcounty", "parish", "village")


def officer_columns(df: DataFrame) -> list[str]:
    """Text columns that name a facility or its officer in charge (camel-cased on cleaning)."""
    words = config.FACILITY_NAME_HEADER_WORDS + config.OFFICER_HEADER_WORDS
    text_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    return [
        c
        for c in df.columns
        if c in text_cols
        and c.lower() not in config.NAME_CLEANING_EXCLUDED
        and c not in config.STAFF_COLUMNS
        and any(w in c.lower() for w in words)
        and c not in ("source_file",)
    ]


def camel_case_officer_columns(df: DataFrame) -> DataFrame:
    """Camel-case every facility and officer column (trimmed; null stays null)."""
    return df.withColumns({c: text.camel_case(c) for c in officer_columns(df)})


def tree_names(cleaned: DataFrame) -> DataFrame:
    """Place names as the tree stores them: cleaned, subcounty and parish qualifiers stripped."""
    return cleaned.withColumns(
        {
            "subcounty": F.when(F.col("subcounty").isNotNull(), text.strip_subcounty_qualifier("subcounty")),
            "parish": F.when(F.col("parish").isNotNull(), text.strip_parish_qualifier("parish")),
        }
    )


@dataclass
class FacilityRun:
    facilities: DataFrame
    tree_nodes: DataFrame
    checked: DataFrame


def clean_facilities(lines: DataFrame, nodes: DataFrame, name_col: str = "health_facility_name") -> FacilityRun:
    """Clean a facility delivery and code it against the tree extended with its places.

    Returns the cleaned facilities (one row per line, text nulls written as ''),
    the extended node table and the pre-export table used by validators.
    """
    raw, lines = lines, distinct_lines(lines)
    cols = [c for c in PLACE_COLUMNS if c in lines.columns]
    tuples = reliable_checkpoint(place_tuples(raw, cols, line_order()))
    cleaned = tuples.select(
        *[F.col(c).alias(f"__raw_{c}") for c in cols],
        *[text.clean_place_name(c).alias(c) for c in cols],
        "__first",
        "__last",
    )
    extended = extend_tree(nodes, batch_places(tree_names(cleaned), F.col("__first"), F.col("__last")))
    coded_places = assign_location_codes(cleaned, extended, {c: c for c in cols})
    coded = join_places(lines, coded_places, cols, [*cols, "location_code"])
    coded = camel_case_officer_columns(coded).withColumnRenamed(name_col, "facility_name")
    keyed = coded.withColumn("facility_id", text.facility_id(F.col("facility_name"), F.col("subcounty"))).withColumn(
        "thematic_area", F.lit("health")
    )
    front = ["source_file", "line_no", *PLACE_COLUMNS, "facility_name", "location_code", "facility_id", "thematic_area"]
    ordered = keyed.select(*front, *[c for c in keyed.columns if c not in front])
    return FacilityRun(facilities=blank_text_nulls(ordered), tree_nodes=extended, checked=ordered)


def facilities_per_location_code_of(facilities: DataFrame) -> DataFrame:
    """Facilities (distinct IDs) and lines per location code."""
    return facilities.groupBy("location_code").agg(
        F.countDistinct("facility_id").alias("facilities"), F.count(F.lit(1)).alias("lines")
    )


def quality_report(raw_lines: DataFrame, master: DataFrame) -> dict[str, DataFrame]:
    """Quality checks of deliveries: master list, coordinates, exact and similar duplicates, score.

    Beside the results per line there are counts, the names that the master list
    lacks, the lines with faulty coordinates, and recommendations.
    """
    lines = distinct_lines(raw_lines)
    loc = places.validate_against_master(lines, master)
    coords = quality.coordinate_status(lines)
    names = places.master_check_report(loc)
    return {
        "master_counts": names["counts"],
        "missing_names": names["missing_names"],
        "coordinate_counts": quality.status_counts(coords),
        "coordinate_issues": coords.where("status != 'valid'"),
        "master_check": loc.select("source_file", "line_no", "valid", "missing_levels"),
        "coordinates": coords.select("source_file", "line_no", "status"),
        "exact_duplicates": duplicates.exact_duplicates(lines, "health_facility_name", list(PLACE_COLUMNS)),
        "similar_names": duplicates.similar_names(lines, "health_facility_name"),
        "score": quality.with_recommendations(quality.quality_score(loc, coords)),
    }


def run_facility_cleaning(
    spark: SparkSession,
    lines: DataFrame,
    tree: DataFrame,
    stored_registry: DataFrame | None,
    master: DataFrame,
    catalog: DataFrame,
    out_dir: str,
) -> dict[str, str]:
    """Run the whole facility job and write its outputs under `out_dir`.

    Headers are first standardised (global, file-pattern, data-type and theme
    maps, then the fallback rule). Writes: `area_tree/` (the extended tree,
    one JSON document),
    `registry/` (stored rows whose facility_id the batch lacks, plus the
    batch), `cleaned_csv/` (every field quoted), `report/` (quality tables)
    and `file_labels/` (data type and theme of each delivered file). Returns
    the written paths.
    """
    labels = catalog.select(
        "file_name",
        classify.data_type(F.col("file_name"), F.col("columns"), F.col("first_row")).alias("data_type"),
        classify.theme(F.col("file_name"), F.col("columns"))["thematic_area"].alias("thematic_area"),
    ).join(lines.select(F.col("source_file").alias("file_name")).distinct(), "file_name", "left_semi")
    lines = standardize_dataframe_headers(spark, lines, "health_facilities", "facility", "health")
    nodes = tree_io.flatten_tree(tree)
    run = clean_facilities(lines, nodes)
    paths = {k: f"{out_dir.rstrip('/')}/{k}" for k in ("area_tree", "registry", "cleaned_csv", "report", "file_labels")}
    tree_io.write_tree_json(tree_io.nest_tree(run.tree_nodes), paths["area_tree"])
    batch = reliable_checkpoint(run.facilities)
    merged = batch if stored_registry is None else registry.replace_upsert(stored_registry, batch).drop("origin")
    writers.write_version(merged, paths["registry"])
    writers.write_csv(batch, paths["cleaned_csv"], quote_all=True)
    report = quality_report(lines, master)
    report["score"] = report["score"].join(labels.withColumnRenamed("file_name", "source_file"), "source_file", "left")
    for name, df in report.items():
        writers.write_version(df, f"{paths['report']}/{name}")
    writers.write_version(labels, paths["file_labels"])
    return paths


# Jobs over a folder of landed tables ---------------------------------------


def clean_health_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned health facility lines, coded against the tree extended with their places."""
    lines = read_table(spark, data_dir, "health_survey")
    nodes = tree_io.flatten_tree(read_table(spark, data_dir, "area_tree"))
    return clean_facilities(lines, nodes).facilities


def facilities_per_location_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many facilities and lines fall under each location code after cleaning and coding."""
    return facilities_per_location_code_of(clean_health_facilities(spark, data_dir))


def extend_area_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored tree extended with the places of the health survey, one row per node."""
    tuples = place_tuples(read_table(spark, data_dir, "health_survey"), list(PLACE_COLUMNS), line_order())
    cleaned = tuples.select(*[text.clean_place_name(c).alias(c) for c in PLACE_COLUMNS], "__first", "__last")
    nodes = tree_io.flatten_tree(read_table(spark, data_dir, "area_tree"))
    ext = extend_tree(nodes, batch_places(tree_names(cleaned), F.col("__first"), F.col("__last")))
    return ext.select("level", "id", "code", "name", "parent_code", "is_new")
