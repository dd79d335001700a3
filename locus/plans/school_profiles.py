"""Schools seen from all deliveries: exam participation, grade progression, subcounty profiles, a directory, and nearby health care."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from locus.functions import text
from locus.functions.values import read_decimal
from locus.operators.location_codes import clean_and_code_places
from locus.operators.nearest_places import nearest_places
from locus.operators.quality import coordinate_status
from locus.plans.enrolment import EXAM, PRIMARY, SECONDARY, EnrolmentSpec
from locus.sources import area_tree as tree_io
from locus.sources.tables import distinct_lines, read_table


def _lines(spark: SparkSession, data_dir: str, spec: EnrolmentSpec) -> DataFrame:
    """Distinct lines that have a year, with the headers that all deliveries share."""
    df = read_table(spark, data_dir, spec.table)
    return distinct_lines(df.withColumnsRenamed(spec.renames).where("year IS NOT NULL"))


def _facility(subcounty: Column) -> Column:
    """The key under which enrolment and exam jobs register a school."""
    return text.facility_id(F.col("school_name"), subcounty)


def _grades(letter: str, grades: int) -> Column:
    return reduce(lambda a, b: a + b, (F.coalesce(F.col(f"{letter}{i}"), F.lit(0)) for i in range(1, grades + 1)))


def exam_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school and year, candidates of the leaving exam as a percentage of the learners in the final primary grade.

    Both tables are summed per school before they meet, in one grouping, so no school is lost for
    lack of a partner and a school on many lines costs one row per task.
    """
    school = _facility(text.clean_place_name("subcounty")).alias("facility_id")
    none = F.lit(None).cast("bigint")
    enrolled = _lines(spark, data_dir, PRIMARY).select(school, "year", F.lit("enrolment").alias("source"), F.col("p7"), none.alias("candidates"))
    sat = _lines(spark, data_dir, EXAM).select(school, "year", F.lit("results").alias("source"), none.alias("p7"), "candidates")
    both = enrolled.unionByName(sat).groupBy("facility_id", "year").agg(
        F.sum("p7").alias("p7_learners"), F.sum("candidates").alias("candidates"), F.min("source").alias("first"), F.max("source").alias("last")
    )
    status = F.when(F.col("first") != F.col("last"), "both").otherwise(F.concat("first", F.lit("_only")))
    percent = 100.0 * F.col("candidates") / F.nullif(F.col("p7_learners"), F.lit(0))
    return both.select("facility_id", "year", "p7_learners", "candidates", percent.alias("participation"), status.alias("status"))


def subcounty_school_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subcounty and year: schools, learners and candidates seen, against the institutions reported.

    All four tables are coded in one pass. Lines are summed per school first, then per subcounty, so
    that counting schools needs no second copy of the lines.
    """
    zero = F.lit(0).cast("bigint")
    measures = ("primary_learners", "secondary_learners", "exam_candidates", "reported_primary", "reported_secondary")

    def part(df: DataFrame, kind: str | None, **given: Column) -> DataFrame:
        school = F.col("school_name") if kind else F.lit(None).cast("string")
        return df.select("district", "subcounty", "year", F.lit(kind).cast("string").alias("kind"), school.alias("school_name"), *(F.coalesce(given.get(m, zero), zero).cast("bigint").alias(m) for m in measures))

    counts = distinct_lines(read_table(spark, data_dir, "institution_counts").where("year IS NOT NULL"))
    level = F.lower(text.strip_ws("level"))
    parts = [
        part(_lines(spark, data_dir, PRIMARY), "primary", primary_learners=_grades("p", 7)),
        part(_lines(spark, data_dir, SECONDARY), "secondary", secondary_learners=_grades("s", 6)),
        part(_lines(spark, data_dir, EXAM), None, exam_candidates=F.col("candidates")),
        part(counts, None, reported_primary=F.when(level == "primary", F.col("total")), reported_secondary=F.when(level == "secondary", F.col("total"))),
    ]
    nodes = tree_io.flatten_tree(read_table(spark, data_dir, "area_tree"))
    coded = clean_and_code_places(reduce(DataFrame.unionByName, parts), nodes, ["district", "subcounty"], clean=lambda level, c: text.clean_place_name(c))
    school = F.when(F.col("kind").isNotNull(), _facility(F.col("subcounty"))).alias("facility_id")
    schools = coded.groupBy("location_code", "year", "kind", school).agg(*(F.sum(m).alias(m) for m in measures))
    profile = schools.groupBy("location_code", "year").agg(
        *(F.count_if((F.col("kind") == k) & F.col("facility_id").isNotNull()).alias(f"{k}_schools") for k in ("primary", "secondary")), *(F.sum(m).alias(m) for m in measures)
    )
    gaps = {f"{k}_gap": F.col(f"{k}_schools") - F.col(f"reported_{k}") for k in ("primary", "secondary")}
    return profile.withColumns(gaps)


def grade_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners of each primary grade against the next grade a year later, per subcounty and gender.

    Lines are summed to one row per subcounty, gender and year first; the years meet after that, so the
    join works on sums, and a place or year without a following one is left out.
    """
    said = F.lower(text.strip_ws("gender"))
    gender = F.when(said.isin("girls", "f"), "girls").when(said.isin("boys", "m"), "boys").otherwise("unknown")
    grades = [f"p{i}" for i in range(1, 8)]
    lines = _lines(spark, data_dir, PRIMARY).select("district", "subcounty", "year", gender.alias("gender"), *grades)
    nodes = tree_io.flatten_tree(read_table(spark, data_dir, "area_tree"))
    coded = clean_and_code_places(lines, nodes, ["district", "subcounty"], clean=lambda level, c: text.clean_place_name(c))
    keys = ["location_code", "gender", "year"]
    sums = coded.groupBy(*keys).agg(F.array(*(F.coalesce(F.sum(g), F.lit(0)) for g in grades)).alias("now"))
    later = sums.select("location_code", "gender", (F.col("year") - 1).alias("year"), F.col("now").alias("later"))
    steps = F.array(*(F.struct(F.lit(i).cast("bigint").alias("grade"), F.get("now", F.lit(i - 1)).alias("learners"), F.get("later", F.lit(i)).alias("next_learners")) for i in range(1, 7)))
    paired = sums.join(later, keys).select(*keys, F.inline(steps))
    return paired.withColumn("progression", 100.0 * F.col("next_learners") / F.nullif(F.col("learners"), F.lit(0)))


def school_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every school that enrolment, exam results, the school survey or the registry names, and which of them do.

    Names are cleaned by one set of rules for all sources, since each source spells them in its own
    way. Records are counted per raw spelling first, so each spelling is cleaned once.
    """
    none = F.lit(None).cast("bigint")
    spelled = ["source", "school_name", "subcounty"]

    def named(df: DataFrame, source: str, year: Column = none, name: str = "school_name", subcounty: str = "subcounty") -> DataFrame:
        return df.select(F.lit(source).alias("source"), F.col(name).alias("school_name"), F.col(subcounty).alias("subcounty"), year.cast("bigint").alias("year"))

    def delivered(source: str) -> DataFrame:
        lines = read_table(spark, data_dir, source).select("source_file", "line_no", "school_name", "subcounty", "year")
        return named(distinct_lines(lines), source, F.col("year"))

    parts = [delivered(spec.table) for spec in (PRIMARY, SECONDARY, EXAM)]
    parts.append(named(read_table(spark, data_dir, "school_survey"), "school_survey", name="name_of_the_school", subcounty="sub_county"))
    parts.append(named(read_table(spark, data_dir, "facility_registry"), "facility_registry"))
    records = reduce(DataFrame.unionByName, parts).where(F.length(text.strip_ws("school_name")) > 0)
    spellings = records.groupBy(*spelled).agg(F.count(F.lit(1)).alias("records"), F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    school = text.facility_id(text.school_name("school_name"), text.survey_place("subcounty", "subcounty"))
    return spellings.groupBy(school.alias("facility_id")).agg(
        F.array_sort(F.collect_set("source")).alias("sources"), F.sum("records").alias("records"), F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year")
    )


def _located(df: DataFrame, latitude: str, longitude: str) -> DataFrame:
    """`df` with `latitude` and `longitude` as numbers, null unless both are valid."""
    valid = F.col("status") == "valid"
    return coordinate_status(df, latitude, longitude).withColumns(
        {name: F.when(valid, read_decimal(F.col(c).cast("string"))) for name, c in (("latitude", latitude), ("longitude", longitude))}
    )


def nearest_health_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """The health facility nearest to each surveyed school, and its distance in km; null where coordinates are unusable."""
    schools = _located(read_table(spark, data_dir, "school_survey"), "geo_location_latitude", "geo_location_longitude").select("record_id", "latitude", "longitude")
    facilities = _located(distinct_lines(read_table(spark, data_dir, "health_survey")), "geo_points_latitude", "geo_points_longitude")
    found = nearest_places(schools, facilities.select("latitude", "longitude", F.struct("source_file", "line_no", "health_facility_name").alias("place")))
    return schools.join(found, ["latitude", "longitude"], "left").select("record_id", "distance_km", "place.*")
