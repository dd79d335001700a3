"""A directory of schools over all sources, and the nearest of many places."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from locus.operators.nearest_places import nearest_places
from locus.plans import school_profiles
from locus.sources.tables import distinct_lines, read_table

from conftest import assert_same_rows


def test_nearest_places_anywhere_on_earth(spark):
    """Made-up positions: crowded and lonely ones, both sides of the date line, the poles, repeats and nulls."""
    rng = random.Random(5)
    places = [(rng.uniform(0, 0.01), 32 + rng.uniform(0, 0.01), i) for i in range(400)]
    places += [(10.0, 179.99, 900), (10.0, 179.99, 800), (-89.0, 10.0, 901), (90.0, 0.0, 902), (None, 1.0, 903), (51.5, -0.1, 904)]
    positions = [(0.0, 32.0), (0.0, 32.0), (0.005, 32.005), (-30.0, -60.0), (10.0, -179.99), (-90.0, 77.0), (89.0, -100.0), (51.5, -0.1), (1.0, None)]
    positions += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]

    def km(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        return 12742 * math.asin(min(1, math.sqrt(math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2)))

    expected = [(*p, *min((km(*p, *q[:2]), q[2]) for q in places if q[0] is not None)) for p in set(positions) if None not in p]
    to = spark.createDataFrame(places, "latitude double, longitude double, place int")
    at = spark.createDataFrame(positions, "latitude double, longitude double")
    assert_same_rows(nearest_places(at, to).collect(), expected)
    # pairs of positions and cells are dropped where they meet, without a window that would shuffle them first
    assert "Window" not in nearest_places(at, to)._jdf.queryExecution().optimizedPlan().toString()
    assert nearest_places(at, to.limit(0)).count() == 0 and nearest_places(at.limit(0), to).count() == 0


def test_school_directory(spark, small_dir, tmp_path):
    """Made-up records: one school under four spellings, a repeated line, and records without a name."""
    lines = "source_file string, line_no long, school_name string, subcounty string, year long"
    tables = {
        "enrolment_primary": ([("f", 1, "HILL p/s", "Moru Sub County", 2021), ("f", 1, "HILL p/s", "Moru Sub County", 2021), ("f", 2, " \t", "Moru", 2021), ("f", 3, None, "Moru", 2021)], lines),
        "enrolment_secondary": ([("f", 1, "Lake College", None, None)], lines),
        "exam_results": ([("e", 1, "Hill Primary School", "MORU", 2019)], lines.replace("school_name", "School_name").replace("subcounty", "Subcounty")),
        "school_survey": ([("Hill PS", "Moru SC")], "name_of_the_school string, sub_county string"),
        "facility_registry": ([("hill primary sch", "moru"), ("", "moru")], "school_name string, subcounty string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_same_rows(school_profiles.school_directory(spark, str(tmp_path)).collect(), [
        ("hill-primary-school_moru", ["enrolment_primary", "exam_results", "facility_registry", "school_survey"], 4, 2019, 2021),
        ("lake-college_", ["enrolment_secondary"], 1, None, None),
    ])

    found = school_profiles.school_directory(spark, small_dir)
    named = sum(distinct_lines(read_table(spark, small_dir, t)).where("trim(school_name) != ''").count() for t in ("enrolment_primary", "enrolment_secondary", "exam_results"))
    named += read_table(spark, small_dir, "school_survey").where("trim(name_of_the_school) != ''").count() + read_table(spark, small_dir, "facility_registry").where("trim(school_name) != ''").count()
    assert found.agg(F.sum("records")).first()[0] == named and found.select("facility_id").distinct().count() == found.count()
