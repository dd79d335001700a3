"""Reports over all deliveries and the school profiles, against other jobs over the same tables and made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from locus.operators import quality
from locus.plans import all_deliveries, school_profiles


def test_percentage_columns_are_chosen_per_file(spark):
    """Made-up files: `n` looks like a percentage in one and not in the other; pass_rate always is one."""
    rows = [("a", i, i * 10, "50%" if i == 3 else "5") for i in range(12)] + [("b", i, 300 * i, None) for i in range(12)]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, n long, pass_rate string")
    found = quality.percentages_by_file(quality.percentage_cells(lines)).collect()
    assert {tuple(r) for r in found} == {("a", "n", 12, 11), ("a", "pass_rate", 12, 11)}


def test_score_and_advice(spark):
    totals = [("h", "f", "facility", "health", 10, 10), ("h", "g", "facility", "health", 4, 1), ("c", "f", "aggregated", "general", 2, 1), ("h", "k", "facility", "health", 1, 1)]
    coordinates = [("h", "f", "valid", 6), ("h", "f", "missing", 4), ("h", "g", "out_of_bounds", 3), ("h", "g", "valid", 1), ("c", "f", "missing", 2)]
    report = quality.delivery_quality(
        spark.createDataFrame(totals, "dataset string, source_file string, data_type string, thematic_area string, total_records long, valid_records long"),
        spark.createDataFrame(coordinates, "dataset string, source_file string, status string, lines long"),
        spark.createDataFrame([("c", "f", "x", 4, 3), ("h", "f", "x", 9, 0)], "dataset string, source_file string, column_name string, checked long, valid long"),
    )
    low, absent, wrong = "Data quality is below recommended threshold (80%)", "Some facilities are missing coordinate data", "Some facilities have invalid coordinates"
    assert {(r[0], r[1]): tuple(r[5:]) for r in report.collect()} == {
        ("h", "f"): (100.0, 100.0, None, 100.0, [absent]), ("h", "g"): (25.0, 25.0, None, 25.0, [low, wrong]),
        ("c", "f"): (50.0, None, 75.0, 62.5, [low]), ("h", "k"): (100.0, None, None, 100.0, []),
    }


def test_grade_progression(spark, tmp_path):
    """Made-up lines of one subcounty over three years, one of them loaded twice, and one place that the tree lacks."""
    leaf = "id: string, name: string, code: string"
    tree = f"id string, name string, code string, subcounties array<struct<{leaf}, parishes: array<struct<{leaf}, villages: array<struct<{leaf}>>>>>>"
    spark.createDataFrame([("d-gulu", "Gulu", "D01", [("s-gulu-moru", "Moru", "D01S01", [])])], tree).write.parquet(str(tmp_path / "area_tree.parquet"))
    rows = [(1, "gulu ", "MORU SC", 2020, " F ", 10, 8), (1, "gulu ", "MORU SC", 2020, " F ", 10, 8), (2, "Gulu", "Moru", 2020, "girls", 10, None), (3, "Gulu", "Moru", 2021, "Girls", 0, 15)]
    rows += [(4, "Gulu", "Moru", 2022, "GIRLS", 1, 1), (5, "Gulu", "Moru", 2021, None, 9, 9), (6, "Lira", "X", 2020, "M", 4, 4), (7, "Lira", "X", 2021, "boys", 4, 3), (8, "Gulu", "Moru", None, "f", 7, 7)]
    schema = "source_file string, line_no long, district string, county string, subcounty string, parish string, school_name string, ownership string, year long, gender string, p1 long, p2 long, p3 long, p4 long, p5 long, p6 long, p7 long, subtotal long"
    lines = [("f", n, d, "", s, "", "Hill", "", year, g, p1, p2, *[None] * 6) for n, d, s, year, g, p1, p2 in rows]
    spark.createDataFrame(lines, schema).write.parquet(str(tmp_path / "enrolment_primary.parquet"))
    found = school_profiles.grade_progression(spark, str(tmp_path))
    assert found.count() == 18
    assert_same_rows(found.where("grade = 1").collect(), [
        ("D01S01", "girls", 2020, 1, 20, 15, 75.0), ("D01S01", "girls", 2021, 1, 0, 1, None), ("UG.UNK.UNK", "boys", 2020, 1, 4, 3, 75.0),
    ])


def test_place_reference_versions(spark, small_dir, tmp_path):
    store = str(tmp_path / "places")
    assert all_deliveries.latest_reference(spark, store) is None
    first = all_deliveries.run_place_reference(spark, small_dir, store)
    (tmp_path / "places" / "version-000009" / "names").mkdir(parents=True)
    assert all_deliveries.latest_reference(spark, store).endswith("version-000001")
    second = all_deliveries.run_place_reference(spark, small_dir, store, dt.datetime(2025, 2, 1))
    assert second.endswith("version-000002")
    for table, key in (("names", ["level", "name"]), ("codes", ["unified_code"])):
        before, after = (spark.read.parquet(f"{v}/{table}").select(key) for v in (first, second))
        assert before.count() > 0 and set(before.collect()) == set(after.collect()) and before.count() == after.count()
    assert spark.read.parquet(f"{second}/names").where("is_new").count() == 0
