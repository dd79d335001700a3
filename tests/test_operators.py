"""Operators on small invented tables (place and facility names are made up for the tests)."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from locus.functions import headers
from locus.operators import area_tree as tree_ops
from locus.operators import places, quality, registry
from locus.operators.components import connected_components
from locus.operators.location_codes import assign_location_codes
from locus.plans import school_survey
from locus.sources import area_tree as tree_io
from locus.sources.tables import rank_lines

from conftest import assert_same_rows

V = "struct<id:string,name:string,code:string>"
TREE = (
    f"id string, name string, code string, subcounties array<struct<id:string,name:string,code:string,"
    f"parishes:array<struct<id:string,name:string,code:string,villages:array<{V}>>>>>"
)


def small_tree(spark):
    rows = [
        (
            "d-alpha", "Alpha", "D01",
            [
                ("s-alpha-beta", "Beta", "D01S01", [("p-alpha-beta-gamma", "Gamma", "D01S01P01", [("v-alpha-beta-gamma-delta", "Delta", "D01S01P01V01")])]),
                ("s-alpha-eta", "Eta Subcounty", "D01S02", []),
            ],
        )
    ]
    return spark.createDataFrame(rows, TREE)


def test_location_codes_deepest_match(spark):
    nodes = tree_io.flatten_tree(small_tree(spark))
    lines = spark.createDataFrame(
        [
            (1, "Alpha", "Beta", "Gamma", "Nowhere"),
            (2, "Alpha", "", "Gamma", None),
            (3, "Omega", "Beta", None, None),
            (4, " Alpha ", "Eta", None, None),
            (5, "Alpha", "Beta Subcounty", "Gamma Parish", "Delta"),
            (6, "alpha", "Beta", None, None),
            (7, "Alpha", "NaN", "Gamma", None),
        ],
        "k int, district string, subcounty string, parish string, village string",
    )
    out = {r.k: r.location_code for r in assign_location_codes(lines, nodes).collect()}
    assert out == {1: "D01S01P01", 2: "D01", 3: "UG.UNK.UNK", 4: "D01S02", 5: "D01S01P01V01", 6: "UG.UNK.UNK", 7: "D01"}


def test_location_codes_keep_row_count_with_duplicate_paths(spark):
    tree = spark.createDataFrame(
        [("d-a", "A", "D01", [("s-a-b", "B", "D01S01", []), ("b", "B", "D01S02", [])])], TREE
    )
    lines = spark.createDataFrame([(1, "A", "B"), (2, "A", "B")], "k int, district string, subcounty string")
    out = assign_location_codes(lines, tree_io.flatten_tree(tree), {"district": "district", "subcounty": "subcounty"})
    assert sorted(r.location_code for r in out.collect()) == ["D01S02", "D01S02"]


def test_flatten_and_nest_round_trip(spark):
    tree = small_tree(spark)
    nested = tree_io.nest_tree(tree_io.flatten_tree(tree))
    assert_same_rows(nested.collect(), tree.collect())


def test_extend_numbers_after_highest_and_is_idempotent(spark):
    subs = [(f"s-alpha-n{i}", f"N{i}", f"D01S{i:02d}", []) for i in range(1, 100)]
    tree = spark.createDataFrame([("d-alpha", "Alpha", "D01", subs)], TREE)
    nodes = tree_io.flatten_tree(tree)
    lines = spark.createDataFrame(
        [("f", 1, "Alpha", "Zeta", None, None), ("f", 2, "Alpha", "N5", "Pi", None), ("f", 3, "Omega", None, None, None)],
        "source_file string, line_no long, district string, subcounty string, parish string, village string",
    )
    order = F.struct("source_file", "line_no")
    ext = tree_ops.extend_tree(nodes, tree_ops.batch_places(lines, order))
    new = {(r.level, r.name): r.code for r in ext.filter("is_new").collect()}
    assert new == {(2, "Zeta"): "D01S100", (3, "Pi"): "D01S05P01", (1, "Omega"): "D02"}
    again = tree_ops.extend_tree(ext.drop("is_new"), tree_ops.batch_places(lines, order))
    assert again.filter("is_new").count() == 0


def test_extend_matches_stored_places_by_their_own_id(spark):
    """A stored place keeps its code even where its stored parent has another ID."""
    subs = [("s-old-seba", "Seba", "D01S01", [("p-alpha-seba-moru", "Moru", "D01S01P01", [])])]
    nodes = tree_io.flatten_tree(spark.createDataFrame([("d-alpha", "Alpha", "D01", subs)], TREE))
    schema = "source_file string, line_no long, district string, subcounty string, parish string, village string"
    lines = spark.createDataFrame([("f", 1, "Alpha", "Seba", "Moru", "Ki")], schema)
    places = tree_ops.batch_places(lines, F.struct("source_file", "line_no"))
    ext = tree_ops.extend_tree(nodes, places)
    assert {r.name: r.code for r in ext.filter("is_new").collect()} == {"Seba": "D01S02", "Ki": "D01S01P01V01"}
    assert tree_ops.extend_tree(ext.drop("is_new"), places).filter("is_new").count() == 0


def test_colliding_headers_skip_given_names(spark):
    catalog = spark.createDataFrame([("f.csv", ["Zed", "zed", "zed_2", "ZED"], [])], "file_name string, columns array<string>, first_row array<string>")
    named = headers.standardize_catalog_headers(catalog).orderBy("position").collect()
    assert [r.column_name for r in named] == ["zed", "zed_3", "zed_2", "zed_4"]
    df = spark.createDataFrame([(1, 2, 3)], "Zed int, `zed ` int, zed_2 int")
    assert len(set(headers.standardize_dataframe_headers(spark, df, "f.csv", "facility", "health").columns)) == 3


def test_header_rules_by_tier(spark):
    """Made-up rules: one header has a rule in every tier, and each file lacks one more of them."""
    rules = [
        (50, "theme", "water", "H", "by_theme"), (40, "data_type", "aggregated", "H", "by_type"), (31, "file", "census", "H", "later"),
        (30, "file", "census", "H", "by_file"), (20, "global", "", "G", "for_all"), (60, "theme", "water", "G", "never"), (70, "file", "water", "K", "for_all"),
    ]
    files = [
        ("census_total_water.csv", ["H", "G", "K"], ["1%"]), ("total_water.csv", ["H", "h"], ["1%"]),
        ("water_points.csv", ["H", "Facility", "lat"], [""]), ("roads.csv", ["H"], [""]),
    ]
    catalog = spark.createDataFrame(files, "file_name string, columns array<string>, first_row array<string>")
    table = spark.createDataFrame(rules, "rule_no long, tier string, scope string, header string, column_name string")
    named: dict[str, list[str]] = {}
    for r in headers.standardize_catalog_headers(catalog, table).orderBy("file_name", "position").collect():
        named.setdefault(r.file_name, []).append(r.column_name)
    assert named["census_total_water.csv"] == ["by_file", "for_all", "for_all_2"]
    assert named["total_water.csv"] == ["by_type", "h"]
    assert (named["water_points.csv"][0], named["roads.csv"]) == ("by_theme", ["h"])


def test_abbreviation_codes_are_not_shared(spark):
    rows = [("f", 1, "A", "B", "B 1"), ("f", 2, "A", "B", "B"), ("f", 3, "A", "B", "B 2")]
    out = places.abbreviation_codes(spark.createDataFrame(rows, "source_file string, line_no long, district string, subcounty string, parish string")).collect()
    parts = [r.location_code.split(".") for r in out]
    held = {("s", p[2]) for p in parts} | {(r.parish, p[3]) for r, p in zip(out, parts)}
    assert len({code for _, code in held}) == len(held) == 4


def test_repair_merges_same_name_siblings(spark):
    tree = spark.createDataFrame(
        [
            (
                "d-a", "A", "D01",
                [
                    ("s-a-b", "B", "D01S01", [("p-a-b-x", "X", "D01S01P01", [])]),
                    ("s-a-b", "B", "D01S02", [("p-a-b-y", "Y", "D01S02P01", []), ("p-a-b-x", "X", "D01S02P02", [])]),
                ],
            )
        ],
        TREE,
    )
    fixed = tree_ops.repair_tree(tree_io.flatten_tree(tree))
    subs = fixed.filter("level = 2").collect()
    assert [(r.name, r.code) for r in subs] == [("B", "D01S02")]
    parishes = sorted((r.name, r.code, r.position) for r in fixed.filter("level = 3").collect())
    assert parishes == [("X", "D01S02P02", 2), ("Y", "D01S02P01", 1)]
    again = tree_ops.repair_tree(fixed.withColumn("parent_code", F.lit(None)))
    assert_same_rows(again.select("level", "id", "name", "code").collect(), fixed.select("level", "id", "name", "code").collect())


def brute_force_pairs(names):
    out = set()
    for a, b in itertools.combinations(sorted(set(names)), 2):
        wa, wb = set(a.split()), set(b.split())
        shared = len(wa & wb)
        if shared > 1 and shared >= 0.8 * min(len(wa), len(wb)):
            out.add((min(a, b), max(a, b), round(shared / max(len(wa), len(wb)), 6)))
    return out


def test_components_of_a_long_chain(spark):
    links = spark.range(300).selectExpr("id AS a", "id + 1 AS b").union(spark.sql("SELECT 900L, 900L UNION ALL SELECT 901L, 900L"))
    found = connected_components(links, "a", "b").groupBy("component").count().collect()
    assert {(r.component, r["count"]) for r in found} == {(0, 301), (900, 2)}


def test_totals_tolerance(spark):
    df = spark.createDataFrame([(1, 100, 50, 51, None), (2, 100, 50, 52, None), (3, None, 1, 1, 1)], "k int, total long, a long, b long, c long")
    out = {r.k: (r.passed, r.difference) for r in quality.totals_check(df, "total", ["a", "b", "c"]).collect()}
    assert out == {1: (True, -1), 2: (False, -2)}


def test_quality_score_mean_of_rates(spark):
    loc = spark.createDataFrame([("f", 1, True), ("f", 2, True)], "source_file string, line_no long, valid boolean")
    coo = spark.createDataFrame([("f", 1, "valid"), ("f", 2, "out_of_bounds")], "source_file string, line_no long, status string")
    r = quality.quality_score(loc, coo).first()
    assert (r.location_rate, r.coordinate_rate, r.score, r.needs_review, r.coordinate_issue) == (100.0, 50.0, 75.0, True, True)


def test_rank_lines_is_dense_and_ordered(spark):
    rows = [("f%d" % (i % 3), i * 7 + (i % 5)) for i in range(2000)]
    df = spark.createDataFrame(rows, "source_file string, line_no long").repartition(5)
    got = [(r.source_file, r.line_no, r.ord) for r in rank_lines(df, block_bits=6).collect()]
    expected = [(f, n, i + 1) for i, (f, n) in enumerate(sorted(rows))]
    assert sorted(got, key=lambda t: t[2]) == expected


def test_upsert_and_dedupe_are_idempotent(spark):
    stored = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "z")], "facility_id string, v string")
    batch = spark.createDataFrame([("a", "new"), ("c", "c1"), ("c", "c2")], "facility_id string, v string")
    once = registry.replace_upsert(stored, batch).drop("origin")
    twice = registry.replace_upsert(once, batch).drop("origin")
    assert_same_rows(once.collect(), twice.collect())
    assert_same_rows(once.collect(), [("b", "z"), ("a", "new"), ("c", "c1"), ("c", "c2")])
    d = registry.dedupe(stored)
    assert sorted(r.facility_id for r in d.collect()) == ["a", "b"]
    assert_same_rows(registry.dedupe(d).collect(), d.collect())


def test_field_merge_blank_keeps_stored(spark):
    stored = spark.createDataFrame([("a", "Old", "X"), ("a", "Old2", "Y")], "facility_id string, name string, place string")
    batch = spark.createDataFrame([("a", "", "Z", 1), ("a", "New", None, 2), ("a", "Third", "W", 3)], "facility_id string, name string, place string, t int")
    out = registry.field_merge(stored, batch, [F.col("name")], [F.col("t")], stored_block=F.lit(0)).collect()
    got = sorted((r.name, r.place, r.merge_status) for r in out)
    assert got == [("New", "Y", "updated"), ("Old", "Z", "updated"), ("Third", "W", "inserted")]


def test_merge_follows_the_stored_order(spark):
    """Made-up registry rows under one ID: the k-th submission updates the k-th stored row, and all rows are cleaned."""
    names = ["row_no", *registry.REGISTRY_COLUMNS]
    stored = spark.createDataFrame(
        [(9, "hill_x", "Second P/S", "X Subcounty", "keep"), (4, "hill_x", "First P/S", "X", "old"), (5, "lake_x", "Lake PS", "X", "")],
        "row_no long, facility_id string, school_name string, subcounty string, ownership string",
    ).select(*(F.col(c) if c in ("row_no", "facility_id", "school_name", "subcounty", "ownership") else F.lit("").alias(c) for c in names))
    batch = spark.createDataFrame(
        [("hill_x", "Hill", "X", "new", 1, "2024-01-01"), ("hill_x", None, "X", " ", 2, "2024-01-02"), ("hill_x", "Third", "X", "c", 3, "2024-01-03"), ("pond_x", "Pond", "X", "d", 4, "2024-01-02")],
        "facility_id string, school_name string, subcounty string, ownership string, record_id long, at string",
    ).withColumn("submission_time", F.to_timestamp("at"))
    merged = school_survey.merge_into_registry(batch, stored)
    rows = {r.row_no: (r.school_name, r.subcounty, r.ownership, r.merge_status) for r in merged.collect()}
    assert rows == {
        4: ("Hill", "X", "new", "updated"), 9: ("Second Primary School", "X", "keep", "updated"), 5: ("Lake Primary School", "X", "", "kept"),
        10: ("Pond", "X", "d", "inserted"), 11: ("Third", "X", "c", "inserted"),
    }
    assert school_survey.merge_into_registry(batch, stored.limit(0)).count() == 4


def test_totals_and_components_from_headers(spark):
    lines = spark.createDataFrame(
        [("f", 1, 100, 60, 41, 5, 5), ("f", 2, 100, 60, 42, None, 1), ("f", 3, None, 1, 1, 0, 0)],
        "source_file string, line_no long, total_beds int, ward_beds int, other_beds int, staff_sum int, staff int",
    )
    assert quality.totals_in(lines) == {"total_beds": ["ward_beds", "other_beds"], "staff_sum": ["staff"]}
    found = {(r.line_no, r.column_name): (r.difference, r.passed) for r in quality.all_totals_check(lines).collect()}
    assert found == {(1, "total_beds"): (-1, True), (2, "total_beds"): (-2, False), (1, "staff_sum"): (0, True), (3, "staff_sum"): (0, True)}
