"""Whole pipelines on the smallest tables: every output is written and read back."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from locus.plans import deliveries, health, institutions, place_lists
from locus.sources import area_tree as tree_io
from locus.sources.tables import distinct_lines, read_table

from conftest import assert_same_rows


def _reader(spark, folder):
    def read(name):
        return read_table(spark, folder, name)

    return read


def test_facility_run_writes_tree_registry_csv_and_report(spark, small_dir, tmp_path):
    out = str(tmp_path / "facilities")
    t = _reader(spark, small_dir)
    paths = health.run_facility_cleaning(spark, t("health_survey"), t("area_tree"), None, t("master_names"), t("file_catalog"), out)
    tree = tree_io.read_tree_json(spark, paths["area_tree"])
    expected = health.extend_area_tree(spark, small_dir)
    assert tree_io.flatten_tree(tree).count() == expected.count()
    stored_codes = {r.code for r in tree_io.flatten_tree(t("area_tree")).collect()}
    assert stored_codes <= {r.code for r in tree_io.flatten_tree(tree).collect()}
    reg = spark.read.parquet(paths["registry"])
    assert reg.count() == distinct_lines(t("health_survey")).count()
    first = open(sorted(glob.glob(os.path.join(paths["cleaned_csv"], "part-*.csv")))[0], encoding="utf-8").readline()
    assert first.startswith('"source_file","line_no"')
    for name in ("master_check", "coordinates", "exact_duplicates", "similar_names", "score"):
        spark.read.parquet(f"{paths['report']}/{name}").count()
    labels = spark.read.parquet(paths["file_labels"])
    assert set(labels.columns) == {"file_name", "data_type", "thematic_area"}


def test_facility_run_is_repeatable(spark, small_dir, tmp_path):
    t = _reader(spark, small_dir)
    first = health.run_facility_cleaning(spark, t("health_survey"), t("area_tree"), None, t("master_names"), t("file_catalog"), str(tmp_path / "a"))
    tree2 = tree_io.read_tree_json(spark, first["area_tree"])
    reg = spark.read.parquet(first["registry"])
    second = health.run_facility_cleaning(spark, t("health_survey"), tree2, reg, t("master_names"), t("file_catalog"), str(tmp_path / "b"))
    n1 = tree_io.flatten_tree(tree2).select("level", "id", "code", "name")
    n2 = tree_io.flatten_tree(tree_io.read_tree_json(spark, second["area_tree"])).select("level", "id", "code", "name")
    assert_same_rows(n1.collect(), n2.collect())
    assert_same_rows(spark.read.parquet(second["registry"]).select(*reg.columns).collect(), reg.collect())


def test_institution_run(spark, small_dir, tmp_path):
    t = _reader(spark, small_dir)
    paths = institutions.run_institution_counts(
        spark, t("institution_counts"), t("area_tree"), t("file_catalog"), t("master_names"), str(tmp_path / "inst")
    )
    assert spark.read.parquet(paths["distinct_counts"]).count() == t("institution_counts").select("source_file").distinct().count()
    assert spark.read.option("header", True).csv(paths["cleaned_csv"]).count() == distinct_lines(t("institution_counts")).count()


def test_master_update_run(spark, small_dir, tmp_path):
    t = _reader(spark, small_dir)
    path = place_lists.run_master_update(spark, t("master_names"), t("health_survey"), str(tmp_path / "master"))
    merged = spark.read.parquet(path)
    again = place_lists.places.update_master_names(merged, place_lists.places.extract_places(t("health_survey")), F.lit("2025-01-01"))
    assert again.filter("is_new").count() == 0


def test_all_deliveries_run(spark, small_dir, tmp_path):
    paths = deliveries.run_deliveries(spark, small_dir, str(tmp_path / "all"))
    status = spark.read.parquet(paths["status"])
    assert status.count() == read_table(spark, small_dir, "file_catalog").count()
    reg = spark.read.parquet(paths["registry"])
    stored = {r.location_code for r in read_table(spark, small_dir, "facility_registry").select("location_code").distinct().collect()}
    places = {r.code for r in tree_io.flatten_tree(tree_io.read_tree_json(spark, paths["area_tree"])).collect()}
    codes = {r.location_code for r in reg.select("location_code").distinct().collect()}
    assert codes - stored <= places | {"UG.UNK.UNK"}
    score = spark.read.parquet(f"{paths['health']}/report/score")
    assert {"data_type", "thematic_area", "recommendations"} <= set(score.columns)


def test_a_failing_job_stops_no_other(spark, small_dir, tmp_path):
    """The tables without institution counts, whose file is made up to be no Parquet."""
    for name in os.listdir(small_dir):
        os.symlink(os.path.join(small_dir, name), tmp_path / name)
    (tmp_path / "institution_counts.parquet").unlink()
    (tmp_path / "institution_counts.parquet").write_text("not a table")
    paths = deliveries.run_deliveries(spark, str(tmp_path), str(tmp_path / "out"))
    assert "institution_counts" not in paths and spark.read.parquet(paths["registry"]).count() > 0
    status = spark.read.parquet(paths["status"]).groupBy("job").agg(F.collect_set("status"), F.count("error")).collect()
    found = {r[0]: (r[1], r[2]) for r in status}
    assert found["institution_counts"][0] == ["failed"] and found["institution_counts"][1] > 0
    assert found["enrolment_primary"] == (["ok"], 0)
