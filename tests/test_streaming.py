"""Streaming jobs over files landing in several batches, with a restart in between."""

from __future__ import annotations

from pyspark.sql import functions as F
from locus.sources.tables import read_table
from locus.streaming import jobs

from conftest import assert_same_rows


def _land(df, folder, parts):
    """Write `df` as `parts` files into `folder`, one write per file so each is a new arrival."""
    for i in range(parts):
        df.filter(F.pmod(F.xxhash64("source_file"), F.lit(parts)) == i).coalesce(1).write.mode("append").parquet(folder)


def test_registry_stream_matches_one_shot_upsert(spark, small_dir, tmp_path):
    survey = read_table(spark, small_dir, "school_survey")
    registry = read_table(spark, small_dir, "facility_registry")
    landing = str(tmp_path / "subs")
    # late rows land last: the file order is not the submission order
    for i in range(3):
        survey.filter(F.pmod(F.col("record_id"), F.lit(3)) == i).coalesce(1).write.mode("append").parquet(landing)
    stream = spark.readStream.schema(survey.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    versions = str(tmp_path / "versions")
    jobs.start_registry_upsert(stream, registry, versions, str(tmp_path / "ckpt")).awaitTermination()
    got = jobs.latest_version(spark, versions).select(*jobs.UPSERT_COLUMNS)
    start = (
        registry.select(*[c for c in jobs.UPSERT_COLUMNS if c != "submission_id"])
        .withColumn("submission_id", F.lit(None).cast("bigint"))
        .withColumn("submission_time", F.lit(None).cast("timestamp"))
    )
    expected = jobs.apply_submissions(start, survey).select(*jobs.UPSERT_COLUMNS)
    assert_same_rows(got.collect(), expected.collect())


def test_catalog_stream_labels_every_file_once(spark, small_dir, tmp_path):
    catalog = read_table(spark, small_dir, "file_catalog")
    landing = str(tmp_path / "catalog")
    catalog.write.parquet(landing)
    catalog.limit(5).write.mode("append").parquet(landing)
    stream = spark.readStream.schema(catalog.schema).parquet(landing)
    jobs.start_catalog_classification(stream, str(tmp_path / "labels"), str(tmp_path / "ckpt")).awaitTermination()
    got = spark.read.parquet(str(tmp_path / "labels"))
    assert got.count() == catalog.count()
    assert_same_rows(got.collect(), jobs.catalog_labels(catalog).collect())


def _land_table(df, root, table, files):
    for i in range(files):
        df.filter(F.pmod(F.xxhash64(*df.columns[:2]), F.lit(files)) == i).coalesce(1).write.mode("append").parquet(str(root / f"{table}.parquet"))


def test_small_files_share_a_batch(spark, small_dir, tmp_path):
    _land_table(read_table(spark, small_dir, "enrolment_primary"), tmp_path, "enrolment_primary", 5)

    def batches(**options):
        name = f"q{len(options)}"
        stream = jobs._stream(spark, str(tmp_path), "enrolment_primary", **options)
        seen = []
        query = stream.writeStream.foreachBatch(lambda df, epoch: seen.append(df.count())).option("checkpointLocation", str(tmp_path / name))
        query.trigger(availableNow=True).start().awaitTermination()
        return seen

    every = read_table(spark, small_dir, "enrolment_primary").count()
    assert batches() == [every]
    limited = batches(batch_bytes=1)
    assert len(limited) == 5 and sum(limited) == every


def test_registry_gets_one_version_from_small_files(spark, small_dir, tmp_path, monkeypatch):
    _land_table(read_table(spark, small_dir, "school_survey"), tmp_path, "school_survey", 4)
    read_table(spark, small_dir, "facility_registry").write.parquet(str(tmp_path / "facility_registry.parquet"))
    monkeypatch.setattr(jobs, "_run_folder", lambda *_: str(tmp_path / "run"))
    got = jobs.stream_school_survey_upsert(spark, str(tmp_path)).collect()
    assert sorted(p.name for p in (tmp_path / "run" / "versions").iterdir()) == ["v-start", "v0"]
    monkeypatch.setattr(jobs, "_run_folder", lambda *_: str(tmp_path / "whole"))
    assert_same_rows(got, jobs.stream_school_survey_upsert(spark, small_dir).collect())


def test_catalog_labels_small_files_together(spark, small_dir, tmp_path, monkeypatch):
    catalog = read_table(spark, small_dir, "file_catalog")
    _land_table(catalog, tmp_path, "file_catalog", 4)
    monkeypatch.setattr(jobs, "_run_folder", lambda *_: str(tmp_path / "run"))
    assert_same_rows(jobs.stream_catalog_classification(spark, str(tmp_path)).collect(), jobs.catalog_labels(catalog).collect())
    assert [p.name for p in (tmp_path / "run" / "checkpoint" / "commits").iterdir() if p.name.isdigit()] == ["0"]
