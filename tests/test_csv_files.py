"""Delivered CSV files, read whole and in small blocks, against Python's csv module. All rows are made up for the tests."""

from __future__ import annotations

import csv
import io
import random

import pytest

from locus.sources import csv_files


@pytest.fixture(params=[None, 400])
def block_bytes(request, spark):
    """Files in one block, and in blocks of a few lines each."""
    if request.param:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(request.param))
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield request.param
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_columns_quotes_and_missing_values(spark, tmp_path, block_bytes):
    (tmp_path / "in" / "deep er").mkdir(parents=True)
    (tmp_path / "in" / "a b+c%20.csv").write_bytes('\ufeff"district",name\r\nGulu,"St. ""Mary"", East"\r\n\r\nnan," two\r\n\r\nlines,"\r\n'.encode())
    (tmp_path / "in" / "deep er" / "b.csv").write_text("name,beds,district\n Hill ,007,N/A\nLake\n,,\n\"\",NULL,None of them\n")
    (tmp_path / "in" / "notes.txt").write_text("name\nno\n")
    found = csv_files.read_csv_lines(spark, str(tmp_path / "in"), ["district", "name", "beds"])
    assert {tuple(r) for r in found.collect()} == {
        ("a b+c%20.csv", 1, "Gulu", 'St. "Mary", East', None), ("a b+c%20.csv", 2, None, " two\r\n\r\nlines,", None),
        ("b.csv", 1, None, " Hill ", "007"), ("b.csv", 2, None, "Lake", None), ("b.csv", 3, None, None, None), ("b.csv", 4, "None of them", None, None),
    }
    assert csv_files.read_csv_lines(spark, str(tmp_path / "in")).columns == ["source_file", "line_no", "beds", "district", "name"]


def test_wide_and_long_files_in_blocks(spark, tmp_path, block_bytes):
    rng = random.Random(2)
    expected = set()
    for f in range(3):
        names = [f"c{i}" for i in range(260)] if f == 0 else [f"c{i}" for i in (250, 1, 0)]
        rng.shuffle(names)
        out = io.StringIO()
        writer = csv.writer(out, lineterminator="\n")
        writer.writerow(names)
        for n in range(1, 5 if f == 0 else 60):
            row = {c: rng.choice(["x", "y,z", 'say "so"', "a\nb\n\nc", '"', "\n", " pad ", "é" * 40]) for c in names}
            writer.writerow([row[c] for c in names])
            expected.add((f"f{f}.csv", n, row["c250"], row["c1"]))
        (tmp_path / f"f{f}.csv").write_text(out.getvalue(), newline="")
    found = csv_files.read_csv_lines(spark, str(tmp_path), ["c250", "c1"])
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == expected and len(rows) == len(expected)
    if block_bytes:
        assert csv_files._read_lines(spark, str(tmp_path), "f1.csv").select("block").distinct().count() > 3


def test_a_bad_file_is_reported_and_the_others_are_read(spark, tmp_path):
    files = {"good.csv": b"name,beds\nHill,4\n", "empty.csv": b"", "latin.csv": "name\nCaf\xe9\n".encode("latin-1"), "open.csv": b'name\n"Hill\nLake\n', "header.csv": b"name\n"}
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    report = {r.source_file: (r.bytes, r.records, r.problem) for r in csv_files.file_report(spark, str(tmp_path)).collect()}
    assert report == {
        "good.csv": (17, 1, None), "header.csv": (5, 0, None), "empty.csv": (0, None, "empty"),
        "latin.csv": (10, None, "not UTF-8"), "open.csv": (16, None, "quote never closed"),
    }
    assert [tuple(r) for r in csv_files.read_csv_lines(spark, str(tmp_path), ["name"]).collect()] == [("good.csv", 1, "Hill")]
