"""Column rules on small invented inputs (all names here are made up for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from locus.functions import headers, text
from locus.functions.values import whole_number_or_zero
from locus.operators import places


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_camel_case_keeps_short_upper_words(spark):
    out = one_col(spark, ["HCII st. I.H.P TC", "  ALPHA  p/s  ", None, "élan TC", "2nd ward"], text.camel_case)
    assert out == ["Hcii St. I.h.p TC", "Alpha P/s", None, "Élan TC", "2nd Ward"]


def test_camel_case_is_idempotent(spark):
    values = ["HCII st. I.H.P TC", "a B cD EFG hij", "P/S RC ", "x"]
    once = one_col(spark, values, text.camel_case)
    assert one_col(spark, once, text.camel_case) == once


def test_clean_place_name(spark):
    assert one_col(spark, ["nazigo towncouncil", "Nazigo subcounty", None], text.clean_place_name) == [
        "Nazigo Town Council",
        "Nazigo Subcounty",
        None,
    ]


def test_strip_subcounty_qualifier(spark):
    out = one_col(spark, ["Alpha TC", "Alpha Subcounty", "SC Alpha", "Alpha Sc", " Beta sub county "], text.strip_subcounty_qualifier)
    assert out == ["Alpha Town Council", "Alpha", "Alpha", "Alpha Sc", "Beta"]


def test_strip_parish_qualifier(spark):
    assert one_col(spark, ["Gamma Parish", "Gamma parish", "Parish Gamma"], text.strip_parish_qualifier) == [
        "Gamma",
        "Gamma",
        "Parish Gamma",
    ]


def test_survey_place_deletes_level_words_everywhere(spark):
    out = one_col(spark, ["alpha TC", "Scout Hill", None], lambda c: text.survey_place("subcounty", c))
    assert out == ["Alpha", "out Hill", ""]


def test_school_name_rules_in_order(spark):
    out = one_col(spark, ["ALPHA C/U P/S", "Beta N/PS", "gamma ps", None, "Delta R/C Sch"], text.school_name)
    assert out == [
        "Alpha Church of Uganda Primary School",
        "Beta N/Primary School",
        "Gamma Primary School",
        "",
        "Delta Roman Catholic School",
    ]


def test_normalize_and_facility_id(spark):
    df = spark.createDataFrame([("St. Mary's Prim Sch", "Alpha Town Council"), (None, None), ("A&B (Clinic)", "  ÉAST  ")], "n string, s string")
    rows = df.select(text.normalize_facility_name("n").alias("nn"), text.facility_id("n", "s").alias("id")).collect()
    assert [r.nn for r in rows] == ["St Marys Primary Sch", "unknown", "AandB Clinic"]
    assert [r.id for r in rows] == ["st-marys-primary-sch_alpha-town-council", "unknown_unknown", "aandb-clinic_east"]


def test_facility_id_ignores_case_and_padding(spark):
    df = spark.createDataFrame([("Alpha Clinic", "Beta"), ("  ALPHA clinic ", "beta  ")], "n string, s string")
    ids = {r[0] for r in df.select(text.facility_id("n", "s")).collect()}
    assert ids == {"alpha-clinic_beta"}


def test_base_abbreviation(spark):
    assert one_col(spark, ["ALPHA TOWN COUNCIL", "CENTRAL WARD", "KIBIRA ZONE"], text.base_abbreviation) == ["ALT", "CEW", "KZ"]


def test_whole_numbers(spark):
    assert one_col(spark, ["3.7", "x", None, " 2 ", "-1.5", "1e2", "", "two", "1.0"], whole_number_or_zero) == [
        3, 0, 0, 2, -1, 100, 0, 0, 1,
    ]


def test_fallback_column_name(spark):
    out = one_col(spark, ["Number of Toilets available", "???", "Is there Functional Services (Yes/No)"], headers.fallback_column_name)
    assert out == ["toilets", "unknown_column", "func_services"]


def test_resolve_place_variant(spark):
    out = one_col(spark, ["Alpha TC", "beta sub-county", "gamma health center", "2nd hc ward"], places.resolve_place_variant)
    assert out == ["Alpha Towncouncil", "Beta Subcounty", "Gamma Health Centre", "2Nd Health Centre Ward"]


@pytest.mark.parametrize(
    "lat,lon,status",
    [("4.0", "35.0", "valid"), ("4.1", "33", "out_of_bounds"), ("x", "33", "invalid_format"), (None, "33", "missing"),
     ("", "33", "invalid_format"), ("0,5", "33", "invalid_format"), (" -1.5 ", "29.5", "valid")],
)
def test_coordinate_status(spark, lat, lon, status):
    from locus.operators.quality import coordinate_status

    df = spark.createDataFrame([(lat, lon)], "geo_lat string, geo_lon string")
    assert coordinate_status(df, "geo_lat", "geo_lon").first().status == status
