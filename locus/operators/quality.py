"""Data-quality checks: coordinates, totals, percentages, and the per-delivery score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locus import config
from locus.functions.values import read_decimal, reads_as_decimal


#: What the header of a percentage column contains.
PERCENTAGE_WORDS = ("%", "percent", "rate")


def last_role_column(columns: list[str], words: tuple[str, ...]) -> str | None:
    """The last column whose lower-cased header contains one of `words`."""
    hits = [c for c in columns if any(w in c.lower() for w in words)]
    return hits[-1] if hits else None


def coordinate_status(
    lines: DataFrame,
    lat: str | None = None,
    lon: str | None = None,
    box: tuple[float, float, float, float] = (config.LAT_MIN, config.LAT_MAX, config.LON_MIN, config.LON_MAX),
) -> DataFrame:
    """Add `status`: 'missing', 'invalid_format', 'valid' or 'out_of_bounds'.

    Latitude and longitude default to the last columns whose headers contain
    'lat', and 'lon' or 'lng'. Missing means either value is null; a value that
    does not read as a decimal number ('' and '0,5' included) is badly
    formatted; the box bounds are inclusive.
    """
    lat = lat or last_role_column(lines.columns, config.ROLE_HEADER_WORDS["latitude"])
    lon = lon or last_role_column(lines.columns, config.ROLE_HEADER_WORDS["longitude"])
    if lat is None or lon is None:
        raise ValueError("no latitude or longitude column")
    la, lo = F.col(lat).cast("string"), F.col(lon).cast("string")
    y, x = read_decimal(la), read_decimal(lo)
    lat_min, lat_max, lon_min, lon_max = box
    status = (
        F.when(F.col(lat).isNull() | F.col(lon).isNull(), F.lit("missing"))
        .when(~reads_as_decimal(la) | ~reads_as_decimal(lo), F.lit("invalid_format"))
        .when(y.between(lat_min, lat_max) & x.between(lon_min, lon_max), F.lit("valid"))
        .otherwise(F.lit("out_of_bounds"))
    )
    return lines.withColumn("status", status)


def status_counts(checked: DataFrame, status: str = "status") -> DataFrame:
    """Lines per status."""
    return checked.groupBy(status).agg(F.count(F.lit(1)).alias("lines"))


def totals_check(lines: DataFrame, total: str, components: list[str]) -> DataFrame:
    """Compare `total` with the sum of its components (null components count 0).

    Rows with a null total are left out. passed: |total - expected| <=
    max(0.01, 1% of |total|).
    """
    expected = sum((F.coalesce(F.col(c), F.lit(0)) for c in components), F.lit(0))
    diff = F.col(total) - F.col("expected")
    tol = F.greatest(F.lit(0.01), F.lit(0.01) * F.abs(F.col(total)))
    return (
        lines.filter(F.col(total).isNotNull())
        .withColumn("expected", expected.cast("bigint"))
        .withColumn("difference", diff.cast("bigint"))
        .withColumn("passed", F.abs(F.col("difference")) <= tol)
    )


def _numeric_columns(df: DataFrame, exclude: tuple[str, ...]) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.DecimalType))
        and f.name not in exclude
    ]


def totals_in(lines: DataFrame, keys: tuple[str, ...] = ("source_file", "line_no")) -> dict[str, list[str]]:
    """The columns that hold totals, and the components of each, as their headers tell.

    A total is a numeric column named with 'total' or 'sum'; its components are the other numeric
    columns whose names contain the rest of its name. A column just named 'total' has all of them.
    """
    numeric = {c: c.lower() for c in _numeric_columns(lines, keys)}
    found = {}
    for c, name in numeric.items():
        word = next((w for w in ("total", "sum") if w in name), None)
        if word:
            rest = name.replace(word, "").strip("_ ")
            found[c] = [other for other, low in numeric.items() if other != c and rest in low]
    return {c: parts for c, parts in found.items() if parts}


def all_totals_check(lines: DataFrame, keys: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Every total of a table against its components (see totals_in): the keys, column_name, total, expected, difference, passed."""
    checks = []
    for c, parts in totals_in(lines, keys).items():
        total, expected = F.col(c).cast("double"), sum((F.coalesce(F.col(p), F.lit(0)) for p in parts), F.lit(0)).cast("double")
        passed = F.abs(total - expected) <= F.greatest(F.lit(0.01), 0.01 * F.abs(total))
        checks.append(F.struct(F.lit(c).alias("column_name"), total.alias("total"), expected.alias("expected"), (total - expected).alias("difference"), passed.alias("passed")))
    if not checks:
        return lines.select(*keys).limit(0).selectExpr(*keys, "'' AS column_name", "0D AS total", "0D AS expected", "0D AS difference", "true AS passed")
    return lines.select(*keys, F.inline(F.array(*checks))).where("total IS NOT NULL")


def percentage_columns(
    lines: DataFrame,
    order: Column,
    sample: int = 10,
    share: float = 0.8,
    exclude: tuple[str, ...] = ("source_file", "line_no"),
) -> list[str]:
    """Columns to check as percentages.

    Those whose lower-cased header contains '%', 'percent' or 'rate', plus each
    other numeric column whose first `sample` non-null values in line order are
    at least 80% within 0-100. One scan ranks the values of all columns; each task
    keeps its `sample` first values of a column before the shuffle, and only
    `sample` values per column reach the driver.
    """
    by_name = [c for c in lines.columns if c not in exclude and any(w in c.lower() for w in PERCENTAGE_WORDS)]
    candidates = [c for c in _numeric_columns(lines, exclude) if c not in by_name]
    if not candidates:
        return by_name
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in candidates])
    values_in_order = lines.select(order.alias("__o"), F.explode(cells).alias("c")).select("__o", "c.*").where("v IS NOT NULL AND NOT isnan(v)")
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy("__o"))
    firsts = values_in_order.withColumn("__rank", rank).where(F.col("__rank") <= sample)
    values: dict[str, list[float]] = {}
    for r in firsts.select("column_name", "v").collect():
        values.setdefault(r["column_name"], []).append(r["v"])
    picked = list(by_name)
    for c in candidates:
        vs = values.get(c, [])
        if vs and sum(1 for v in vs if 0 <= v <= 100) >= share * len(vs):
            picked.append(c)
    return picked


def percentage_checks(lines: DataFrame, columns: list[str], keys: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """One row per line, checked column and non-null value, with its status.

    'invalid_format' when the value does not read as a decimal number ('45%',
    'n/a', 'nan' and '' included), 'valid' within 0-100, else 'out_of_range'.
    A numeric NaN counts as no value.
    """
    if not columns:
        return lines.select(*keys, F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("string").alias("status")).limit(0)
    types = dict(lines.dtypes)

    def value(c: str) -> Column:
        if types[c] in ("double", "float"):
            return F.when(~F.isnan(F.col(c)), F.col(c).cast("string"))
        return F.col(c).cast("string")

    cells = lines.select(
        *keys,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).alias("v")) for c in columns])).alias("__c"),
    ).select(*keys, "__c.column_name", "__c.v")
    cells = cells.filter(F.col("v").isNotNull())
    num = read_decimal(F.col("v"))
    status = (
        F.when(num.isNull(), F.lit("invalid_format"))
        .when(num.between(0, 100), F.lit("valid"))
        .otherwise(F.lit("out_of_range"))
    )
    return cells.select(*keys, "column_name", status.alias("status"))


def with_recommendations(scores: DataFrame) -> DataFrame:
    """Add what to do about a delivery's low rates, as a list of sentences."""
    return scores.withColumn(
        "recommendations",
        F.array_compact(
            F.array(
                F.when(F.col("location_rate") < 80, "Check place names against the master list."),
                F.when(F.col("coordinate_issue"), "Check missing, malformed or out-of-bounds coordinates."),
                F.when(F.col("needs_review"), "Review the delivery before use."),
            )
        ),
    )


def quality_score(location_checked: DataFrame, coordinates_checked: DataFrame, by: str = "source_file") -> DataFrame:
    """Per delivery: pass rates, their mean as the score, and review flags.

    location_rate: percent of lines valid against the master list.
    coordinate_rate: percent 'valid' among lines whose coordinates are not
    missing (null when there are none). score: mean of the non-null rates, 0
    if none. needs_review: score below 80. coordinate_issue: some line not
    'valid'. Both inputs hold one row per line with `by`, `line_no`.
    """
    loc = location_checked.groupBy(by).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("valid")).alias("__lv")
    )
    coo = coordinates_checked.groupBy(by).agg(
        F.count_if(F.col("status") != "missing").alias("__cn"),
        F.count_if(F.col("status") == "valid").alias("__cv"),
        F.count_if(F.col("status") != "valid").alias("__bad"),
    )
    j = loc.join(coo, by, "left")
    loc_rate = (F.col("__lv") * F.lit(100.0) / F.col("lines")).cast("double")
    coo_rate = F.when(F.col("__cn") > 0, F.col("__cv") * F.lit(100.0) / F.col("__cn")).cast("double")
    j = j.withColumn("location_rate", loc_rate).withColumn("coordinate_rate", coo_rate)
    rates = F.array_compact(F.array("location_rate", "coordinate_rate"))
    score = F.when(
        F.size(rates) > 0,
        F.aggregate(rates, F.lit(0.0), lambda acc, x: acc + x) / F.size(rates),
    ).otherwise(F.lit(0.0))
    return j.select(
        by,
        "lines",
        "location_rate",
        "coordinate_rate",
        score.alias("score"),
        (score < 80).alias("needs_review"),
        (F.coalesce(F.col("__bad"), F.lit(0)) > 0).alias("coordinate_issue"),
    )


def percentage_cells(lines: DataFrame, keys: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """A row for each value that may be a percentage: the keys, column_name, value (text) and named.

    Those are the values of numeric columns, and of columns whose header says so (`named`). Null and
    NaN are no values.
    """
    numeric = _numeric_columns(lines, keys)
    cells = []
    for c in lines.columns:
        named = any(w in c.lower() for w in PERCENTAGE_WORDS)
        if c not in keys and (named or c in numeric):
            value = F.when(~F.isnan(c), F.col(c)) if dict(lines.dtypes)[c] in ("double", "float") else F.col(c)
            cells.append(F.struct(F.lit(c).alias("column_name"), value.cast("string").alias("value"), F.lit(named).alias("named")))
    return lines.select(*keys, F.explode(F.array(*cells)).alias("c")).select(*keys, "c.*").where("value IS NOT NULL")


def percentages_by_file(cells: DataFrame, by: tuple[str, ...] = ("source_file",), sample: int = 10, share: float = 0.8) -> DataFrame:
    """The columns of each file that hold percentages, with checked and valid values: `by`, column_name, checked, valid.

    A column counts if its header says so, or if `share` of its first `sample` values in the file lie
    within 0-100. Each task keeps the first values of a column before the shuffle, so files of any
    size, with any columns, take one job.
    """
    keys = [*by, "column_name"]
    number = read_decimal("value")
    within = F.coalesce(number.between(0, 100), F.lit(False))
    counts = cells.groupBy(*keys, "named").agg(F.count(F.lit(1)).alias("checked"), F.count_if(within).alias("valid"))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("line_no"))
    firsts = cells.where("NOT named").withColumn("rank", rank).where(F.col("rank") <= sample)
    alike = firsts.groupBy(*keys).agg((F.count_if(within) >= share * F.count(F.lit(1))).alias("alike"))
    return counts.join(alike, keys, "left").where("named OR alike").select(*keys, "checked", "valid")


def delivery_quality(totals: DataFrame, coordinates: DataFrame, percentages: DataFrame) -> DataFrame:
    """Score and advice for each delivery, facility-level or aggregated.

    `totals` has a row for each dataset and source_file: data_type, thematic_area, total_records and
    valid_records (against the master list). `coordinates` counts lines by status for them, and
    `percentages` checked and valid values. Coordinates apply to facility data that has them,
    percentages to aggregated data. A rate with nothing to check is null; the score is their mean.
    """
    keys = ["dataset", "source_file"]
    placed = coordinates.groupBy(*keys).agg(
        F.sum(F.when(F.col("status") != "missing", F.col("lines")).otherwise(0)).alias("given"),
        F.sum(F.when(F.col("status") == "valid", F.col("lines")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("status") == "missing", F.col("lines")).otherwise(0)).alias("absent"),
    )
    bounded = percentages.groupBy(*keys).agg(F.sum("checked").alias("checked"), F.sum("valid").alias("within"))
    all_ = totals.join(placed, keys, "left").join(bounded, keys, "left")
    facility, aggregated = F.col("data_type") == "facility", F.col("data_type") == "aggregated"

    def percent(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) * 100.0 / F.col(whole))

    rates = {
        "location_rate": percent("valid_records", "total_records"),
        "coordinate_rate": F.when(facility, percent("good", "given")),
        "percentage_rate": F.when(aggregated, percent("within", "checked")),
    }
    scored = all_.withColumns(rates)
    known = F.array_compact(F.array(*rates))
    scored = scored.withColumn("score", F.aggregate(known, F.lit(0.0), lambda a, b: a + b) / F.nullif(F.size(known), F.lit(0)))
    advice = F.array_compact(
        F.array(
            F.when(F.col("score") < 80, "Data quality is below recommended threshold (80%)"),
            F.when(facility & (F.col("absent") > 0), "Some facilities are missing coordinate data"),
            F.when(facility & (F.col("given") > F.col("good")), "Some facilities have invalid coordinates"),
        )
    )
    return scored.select(*keys, "data_type", "thematic_area", "total_records", *rates, "score", advice.alias("recommendations"))
