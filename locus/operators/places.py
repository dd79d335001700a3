"""Place lists: extraction, master-list checks and updates, variant folding, codes without a tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locus import config
from locus.functions import text
from locus.sources.tables import line_order

_LEVELS = config.LEVELS


def _trimmed_present(c: Column) -> Column:
    s = text.strip_ws(c)
    return F.when(s != "", s)


def extract_places(lines: DataFrame) -> DataFrame:
    """Distinct trimmed, non-empty place names per level: (level, name)."""
    present = [lv for lv in _LEVELS if lv in lines.columns]
    stacked = lines.select(
        F.explode(F.array(*[F.struct(F.lit(lv).alias("level"), _trimmed_present(F.col(lv)).alias("name")) for lv in present])).alias("__p")
    ).select("__p.*")
    return stacked.filter(F.col("name").isNotNull()).distinct()


def place_paths(lines: DataFrame) -> DataFrame:
    """One path record (district, subcounty, parish, village) per line that names any level."""
    cols = {lv: (_trimmed_present(F.col(lv)) if lv in lines.columns else F.lit(None).cast("string")) for lv in _LEVELS}
    any_level = F.coalesce(*cols.values()).isNotNull()
    keep = [c for c in ("source_file", "line_no") if c in lines.columns]
    return lines.select(*keep, *[v.alias(k) for k, v in cols.items()]).filter(any_level)


def master_by_level(master: DataFrame) -> DataFrame:
    return master.select("level", "name").distinct()


def validate_against_master(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Per line: the levels whose trimmed name is not in that level's master list.

    Levels are checked separately, not as a path; null names are not checked.
    With an empty master list every line is valid.
    """
    names = master_by_level(master)
    df = lines
    present = [lv for lv in _LEVELS if lv in lines.columns]
    for lv in present:
        known = names.filter(F.col("level") == lv).select(F.col("name").alias(f"__m_{lv}"), F.lit(True).alias(f"__f_{lv}"))
        df = df.withColumn(f"__v_{lv}", text.strip_ws(F.col(lv)))
        df = df.join(known, F.col(f"__v_{lv}") == F.col(f"__m_{lv}"), "left").drop(f"__m_{lv}")
    if names.isEmpty():
        missing = F.array().cast("array<string>")
    else:
        missing = F.array_compact(
            F.array(
                *[
                    F.when(F.col(f"__v_{lv}").isNotNull() & F.col(f"__f_{lv}").isNull(), F.lit(lv))
                    for lv in present
                ]
            )
        )
    return df.withColumn("missing_levels", missing).withColumn("valid", F.size("missing_levels") == 0).drop(
        *[f"__v_{lv}" for lv in present], *[f"__f_{lv}" for lv in present]
    )


def master_check_report(checked: DataFrame) -> dict[str, DataFrame]:
    """Valid and invalid counts, and the missing names per level, of a checked table."""
    counts = checked.agg(
        F.count_if(F.col("valid")).alias("valid_records"),
        F.count_if(~F.col("valid")).alias("invalid_records"),
        F.count(F.lit(1)).alias("total_records"),
    )
    present = [lv for lv in _LEVELS if lv in checked.columns]
    missing = (
        checked.select(
            F.explode(
                F.array(
                    *[
                        F.when(F.array_contains("missing_levels", lv), F.struct(F.lit(lv).alias("level"), text.strip_ws(F.col(lv)).alias("name")))
                        for lv in present
                    ]
                )
            ).alias("m")
        )
        .filter(F.col("m").isNotNull())
        .select("m.*")
        .distinct()
    )
    return {"counts": counts, "missing_names": missing}


def cross_reference_districts(lines: DataFrame, known: DataFrame) -> DataFrame:
    """Distinct trimmed non-empty districts of `lines`, each flagged `known` when in the list.

    `known` has one column `name`; matching is exact and case-sensitive.
    """
    districts = lines.select(_trimmed_present(F.col("district")).alias("district")).filter(F.col("district").isNotNull()).distinct()
    k = known.select(F.col("name").alias("__k")).distinct().withColumn("__hit", F.lit(True))
    return (
        districts.join(k, F.col("district") == F.col("__k"), "left")
        .select("district", F.coalesce("__hit", F.lit(False)).alias("known"))
    )


def update_master_names(master: DataFrame, places: DataFrame, run_time: Column) -> DataFrame:
    """Union of stored and found (level, name) pairs, restamped with the run time.

    `is_new` marks pairs the stored list lacks. Merging the same batch again
    adds nothing.
    """
    stored = master.select("level", "name").distinct().withColumn("__stored", F.lit(True))
    found = places.select("level", "name").distinct()
    merged = found.join(stored, ["level", "name"], "full")
    return merged.select(
        "level",
        "name",
        F.col("__stored").isNull().alias("is_new"),
        run_time.cast("timestamp").alias("last_updated"),
    )


def _title_case(c: Column) -> Column:
    """Python-style title case: a letter after a non-letter or at the start is upper-cased."""
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    return F.array_join(
        F.transform(
            runs,
            lambda r: F.when(
                r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
            ).otherwise(r),
        ),
        "",
    )


def resolve_place_variant(c: Column) -> Column:
    """Fold spelling variants of town council, subcounty and health centre, then title-case.

    For each family, the first variant found in the lower-cased name is replaced
    everywhere by the family word; when several families hit, the last one's
    result is kept.
    """
    low = F.lower(c)
    out = low
    for word, variants in config.PLACE_VARIANT_FAMILIES:
        fam = None
        for v in variants:
            hit = low.contains(v)
            rep = F.replace(low, F.lit(v), F.lit(word))
            fam = F.when(hit, rep) if fam is None else fam.when(hit, rep)
        out = F.coalesce(fam, out)
    return _title_case(out)


def resolve_place_variants(lines: DataFrame) -> DataFrame:
    """Distinct folded names per level, from distinct trimmed non-empty names."""
    names = extract_places(lines)
    return names.select("level", resolve_place_variant(F.col("name")).alias("name")).distinct()


def unified_place_codes(lines: DataFrame, order: Column | None = None) -> DataFrame:
    """Country-wide code per place path: 'UG.' + four '_' slugs, 'unknown' for a missing level.

    Lines whose trimmed district is empty give no path. When several lines
    give one code, the trimmed names of the last line in order are kept.
    """
    order = order if order is not None else line_order()
    names = {lv: (_trimmed_present(F.col(lv)) if lv in lines.columns else F.lit(None).cast("string")) for lv in _LEVELS}
    parts = [F.coalesce(F.when(names[lv].isNotNull(), text.slug(names[lv], "_")), F.lit("unknown")) for lv in _LEVELS]
    coded = lines.select(
        F.concat_ws(".", F.lit(config.COUNTRY), *parts).alias("unified_code"),
        F.struct(*[names[lv].alias(lv) for lv in _LEVELS]).alias("__names"),
        order.alias("__ord"),
    ).filter(F.col("__names.district").isNotNull())
    return coded.groupBy("unified_code").agg(F.max_by("__names", "__ord").alias("__n")).select("unified_code", "__n.*")


def abbreviation_codes(lines: DataFrame, order: Column | None = None) -> DataFrame:
    """Codes such as UG.KA.KAT.KA1.KZ built without a hierarchy, one per distinct level and name.

    Each distinct (level, trimmed name) gets its base abbreviation; the first
    holder of a base (by first appearance, then level and name) keeps it, later
    holders get the base plus 1, 2, ... so a code is never shared. A missing
    level is 'UNK'. Returns one row per line with `location_code`.
    """
    order = order if order is not None else line_order()
    present = [lv for lv in _LEVELS if lv in lines.columns]
    keyed = lines.select(
        "*", *[_trimmed_present(F.col(lv)).alias(f"__n_{lv}") for lv in present], order.alias("__ord")
    )
    names = (
        keyed.select(
            "__ord",
            F.explode(F.array(*[F.struct(F.lit(i).alias("li"), F.col(f"__n_{lv}").alias("name")) for i, lv in enumerate(present)])).alias("__p"),
        )
        .filter(F.col("__p.name").isNotNull())
        .groupBy(F.col("__p.li").alias("li"), F.col("__p.name").alias("name"))
        .agg(F.min("__ord").alias("first"))
        .withColumn("base", text.base_abbreviation(F.col("name")))
    )
    # A number is skipped when base and number together are another place's base.
    ranked = names.withColumn("__r", F.row_number().over(Window.partitionBy("base").orderBy("first", "li", "name")))
    bases = names.select("base").distinct()
    stem = F.regexp_extract("base", r"^(.*\D)[1-9]\d*$", 1)
    taken = bases.select(stem.alias("base"), F.expr("cast(regexp_extract(base, '([1-9][0-9]*)$', 1) as bigint)").alias("n")).where("base != ''")
    taken = taken.groupBy("base").agg(F.array_sort(F.collect_set("n")).alias("__taken"))
    number = F.aggregate(F.coalesce("__taken", F.array().cast("array<bigint>")), F.col("__r").cast("bigint") - 1, lambda k, t: F.when(t <= k, k + 1).otherwise(k))
    abbr = F.when(F.col("__r") == 1, F.col("base")).otherwise(F.concat("base", number.cast("string")))
    codes = ranked.join(taken, "base", "left").select("li", "name", abbr.alias("abbr"))
    out = keyed
    for i, lv in enumerate(present):
        c = codes.filter(F.col("li") == i).select(F.col("name").alias(f"__n_{lv}"), F.col("abbr").alias(f"__a_{lv}"))
        out = out.join(c, f"__n_{lv}", "left")
    parts = [F.coalesce(F.col(f"__a_{lv}"), F.lit("UNK")) if lv in present else F.lit("UNK") for lv in _LEVELS]
    return out.withColumn("location_code", F.concat_ws(".", F.lit(config.COUNTRY), *parts)).drop(
        "__ord", *[f"__n_{lv}" for lv in present], *[f"__a_{lv}" for lv in present]
    )


def check_deliveries(lines: DataFrame, master: DataFrame) -> DataFrame:
    """The places of each delivery against the master list: a row per dataset and source_file.

    `lines` has a row per line: dataset, source_file and the four levels (null where a table has
    no such column). Returns valid_records, invalid_records, missing_districts, missing_subcounties,
    missing_parishes, missing_villages (different trimmed names, sorted by code point) and
    recommendations. Names are looked up once per different place of a file, not per line.
    """
    places = lines.groupBy("dataset", "source_file", *_LEVELS).agg(F.count(F.lit(1)).alias("__lines"))
    checked = validate_against_master(places, master)
    missing = {lv: F.when(F.array_contains("missing_levels", lv), text.strip_ws(F.col(lv))) for lv in _LEVELS}
    report = checked.groupBy("dataset", "source_file").agg(
        F.sum(F.when(F.col("valid"), F.col("__lines")).otherwise(0)).alias("valid_records"),
        F.sum(F.when(F.col("valid"), 0).otherwise(F.col("__lines"))).alias("invalid_records"),
        *[F.array_sort(F.collect_set(missing[lv])).alias(f"missing_{plural}") for lv, plural in config.LEVEL_PLURALS.items()],
    )
    advice = F.array(F.lit("Review missing locations and update master locations file"), F.lit("Consider standardizing location name variations"))
    return report.withColumn("recommendations", F.when(F.col("invalid_records") > 0, advice).otherwise(F.array().cast("array<string>")))


def place_reference(records: DataFrame) -> DataFrame:
    """One row per place that any dataset names, under its unified code.

    `records` has a row per record: dataset and the four levels as delivered. Names are cleaned and
    stripped of qualifiers; records without a district name no place. Returns unified_code, the four
    names (null where missing; of several spellings the first in byte order), records and datasets.
    """
    tuples = records.groupBy("dataset", *_LEVELS).agg(F.count(F.lit(1)).alias("records"))
    names = {lv: _trimmed_present(text.strip_qualifier(lv, text.clean_place_name(lv))) for lv in _LEVELS}
    named = tuples.select("dataset", "records", *[c.alias(lv) for lv, c in names.items()]).where("district IS NOT NULL")
    coded = named.withColumn("unified_code", F.concat_ws(".", F.lit(config.COUNTRY), *[F.coalesce(text.slug(F.col(lv), "_"), F.lit("unknown")) for lv in _LEVELS]))
    merged = coded.groupBy("unified_code").agg(
        F.min(F.struct(*_LEVELS)).alias("__n"), F.sum("records").alias("records"), F.array_sort(F.collect_set("dataset")).alias("datasets")
    )
    return merged.select("unified_code", "__n.*", "records", "datasets")


def reference_names(reference: DataFrame) -> DataFrame:
    """The different names of each level in a place reference: (level, name)."""
    cells = F.array(*[F.struct(F.lit(lv).alias("level"), F.col(lv).alias("name")) for lv in _LEVELS])
    return reference.select(F.explode(cells).alias("p")).select("p.*").where("name IS NOT NULL").distinct()
