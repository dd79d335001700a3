"""Header standardisation: rename maps by tier, then the fallback rule, collisions suffixed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locus import config
from locus.functions import classify
from locus.functions.text import let


def fallback_column_name(header: Column) -> Column:
    """Short lower snake-case name for a raw header no map covers.

    Listed prefixes and suffixes are removed (each at most once, in order),
    words abbreviated (case matters), every character that is not a letter,
    digit, underscore or white space deleted, white-space runs turned into
    '_', lower-cased, '_' runs collapsed and trimmed. Empty gives
    'unknown_column'.
    """
    s = header
    for p in config.FALLBACK_PREFIXES:
        s = let(s, _drop_prefix(p))
    for suf in config.FALLBACK_SUFFIXES:
        s = let(s, _drop_suffix(suf))
    for full, short in config.FALLBACK_ABBREVIATIONS:
        s = F.replace(s, F.lit(full), F.lit(short))
    s = F.regexp_replace(s, r"(?U)[^\p{L}\p{Nd}_\s]", "")
    s = F.regexp_replace(s, r"(?U)^\s+|\s+$", "")
    s = F.regexp_replace(s, r"(?U)\s+", "_")
    s = F.lower(s)
    s = F.regexp_replace(s, r"_+", "_")
    s = F.regexp_replace(s, r"^_+|_+$", "")
    return F.coalesce(F.nullif(s, F.lit("")), F.lit("unknown_column"))


def _drop_prefix(p: str):
    return lambda x: F.when(x.startswith(p), F.substring(x, len(p) + 1, 1 << 30)).otherwise(x)


def _drop_suffix(suf: str):
    return lambda x: F.when(x.endswith(suf), F.substring(x, F.lit(1), F.char_length(x) - F.lit(len(suf)))).otherwise(x)


#: Tiers of rename rules, in the order in which they apply.
TIERS = ("global", "file", "data_type", "theme")


def default_rules(spark: SparkSession) -> DataFrame:
    """The built-in rename rules: rule_no, tier, scope, header and column_name."""
    maps = [("global", "", config.GLOBAL_HEADER_MAP)]
    maps += [("file", pattern.strip("*"), m) for pattern, m in config.FILE_PATTERN_HEADER_MAPS.items()]
    maps += [("data_type", scope, m) for scope, m in config.DATA_TYPE_HEADER_MAPS.items()]
    maps += [("theme", scope, m) for scope, m in config.THEME_HEADER_MAPS.items()]
    rows = [(tier, scope, header, name) for tier, scope, m in maps for header, name in m.items()]
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "rule_no long, tier string, scope string, header string, column_name string")


def with_standard_names(cells: DataFrame, rules: DataFrame, output: str) -> DataFrame:
    """Add `output`, the standard name of each header: that of the first rule that fits, else the fallback.

    `cells` has file_name, header, data_type and thematic_area. Rules match a header exactly. They apply
    tier by tier, and by rule_no within a tier: to every file, to files whose name contains the scope, to
    a data type, to a theme. The rules of one header travel as one list, so cells are never multiplied.
    """
    tier = F.array_position(F.array(*(F.lit(t) for t in TIERS)), F.col("tier"))
    listed = rules.where(F.col("tier").isin(*TIERS)).groupBy("header").agg(
        F.array_sort(F.collect_list(F.struct(tier.alias("order"), "rule_no", "tier", "scope", "column_name"))).alias("__rules")
    )

    def fits(r: Column) -> Column:
        return (
            (r.tier == "global")
            | ((r.tier == "file") & F.contains("file_name", r.scope))
            | ((r.tier == "data_type") & (r.scope == F.col("data_type")))
            | ((r.tier == "theme") & (r.scope == F.col("thematic_area")))
        )

    named = cells.join(listed, "header", "left")
    return named.withColumn(output, F.coalesce(F.get(F.filter("__rules", fits), 0)["column_name"], fallback_column_name(F.col("header")))).drop("__rules")


def standardize_catalog_headers(catalog: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """One row per file and header position with its standard name, by `rules` (default_rules if None).

    Names that collide within a file get '_2', '_3', ... in header order; a
    number that would give another header's name is skipped.
    """
    dt = classify.data_type(F.col("file_name"), F.col("columns"), F.col("first_row"))
    th = classify.theme(F.col("file_name"), F.col("columns"))
    labelled = catalog.select("file_name", "columns", dt.alias("data_type"), th.alias("__theme"))
    cells = labelled.select(
        "file_name",
        "data_type",
        F.col("__theme.thematic_area").alias("thematic_area"),
        F.posexplode("columns").alias("__pos", "header"),
    )
    named = with_standard_names(cells, rules if rules is not None else default_rules(catalog.sparkSession), "__name")
    named = named.select("file_name", (F.col("__pos") + 1).cast("bigint").alias("position"), "header", "__name")
    rn = F.row_number().over(Window.partitionBy("file_name", "__name").orderBy("position"))
    names = F.collect_set("__name").over(Window.partitionBy("file_name"))
    named = named.withColumns({"__rn": rn, "__names": names})
    numbered = F.filter(
        F.transform(F.sequence(F.lit(2), F.col("__rn") + F.size("__names")), lambda i: F.concat("__name", F.lit("_"), i.cast("string"))),
        lambda n: ~F.array_contains("__names", n),
    )
    return named.select(
        "file_name",
        "position",
        "header",
        F.when(F.col("__rn") == 1, F.col("__name")).otherwise(F.get(numbered, F.col("__rn") - 2)).alias("column_name"),
    )


def standardize_dataframe_headers(
    spark: SparkSession, df: DataFrame, file_name: str, data_type: str, theme: str
) -> DataFrame:
    """Rename the columns of one delivery with the standard rules.

    Only the header list (a handful of strings) goes through Spark here; the
    rename itself is a projection on the table.
    """
    schema = T.StructType(
        [T.StructField("file_name", T.StringType()), T.StructField("columns", T.ArrayType(T.StringType())),
         T.StructField("first_row", T.ArrayType(T.StringType()))]
    )
    one = spark.createDataFrame([(file_name, list(df.columns), [])], schema)
    cells = one.select("file_name", F.posexplode("columns").alias("__pos", "header"), F.lit(data_type).alias("data_type"), F.lit(theme).alias("thematic_area"))
    names = with_standard_names(cells, default_rules(spark), "n").orderBy("__pos").select("n").collect()
    given = {r["n"] for r in names}
    out: list[str] = []
    for r in names:
        name, k = r["n"], 2
        while name in out or (k > 2 and name in given):
            name, k = f"{r['n']}_{k}", k + 1
        out.append(name)
    return df.toDF(*out)
