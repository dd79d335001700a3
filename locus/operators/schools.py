"""Schools derived from fact lines: one per raw key, and the registry batch built from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locus.functions import text
from locus.sources.tables import line_order


def unique_schools(lines: DataFrame, keys: list[str], order: Column | None = None) -> DataFrame:
    """One row per distinct raw key, with the first non-null value of every other column.

    Lines with a null key column are dropped; keys compare exactly as given.
    `source_file` and `line_no` are those of the key's first line; with
    `source_file` among the keys, each file gives schools of its own. The
    aggregation is partial on the map side, so a school with many lines is
    combined before the shuffle.
    """
    order = order if order is not None else line_order()
    others = [c for c in lines.columns if c not in keys and c not in ("source_file", "line_no")]
    df = lines.dropna(subset=keys).withColumn("__ord", order)
    aggs = [F.min("__ord").alias("__first")]
    aggs += [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("__ord"))).alias(c) for c in others]
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(
        *[k for k in keys if k != "source_file"],
        F.col("__first.f").alias("source_file"),
        F.col("__first.l").alias("line_no"),
        *others,
    )


def drop_blank_names(schools: DataFrame, name: str = "school_name") -> DataFrame:
    """Drop rows whose name is null or only white space."""
    return schools.filter(F.col(name).isNotNull() & (text.strip_ws(F.col(name)) != ""))


def school_batch_shape(
    schools: DataFrame,
    institution_type: str,
    thematic_area: str = "education",
    with_parish: bool = True,
    keep: list[str] | None = None,
) -> DataFrame:
    """The 11-column registry shape of a school batch, before cleaning and coding.

    Village and coordinates are blank, the type and theme constant; the parish
    is blank when the source has none.
    """
    none_s = F.lit(None).cast("string")
    none_d = F.lit(None).cast("double")
    return schools.select(
        F.col("district"),
        F.col("county") if "county" in schools.columns else none_s.alias("county"),
        F.col("subcounty"),
        (F.col("parish") if with_parish and "parish" in schools.columns else none_s).alias("parish"),
        none_s.alias("village"),
        F.col("school_name"),
        F.col("ownership"),
        F.lit(institution_type).alias("institution_type"),
        F.lit(thematic_area).alias("thematic_area"),
        none_d.alias("latitude"),
        none_d.alias("longitude"),
        *[F.col(c) for c in (keep or [])],
    )
