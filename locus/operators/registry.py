"""Facility registry maintenance: upserts, duplicate reports, dedup and re-keying.

The registry is a table keyed (loosely) by `facility_id`. Operators take the
stored registry and a batch as DataFrames and return the new registry; the
caller writes it as a new table version, never over the one it reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locus.functions import text
from locus.sources.tables import rank_in_blocks

REGISTRY_COLUMNS = (
    "facility_id", "district", "county", "subcounty", "parish", "village", "school_name", "ownership",
    "institution_type", "thematic_area", "latitude", "longitude", "location_code",
)


def replace_upsert(stored: DataFrame, batch: DataFrame, key: str = "facility_id") -> DataFrame:
    """Keep stored rows whose key the batch lacks, then append every batch row.

    Columns are unioned by name; a side lacking a column gives null. The batch
    is not deduplicated. `origin` tells 'stored' from 'batch' rows. The stored
    side is shuffled against the batch's distinct keys only (an anti join), so a
    key repeated many times in the batch is combined map-side first.
    """
    ids = batch.select(key).filter(F.col(key).isNotNull()).distinct()
    kept = stored.join(ids, key, "left_anti").withColumn("origin", F.lit("stored"))
    return kept.unionByName(batch.withColumn("origin", F.lit("batch")), allowMissingColumns=True)


def upsert_counts(stored: DataFrame, batch: DataFrame, key: str = "facility_id") -> DataFrame:
    """One row: batch rows, those whose key is stored (updates) and the rest (new)."""
    ids = stored.select(key).distinct().withColumn("__stored", F.lit(True))
    j = batch.select(key).join(ids, key, "left")
    return j.agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.count_if(F.col("__stored").isNotNull()).alias("updated_rows"),
        F.count_if(F.col("__stored").isNull()).alias("new_rows"),
    )


def duplicate_ids(
    registry: DataFrame, key: str = "facility_id", where: str = "subcounty", output: str = "subcounties"
) -> DataFrame:
    """Every key stored more than once: copies, distinct `where` values, rows a dedup removes.

    The set of places is aggregated partially on the map side, so a key held by
    a large share of rows still reaches the reducer as one small set per task.
    """
    return (
        registry.groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_set(where)).alias(output))
        .filter(F.col("copies") > 1)
        .withColumn("rows_removed", F.col("copies") - 1)
    )


def dedupe(registry: DataFrame, key: str = "facility_id") -> DataFrame:
    """One row per key: the smallest row of each key, so the choice is repeatable.

    Implemented as a partial aggregation (a map-side combine per task), which a
    hot key cannot overload. Deduping again changes nothing.
    """
    others = [c for c in registry.columns if c != key]
    return registry.groupBy(key).agg(F.min(F.struct(*others)).alias("__r")).select(key, "__r.*")


def rekey(registry: DataFrame, name: str = "school_name", subcounty: str = "subcounty") -> DataFrame:
    """New key slug(name) + '_' + slug(subcounty), without name normalisation; `old_facility_id` kept."""
    return registry.withColumnRenamed("facility_id", "old_facility_id").withColumn(
        "facility_id", text.facility_id(F.col(name), F.col(subcounty), normalize=False)
    )


def rekey_report(rekeyed: DataFrame) -> DataFrame:
    """One row: rows, and how many keys changed."""
    return rekeyed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("facility_id").eqNullSafe(F.col("old_facility_id"))).alias("changed_ids"),
    )


def _blank_to_null(c: Column) -> Column:
    return F.when(text.strip_ws(c.cast("string")) != "", c)


def field_merge(
    stored: DataFrame,
    batch: DataFrame,
    stored_order: list[Column],
    batch_order: list[Column],
    key: str = "facility_id",
    touched: dict[str, Column] | None = None,
    stored_block: Column | None = None,
    batch_block: Column | None = None,
) -> DataFrame:
    """Field-level merge: the k-th batch row of a key updates the k-th stored row of it.

    Non-blank batch fields win; blank ('' or white space) and null batch fields
    keep the stored value. Batch rows beyond the stored count of their key are
    inserted. `touched` sets columns on updated and inserted rows (for example
    `institution_type`). `merge_status` tells 'kept', 'updated' and 'inserted'.

    Ranks are computed in blocks (see rank_in_blocks): `stored_block` and
    `batch_block` must not decrease along their orders. By default the stored
    side is cut into hash buckets of its rows (its order is only a tie-break,
    the registry has none) and the batch side is not cut. A key such as
    'unknown_unknown', which blank names and places produce, can hold a large
    share of rows; the buckets spread it over many tasks.
    """
    touched = touched or {}
    cols = [c for c in stored.columns if c != key]
    extra = [c for c in batch.columns if c not in stored.columns and c != key]
    if stored_block is None:
        stored_block = F.pmod(F.xxhash64(*[F.col(c) for c in stored.columns]), F.lit(1024))
        stored_order = [F.xxhash64(*[F.col(c) for c in stored.columns]), *stored_order]
    s = rank_in_blocks(stored, [key], stored_block, stored_order, "__k")
    b = rank_in_blocks(batch, [key], batch_block if batch_block is not None else F.lit(0), batch_order, "__k")
    s = s.select(key, "__k", F.lit(True).alias("__s"), *[F.col(c).alias(f"__s_{c}") for c in cols])
    b = b.select(
        key, "__k", F.lit(True).alias("__b"),
        *[F.col(c).alias(f"__b_{c}") for c in cols if c in batch.columns],
        *[F.col(c).alias(f"__b_{c}") for c in extra],
    )
    j = s.join(b, [key, "__k"], "full")
    out = [F.col(key)]
    for c in cols:
        if c in batch.columns:
            v = F.coalesce(_blank_to_null(F.col(f"__b_{c}")), F.col(f"__s_{c}"))
        else:
            v = F.col(f"__s_{c}")
        if c in touched:
            v = F.when(F.col("__b").isNotNull(), touched[c]).otherwise(v)
        out.append(v.alias(c))
    for c in extra:
        out.append(F.col(f"__b_{c}").alias(c))
    status = (
        F.when(F.col("__b").isNull(), F.lit("kept"))
        .when(F.col("__s").isNull(), F.lit("inserted"))
        .otherwise(F.lit("updated"))
    )
    return j.select(*out, status.alias("merge_status"))
