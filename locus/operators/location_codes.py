"""Location codes from the stored hierarchy: deepest matching path wins.

A line gets the code of the deepest tree node whose whole path of names equals
its own (district, subcounty, parish, village), else `UG.UNK.UNK`. Names on both
sides are trimmed and subcounty and parish qualifiers are stripped, so 'Alpha
Subcounty' and 'Alpha' are one place; matching is then exact and
case-sensitive. A missing level (null, '' or 'nan' in any case) rules out all
deeper ones. When tree nodes share a path, the last in stored order wins, so
each lookup has one row per path and a line is never multiplied.

The lookups hold one row per tree node, which is bounded by the number of
places, not by the number of lines. Adaptive execution broadcasts them when
their measured size allows it; otherwise the lines are shuffled to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locus import config
from locus.functions import text

_KEYS = ("__k1", "__k2", "__k3", "__k4")


def _key(level: str, c: Column) -> Column:
    return text.strip_qualifier(level, c)


def code_lookups(nodes: DataFrame, depth: int = 4) -> list[DataFrame]:
    """One lookup per level down to `depth`: normalised path -> code of the last such node."""
    keyed = nodes.select(
        "level", "code", "node_key", *[_key(config.LEVELS[i], F.col(config.LEVELS[i])).alias(_KEYS[i]) for i in range(depth)]
    )
    out = []
    for lv in range(1, depth + 1):
        lk = (
            keyed.filter(F.col("level") == lv)
            .groupBy(*_KEYS[:lv])
            .agg(F.max_by("code", "node_key").alias(f"__code{lv}"))
        )
        out.append(lk)
    return out


def assign_location_codes(
    lines: DataFrame,
    nodes: DataFrame,
    columns: dict[str, str] | None = None,
    output: str = "location_code",
    unmatched: str = config.UNMATCHED_CODE,
) -> DataFrame:
    """Add `output`, the code of the deepest stored place matching each line.

    `columns` maps a level name to the line's column for it, in level order;
    levels missing from it (e.g. no village column) are not matched, so the
    depth is the number of leading levels given. `nodes` is a flat node table
    (see locus.sources.area_tree).
    """
    columns = columns or {lv: lv for lv in config.LEVELS if lv in lines.columns}
    depth = 0
    for lv in config.LEVELS:
        if lv in columns:
            depth += 1
        else:
            break
    lookups = code_lookups(nodes, depth)
    df = lines
    prev = None
    for i in range(depth):
        lv = config.LEVELS[i]
        src = F.col(columns[lv])
        k = F.when(~text.is_missing(src), _key(lv, src))
        if prev is not None:
            k = F.when(F.col(prev).isNotNull(), k)
        df = df.withColumn(_KEYS[i], k)
        prev = _KEYS[i]
    for i in range(depth):
        df = df.join(lookups[i], list(_KEYS[: i + 1]), "left")
    code = F.coalesce(*[F.col(f"__code{lv}") for lv in range(depth, 0, -1)], F.lit(unmatched))
    return df.withColumn(output, code).drop(*_KEYS[:depth], *[f"__code{lv}" for lv in range(1, depth + 1)])


def place_tuples(lines: DataFrame, columns: list[str], order: Column | None = None) -> DataFrame:
    """Distinct raw place tuples of `lines`, with the first and last line order of each.

    Place names repeat on many lines but take few distinct values, so work that
    depends only on the places (cleaning, stripping, slugging, coding) is done
    once per tuple and joined back. The grouping is partially aggregated, so a
    district holding a large share of lines is combined map-side.
    """
    aggs = []
    if order is not None:
        aggs = [F.min(order).alias("__first"), F.max(order).alias("__last")]
    else:
        aggs = [F.count(F.lit(1)).alias("__lines")]
    return lines.groupBy(*columns).agg(*aggs)


def join_places(lines: DataFrame, coded: DataFrame, columns: list[str], outputs: list[str]) -> DataFrame:
    """Attach per-tuple results to every line, matching the raw place tuple null-safely.

    `coded` holds the raw tuple in `__raw_<column>` and the `outputs`; raw
    place columns of the lines are replaced by the outputs of the same name.
    The tuple table is a shuffle stage, so adaptive execution broadcasts it
    when its measured size is small and keeps a shuffle join otherwise.
    """
    right = coded.select(*[F.col(f"__raw_{c}") for c in columns], *[F.col(o).alias(f"__out_{o}") for o in outputs])
    cond = None
    for c in columns:
        e = lines[c].eqNullSafe(right[f"__raw_{c}"])
        cond = e if cond is None else cond & e
    j = lines.join(right, cond, "left")
    j = j.withColumns({o: F.col(f"__out_{o}") for o in outputs})
    return j.drop(*[f"__raw_{c}" for c in columns], *[f"__out_{o}" for o in outputs])


def clean_and_code_places(
    lines: DataFrame,
    nodes: DataFrame,
    columns: list[str],
    clean=None,
    output: str = "location_code",
    tuple_source: DataFrame | None = None,
) -> DataFrame:
    """Clean the place columns and code them against the tree, once per distinct raw tuple.

    `clean(level, column)` gives the cleaned value of a level; without it the
    raw names are coded (the lookup itself trims and strips qualifiers).
    `tuple_source` may give the same rows before line de-duplication: repeated
    loads carry the same places, so the distinct tuples are found without
    shuffling the lines a second time.
    """
    tuples = place_tuples(tuple_source if tuple_source is not None else lines, columns)
    cleaned = tuples.select(
        *[F.col(c).alias(f"__raw_{c}") for c in columns],
        *[(clean(c, F.col(c)) if clean is not None else F.col(c)).alias(c) for c in columns],
    )
    coded = assign_location_codes(cleaned, nodes, {c: c for c in columns}, output=output)
    outs = (columns if clean is not None else []) + [output]
    return join_places(lines, coded, columns, outs)
