"""The nearest of many places on Earth to each position, without comparing all pairs.

Places are grouped into nested cells of a grid, each 4 x 4 times finer than the one
before. A cell keeps the smallest box (in space, not on the map) around its places, which
bounds how near and how far its nearest place can be. The places in a position's own cells
limit how far its nearest place can be. With that limit known first, a search drops every
cell beyond it where the cell is met, so few rows of a position are shuffled, however many
places there are or how far away they lie.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locus.session import reliable_checkpoint

EARTH_RADIUS_KM = 6371.0
#: Cells of the finest grid per degree, and how many finer grids lie below the coarsest, whose cells are 8 degrees wide.
CELLS_PER_DEGREE = 512
FINER_GRIDS = 6
AXES = ("x", "y", "z")
#: Rounding of bounds, in Earth radii (a few micrometres): cells this close to the limit stay.
SLACK = 1e-12


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance along the sphere between two positions in degrees."""
    a, b = F.radians(lat1), F.radians(lat2)
    across = F.sin((b - a) / 2) ** 2 + F.cos(a) * F.cos(b) * F.sin(F.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(across)))


def _with_axes(df: DataFrame) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return df.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _length(parts: list[Column]) -> Column:
    return F.sqrt(reduce(lambda a, b: a + b, (p * p for p in parts)))


def _least() -> Column:
    """How near a place of the cell can be to the position, along a straight line."""
    return _length([F.greatest(F.lit(0.0), F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}")) for a in AXES])


def _most() -> Column:
    """How far the cell's nearest place can be from the position at most."""
    return _length([F.greatest(F.abs(F.col(f"low_{a}") - F.col(a)), F.abs(F.col(f"high_{a}") - F.col(a))) for a in AXES])


def _still_possible(pairs: DataFrame) -> DataFrame:
    """Pairs of a position and a cell that may hold its nearest place."""
    return pairs.where(_least() <= F.col("limit") + SLACK).select("latitude", "longitude", *AXES, "limit", "row", "column")


def nearest_places(positions: DataFrame, places: DataFrame) -> DataFrame:
    """For each distinct position (`latitude`, `longitude` in degrees), its nearest place and `distance_km`.

    `places` has the same two columns and `place`, a value that can be ordered; of places
    equally near the smallest wins. Positions and places without coordinates are left out,
    and without places there are no rows. Places at one position count once, as do
    repeated positions, so a position that holds a large share of rows costs no more.
    """
    known = "latitude IS NOT NULL AND longitude IS NOT NULL"
    spots = places.where(known).groupBy("latitude", "longitude").agg(F.min("place").alias("place"))
    row, column = (F.floor((F.col(c) + shift) * CELLS_PER_DEGREE).cast("int") for c, shift in (("latitude", 90), ("longitude", 180)))
    spots = reliable_checkpoint(_with_axes(spots).withColumns({"row": row, "column": column}))
    wanted = _with_axes(positions.where(known).select("latitude", "longitude").distinct())

    grids = [spots.groupBy("row", "column").agg(*(f(a).alias(f"{name}_{a}") for a in AXES for name, f in (("low", F.min), ("high", F.max))))]
    for _ in range(FINER_GRIDS):
        outer = (F.shiftright(c, 2).alias(c) for c in ("row", "column"))
        grids.append(grids[-1].groupBy(*outer).agg(*(f(f"{name}_{a}").alias(f"{name}_{a}") for a in AXES for name, f in (("low", F.min), ("high", F.max)))))

    # the coarsest grid has at most 23 x 46 cells on the whole Earth
    coarsest = grids.pop()
    cells = [F.struct(*(F.lit(v).alias(c) for c, v in cell.asDict().items())) for cell in coarsest.collect()]
    start = F.inline(F.array(*cells)) if cells else F.inline(F.array_repeat(F.struct(*(F.lit(None).cast(f.dataType).alias(f.name) for f in coarsest.schema)), 0))
    own = F.inline(F.array(*(F.struct(F.lit(i).alias("grid"), F.shiftright(row, 2 * i).alias("row"), F.shiftright(column, 2 * i).alias("column")) for i in range(FINER_GRIDS))))
    boxes = reduce(DataFrame.unionByName, (grid.withColumn("grid", F.lit(i)) for i, grid in enumerate(grids)))
    around = wanted.select("*", own).join(boxes, ["grid", "row", "column"])
    bounds = (pairs.select("latitude", "longitude", _most().alias("most")) for pairs in (around, wanted.select("*", start)))
    limits = reduce(DataFrame.unionByName, bounds).groupBy("latitude", "longitude").agg(F.min("most").alias("limit"))

    found = _still_possible(_with_axes(limits).select("*", start))
    for grid in reversed(grids):
        inner = grid.withColumns({"outer_row": F.shiftright("row", 2), "outer_column": F.shiftright("column", 2)})
        outer = found.withColumnsRenamed({"row": "outer_row", "column": "outer_column"})
        found = _still_possible(outer.join(inner, ["outer_row", "outer_column"]))

    ends = spots.withColumnsRenamed({c: f"to_{c}" for c in ("latitude", "longitude", *AXES)})
    distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("to_latitude"), F.col("to_longitude"))
    within = _length([F.col(a) - F.col(f"to_{a}") for a in AXES]) <= F.col("limit") + SLACK
    nearest = found.join(ends, ["row", "column"]).where(within).groupBy("latitude", "longitude").agg(F.min(F.struct(distance.alias("distance_km"), "place")).alias("nearest"))
    return nearest.select("latitude", "longitude", "nearest.*")
