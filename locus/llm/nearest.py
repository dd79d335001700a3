"""Exact top-k search by inner product with two cover trees.

A bounded sample of vectors serves as pivots. Each vector goes to the cell of its nearest
pivot, and a cell's radius covers its vectors. A query's k-th best product with the pivots
is a score that its k-th result reaches at least, so the query visits only cells that can
hold a product as large. Cells are cut into blocks, and every block is searched with its
visitors in a task of its own. Both get a cover tree: each node has a centre and a radius
that covers its points, children cover theirs with at most half of it. The search walks
both trees together. No product between two nodes can exceed that of their centres by more than the
radii allow; if this bound is below the worst k-th score of the queries in a node, all
pairs of points below both nodes are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from locus.llm.frames import map_batches, table

VECTORS_IN_BLOCK, QUERIES_IN_BLOCK = 8192, 2048
#: Vectors that every task knows; at most as many cells.
PIVOTS = 1024
LEAF = 128


@dataclass
class Node:
    centre: np.ndarray
    radius: float
    points: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, leaf: int = LEAF, points: np.ndarray | None = None, centre: int | None = None) -> Node:
    """A tree over `vectors[points]`; nodes that can't be halved into fewer parts than points stay leaves."""
    points = np.arange(len(vectors)) if points is None else points
    centre = points[0] if centre is None else centre
    distance = np.linalg.norm(vectors[points] - vectors[centre], axis=1)
    node = Node(vectors[centre], float(distance.max(initial=0)), points)
    if len(points) <= leaf or node.radius == 0:
        return node
    centres, nearest = [centre], np.zeros(len(points), dtype=np.int64)
    while distance.max() > node.radius / 2:
        if len(centres) > len(points) // leaf * 2:
            return node
        centres.append(points[int(distance.argmax())])
        other = np.linalg.norm(vectors[points] - vectors[centres[-1]], axis=1)
        nearest[other < distance] = len(centres) - 1
        distance = np.minimum(distance, other)
    node.children = [cover_tree(vectors, leaf, points[nearest == i], c) for i, c in enumerate(centres)]
    return node


class Best:
    """The k best vectors found so far for each query; equal scores go to the smaller id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.vectors, self.ids = queries, query_ids, vectors, ids
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def search(self, asked: Node, held: Node) -> None:
        """Compare all queries below one node with all vectors below the other, but for what the bound excludes."""
        bound = asked.centre @ held.centre + held.radius * np.linalg.norm(asked.centre) + asked.radius * (np.linalg.norm(held.centre) + held.radius)
        if bound + 1e-9 * abs(bound) + 1e-6 < self.scores[asked.points, -1].min():
            return
        if not asked.children and not held.children:
            for begin in range(0, len(held.points), 1024):
                self._compare(asked.points, held.points[begin : begin + 1024])
        elif held.children and (not asked.children or held.radius >= asked.radius):
            for child in sorted(held.children, key=lambda c: -float(asked.centre @ c.centre)):
                self.search(asked, child)
        else:
            for child in asked.children:
                self.search(child, held)

    def _compare(self, queries: np.ndarray, points: np.ndarray) -> None:
        scores = self.queries[queries] @ self.vectors[points].T
        scores[self.query_ids[queries][:, None] == self.ids[points][None]] = -np.inf
        open_ = (scores >= self.scores[queries, -1][:, None]).any(axis=1)
        queries, scores = queries[open_], scores[open_]
        k = self.scores.shape[1]
        scores = np.concatenate([self.scores[queries], scores], axis=1)
        ids = np.concatenate([self.found[queries], np.broadcast_to(self.ids[points], (len(queries), len(points)))], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, :k]
        self.scores[queries], self.found[queries] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


@dataclass
class Pivots:
    """Sampled vectors of one width; the first `centres` of them are centres of cells."""

    ids: np.ndarray
    vectors: np.ndarray
    centres: int

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each vector and its distance from the centre."""
        centres = self.vectors[: self.centres]
        cell = ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)
        return cell, np.linalg.norm(vectors - centres[cell], axis=1)

    def visits(self, queries: np.ndarray, ids: np.ndarray, radii: np.ndarray, k: int) -> np.ndarray:
        """query x cell: whether the cell may hold one of the query's k best. Cells without vectors have a negative radius."""
        products = queries @ self.vectors.T
        most = products[:, : self.centres] + radii * np.linalg.norm(queries, axis=1)[:, None]
        products[ids[:, None] == self.ids] = -np.inf
        least = np.sort(products, axis=1)[:, -k] if products.shape[1] >= k else np.full(len(queries), -np.inf)
        return (most + 1e-9 * np.abs(most) + 1e-6 >= least[:, None]) & (radii >= 0)


def _sample_pivots(rows: DataFrame, total: int, block: int) -> dict[int, Pivots]:
    """Pivots of each width; a width that the sample lacks has one cell around the origin."""
    by_width: dict[int, list] = {}
    for r in rows.select("id", "vector", "width").orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect():
        by_width.setdefault(r.width, []).append(r)
    blocks = max(1, -(-total // block))
    return {w: Pivots(np.array([r.id for r in rs]), np.array([r.vector for r in rs]).reshape(len(rs), w), min(blocks, len(rs))) for w, rs in by_width.items()}


def _by_width(batch: pa.RecordBatch, pivots: dict[int, Pivots]) -> Iterator[tuple[int, np.ndarray, np.ndarray, Pivots]]:
    widths, vectors = batch.column("width").to_numpy(), batch.column("vector").to_numpy(zero_copy_only=False)
    for width in np.unique(widths).tolist():
        at = np.flatnonzero(widths == width)
        yield width, at, np.stack(vectors[at]), pivots.get(width) or Pivots(np.zeros(1, np.int64) - 1, np.zeros((1, width)), 1)


def _search_blocks(k: int, leaf: int):
    def run(rows: pa.Table) -> pa.Table:
        vectors = np.stack(rows.column("vector").to_numpy())
        ids, asks = rows.column("id").to_numpy(), rows.column("asks").to_numpy()
        if not asks.any() or asks.all():
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        best = Best(vectors[asks], ids[asks], vectors[~asks], ids[~asks], k)
        best.search(cover_tree(best.queries, leaf), cover_tree(best.vectors, leaf))
        found = np.isfinite(best.scores)
        return pa.table({"query_id": pa.array(np.repeat(best.query_ids, found.sum(axis=1))), "id": pa.array(best.found[found]), "score": pa.array(best.scores[found].astype(np.int64))})

    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, block: int = VECTORS_IN_BLOCK, query_block: int = QUERIES_IN_BLOCK, leaf: int = LEAF) -> DataFrame:
    """For each query the k other vectors with the largest inner product.

    `vectors` has `id` (long, unique) and `vector` (array of double that hold whole
    numbers; sums of products stay exact up to 2^53). `is_query` says which rows are
    queries; all rows are candidates, only a query's own is not. Vectors that are null,
    or hold a null or a number that isn't finite, take no part. Vectors are compared with
    those of their own length. Equal scores go to the smaller id. A task compares at most
    about `block` vectors with `query_block` queries; tree nodes of up to `leaf` points aren't split.

    Returns query_id, rank (from 1), id and score.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select("id", F.col("vector").cast("array<double>").alias("vector"), F.size("vector").alias("width"), is_query.alias("asks")).where(usable & F.col("id").isNotNull())
    context = vectors.sparkSession.sparkContext
    pivots = context.broadcast(_sample_pivots(rows, rows.count(), block))

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        cell, distance = np.zeros(batch.num_rows, dtype=np.int64), np.zeros(batch.num_rows)
        for _, at, own, known in _by_width(batch, pivots.value):
            cell[at], distance[at] = known.cells(own)
        return pa.record_batch({c: batch.column(c) for c in ("id", "vector", "width")} | {"cell": pa.array(cell), "distance": pa.array(distance)})

    # cells are found again rather than stored: that costs one product a batch, not a copy of all vectors
    placed = map_batches(rows, place, "id long, vector array<double>, width int, cell long, distance double")
    cells = placed.groupBy("width", "cell").agg(F.max("distance").alias("radius"), F.count("*").alias("n")).collect()
    radii = context.broadcast({(r.width, r.cell): r.radius for r in cells})

    def visit(batch: pa.RecordBatch) -> pa.RecordBatch:
        visits: list[np.ndarray] = [np.zeros(0, dtype=np.int64)] * batch.num_rows
        ids = batch.column("id").to_numpy()
        for width, at, own, known in _by_width(batch, pivots.value):
            reach = np.array([radii.value.get((width, c), -1.0) for c in range(known.centres)])
            for row, open_ in zip(at.tolist(), known.visits(own, ids[at], reach, k), strict=True):
                visits[row] = np.flatnonzero(open_)
        return pa.record_batch({c: batch.column(c) for c in ("id", "vector", "width")} | {"cells": pa.array(visits, pa.list_(pa.int64()))})

    asks = map_batches(rows.where("asks"), visit, "id long, vector array<double>, width int, cells array<long>")
    asks = asks.select("id", "vector", "width", F.explode("cells").alias("cell"))
    visitors = {(r.width, r.cell): r["count"] for r in asks.groupBy("width", "cell").count().collect()}
    sizes = [(r.width, r.cell, -(-r.n // block), -(-visitors[r.width, r.cell] // query_block)) for r in cells if (r.width, r.cell) in visitors]
    # one row for each cell, of which there are at most PIVOTS and one for each further width
    parts = F.broadcast(vectors.sparkSession.createDataFrame(sizes, "width int, cell long, blocks long, query_blocks long"))

    def spread(df: DataFrame, own: str, others: str, asking: bool) -> DataFrame:
        """Each row in its own share of one side, once for each share of the other side."""
        share = {own: F.pmod(F.xxhash64("id"), F.col(own)), others: F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - 1))}
        return df.join(parts, ["width", "cell"]).select("id", "vector", "width", "cell", F.lit(asking).alias("asks"), *(share[c].alias(c) for c in ("blocks", "query_blocks")))

    both = spread(placed.drop("distance"), "blocks", "query_blocks", False).unionByName(spread(asks, "query_blocks", "blocks", True))
    found = both.groupBy("width", "cell", "blocks", "query_blocks").applyInArrow(_search_blocks(k, leaf), "query_id long, id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.select("query_id", rank.alias("rank"), "id", "score").where(F.col("rank") <= k)


def nearest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, after rounding components down to 1/1024."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = table(spark, data_dir, "embeddings").where(finite).select(F.col("vec_id").alias("id"), scaled.alias("vector"))
    return nearest_vectors(vectors, F.col("id") % 100 == 0).withColumnRenamed("id", "vec_id")
