"""Approximate nearest neighbours with cross-polytope hashing.

A table's hash turns a unit vector by a pseudo-random rotation (three rounds of random signs
and a fast Hadamard transform) and takes the nearest signed axis. Close vectors often share an
axis, and a query also probes its next-nearest ones. Every vector that meets a query in some
table is a candidate, and candidates are ranked by exact Euclidean distance on the original
vectors in double precision.

Queries are sent to the executors in blocks of bounded size; each block is one pass over all
vectors, in which every task keeps the nearest found for each query. Of identical vectors only
as many as a result can hold take part, those with the smallest ids, so a vector that a third
of all rows share costs no more than another.

Queries that meet fewer vectors than a result holds, as in small tables, are then compared with
all vectors. So every query gets ``k`` neighbours, or all there are.

Vectors that are null, empty or zero, or hold a null or non-finite component, take no part;
vectors of different length never meet. With the defaults, recall on unit vectors in 64
dimensions with near-uniform neighbours is above 0.95.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlab.session import materialize

TABLES = 12
PROBES = 8
QUERY_BLOCK = 4096
_FOUND = "probe_id bigint, vec_id bigint, score double"


class CrossPolytope:
    """Signed-axis hashes of vectors of one length, in several tables."""

    def __init__(self, length: int, tables: int = TABLES, seed: int = 7):
        self.length, self.tables = length, tables
        self.width = 1 << max(0, length - 1).bit_length()
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, self.width))

    def turned(self, vectors: np.ndarray, table: int) -> np.ndarray:
        turned = np.zeros((len(vectors), self.width))
        turned[:, :self.length] = vectors
        for signs in self.signs[table]:
            turned *= signs
            half = 1
            while half < self.width:
                pairs = turned.reshape(len(turned), -1, 2, half)
                turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1],
                                   pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(turned), -1)
                half *= 2
        return turned

    def axes(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """The nearest signed axis of each vector; axis ``i`` is 2i, its opposite 2i + 1."""
        turned = self.turned(vectors, table)
        axis = np.abs(turned).argmax(1)
        return 2 * axis + (turned[np.arange(len(turned)), axis] < 0)

    def probes(self, vectors: np.ndarray, table: int, count: int) -> np.ndarray:
        """For each vector and signed axis, whether it is among the ``count`` nearest."""
        turned = self.turned(vectors, table)
        near = np.stack([turned, -turned], 2).reshape(len(turned), -1)
        chosen = np.argsort(-near, 1, kind="stable")[:, :count]
        probed = np.zeros(near.shape, bool)
        np.put_along_axis(probed, chosen, True, 1)
        return probed


class QueryBlock:
    """Queries of one length with the axes that they probe; without tables they meet all vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, tables: int, probes: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.hashes = CrossPolytope(vectors.shape[1], tables)
        self.probed = [self.hashes.probes(vectors, t, probes) for t in range(tables)]

    def search(self, ids: np.ndarray, vectors: np.ndarray, best: dict) -> None:
        """Put the nearest of these vectors into ``best``: query place -> (distances, ids)."""
        meets = np.full((len(self.ids), len(ids)), not self.probed)
        for table, probed in enumerate(self.probed):
            meets |= probed[:, self.hashes.axes(vectors, table)]
        for place, query in enumerate(self.vectors):
            found = np.flatnonzero(meets[place])
            distance = np.sqrt(((vectors[found] - query) ** 2).sum(1))
            if place in best:
                distance = np.concatenate([best[place][0], distance])
                near = np.concatenate([best[place][1], ids[found]])
            else:
                near = ids[found]
            order = np.lexsort((near, distance))[:self.k]
            best[place] = distance[order], near[order]


def _arrays(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a batch, for each vector length."""
    ids, column = batch.column("vec_id").to_numpy(), batch.column("embedding")
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield ids[rows], values[starts[rows][:, None] + np.arange(size)]


def _searched(vectors: DataFrame, block) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: dict[int, QueryBlock] = block.value
        best: dict[int, dict] = {size: {} for size in queries}
        for batch in batches:
            for ids, rows in _arrays(batch):
                if rows.shape[1] in queries:
                    queries[rows.shape[1]].search(ids, rows, best[rows.shape[1]])
        for size, nearest in best.items():
            for place, (distance, ids) in nearest.items():
                yield pa.RecordBatch.from_pydict({
                    "probe_id": np.full(len(ids), queries[size].ids[place]),
                    "vec_id": ids, "score": distance})

    return vectors.mapInArrow(found, _FOUND)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10,
                       tables: int = TABLES, probes: int = PROBES,
                       block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` nearest vectors found for each query, itself excluded, nearest first.

    Both tables have vec_id (unique) and embedding; ``queries`` are rows of ``vectors``.
    Returns query_id, rank (from 1), vec_id and score (the distance); equal distances go to
    the smaller vec_id.
    """
    usable = (F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                         & (F.abs(x) != float("inf"))))
    vectors, queries = (t.select("vec_id", "embedding").where(usable) for t in (vectors, queries))
    same = Window.partitionBy("embedding").orderBy("vec_id")
    kept = (vectors.withColumn("place", F.row_number().over(same))
            .where(F.col("place") <= k + 1).drop("place"))
    # Identical queries are searched once.
    distinct = queries.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
    by_probe = Window.partitionBy("probe_id").orderBy("score", "vec_id")

    def search(asked: DataFrame, tables: int) -> DataFrame:
        """The k + 1 nearest vectors, the query itself among them, that each query meets."""
        context, passes, held = vectors.sparkSession.sparkContext, [], []

        def search_held() -> None:
            by_size: dict[int, list] = {}
            for vec_id, embedding in held:
                by_size.setdefault(len(embedding), []).append((vec_id, embedding))
            passes.append(_searched(kept, context.broadcast({
                size: QueryBlock(np.array([i for i, _ in rows]),
                                 np.array([v for _, v in rows], float), k + 1, tables, probes)
                for size, rows in by_size.items()})))
            held.clear()

        for row in asked.select("vec_id", "embedding").toLocalIterator():
            held.append((row["vec_id"], row["embedding"]))
            if len(held) == block:
                search_held()
        if held:
            search_held()
        if not passes:
            return vectors.sparkSession.createDataFrame([], _FOUND)
        return (reduce(DataFrame.unionByName, passes)
                .withColumn("rank", F.row_number().over(by_probe)).where(F.col("rank") <= k + 1)
                .drop("rank"))

    met = materialize(search(distinct, tables))
    full = met.groupBy("probe_id").count().where(F.col("count") > k).select("probe_id")
    few = distinct.join(full, distinct["vec_id"] == full["probe_id"], "left_anti")
    found = met.join(full, "probe_id", "left_semi").unionByName(search(few, 0))
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    asked = queries.join(distinct.withColumnRenamed("vec_id", "probe_id"), "embedding").select(
        F.col("vec_id").alias("query_id"), "probe_id")
    return (asked.join(found, "probe_id").where("query_id <> vec_id")
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
