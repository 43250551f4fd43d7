"""Boosted regression trees, grown from histograms of rows that stay cached where they lie.

A feature is told by the bin of its value, at most ``BINS`` of them. Rows are packed once into
blocks of columns. One pass over the blocks then gives the counts and sums of a whole tree level,
from which the best splits follow, so a round costs as many short jobs as a tree has levels. What
goes to the driver is one histogram a core, whatever the number of rows.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.session import checkpoint_root

BINS = 32  # values of a feature that splits tell apart
BLOCK_ROWS = 1 << 17
ALL_LEFT = 255  # the cut of a node that isn't split: no bin lies above it

# A tree is complete: node i leads to 2i+1 (bin up to the cut) or 2i+2, the last level to the values.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray]  # features, cuts, values
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]  # bins, what is left, row ids, fitted


def binned(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """The bins of rows of feature values, one line for each feature."""
    return np.stack([np.searchsorted(e, x[:, i]) for i, e in enumerate(edges)]).astype(np.uint8)


def places(tree: Tree, bins: np.ndarray, levels: int) -> np.ndarray:
    """Each row's position among the nodes ``levels`` below the root."""
    count = bins.shape[1]
    starts, cuts, flat = tree[0].astype(np.int64) * count, tree[1], bins.ravel()
    node, rows = np.zeros(count, np.int64), np.arange(count)
    for _ in range(levels):
        right = flat.take(starts.take(node) + rows) > cuts.take(node)
        node = 2 * node + 1 + right
    return node - (2 ** levels - 1)


def _depth(tree: Tree) -> int:
    return int(math.log2(len(tree[2])))


class BoostedTrees:
    """A mean and the trees that correct it, each by its values times ``rate``."""

    def __init__(self, edges: list[np.ndarray], mean: float, rate: float, trees: list[Tree]):
        self.edges, self.mean, self.rate, self.trees = edges, mean, rate, trees

    @property
    def getNumTrees(self) -> int:
        """Named and counted as in MLlib's ensembles, where the mean is the first tree."""
        return 1 + len(self.trees)

    def predict(self, x: np.ndarray) -> np.ndarray:
        bins, total = binned(x, self.edges), np.full(len(x), self.mean)
        for tree in self.trees:
            total += self.rate * tree[2][places(tree, bins, _depth(tree))]
        return total

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``prediccion``, read from their vectors ``v``."""
        def predicted(x: pd.Series) -> pd.Series:
            return pd.Series(self.predict(np.stack(x)) if len(x) else [], dtype="float64")

        return rows.withColumn("prediccion", F.pandas_udf(predicted, "double")(vector_to_array("v")))

    def save(self, spark: SparkSession, path: str) -> None:
        state = {"edges": [e.tolist() for e in self.edges], "mean": self.mean, "rate": self.rate,
                 "trees": [[part.tolist() for part in tree] for tree in self.trees]}
        spark.createDataFrame([(json.dumps(state),)], "state string").coalesce(1).write.mode(
            "overwrite").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        state = json.loads(spark.read.schema("state string").json(path).first()["state"])
        return cls([np.array(e, float) for e in state["edges"]], state["mean"], state["rate"],
                   [_tree(*tree) for tree in state["trees"]])


def _tree(features, cuts, values) -> Tree:
    return np.array(features, np.int16), np.array(cuts, np.uint8), np.array(values, np.float64)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _few_values(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The distinct values of each feature in a partition, without those of features with many."""
    found = [np.array([])] * width
    for batch in batches:
        x = _matrix(batch.column("x"), width)
        found = [f if len(f) > BINS else np.union1d(f, x[:, i])[:BINS + 1] for i, f in enumerate(found)]
    yield pa.record_batch({"feature": pa.array(range(width), pa.int32()),
                           "seen": pa.array([f.tolist() for f in found], pa.list_(pa.float64()))})


def bin_edges(rows: DataFrame, width: int) -> list[np.ndarray]:
    """Upper edges of all bins but the last: between all values if they are few, else quantiles."""
    seen = [set() for _ in range(width)]
    for row in rows.select("x").mapInArrow(partial(_few_values, width=width),
                                           "feature int, seen array<double>").collect():
        seen[row["feature"]].update(row["seen"])
    shares = [i / BINS for i in range(1, BINS)]
    many = [i for i, values in enumerate(seen) if len(values) > BINS]
    quantiles = rows.agg(F.lit(0), *[F.percentile_approx(F.col("x")[i], shares) for i in many]).first()[1:]
    few = [np.array(sorted(values)) for values in seen]
    edges = [(values[1:] + values[:-1]) / 2 for values in few]
    for i, found in zip(many, quantiles, strict=True):
        edges[i] = np.unique(found)
    return edges


def _packed(batches: Iterator[pa.RecordBatch], edges: list[np.ndarray], mean: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bins = binned(_matrix(batch.column("x"), len(edges)), edges)
        parts = {"bins": bins, "left": batch.column("label").to_numpy() - mean,
                 "row_id": batch.column("row_id").to_numpy(),
                 "fitted": batch.column("fitted").to_numpy(zero_copy_only=False)}
        yield pa.record_batch({name: pa.array([part.tobytes()], pa.binary()) for name, part in parts.items()})


def _blocks(packed: Iterator, width: int) -> Iterator[Block]:
    """Packed batches joined into blocks of many rows, so that few calls handle them."""
    def joined():
        return tuple(np.concatenate(parts, axis=-1) for parts in zip(*held, strict=True))

    held, count = [], 0
    for row in packed:
        held.append((np.frombuffer(row["bins"], np.uint8).reshape(width, -1), np.frombuffer(row["left"]),
                     np.frombuffer(row["row_id"], np.uint64), np.frombuffer(row["fitted"], bool)))
        count += len(held[-1][1])
        if count >= BLOCK_ROWS:
            yield joined()
            held, count = [], 0
    if held:
        yield joined()


def hashed(row_ids: np.ndarray, seed: int) -> np.ndarray:
    """Evenly spread 64-bit numbers that depend on the rows' ids and ``seed`` alone."""
    x = row_ids + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def drawn(row_ids: np.ndarray, share: float, seed: int) -> np.ndarray:
    """True for about ``share`` of the rows."""
    return hashed(row_ids, seed) < np.uint64(int(share * (2 ** 64 - 2 ** 11)))


def _level(blocks: Iterator[Block], tree: Tree, level: int, chosen: list[int], share: float, seed: int):
    """Counts and sums by feature, node and bin over drawn rows; squared errors of rows held out."""
    size = BINS << level
    total, errors = np.zeros((2, len(chosen), size)), np.zeros(2)
    for bins, left, row_ids, fitted in blocks:
        if level == 0:
            errors += (~fitted).sum(), (left[~fitted] ** 2).sum()
        used = np.flatnonzero(fitted if share >= 1 else fitted & drawn(row_ids, share, seed))
        bins, left = bins[:, used], left[used]
        node = places(tree, bins, level) * BINS
        for i, feature in enumerate(chosen):
            at = node + bins[feature]
            total[0, i] += np.bincount(at, minlength=size)
            total[1, i] += np.bincount(at, left, minlength=size)
    yield total.reshape(2, len(chosen), -1, BINS), errors


def best_splits(total: np.ndarray, least: int, least_whole: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each node the feature's position, the cut and the means on both sides.

    The split taken lowers the squared error most, with ``least`` rows or more on each side. Nodes
    of fewer than ``least_whole`` rows are not split.
    """
    below = total.cumsum(axis=-1)
    whole = below[:, 0, :, -1]
    (n, s), (n_all, s_all) = below[..., :-1], whole[:, None, :, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = s ** 2 / n + (s_all - s) ** 2 / (n_all - n) - s_all ** 2 / n_all
    gain = np.where((n >= least) & (n_all - n >= least), gain, 0.0)
    nodes = np.arange(gain.shape[1])
    best = gain.transpose(1, 0, 2).reshape(len(nodes), -1)
    at = best.argmax(axis=1)
    split = (best[nodes, at] > 1e-12 * np.abs(whole[1])) & (whole[0] >= least_whole)
    feature, cut = np.where(split, at // (BINS - 1), 0), np.where(split, at % (BINS - 1), ALL_LEFT)
    first = np.where(split, below[:, feature, nodes, np.minimum(cut, BINS - 1)], whole)
    sides = np.stack([first, whole - first], axis=-1)
    return feature, cut, sides[1] / np.maximum(sides[0], 1)


def _corrected(block: Block, tree: Tree, rate: float) -> Block:
    bins, left, row_ids, fitted = block
    return bins, left - rate * tree[2][places(tree, bins, _depth(tree))], row_ids, fitted


def _grow(state: RDD, depth: int, chosen: list[int], least: int, share: float, seed: int) -> tuple[Tree, float | None]:
    """One tree for what is left, and the error of held-out rows before it."""
    tree, error = _tree([0] * (2 ** depth - 1), [ALL_LEFT] * (2 ** depth - 1), [0.0] * 2 ** depth), None
    for level in range(depth):
        parts = state.mapPartitions(partial(
            _level, tree=tree, level=level, chosen=chosen, share=share, seed=seed)).collect()
        if level == 0:
            count, squares = sum(errors for _, errors in parts)
            error = math.sqrt(squares / count) if count else None
        feature, cut, means = best_splits(sum(total for total, _ in parts), least)
        nodes = slice(2 ** level - 1, 2 ** (level + 1) - 1)
        tree[0][nodes], tree[1][nodes] = np.array(chosen)[feature], cut
        if (cut == ALL_LEFT).all():
            break
    tree[2][::2 ** (depth - level - 1)] = means.ravel()  # below the last split, rows go left
    return tree, error


def cached_blocks(train: DataFrame, valid: DataFrame | None = None) -> tuple[list[np.ndarray], float, RDD]:
    """Bin edges and mean label of the ``train`` rows, and all rows as cached blocks.

    A block tells how far the labels lie from that mean.
    """
    spark = train.sparkSession
    checkpoint_root(spark)
    rows = train.withColumn("fitted", F.lit(True))
    if valid is not None:
        rows = rows.unionByName(valid.withColumn("fitted", F.lit(False)))
    rows = rows.select("row_id", F.col("label").cast("double"), "fitted", vector_to_array("v").alias("x"))
    fitted = rows.where("fitted")
    width, mean = fitted.agg(F.max(F.size("x")), F.avg("label")).first()
    edges = bin_edges(fitted, width)
    packed = rows.mapInArrow(
        partial(_packed, edges=edges, mean=mean), "bins binary, left binary, row_id binary, fitted binary"
    ).repartition(spark.sparkContext.defaultParallelism)
    return edges, mean, packed.rdd.mapPartitions(partial(_blocks, width=width)).persist(StorageLevel.MEMORY_AND_DISK)


def boost(train: DataFrame, valid: DataFrame | None, rounds: int, patience: int, rate: float, depth: int,
          least: int, share: float, seed: int, stored_every: int) -> tuple[BoostedTrees, int]:
    """Boosted trees for squared loss on rows with ``row_id``, ``v`` and ``label``.

    Every round fits one tree to what the rounds before left unexplained, on a fresh ``share`` of
    the rows and of the features. With ``valid`` rows, the fit ends once ``patience`` rounds bring
    no new lowest error there, and the model is returned as it stood after its best round, with that
    round's number. What rows still lack is cached, and stored every few rounds to keep recovery short.
    """
    edges, mean, state = cached_blocks(train, valid)
    width = len(edges)
    draw, trees, before = random.Random(seed), [], None
    best, best_round = math.inf, 0
    for number in range(1, rounds + 2):  # the last pass only measures
        chosen = sorted(draw.sample(range(width), max(1, round(share * width))))
        tree, error = _grow(state, depth if number <= rounds else 1, chosen, least, share, seed + number)
        if before is not None:
            before.unpersist()
        if trees and error is not None and error < best:
            best, best_round = error, len(trees)
        if number > rounds or len(trees) - best_round >= patience:
            break
        trees.append(tree)
        before, state = state, state.map(partial(_corrected, tree=tree, rate=rate)).persist(
            StorageLevel.MEMORY_AND_DISK)
        if number % stored_every == 0:
            state.checkpoint()
    state.unpersist()
    kept = len(trees) if valid is None else max(best_round, 1)
    return BoostedTrees(edges, mean, rate, trees[:kept]), kept
