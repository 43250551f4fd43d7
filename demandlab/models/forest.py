"""Random forests, grown from histograms of rows that stay cached where they lie.

All trees grow together, level by level. A pass over the rows gives each task's counts and sums for
many trees; Spark adds them up by tree, and each tree's splits are found where its sums meet. Only
the splits go to the driver, so its work depends on the number of nodes, not of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from operator import add

import numpy as np
from pyspark.sql import DataFrame

from demandlab.models.boosting import (
    ALL_LEFT, BINS, Block, BoostedTrees, Tree, best_splits, cached_blocks, hashed, places)

HELD_BYTES = 1 << 27  # of the sums that a task holds at a time
# How often a bootstrap sample holds a row, for the first 16 bits of the row's hash: a Poisson draw.
COPIES = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]),
                         (np.arange(1 << 16) + 0.5) / (1 << 16), side="right").astype(np.float64)


def copies(row_ids: np.ndarray, seed: int) -> np.ndarray:
    """How often each row is in the bootstrap sample of ``seed``."""
    return COPIES.take((hashed(row_ids, seed) >> np.uint64(48)).astype(np.int64))


def _sums(blocks: Iterator[Block], trees: dict[int, Tree], level: int, seed: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each tree's counts and sums by feature, node and bin over its bootstrap sample."""
    size, held = BINS << level, {}
    for bins, left, row_ids, _ in blocks:
        for number, tree in trees.items():
            if number not in held:
                held[number] = np.zeros((2, len(bins), size))
            weight = copies(row_ids, seed + number)
            used = np.flatnonzero(weight)
            mine, weight = bins.take(used, axis=1), weight.take(used)
            value = weight * left.take(used)
            node = places(tree, mine, level) * BINS
            for i, feature in enumerate(mine):
                at = node + feature
                held[number][0, i] += np.bincount(at, weight, size)
                held[number][1, i] += np.bincount(at, value, size)
    for number, total in held.items():
        yield number, total.reshape(2, -1, 1 << level, BINS)


def grow_forest(train: DataFrame, count: int, depth: int, least_whole: int, seed: int) -> BoostedTrees:
    """``count`` trees on bootstrap samples of rows with ``row_id``, ``v`` and ``label``.

    Every feature is tried at each split, and nodes of fewer than ``least_whole`` rows are not
    split. The trees tell how labels differ from their mean, and the forest takes their average.
    """
    edges, mean, blocks = cached_blocks(train)
    trees = [(np.zeros(2 ** depth - 1, np.int16), np.full(2 ** depth - 1, ALL_LEFT, np.uint8), np.zeros(2 ** depth))
             for _ in range(count)]
    for level in range(depth):
        at_once = max(1, HELD_BYTES // (16 * len(edges) * (BINS << level)))
        nodes, split = slice(2 ** level - 1, 2 ** (level + 1) - 1), False
        for first in range(0, count, at_once):
            grown = dict(list(enumerate(trees))[first:first + at_once])
            splits = (blocks.mapPartitions(partial(_sums, trees=grown, level=level, seed=seed)).reduceByKey(add)
                      .mapValues(partial(best_splits, least=1, least_whole=least_whole)).collect())
            for number, (feature, cut, means) in splits:
                features, cuts, values = trees[number]
                features[nodes], cuts[nodes] = feature, cut
                split = split or (cut != ALL_LEFT).any()
                # Rows go left below a node that isn't split, so its value is passed on there.
                values[::2 ** (depth - level - 1)] = means.ravel()
        if not split:
            break
    blocks.unpersist()
    return BoostedTrees(edges, mean, 1 / count, trees)
