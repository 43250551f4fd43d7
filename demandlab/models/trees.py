"""Tree ensembles with the project's settings, and boosting that stops by itself."""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlab.models.boosting import BINS, BoostedTrees, boost
from demandlab.models.forest import grow_forest

SEED = 42


def digits(place: Column, count: int) -> list[Column]:
    """``place`` (below ``count``) as numbers below ``BINS``, the coarsest first."""
    found = []
    while count > BINS:
        step = math.ceil(count / BINS)
        found.append(F.floor(place / step))
        place, count = place % step, step
    return [*found, place]


def vectors(rows: DataFrame, places: DataFrame, category: str, output: str = "v") -> DataFrame:
    """``rows`` with the vectors that trees read: ``xnum``, then the category's place in ``places``.

    Places are ordered by the training rows' mean label, which is how a tree sorts the values of a
    category. They are told in a few numbers with at most ``BINS`` values each, so splits can
    separate any value, and a fit's work doesn't grow with their number. Values without a place get
    the middle one.
    """
    count = max(places.count(), 1)
    place = F.coalesce("place", F.lit(count // 2))
    told = F.array(*[part.cast("double") for part in digits(place, count)])
    return rows.join(places, category, "left").select(
        *rows.columns, array_to_vector(F.concat("xnum", told)).alias(output))


def random_forest(train: DataFrame) -> BoostedTrees:
    """100 bootstrapped trees, depth <= 10, 10 rows to split a node, every feature tried at each split."""
    return grow_forest(train, count=100, depth=10, least_whole=10, seed=SEED)


def gradient_boosting(train: DataFrame) -> BoostedTrees:
    """100 rounds of depth-3 trees, learning rate 0.1, squared loss, on all rows and features."""
    return boost(train, None, rounds=100, patience=100, rate=0.1, depth=3, least=1, share=1.0,
                 seed=SEED, stored_every=50)[0]


def boost_until_flat(train: DataFrame, valid: DataFrame, rounds: int = 500, patience: int = 50,
                     rate: float = 0.01, depth: int = 8, least: int = 3, share: float = 0.7,
                     seed: int = SEED, stored_every: int = 50) -> tuple[BoostedTrees, int]:
    """Boosted trees that stop once ``patience`` rounds bring no new lowest validation error.

    Returns the model as it stood after its best round, and that round's number.
    """
    return boost(train, valid, rounds, patience, rate, depth, least, share, seed, stored_every)
