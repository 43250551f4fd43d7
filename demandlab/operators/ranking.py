"""Exact ranks and quantiles of groups too large for one task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlab.session import materialize


def ranked(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``rows`` with their 0-based ``rank`` within ``keys`` by ``order`` (nulls first).

    Rows are range-partitioned and sorted, numbered inside each partition, and each group's
    partitions get an offset from their row counts. So a group is spread over tasks like any
    other rows, and only one count for each group and partition is ever ranked in a window.
    Equal rows are told apart by an arbitrary number, so they split too.
    """
    sort = [*keys, *order, "_tie"]
    numbered = materialize(
        rows.withColumn("_tie", F.xxhash64(F.monotonically_increasing_id()))
        .repartitionByRange(*sort).sortWithinPartitions(*sort).drop("_tie")
        .withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)  # the partition's number; the rest counts its rows
    blocks = (numbered.groupBy(*keys, part.alias("_part"))
              .agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows")))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_part").alias("_of"), (
        F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_offset"))
    same = [part == F.col("_of"), *[F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]]
    return numbered.join(offsets, same).select(
        *rows.columns, (F.col("_at") + F.col("_offset")).alias("rank"))


def quantiles(rows: DataFrame, keys: list[str], value: str, shares: dict[str, float]) -> DataFrame:
    """``keys``, ``rows`` and one exact quantile column for each name in ``shares``.

    Between two values a quantile is interpolated at position share * (rows - 1).
    """
    rows = rows.select(*keys, value, F.lit(0).alias("all"))
    groups = [*keys, "all"]  # one group without keys
    sizes = rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("rows"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in groups]
    placed = ranked(rows, groups, [value]).join(
        sizes.select("rows", *[F.col(k).alias(f"_{k}") for k in groups]), same)
    found = []
    for name, share in shares.items():
        place = share * (F.col("rows") - 1)
        weight = 1 - F.abs(place - F.col("rank"))  # of the two ranks around the place
        found.append(F.sum(F.when(weight > 0, weight * F.col(value))).alias(name))
    return placed.groupBy(*keys, "rows").agg(*found)
