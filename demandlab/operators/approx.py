"""Approximate aggregates for capacity planning over the full history.

Sketch-based aggregates merge map-side and keep fixed-size state per group,
so they stay cheap when a single line or province holds a large share of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.25, 0.5, 0.75, 0.95)


def approx_demand_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per line: exact row count and approximate quartiles and 95th percentile.

    ``percentile_approx`` returns actual values whose rank error is at most
    rows / accuracy (0.01 % with the default).
    """
    q = F.percentile_approx("cantidad", list(QUANTILES), accuracy)
    return (clean.where(F.col("linea").isNotNull()).groupBy("linea")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("linea", "rows", *[F.col("q")[i].cast("bigint").alias(f"q{int(p * 100)}")
                                       for i, p in enumerate(QUANTILES)]))


def approx_series_count(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per province: exact rows, approximate distinct series and service days (HyperLogLog++)."""
    series = F.when(F.col("linea").isNotNull() & F.col("municipio").isNotNull(),
                    F.struct("linea", "municipio"))
    return (clean.where(F.col("provincia").isNotNull()).groupBy("provincia")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct(series, rsd).alias("series"),
                 F.approx_count_distinct("fecha", rsd).alias("days")))
