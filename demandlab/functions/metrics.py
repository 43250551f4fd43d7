"""Regression accuracy measures as aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAPE_EPSILON = 1e-6


def regression_metric_columns(y: Column, p: Column) -> list[Column]:
    """n, rmse, mae, r2 and mape of predictions ``p`` against actuals ``y``.

    r2 = 1 - SSE / SST; when SST is 0 it is 1 for a perfect fit, else 0.
    mape divides by |y|, replaced by 1e-6 where |y| < 1e-6, so zero actuals
    inflate it instead of being skipped. All measures are one pass of
    mergeable sums, so they aggregate map-side at any scale.
    """
    err = y - p
    sse = F.sum(err * err)
    n = F.count(F.lit(1))
    sst = F.var_pop(y) * n
    denom = F.when(F.abs(y) < MAPE_EPSILON, F.lit(MAPE_EPSILON)).otherwise(F.abs(y))
    r2 = (F.when(sst > 0, 1 - sse / sst)
          .when(sse == 0, F.lit(1.0))
          .otherwise(F.lit(0.0)))
    return [
        n.alias("n"),
        F.sqrt(sse / n).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        r2.alias("r2"),
        (100 * F.avg(F.abs(err) / denom)).alias("mape"),
    ]
