"""One small ridge regression for every line and municipality.

Each series' rows are reduced to sums of products, which Spark adds up by series; the models of
many series are then solved at once in every task. Nothing but a series' own sums reaches its
model, and no step collects a series.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlab.models.least_squares import products_by
from demandlab.operators.encoders import weekday_mean
from demandlab.operators.series import SERIES_KEY, keyed_rows

SERIES_FEATURES = ("tmax", "tmin", "precip", "viento", "is_feriado", "is_weekend",
                   "mes_sin", "mes_cos", "dia_sin", "dia_cos")


def _features() -> F.Column:
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in SERIES_FEATURES])


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Intercept and weights with the least squared error plus squared weights."""
    size = len(SERIES_FEATURES) + 2
    for batch in batches:
        sums = batch.column("sums").flatten().to_numpy().reshape(-1, size, size)
        rows = sums[:, 0, 0]
        means = sums[:, 0] / rows[:, None]
        spread = sums - rows[:, None, None] * means[:, :, None] * means[:, None, :]
        weights = np.linalg.solve(spread[:, 2:, 2:] + np.eye(size - 2), spread[:, 2:, 1:2])[:, :, 0]
        intercept = means[:, 1] - (means[:, 2:] * weights).sum(axis=1)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(k) for k in SERIES_KEY), pa.array(rows.astype(np.int64)),
             pa.array(intercept), pa.array(list(weights), pa.list_(pa.float64()))],
            [*SERIES_KEY, "train_rows", "intercept", "weights"])


def fit_series_models(train: DataFrame) -> DataFrame:
    """linea, municipio, train_rows, intercept and weights (in order of ``SERIES_FEATURES``)."""
    rows = keyed_rows(train).withColumn("xnum", _features())
    return products_by(rows, list(SERIES_KEY), "cantidad").mapInArrow(
        _solved, "linea string, municipio string, train_rows bigint, intercept double, "
                 "weights array<double>")


def predict_series(rows: DataFrame, models: DataFrame, output: str = "prediccion") -> DataFrame:
    """``rows`` with their own series' prediction; null for a series without a model."""
    parts = F.zip_with("weights", _features(), lambda w, x: w * x)
    value = F.col("intercept") + F.aggregate(parts, F.lit(0.0), lambda total, part: total + part)
    return (rows.join(models.drop("train_rows"), list(SERIES_KEY), "left")
            .withColumn(output, value).drop("intercept", "weights"))


def compare_series(models: DataFrame, train: DataFrame, valid: DataFrame) -> DataFrame:
    """Validation error of each series' model beside that of its weekday mean."""
    judged = weekday_mean(predict_series(keyed_rows(valid), models), train)
    rmse = lambda column: F.sqrt(F.avg((F.col("cantidad") - F.col(column)) ** 2))
    errors = judged.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("valid_rows"), rmse("prediccion").alias("valid_rmse"),
        rmse("expected").alias("baseline_rmse"))
    return models.join(errors, list(SERIES_KEY), "left").select(
        *SERIES_KEY, "train_rows", F.coalesce("valid_rows", F.lit(0)).alias("valid_rows"),
        "valid_rmse", "baseline_rmse", (F.col("valid_rmse") < F.col("baseline_rmse")).alias("better"))
