"""Ranges around forecasts, from the errors that the model made on validation days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlab.operators.ranking import quantiles
from demandlab.operators.series import keyed_rows
from demandlab.session import materialize

SHARES = {"below": 0.1, "above": 0.9}
LEAST_ERRORS = 30
GRAINS = {"series": ["linea", "municipio"], "municipio": ["municipio"], "all": []}


def error_ranges(predictions: DataFrame, shares=None) -> dict[str, DataFrame]:
    """Quantiles of the validation errors of each series, of each municipality, and of all."""
    errors = materialize(predictions.where("split = 'valid'").select(
        "linea", "municipio", (F.col("cantidad") - F.col("prediccion")).alias("error")))
    keyed = {"series": keyed_rows(errors), "municipio": errors.where("municipio is not null"), "all": errors}
    return {grain: materialize(quantiles(keyed[grain], keys, "error", shares or SHARES))
            for grain, keys in GRAINS.items()}


def with_range(forecast: DataFrame, ranges: dict[str, DataFrame], least: int = LEAST_ERRORS) -> DataFrame:
    """``forecast`` with low and high, the grain of the errors used and their number.

    A grain is used if it has ``least`` errors; the errors of all rows serve for the rest.
    """
    found, rows = [], forecast
    for grain, keys in GRAINS.items():
        table = ranges[grain].select(*keys, F.struct(
            F.lit(grain).alias("grain"), "rows", "below", "above").alias(f"_{grain}"))
        if keys:
            rows = rows.join(table.where(F.col(f"_{grain}.rows") >= least), keys, "left")
            found.append(F.col(f"_{grain}"))
        else:
            found.append(table.select(f"_{grain}").scalar())
    return (rows.withColumn("_range", F.coalesce(*found)).select(
        *forecast.columns, (F.col("prediccion") + F.col("_range.below")).alias("low"),
        (F.col("prediccion") + F.col("_range.above")).alias("high"),
        F.col("_range.grain").alias("grain"), F.col("_range.rows").alias("errors")))


def coverage(predictions: DataFrame, ranges: dict[str, DataFrame]) -> DataFrame:
    """Share of test counts that lie inside the range around their prediction."""
    inside = F.col("cantidad").between(F.col("low"), F.col("high"))
    return with_range(predictions.where("split = 'test'"), ranges).agg(
        F.count(F.lit(1)).alias("counts"), F.avg(inside.cast("double")).alias("inside"))
