"""Ordinary least squares on numeric features and one category, from sums by category.

Each batch of rows is reduced to one small matrix of products per category, and Spark adds
those matrices. The category's indicators are eliminated: the numeric coefficients follow from
the variation within categories, and each category's own term from its means. So the driver
solves a system of the numeric features alone, however many rows or categories there are, and
the terms stay a table that joins the rows by the category's name.

Of all solutions with the least squared error the one with the smallest coefficients is taken,
the intercept left out. Rows of a category without training rows get no term.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.session import materialize

RCOND = 1e-12
FEATURES = "xnum"
TERM = "category_term"


def products_by(rows: DataFrame, keys: list[str], label: str = "label") -> DataFrame:
    """Sums of all products of (1, label, features) for each value of ``keys``.

    ``sums`` is the flattened square matrix: its first row holds the row count, the sum of the
    labels and the sums of the features. Rows without a label are left out.
    """
    types = {field.name: field.dataType.simpleString() for field in rows.schema}
    schema = ", ".join(f"`{key}` {types[key]}" for key in keys)

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            groups = batch.select(keys).to_pandas().groupby(keys, sort=False, dropna=False)
            order = np.argsort(groups.ngroup().to_numpy(), kind="stable")
            ends = np.cumsum(groups.size().to_numpy())
            starts, x = np.concatenate([[0], ends[:-1]]), x[order]
            sums = [(part.T @ part).ravel() for part in map(lambda a, b: x[a:b], starts, ends)]
            first = batch.select(keys).take(pa.array(order[starts]))
            yield pa.RecordBatch.from_arrays(
                [*first.columns, pa.array(sums, pa.list_(pa.float64()))], [*keys, "sums"])

    values = F.concat(F.array(F.lit(1.0), F.col(label).cast("double")), FEATURES)
    parts = (rows.where(F.col(label).isNotNull()).select(*keys, values.alias("x"))
             .mapInArrow(reduced, f"{schema}, sums array<double>"))
    return (parts.groupBy(*keys).agg(Summarizer.sum(array_to_vector("sums")).alias("sums"))
            .withColumn("sums", vector_to_array("sums")))


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Products summed over categories: in total, of category sums, and of category means."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sums = batch.column("sums").flatten().to_numpy()
        size = round((len(sums) / batch.num_rows) ** 0.5)
        sums = sums.reshape(-1, size, size)
        means = sums[:, 0] / sums[:, :1, 0]
        total = np.concatenate([sums.sum(axis=0).ravel(), (sums[:, 0].T @ means).ravel(),
                                (means.T @ means).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["sums"])


@dataclass
class LeastSquaresModel:
    """Coefficients of the numeric features, an intercept, and a term for each category."""

    coefficients: list[float]
    intercept: float
    category: str | None = None
    terms: DataFrame | None = None

    def numeric_part(self, features: Column | str = FEATURES) -> Column:
        """What intercept and numeric features predict, as plain generated arithmetic."""
        features = F.col(features) if isinstance(features, str) else features
        total = F.lit(float(self.intercept))
        for i, coefficient in enumerate(self.coefficients):
            total = total + F.lit(float(coefficient)) * features[i]
        return total

    def predict(self, rows: DataFrame, output: str = "prediccion") -> DataFrame:
        """``rows`` with a prediction; they carry ``xnum`` and the category's column."""
        kept = [F.col(name) for name in rows.columns if name != output]
        if self.terms is None:
            return rows.select(*kept, self.numeric_part().alias(output))
        return rows.join(self.terms, self.category, "left").select(
            *kept, (self.numeric_part() + F.coalesce(TERM, F.lit(0.0))).alias(output))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(
            [([float(c) for c in self.coefficients], float(self.intercept), self.category)],
            "coefficients array<double>, intercept double, category string"
        ).coalesce(1).write.mode("overwrite").json(f"{path}/numeric")
        if self.terms is not None:
            self.terms.write.mode("overwrite").parquet(f"{path}/terms")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LeastSquaresModel:
        row = spark.read.schema("coefficients array<double>, intercept double, category string"
                                ).json(f"{path}/numeric").first()
        terms = spark.read.parquet(f"{path}/terms") if row.category else None
        return cls(row.coefficients, row.intercept, row.category, terms)


def solve(total: np.ndarray, sums: np.ndarray, means: np.ndarray) -> tuple[np.ndarray, float]:
    """Numeric coefficients and intercept from the products that ``_spread`` adds up."""
    within = total - sums
    values, axes = np.linalg.eigh(within[2:, 2:])
    known = values > RCOND * max(values.max(initial=0.0), np.finfo(float).tiny)
    free = axes[:, ~known]
    coefficients = axes[:, known] @ ((axes[:, known].T @ within[2:, 1]) / values[known])
    # Directions that never vary within a category can take over a part of the categories' terms.
    apart = means - np.outer(means[0], means[0]) / means[0, 0]
    left = apart[2:, 1] - apart[2:, 2:] @ coefficients
    coefficients = coefficients + free @ np.linalg.solve(
        np.eye(free.shape[1]) + free.T @ apart[2:, 2:] @ free, free.T @ left)
    return coefficients, float((means[0, 1] - means[0, 2:] @ coefficients) / means[0, 0])


def fit_products(products: DataFrame, category: str | None, kept: list[int] | None = None
                 ) -> LeastSquaresModel:
    """Fit from the sums of ``products_by``, on the features at the places ``kept`` alone.

    The other features get the coefficient 0, so models of different feature sets come from one
    pass over the rows and score the same arrays.
    """
    found = (products.select("sums").mapInArrow(_spread, "sums array<double>")
             .select(Summarizer.sum(array_to_vector("sums")).alias("sums"))
             .select(vector_to_array("sums").alias("sums")).first())
    if found is None or not found.sums:
        return LeastSquaresModel([], 0.0)
    size = round((len(found.sums) / 3) ** 0.5)
    places = np.arange(size - 2) if kept is None else np.array(kept, int)
    used = np.concatenate([[0, 1], places + 2])
    chosen, intercept = solve(*np.array(found.sums).reshape(3, size, size)[:, used][:, :, used])
    coefficients = np.zeros(size - 2)
    coefficients[places] = chosen
    model = LeastSquaresModel(coefficients.tolist(), intercept, category)
    if category:
        mean = F.transform(F.slice("sums", 3, size - 2), lambda s: s / F.col("sums")[0])
        model.terms = products.where(F.col(category).isNotNull()).select(
            category, (F.col("sums")[1] / F.col("sums")[0] - model.numeric_part(mean)).alias(TERM))
    return model


def fit_least_squares(rows: DataFrame, category: str | None = None,
                      label: str = "label") -> LeastSquaresModel:
    """Fit on rows with a label; they carry ``xnum`` and, if named, a category's column."""
    table = rows if category else rows.withColumn("_all", F.lit(0))
    return fit_products(materialize(products_by(table, [category or "_all"], label)), category)
