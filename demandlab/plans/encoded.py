"""Linear models with the historical encoders as optional feature stages.

Encoders are fitted on training rows and stored, so new rows get the same features. All feature
sets are trained from one pass over the rows: their sums of products are parts of one matrix.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.functions.metrics import regression_metric_columns
from demandlab.models.least_squares import LeastSquaresModel, fit_products, products_by
from demandlab.operators import encoders
from demandlab.operators.preprocess import (
    CATEGORY, NUMERIC_FEATURES, Preprocessing, fit_preprocessing)
from demandlab.session import materialize


@dataclass(frozen=True)
class Encoder:
    """A fitted table, how it joins the rows, and the features that it brings."""

    features: tuple[str, ...]
    fit: Callable[[DataFrame], DataFrame]
    attach: Callable[[DataFrame, DataFrame], DataFrame]


ENCODERS = {
    "profiles": Encoder(("mean", "std", "median", "min", "max", "count", "lm_mean", "lm_std",
                         "lm_median", "ld_mean", "ld_std", "md_mean", "md_std", "volatility",
                         "normalized_demand"), encoders.profile_stats, encoders.profile_encode),
    "weather": Encoder(("rain_sensitivity", "rain_impact", "temp_sensitivity", "adjusted_rain",
                        "adjusted_temp"), encoders.weather_sensitivity, encoders.weather_impact_encode),
    "seasonality": Encoder(("seasonal_factor",), encoders.seasonal_index, encoders.seasonality_encode),
}
FEATURE_SETS = {"base": (), **{name: (name,) for name in ENCODERS}, "all": tuple(ENCODERS)}


def encode(rows: DataFrame, path: str, names=tuple(ENCODERS)) -> DataFrame:
    """``rows`` (feature-panel columns) with the features of the encoders stored below ``path``."""
    for name in names:
        table = rows.sparkSession.read.parquet(f"{path}/encoders/{name}")
        rows = ENCODERS[name].attach(rows, table)
        rows = rows.withColumns({c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
                                 for c in ENCODERS[name].features})
    return rows


def train_encoded_models(panel: DataFrame, path: str) -> DataFrame:
    """Fit every feature set on the train rows of ``panel``, save it, and measure all splits.

    ``path`` gets the encoders, the preprocessing stages and one model for each feature set.
    """
    spark = panel.sparkSession
    train = panel.where(F.col("split") == "train")
    for name, encoder in ENCODERS.items():
        encoder.fit(train).write.mode("overwrite").parquet(f"{path}/encoders/{name}")
    encoded = materialize(encode(panel, path))
    added = [c for encoder in ENCODERS.values() for c in encoder.features]
    state = fit_preprocessing(encoded.where(F.col("split") == "train"), (*NUMERIC_FEATURES, *added))
    state.save(spark, f"{path}/preprocessing")
    rows = state.compact(encoded).select(
        "split", CATEGORY, "xnum", F.col("cantidad").cast("double").alias("label"))
    products = materialize(products_by(rows.where(F.col("split") == "train"), [CATEGORY]))
    for feature_set, names in FEATURE_SETS.items():
        left_out = {c for name in ENCODERS if name not in names for c in ENCODERS[name].features}
        kept = [i for i, c in enumerate(state.kept_features) if c not in left_out]
        fit_products(products, CATEGORY, kept).save(spark, f"{path}/models/{feature_set}")
        rows = LeastSquaresModel.load(spark, f"{path}/models/{feature_set}").predict(rows, feature_set)
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("feature_set"), F.col(name).alias("guess"))
                               for name in FEATURE_SETS]))
    return (rows.select("split", "label", each.alias("of")).groupBy("of.feature_set", "split")
            .agg(*regression_metric_columns(F.col("label"), F.col("of.guess"))))


def score_encoded(rows: DataFrame, path: str, feature_set: str = "all") -> DataFrame:
    """Predict new feature-panel rows with a saved feature set and its encoders."""
    spark = rows.sparkSession
    state = Preprocessing.load(spark, f"{path}/preprocessing")
    model = LeastSquaresModel.load(spark, f"{path}/models/{feature_set}")
    return model.predict(state.compact(encode(rows, path))).drop("xnum", CATEGORY)
