"""Feature-panel, split, encoder and preprocessing jobs.

The feature panel, its split and the fitted preprocessing are stored once for each ridership table,
in the bundle that training and scoring read too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.functions.metrics import regression_metric_columns
from demandlab.jobs.common import clean, ridership
from demandlab.operators import encoders, series
from demandlab.operators import preprocess as pre
from demandlab.operators.ranking import ranked
from demandlab.plans import features as fp
from demandlab.plans.training import Bundle, open_bundle


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.lag_features(clean(spark, data_dir))


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.rolling_means(clean(spark, data_dir))


def _bundle(spark: SparkSession, data_dir: str) -> Bundle:
    return open_bundle(spark, ridership(spark, data_dir), data_dir)


def tagged_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature panel with its split column."""
    return _bundle(spark, data_dir).panel()


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagged_panel(spark, data_dir).where(F.col("split") == "train")


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feature panel for training and return the stored table."""
    return tagged_panel(spark, data_dir).drop("split")


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feature panel with every row's split for later jobs; return the size of each split."""
    return fp.split_summary(tagged_panel(spark, data_dir))


def profile_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoders.profile_stats(train_rows(spark, data_dir))


def profile_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = profile_stats(spark, data_dir)
    return encoders.profile_encode(tagged_panel(spark, data_dir), profiles).select(
        *encoders.PROFILE_ENCODE_COLUMNS)


def weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoders.weather_sensitivity(train_rows(spark, data_dir))


def weather_impact_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    sensitivity = weather_sensitivity(spark, data_dir)
    return encoders.weather_impact_encode(tagged_panel(spark, data_dir), sensitivity).select(
        *encoders.WEATHER_IMPACT_COLUMNS)


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoders.seasonal_index(train_rows(spark, data_dir))


def seasonality_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    index = seasonal_index(spark, data_dir)
    return encoders.seasonality_encode(tagged_panel(spark, data_dir), index).select(
        *encoders.SEASONALITY_COLUMNS)


def profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    train = train_rows(spark, data_dir)
    return encoders.profile_coverage(encoders.profile_stats(train),
                                     encoders.weather_sensitivity(train),
                                     encoders.seasonal_index(train), train)


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per split of the train weekday profile used as the prediction."""
    panel = tagged_panel(spark, data_dir).where(F.col("split").isNotNull())
    judged = encoders.weekday_mean(panel, panel.where(F.col("split") == "train"))
    y = F.col("cantidad").cast("double")
    return judged.groupBy("split").agg(*regression_metric_columns(y, F.col("expected")))


def fitted_preprocessing(spark: SparkSession, data_dir: str) -> tuple[DataFrame, pre.Preprocessing]:
    """Rows with a split, and all stages fitted on the train rows and stored for scoring."""
    bundle = _bundle(spark, data_dir)
    return bundle.panel().where(F.col("split").isNotNull()), bundle.preprocessing()


def winsorize_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    bounds = pre.fit_clip_bounds(train_rows(spark, data_dir))
    return pre.apply_clip(tagged_panel(spark, data_dir), bounds).select(
        "fecha", "linea", "municipio", "recibido_en", "split", *pre.WINSORIZE_COLUMNS)


def _numeric_stages(train: DataFrame) -> pre.Preprocessing:
    """Clip bounds and medians, the stages before scaling."""
    bounds = pre.fit_clip_bounds(train)
    return pre.Preprocessing(clip_bounds=bounds, medians=pre.fit_medians(pre.apply_clip(train, bounds)))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    medians = _numeric_stages(train_rows(spark, data_dir)).medians
    rows = [(c, i + 1, medians[c], medians[c] is None) for i, c in enumerate(pre.NUMERIC_FEATURES)]
    return spark.createDataFrame(rows, "feature string, position int, median double, dropped boolean")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    found = pre.fit_mode(train_rows(spark, data_dir))
    return spark.createDataFrame([(pre.CATEGORICAL_FEATURE, *found)],
                                 "feature string, fill_value string, rows_filled bigint")


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    train = train_rows(spark, data_dir)
    state = _numeric_stages(train)
    ranges = pre.fit_ranges(state.fill(train), state.kept_features)
    return spark.createDataFrame([(c, *ranges[c]) for c in state.kept_features],
                                 "feature string, min double, max double, scale double")


def one_hot_municipio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipalities of the train rows in order; filling missing ones adds no further name."""
    names = train_rows(spark, data_dir).select("municipio").where("municipio is not null").distinct()
    return ranked(names, [], ["municipio"]).select("municipio", F.col("rank").cast("int").alias("position"))


def preprocess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every stage on training rows, save the stages for scoring, and apply them to all rows."""
    panel, state = fitted_preprocessing(spark, data_dir)
    return state.apply(panel).select(
        "fecha", "linea", "municipio", "recibido_en", "split", "features",
        F.col("cantidad").cast("double").alias("label"))
