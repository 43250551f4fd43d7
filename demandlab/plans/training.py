"""Train, evaluate and save the demand models; load the saved bundle for scoring.

The feature panel is built, split and preprocessed once, then stored below
the shared checkpoint folder ("prepared"), so every model fit reads stored
columns instead of recomputing windows and percentiles. The bundle folder
holds the fitted preprocessing, the shipped least-squares model and the tree
models (JSON), the metrics table and the metadata record. Scoring jobs load
the bundle; if none exists for the data yet, it is trained first.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlab.functions.metrics import regression_metric_columns
from demandlab.models import trees
from demandlab.models.boosting import BoostedTrees
from demandlab.models.least_squares import LeastSquaresModel, fit_least_squares
from demandlab.operators.preprocess import (
    CATEGORY, DROPPED_COLUMNS, WINSORIZE_COLUMNS, Preprocessing, fit_preprocessing)
from demandlab.operators.ranking import ranked
from demandlab.plans import features as fp
from demandlab.plans.storage import path_exists
from demandlab.session import checkpoint_root, materialize, table_path

LINEAR = "Linear Regression"
FOREST = "Random Forest"
BOOSTING = "Gradient Boosting"
EARLY_STOP = "Boosting Early Stop"
MODEL_DIRS = {LINEAR: "linear", FOREST: "forest", BOOSTING: "boosting", EARLY_STOP: "early_stop"}
SHIPPED_MODEL = LINEAR
# Bumped whenever the stored bundle layout changes, so older bundles are not reused.
BUNDLE_LAYOUT = 10
ROW_COLUMNS = ("fecha", "linea", "municipio", "recibido_en", "split")
PREDICTION_COLUMNS = ROW_COLUMNS + ("cantidad", "prediccion")

METADATA_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("date_col", T.StringType()),
    T.StructField("target_col", T.StringType()),
    T.StructField("requires_history", T.BooleanType()),
    T.StructField("dropped_cols", T.ArrayType(T.StringType())),
    T.StructField("winsorize_cols", T.ArrayType(T.StringType())),
    T.StructField("engine_version", T.StringType()),
    T.StructField("valid_rmse", T.DoubleType()),
    T.StructField("valid_r2", T.DoubleType()),
    T.StructField("training_seconds", T.DoubleType()),
])


def bundle_root(spark: SparkSession, data_dir: str) -> str:
    """Bundle folder for a data folder: keyed by path, size and time of every ridership file."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, "ridership"))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, found = fs.listFiles(path, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    key = "\n".join([*sorted(found), f"layout{BUNDLE_LAYOUT}"])
    digest = hashlib.sha1(key.encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/demandlab/bundles/{digest}"


class Bundle:
    """The stored training outputs for one ridership table."""

    def __init__(self, spark: SparkSession, ridership: DataFrame, root: str):
        self.spark, self.ridership, self.root = spark, ridership, root

    # -- prepared panel and preprocessing -------------------------------------------------
    def prepared(self) -> DataFrame:
        """Feature-panel rows with a split, the compact model inputs and their label."""
        path = f"{self.root}/prepared"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            panel = self.panel().where(F.col("split").isNotNull())
            state = fit_preprocessing(panel.where(F.col("split") == "train"))
            state.save(self.spark, f"{self.root}/preprocessing")
            (state.compact(panel).withColumn("label", F.col("cantidad").cast("double"))
             .withColumn("row_id", F.monotonically_increasing_id())
             .write.mode("overwrite").parquet(path))
        return self.spark.read.parquet(path)

    def vectors(self) -> DataFrame:
        """The prepared rows with the feature vectors that tree models read."""
        return trees.vectors(self.prepared(), self.places(), CATEGORY)

    def places(self) -> DataFrame:
        """Municipalities in the order of their mean count on train rows, as tree models know them."""
        path = f"{self.root}/places"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            means = (self.prepared().where(F.col("split") == "train").where(F.col(CATEGORY).isNotNull())
                     .groupBy(CATEGORY).agg(F.avg("label").alias("mean")))
            (ranked(means, [], ["mean", CATEGORY]).select(CATEGORY, F.col("rank").alias("place"))
             .write.mode("overwrite").parquet(path))
        return self.spark.read.parquet(path)

    def panel(self) -> DataFrame:
        """The stored feature panel with every row's split (null for rows without a date)."""
        path = f"{self.root}/panel"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            fp.tag_splits(fp.build_features(self.ridership)).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def preprocessing(self) -> Preprocessing:
        self.prepared()
        return Preprocessing.load(self.spark, f"{self.root}/preprocessing")

    def train_mean(self) -> float:
        return self.prepared().where(F.col("split") == "train").select(
            F.avg("cantidad")).first()[0]

    # -- models ---------------------------------------------------------------------------
    def _timed(self, fit):
        start = time.perf_counter()
        model = fit()
        return model, time.perf_counter() - start

    def model(self, name: str):
        """Load the named model, fitting and saving it first when absent."""
        path = f"{self.root}/{MODEL_DIRS[name]}"
        if path_exists(self.spark, f"{path}/fit/_SUCCESS"):  # written last
            return self._load(name, path)
        rows = self.prepared() if name == LINEAR else self.vectors()
        train, rounds = rows.where(F.col("split") == "train"), 0
        if name == LINEAR:
            model, seconds = self._timed(lambda: fit_least_squares(train, CATEGORY))
        elif name == EARLY_STOP:
            valid = rows.where(F.col("split") == "valid")
            (model, rounds), seconds = self._timed(lambda: trees.boost_until_flat(train, valid))
        else:
            fit = trees.gradient_boosting if name == BOOSTING else trees.random_forest
            model, seconds = self._timed(lambda: fit(train))
        model.save(self.spark, f"{path}/model")
        self.spark.createDataFrame(
            [(float(seconds), int(rounds))],
            "training_seconds double, best_rounds int").coalesce(1).write.mode(
            "overwrite").json(f"{path}/fit")
        return model

    def _load(self, name: str, path: str):
        if name == LINEAR:
            return LeastSquaresModel.load(self.spark, f"{path}/model")
        return BoostedTrees.load(self.spark, f"{path}/model")

    def fit_info(self, name: str):
        self.model(name)
        return self.spark.read.schema("training_seconds double, best_rounds int").json(
            f"{self.root}/{MODEL_DIRS[name]}/fit").first()

    # -- scoring --------------------------------------------------------------------------
    def score(self, name: str, rows: DataFrame) -> DataFrame:
        """Add ``prediccion`` to rows that carry the compact inputs (``xnum``, ``category``)."""
        model = self.model(name)
        if isinstance(model, LeastSquaresModel):
            return model.predict(rows)
        return model.transform(trees.vectors(rows, self.places(), CATEGORY)).drop("v")

    def predictions(self, name: str) -> DataFrame:
        scored = self.score(name, self.prepared())
        return scored.select(*ROW_COLUMNS, F.col("cantidad").cast("double").alias("cantidad"),
                             F.col("prediccion").cast("double").alias("prediccion"))

    def metrics(self, names=(LINEAR, FOREST, BOOSTING, EARLY_STOP)) -> DataFrame:
        """One row per model and split: n, rmse, mae, r2 and mape."""
        path = f"{self.root}/metrics/{'_'.join(MODEL_DIRS[n] for n in names)}"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            parts = None
            for name in names:
                m = (self.predictions(name).groupBy("split")
                     .agg(*regression_metric_columns(F.col("cantidad"), F.col("prediccion")))
                     .withColumn("model", F.lit(name)))
                parts = m if parts is None else parts.unionByName(m)
            parts.select("model", "split", "n", "rmse", "mae", "r2", "mape").write.mode(
                "overwrite").parquet(path)
        return self.spark.read.parquet(path)

    # -- choice and metadata --------------------------------------------------------------
    def leaderboard(self) -> DataFrame:
        """Models ranked by validation error; the best one becomes the chosen model."""
        board = materialize(rank_models(self.metrics()))
        name = board.where("chosen").first()["model"]
        self.metadata(name)
        self.spark.createDataFrame([(name,)], "model string").coalesce(1).write.mode(
            "overwrite").json(f"{self.root}/chosen")
        return board

    def chosen_model(self) -> str:
        """Name of the model that the last leaderboard chose, ranking the models if none did."""
        path = f"{self.root}/chosen"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            self.leaderboard()
        return self.spark.read.schema("model string").json(path).first()["model"]

    def metadata(self, name: str = SHIPPED_MODEL) -> DataFrame:
        """The metadata record beside a model, written when the model has none yet."""
        path = f"{self.root}/{MODEL_DIRS[name]}/metadata"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            valid = self.metrics((name,)).where(F.col("split") == "valid").first()
            info = self.fit_info(name)
            row = (name, "fecha", "cantidad", False, list(DROPPED_COLUMNS),
                   list(WINSORIZE_COLUMNS), self.spark.version,
                   float(valid["rmse"]) if valid else None, float(valid["r2"]) if valid else None,
                   float(info["training_seconds"]))
            self.spark.createDataFrame([row], METADATA_SCHEMA).coalesce(1).write.mode(
                "overwrite").json(path)
        meta = self.spark.read.schema(METADATA_SCHEMA).json(path)
        return meta.withColumn("model_name", F.coalesce("model_name", F.lit(SHIPPED_MODEL)))

    # -- tuning ---------------------------------------------------------------------------
    def search(self) -> DataFrame:
        """Cross-validated random search over forest settings (stored once per bundle)."""
        from demandlab.plans import tuning
        path = f"{self.root}/search"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            train = self.vectors().where(F.col("split") == "train")
            tuning.cross_validate(train, tuning.draw_settings()).write.mode(
                "overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def tuned(self) -> DataFrame:
        """Every prepared row scored by the refit rank-1 forest, with out-of-bag values."""
        import json

        from demandlab.plans import tuning
        path = f"{self.root}/tuned"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            best = self.search().where(F.col("rank") == 1).first()["setting"]
            prepared = self.vectors()
            forest = tuning.BaggedForest(json.loads(best)).fit(
                prepared.where(F.col("split") == "train"))
            (forest.score(prepared).select("row_id", *ROW_COLUMNS, "cantidad", "label",
                                           "prediccion", "oob")
             .write.mode("overwrite").parquet(path))
        return self.spark.read.parquet(path)

    def tuned_metrics(self) -> DataFrame:
        return (self.tuned().groupBy("split")
                .agg(*regression_metric_columns(F.col("label"), F.col("prediccion"))))


def open_bundle(spark: SparkSession, ridership: DataFrame, data_dir: str) -> Bundle:
    return Bundle(spark, ridership, bundle_root(spark, data_dir))


def rank_models(metrics: DataFrame) -> DataFrame:
    """Validation errors of each model with its place by RMSE; unknown errors come last."""
    rmse = F.when(~F.isnan("rmse"), F.col("rmse"))
    order = Window.orderBy(rmse.asc_nulls_last(), "model")  # one row for each model
    return (metrics.where(F.col("split") == "valid")
            .withColumn("position", F.row_number().over(order))
            .select("model", "position", "rmse", "mae", "r2", "mape",
                    (F.col("position") == 1).alias("chosen")))


def fit_diagnosis(metrics: DataFrame) -> DataFrame:
    """Over/under-fitting verdict per model from its train and validation RMSE gap."""
    wide = (metrics.groupBy("model").pivot("split", ["train", "valid"])
            .agg(F.first("rmse").alias("rmse"), F.first("r2").alias("r2")))
    d = F.col("train_rmse") - F.col("valid_rmse")
    verdict = (F.when(d < -500, "severe_overfit").when(d < 0, "moderate_overfit")
               .when(d < 200, "balanced").when(d < 500, "slight_underfit")
               .otherwise("severe_underfit"))
    return wide.select("model", "train_rmse", "valid_rmse", d.alias("rmse_gap"),
                       (F.col("valid_r2") - F.col("train_r2")).alias("r2_gap"),
                       verdict.alias("verdict"))
