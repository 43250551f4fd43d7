"""Model training, diagnosis and scoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.jobs import forecast as forecast_jobs
from demandlab.jobs import quality
from demandlab.jobs.common import clean, ridership
from demandlab.models import series_ridge
from demandlab.operators import explore, recovery
from demandlab.operators import forecast as fc
from demandlab.operators.cleaning import WEATHER_COLUMNS, all_present, with_service_day
from demandlab.operators.series import keyed_rows
from demandlab.plans import backtest, encoded, intervals, scoring, training
from demandlab.session import work_dir


def bundle(spark: SparkSession, data_dir: str) -> training.Bundle:
    return training.open_bundle(spark, ridership(spark, data_dir), data_dir)


def train_demand_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all four models on the train split and report metrics on every split.

    The metadata record of the shipped model is written beside it.
    """
    trained = bundle(spark, data_dir)
    metrics = trained.metrics()
    trained.metadata()
    return metrics


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models by validation error; the first is stored as the one that scoring jobs may load."""
    return bundle(spark, data_dir).leaderboard()


def _named(trained: training.Bundle, model: str | None) -> str:
    """The given model's name, or the chosen model's for None."""
    return trained.chosen_model() if model is None else model


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return bundle(spark, data_dir).predictions(training.LINEAR)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return bundle(spark, data_dir).predictions(training.FOREST)


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    return bundle(spark, data_dir).predictions(training.BOOSTING)


def boosting_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    b = bundle(spark, data_dir)
    rounds = int(b.fit_info(training.EARLY_STOP)["best_rounds"])
    return b.predictions(training.EARLY_STOP).withColumn("best_rounds", F.lit(rounds))


def fit_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.fit_diagnosis(bundle(spark, data_dir).metrics())


def model_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return bundle(spark, data_dir).metadata()


def score_batch(spark: SparkSession, data_dir: str,
                model: str | None = training.SHIPPED_MODEL) -> DataFrame:
    """Score all test rows with a saved model: the shipped, a named or (None) the chosen one."""
    trained = bundle(spark, data_dir)
    return scoring.score_batch(trained, model=_named(trained, model))


def score_scenarios(spark: SparkSession, data_dir: str,
                    model: str | None = training.SHIPPED_MODEL) -> DataFrame:
    """Predict every what-if scenario with a saved model, named as for ``score_batch``."""
    trained = bundle(spark, data_dir)
    conformed = forecast_jobs.conform_scenario_rows(spark, data_dir)
    return scoring.score_scenarios(trained, conformed, _named(trained, model))


def holdout_spot_check(spark: SparkSession, data_dir: str, n: int = 1, seed: int = 42) -> DataFrame:
    return scoring.holdout_spot_check(bundle(spark, data_dir), n, seed)


def forecast_line_range(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                        model: str | None = training.SHIPPED_MODEL) -> DataFrame:
    """The whole forecast job; writes statuses, the forecast and its totals, returns the forecast.

    Outputs go to ``output_dir`` (default: a fresh folder under the checkpoint root):
    ``request_status``, ``forecast``, ``daily_totals`` and ``request_totals``.
    """
    out = output_dir or work_dir(spark, "forecast")
    panel = clean(spark, data_dir)
    forecast_jobs.validated_requests(spark, data_dir, panel).write.mode("overwrite").parquet(
        f"{out}/request_status")
    grid = forecast_jobs.weather_grid(spark, data_dir, panel=panel)
    trained = bundle(spark, data_dir)
    predicted = scoring.forecast_rows(trained, grid, _named(trained, model))
    predicted.write.mode("overwrite").parquet(f"{out}/forecast")
    stored = spark.read.parquet(f"{out}/forecast")
    fc.forecast_daily_totals(stored).write.mode("overwrite").parquet(f"{out}/daily_totals")
    fc.forecast_total(stored).write.mode("overwrite").parquet(f"{out}/request_totals")
    return stored


def network_forecast(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                     model: str | None = training.SHIPPED_MODEL) -> DataFrame:
    """Forecast every line and municipality for the next 16 days; returns the stored forecast.

    ``output_dir`` (default: a fresh folder under the checkpoint root) gets ``forecast`` and
    ``line_totals``, the predicted passengers of each line and day.
    """
    out = output_dir or work_dir(spark, "network")
    panel, raw = clean(spark, data_dir), ridership(spark, data_dir)
    past = keyed_rows(with_service_day(raw.where(all_present(raw, WEATHER_COLUMNS))))
    grid = fc.network_grid(panel, explore.default_attributes(panel), past.where("fecha is not null"))
    located = fc.attach_weather(grid, forecast_jobs.centroids(spark, data_dir, panel),
                                forecast_jobs.parse_weather_payloads(spark, data_dir),
                                fc.last_service_day(panel))
    trained = bundle(spark, data_dir)
    scoring.network_rows(trained, located, _named(trained, model)).write.mode("overwrite").parquet(
        f"{out}/forecast")
    stored = spark.read.parquet(f"{out}/forecast")
    (stored.groupBy("linea", "fecha").agg(F.sum("prediccion").alias("total"))
     .write.mode("overwrite").parquet(f"{out}/line_totals"))
    return stored


def forecast_intervals(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The network forecast with a range around every prediction.

    ``output_dir`` (default: a fresh folder under the checkpoint root) gets ``coverage``, the share
    of test counts that ranges built the same way contain.
    """
    out = output_dir or work_dir(spark, "intervals")
    predictions = bundle(spark, data_dir).predictions(training.LINEAR)
    ranges = intervals.error_ranges(predictions)
    intervals.coverage(predictions, ranges).write.mode("overwrite").parquet(f"{out}/coverage")
    return intervals.with_range(network_forecast(spark, data_dir, out).select(
        "linea", "municipio", "fecha", "prediccion"), ranges)


def shadow_forecast(spark: SparkSession, data_dir: str, challenger: str = training.FOREST) -> DataFrame:
    """Forecast all valid requests with the shipped model and with another saved one."""
    return scoring.shadow_rows(bundle(spark, data_dir), forecast_jobs.weather_grid(spark, data_dir), challenger)


def weather_fetch_plan(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Weather requests still to be made before the next training and nightly forecast.

    ``output_dir`` (default: a fresh folder under the checkpoint root) gets ``requests`` and
    ``unknown_places``, the municipalities that a geocoder still has to find.
    """
    out = output_dir or work_dir(spark, "weather_plan")
    panel = clean(spark, data_dir)
    centroids = forecast_jobs.centroids(spark, data_dir, panel)
    lacking = " or ".join(f"{c} is null" for c in WEATHER_COLUMNS)
    series_day = ("linea", "municipio", "fecha")
    gaps = (quality.recover_missing_weather(spark, data_dir, f"{out}/recovered").where(lacking)
            .select(*series_day, F.lit("archive").alias("fuente")).unionByName(
                network_forecast(spark, data_dir, f"{out}/network").where(lacking)
                .select(*series_day, F.lit("forecast").alias("fuente"))))
    places = recovery.series_places(explore.default_attributes(panel), centroids)
    recovery.weather_requests(gaps, places).write.mode("overwrite").parquet(f"{out}/requests")
    (centroids.where("lat is null or lon is null").select("municipio", "provincia")
     .write.mode("overwrite").parquet(f"{out}/unknown_places"))
    return spark.read.parquet(f"{out}/requests").select(
        "lat", "lon", "fuente", "fecha_desde", "fecha_hasta", "days", "waiting")


def series_models(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fit and store a small model for each series; compare each with its weekday mean."""
    out = output_dir or work_dir(spark, "series_models")
    panel = bundle(spark, data_dir).panel()
    train = panel.where(F.col("split") == "train")
    series_ridge.fit_series_models(train).write.mode("overwrite").parquet(out)
    return series_ridge.compare_series(spark.read.parquet(out), train,
                                       panel.where(F.col("split") == "valid"))


def train_encoded_models(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train the linear model with and without the encoders, save all, and measure each."""
    panel = bundle(spark, data_dir).panel().where("split is not null")
    return encoded.train_encoded_models(panel, output_dir or work_dir(spark, "encoded_models"))


def backtest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the forecasts that twelve past month ends would have seen."""
    return backtest.backtest(bundle(spark, data_dir).panel())


def random_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random search with chronological 3-fold CV; the rank-1 setting is refit and scored."""
    b = bundle(spark, data_dir)
    b.tuned()
    return b.search()


def oob_score(spark: SparkSession, data_dir: str) -> DataFrame:
    from demandlab.plans import tuning
    return tuning.oob_score(bundle(spark, data_dir).tuned())


def tuning_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    from demandlab.plans import tuning
    b = bundle(spark, data_dir)
    before = b.metrics((training.FOREST,))
    return tuning.tuning_comparison(before, b.tuned_metrics())


def tuning_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    from demandlab.plans import tuning
    return tuning.tuning_verdicts(tuning_comparison(spark, data_dir))
