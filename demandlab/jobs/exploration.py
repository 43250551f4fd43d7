"""Exploration and profiling jobs over the clean panel."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from demandlab.jobs.common import clean, ridership
from demandlab.operators import explore
from demandlab.plans.ingest import ingest
from demandlab.session import table_path, work_dir


def ingest_daily_counts(spark: SparkSession, data_dir: str,
                        output_path: str | None = None) -> DataFrame:
    """Store the clean daily panel every exploration job reads, log row counts, return the table."""
    path = output_path or work_dir(spark, "clean_panel")
    counts = ingest(spark, table_path(data_dir, "ridership"), path)
    logging.getLogger(__name__).info("clean panel %s: %s", path, counts)
    schema = clean(spark, data_dir).schema
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.dataset_summary(clean(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.describe_numeric(clean(spark, data_dir))


def monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.monthly_mean(clean(spark, data_dir))


def adaptive_period_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.adaptive_period_mean(clean(spark, data_dir))


def weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.weekday_pattern(clean(spark, data_dir))


def month_weekday_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.month_weekday_heatmap(clean(spark, data_dir))


def municipio_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.municipio_series(clean(spark, data_dir))


def weather_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.weather_demand_series(clean(spark, data_dir))


def top_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.top_lines(clean(spark, data_dir))


def top_municipios(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.top_municipios(clean(spark, data_dir))


def top_lines_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.top_lines_series(clean(spark, data_dir))


def dashboard_timeline(spark: SparkSession, data_dir: str,
                       municipio: str = explore.ALL_MUNICIPIOS) -> DataFrame:
    series = explore.municipio_series(clean(spark, data_dir))
    return explore.dashboard_timeline(series, municipio)


def demand_histogram(spark: SparkSession, data_dir: str,
                     municipio: str = explore.ALL_MUNICIPIOS,
                     date_from=None, date_to=None) -> DataFrame:
    series = explore.municipio_series(clean(spark, data_dir))
    return explore.demand_histogram(series, municipio, date_from, date_to)


def temperature_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.temperature_bands(clean(spark, data_dir))


def rain_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.rain_bands(clean(spark, data_dir))


def weather_band_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.weather_band_demand(clean(spark, data_dir))


def daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.daily_calendar(clean(spark, data_dir))


def distinct_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.distinct_options(ridership(spark, data_dir))


def line_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.line_municipalities(clean(spark, data_dir))


def default_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.default_attributes(clean(spark, data_dir))


def refresh_exploration_views(spark: SparkSession, data_dir: str,
                              output_dir: str | None = None) -> DataFrame:
    """Store the clean panel and every exploration table; one row per stored table."""
    from demandlab.plans.exploration import refresh_views
    from demandlab.session import work_dir
    return refresh_views(spark, ridership(spark, data_dir), output_dir or work_dir(spark, "views"))
