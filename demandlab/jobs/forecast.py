"""Forecast-request, geocoding, weather and forecast-report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.jobs.common import clean
from demandlab.operators import explore
from demandlab.operators import forecast as fc
from demandlab.sources import payloads
from demandlab.sources.tables import read_table


def _lines_and_attributes(panel: DataFrame):
    return explore.line_municipalities(panel), explore.default_attributes(panel)


def validated_requests(spark: SparkSession, data_dir: str, panel: DataFrame | None = None):
    panel = panel if panel is not None else clean(spark, data_dir)
    lines = explore.line_municipalities(panel)
    return fc.validate_requests(read_table(spark, data_dir, "forecast_requests"), panel, lines)


def validate_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return validated_requests(spark, data_dir)


def grid(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    panel = panel if panel is not None else clean(spark, data_dir)
    lines, attributes = _lines_and_attributes(panel)
    return fc.forecast_grid(validated_requests(spark, data_dir, panel), lines, attributes)


def forecast_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid(spark, data_dir)


def geocoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.parse_geocoder_payloads(read_table(spark, data_dir, "geocoder_municipios"),
                                            read_table(spark, data_dir, "geocoder_provincias"))


def parse_geocoder_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocoded(spark, data_dir).select(*payloads.GEOCODER_COLUMNS)


def parse_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.parse_weather_payloads(read_table(spark, data_dir, "weather_responses"))


def centroids(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    panel = panel if panel is not None else clean(spark, data_dir)
    return fc.resolve_centroids(explore.default_attributes(panel), geocoded(spark, data_dir))


def resolve_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return centroids(spark, data_dir)


def weather_grid(spark: SparkSession, data_dir: str, as_of=None,
                 panel: DataFrame | None = None) -> DataFrame:
    """Forecast grid rows with coordinates and weather; ``as_of`` defaults to the last service day."""
    panel = panel if panel is not None else clean(spark, data_dir)
    cut = fc.last_service_day(panel) if as_of is None else F.lit(as_of).cast("date")
    return fc.attach_weather(grid(spark, data_dir, panel), centroids(spark, data_dir, panel),
                             parse_weather_payloads(spark, data_dir), cut)


def attach_forecast_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_grid(spark, data_dir).select(*fc.WEATHER_GRID_COLUMNS)


def baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = clean(spark, data_dir)
    return fc.baseline_forecast(grid(spark, data_dir, panel), panel)


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline(spark, data_dir)


def forecast_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.forecast_total(baseline(spark, data_dir))


def forecast_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.forecast_daily_totals(baseline(spark, data_dir))


def forecast_top_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.forecast_top_timeline(baseline(spark, data_dir))


def forecast_breakdown(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    return fc.forecast_breakdown(fc.forecast_top_timeline(baseline(spark, data_dir)), days)


def forecast_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.forecast_heatmap(baseline(spark, data_dir))


def forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.forecast_table(baseline(spark, data_dir))


def forecast_weather_view(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = clean(spark, data_dir)
    forecast = fc.baseline_forecast(grid(spark, data_dir, panel), panel)
    return fc.forecast_weather_view(forecast, weather_grid(spark, data_dir, panel=panel))


def conform_scenario_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.conform_scenarios(read_table(spark, data_dir, "scenarios"))
