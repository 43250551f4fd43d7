"""Exploration jobs agree with independent DuckDB statements of the same result."""

from __future__ import annotations

import pytest

from demandlab.jobs import exploration as jobs
from demandlab.operators import cleaning, explore
from tests.oracle import assert_same, duck

CASES = [
    ("ingest_daily_counts", jobs.ingest_daily_counts, cleaning.INGEST_DAILY_COUNTS_SQL),
    ("dataset_summary", jobs.dataset_summary, explore.DATASET_SUMMARY_SQL),
    ("describe_numeric", jobs.describe_numeric, explore.DESCRIBE_NUMERIC_SQL),
    ("monthly_mean", jobs.monthly_mean, explore.MONTHLY_MEAN_SQL),
    ("adaptive_period_mean", jobs.adaptive_period_mean, explore.ADAPTIVE_PERIOD_MEAN_SQL),
    ("weekday_pattern", jobs.weekday_pattern, explore.WEEKDAY_PATTERN_SQL),
    ("month_weekday_heatmap", jobs.month_weekday_heatmap, explore.MONTH_WEEKDAY_HEATMAP_SQL),
    ("municipio_series", jobs.municipio_series, explore.MUNICIPIO_SERIES_SQL),
    ("weather_demand_series", jobs.weather_demand_series, explore.WEATHER_DEMAND_SERIES_SQL),
    ("top_lines", jobs.top_lines, explore.TOP_LINES_SQL),
    ("top_municipios", jobs.top_municipios, explore.TOP_MUNICIPIOS_SQL),
    ("top_lines_series", jobs.top_lines_series, explore.TOP_LINES_SERIES_SQL),
    ("dashboard_timeline", jobs.dashboard_timeline, explore.DASHBOARD_TIMELINE_SQL),
    ("demand_histogram", jobs.demand_histogram, explore.DEMAND_HISTOGRAM_SQL),
    ("temperature_bands", jobs.temperature_bands, explore.TEMPERATURE_BANDS_SQL),
    ("rain_bands", jobs.rain_bands, explore.RAIN_BANDS_SQL),
    ("weather_band_demand", jobs.weather_band_demand, explore.WEATHER_BAND_DEMAND_SQL),
    ("daily_calendar", jobs.daily_calendar, explore.DAILY_CALENDAR_SQL),
    ("distinct_options", jobs.distinct_options, explore.DISTINCT_OPTIONS_SQL),
    ("line_municipalities", jobs.line_municipalities, explore.LINE_MUNICIPALITIES_SQL),
    ("default_attributes", jobs.default_attributes, explore.DEFAULT_ATTRIBUTES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_refresh_stores_every_view(spark, small_dir, tmp_path):
    out = jobs.refresh_exploration_views(spark, small_dir, str(tmp_path / "views"))
    got = {r.view: r.rows for r in out.collect()}
    assert got["clean_panel"] == jobs.ingest_daily_counts(spark, small_dir).count()
    assert got["top_lines"] == jobs.top_lines(spark, small_dir).count()
    assert got["municipio_series"] == jobs.municipio_series(spark, small_dir).count()
    assert len(got) == 21


def test_ingest_writes_panel_and_reports_counts(spark, odd_dir, tmp_path):
    import os

    from demandlab.plans.ingest import ingest
    from demandlab.sources.tables import read_table

    # Deliveries as CSV files, the way they arrive, read back with the declared schema.
    raw = read_table(spark, odd_dir, "ridership")
    csv_dir = str(tmp_path / "csv")
    raw.write.option("header", True).csv(csv_dir)
    counts = ingest(spark, csv_dir, str(tmp_path / "panel"), fmt="csv")
    assert counts["rows_read"] == raw.count()
    assert counts["rows_kept"] + counts["rows_dropped"] == counts["rows_read"]
    stored = spark.read.parquet(str(tmp_path / "panel"))
    assert stored.count() == counts["rows_kept"] == jobs.ingest_daily_counts(spark, odd_dir).count()
    assert os.path.isdir(str(tmp_path / "panel"))
