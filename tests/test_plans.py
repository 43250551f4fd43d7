"""Physical plans stay on the JVM, and data-dependent grains switch at their thresholds."""

from __future__ import annotations

import datetime as dt

import pytest

from demandlab.jobs import exploration, features, forecast, quality
from demandlab.operators import explore

JVM_ONLY = [
    exploration.top_lines, exploration.municipio_series, exploration.demand_histogram,
    exploration.weather_band_demand, exploration.distinct_options, quality.duplicate_key_audit,
    quality.null_audit, features.lag_features, features.rolling_means, features.profile_encode,
    features.weather_sensitivity, forecast.forecast_heatmap, forecast.attach_forecast_weather,
]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_evaluation(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def _panel(spark, days):
    start = dt.date(2020, 1, 1)
    rows = [(start + dt.timedelta(days=i), "L1", "m", 10) for i in range(days)]
    return spark.createDataFrame(rows, "fecha date, linea string, municipio string, cantidad bigint")


@pytest.mark.parametrize("days,monthly", [(1000, False), (1001, True)])
def test_municipio_series_grain(spark, days, monthly):
    out = explore.municipio_series(_panel(spark, days)).collect()
    assert (len(out) < days) == monthly
    assert sum(r.total for r in out) == 10 * days


@pytest.mark.parametrize("days,monthly", [(500, False), (501, True)])
def test_top_lines_series_grain(spark, days, monthly):
    out = explore.top_lines_series(_panel(spark, days)).collect()
    assert (len(out) < days) == monthly


def test_histogram_step_is_round(spark):
    series = spark.createDataFrame([("m", dt.date(2020, 1, d), t) for d, t in
                                    ((1, 0), (2, 299), (3, 300), (4, 1234))],
                                   "municipio string, period date, total bigint")
    rows = sorted((r.bin_start, r.bin_end, r.rows) for r in explore.demand_histogram(series).collect())
    assert rows[0][1] - rows[0][0] == 50.0
    assert sum(r[2] for r in rows) == 4
    constant = spark.createDataFrame([("m", dt.date(2020, 1, 1), 7)], "municipio string, period date, total bigint")
    assert [(r.bin_start, r.bin_end) for r in explore.demand_histogram(constant).collect()] == [(7.0, 8.0)]


@pytest.mark.parametrize("pairs,weekly", [(5000, False), (5001, True)])
def test_weather_demand_series_grain(spark, pairs, weekly):
    start = dt.date(2020, 1, 6)
    rows = [(start + dt.timedelta(days=i % 1000), f"m{i // 1000}", 10, 20.0, 0.0, 5.0)
            for i in range(pairs)]
    df = spark.createDataFrame(rows, "fecha date, municipio string, cantidad bigint, "
                                     "t_med double, precip double, viento double")
    out = explore.weather_demand_series(df).collect()
    assert (len(out) < 1000) == weekly
    if weekly:
        assert all(r.period.weekday() == 0 for r in out)
    assert sum(r.total for r in out) == 10 * pairs


@pytest.mark.parametrize("months,yearly", [(60, False), (61, True)])
def test_adaptive_period_grain(spark, months, yearly):
    rows = [(dt.date(2018 + m // 12, m % 12 + 1, 1), 2018 + m // 12, m % 12 + 1, 10)
            for m in range(months)]
    df = spark.createDataFrame(rows, "fecha date, anio int, mes int, cantidad bigint")
    out = explore.adaptive_period_mean(df).collect()
    assert len(out) == (len({r[1] for r in rows}) if yearly else months)
    if yearly:
        assert all(r.period_start.month == 6 and r.period_start.day == 1 for r in out)
