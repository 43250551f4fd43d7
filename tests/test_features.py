"""Feature panel, split, encoders and preprocessing."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlab.jobs import features as jobs
from demandlab.operators import encoders, series
from demandlab.operators import preprocess as pre
from demandlab.operators.preprocess import NUMERIC_FEATURES, WINSORIZE_COLUMNS, fit_preprocessing
from demandlab.plans import features as fp
from tests.oracle import assert_same, duck

CASES = [
    ("build_features", jobs.build_features, fp.FEATURE_PANEL_SQL),
    ("lag_features", jobs.lag_features, series.LAG_FEATURES_SQL),
    ("rolling_means", jobs.rolling_means, series.ROLLING_MEANS_SQL),
    ("temporal_split", jobs.temporal_split, fp.TEMPORAL_SPLIT_SQL),
    ("profile_stats", jobs.profile_stats, encoders.PROFILE_STATS_SQL),
    ("weather_sensitivity", jobs.weather_sensitivity, encoders.WEATHER_SENSITIVITY_SQL),
    ("seasonal_index", jobs.seasonal_index, encoders.SEASONAL_INDEX_SQL),
    ("seasonality_encode", jobs.seasonality_encode, encoders.SEASONALITY_ENCODE_SQL),
    ("baseline_metrics", jobs.baseline_metrics, encoders.BASELINE_METRICS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def _rows(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_lags_count_rows_not_days(spark):
    df = _rows(spark, [("L", "m", dt.date(2024, 1, d), dt.datetime(2024, 2, 1), "x", v)
                       for d, v in ((1, 10), (2, 20), (10, 30))],
               "linea string, municipio string, fecha date, recibido_en timestamp, lote string, cantidad bigint")
    out = series.series_features(df, (1,), (7,)).orderBy("fecha").collect()
    assert [r.lag_1 for r in out] == [None, 10.0, 20.0]
    assert [r.has_lag_1 for r in out] == [1, 0, 0]
    assert [r.roll_7 for r in out] == [None, 10.0, 15.0]


def test_seasonal_index_uses_plain_mean_of_month_means(spark):
    rows = [("L", "m", 1, 10), ("L", "m", 1, 20), ("L", "m", 1, 30), ("L", "m", 2, 60)]
    df = _rows(spark, rows, "linea string, municipio string, mes int, cantidad bigint")
    got = {r.mes: r.seasonal_factor for r in encoders.seasonal_index(df).collect()}
    assert got == pytest.approx({1: 0.5, 2: 1.5})
    panel = _rows(spark, [("L", "m", 3), ("Z", "m", 1)], "linea string, municipio string, mes int")
    enc = encoders.seasonality_encode(panel, encoders.seasonal_index(df)).collect()
    assert {r.seasonal_factor for r in enc} == {1.0}


def test_profile_fallbacks(spark):
    train = _rows(spark, [("A", "x", 0, 10), ("A", "x", 0, 20), ("B", "x", 0, 30)],
                  "linea string, municipio string, dia_semana int, cantidad bigint")
    profiles = encoders.profile_stats(train)
    panel = _rows(spark, [("B", "x", 0), ("C", "y", 0)], "linea string, municipio string, dia_semana int")
    got = {r.linea: r for r in encoders.profile_encode(panel, profiles).collect()}
    assert got["B"]["std"] == pytest.approx(10.0)
    assert got["C"]["mean"] == pytest.approx(20.0) and got["C"]["count"] is None
    assert got["C"]["volatility"] == pytest.approx(10 / 21)


def test_weather_sensitivity_constant_and_short_series(spark):
    rows = [("L", "m", 5.0, 20.0, 100)] * 5 + [("L", "m", 6.0, 20.0, 80)] * 5 + \
           [("S", "m", 1.0, 10.0, 5)] * 9
    df = _rows(spark, rows, "linea string, municipio string, precip double, t_med double, cantidad bigint")
    got = {r.linea: r for r in encoders.weather_sensitivity(df).collect()}
    assert set(got) == {"L"}
    assert got["L"].rain_sensitivity == pytest.approx(-1.0)
    assert got["L"].rain_impact == pytest.approx(-0.2)
    assert got["L"].temp_sensitivity == 0.0


def test_preprocessing_edge_values(spark):
    vals = [1.0, 2.0, 3.0, 10.0, None]
    rows = [(v, v, v, v, "a" if i % 2 else "b") for i, v in enumerate(vals)]
    df = _rows(spark, rows, "t_med double, precip double, tmax double, tmin double, municipio string")
    state = fit_preprocessing(df, numeric=("t_med",), clip_columns=("t_med",))
    lo, hi = state.clip_bounds["t_med"]
    assert lo == pytest.approx(1.03) and hi == pytest.approx(9.79)
    assert state.medians["t_med"] == pytest.approx(2.5)
    assert state.categories == ["a", "b"]
    new = _rows(spark, [(3.0, "a"), (5.0, "z")], "t_med double, municipio string")
    out = [r.features for r in state.apply(new).collect()]
    scale = state.ranges["t_med"][2]
    assert out[0] == pytest.approx([(3.0 - 1.03) / scale, 1.0, 0.0])
    assert out[1][1:] == [0.0, 0.0]


def test_minmax_zero_range_divides_by_one(spark):
    df = _rows(spark, [(3.0, "a"), (3.0, "a")], "t_med double, municipio string")
    state = fit_preprocessing(df, numeric=("t_med",), clip_columns=())
    assert state.ranges["t_med"] == (3.0, 3.0, 1.0)
    out = state.apply(_rows(spark, [(5.0, "a")], "t_med double, municipio string")).first()
    assert out.features[0] == pytest.approx(2.0)


def test_split_of_ten_days(spark):
    df = _rows(spark, [(dt.date(2024, 1, d),) for d in range(1, 11)], "fecha date")
    got = {r.split: r.rows for r in fp.split_summary(fp.tag_splits(df)).collect()}
    assert got == {"train": 7, "valid": 1, "test": 2}


def test_fitted_preprocessing_matches_numpy(spark, odd_dir):
    panel, state = jobs.fitted_preprocessing(spark, odd_dir)
    train = panel.where(F.col("split") == "train").toPandas()
    for c in WINSORIZE_COLUMNS:
        v = train[c].dropna().to_numpy(dtype=float)
        assert state.clip_bounds[c] == pytest.approx(tuple(np.percentile(v, [1, 99])))
    clipped = train.copy()
    for c, (lo, hi) in state.clip_bounds.items():
        clipped[c] = clipped[c].clip(lo, hi)
    for c in NUMERIC_FEATURES:
        v = clipped[c].dropna().astype(float)
        assert (state.medians[c] is None) == v.empty
        if not v.empty:
            assert state.medians[c] == pytest.approx(float(np.median(v)))
    assert state.categories == sorted(train["municipio"].dropna().unique())
    out = jobs.preprocess_features(spark, odd_dir)
    widths = {r[0] for r in out.select(F.size("features")).distinct().collect()}
    assert widths == {state.width}


MORE = [
    ("profile_encode", jobs.profile_encode, encoders.PROFILE_ENCODE_SQL),
    ("weather_impact_encode", jobs.weather_impact_encode, encoders.WEATHER_IMPACT_ENCODE_SQL),
    ("winsorize_weather", jobs.winsorize_weather, pre.WINSORIZE_WEATHER_SQL),
    ("impute_median", jobs.impute_median, pre.IMPUTE_MEDIAN_SQL),
    ("impute_mode", jobs.impute_mode, pre.IMPUTE_MODE_SQL),
    ("one_hot_municipio", jobs.one_hot_municipio, pre.ONE_HOT_MUNICIPIO_SQL),
]


@pytest.mark.parametrize("name,job,sql", MORE, ids=[c[0] for c in MORE])
def test_encoders_and_stages_match_duckdb(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_minmax_matches_duckdb(spark, odd_dir):
    assert_same(jobs.minmax_scale(spark, odd_dir), duck(odd_dir), pre.MINMAX_SCALE_SQL)


def _sorted_rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


def _plain_windows(df):
    """Lags and means over every single row of the series."""
    w = series.series_window(columns=df.columns)
    value = F.col("cantidad").cast("double")
    lags = {f"lag_{k}": F.lag(value, k).over(w) for k in series.DEFAULT_LAGS}
    means = {f"roll_{n}": F.avg(value).over(w.rowsBetween(-n, -1)) for n in series.DEFAULT_WINDOWS}
    return df.withColumns(lags | means).withColumn("has_lag_28", F.col("lag_28").isNull().cast("int"))


def test_copy_safe_series_features_equal_plain_windows(spark, odd_dir):
    rows = series.keyed_rows(jobs.clean(spark, odd_dir))
    cols = ["linea", "municipio", "fecha", "recibido_en", "cantidad", "lag_1", "lag_7", "lag_28",
            "has_lag_28", "roll_7", "roll_28"]
    plain = _plain_windows(rows)
    safe = series.series_features(rows, series.DEFAULT_LAGS, series.DEFAULT_WINDOWS)
    assert _sorted_rows(plain, cols) == _sorted_rows(safe, cols)


def test_heavily_repeated_rows_keep_exact_lags(spark):
    base = [("L", "m", dt.date(2024, 1, d), dt.datetime(2024, 1, d, 8), "b", v)
            for d, v in ((1, 10), (2, 20), (3, None), (4, 40))]
    hot = [("L", "m", dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 9), "b", 25)] * 70
    df = spark.createDataFrame(base + hot, "linea string, municipio string, fecha date, "
                                           "recibido_en timestamp, lote string, cantidad bigint")
    cols = ["fecha", "recibido_en", "cantidad", "lag_1", "lag_7", "lag_28", "roll_7", "roll_28"]
    plain = _plain_windows(df)
    safe = series.series_features(df, series.DEFAULT_LAGS, series.DEFAULT_WINDOWS, copy_block=4)
    assert safe.count() == df.count()
    assert _sorted_rows(plain, cols) == _sorted_rows(safe, cols)


def test_usual_series_are_shuffled_by_series_alone(spark, odd_dir):
    out = series.series_features(series.keyed_rows(jobs.clean(spark, odd_dir)))
    out.collect()
    ran = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", ran)
    assert keys and all(len(found.split(", ")) == 2 for found in keys)


def test_series_features_know_one_zero(spark):
    rows = spark.sql("select 'L' linea, 'm' municipio, date'2024-01-01' fecha, timestamp'2024-01-02' recibido_en, "
                     "'b' lote, 1L cantidad, -double(0) tmin")
    assert str(series.series_features(rows).first().tmin) == "0.0"
