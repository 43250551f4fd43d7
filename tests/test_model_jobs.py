"""Series models, optional encoders, replayed forecasts and the network forecast."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlab.jobs import models as jobs
from demandlab.jobs.common import clean, ridership
from demandlab.models.series_ridge import SERIES_FEATURES, fit_series_models
from demandlab.operators.cleaning import WEATHER_COLUMNS, all_present, with_service_day
from demandlab.operators.recovery import weather_requests
from demandlab.operators.series import TIEBREAK_COLUMNS
from demandlab.plans import backtest, encoded, training


@pytest.fixture(scope="module")
def panel(spark, small_dir):
    return jobs.bundle(spark, small_dir).panel()


def test_series_models_match_numpy(spark, small_dir, panel, tmp_path):
    rows = panel.toPandas()
    rows["is_feriado"] = rows["is_feriado"].fillna(0)
    train, valid = rows[rows.split == "train"], rows[rows.split == "valid"]
    weekdays = train.groupby(["linea", "municipio", "dia_semana"])["cantidad"].mean()
    got = jobs.series_models(spark, small_dir, str(tmp_path / "models")).collect()
    assert {(r.linea, r.municipio) for r in got} == set(train.groupby(["linea", "municipio"]).groups)
    for r in got:
        ours = train[(train.linea == r.linea) & (train.municipio == r.municipio)]
        x, y = ours[list(SERIES_FEATURES)].to_numpy(float), ours["cantidad"].to_numpy(float)
        xc = x - x.mean(0)
        w = np.linalg.solve(xc.T @ xc + np.eye(x.shape[1]), xc.T @ (y - y.mean()))
        later = valid[(valid.linea == r.linea) & (valid.municipio == r.municipio)]
        assert (r.train_rows, r.valid_rows) == (len(ours), len(later))
        if later.empty:
            assert (r.valid_rmse, r.baseline_rmse, r.better) == (None, None, None)
            continue
        truth = later["cantidad"].to_numpy(float)
        guess = y.mean() + (later[list(SERIES_FEATURES)].to_numpy(float) - x.mean(0)) @ w
        naive = [weekdays.get((r.linea, r.municipio, d), train["cantidad"].mean()) for d in later["dia_semana"]]
        assert r.valid_rmse == pytest.approx(np.sqrt(np.mean((truth - guess) ** 2)), rel=1e-6)
        assert r.baseline_rmse == pytest.approx(np.sqrt(np.mean((truth - naive) ** 2)), rel=1e-9)
        assert r.better == (r.valid_rmse < r.baseline_rmse)


def test_one_row_makes_a_constant_model(spark):
    row = spark.createDataFrame([("L", "m", 7)], "linea string, municipio string, cantidad long").withColumns(
        {c: F.lit(1.5) for c in SERIES_FEATURES})
    model = fit_series_models(row).first()
    assert model.intercept == pytest.approx(7.0) and model.weights == pytest.approx([0.0] * 10)


def test_encoders_add_to_the_linear_model(spark, small_dir, panel, tmp_path):
    path = str(tmp_path / "encoded")
    got = {(r.feature_set, r.split): r for r in jobs.train_encoded_models(spark, small_dir, path).collect()}
    assert len(got) == 15
    linear = {r.split: r for r in jobs.bundle(spark, small_dir).metrics((training.LINEAR,)).collect()}
    for split, row in linear.items():
        assert got["base", split].rmse == pytest.approx(row.rmse, rel=1e-6)
        assert {got[name, split].n for name in encoded.FEATURE_SETS} == {row.n}
    for name in encoded.FEATURE_SETS:
        error = got[name, "train"].rmse
        assert got["all", "train"].rmse <= error * (1 + 1e-9) and error <= got["base", "train"].rmse * (1 + 1e-9)
    assert got["profiles", "train"].rmse < 0.9 * got["base", "train"].rmse
    for name in ("base", "all"):  # saved models score new rows as they scored the measured ones
        test = encoded.score_encoded(panel.where("split = 'test'"), path, name)
        rmse = test.agg(F.sqrt(F.avg((F.col("cantidad") - F.col("prediccion")) ** 2))).first()[0]
        assert rmse == pytest.approx(got[name, "test"].rmse, rel=1e-6)


def test_origins_are_month_ends_with_rows_on_both_sides():
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(121)]  # to 30 April
    days = [d for d in days if not dt.date(2024, 2, 25) <= d <= dt.date(2024, 3, 20)]
    assert backtest.forecast_origins(days) == [dt.date(2024, 3, 31), dt.date(2024, 1, 31)]
    assert backtest.forecast_origins(days, 1) == [dt.date(2024, 3, 31)]
    assert backtest.forecast_origins([]) == []


def test_replayed_forecasts_know_nothing_later(spark, panel):
    report = backtest.backtest(panel, count=2).collect()
    assert len(report) == 4 and all(r.n > 0 and r.rmse >= r.mae >= abs(r.bias) for r in report)
    origin = report[0].origin
    later = F.when(F.col("fecha") > F.lit(origin), F.col("cantidad") + 1000).otherwise(F.col("cantidad"))
    changed = backtest.replay(panel.withColumn("cantidad", later), origin)
    for before, after in zip([r for r in report if r.origin == origin], changed, strict=True):
        assert after[:4] == tuple(before)[:4]
        assert after[6] == pytest.approx(before.bias - 1000)  # the predictions stay the same


def test_network_forecast_uses_the_latest_rows(spark, small_dir, tmp_path):
    got = jobs.network_forecast(spark, small_dir, str(tmp_path)).toPandas()
    known = clean(spark, small_dir)
    last = known.agg(F.max("fecha")).first()[0]
    series = known.where("linea is not null and municipio is not null").select("linea", "municipio").distinct().count()
    assert len(got) == 16 * series and got["prediccion"].notna().all()
    raw = ridership(spark, small_dir)
    past = with_service_day(raw.where(all_present(raw, WEATHER_COLUMNS))).where("fecha is not null").collect()
    by_series = {}
    for r in past:
        by_series.setdefault((r.linea, r.municipio), []).append(r)
    nulls_first = lambda v: (False,) if v is None else (True, v)
    order = ("fecha", "recibido_en", "lote", "cantidad", *TIEBREAK_COLUMNS)
    for (linea, municipio), rows in got.groupby(["linea", "municipio"]):
        mine = sorted(by_series.get((linea, municipio), []), key=lambda r: [nulls_first(r[c]) for c in order])
        for row in rows.itertuples():
            place = 29 - (row.fecha - last).days
            want = mine[-place].cantidad if len(mine) >= place else None
            assert (want is None and np.isnan(row.lag_28)) or row.lag_28 == want
    totals = spark.read.parquet(str(tmp_path / "line_totals")).agg(F.sum("total")).first()[0]
    assert totals == pytest.approx(got["prediccion"].sum())


def test_scoring_jobs_load_the_chosen_model(spark, small_dir, monkeypatch):
    trained = jobs.bundle(spark, small_dir)
    rows = [(name, "valid", 1, float(rmse), 1.0, 0.0, 1.0)
            for name, rmse in ((training.LINEAR, 5), (training.BOOSTING, 2))]
    metrics = spark.createDataFrame(rows, "model string, split string, n long, rmse double, mae double, "
                                          "r2 double, mape double")
    real = training.Bundle.metrics
    monkeypatch.setattr(training.Bundle, "metrics", lambda self, names=None: real(self, names) if names else metrics)
    board = trained.leaderboard().orderBy("position").collect()
    assert [(r.model, r.chosen) for r in board] == [(training.BOOSTING, True), (training.LINEAR, False)]
    assert trained.metadata(trained.chosen_model()).first().model_name == training.BOOSTING
    chosen = jobs.score_batch(spark, small_dir, None)
    named = jobs.score_batch(spark, small_dir, training.BOOSTING)
    shipped = jobs.score_batch(spark, small_dir)
    assert chosen.exceptAll(named).count() == 0 and chosen.exceptAll(shipped).count() > 0


def test_ranges_hold_the_quantiles_of_past_errors(spark, small_dir, tmp_path):
    got = jobs.forecast_intervals(spark, small_dir, str(tmp_path)).toPandas()
    errors = jobs.bundle(spark, small_dir).predictions(training.LINEAR).toPandas()
    errors["error"] = errors["cantidad"] - errors["prediccion"]
    valid = errors[errors.split == "valid"]
    assert set(got["grain"]) >= {"series"} and (got["low"] <= got["high"]).all()
    for (linea, municipio), rows in got.groupby(["linea", "municipio"]):
        town = valid[valid.municipio == municipio]
        used = next((grain, e) for grain, e in (
            ("series", town[town.linea == linea]), ("municipio", town), ("all", valid))
            if len(e) >= 30 or grain == "all")
        low, high = np.quantile(used[1]["error"], [0.1, 0.9])
        assert set(rows["grain"]) == {used[0]} and set(rows["errors"]) == {len(used[1])}
        assert rows["low"].to_numpy() == pytest.approx((rows["prediccion"] + low).to_numpy())
        assert rows["high"].to_numpy() == pytest.approx((rows["prediccion"] + high).to_numpy())
    report = spark.read.parquet(str(tmp_path / "coverage")).first()
    assert report.counts == (errors.split == "test").sum() and 0.3 < report.inside < 1


def test_shadow_forecast_compares_two_saved_models(spark, small_dir):
    live = jobs.forecast_line_range(spark, small_dir).select("request_id", "municipio", "fecha", "prediccion")
    same = jobs.shadow_forecast(spark, small_dir, training.LINEAR)
    assert same.where("difference <> 0 or difference is null").count() == 0
    assert same.select(*live.columns).exceptAll(live).count() == 0 and same.count() == live.count()
    other = jobs.shadow_forecast(spark, small_dir, training.BOOSTING)
    assert other.where("prediccion_challenger is null").count() == 0 and other.where("difference <> 0").count() > 0
    with pytest.raises(ValueError, match="No model is named"):
        jobs.shadow_forecast(spark, small_dir, "Random Woods")


def test_weather_requests_join_neighbouring_days(spark):
    days = ["2024-01-30", "2024-01-31", "2024-01-31", "2024-02-01", "2024-02-03", None]
    gaps = spark.createDataFrame([("L", "m", d, "archive") for d in days] + [
        ("K", "m", "2024-02-02", "archive"), ("L", "m", "2024-02-02", "forecast"), ("L", "lost", days[0], "archive")],
        "linea string, municipio string, fecha string, fuente string").withColumn("fecha", F.to_date("fecha"))
    places = spark.createDataFrame([("L", "m", 1.0, 2.0), ("K", "m", 1.0, 2.0), ("L", "lost", None, None)],
                                   "linea string, municipio string, lat double, lon double")
    got = {(r.fuente, str(r.fecha_desde), str(r.fecha_hasta), r.days, r.waiting)
           for r in weather_requests(gaps, places).collect()}
    assert got == {("archive", "2024-01-30", "2024-02-03", 5, 6), ("forecast", "2024-02-02", "2024-02-02", 1, 1)}


def test_weather_plan_covers_every_gap_once(spark, small_dir, tmp_path):
    plan = jobs.weather_fetch_plan(spark, small_dir, str(tmp_path)).toPandas()
    assert (plan["days"] == [(b - a).days + 1 for a, b in zip(plan["fecha_desde"], plan["fecha_hasta"])]).all()
    for _, rows in plan.sort_values("fecha_desde").groupby(["lat", "lon", "fuente"]):
        ends = rows["fecha_hasta"].tolist()
        assert all((b - a).days > 1 for a, b in zip(ends, rows["fecha_desde"].tolist()[1:]))
    assert spark.read.parquet(str(tmp_path / "unknown_places")).columns == ["municipio", "provincia"]
