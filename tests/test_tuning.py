"""Search-space sampling, chronological folds, explicit bags and tuning verdicts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from demandlab.plans import tuning


def test_settings_are_distinct_and_seeded():
    a = tuning.draw_settings()
    assert len(a) == 20 and len({tuning.setting_text(s) for s in a}) == 20
    assert a == tuning.draw_settings()
    for s in a:
        for k, v in s.items():
            assert v in tuning.SEARCH_SPACE[k]


def test_forest_params_map_split_minimum_to_leaf_minimum():
    s = {"n_estimators": 150, "max_depth": 12, "min_samples_leaf": 2, "min_samples_split": 15,
         "max_features": 0.5, "max_samples": 0.8, "max_leaf_nodes": None,
         "min_impurity_decrease": 0.001}
    p = tuning.forest_params(s)
    assert p["minInstancesPerNode"] == 8 and p["featureSubsetStrategy"] == "0.5"
    assert p["numTrees"] == 150 and p["subsamplingRate"] == 0.8


def test_folds_are_contiguous_date_blocks(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1) + dt.timedelta(days=i),) for i in range(30)],
                               "fecha date")
    rows = tuning.with_folds(df).orderBy("fecha").collect()
    folds = [r.fold for r in rows]
    assert folds == sorted(folds) and set(folds) == {0, 1, 2}
    assert max(folds.count(k) for k in range(3)) - min(folds.count(k) for k in range(3)) <= 1


def test_rare_large_draws_keep_their_size(spark):
    draws = [tuning._poisson_count(F.lit(1 - tail), 1.0) for tail in (1.0, 1e-7, 2 ** -30)]
    assert list(spark.range(1).select(*draws).first()) == [0, 10, 11]


def test_bag_weights_are_poisson_like(spark):
    df = spark.range(20000).withColumnRenamed("id", "row_id")
    w = df.select(tuning.bag_weight(0, 0.8).alias("w")).toPandas()["w"]
    assert abs(w.mean() - 0.8) < 0.03
    assert abs((w == 0).mean() - 0.449) < 0.02
    again = df.select(tuning.bag_weight(0, 0.8).alias("w")).toPandas()["w"]
    assert (w == again).all()


def test_oob_score_uses_left_out_rows_only(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, None)], "label double, oob double")
    r = tuning.oob_score(df).first()
    assert r.rows_scored == 2 and r.oob_r2 == pytest.approx(1.0)


def test_verdicts_follow_measures(spark):
    comp = spark.createDataFrame(
        [("train", 1000.0, 900.0, 0.5, 0.6), ("valid", 1200.0, 1150.0, 0.4, 0.45),
         ("test", 1300.0, 1500.0, 0.3, 0.2)],
        "split string, rmse_before double, rmse_after double, r2_before double, r2_after double")
    comp = comp.withColumns({"rmse_gain": F.col("rmse_before") - F.col("rmse_after"),
                             "r2_gain": F.col("r2_after") - F.col("r2_before")})
    r = tuning.tuning_verdicts(comp).first()
    assert r.gain == pytest.approx(50.0) and r.gain_verdict == "good"
    assert r.gain_pct == pytest.approx(100 * 50 / 1200)
    assert r.fit_gap == pytest.approx(-250.0) and r.fit_verdict == "overfit"
    assert r.consistency_gap == pytest.approx(350.0) and r.consistency_verdict == "good"


def test_folds_are_scored_and_ranked(spark):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), [float(i % 7)], float(i % 7 > 3) * 100) for i in range(240)]
    train = spark.createDataFrame(rows, "fecha date, x array<double>, label double").select(
        "fecha", array_to_vector("x").alias("v"), "label")
    base = {"n_estimators": 5, "max_depth": 4, "min_samples_leaf": 2, "min_samples_split": 5, "max_features": 1.0,
            "max_samples": 0.9, "max_leaf_nodes": 50, "min_impurity_decrease": 0.0}
    flat = base | {"max_depth": 1, "min_samples_leaf": 150, "max_leaf_nodes": None}  # can't split a fold
    got = tuning.cross_validate(train, [flat, base]).orderBy("rank").collect()
    assert [r["rank"] for r in got] == [1, 2] and got[0].cv_rmse < 10 < 40 < got[1].cv_rmse
    assert '"not_applied": ["max_leaf_nodes"]' in got[0].setting and "not_applied" not in got[1].setting
