"""Model fitting, metrics, diagnosis and scoring with a saved bundle."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from demandlab.functions.metrics import regression_metric_columns
from demandlab.jobs import models as jobs
from demandlab.models.least_squares import LeastSquaresModel, fit_least_squares
from demandlab.models import trees
from demandlab.models.boosting import BoostedTrees, boost
from demandlab.models.forest import copies, grow_forest
from demandlab.models.trees import boost_until_flat
from demandlab.plans import training


@pytest.fixture(scope="module")
def bundle(spark, small_dir):
    return jobs.bundle(spark, small_dir)


def test_least_squares_matches_numpy(spark, bundle):
    prepared = bundle.prepared().select("xnum", "category", "label", "split").toPandas()
    names = bundle.preprocessing().categories
    onehot = (prepared["category"].to_numpy()[:, None] == np.array(names)[None, :]).astype(float)
    x = np.hstack([np.vstack(prepared["xnum"].to_numpy()), onehot])
    y = prepared["label"].to_numpy()
    train = (prepared["split"] == "train").to_numpy()
    xm, ym = x[train].mean(0), y[train].mean()
    coef = np.linalg.lstsq(x[train] - xm, y[train] - ym, rcond=None)[0]
    want = x @ coef + (ym - xm @ coef)
    got = bundle.predictions(training.LINEAR).toPandas()
    # The prepared rows and the predictions come from the same stored table in the same order.
    assert np.allclose(got["prediccion"].to_numpy(), want, rtol=1e-6, atol=1e-6 * np.abs(y).max())


def test_least_squares_on_exact_line(spark, tmp_path):
    df = spark.createDataFrame([([float(i), 1.0], 3.0 + 2.0 * i) for i in range(10)],
                               "xnum array<double>, label double")
    model = fit_least_squares(df)
    assert model.coefficients == pytest.approx([2.0, 0.0], abs=1e-9)
    assert model.intercept == pytest.approx(3.0)
    model.save(spark, str(tmp_path / "line"))
    assert LeastSquaresModel.load(spark, str(tmp_path / "line")) == model


def _dense_solution(x, y):
    """Smallest coefficients (the intercept left out) of all with the least squared error."""
    xm, ym = x.mean(0), y.mean()
    coef = np.linalg.lstsq(x - xm, y - ym, rcond=None)[0]
    return coef, ym - xm @ coef


def test_least_squares_category_terms_equal_dense_one_hot(spark, tmp_path):
    rng = np.random.default_rng(3)
    # The second feature only varies between categories, the third repeats the first one.
    rows = [([float(a), float(c == 1), 2.0 * float(a)], "xyz"[c], float(5 * a + [1, 4, -2][c] + rng.normal()))
            for a, c in zip(rng.normal(size=60), rng.integers(0, 3, size=60))]
    df = spark.createDataFrame(rows, "xnum array<double>, place string, label double").repartition(3)
    fit_least_squares(df, "place").save(spark, str(tmp_path / "model"))
    model = LeastSquaresModel.load(spark, str(tmp_path / "model"))
    coef, intercept = _dense_solution(
        np.array([r[0] + [float(r[1] == p) for p in "xyz"] for r in rows]), np.array([r[2] for r in rows]))
    assert model.coefficients == pytest.approx(coef[:3].tolist(), abs=1e-8)
    new = [([0.5, 1.0, 2.0], place) for place in ("x", "y", "z", "unseen", None)]
    got = model.predict(spark.createDataFrame(new, "xnum array<double>, place string")).collect()
    terms = {**dict(zip("xyz", coef[3:])), "unseen": 0.0, None: 0.0}
    for row in got:
        assert row.prediccion == pytest.approx(
            intercept + np.dot(coef[:3], row.xnum) + terms[row.place], abs=1e-8)


def test_score_batch_equals_linear_test_predictions(spark, small_dir, bundle):
    scored = jobs.score_batch(spark, small_dir).orderBy("linea", "municipio", "fecha", "prediccion")
    linear = (bundle.predictions(training.LINEAR).where(F.col("split") == "test")
              .orderBy("linea", "municipio", "fecha", "prediccion"))
    a = [r.prediccion for r in scored.collect()]
    b = [r.prediccion for r in linear.collect()]
    assert len(a) == len(b) and np.allclose(a, b, atol=1e-6)


def test_metadata_round_trip(spark, small_dir):
    row = jobs.model_metadata(spark, small_dir).first()
    assert row.model_name == training.LINEAR
    assert row.dropped_cols == ["fecha", "provincia", "nombre_feriado", "tipo_transporte",
                                "tipo_feriado", "linea", "empresa"]
    assert row.winsorize_cols == ["t_med", "precip", "tmax", "tmin"]
    assert row.requires_history is False and row.training_seconds > 0


def test_holdout_draw_is_seeded(spark, small_dir):
    a = jobs.holdout_spot_check(spark, small_dir, n=3, seed=7).collect()
    b = jobs.holdout_spot_check(spark, small_dir, n=3, seed=7).collect()
    assert a == b and len(a) == 3
    for r in a:
        assert r.abs_error == pytest.approx(abs(r.prediccion - r.cantidad))
        if r.cantidad:
            expect = ("excelente" if r.pct_error < 5 else "muy_bueno" if r.pct_error < 10
                      else "aceptable" if r.pct_error < 20 else "alto")
            assert r.grade == expect


def test_scenarios_fill_missing_lag_with_train_mean(spark, small_dir, bundle):
    rows = {r.scenario_id: r for r in jobs.score_scenarios(spark, small_dir).collect()}
    scen = {r.scenario_id: r for r in jobs.forecast_jobs.conform_scenario_rows(spark, small_dir).collect()}
    mean = bundle.train_mean()
    for sid, r in rows.items():
        expect = scen[sid].lag_28 if scen[sid].lag_28 is not None else mean
        assert r.lag_28_used == pytest.approx(expect)
        assert r.has_lag_28 == 0 and r.roll_7 == scen[sid].lag_1 and r.roll_28 == scen[sid].lag_7
    assert len(rows) == len(scen)


def test_metric_definitions(spark):
    df = spark.createDataFrame([(100.0, 110.0), (200.0, 180.0)], "y double, p double")
    r = df.agg(*regression_metric_columns(F.col("y"), F.col("p"))).first()
    assert r.rmse == pytest.approx(250 ** 0.5) and r.mae == pytest.approx(15.0)
    assert r.r2 == pytest.approx(0.9) and r.mape == pytest.approx(10.0)
    zero = spark.createDataFrame([(0.0, 1.0)], "y double, p double").agg(
        *regression_metric_columns(F.col("y"), F.col("p"))).first()
    assert zero.mape == pytest.approx(1e8) and zero.r2 == 0.0


def test_fit_diagnosis_thresholds(spark):
    gaps = [-501, -500, 0, 200, 500]
    rows = []
    for i, g in enumerate(gaps):
        rows += [(f"m{i}", "train", 1000.0 + g, 0.5), (f"m{i}", "valid", 1000.0, 0.4)]
    metrics = spark.createDataFrame(rows, "model string, split string, rmse double, r2 double")
    got = {r.model: r.verdict for r in training.fit_diagnosis(metrics).collect()}
    assert [got[f"m{i}"] for i in range(5)] == [
        "severe_overfit", "moderate_overfit", "balanced", "slight_underfit", "severe_underfit"]


@pytest.mark.parametrize("name", [training.FOREST, training.BOOSTING])
def test_trees_beat_the_train_mean_on_later_days(spark, mid_dir, name):
    bundle = jobs.bundle(spark, mid_dir)  # in the smallest table one outlier outweighs all else
    rows = bundle.predictions(name).where("split = 'valid'").withColumn("mean", F.lit(bundle.train_mean()))
    error = lambda guess: F.sqrt(F.avg((F.col("cantidad") - F.col(guess)) ** 2))
    model, mean = rows.agg(error("prediccion"), error("mean")).first()
    assert model < 0.9 * mean


def test_trees_tell_thousands_of_categories_apart_with_default_bins(spark):
    count = 3000  # more than the bins that a feature has
    rows = spark.range(count).select(
        F.col("id").cast("string").alias("category"), F.array(F.lit(1.0)).alias("xnum"), F.col("id").alias("row"))
    places = rows.select("category", F.col("row").alias("place"))
    found = trees.vectors(rows, places, "category").select(vector_to_array("v").alias("v")).collect()
    told = [tuple(r.v) for r in found]
    assert len(set(told)) == count
    assert all(len(set(values)) <= trees.BINS for values in zip(*told, strict=True))
    assert sorted(told) == [tuple(r.v) for r in trees.vectors(rows, places, "category").orderBy("row").select(
        vector_to_array("v").alias("v")).collect()]  # the coarsest part comes first
    unseen = spark.createDataFrame([("new", [1.0]), (None, [1.0])], "category string, xnum array<double>")
    assert len({tuple(r.v) for r in trees.vectors(unseen, places, "category").select(
        vector_to_array("v").alias("v")).collect()} - set(told)) == 0


def test_boosting_stops_after_its_patience(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x)], float(x > 0) + rng.normal() / 4) for i, x in enumerate(rng.normal(size=400))]
    df = (spark.createDataFrame(rows, "row_id long, x array<double>, label double")
          .select("row_id", array_to_vector("x").alias("v"), "label").cache())
    train, valid = df.where("row_id < 250"), df.where("row_id >= 250")
    error = lambda model: model.transform(valid).agg(
        F.sqrt(F.avg((F.col("label") - F.col("prediccion")) ** 2))).first()[0]
    # Fast learning soon fits noise: the best round is early, and the fit must end 4 rounds later.
    model, best = boost_until_flat(train, valid, rounds=40, patience=4, rate=0.7, depth=4, stored_every=3)
    assert best < 30 and model.getNumTrees == best + 1  # the first tree is the mean
    longer, same = boost_until_flat(train, valid, rounds=best, patience=40, rate=0.7, depth=4, stored_every=5)
    assert same == best and error(longer) == pytest.approx(error(model))
    mean = boost_until_flat(train, valid, rounds=1, rate=0.0)[0]
    assert error(model) < 0.8 * error(mean)


def test_a_boosting_round_runs_one_job_for_each_tree_level(spark):
    rows = (spark.range(500).select(F.col("id").alias("row_id"), (F.col("id") % 97).cast("double").alias("label"))
            .withColumn("v", array_to_vector(F.array("label", F.rand(3)))).cache())
    rows.count()

    def jobs_of(rounds: int) -> int:
        group = f"boosting with {rounds} rounds"
        spark.sparkContext.setJobGroup(group, group)
        boost_until_flat(rows, rows, rounds=rounds, depth=3)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    try:
        assert jobs_of(6) - jobs_of(2) <= 4 * 3
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_gradient_boosting_runs_one_job_for_each_tree_level(spark):
    rows = (spark.range(300).select(F.col("id").alias("row_id"), (F.col("id") % 97).cast("double").alias("label"))
            .withColumn("v", array_to_vector(F.array("label", F.rand(3)))).cache())
    rows.count()
    spark.sparkContext.setJobGroup("gradient boosting", "gradient boosting")
    try:
        model = trees.gradient_boosting(rows)
        jobs_run = len(spark.sparkContext.statusTracker().getJobIdsForGroup("gradient boosting"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert model.getNumTrees == 101 and jobs_run <= 100 * 3 + 10  # 10: packing the rows


def test_forests_grow_all_trees_together_and_split_nodes_of_enough_rows(spark, tmp_path):
    df = (spark.range(400).select(F.col("id").alias("row_id"), (F.col("id") % 20).cast("double").alias("x"))
          .select("row_id", array_to_vector(F.array("x")).alias("v"), (100 * (F.col("x") == 0).cast("double")).alias("label"))
          .cache())
    df.count()

    def fit(least_whole: int):
        spark.sparkContext.setJobGroup(f"forest {least_whole}", "forest")
        try:
            return (grow_forest(df, count=50, depth=6, least_whole=least_whole, seed=1),
                    len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"forest {least_whole}")))
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    model, jobs_run = fit(10)
    assert len(model.trees) == 50 and jobs_run <= 6 + 10  # one for each level; 10: packing the rows
    model.save(spark, str(tmp_path / "forest"))
    for found in (model, BoostedTrees.load(spark, str(tmp_path / "forest"))):
        assert all(r.prediccion == pytest.approx(r.label) for r in found.transform(df).collect())
    # No sample holds 1000 rows, so no node is split and every row gets the mean of the samples' means.
    flat = {round(r.prediccion, 9) for r in fit(1000)[0].transform(df).collect()}
    assert len(flat) == 1 and flat.pop() == pytest.approx(5.0, abs=0.6)


def test_bootstrap_samples_repeat_rows_as_drawing_with_replacement_does():
    drawn = copies(np.arange(100_000, dtype=np.uint64), 7)
    assert [np.mean(drawn == k) for k in range(3)] == pytest.approx([0.368, 0.368, 0.184], abs=0.01)
    assert (drawn == copies(np.arange(100_000, dtype=np.uint64), 7)).all()


def test_boosted_trees_find_exact_splits_and_are_saved(spark, tmp_path):
    cells = {(0.0, 0.0): 1.0, (0.0, 1.0): 4.0, (1.0, 0.0): 20.0, (1.0, 1.0): 30.0}
    rows = [(i, list(x), cells[x]) for i, x in enumerate(list(cells) * 5)]
    df = (spark.createDataFrame(rows, "row_id long, x array<double>, label double")
          .select("row_id", array_to_vector("x").alias("v"), "label"))
    model, _ = boost(df, None, rounds=1, patience=1, rate=1.0, depth=4, least=2, share=1.0, seed=1, stored_every=9)
    model.save(spark, str(tmp_path / "model"))
    for found in (model, BoostedTrees.load(spark, str(tmp_path / "model"))):
        assert all(r.prediccion == pytest.approx(r.label) for r in found.transform(df).collect())
    # With 11 rows or more on each side no split is left, and every row gets the mean.
    flat, _ = boost(df, None, rounds=1, patience=1, rate=1.0, depth=4, least=11, share=1.0, seed=1, stored_every=9)
    assert {round(r.prediccion, 9) for r in flat.transform(df).collect()} == {13.75}


def test_ranking_of_equal_and_unknown_errors(spark):
    rows = [("b", "valid", 2.0), ("a", "valid", 2.0), ("nan", "valid", float("nan")),
            ("none", "valid", None), ("best", "valid", 1.0), ("best", "train", 9.0)]
    metrics = spark.createDataFrame(rows, "model string, split string, rmse double").withColumns(
        {name: F.lit(0.0) for name in ("mae", "r2", "mape")})
    got = training.rank_models(metrics).orderBy("position").collect()
    assert [r.model for r in got] == ["best", "a", "b", "nan", "none"]
    assert [r.chosen for r in got] == [True] + [False] * 4


def test_a_changed_nested_file_gives_a_new_bundle(spark, tmp_path):
    rows = spark.range(3)
    rows.write.parquet(str(tmp_path / "ridership.parquet/anio=2024"))
    before = training.bundle_root(spark, str(tmp_path))
    assert training.bundle_root(spark, str(tmp_path)) == before
    rows.write.mode("append").parquet(str(tmp_path / "ridership.parquet/anio=2024"))
    assert training.bundle_root(spark, str(tmp_path)) != before
