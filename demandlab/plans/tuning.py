"""Random search over forest settings with chronological cross-validation.

Twenty settings are drawn (seeded) from the search space; each is scored by
3-fold cross-validation on the training split, where the folds are three
contiguous date blocks (cut at the 1/3 and 2/3 quantiles of training days,
so a day is never divided). The best setting is refit on all training rows as explicit
bootstrap bags: each bag's row weights are Poisson draws derived from a hash
of (row, bag, seed), which makes bag membership visible for the out-of-bag
score and independent of partitioning.
"""

from __future__ import annotations

import itertools
import json
import math
import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Forest search space: trees, depth, min rows per leaf, min rows to split,
# features per split, row sample, max leaves, min impurity decrease.
SEARCH_SPACE = {
    "n_estimators": [100, 150, 200],
    "max_depth": [8, 10, 12, 15],
    "min_samples_leaf": [2, 4, 8],
    "min_samples_split": [5, 10, 15],
    "max_features": ["sqrt", 0.5, 0.7],
    "max_samples": [0.7, 0.8, 0.9],
    "max_leaf_nodes": [None, 50, 100],
    "min_impurity_decrease": [0.0, 0.0001, 0.001],
}
N_SETTINGS = 20
SEED = 42
FOLDS = 3
SPEED = dict(maxMemoryInMB=1024)


def draw_settings(n: int = N_SETTINGS, seed: int = SEED) -> list[dict]:
    """n distinct settings drawn uniformly from the full grid with a seeded generator."""
    names = list(SEARCH_SPACE)
    grid = list(itertools.product(*SEARCH_SPACE.values()))
    picks = random.Random(seed).sample(range(len(grid)), n)
    return [dict(zip(names, grid[i])) for i in picks]


def setting_text(setting: dict) -> str:
    """A setting's values as JSON; ``not_applied`` names those that MLlib forests can't honour."""
    ignored = {"not_applied": ["max_leaf_nodes"]} if setting["max_leaf_nodes"] else {}
    return json.dumps(setting | ignored, sort_keys=True)


def forest_params(setting: dict) -> dict:
    """MLlib forest parameters for a setting.

    MLlib has no minimum rows to split or leaf-count limit: the split minimum
    is honoured by requiring half of it in each child, and ``max_leaf_nodes``
    has no counterpart. ``minInfoGain`` is not weighted by node size.
    """
    leaf = max(setting["min_samples_leaf"], math.ceil(setting["min_samples_split"] / 2))
    feats = setting["max_features"]
    return dict(numTrees=setting["n_estimators"], maxDepth=setting["max_depth"],
                minInstancesPerNode=leaf,
                featureSubsetStrategy=feats if isinstance(feats, str) else str(feats),
                subsamplingRate=setting["max_samples"], bootstrap=True,
                minInfoGain=setting["min_impurity_decrease"], seed=SEED)


def with_folds(train: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Tag training rows with a contiguous date block 0..folds-1."""
    cuts = (train.select(F.percentile(F.unix_date("fecha"), [k / folds for k in range(1, folds)]))
            .scalar())
    day = F.unix_date("fecha")
    fold = F.lit(folds - 1)
    for k in reversed(range(folds - 1)):
        fold = F.when(day <= cuts[k], F.lit(k)).otherwise(fold)
    return train.withColumn("fold", fold.cast("int"))


def fold_errors(folded: DataFrame, setting: dict, fold: int) -> tuple[float, float]:
    """RMSE on the held-out fold and on the others, of a forest fitted on the others."""
    forest = RandomForestRegressor(featuresCol="v", labelCol="label", **forest_params(setting), **SPEED)
    held = F.col("fold") == fold
    error = F.col("label") - F.col("prediction")
    scored = forest.fit(folded.where(~held)).transform(folded)
    rmse = {r["held"]: r["rmse"] for r in scored.groupBy(held.alias("held"))
            .agg(F.sqrt(F.avg(error * error)).alias("rmse")).collect()}
    return rmse.get(True, math.nan), rmse.get(False, math.nan)


def cross_validate(train: DataFrame, settings: list[dict], parallelism: int = 8) -> DataFrame:
    """cv_rmse (held-out folds) and train_rmse (training folds) per setting, ranked.

    Several forests are fitted at a time; each is scored and dropped at once.
    """
    folded = with_folds(train).select("v", "label", "fold").cache()
    jobs = [(s, fold) for s in settings for fold in range(FOLDS)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        errors = list(pool.map(lambda job: fold_errors(folded, *job), jobs))
    folded.unpersist()
    rows = []
    for i, setting in enumerate(settings):
        held, others = zip(*errors[FOLDS * i:FOLDS * (i + 1)], strict=True)
        rows.append((setting_text(setting), sum(held) / FOLDS, sum(others) / FOLDS))
    table = train.sparkSession.createDataFrame(
        rows, "setting string, cv_rmse double, train_rmse double")
    rank = F.row_number().over(Window.orderBy("cv_rmse", "setting"))
    return table.withColumn("rank", rank.cast("int"))


def _poisson_count(u: F.Column, lam: float) -> F.Column:
    """Inverse-CDF Poisson draw from a uniform u in [0, 1), a multiple of 2^-30."""
    p = math.exp(-lam)
    cdf = [p]
    while 1 - cdf[-1] >= 2 ** -30:  # no u lies beyond the last entry
        p *= lam / len(cdf)
        cdf.append(cdf[-1] + p)
    expr = F.lit(len(cdf) - 1)
    for k in reversed(range(len(cdf) - 1)):
        expr = F.when(u < F.lit(cdf[k]), F.lit(k)).otherwise(expr)
    return expr


def bag_weight(tree: int, rate: float, seed: int = SEED) -> F.Column:
    h = F.xxhash64(F.col("row_id"), F.lit(tree), F.lit(seed))
    u = (F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30))
    return _poisson_count(u, rate).cast("double")


class BaggedForest:
    """A forest whose bootstrap bags are explicit, so out-of-bag rows are known."""

    def __init__(self, setting: dict, seed: int = SEED):
        self.setting, self.seed = setting, seed
        self.trees = []

    def fit(self, train: DataFrame, parallelism: int = 8) -> "BaggedForest":
        params = forest_params(self.setting)
        rate = params["subsamplingRate"]
        rows = train.select("row_id", "v", "label").cache()

        def fit_tree(t: int):
            bag = rows.withColumn("w", bag_weight(t, rate, self.seed)).where(F.col("w") > 0)
            est = RandomForestRegressor(
                featuresCol="v", labelCol="label", weightCol="w", numTrees=1, bootstrap=False,
                subsamplingRate=1.0, maxDepth=params["maxDepth"],
                minInstancesPerNode=params["minInstancesPerNode"],
                featureSubsetStrategy=params["featureSubsetStrategy"],
                minInfoGain=params["minInfoGain"], seed=self.seed + t, **SPEED)
            return est.fit(bag)

        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            self.trees = list(pool.map(fit_tree, range(params["numTrees"])))
        rows.unpersist()
        return self

    def _tree_columns(self, df: DataFrame) -> DataFrame:
        out = df
        for t, tree in enumerate(self.trees):
            out = tree.setPredictionCol(f"p{t}").transform(out)
        return out

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediccion`` (mean of all trees) and ``oob`` (mean of the trees whose bag
        left the row out, for training rows only; null when every bag used it)."""
        rate = forest_params(self.setting)["subsamplingRate"]
        out = self._tree_columns(df)
        n = len(self.trees)
        total, num, den = F.lit(0.0), F.lit(0.0), F.lit(0)
        for t in range(n):
            p = F.col(f"p{t}")
            left_out = bag_weight(t, rate, self.seed) == 0
            total = total + p
            num = num + F.when(left_out, p).otherwise(F.lit(0.0))
            den = den + F.when(left_out, F.lit(1)).otherwise(F.lit(0))
        oob = F.when((F.col("split") == "train") & (den > 0), num / den)
        return out.withColumns({"prediccion": total / n, "oob": oob}).drop(
            *[f"p{t}" for t in range(n)])


def oob_score(scored: DataFrame) -> DataFrame:
    """rows_scored and out-of-bag R-squared (SST around the scored rows' mean)."""
    rows = scored.where(F.col("oob").isNotNull())
    err = F.col("label") - F.col("oob")
    sse = F.sum(err * err)
    sst = F.var_pop("label") * F.count(F.lit(1))
    r2 = F.when(sst > 0, 1 - sse / sst).when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return rows.agg(F.count(F.lit(1)).alias("rows_scored"), r2.alias("oob_r2"))


def tuning_comparison(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per split: RMSE and R-squared of the default forest (before) and the tuned one (after)."""
    b = before.select("split", F.col("rmse").alias("rmse_before"), F.col("r2").alias("r2_before"))
    a = after.select("split", F.col("rmse").alias("rmse_after"), F.col("r2").alias("r2_after"))
    return (b.join(a, "split")
            .select("split", "rmse_before", "rmse_after", "r2_before", "r2_after",
                    (F.col("rmse_before") - F.col("rmse_after")).alias("rmse_gain"),
                    (F.col("r2_after") - F.col("r2_before")).alias("r2_gain")))


def tuning_verdicts(comparison: DataFrame) -> DataFrame:
    """Size of the validation gain, fit balance and validation-test consistency."""
    by = {s: comparison.where(F.col("split") == s) for s in ("train", "valid", "test")}
    v = by["valid"].select(F.col("rmse_gain").alias("gain"),
                           F.col("rmse_before").alias("vb"), F.col("rmse_after").alias("va"))
    train_after = by["train"].select("rmse_after").scalar()
    test_after = by["test"].select("rmse_after").scalar()
    gain = F.col("gain")
    fit_gap = train_after - F.col("va")
    cons = F.abs(F.col("va") - test_after)
    return v.select(
        gain.alias("gain"), (100 * gain / F.col("vb")).alias("gain_pct"),
        F.when(gain > 50, "excellent").when(gain > 10, "good").when(gain > 0, "positive")
        .otherwise("none").alias("gain_verdict"),
        fit_gap.alias("fit_gap"),
        F.when(F.abs(fit_gap) < 200, "balanced").when(fit_gap < 0, "overfit")
        .otherwise("underfit").alias("fit_verdict"),
        cons.alias("consistency_gap"),
        F.when(cons < 300, "excellent").when(cons < 500, "good").otherwise("inconsistent")
        .alias("consistency_verdict"))
