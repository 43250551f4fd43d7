"""Growth, holidays, companies, regular series and exact ranks against plain versions."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from demandlab.jobs import quality as jobs
from demandlab.jobs.common import ridership
from demandlab.operators import history
from demandlab.operators.ranking import quantiles, ranked
from tests.oracle import assert_same, duck

DAY = dt.timedelta(days=1)


@pytest.mark.parametrize("job,sql", [(jobs.like_for_like_growth, history.LIKE_FOR_LIKE_GROWTH_SQL),
                                     (jobs.holiday_effect, history.HOLIDAY_EFFECT_SQL)])
def test_matches_duckdb(spark, small_dir, odd_dir, job, sql):
    for folder in (small_dir, odd_dir):
        got = job(spark, folder)
        assert got.count() > 0
        assert_same(got, duck(folder), sql)


def _count(rows):
    low = dt.datetime.min
    return max(rows, key=lambda r: (r.recibido_en or low, r.lote, r.cantidad is not None, r.cantidad or 0)).cantidad


def test_ranks_and_quantiles_of_a_group_over_many_tasks(spark):
    draw = random.Random(2)
    rows = [(draw.choice(["hot"] * 8 + ["b", None]), float(draw.choice([1, 1, 2, draw.random()])))
            for _ in range(5000)] + [("one", 7.0)]
    table = spark.createDataFrame(rows, "k string, v double").repartition(7)
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    placed = ranked(table, ["k"], ["v"]).collect()
    for k, values in groups.items():
        assert [r.v for r in sorted((r for r in placed if r.k == k), key=lambda r: r["rank"])] == sorted(values)
        assert {r["rank"] for r in placed if r.k == k} == set(range(len(values)))
    got = {r.k: r for r in quantiles(table, ["k"], "v", {"low": 0.1, "high": 0.9}).collect()}
    for k, values in groups.items():
        assert (got[k].low, got[k].high) == pytest.approx(tuple(np.quantile(values, [0.1, 0.9])))
    whole = quantiles(table, [], "v", {"middle": 0.5}).first()
    assert whole.rows == len(rows) and whole.middle == pytest.approx(np.median([v for _, v in rows]))
