"""Periodic runs against a search of all stretches."""

import random

import numpy as np
from pyspark.sql import functions as F

from demandlab.llm.periodic_runs import find_runs, periodic_runs, run_report


def plain_runs(words, least=12):
    """Every maximal stretch of each lag, smallest period first."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        start = None
        for i in range(lag, len(words) + 1):
            same = i < len(words) and words[i] == words[i - lag]
            if same and start is None:
                start = i
            if not same and start is not None:
                first, length = start - lag, i - start + lag
                if length >= max(least, 2 * lag):
                    found.setdefault((first, length), lag)
                start = None
    return sorted((s, n, lag) for (s, n), lag in found.items())


def test_runs_equal_a_search_of_all_lags():
    draw = random.Random(5)
    for size in range(1500):
        n = draw.choice([12, 13, 25, 60, 150])
        words = [draw.randrange(draw.choice([1, 2, 2, 3])) for _ in range(n)]
        if size % 3 == 0:  # nested periods with a few changed words
            part = words[:draw.randint(1, n)]
            words = (part * n)[:n]
            for _ in range(draw.randrange(3)):
                words[draw.randrange(n)] = 7
        got = find_runs(np.array(words))
        assert sorted(got) == plain_runs(words), words


def test_long_monotonous_texts_take_no_square_time():
    same = np.zeros(400_000, np.int64)
    assert find_runs(same) == [(0, 400_000, 1)]
    block = np.tile([*[0] * 99, 1], 3000)
    assert (0, 300_000, 100) in find_runs(block)


def test_report_of_odd_rows(spark):
    line = "uno dos tres cuatro "
    rows = [(1, None, "x"), (2, "", "x"), (3, "a b c", "x"), (4, line * 5 + "fin", "x"),
            (4, line * 5 + "fin", "x"), (5, "a\u00A0b " * 12, "x"), (6, " \t\n", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    got = sorted(run_report(docs).collect())
    assert [(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in got] == [
        (1, 0, None, None, None, None), (2, 0, None, None, None, None),
        (3, 0, None, None, None, None), (4, 1, 0, 20, 4, 5000), (4, 1, 0, 20, 4, 5000),
        (5, 1, 0, 12, 1, 12000), (6, 0, None, None, None, None)]
    assert got[0].runs_sha256 == got[1].collapsed_sha256  # both of nothing
    kept = docs.where("doc_id = 4").select(periodic_runs("text").alias("r")).first().r
    assert kept.collapsed == "uno dos tres cuatro fin" and kept.n_words == 21
    assert run_report(docs.where(F.lit(False))).count() == 0
