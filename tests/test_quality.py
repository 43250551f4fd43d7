"""Merging, streaming, audits and approximate aggregates."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F
from demandlab.jobs import quality as jobs
from demandlab.jobs.common import clean, ridership
from demandlab.operators import anomalies, audits
from demandlab.plans import panel_store
from tests.oracle import assert_same, duck


def test_duplicate_key_audit_matches_duckdb(spark, odd_dir):
    assert_same(jobs.duplicate_key_audit(spark, odd_dir), duck(odd_dir), audits.DUPLICATE_KEY_AUDIT_SQL)


def test_late_arrival_matches_duckdb(spark, odd_dir):
    assert_same(jobs.late_arrival_profile(spark, odd_dir), duck(odd_dir), audits.LATE_ARRIVAL_PROFILE_SQL)


def test_null_audit_matches_pandas(spark, odd_dir):
    got = {(r.stage, r.column_name): (r.rows, r.nulls) for r in jobs.null_audit(spark, odd_dir).collect()}
    raw = ridership(spark, odd_dir).toPandas()
    for c in raw.columns:
        assert got[("raw", c)] == (len(raw), int(raw[c].isna().sum()))
    cl = clean(spark, odd_dir).toPandas()
    for c in cl.columns:
        assert got[("clean", c)] == (len(cl), int(cl[c].isna().sum()))
    assert len(got) == 16 + 21


def test_series_gaps_match_brute_force(spark, odd_dir):
    got = {(r.linea, r.municipio, r.gap_start): (r.gap_end, r.missing_days)
           for r in jobs.series_gap_audit(spark, odd_dir).collect()}
    pdf = clean(spark, odd_dir).select("linea", "municipio", "fecha").dropna().distinct().toPandas()
    want = {}
    for (l, m), g in pdf.groupby(["linea", "municipio"]):
        days = sorted(g["fecha"])
        for a, b in zip(days, days[1:]):
            if (b - a).days > 1:
                want[(l, m, a + pd.Timedelta(days=1))] = (b - pd.Timedelta(days=1), (b - a).days - 1)
    assert len(got) == len(want)
    for k, v in want.items():
        assert got[(k[0], k[1], k[2].date() if hasattr(k[2], "date") else k[2])][1] == v[1]


def test_approximate_aggregates_within_bounds(spark, odd_dir):
    pdf = clean(spark, odd_dir).toPandas()
    for r in jobs.approx_demand_quantiles(spark, odd_dir).collect():
        vals = sorted(pdf.loc[pdf.linea == r.linea, "cantidad"])
        n = len(vals)
        assert r.rows == n
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.95, r.q95)):
            ranks = [i for i, x in enumerate(vals, start=1) if x == v]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1
    for r in jobs.approx_series_count(spark, odd_dir).collect():
        sub = pdf[pdf.provincia == r.provincia]
        assert r.rows == len(sub)
        series = len(sub.dropna(subset=["linea", "municipio"])[["linea", "municipio"]].drop_duplicates())
        days = sub["fecha"].dropna().nunique()
        assert abs(r.series - series) <= 0.05 * series
        assert abs(r.days - days) <= 0.05 * days


def test_late_arrivals_count_utc_days_in_any_session_zone(spark, small_dir):
    raw = ridership(spark, small_dir)
    rows = lambda: sorted(map(tuple, audits.late_arrival_profile(raw).collect()))
    want = rows()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert rows() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_counts_at_a_limit_are_no_anomalies(spark):
    days = [(f"2024-01-{d:02d}", v) for d, v in ((1, 100), (8, 500), (15, 100), (22, 20), (29, 100))]
    rows = spark.createDataFrame(days, "fecha string, cantidad long").select(
        F.to_date("fecha").alias("fecha"), F.lit("L").alias("linea"), F.lit("m").alias("municipio"), "cantidad")
    assert anomalies.demand_anomalies(rows).count() == 0
    more = rows.withColumn("cantidad", F.when(F.col("cantidad") == 500, 501).otherwise(F.col("cantidad")))
    found = anomalies.demand_anomalies(more).first()
    assert (found.reason, found.neighbours, found.expected) == ("high", 4, 100.0)


def _deliver(spark, folder, *rows):
    """Append deliveries of one line and municipality: (day, count, day of delivery)."""
    table = spark.createDataFrame(rows, "fecha string, cantidad long, recibido string").select(
        "fecha", F.lit("L").alias("linea"), F.lit("m").alias("municipio"), "cantidad",
        F.to_timestamp("recibido").alias("recibido_en"), F.concat(F.lit("carga_"), "recibido").alias("lote"))
    table.coalesce(1).write.mode("append").parquet(f"{folder}/ridership.parquet")


def test_streams_read_folders_of_files_and_go_on(spark, tmp_path):
    folder, store = str(tmp_path), str(tmp_path / "store")
    _deliver(spark, folder, ("2024-01-01", 10, "2024-01-02"), ("2024-02-01", 4, "2024-02-02"))
    first = jobs.stream_line_daily_totals(spark, folder, store).collect()
    assert sorted((str(r.fecha), r.total, r.municipios) for r in first) == [("2024-01-01", 10, 1), ("2024-02-01", 4, 1)]
    # A correction to an unknown count takes the day's total away, though nothing else is left of that month.
    _deliver(spark, folder, ("2024-01-01", None, "2024-03-01"))
    second = jobs.stream_line_daily_totals(spark, folder, store).collect()
    assert [(str(r.fecha), r.total) for r in second] == [("2024-02-01", 4)]
    panel = jobs.stream_daily_counts(spark, folder).collect()
    assert sorted((str(r.fecha), r.cantidad) for r in panel) == [("2024-01-01", None), ("2024-02-01", 4)]


def test_streams_read_a_single_file(spark, tmp_path):
    _deliver(spark, str(tmp_path / "made"), ("2024-01-01", 10, "2024-01-02"), ("2024-01-01", 12, "2024-01-05"))
    (part,) = (tmp_path / "made/ridership.parquet").glob("part-*.parquet")
    (tmp_path / "ridership.parquet").write_bytes(part.read_bytes())
    panel = jobs.stream_daily_counts(spark, str(tmp_path)).collect()
    assert [(str(r.fecha), r.cantidad) for r in panel] == [("2024-01-01", 12)]
    totals = jobs.stream_line_daily_totals(spark, str(tmp_path)).collect()
    assert [(str(r.fecha), r.total) for r in totals] == [("2024-01-01", 12)]


def test_a_merge_that_fails_leaves_the_panel_whole(spark, tmp_path, monkeypatch):
    folder, store = str(tmp_path), str(tmp_path / "store")
    _deliver(spark, folder, ("2024-01-01", 10, "2024-01-02"))
    panel_store.merge_into_panel(spark, ridership(spark, folder), store)
    broken = F.udf(lambda day: 1 // 0, "string")
    with monkeypatch.context() as patch:
        patch.setattr(panel_store, "_with_month", lambda df: df.withColumn("service_month", broken("fecha")))
        _deliver(spark, folder, ("2024-01-01", 12, "2024-01-05"))
        try:
            panel_store.merge_into_panel(spark, ridership(spark, folder), store)
        except Exception as error:
            assert "ZeroDivisionError" in str(error)
    assert [r.cantidad for r in panel_store.read_panel(spark, store).collect()] == [10]
    panel_store.merge_into_panel(spark, ridership(spark, folder), store)  # the batch is merged again
    assert [r.cantidad for r in panel_store.read_panel(spark, store).collect()] == [12]
    panel_store.compact_panel(spark, store, str(tmp_path / "compact"))
    assert [r.cantidad for r in panel_store.read_panel(spark, str(tmp_path / "compact")).collect()] == [12]


def test_months_of_one_batch_are_read_without_a_shuffle(spark, tmp_path):
    def delivered(day, count, received):
        return spark.sql(f"""select '{day}' fecha, 'E' empresa, 'L' linea, 'm' municipio, 'P' provincia,
            'bus' tipo_transporte, {count}L cantidad, 20D tmax, 10D tmin, 0D precip, 5D viento, 0 is_feriado,
            string(null) tipo_feriado, string(null) nombre_feriado, timestamp'{received}' recibido_en, 'b' lote""")
    store = str(tmp_path / "panel")
    panel_store.merge_into_panel(spark, delivered("2024-01-05", 1, "2024-01-06").unionByName(
        delivered("2024-02-05", 2, "2024-02-06")), store)
    single = panel_store.read_panel(spark, store)
    assert "Exchange" not in single._jdf.queryExecution().executedPlan().toString()
    panel_store.merge_into_panel(spark, delivered("2024-02-05", 3, "2024-02-09"), store)
    counts = lambda months=None: sorted(r.cantidad for r in panel_store.read_panel(spark, store, months).collect())
    assert counts() == [1, 3]
    assert counts(["2024-01"]) == [1] and counts(["2024-02"]) == [3]
