"""Forecast requests, geocoding, weather and reports."""

from __future__ import annotations

import datetime as dt

import pytest

from demandlab.jobs import forecast as jobs
from demandlab.operators import forecast as fc
from tests.oracle import assert_same, duck


def test_horizon_rules(spark):
    clean = spark.createDataFrame([(dt.date(2024, 6, 30), "L", "m")], "fecha date, linea string, municipio string")
    lines = clean.select("linea", "municipio")
    reqs = spark.createDataFrame(
        [(1, "L", dt.date(2024, 7, 1), dt.date(2024, 7, 16)), (2, "L", dt.date(2024, 7, 1), dt.date(2024, 7, 17)),
         (3, "L", dt.date(2024, 7, 5), dt.date(2024, 7, 1)), (4, "X", None, None), (5, "L", None, None)],
        "request_id long, linea string, fecha_desde date, fecha_hasta date")
    got = {r.request_id: (r.status, r.days) for r in fc.validate_requests(reqs, clean, lines).collect()}
    assert got == {1: ("ok", 16), 2: ("beyond_horizon", None), 3: ("start_after_end", None),
                   4: ("unknown_line", None), 5: ("ok", 1)}


def test_heatmap_keeps_empty_cells(spark):
    fcst = spark.createDataFrame([(1, "A", dt.date(2024, 7, 1), 5.0), (1, "B", dt.date(2024, 7, 2), 7.0)],
                                 "request_id long, municipio string, fecha date, prediccion double")
    rows = fc.forecast_heatmap(fcst).collect()
    assert len(rows) == 4 and sum(r.value is None for r in rows) == 2


def test_table_rounds_half_to_even(spark):
    fcst = spark.createDataFrame([(1, "A", "p", "L", dt.date(2024, 7, 1), 2.5), (1, "B", "p", "L", dt.date(2024, 7, 1), 3.5)],
                                 "request_id long, municipio string, provincia string, linea string, fecha date, prediccion double")
    got = {r.municipio: (r.prediccion, r.position) for r in fc.forecast_table(fcst).collect()}
    assert got == {"A": (2, 2), "B": (4, 1)}


def test_place_names_match_whatever_their_accents(spark):
    names = [("Győr", " gyor"), ("Tōkyō", "TOKYO"), ("Pe\u0301rez", "Pérez"), ("Ýñ", "yn"), ("Paz", "Pas")]
    rows = spark.createDataFrame(names, "a string, b string")
    same = rows.select((fc.place_key(rows.a) == fc.place_key(rows.b)).alias("same")).collect()
    assert [r.same for r in same] == [True] * 4 + [False]


def test_centroid_fallbacks(spark):
    # Made-up geocoder answers for the test.
    attrs = spark.createDataFrame([("L", "Sán X ", "P"), ("L", "zero", "P"), ("L", "nowhere", "Q")],
                                  "linea string, municipio string, provincia string")
    geo = spark.createDataFrame(
        [("municipio", 1, "san x", dt.datetime(2024, 1, 1), 200, 1, -30.0, -60.0, True, None),
         ("municipio", 2, "san x", dt.datetime(2024, 1, 2), 200, 1, -31.0, -61.0, True, "otra"),
         ("municipio", 3, "zero", dt.datetime(2024, 1, 1), 200, 1, 0.0, -60.0, True, None),
         ("provincia", 4, "p", dt.datetime(2024, 1, 1), 200, 1, -35.0, 0.0, True, None)],
        "kind string, lookup_id long, name string, consultado_en timestamp, http_status int, "
        "candidates int, lat double, lon double, valid boolean, filter_provincia string")
    got = {r.municipio: (r.lat, r.lon, r.source) for r in fc.resolve_centroids(attrs, geo).collect()}
    assert got == {"Sán X ": (-30.0, -60.0, "municipio"), "zero": (-35.0, 0.0, "provincia"),
                   "nowhere": (None, None, "none")}


GEO = [
    ("resolve_centroids", jobs.resolve_centroids, fc.RESOLVE_CENTROIDS_SQL),
    ("attach_forecast_weather", jobs.attach_forecast_weather, fc.ATTACH_FORECAST_WEATHER_SQL),
    ("forecast_weather_view", jobs.forecast_weather_view, fc.FORECAST_WEATHER_VIEW_SQL),
]


@pytest.mark.parametrize("name,job,sql", GEO, ids=[c[0] for c in GEO])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_geocoding_and_weather_match_duckdb(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
