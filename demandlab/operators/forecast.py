"""Forecast requests: validation, grid expansion, geocoding, weather and reports.

Every request is handled in one plan over the whole request table. Joins are
keyed (line, municipality, location, day), so Spark partitions the work by
key; the per-request reports rank municipalities with windows partitioned by
request, whose partitions hold at most (municipalities of a line) x (days of
a request) rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlab.operators.series import last_rows

HORIZON_DAYS = 16
TOP_TIMELINE = 10
TOP_HEATMAP = 15


def place_key(name: Column) -> Column:
    """Match key of a place name: trimmed, lower-cased, equal whatever its accents."""
    trimmed = F.regexp_replace(name, r"^\s+|\s+$", "")
    return F.collate(F.lower(trimmed), "UNICODE_AI")


def last_service_day(clean: DataFrame) -> Column:
    """The latest non-null service day of the clean panel, as a scalar subquery."""
    return clean.select(F.max("fecha")).scalar()


def validate_requests(requests: DataFrame, clean: DataFrame, lines: DataFrame,
                      horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Status of every request, first failing rule wins; missing dates default to last + 1."""
    last = last_service_day(clean)
    default = F.date_add(last, 1)
    known = lines.select("linea").distinct().withColumn("known", F.lit(True))
    out = (requests.join(known, "linea", "left")
           .withColumn("start", F.coalesce("fecha_desde", default))
           .withColumn("end", F.coalesce("fecha_hasta", default)))
    status = (F.when(F.col("start") > F.col("end"), F.lit("start_after_end"))
              .when(F.col("end") > F.date_add(last, horizon_days), F.lit("beyond_horizon"))
              .when(F.col("known").isNull(), F.lit("unknown_line"))
              .otherwise(F.lit("ok")))
    return out.select(
        "request_id", "linea", "start", "end", status.alias("status"),
        F.when(status == "ok", F.datediff("end", "start") + 1).cast("int").alias("days"))


def forecast_grid(validated: DataFrame, lines: DataFrame, attributes: DataFrame) -> DataFrame:
    """One row per valid request x municipality of its line x day, with default attributes."""
    ok = validated.where(F.col("status") == "ok").select("request_id", "linea", "start", "end")
    expanded = (ok.join(lines.select("linea", "municipio"), "linea")
                .select("request_id", "linea", "municipio",
                        F.explode(F.sequence("start", "end")).alias("fecha")))
    return (expanded.join(attributes.select("linea", "municipio", "empresa", "provincia"),
                          ["linea", "municipio"], "left")
            .select("request_id", "fecha", "linea", "municipio", "empresa", "provincia",
                    F.lit("").alias("tipo_transporte"), F.lit(0).alias("is_feriado"),
                    F.lit("").alias("tipo_feriado"), F.lit("").alias("nombre_feriado"),
                    F.lit(None).cast("bigint").alias("cantidad")))


def resolve_centroids(attributes: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Coordinates per (municipio, provincia): municipality match, else province, else none."""
    places = attributes.select("municipio", "provincia").distinct().withColumns(
        {"m_key": place_key(F.col("municipio")), "p_key": place_key(F.col("provincia"))})
    mun_lookups = geocoded.where((F.col("kind") == "municipio") & F.col("valid")).select(
        place_key(F.col("name")).alias("m_key"), F.col("filter_provincia"),
        "consultado_en", "lookup_id", "lat", "lon")
    matched = places.join(mun_lookups, "m_key").where(
        F.col("filter_provincia").isNull() | (place_key(F.col("filter_provincia")) == F.col("p_key")))
    order = F.struct("consultado_en", "lookup_id")
    best_mun = (matched.groupBy("municipio", "provincia")
                .agg(F.max_by(F.struct("lat", "lon"), order).alias("m")))
    prov_lookups = (geocoded.where((F.col("kind") == "provincia") & F.col("valid"))
                    .groupBy(place_key(F.col("name")).alias("p_key"))
                    .agg(F.max_by(F.struct("lat", "lon"), F.struct("consultado_en", "lookup_id"))
                         .alias("p")))
    joined = (places.join(best_mun, ["municipio", "provincia"], "left")
              .join(prov_lookups, "p_key", "left"))
    mun_ok = (F.col("m.lat").isNotNull() & F.col("m.lon").isNotNull()
              & (F.col("m.lat") != 0) & (F.col("m.lon") != 0))
    prov_ok = F.col("p.lat").isNotNull() & F.col("p.lon").isNotNull()
    return joined.select(
        "municipio", "provincia",
        F.when(mun_ok, F.col("m.lat")).when(prov_ok, F.col("p.lat")).alias("lat"),
        F.when(mun_ok, F.col("m.lon")).when(prov_ok, F.col("p.lon")).alias("lon"),
        F.when(mun_ok, F.lit("municipio")).when(prov_ok, F.lit("provincia"))
        .otherwise(F.lit("none")).alias("source"))


def latest_weather(weather_days: DataFrame) -> DataFrame:
    """Per (lat, lon, fuente, fecha): the values of the latest response (then greatest id)."""
    values = F.struct("tmax", "tmin", "precip", "viento")
    return (weather_days.groupBy("lat", "lon", "fuente", "fecha")
            .agg(F.max_by(values, F.struct("consultado_en", "lookup_id")).alias("w"))
            .select("lat", "lon", "fuente", "fecha", "w.*"))


def attach_weather(grid: DataFrame, centroids: DataFrame, weather_days: DataFrame,
                   as_of: Column) -> DataFrame:
    """Grid rows with coordinates and the observed (<= as_of) or forecast weather of their day."""
    located = (grid.join(centroids.select("municipio", "provincia", "lat", "lon"),
                         ["municipio", "provincia"], "left")
               .withColumn("fuente", F.when(F.col("fecha") <= as_of, F.lit("archive"))
                           .otherwise(F.lit("forecast"))))
    return located.join(latest_weather(weather_days), ["lat", "lon", "fuente", "fecha"], "left")


def network_grid(clean: DataFrame, attributes: DataFrame, past: DataFrame,
                 horizon_days: int = HORIZON_DAYS, lag: int = 28) -> DataFrame:
    """Every series and each of the next ``horizon_days`` days, with the count ``lag`` rows before.

    ``past`` has all dated rows of the series that lags are counted on. If the coming days follow
    a series' last row one by one, day d looks back at the row in place ``lag + 1 - d`` from the
    end. Series that ended long ago are included; ``last_day`` tells them.
    """
    last = last_service_day(clean)
    recent = last_rows(past, lag).select(
        "linea", "municipio", F.date_add(last, lag + 1 - F.col("place")).alias("fecha"),
        F.col("cantidad").cast("double").alias("lag_28"))
    ended = (clean.groupBy("linea", "municipio").agg(F.max("fecha").alias("last_day")))
    days = F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days)))
    return (attributes.select("linea", "municipio", "provincia")
            .join(ended, ["linea", "municipio"], "left").withColumn("fecha", days)
            .join(recent, ["linea", "municipio", "fecha"], "left"))


WEATHER_GRID_COLUMNS = ("request_id", "municipio", "fecha", "lat", "lon", "fuente",
                        "tmax", "tmin", "precip", "viento")


def baseline_forecast(grid: DataFrame, clean: DataFrame) -> DataFrame:
    """Seasonal-naive prediction: series-weekday mean, else series mean, else global mean."""
    keyed = clean.where(F.col("linea").isNotNull() & F.col("municipio").isNotNull())
    by_day = (keyed.where(F.col("dia_semana").isNotNull())
              .groupBy("linea", "municipio", "dia_semana")
              .agg(F.avg("cantidad").alias("p_day")))
    by_series = keyed.groupBy("linea", "municipio").agg(F.avg("cantidad").alias("p_series"))
    overall = clean.select(F.avg("cantidad")).scalar()
    return (grid.withColumn("dia_semana", F.weekday("fecha"))
            .join(by_day, ["linea", "municipio", "dia_semana"], "left")
            .join(by_series, ["linea", "municipio"], "left")
            .select("request_id", "linea", "municipio", "provincia", "fecha",
                    F.coalesce("p_day", "p_series", overall).alias("prediccion")))


def forecast_total(forecast: DataFrame) -> DataFrame:
    return forecast.groupBy("request_id").agg(F.sum("prediccion").alias("total"),
                                              F.count(F.lit(1)).alias("rows"))


def forecast_daily_totals(forecast: DataFrame) -> DataFrame:
    """Per request and day: summed prediction rounded half to even."""
    return (forecast.groupBy("request_id", "fecha")
            .agg(F.bround(F.sum("prediccion"), 0).cast("bigint").alias("total")))


def top_municipios_per_request(forecast: DataFrame, k: int) -> DataFrame:
    """(request_id, municipio) of each request's k largest municipalities by summed prediction."""
    sums = forecast.groupBy("request_id", "municipio").agg(F.sum("prediccion").alias("s"))
    rank = F.row_number().over(Window.partitionBy("request_id")
                               .orderBy(F.desc("s"), F.asc("municipio")))
    return sums.withColumn("r", rank).where(F.col("r") <= k).select("request_id", "municipio")


def forecast_top_timeline(forecast: DataFrame, k: int = TOP_TIMELINE) -> DataFrame:
    kept = forecast.join(top_municipios_per_request(forecast, k), ["request_id", "municipio"],
                         "left_semi")
    day_total = F.sum("prediccion").over(Window.partitionBy("request_id", "fecha"))
    return kept.select("request_id", "municipio", "fecha", "prediccion",
                       day_total.alias("day_total"))


def forecast_breakdown(timeline: DataFrame, days=None) -> DataFrame:
    """Per request: summed prediction by municipality over the chosen days, ranked."""
    rows = timeline if not days else timeline.where(
        F.col("fecha").isin([F.lit(d).cast("date") for d in days]))
    sums = rows.groupBy("request_id", "municipio").agg(F.sum("prediccion").alias("total"))
    rank = F.row_number().over(Window.partitionBy("request_id")
                               .orderBy(F.desc("total"), F.asc("municipio")))
    return sums.withColumn("rank", rank.cast("int"))


def forecast_heatmap(forecast: DataFrame, k: int = TOP_HEATMAP) -> DataFrame:
    """Municipality x day cells of each request's k largest municipalities; empty cells null.

    A request's cells are at most k x (days in the request), bounded by the
    forecast horizon.
    """
    top = top_municipios_per_request(forecast, k)
    days = forecast.select("request_id", "fecha").distinct()
    cells = top.join(days, "request_id")
    sums = forecast.groupBy("request_id", "municipio", "fecha").agg(
        F.sum("prediccion").alias("value"))
    return cells.join(sums, ["request_id", "municipio", "fecha"], "left").select(
        "request_id", "municipio", "fecha", "value")


def forecast_table(forecast: DataFrame) -> DataFrame:
    order = Window.partitionBy("request_id").orderBy(
        F.asc("fecha"), F.desc("prediccion"), F.asc("municipio"))
    return forecast.select(
        "request_id", F.row_number().over(order).cast("int").alias("position"), "fecha",
        "municipio", "provincia", "linea",
        F.bround("prediccion", 0).cast("bigint").alias("prediccion"))


def forecast_weather_view(forecast: DataFrame, weather_grid: DataFrame) -> DataFrame:
    joined = forecast.join(weather_grid.select("request_id", "municipio", "fecha", "tmax", "tmin",
                                               "precip", "viento"),
                           ["request_id", "municipio", "fecha"], "left")
    return joined.select("request_id", "fecha", "municipio", "prediccion",
                         ((F.col("tmax") + F.col("tmin")) / 2).alias("t_med"), "precip", "viento")


def conform_scenarios(scenarios: DataFrame) -> DataFrame:
    """What-if rows in the ridership layout (null target, '' for absent text)."""
    return scenarios.select(
        "scenario_id", "fecha", F.coalesce("empresa", F.lit("")).alias("empresa"), "linea",
        "municipio", F.lit("").alias("provincia"), F.lit("").alias("tipo_transporte"),
        F.lit(None).cast("bigint").alias("cantidad"), "tmax", "tmin", "precip", "viento",
        F.coalesce(F.col("is_feriado").cast("int"), F.lit(0)).alias("is_feriado"),
        F.coalesce("tipo_feriado", F.lit("")).alias("tipo_feriado"),
        F.lit("").alias("nombre_feriado"), "lag_1", "lag_7", "lag_28")


def _forecast_sql(select_sql: str) -> str:
    from demandlab.operators.cleaning import CLEAN_PANEL_SQL
    return f"""
WITH clean AS ({CLEAN_PANEL_SQL}),
last AS (SELECT max(fecha) AS last FROM clean),
lines AS (SELECT DISTINCT linea, municipio FROM clean WHERE linea IS NOT NULL AND municipio IS NOT NULL),
attrs AS (
  SELECT g.linea, g.municipio, coalesce(e.empresa, '') AS empresa, coalesce(p.provincia, '') AS provincia
  FROM lines g
  LEFT JOIN (SELECT linea, municipio, empresa, row_number() OVER (PARTITION BY linea, municipio
                    ORDER BY count(*) DESC, empresa) AS r
             FROM clean WHERE empresa IS NOT NULL AND linea IS NOT NULL AND municipio IS NOT NULL
             GROUP BY linea, municipio, empresa) e ON e.linea = g.linea AND e.municipio = g.municipio AND e.r = 1
  LEFT JOIN (SELECT linea, municipio, provincia, row_number() OVER (PARTITION BY linea, municipio
                    ORDER BY count(*) DESC, provincia) AS r
             FROM clean WHERE provincia IS NOT NULL AND linea IS NOT NULL AND municipio IS NOT NULL
             GROUP BY linea, municipio, provincia) p ON p.linea = g.linea AND p.municipio = g.municipio AND p.r = 1),
req AS (
  SELECT request_id, linea, coalesce(fecha_desde, last + 1) AS start,
         coalesce(fecha_hasta, last + 1) AS "end", last FROM forecast_requests, last),
validated AS (
  SELECT request_id, linea, start, "end",
         CASE WHEN start > "end" THEN 'start_after_end'
              WHEN "end" > last + 16 THEN 'beyond_horizon'
              WHEN linea NOT IN (SELECT linea FROM lines) THEN 'unknown_line'
              ELSE 'ok' END AS status
  FROM req),
grid AS (
  SELECT v.request_id, CAST(d AS DATE) AS fecha, v.linea, l.municipio, a.empresa, a.provincia
  FROM validated v JOIN lines l ON l.linea = v.linea
  JOIN attrs a ON a.linea = l.linea AND a.municipio = l.municipio,
  LATERAL unnest(generate_series(v.start, v."end", INTERVAL 1 DAY)) AS t(d)
  WHERE v.status = 'ok'),
by_day AS (SELECT linea, municipio, dia_semana, avg(cantidad) AS p FROM clean
           WHERE linea IS NOT NULL AND municipio IS NOT NULL AND dia_semana IS NOT NULL GROUP BY ALL),
by_series AS (SELECT linea, municipio, avg(cantidad) AS p FROM clean
              WHERE linea IS NOT NULL AND municipio IS NOT NULL GROUP BY ALL),
overall AS (SELECT avg(cantidad) AS p FROM clean),
forecast AS (
  SELECT g.request_id, g.linea, g.municipio, g.provincia, g.fecha,
         coalesce(d.p, s.p, o.p) AS prediccion
  FROM grid g CROSS JOIN overall o
  LEFT JOIN by_day d ON d.linea = g.linea AND d.municipio = g.municipio
                     AND d.dia_semana = isodow(g.fecha) - 1
  LEFT JOIN by_series s ON s.linea = g.linea AND s.municipio = g.municipio),
sums AS (SELECT request_id, municipio, sum(prediccion) AS s,
                row_number() OVER (PARTITION BY request_id ORDER BY sum(prediccion) DESC, municipio) AS r
         FROM forecast GROUP BY request_id, municipio),
timeline AS (
  SELECT f.request_id, f.municipio, f.fecha, f.prediccion,
         sum(f.prediccion) OVER (PARTITION BY f.request_id, f.fecha) AS day_total
  FROM forecast f JOIN sums s ON s.request_id = f.request_id AND s.municipio = f.municipio AND s.r <= 10)
{select_sql}"""


# DuckDB statements of the forecast-request jobs.
VALIDATE_FORECAST_REQUESTS_SQL = _forecast_sql("""
SELECT request_id, linea, start, "end", status,
       CASE WHEN status = 'ok' THEN CAST("end" - start + 1 AS INTEGER) END AS days
FROM validated""")

FORECAST_GRID_SQL = _forecast_sql("""
SELECT request_id, fecha, linea, municipio, empresa, provincia, '' AS tipo_transporte,
       0 AS is_feriado, '' AS tipo_feriado, '' AS nombre_feriado, CAST(NULL AS BIGINT) AS cantidad
FROM grid""")

BASELINE_FORECAST_SQL = _forecast_sql("SELECT * FROM forecast")

FORECAST_TOTAL_SQL = _forecast_sql("""
SELECT request_id, sum(prediccion) AS total, count(*) AS rows FROM forecast GROUP BY request_id""")

FORECAST_DAILY_TOTALS_SQL = _forecast_sql("""
SELECT request_id, fecha, CAST(round_even(sum(prediccion), 0) AS BIGINT) AS total
FROM forecast GROUP BY request_id, fecha""")

FORECAST_TOP_TIMELINE_SQL = _forecast_sql("SELECT * FROM timeline")

FORECAST_BREAKDOWN_SQL = _forecast_sql("""
SELECT request_id, municipio, sum(prediccion) AS total,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY sum(prediccion) DESC, municipio) AS INTEGER) AS rank
FROM timeline GROUP BY request_id, municipio""")

FORECAST_HEATMAP_SQL = _forecast_sql("""
, cells AS (SELECT s.request_id, s.municipio, d.fecha FROM sums s
            JOIN (SELECT DISTINCT request_id, fecha FROM forecast) d ON d.request_id = s.request_id
            WHERE s.r <= 15)
SELECT c.request_id, c.municipio, c.fecha, v.value FROM cells c
LEFT JOIN (SELECT request_id, municipio, fecha, sum(prediccion) AS value FROM forecast GROUP BY ALL) v
  ON v.request_id = c.request_id AND v.municipio = c.municipio AND v.fecha = c.fecha""")

FORECAST_TABLE_SQL = _forecast_sql("""
SELECT request_id,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY fecha, prediccion DESC, municipio) AS INTEGER) AS position,
       fecha, municipio, provincia, linea, CAST(round_even(prediccion, 0) AS BIGINT) AS prediccion
FROM forecast""")

CONFORM_SCENARIO_ROWS_SQL = """
SELECT scenario_id, fecha, coalesce(empresa, '') AS empresa, linea, municipio, '' AS provincia,
       '' AS tipo_transporte, CAST(NULL AS BIGINT) AS cantidad, tmax, tmin, precip, viento,
       coalesce(CAST(is_feriado AS INTEGER), 0) AS is_feriado, coalesce(tipo_feriado, '') AS tipo_feriado,
       '' AS nombre_feriado, lag_1, lag_7, lag_28
FROM scenarios"""


_KEY = "strip_accents(lower(regexp_replace({x}, '^\\s+|\\s+$', '', 'g')))"


def _place(x: str) -> str:
    return _KEY.format(x=x)


_GEO_CTES = f"""
, places AS (SELECT DISTINCT municipio, provincia, {_place('municipio')} AS mk, {_place('provincia')} AS pk
             FROM attrs),
gm AS (SELECT lookup_id, {_place('municipio')} AS mk,
              CASE WHEN provincia IS NOT NULL THEN {_place('provincia')} END AS fpk, consultado_en,
              TRY_CAST(json_extract_string(payload, '$.municipios[0].centroide_lat') AS DOUBLE) AS lat,
              TRY_CAST(json_extract_string(payload, '$.municipios[0].centroide_lon') AS DOUBLE) AS lon
       FROM geocoder_municipios WHERE http_status = 200 AND json_valid(payload)),
bm AS (SELECT p.municipio, p.provincia, g.lat, g.lon,
              row_number() OVER (PARTITION BY p.municipio, p.provincia
                                 ORDER BY g.consultado_en DESC, g.lookup_id DESC) AS r
       FROM places p JOIN gm g ON g.mk = p.mk AND (g.fpk IS NULL OR g.fpk = p.pk)),
gp AS (SELECT {_place('provincia')} AS pk,
              TRY_CAST(json_extract_string(payload, '$.provincias[0].centroide_lat') AS DOUBLE) AS lat,
              TRY_CAST(json_extract_string(payload, '$.provincias[0].centroide_lon') AS DOUBLE) AS lon,
              row_number() OVER (PARTITION BY {_place('provincia')} ORDER BY consultado_en DESC, lookup_id DESC) AS r
       FROM geocoder_provincias WHERE http_status = 200 AND json_valid(payload)),
cent AS (
  SELECT p.municipio, p.provincia,
         CASE WHEN bm.lat IS NOT NULL AND bm.lon IS NOT NULL AND bm.lat <> 0 AND bm.lon <> 0 THEN bm.lat
              WHEN gp.lat IS NOT NULL AND gp.lon IS NOT NULL THEN gp.lat END AS lat,
         CASE WHEN bm.lat IS NOT NULL AND bm.lon IS NOT NULL AND bm.lat <> 0 AND bm.lon <> 0 THEN bm.lon
              WHEN gp.lat IS NOT NULL AND gp.lon IS NOT NULL THEN gp.lon END AS lon,
         CASE WHEN bm.lat IS NOT NULL AND bm.lon IS NOT NULL AND bm.lat <> 0 AND bm.lon <> 0 THEN 'municipio'
              WHEN gp.lat IS NOT NULL AND gp.lon IS NOT NULL THEN 'provincia' ELSE 'none' END AS source
  FROM places p LEFT JOIN bm ON bm.municipio = p.municipio AND bm.provincia = p.provincia AND bm.r = 1
  LEFT JOIN gp ON gp.pk = p.pk AND gp.r = 1),
wr AS (
  SELECT lookup_id, lat, lon, fuente, consultado_en, json_extract(payload, '$.daily') AS d
  FROM weather_responses WHERE http_status = 200 AND json_valid(payload)),
wt AS (SELECT wr.*, unnest(range(CAST(json_array_length(json_extract(d, '$.time')) AS BIGINT))) AS i
       FROM wr WHERE json_type(json_extract(d, '$.time')) = 'ARRAY'),
wd AS (
  SELECT lat, lon, fuente, TRY_CAST(json_extract_string(d, '$.time[' || i || ']') AS DATE) AS fecha,
         TRY_CAST(json_extract_string(d, '$.temperature_2m_max[' || i || ']') AS DOUBLE) AS tmax,
         TRY_CAST(json_extract_string(d, '$.temperature_2m_min[' || i || ']') AS DOUBLE) AS tmin,
         TRY_CAST(json_extract_string(d, '$.precipitation_sum[' || i || ']') AS DOUBLE) AS precip,
         TRY_CAST(json_extract_string(d, '$.windspeed_10m_max[' || i || ']') AS DOUBLE) AS viento,
         row_number() OVER (PARTITION BY lat, lon, fuente,
                            TRY_CAST(json_extract_string(d, '$.time[' || i || ']') AS DATE)
                            ORDER BY consultado_en DESC, lookup_id DESC) AS r
  FROM wt),
wg AS (
  SELECT g.request_id, g.municipio, g.fecha, c.lat, c.lon,
         CASE WHEN g.fecha <= (SELECT last FROM last) THEN 'archive' ELSE 'forecast' END AS fuente
  FROM grid g LEFT JOIN cent c ON c.municipio = g.municipio AND c.provincia = g.provincia),
weather_grid AS (
  SELECT wg.*, wd.tmax, wd.tmin, wd.precip, wd.viento FROM wg
  LEFT JOIN wd ON wd.lat = wg.lat AND wd.lon = wg.lon AND wd.fuente = wg.fuente
              AND wd.fecha = wg.fecha AND wd.r = 1)"""

RESOLVE_CENTROIDS_SQL = _forecast_sql(_GEO_CTES + "\nSELECT * FROM cent")

ATTACH_FORECAST_WEATHER_SQL = _forecast_sql(_GEO_CTES + """
SELECT request_id, municipio, fecha, lat, lon, fuente, tmax, tmin, precip, viento FROM weather_grid""")

FORECAST_WEATHER_VIEW_SQL = _forecast_sql(_GEO_CTES + """
SELECT f.request_id, f.fecha, f.municipio, f.prediccion, (w.tmax + w.tmin) / 2 AS t_med,
       w.precip, w.viento
FROM forecast f LEFT JOIN weather_grid w
  ON w.request_id = f.request_id AND w.municipio = f.municipio AND w.fecha = f.fecha""")
