"""The feature panel and its chronological train / valid / test split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlab.functions.calendar import (
    calendar_columns, cyclic_columns, temperature_columns)
from demandlab.operators.cleaning import WEATHER_COLUMNS, all_present, with_service_day
from demandlab.operators.series import keyed_rows, series_features

FEATURE_PANEL_COLUMNS = (
    "fecha", "linea", "municipio", "empresa", "provincia", "cantidad", "tmax", "tmin",
    "precip", "viento", "is_feriado", "recibido_en", "dia_semana", "mes", "is_weekend",
    "mes_sin", "mes_cos", "dia_sin", "dia_cos", "t_med", "t_amp", "lag_28", "has_lag_28")
SPLIT_FRACTIONS = (0.70, 0.85)


def add_model_calendar(df: DataFrame) -> DataFrame:
    """Weekday, month, weekend flag, cyclic encodings and temperature features."""
    cal = calendar_columns(F.col("fecha"))
    out = df.withColumns({"dia_semana": cal["dia_semana"], "mes": cal["mes"],
                          "is_weekend": cal["is_weekend"]})
    out = out.withColumns(cyclic_columns(F.col("mes"), F.col("dia_semana")))
    return out.withColumns(temperature_columns(F.col("tmax"), F.col("tmin")))


def build_features(ridership: DataFrame, lags=(28,)) -> DataFrame:
    """Model-ready rows: complete weather, keyed, row lags, then known target only.

    Lags are taken before rows with a null target are dropped, so such rows
    still occupy their place in the series order. Without ``lags`` the panel
    has no lag columns and no series is sorted.
    """
    rows = keyed_rows(with_service_day(ridership.where(all_present(ridership, WEATHER_COLUMNS))))
    lagged = series_features(rows, lags) if lags else rows
    columns = [c for c in FEATURE_PANEL_COLUMNS if lags or "lag_" not in c]
    return add_model_calendar(lagged.where(F.col("cantidad").isNotNull())).select(*columns)


def split_cuts(features: DataFrame, fractions=SPLIT_FRACTIONS) -> F.Column:
    """Interpolated quantiles of row day numbers, as a scalar subquery (array of doubles).

    The exact percentile keeps one counter per distinct day, so its state is
    bounded by the calendar span however many rows there are.
    """
    return (features.where(F.col("fecha").isNotNull())
            .select(F.percentile(F.unix_date("fecha"), list(fractions))).scalar())


def tag_splits(features: DataFrame, fractions=SPLIT_FRACTIONS) -> DataFrame:
    """Add ``split``: train up to the first cut, valid up to the second, test after.

    A day is never divided; rows with a null day get no split.
    """
    cuts = split_cuts(features, fractions)
    day = F.unix_date("fecha")
    split = (F.when(F.col("fecha").isNull(), F.lit(None).cast("string"))
             .when(day <= cuts[0], F.lit("train"))
             .when(day <= cuts[1], F.lit("valid"))
             .otherwise(F.lit("test")))
    return features.withColumn("split", split)


def split_summary(tagged: DataFrame) -> DataFrame:
    return (tagged.where(F.col("split").isNotNull()).groupBy("split")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("fecha").alias("first_day"),
                 F.max("fecha").alias("last_day")))


# DuckDB statement of the feature panel over a ``ridership`` view.
FEATURE_PANEL_SQL = """
WITH typed AS (
  SELECT CASE WHEN regexp_full_match(fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(fecha, '%Y-%m-%d') AS DATE) END AS fecha, * EXCLUDE (fecha)
  FROM ridership
  WHERE tmax IS NOT NULL AND NOT isnan(tmax) AND tmin IS NOT NULL AND NOT isnan(tmin)
    AND precip IS NOT NULL AND NOT isnan(precip) AND viento IS NOT NULL AND NOT isnan(viento)
    AND linea IS NOT NULL AND municipio IS NOT NULL),
lagged AS (
  SELECT *, CAST(lag(cantidad, 28) OVER (PARTITION BY linea, municipio
                ORDER BY fecha ASC NULLS LAST, recibido_en, lote, cantidad ASC NULLS FIRST,
                         empresa NULLS FIRST, provincia NULLS FIRST, tipo_transporte NULLS FIRST,
                         tmax NULLS FIRST, tmin NULLS FIRST, precip NULLS FIRST, viento NULLS FIRST,
                         is_feriado NULLS FIRST, tipo_feriado NULLS FIRST, nombre_feriado NULLS FIRST)
                AS DOUBLE) AS lag_28
  FROM typed)
SELECT fecha, linea, municipio, empresa, provincia, cantidad, tmax, tmin, precip, viento,
       is_feriado, recibido_en,
       CAST(isodow(fecha) - 1 AS INTEGER) AS dia_semana, CAST(month(fecha) AS INTEGER) AS mes,
       coalesce(CAST(isodow(fecha) - 1 >= 5 AS INTEGER), 0) AS is_weekend,
       sin(2 * pi() * month(fecha) / 12) AS mes_sin, cos(2 * pi() * month(fecha) / 12) AS mes_cos,
       sin(2 * pi() * (isodow(fecha) - 1) / 7) AS dia_sin,
       cos(2 * pi() * (isodow(fecha) - 1) / 7) AS dia_cos,
       (tmax + tmin) / 2 AS t_med, tmax - tmin AS t_amp,
       lag_28, CAST(lag_28 IS NULL AS INTEGER) AS has_lag_28
FROM lagged WHERE cantidad IS NOT NULL"""

TEMPORAL_SPLIT_SQL = f"""
WITH f AS ({FEATURE_PANEL_SQL}),
c AS (SELECT quantile_cont(CAST(fecha - DATE '1970-01-01' AS DOUBLE), 0.70) AS c1,
             quantile_cont(CAST(fecha - DATE '1970-01-01' AS DOUBLE), 0.85) AS c2
      FROM f WHERE fecha IS NOT NULL),
t AS (SELECT f.*, CASE WHEN fecha - DATE '1970-01-01' <= c1 THEN 'train'
                       WHEN fecha - DATE '1970-01-01' <= c2 THEN 'valid' ELSE 'test' END AS split
      FROM f, c WHERE fecha IS NOT NULL)
SELECT split, count(*) AS rows, min(fecha) AS first_day, max(fecha) AS last_day FROM t GROUP BY split"""

# The feature panel with its split column, as a DuckDB statement.
TAGGED_PANEL_SQL = f"""
WITH f AS ({FEATURE_PANEL_SQL}),
c AS (SELECT quantile_cont(CAST(fecha - DATE '1970-01-01' AS DOUBLE), 0.70) AS c1,
             quantile_cont(CAST(fecha - DATE '1970-01-01' AS DOUBLE), 0.85) AS c2
      FROM f WHERE fecha IS NOT NULL)
SELECT f.*, CASE WHEN fecha IS NULL THEN NULL
                 WHEN fecha - DATE '1970-01-01' <= c1 THEN 'train'
                 WHEN fecha - DATE '1970-01-01' <= c2 THEN 'valid' ELSE 'test' END AS split
FROM f, c"""
