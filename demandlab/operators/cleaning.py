"""The clean daily panel: typed service days, complete weather and target.

Cleaning is a narrow (per-row) transformation: filters on the raw columns
are pushed into the Parquet scan and nothing is shuffled, so the clean panel
costs one pass over the deliveries at any scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlab.functions.calendar import calendar_columns, parse_service_day

REQUIRED_MEASURES = ("cantidad", "tmax", "tmin", "precip", "viento")
WEATHER_COLUMNS = ("tmax", "tmin", "precip", "viento")
RAW_COLUMNS = ("fecha", "empresa", "linea", "municipio", "provincia", "tipo_transporte",
               "cantidad", "tmax", "tmin", "precip", "viento", "is_feriado",
               "tipo_feriado", "nombre_feriado", "recibido_en", "lote")
CLEAN_COLUMNS = RAW_COLUMNS + ("dia_semana", "mes", "anio", "is_weekend", "t_med")


def is_present(df: DataFrame, column: str) -> Column:
    """True when the value is neither null nor (for floating columns) NaN."""
    c = F.col(column)
    dtype = df.schema[column].dataType.typeName()
    if dtype in ("double", "float"):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def all_present(df: DataFrame, columns) -> Column:
    cond = F.lit(True)
    for name in columns:
        cond = cond & is_present(df, name)
    return cond


def with_service_day(ridership: DataFrame) -> DataFrame:
    """Replace the delivered ``fecha`` text with a strictly parsed date."""
    return ridership.withColumn("fecha", parse_service_day(F.col("fecha")))


def clean_panel(ridership: DataFrame) -> DataFrame:
    """Rows with target and all four weather measures present, dates typed.

    Repeated deliveries stay repeated; text columns are kept as delivered.
    Rows whose date does not parse are kept with a null ``fecha``. Adds
    ``dia_semana`` (Monday 0), ``mes``, ``anio``, ``is_weekend`` and ``t_med``.
    """
    typed = with_service_day(ridership.where(all_present(ridership, REQUIRED_MEASURES)))
    return (typed
            .withColumns(calendar_columns(F.col("fecha")))
            .withColumn("t_med", (F.col("tmax") + F.col("tmin")) / 2)
            .select(*CLEAN_COLUMNS))


# The clean panel in DuckDB SQL over a ``ridership`` view; other checks
# build on it as a common table expression.
CLEAN_PANEL_SQL = """
SELECT fecha, empresa, linea, municipio, provincia, tipo_transporte, cantidad,
       tmax, tmin, precip, viento, is_feriado, tipo_feriado, nombre_feriado,
       recibido_en, lote,
       CAST(isodow(fecha) - 1 AS INTEGER) AS dia_semana,
       CAST(month(fecha) AS INTEGER) AS mes,
       CAST(year(fecha) AS INTEGER) AS anio,
       coalesce(CAST(isodow(fecha) - 1 >= 5 AS INTEGER), 0) AS is_weekend,
       (tmax + tmin) / 2 AS t_med
FROM (
  SELECT CASE WHEN regexp_full_match(fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(fecha, '%Y-%m-%d') AS DATE) END AS fecha,
         empresa, linea, municipio, provincia, tipo_transporte, cantidad,
         tmax, tmin, precip, viento, is_feriado, tipo_feriado, nombre_feriado,
         recibido_en, lote
  FROM ridership
  WHERE cantidad IS NOT NULL
    AND tmax IS NOT NULL AND NOT isnan(tmax)
    AND tmin IS NOT NULL AND NOT isnan(tmin)
    AND precip IS NOT NULL AND NOT isnan(precip)
    AND viento IS NOT NULL AND NOT isnan(viento)
) raw
"""


def with_clean(select_sql: str) -> str:
    """Prefix a query with the clean panel as the CTE ``clean``."""
    return f"WITH clean AS ({CLEAN_PANEL_SQL})\n{select_sql}"


INGEST_DAILY_COUNTS_SQL = with_clean("SELECT * FROM clean")
