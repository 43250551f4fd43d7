"""Data-quality audits of the delivered ridership rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlab.functions.calendar import parse_service_day
from demandlab.operators.cleaning import RAW_COLUMNS


def _missing(df: DataFrame, column: str) -> F.Column:
    c = F.col(column)
    if df.schema[column].dataType.typeName() in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(df: DataFrame, stage: str) -> DataFrame:
    """One row per column: stage, Spark type name, row count and nulls (NaN counted)."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(_missing(df, c)).alias(f"n{i}") for i, c in enumerate(cols)])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    parts = ", ".join(f"'{c}', '{types[c]}', n{i}" for i, c in enumerate(cols))
    return wide.selectExpr(
        f"'{stage}' AS stage", "__rows AS rows",
        f"stack({len(cols)}, {parts}) AS (column_name, column_type, nulls)"
    ).select("stage", "column_name", "column_type", "rows", "nulls")


def null_audit(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Shape and missing values before ('raw') and after ('clean') cleaning."""
    return null_profile(raw, "raw").unionByName(null_profile(clean, "clean"))


def duplicate_key_audit(raw: DataFrame) -> DataFrame:
    """Keys (date text, line, municipality) delivered more than once.

    Rows are first collapsed to distinct versions (one shuffle of the table,
    pre-aggregated map-side), then versions are summarised per key, so a key
    delivered many times never materialises its copies in one place.
    """
    keyed = raw.where(F.col("fecha").isNotNull() & F.col("linea").isNotNull()
                      & F.col("municipio").isNotNull())
    versions = keyed.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy("fecha", "linea", "municipio")
            .agg(F.sum("n").alias("copies"),
                 F.count(F.lit(1)).alias("distinct_versions"),
                 F.count_distinct("cantidad").alias("distinct_counts"),
                 F.min("recibido_en").alias("first_received"),
                 F.max("recibido_en").alias("last_received"))
            .where(F.col("copies") >= 2))


def series_gap_audit(clean: DataFrame) -> DataFrame:
    """Calendar gaps inside each (line, municipality) series.

    Each series holds at most one row per day after ``distinct``, so the
    per-series window is bounded by the calendar span, not the data volume.
    """
    days = (clean.where(F.col("linea").isNotNull() & F.col("municipio").isNotNull()
                        & F.col("fecha").isNotNull())
            .select("linea", "municipio", "fecha").distinct())
    nxt = F.lead("fecha").over(Window.partitionBy("linea", "municipio").orderBy("fecha"))
    return (days.withColumn("next_day", nxt)
            .where(F.datediff("next_day", "fecha") > 1)
            .select("linea", "municipio", F.date_add("fecha", 1).alias("gap_start"),
                    F.date_sub("next_day", 1).alias("gap_end"),
                    (F.datediff("next_day", "fecha") - 1).cast("int").alias("missing_days")))


def late_arrival_profile(raw: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per UTC delivery day: rows, rows more than ``late_after_days`` late, max delay."""
    typed = raw.select(parse_service_day(F.col("fecha")).alias("fecha"),
                       F.date_from_unix_date(F.floor(F.unix_micros("recibido_en") / 86_400_000_000)
                                             .cast("int")).alias("received_day"))
    delay = F.datediff("received_day", "fecha")
    return (typed.where(F.col("fecha").isNotNull())
            .groupBy("received_day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(delay > late_after_days).alias("late_rows"),
                 F.max(delay).cast("int").alias("max_delay_days")))


_TYPED = """
  SELECT CASE WHEN regexp_full_match(fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(fecha, '%Y-%m-%d') AS DATE) END AS fecha, recibido_en
  FROM ridership"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH t AS ({_TYPED})
SELECT CAST(recibido_en AS DATE) AS received_day, count(*) AS rows,
       count(*) FILTER (WHERE CAST(recibido_en AS DATE) - fecha > 1) AS late_rows,
       CAST(max(CAST(recibido_en AS DATE) - fecha) AS INTEGER) AS max_delay_days
FROM t WHERE fecha IS NOT NULL GROUP BY 1"""

DUPLICATE_KEY_AUDIT_SQL = """
SELECT r.fecha, r.linea, r.municipio, count(*) AS copies,
       count(DISTINCT (r.fecha, r.empresa, r.linea, r.municipio, r.provincia, r.tipo_transporte,
                       r.cantidad, r.tmax, r.tmin, r.precip, r.viento, r.is_feriado,
                       r.tipo_feriado, r.nombre_feriado, r.recibido_en, r.lote)) AS distinct_versions,
       count(DISTINCT r.cantidad) AS distinct_counts,
       min(r.recibido_en) AS first_received, max(r.recibido_en) AS last_received
FROM ridership r
WHERE r.fecha IS NOT NULL AND r.linea IS NOT NULL AND r.municipio IS NOT NULL
GROUP BY r.fecha, r.linea, r.municipio HAVING count(*) >= 2"""


def _clean_sql() -> str:
    from demandlab.operators.cleaning import CLEAN_PANEL_SQL
    return CLEAN_PANEL_SQL


SERIES_GAP_AUDIT_SQL = f"""
WITH clean AS ({_clean_sql()}),
d AS (SELECT DISTINCT linea, municipio, fecha FROM clean
      WHERE linea IS NOT NULL AND municipio IS NOT NULL AND fecha IS NOT NULL),
n AS (SELECT *, lead(fecha) OVER (PARTITION BY linea, municipio ORDER BY fecha) AS nx FROM d)
SELECT linea, municipio, CAST(fecha + 1 AS DATE) AS gap_start, CAST(nx - 1 AS DATE) AS gap_end,
       CAST(nx - fecha - 1 AS INTEGER) AS missing_days
FROM n WHERE nx - fecha > 1"""
