"""A stored current panel that grows by delivery batches.

Every batch is added as a folder of its own, partitioned by service month; nothing is ever
rewritten, so a job that stops half-way loses nothing and readers never see a month missing.
The latest-delivery-wins rule is applied to each batch, and between batches when the panel is
read. As it gives the same panel whatever is delivered twice or in another order, a batch may
simply be added again after a failure. ``compact_panel`` writes the winners to a fresh store when batches have become many.
Rows with an unparseable date or a missing key go to a quarantine folder with the reason.
"""

from __future__ import annotations

import time
import uuid
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlab.operators.merge import (
    PANEL_COLUMNS, latest_per_key, quarantined_rows, split_mergeable)
from demandlab.sources.tables import RIDERSHIP_SCHEMA

MONTH_COLUMN = "service_month"
QUARANTINE_DIR = "_quarantine"
_TYPES = {field.name: field.dataType for field in RIDERSHIP_SCHEMA} | {"fecha": T.DateType()}
_STORED = T.StructType([T.StructField(c, _TYPES[c]) for c in PANEL_COLUMNS]
                       + [T.StructField(c, T.StringType()) for c in ("batch", MONTH_COLUMN)])


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH_COLUMN, F.date_format("fecha", "yyyy-MM"))


def read_panel(spark: SparkSession, store_path: str, months: list[str] | None = None) -> DataFrame:
    """The stored current panel: the winners of all batches, of the given service months only.

    A month that came in one batch holds its winners already, so it is read without a shuffle.
    """
    rows = spark.read.schema(_STORED).parquet(store_path)
    shared = _shared_months(rows)
    if months is not None:
        rows = rows.where(F.col(MONTH_COLUMN).isin(months))
    if not shared:
        return rows.select(*PANEL_COLUMNS)
    several = F.col(MONTH_COLUMN).isin(shared)
    return (rows.where(~several).select(*PANEL_COLUMNS)
            .unionByName(latest_per_key(rows.where(several).select(*PANEL_COLUMNS))))


def _shared_months(stored: DataFrame) -> list[str]:
    """Service months that more than one batch of the store holds, by the folders it reads."""
    folders = {tuple(file.split("/")[-3:-1]) for file in stored.inputFiles()}
    batches = Counter(month.removeprefix(f"{MONTH_COLUMN}=") for _, month in folders)
    return sorted(month for month, count in batches.items() if count > 1)


def read_quarantine(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.parquet(f"{store_path}/{QUARANTINE_DIR}").distinct()


def _add(winners: DataFrame, store_path: str) -> str:
    """Store winners as one more batch, from the tasks that hold them."""
    path = f"{store_path}/batch={uuid.uuid4().hex}"
    _with_month(winners).write.partitionBy(MONTH_COLUMN).parquet(path)
    return path


def merge_into_panel(spark: SparkSession, delivered: DataFrame, store_path: str) -> list[str]:
    """Merge a batch of delivered rows into the stored panel; returns the months touched."""
    good, _ = split_mergeable(delivered)
    quarantined_rows(delivered).write.mode("append").parquet(f"{store_path}/{QUARANTINE_DIR}")
    batch = spark.read.schema(_STORED).parquet(_add(latest_per_key(good), store_path))
    # The set of months in a batch is bounded by the calendar span.
    return [r[0] for r in batch.select(MONTH_COLUMN).distinct().collect() if r[0]]


def compact_panel(spark: SparkSession, store_path: str, new_store_path: str) -> None:
    """Write the current panel as the single batch of a new store, each month in few files."""
    month = F.date_format("fecha", "yyyy-MM")
    _add(read_panel(spark, store_path).repartitionByRange(month, "linea", "municipio"), new_store_path)


def refresh_line_daily_totals(spark: SparkSession, store_path: str, totals_path: str,
                              months: list[str]) -> None:
    """Add new totals per (day, line) for the given months, which replace their earlier ones."""
    if months:
        totals = line_daily_totals(read_panel(spark, store_path, months), keep_empty=True)
        (_with_month(totals).repartitionByRange(MONTH_COLUMN, "linea")
         .write.partitionBy(MONTH_COLUMN).parquet(f"{totals_path}/version={time.time_ns():020d}"))


def read_line_daily_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """The latest stored totals of every month; days without any known count are left out."""
    rows = spark.read.schema("fecha date, linea string, total bigint, municipios bigint, version string, "
                             f"{MONTH_COLUMN} string").parquet(totals_path)
    latest = rows.groupBy(MONTH_COLUMN).agg(F.max("version").alias("version"))
    return (rows.join(latest, [MONTH_COLUMN, "version"]).where("municipios > 0")
            .select("fecha", "linea", "total", "municipios"))


def line_daily_totals(panel: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Per (fecha, linea): sum of winning cantidad and number of municipalities with one.

    ``keep_empty`` keeps days whose counts are all null, with no municipality and a null total.
    """
    rows = panel if keep_empty else panel.where(F.col("cantidad").isNotNull())
    return rows.groupBy("fecha", "linea").agg(F.sum("cantidad").cast("bigint").alias("total"),
                                              F.count("cantidad").alias("municipios"))


# DuckDB statement of the final line totals over the whole delivered table.
LINE_DAILY_TOTALS_SQL = """
WITH typed AS (
  SELECT CASE WHEN regexp_full_match(fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(fecha, '%Y-%m-%d') AS DATE) END AS fecha,
         * EXCLUDE (fecha)
  FROM ridership),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fecha, linea, municipio
                               ORDER BY recibido_en DESC, lote DESC, cantidad DESC NULLS LAST) AS r
  FROM typed WHERE fecha IS NOT NULL AND linea IS NOT NULL AND municipio IS NOT NULL)
SELECT fecha, linea, CAST(sum(cantidad) AS BIGINT) AS total, count(*) AS municipios
FROM ranked WHERE r = 1 AND cantidad IS NOT NULL GROUP BY fecha, linea"""
