"""Delivery merging, audits and approximate profiling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.jobs.common import clean, ridership
from demandlab.jobs import forecast
from demandlab.operators import anomalies, approx, audits, explore, history, merge, recovery
from demandlab.operators.cleaning import with_service_day
from demandlab.plans import panel_store
from demandlab.session import table_path, work_dir
from demandlab.streaming.deliveries import delivery_stream, run_panel_stream

STREAM_COLUMNS = ("fecha", "linea", "municipio", "cantidad", "recibido_en", "lote")
AS_OF_COLUMNS = ("fecha", "linea", "municipio", "cantidad", "tmax", "tmin", "precip", "viento",
                 "recibido_en")
RECOVERED_COLUMNS = ("fecha", "linea", "municipio", "cantidad", "recibido_en", "lote", "tmax", "tmin",
                     "precip", "viento", "filled")


def upsert_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every delivered row into a freshly stored current panel and read it back."""
    store = work_dir(spark, "current_panel")
    panel_store.merge_into_panel(spark, ridership(spark, data_dir), store)
    return panel_store.read_panel(spark, store)


def panel_as_of(spark: SparkSession, data_dir: str, cutoff=None,
                lookback_days: int = 180) -> DataFrame:
    """The current panel as of ``cutoff`` (default: ``lookback_days`` before the last delivery)."""
    raw = ridership(spark, data_dir)
    if cutoff is None:
        latest = raw.select(F.max("recibido_en")).scalar()
        cutoff = latest - F.make_interval(days=F.lit(lookback_days))
    return merge.panel_as_of(raw, cutoff).select(*AS_OF_COLUMNS)


def panel_as_of_cutoffs(spark: SparkSession, data_dir: str, cutoffs=None,
                        lookback_days=(360, 180, 90, 0)) -> DataFrame:
    """The current panel at each of ``cutoffs`` (default: so many days before the last delivery)."""
    raw = ridership(spark, data_dir)
    if cutoffs is None:
        latest = raw.select(F.max("recibido_en")).scalar()
        times = [latest - F.make_interval(days=F.lit(n)) for n in lookback_days]
    else:
        times = [F.lit(t).cast("timestamp") for t in cutoffs]
    return merge.panel_as_of_cutoffs(raw, times).select("cutoff", *AS_OF_COLUMNS)


def demand_anomalies(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Write the counts that cannot be right to a quarantine table, with the reason; return it."""
    path = quarantine_dir or work_dir(spark, "anomalies")
    panel = merge.current_panel(ridership(spark, data_dir))
    anomalies.demand_anomalies(panel).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.like_for_like_growth(merge.current_panel(ridership(spark, data_dir)))


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = ridership(spark, data_dir)
    return history.holiday_effect(merge.current_panel(raw), history.holidays(raw))


def company_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the periods in which each company ran a series as a dimension table; return it."""
    path = output_dir or work_dir(spark, "companies")
    history.company_history(ridership(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def complete_daily_series(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write regular daily series for training; return the stored table."""
    path = output_dir or work_dir(spark, "daily_series")
    history.complete_daily_series(ridership(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def recover_missing_weather(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fill missing weather in all delivered rows and store them as a table to ingest.

    ``output_dir`` (default: a fresh folder under the checkpoint root) gets ``ridership.parquet``,
    with the delivered columns and ``filled``, the number of measures filled.
    """
    out = output_dir or work_dir(spark, "recovered")
    panel = clean(spark, data_dir)
    attributes = explore.default_attributes(panel)
    path = table_path(out, "ridership")
    recovery.fill_weather(ridership(spark, data_dir), attributes, forecast.centroids(spark, data_dir, panel),
                          forecast.parse_weather_payloads(spark, data_dir)).write.mode("overwrite").parquet(path)
    return with_service_day(spark.read.parquet(path)).select(*RECOVERED_COLUMNS)


def _stream_deliveries(spark: SparkSession, data_dir: str, store: str, totals: str | None) -> None:
    """Merge what has arrived since the last call; progress is kept beside the store."""
    stream = delivery_stream(spark, table_path(data_dir, "ridership"))
    run_panel_stream(spark, stream, store, f"{store}_progress", totals).awaitTermination()


def stream_daily_counts(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stream the deliveries into a stored current panel until caught up; read the panel.

    A further call with the same ``store_dir`` (default: a fresh one) takes up new files only.
    """
    store = store_dir or work_dir(spark, "stream", "panel")
    _stream_deliveries(spark, data_dir, store, None)
    return panel_store.read_panel(spark, store).select(*STREAM_COLUMNS)


def stream_line_daily_totals(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stream the deliveries, keeping per (day, line) totals current; read the totals.

    Panel, totals and progress lie at ``store_dir``, ``store_dir``_totals and ``store_dir``_progress.
    """
    store = store_dir or work_dir(spark, "stream", "totals")
    _stream_deliveries(spark, data_dir, store, f"{store}_totals")
    return panel_store.read_line_daily_totals(spark, f"{store}_totals")


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.null_audit(ridership(spark, data_dir), clean(spark, data_dir))


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_key_audit(ridership(spark, data_dir))


def series_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.series_gap_audit(clean(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.late_arrival_profile(ridership(spark, data_dir))


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_demand_quantiles(clean(spark, data_dir))


def approx_series_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_series_count(clean(spark, data_dir))
