"""Recompute and store every exploration table from one stored clean panel."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.operators import explore
from demandlab.operators.cleaning import clean_panel

VIEWS = {
    "dataset_summary": explore.dataset_summary,
    "describe_numeric": explore.describe_numeric,
    "monthly_mean": explore.monthly_mean,
    "adaptive_period_mean": explore.adaptive_period_mean,
    "weekday_pattern": explore.weekday_pattern,
    "month_weekday_heatmap": explore.month_weekday_heatmap,
    "municipio_series": explore.municipio_series,
    "weather_demand_series": explore.weather_demand_series,
    "top_lines": explore.top_lines,
    "top_municipios": explore.top_municipios,
    "top_lines_series": explore.top_lines_series,
    "temperature_bands": explore.temperature_bands,
    "rain_bands": explore.rain_bands,
    "weather_band_demand": explore.weather_band_demand,
    "daily_calendar": explore.daily_calendar,
    "line_municipalities": explore.line_municipalities,
    "default_attributes": explore.default_attributes,
}
# Views of the stored municipality series.
SERIES_VIEWS = {
    "dashboard_timeline": explore.dashboard_timeline,
    "demand_histogram": explore.demand_histogram,
}


def refresh_views(spark: SparkSession, ridership: DataFrame, output_dir: str,
                  at_once: int = 4) -> DataFrame:
    """Store the clean panel (partitioned by year) and every view below ``output_dir``.

    The raw deliveries are scanned and cleaned once; each view then reads the
    stored panel, so a dashboard refresh costs one cleaning pass plus one
    aggregate per view. Returns one row per stored table with its row count.
    """
    panel_path = f"{output_dir}/clean_panel"
    # A year's rows meet in a few tasks, or every task would write a file for every year.
    panel = clean_panel(ridership).repartitionByRange("fecha")
    panel.write.mode("overwrite").partitionBy("anio").parquet(panel_path)
    panel = spark.read.parquet(panel_path)

    def store(name: str, view: DataFrame) -> tuple[str, str]:
        view.write.mode("overwrite").parquet(f"{output_dir}/{name}")
        return name, f"{output_dir}/{name}"

    # Views are small next to the panel: side by side they keep the cluster busy.
    with ThreadPoolExecutor(at_once) as pool:
        tasks = [pool.submit(store, name, view(panel)) for name, view in VIEWS.items()]
        # Pick-lists also offer names that occur only in rows left out of the panel.
        tasks.append(pool.submit(lambda: store("distinct_options", explore.distinct_options(ridership))))
        stored = [("clean_panel", panel_path), *[task.result() for task in tasks]]
        series = spark.read.parquet(f"{output_dir}/municipio_series")
        stored += pool.map(lambda item: store(item[0], item[1](series)), SERIES_VIEWS.items())
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("view"), "rows", F.lit(path).alias("path"))
             for name, path in stored]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
