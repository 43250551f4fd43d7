"""Ingest delivered ridership files into the stored clean panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.operators.cleaning import REQUIRED_MEASURES, all_present, clean_panel
from demandlab.sources.tables import read_ridership


def ingest_counts(ridership: DataFrame) -> DataFrame:
    """Rows read, rows dropped for missing weather or target, and rows kept (one pass)."""
    keep = all_present(ridership, REQUIRED_MEASURES)
    return ridership.agg(F.count(F.lit(1)).alias("rows_read"),
                         F.count_if(~keep).alias("rows_dropped"),
                         F.count_if(keep).alias("rows_kept"))


def ingest(spark: SparkSession, source: str, output_path: str, fmt: str = "parquet") -> dict:
    """Read delivered files with the declared schema, write the clean panel, report counts.

    The panel is partitioned by service year so that later jobs reading a
    date range prune whole folders. ``output_path`` must not exist yet.
    """
    raw = read_ridership(spark, source, fmt)
    # Rows of a year meet in as few files as their size needs.
    clean_panel(raw).hint("rebalance", F.col("anio")).write.partitionBy("anio").parquet(output_path)
    return ingest_counts(raw).first().asDict()
