"""Shared readers for jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandlab.operators.cleaning import clean_panel
from demandlab.sources.tables import read_table


def ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ridership")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean daily panel derived from the delivered ridership rows."""
    return clean_panel(ridership(spark, data_dir))
