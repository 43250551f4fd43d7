"""Small helpers for tables stored as Parquet folders."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names one existing file, not a folder."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def has_partitions(spark: SparkSession, path: str, column: str) -> bool:
    """True when ``path`` holds at least one ``column=value`` partition folder."""
    fs, hpath = _fs_path(spark, f"{path}/{column}=*")
    found = fs.globStatus(hpath)
    return found is not None and len(found) > 0
