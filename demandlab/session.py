"""Spark session settings and shared storage locations."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every demandlab job relies on: UTC day boundaries, adaptive query
# execution (coalescing, skew-join splitting) and Arrow transfer for the few
# pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "demandlab",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with demandlab's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream progress and model bundles below
    it, so it must be storage every executor can reach. The setting is read
    from the session. Only a local-mode session without the setting gets a
    scratch folder of its own (there, the one machine is the whole cluster);
    on a cluster a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example HDFS or an object store) before running jobs that "
                "store tables or models")
        import tempfile
        root = tempfile.mkdtemp(prefix="demandlab-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder name under the checkpoint root for one run's outputs."""
    return "/".join([checkpoint_root(spark), "demandlab", *parts,
                     uuid.uuid4().hex[:12]])


def table_path(base_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and continue from that copy.

    Used before a table is read many times (fitting passes, model training):
    the lineage is cut, and a lost executor re-reads stored files instead of
    recomputing the whole plan. Unlike ``DataFrame.checkpoint``, this computes
    the table once, compresses it, and lets later steps read single columns.
    """
    path = work_dir(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
