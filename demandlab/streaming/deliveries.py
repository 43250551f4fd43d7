"""Stream delivered ridership files into the stored current panel.

Each micro-batch is merged with the idempotent latest-delivery-wins rule
(``foreachBatch``), and the stream's checkpoint records which files were
consumed, so a stop and restart resumes without loss; a replayed batch merges
to the same result, so nothing is double counted. Lateness needs no
watermark: the merge keeps no in-memory state and any late or corrected row
simply replaces its key in the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandlab.plans.panel_store import merge_into_panel, refresh_line_daily_totals
from demandlab.plans.storage import is_file
from demandlab.sources.tables import RIDERSHIP_SCHEMA


def delivery_stream(spark: SparkSession, source: str, files_per_batch: int | None = None,
                    fmt: str = "parquet") -> DataFrame:
    """A streaming DataFrame over ``source``, a folder of delivered files or a single one.

    Spark takes the path of a stream for a folder unless it is a pattern, so a single file is
    named by a pattern that fits it alone.
    """
    if is_file(spark, source):
        source = f"{source[:-1]}[{source[-1]}]"
    reader = spark.readStream.schema(RIDERSHIP_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.format(fmt).load(source)


def run_panel_stream(spark: SparkSession, deliveries: DataFrame, store_path: str,
                     progress_path: str, totals_path: str | None = None,
                     available_now: bool = True):
    """Start (or resume) the merge stream; with ``available_now`` it runs until caught up.

    When ``totals_path`` is given, per (day, line) totals of every month a batch touched are
    added there after the merge; ``read_line_daily_totals`` reads the current ones.
    """
    def merge_batch(batch: DataFrame, _batch_id: int) -> None:
        session = batch.sparkSession
        months = merge_into_panel(session, batch, store_path)
        if totals_path is not None:
            refresh_line_daily_totals(session, store_path, totals_path, months)

    writer = (deliveries.writeStream.foreachBatch(merge_batch)
              .option("checkpointLocation", progress_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()
