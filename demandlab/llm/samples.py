"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 256  # of each label, ranked apart


def remainder(key: str, folds: int):
    """``crc32`` of the key's digits modulo ``folds``: which fold a row belongs to."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> list[tuple]:
    """Up to ``per_label`` (label, text) rows of each label, drawn by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``label``. Ids are chosen from the narrow table first, so
    only the chosen documents' texts move. Rows without label or text are left out.
    """
    chosen = labels.select("doc_id", "label").where("label is not null")
    # First within parts of each label, so that no task ranks all rows of a frequent one.
    for part in (F.pmod(F.hash("doc_id"), F.lit(PARTS)), F.lit(0)):
        order = Window.partitionBy("label", part).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = (chosen.withColumn("place", F.row_number().over(order))
                  .where(F.col("place") <= per_label).drop("place"))
    texts = docs.select("doc_id", "text").where("text is not null")
    return [tuple(r) for r in texts.join(F.broadcast(chosen), "doc_id")
            .orderBy("label", F.xxhash64("doc_id"), "doc_id").select("label", "text").collect()]
