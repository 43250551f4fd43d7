"""Daily counts that cannot be right, judged by the same weekday in the weeks around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlab.operators.merge import UPSERT_DAILY_COUNTS_SQL

FACTOR = 5
REACH_DAYS = 28
ANOMALY_COLUMNS = ("fecha", "linea", "municipio", "cantidad", "neighbours", "expected", "reason")


def median_of(values: F.Column) -> F.Column:
    """Median of an array of numbers without nulls; null for an empty one."""
    ranked, size = F.array_sort(values), F.size(values)
    middle = lambda place: F.get(ranked, F.floor(place).cast("int")).cast("double")
    return (middle((size - 1) / 2) + middle(size / 2)) / 2


def demand_anomalies(panel: DataFrame, factor: int = FACTOR, reach: int = REACH_DAYS) -> DataFrame:
    """Rows of the current panel whose count is negative, far too high or far too low.

    A count is compared with the median of its neighbours: the counts of the same series and
    weekday at most ``reach`` days before or after. Each row has two for every week of reach at
    most, so the median is exact and cheap, and series are the only thing that is sorted.
    """
    day = F.unix_date("fecha")
    week = Window.partitionBy("linea", "municipio", F.weekday("fecha")).orderBy(day)
    around = F.concat(F.collect_list("cantidad").over(week.rangeBetween(-reach, -1)),
                      F.collect_list("cantidad").over(week.rangeBetween(1, reach)))
    judged = (panel.where(F.col("cantidad").isNotNull())
              .select("fecha", "linea", "municipio", "cantidad", around.alias("around"))
              .withColumns({"neighbours": F.size("around").cast("bigint"),
                            "expected": median_of(F.col("around"))}))
    reason = (F.when(F.col("cantidad") < 0, "negative")
              .when(F.col("cantidad") > factor * F.col("expected"), "high")
              .when(factor * F.col("cantidad") < F.col("expected"), "low"))
    return judged.withColumn("reason", reason).where("reason is not null").select(*ANOMALY_COLUMNS)


# DuckDB statement of the same over the current panel of a ``ridership`` view.
DEMAND_ANOMALIES_SQL = f"""
WITH p AS (SELECT fecha, linea, municipio, cantidad FROM ({UPSERT_DAILY_COUNTS_SQL})
           WHERE cantidad IS NOT NULL),
j AS (SELECT p.fecha, p.linea, p.municipio, p.cantidad, count(n.cantidad) AS neighbours,
             quantile_cont(n.cantidad, 0.5) AS expected
      FROM p LEFT JOIN p n ON n.linea = p.linea AND n.municipio = p.municipio
           AND abs(n.fecha - p.fecha) IN (7, 14, 21, 28)
      GROUP BY ALL),
r AS (SELECT *, CASE WHEN cantidad < 0 THEN 'negative' WHEN cantidad > 5 * expected THEN 'high'
                     WHEN 5 * cantidad < expected THEN 'low' END AS reason FROM j)
SELECT * FROM r WHERE reason IS NOT NULL"""
