"""What the delivered counts say over time: growth, holidays, companies and regular series.

All of these look at a series' own days around each count. Windows are partitioned by series (and
weekday) and reach over days, so every series is sorted once and never joined with itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlab.operators.merge import (
    PANEL_KEY, UPSERT_DAILY_COUNTS_SQL, latest_per_key, split_mergeable, with_typed_key)

YEAR_DAYS = 364  # 52 weeks: the same weekday a year before
REACH_DAYS = 28


def _days(*more) -> Window:
    return Window.partitionBy("linea", "municipio", *more).orderBy(F.unix_date("fecha"))


def trimmed(text: Column) -> Column:
    """Text without surrounding white space; null when nothing else is left."""
    return F.nullif(F.regexp_replace(text, r"^\s+|\s+$", ""), F.lit(""))


def like_for_like_growth(panel: DataFrame) -> DataFrame:
    """Per line and month: counts that have a partner 52 weeks earlier, against those partners."""
    before = F.max("cantidad").over(_days().rangeBetween(-YEAR_DAYS, -YEAR_DAYS))  # one at most
    pairs = (panel.where("cantidad is not null").withColumn("before", before)
             .where("before is not null"))
    return (pairs.groupBy("linea", F.trunc("fecha", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("pairs"), F.count_distinct("municipio").alias("municipios"),
                 F.sum("cantidad").alias("passengers"), F.sum("before").alias("passengers_before"))
            .withColumn("growth", F.try_divide("passengers", "passengers_before") - 1))


def holidays(ridership: DataFrame) -> DataFrame:
    """Dates that most delivered rows call a holiday, with the name that most of those give."""
    named = F.when((F.col("is_feriado") == 1) & trimmed(F.col("nombre_feriado")).isNotNull(),
                   F.col("nombre_feriado"))
    votes = F.count_if(F.col("is_feriado") == 1) > F.count_if(F.col("is_feriado") == 0)
    return (with_typed_key(ridership).where("fecha is not null").groupBy("fecha")
            .agg(votes.alias("holiday"), F.mode(named, deterministic=True).alias("name"))
            .where("holiday").select("fecha", F.coalesce("name", F.lit("")).alias("nombre_feriado")))


def holiday_effect(panel: DataFrame, holidays: DataFrame, reach: int = REACH_DAYS) -> DataFrame:
    """Passengers on each holiday against the same weekday on normal days around it."""
    counts = panel.where("cantidad is not null").join(holidays.select(
        "fecha", F.col("nombre_feriado").alias("name")), "fecha", "left")
    usual = F.avg(F.when(F.col("name").isNull(), F.col("cantidad"))).over(
        _days(F.weekday("fecha")).rangeBetween(-reach, reach))
    judged = (counts.select("fecha", "name", "cantidad", usual.alias("usual"))
              .where("name is not null and usual is not null"))
    return (judged.groupBy(F.col("name").alias("nombre_feriado"))
            .agg(F.count_distinct("fecha").alias("days"), F.count(F.lit(1)).alias("counts"),
                 F.sum("cantidad").alias("passengers"), F.sum("usual").alias("expected"))
            .withColumn("effect", F.try_divide(F.col("passengers").cast("double"), "expected") - 1))


def company_history(ridership: DataFrame) -> DataFrame:
    """Periods in which one company ran a series, without gaps between them.

    A day's company is the latest delivered name; days without one belong to the period around
    them. A company that returns starts a new period.
    """
    name = trimmed(F.col("empresa"))
    # The latest receipt first, then the smallest name; rows without a name come last.
    latest = F.min(F.when(name.isNotNull(), F.struct(
        (-F.unix_micros("recibido_en")).alias("age"), name.alias("name"))))
    winner = F.max(F.struct("recibido_en", "lote", "cantidad"))
    days = (split_mergeable(ridership)[0].groupBy(*PANEL_KEY)
            .agg(latest.alias("company"), winner.alias("w"))
            .select(*PANEL_KEY, F.col("company.name").alias("company"), "w.cantidad"))
    so_far = _days().rowsBetween(Window.unboundedPreceding, 0)
    earlier = F.last("company", ignorenulls=True).over(_days().rowsBetween(Window.unboundedPreceding, -1))
    begins = F.col("company").isNotNull() & ~F.col("company").eqNullSafe(F.col("earlier"))
    periods = (days.withColumn("earlier", earlier)
               .withColumns({"valid_from": F.last(F.when(begins, F.col("fecha")), ignorenulls=True).over(so_far),
                             "empresa": F.last("company", ignorenulls=True).over(so_far)})
               .where("valid_from is not null").groupBy("linea", "municipio", "empresa", "valid_from")
               .agg(F.count(F.lit(1)).alias("days"), F.sum("cantidad").alias("passengers")))
    following = F.lead("valid_from").over(Window.partitionBy("linea", "municipio").orderBy("valid_from"))
    return periods.select("linea", "municipio", "empresa", "valid_from",
                          F.date_sub(following, 1).alias("valid_to"), "days", "passengers")


def complete_daily_series(ridership: DataFrame, reach: int = REACH_DAYS) -> DataFrame:
    """Series whose spelling variants are joined and whose short gaps are estimated.

    A gap of at most ``reach`` days gets the mean of the same weekday at most ``reach`` days
    around it. Lags look back by days, so they are null only where a longer gap lies.
    """
    spelled = ridership.withColumns({"linea": F.upper(trimmed(F.col("linea"))),
                                     "municipio": F.lower(trimmed(F.col("municipio")))})
    known = (latest_per_key(split_mergeable(spelled)[0]).where("cantidad is not null")
             .select("linea", "municipio", "fecha", F.col("cantidad").cast("double").alias("known"),
                     F.lead("fecha").over(_days()).alias("next")))
    missing = F.datediff("next", "fecha") - 1
    gaps = known.where((missing > 0) & (missing <= reach)).select(
        "linea", "municipio", F.explode(F.sequence(F.date_add("fecha", 1), F.date_sub("next", 1))).alias("fecha"),
        F.lit(None).cast("double").alias("known"))
    usual = F.avg("known").over(_days(F.weekday("fecha")).rangeBetween(-reach, reach))
    whole = known.drop("next").unionByName(gaps).select(
        "linea", "municipio", "fecha", F.coalesce("known", usual).alias("cantidad"),
        F.col("known").isNull().alias("estimated"))
    return whole.withColumns({f"lag_{n}": F.max("cantidad").over(_days().rangeBetween(-n, -n))
                              for n in (1, 7, 28)})


_COUNTS = f"""p AS (SELECT fecha, linea, municipio, cantidad FROM ({UPSERT_DAILY_COUNTS_SQL})
           WHERE cantidad IS NOT NULL)"""

# DuckDB statements over a ``ridership`` view.
LIKE_FOR_LIKE_GROWTH_SQL = f"""
WITH {_COUNTS}
SELECT p.linea, CAST(date_trunc('month', p.fecha) AS DATE) AS month, count(*) AS pairs,
       count(DISTINCT p.municipio) AS municipios, CAST(sum(p.cantidad) AS BIGINT) AS passengers,
       CAST(sum(b.cantidad) AS BIGINT) AS passengers_before,
       sum(p.cantidad) / nullif(sum(b.cantidad), 0) - 1 AS growth
FROM p JOIN p b ON b.linea = p.linea AND b.municipio = p.municipio AND b.fecha = p.fecha - 364
GROUP BY ALL"""

HOLIDAY_EFFECT_SQL = f"""
WITH {_COUNTS},
r AS (SELECT CASE WHEN regexp_full_match(fecha, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  THEN CAST(try_strptime(fecha, '%Y-%m-%d') AS DATE) END AS fecha, is_feriado, nombre_feriado
      FROM ridership),
h AS (SELECT fecha FROM r WHERE fecha IS NOT NULL GROUP BY fecha
      HAVING count(*) FILTER (WHERE is_feriado = 1) > count(*) FILTER (WHERE is_feriado = 0)),
v AS (SELECT fecha, nombre_feriado, row_number() OVER (PARTITION BY fecha ORDER BY count(*) DESC, nombre_feriado) AS place
      FROM r WHERE is_feriado = 1 AND trim(nombre_feriado) <> '' GROUP BY fecha, nombre_feriado),
n AS (SELECT h.fecha, coalesce(nombre_feriado, '') AS name
      FROM h LEFT JOIN v ON v.fecha = h.fecha AND place = 1),
c AS (SELECT p.*, n.name FROM p LEFT JOIN n USING (fecha)),
u AS (SELECT a.name, a.fecha, a.cantidad, avg(b.cantidad) AS usual
      FROM c a JOIN c b ON b.linea = a.linea AND b.municipio = a.municipio AND b.name IS NULL
           AND abs(b.fecha - a.fecha) IN (7, 14, 21, 28)
      WHERE a.name IS NOT NULL GROUP BY a.name, a.fecha, a.linea, a.municipio, a.cantidad)
SELECT name AS nombre_feriado, count(DISTINCT fecha) AS days, count(*) AS counts,
       CAST(sum(cantidad) AS BIGINT) AS passengers, sum(usual) AS expected,
       sum(cantidad) / nullif(sum(usual), 0) - 1 AS effect
FROM u GROUP BY name"""
