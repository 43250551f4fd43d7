"""Missing weather in delivered rows, filled without changing, adding or losing a row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlab.functions.calendar import parse_service_day
from demandlab.operators.cleaning import WEATHER_COLUMNS, all_present, is_present
from demandlab.operators.forecast import latest_weather


def series_places(attributes: DataFrame, centroids: DataFrame) -> DataFrame:
    """Coordinates of each line and municipality, by the series' usual province."""
    return (attributes.select("linea", "municipio", "provincia")
            .join(centroids.select("municipio", "provincia", "lat", "lon"), ["municipio", "provincia"])
            .select("linea", "municipio", "lat", "lon"))


def fill_weather(ridership: DataFrame, attributes: DataFrame, centroids: DataFrame,
                 weather_days: DataFrame) -> DataFrame:
    """``ridership`` with missing measures filled, and how many were filled as ``filled``.

    Each measure is filled on its own: first by the value that most delivered rows of the same
    municipality and day carry (the smallest of equally frequent ones), then by the stored
    observation at the municipality's coordinates. Filled values never fill others. Only the few
    incomplete rows take part in a join; all others pass through as they are.
    """
    day = parse_service_day(F.col("fecha"))
    complete = all_present(ridership, WEATHER_COLUMNS)
    value = {c: F.when(is_present(ridership, c), F.col(c)) for c in WEATHER_COLUMNS}
    usual = (ridership.where(day.isNotNull() & F.col("municipio").isNotNull())
             .groupBy(day.alias("day"), "municipio")
             .agg(*[F.mode(value[c], deterministic=True).alias(f"usual_{c}") for c in WEATHER_COLUMNS]))
    observed = (latest_weather(weather_days).where(F.col("fuente") == "archive")
                .select("lat", "lon", F.col("fecha").alias("day"),
                        *[F.col(c).alias(f"seen_{c}") for c in WEATHER_COLUMNS]))
    places = series_places(attributes, centroids)
    joined = (ridership.where(~complete).withColumn("day", day)
              .join(usual, ["day", "municipio"], "left")
              .join(places, ["linea", "municipio"], "left")
              .join(observed, ["lat", "lon", "day"], "left"))
    filled = {c: F.coalesce(value[c], F.col(f"usual_{c}"), F.col(f"seen_{c}")) for c in WEATHER_COLUMNS}
    gained = sum((value[c].isNull() & filled[c].isNotNull()).cast("int") for c in WEATHER_COLUMNS)
    repaired = joined.select(*[filled.get(c, F.col(c)).alias(c) for c in ridership.columns],
                             gained.alias("filled"))
    return ridership.where(complete).withColumn("filled", F.lit(0)).unionByName(repaired)


def weather_requests(gaps: DataFrame, places: DataFrame) -> DataFrame:
    """The fewest date ranges that cover all rows lacking weather, by location and source.

    ``gaps`` has linea, municipio, fecha and fuente of every such row. Rows are counted by day
    first, so joining neighbouring days handles no more than a location's calendar.
    """
    spot = ["lat", "lon", "fuente"]
    days = (gaps.where("fecha is not null").join(places, ["linea", "municipio"])
            .where("lat is not null and lon is not null")
            .groupBy(*spot, "fecha").agg(F.count(F.lit(1)).alias("rows")))
    # Days in a row have the same distance to their place in the order.
    place = F.row_number().over(Window.partitionBy(*spot).orderBy("fecha"))
    return (days.withColumn("stretch", F.date_sub("fecha", place)).groupBy(*spot, "stretch")
            .agg(F.min("fecha").alias("fecha_desde"), F.max("fecha").alias("fecha_hasta"),
                 F.count(F.lit(1)).cast("int").alias("days"), F.sum("rows").alias("waiting"))
            .drop("stretch"))
