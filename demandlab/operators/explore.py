"""Exploration tables behind the dashboards, computed from the clean panel.

Each function returns the table behind one chart. Grain choices that depend
on the data (daily vs monthly, daily vs weekly, ...) are scalar subqueries
evaluated inside the same plan, so nothing is collected to the driver and the
heavy part is always a partial (map-side) aggregate followed by a shuffle of
group keys only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlab.functions.bands import (
    BAND_COUNT, equal_width_band, rain_band_label, round_step, temperature_band_label)
from demandlab.functions.calendar import (
    DAY_NAMES, DAY_SHORT_NAMES, MONTH_SHORT_NAMES, cyclic_columns, label_at,
    month_label, monday_of_week)
from demandlab.operators.ranking import ranked
from demandlab.operators.cleaning import with_clean

ALL_MUNICIPIOS = "Todos"


def _ranked(df: DataFrame, order: list, limit: int) -> DataFrame:
    """Top ``limit`` rows by ``order`` with a 1-based ``rank``.

    The global sort-and-limit runs as TakeOrderedAndProject (each partition
    keeps its own top rows); the rank window then sees only ``limit`` rows.
    """
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def dataset_summary(clean: DataFrame) -> DataFrame:
    """Row count, first and last day, mean and median target, distinct lines."""
    return clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("fecha").alias("first_day"),
        F.max("fecha").alias("last_day"),
        F.avg("cantidad").alias("mean_cantidad"),
        F.median("cantidad").alias("median_cantidad"),
        F.count_distinct("linea").alias("lines"),
    )


DESCRIBE_MEASURES = ("cantidad", "t_med", "precip", "viento")


def describe_numeric(clean: DataFrame, measures=DESCRIBE_MEASURES) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per measure.

    One global aggregate (exact percentiles keep a value->count map, so memory
    follows the number of distinct values, not rows), then ``stack`` turns the
    single wide row into one row per measure.
    """
    aggs = []
    for m in measures:
        x = F.col(m).cast("double")
        aggs += [F.count(x).alias(f"{m}__count"), F.avg(x).alias(f"{m}__mean"),
                 F.stddev_samp(x).alias(f"{m}__std"), F.min(x).alias(f"{m}__min"),
                 F.percentile(x, [0.25, 0.5, 0.75]).alias(f"{m}__q"),
                 F.max(x).alias(f"{m}__max")]
    wide = clean.agg(*aggs)
    parts = ", ".join(
        f"'{m}', `{m}__count`, `{m}__mean`, `{m}__std`, `{m}__min`, "
        f"`{m}__q`[0], `{m}__q`[1], `{m}__q`[2], `{m}__max`" for m in measures)
    return wide.selectExpr(
        f"stack({len(measures)}, {parts}) AS (measure, count, mean, std, min, p25, p50, p75, max)")


def monthly_mean(clean: DataFrame) -> DataFrame:
    """Mean target per (year, month), labelled ``YYYY-MM``."""
    return (clean.where(F.col("fecha").isNotNull())
            .groupBy("anio", "mes").agg(F.avg("cantidad").alias("mean_cantidad"))
            .select("anio", "mes", month_label(F.col("anio"), F.col("mes")).alias("label"),
                    "mean_cantidad"))


def adaptive_period_mean(clean: DataFrame, max_months: int = 60) -> DataFrame:
    """Mean target per year (dated 1 June) for long histories, else per month."""
    dated = clean.where(F.col("fecha").isNotNull())
    months = dated.select(F.count_distinct("anio", "mes")).scalar()
    yearly = months > max_months
    return (dated
            .groupBy(F.when(yearly, F.make_date("anio", F.lit(6), F.lit(1)))
                     .otherwise(F.make_date("anio", "mes", F.lit(1))).alias("period_start"))
            .agg(F.avg("cantidad").alias("mean_cantidad"))
            .select("period_start",
                    F.when(yearly, F.date_format("period_start", "yyyy"))
                    .otherwise(F.date_format("period_start", "yyyy-MM")).alias("label"),
                    "mean_cantidad"))


def weekday_pattern(clean: DataFrame) -> DataFrame:
    """Mean and sample std of the target per weekday, with Spanish names."""
    return (clean.where(F.col("fecha").isNotNull())
            .groupBy("dia_semana")
            .agg(F.avg("cantidad").alias("mean_cantidad"),
                 F.stddev_samp("cantidad").alias("std_cantidad"))
            .select("dia_semana", label_at(DAY_NAMES, F.col("dia_semana")).alias("dia_nombre"),
                    F.col("dia_semana").alias("dia_orden"), "mean_cantidad", "std_cantidad"))


def month_weekday_heatmap(clean: DataFrame) -> DataFrame:
    """Mean target per (month of year, weekday) with short Spanish labels."""
    return (clean.where(F.col("fecha").isNotNull())
            .groupBy("mes", "dia_semana").agg(F.avg("cantidad").alias("mean_cantidad"))
            .select("mes", "dia_semana",
                    label_at(MONTH_SHORT_NAMES, F.col("mes") - 1).alias("mes_nombre"),
                    label_at(DAY_SHORT_NAMES, F.col("dia_semana")).alias("dia_nombre"),
                    "mean_cantidad"))


def municipio_series(clean: DataFrame, max_days: int = 1000) -> DataFrame:
    """Total target per municipality and day, or per month beyond ``max_days`` days."""
    rows = clean.where(F.col("fecha").isNotNull() & F.col("municipio").isNotNull())
    days = rows.select(F.count_distinct("fecha")).scalar()
    period = F.when(days > max_days, F.trunc("fecha", "month")).otherwise(F.col("fecha"))
    return (rows.groupBy("municipio", period.alias("period"))
            .agg(F.sum("cantidad").cast("bigint").alias("total")))


def weather_demand_series(clean: DataFrame, max_pairs: int = 5000) -> DataFrame:
    """Total target beside mean weather per day, or per Monday-start week.

    The weekly grain applies when there are more than ``max_pairs`` distinct
    (municipality, day) pairs, a null municipality counting as one value.
    """
    rows = clean.where(F.col("fecha").isNotNull())
    pairs = rows.select("municipio", "fecha").distinct().select(F.count(F.lit(1))).scalar()
    period = F.when(pairs > max_pairs, monday_of_week(F.col("fecha"))).otherwise(F.col("fecha"))
    return (rows.groupBy(period.alias("period"))
            .agg(F.sum("cantidad").cast("bigint").alias("total"),
                 F.avg("t_med").alias("t_med"), F.avg("precip").alias("precip"),
                 F.avg("viento").alias("viento")))


def top_lines(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` lines with the highest mean target (ties by line), ranked."""
    stats = (clean.where(F.col("linea").isNotNull()).groupBy("linea")
             .agg(F.avg("cantidad").alias("mean_cantidad"),
                  F.stddev_samp("cantidad").alias("std_cantidad")))
    return _ranked(stats, [F.desc("mean_cantidad"), F.asc("linea")], k).select(
        "rank", "linea", "mean_cantidad", "std_cantidad")


def top_municipios(clean: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` municipalities with the largest total target, ranked."""
    stats = (clean.where(F.col("municipio").isNotNull()).groupBy("municipio")
             .agg(F.sum("cantidad").cast("bigint").alias("total"),
                  F.avg("cantidad").alias("mean_cantidad")))
    return _ranked(stats, [F.desc("total"), F.asc("municipio")], k).select(
        "rank", "municipio", "total", "mean_cantidad")


def top_lines_series(clean: DataFrame, k: int = 8, max_days: int = 500) -> DataFrame:
    """Target over time of the ``k`` busiest lines; monthly beyond ``max_days`` days.

    The chosen lines (at most ``k`` rows) are broadcast into a semi join, so the
    panel is never shuffled to select them.
    """
    lines = clean.where(F.col("linea").isNotNull())
    chosen = top_lines(lines, k).select("linea")
    rows = lines.join(F.broadcast(chosen), "linea", "left_semi").where(F.col("fecha").isNotNull())
    days = rows.select(F.count_distinct("fecha")).scalar()
    period = F.when(days > max_days, F.trunc("fecha", "month")).otherwise(F.col("fecha"))
    return (rows.groupBy("linea", period.alias("period"))
            .agg(F.sum("cantidad").cast("bigint").alias("total")))


def dashboard_timeline(series: DataFrame, municipio: str = ALL_MUNICIPIOS) -> DataFrame:
    """Sum of municipality-series totals per period, for one municipality or all."""
    rows = series if municipio == ALL_MUNICIPIOS else series.where(F.col("municipio") == municipio)
    return rows.groupBy("period").agg(F.sum("total").cast("bigint").alias("total"))


def demand_histogram(series: DataFrame, municipio: str = ALL_MUNICIPIOS,
                     date_from=None, date_to=None, max_bins: int = 30) -> DataFrame:
    """Histogram of municipality-series totals in round, left-closed bins.

    The step is the smallest 1, 2 or 5 x 10^k with (max - min) / step < max_bins.
    """
    rows = series if municipio == ALL_MUNICIPIOS else series.where(F.col("municipio") == municipio)
    if date_from is not None:
        rows = rows.where(F.col("period") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        rows = rows.where(F.col("period") <= F.lit(date_to).cast("date"))
    x = F.col("total").cast("double")
    # One scalar subquery yields both the step and the first bin's start.
    params = (rows.agg(F.min(x).alias("lo"), F.max(x).alias("hi"))
              .select("lo", round_step(F.col("hi") - F.col("lo"), max_bins).alias("step"))
              .select(F.struct("step", (F.floor(F.col("lo") / F.col("step"))
                                        * F.col("step")).alias("base")))
              .scalar())
    step, base = params["step"], params["base"]
    binned = rows.select((base + F.floor((x - base) / step) * step).alias("bin_start"),
                         step.alias("step"))
    return (binned.groupBy("bin_start", "step").agg(F.count(F.lit(1)).alias("rows"))
            .select("bin_start", (F.col("bin_start") + F.col("step")).alias("bin_end"), "rows"))


def temperature_band_rows(clean: DataFrame) -> DataFrame:
    """The clean panel with its ``band`` (1..5) of t_med over the observed range."""
    lo = clean.select(F.min("t_med")).scalar()
    hi = clean.select(F.max("t_med")).scalar()
    return clean.withColumn("band", equal_width_band(F.col("t_med"), lo, hi))


def temperature_bands(clean: DataFrame) -> DataFrame:
    """Rows and mean target in each of five equal-width t_med bands.

    Empty bands are kept: the five band rows are generated from the observed
    range and left-joined to the (at most five) non-empty band counts.
    """
    lo = clean.select(F.min("t_med")).scalar()
    hi = clean.select(F.max("t_med")).scalar()
    counts = (clean.select(equal_width_band(F.col("t_med"), lo, hi).alias("band"), "cantidad")
              .where(F.col("band").isNotNull())
              .groupBy("band").agg(F.count(F.lit(1)).alias("rows"),
                                   F.avg("cantidad").alias("mean_cantidad")))
    spark = clean.sparkSession
    w = (hi - lo) / BAND_COUNT
    bands = (spark.range(1, BAND_COUNT + 1).select(F.col("id").cast("int").alias("band"))
             .select("band", temperature_band_label(F.col("band")).alias("label"),
                     (lo + w * (F.col("band") - 1)).alias("lower"),
                     (lo + w * F.col("band")).alias("upper")))
    return (bands.join(F.broadcast(counts), "band", "left")
            .select("band", "label", "lower", "upper",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    "mean_cantidad"))


def rain_bands(clean: DataFrame) -> DataFrame:
    """Rows and mean target per fixed rain band; rows outside every band get label null."""
    return (clean.groupBy(rain_band_label(F.col("precip")).alias("label"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("cantidad").alias("mean_cantidad")))


def weather_band_demand(clean: DataFrame) -> DataFrame:
    """Mean target per (temperature band, rain band) pair with rows in both."""
    banded = temperature_band_rows(clean)
    return (banded.select(temperature_band_label(F.col("band")).alias("temp_bin"),
                          rain_band_label(F.col("precip")).alias("precip_cat"), "cantidad")
            .where(F.col("temp_bin").isNotNull() & F.col("precip_cat").isNotNull())
            .groupBy("temp_bin", "precip_cat")
            .agg(F.avg("cantidad").alias("mean_cantidad")))


def daily_calendar(clean: DataFrame) -> DataFrame:
    """One row per day from the first to the last service day, with features and labels.

    The day range is generated from two scalars, so its size follows the
    calendar span, not the data volume.
    """
    bounds = clean.agg(F.min("fecha").alias("a"), F.max("fecha").alias("b"))
    days = bounds.where(F.col("a").isNotNull()).select(F.explode(F.sequence("a", "b")).alias("fecha"))
    d = F.col("fecha")
    dia = F.weekday(d)
    return (days.select(
        "fecha", dia.alias("dia_semana"), F.month(d).alias("mes"), F.year(d).alias("anio"),
        F.dayofmonth(d).alias("dia"), F.weekofyear(d).alias("semana_anio"),
        F.coalesce((dia >= 5).cast("int"), F.lit(0)).alias("is_weekend"),
        *[c.alias(n) for n, c in cyclic_columns(F.month(d), dia).items()],
        label_at(DAY_NAMES, dia).alias("dia_nombre"),
        label_at(DAY_SHORT_NAMES, dia).alias("dia_corto"),
        label_at(MONTH_SHORT_NAMES, F.month(d) - 1).alias("mes_corto"),
        F.date_format(d, "yyyy-MM").alias("anio_mes"),
        F.date_format(d, "yyyy-MM-dd").alias("fecha_texto")))


OPTION_FIELDS = ("empresa", "linea", "municipio")


def distinct_options(ridership: DataFrame) -> DataFrame:
    """Sorted pick-lists of trimmed, non-blank company, line and municipality names."""
    stacked = ridership.selectExpr(
        "stack(3, 'empresa', empresa, 'linea', linea, 'municipio', municipio) AS (field, raw)")
    # Distinct raw names first (a small set, pre-aggregated map-side), then trim
    # the white-space characters space, tab, newline, vertical tab, form feed
    # and carriage return from both ends.
    raw = stacked.where(F.col("raw").isNotNull()).distinct()
    values = (raw.select("field", F.trim("raw", F.lit(" \t\n\x0b\f\r")).alias("value"))
              .where(F.col("value") != "")
              .distinct())
    return ranked(values, ["field"], ["value"]).select(
        "field", "value", (F.col("rank") + 1).cast("int").alias("position"))


def line_municipalities(clean: DataFrame) -> DataFrame:
    """Distinct (line, municipality) pairs with their rank and count per line."""
    pairs = (clean.where(F.col("linea").isNotNull() & F.col("municipio").isNotNull())
             .select("linea", "municipio").distinct())
    per_line = Window.partitionBy("linea")
    return pairs.select(
        "linea", "municipio",
        F.row_number().over(per_line.orderBy("municipio")).cast("int").alias("position"),
        F.count(F.lit(1)).over(per_line).alias("municipios"))


def default_attributes(clean: DataFrame) -> DataFrame:
    """Most frequent company and province per series (ties to the smallest; '' if none)."""
    return (clean.where(F.col("linea").isNotNull() & F.col("municipio").isNotNull())
            .groupBy("linea", "municipio")
            .agg(F.coalesce(F.mode("empresa", deterministic=True), F.lit("")).alias("empresa"),
                 F.coalesce(F.mode("provincia", deterministic=True), F.lit("")).alias("provincia"),
                 F.count(F.lit(1)).alias("rows")))


# --- DuckDB statements of the same results, used as independent checks ---

DATASET_SUMMARY_SQL = with_clean("""
SELECT count(*) AS rows, min(fecha) AS first_day, max(fecha) AS last_day,
       avg(cantidad) AS mean_cantidad, quantile_cont(cantidad, 0.5) AS median_cantidad,
       count(DISTINCT linea) AS lines
FROM clean""")

DESCRIBE_NUMERIC_SQL = with_clean("""
SELECT measure, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT 'cantidad' AS measure, CAST(cantidad AS DOUBLE) AS v FROM clean
      UNION ALL SELECT 't_med', t_med FROM clean
      UNION ALL SELECT 'precip', precip FROM clean
      UNION ALL SELECT 'viento', viento FROM clean)
GROUP BY measure""")

MONTHLY_MEAN_SQL = with_clean("""
SELECT anio, mes, printf('%04d-%02d', anio, mes) AS label, avg(cantidad) AS mean_cantidad
FROM clean WHERE fecha IS NOT NULL GROUP BY anio, mes""")

ADAPTIVE_PERIOD_MEAN_SQL = with_clean("""
, n AS (SELECT count(DISTINCT (anio, mes)) AS months FROM clean WHERE fecha IS NOT NULL)
SELECT CASE WHEN n.months > 60 THEN make_date(anio, 6, 1) ELSE make_date(anio, mes, 1) END AS period_start,
       CASE WHEN n.months > 60 THEN CAST(anio AS VARCHAR) ELSE printf('%04d-%02d', anio, mes) END AS label,
       avg(cantidad) AS mean_cantidad
FROM clean, n WHERE fecha IS NOT NULL GROUP BY 1, 2""")

WEEKDAY_PATTERN_SQL = with_clean("""
SELECT dia_semana,
       ['Lunes','Martes','Miércoles','Jueves','Viernes','Sábado','Domingo'][dia_semana + 1] AS dia_nombre,
       dia_semana AS dia_orden, avg(cantidad) AS mean_cantidad, stddev_samp(cantidad) AS std_cantidad
FROM clean WHERE fecha IS NOT NULL GROUP BY dia_semana""")

MONTH_WEEKDAY_HEATMAP_SQL = with_clean("""
SELECT mes, dia_semana,
       ['Ene','Feb','Mar','Abr','May','Jun','Jul','Ago','Sep','Oct','Nov','Dic'][mes] AS mes_nombre,
       ['Lun','Mar','Mié','Jue','Vie','Sáb','Dom'][dia_semana + 1] AS dia_nombre,
       avg(cantidad) AS mean_cantidad
FROM clean WHERE fecha IS NOT NULL GROUP BY mes, dia_semana""")

_MUNICIPIO_SERIES_CTE = """
, r AS (SELECT * FROM clean WHERE fecha IS NOT NULL AND municipio IS NOT NULL)
, n AS (SELECT count(DISTINCT fecha) AS days FROM r)
, s AS (SELECT municipio,
               CASE WHEN n.days > 1000 THEN CAST(date_trunc('month', fecha) AS DATE) ELSE fecha END AS period,
               CAST(sum(cantidad) AS BIGINT) AS total
        FROM r, n GROUP BY 1, 2)"""

MUNICIPIO_SERIES_SQL = with_clean(_MUNICIPIO_SERIES_CTE + "\nSELECT * FROM s")

WEATHER_DEMAND_SERIES_SQL = with_clean("""
, r AS (SELECT * FROM clean WHERE fecha IS NOT NULL)
, n AS (SELECT count(*) AS pairs FROM (SELECT DISTINCT municipio, fecha FROM r))
SELECT CASE WHEN n.pairs > 5000 THEN CAST(fecha - CAST(isodow(fecha) - 1 AS INTEGER) AS DATE) ELSE fecha END AS period,
       CAST(sum(cantidad) AS BIGINT) AS total, avg(t_med) AS t_med, avg(precip) AS precip,
       avg(viento) AS viento
FROM r, n GROUP BY 1""")

TOP_LINES_SQL = with_clean("""
SELECT CAST(row_number() OVER (ORDER BY mean_cantidad DESC, linea) AS INTEGER) AS rank, *
FROM (SELECT linea, avg(cantidad) AS mean_cantidad, stddev_samp(cantidad) AS std_cantidad
      FROM clean WHERE linea IS NOT NULL GROUP BY linea)
ORDER BY mean_cantidad DESC, linea LIMIT 10""")

TOP_MUNICIPIOS_SQL = with_clean("""
SELECT CAST(row_number() OVER (ORDER BY total DESC, municipio) AS INTEGER) AS rank, *
FROM (SELECT municipio, CAST(sum(cantidad) AS BIGINT) AS total, avg(cantidad) AS mean_cantidad
      FROM clean WHERE municipio IS NOT NULL GROUP BY municipio)
ORDER BY total DESC, municipio LIMIT 15""")

TOP_LINES_SERIES_SQL = with_clean("""
, top AS (SELECT linea FROM clean WHERE linea IS NOT NULL GROUP BY linea
          ORDER BY avg(cantidad) DESC, linea LIMIT 8)
, r AS (SELECT * FROM clean WHERE linea IN (SELECT linea FROM top) AND fecha IS NOT NULL)
, n AS (SELECT count(DISTINCT fecha) AS days FROM r)
SELECT linea, CASE WHEN n.days > 500 THEN CAST(date_trunc('month', fecha) AS DATE) ELSE fecha END AS period,
       CAST(sum(cantidad) AS BIGINT) AS total
FROM r, n GROUP BY 1, 2""")

DASHBOARD_TIMELINE_SQL = with_clean(_MUNICIPIO_SERIES_CTE + """
SELECT period, CAST(sum(total) AS BIGINT) AS total FROM s GROUP BY period""")

DEMAND_HISTOGRAM_SQL = with_clean(_MUNICIPIO_SERIES_CTE + """
, b AS (SELECT min(total)::DOUBLE AS lo, max(total)::DOUBLE AS hi FROM s)
, st AS (SELECT lo, CASE WHEN hi = lo THEN 1.0 ELSE
           (SELECT min(m * pow(10, k)) FROM range(0, 19) t(k), (VALUES (1), (2), (5)) v(m)
            WHERE (hi - lo) / (m * pow(10, k)) < 30) END AS step FROM b)
, x AS (SELECT floor(lo / step) * step AS base, step, total::DOUBLE AS v FROM s, st)
SELECT base + floor((v - base) / step) * step AS bin_start,
       base + floor((v - base) / step) * step + step AS bin_end, count(*) AS rows
FROM x GROUP BY 1, 2""")

_TEMP_BAND_CTE = """
, rng AS (SELECT min(t_med) AS lo, max(t_med) AS hi FROM clean)
, banded AS (
  SELECT clean.*, CASE WHEN t_med IS NULL THEN NULL WHEN hi = lo THEN 3
    WHEN t_med <= lo + (hi - lo) / 5 * 1 THEN 1 WHEN t_med <= lo + (hi - lo) / 5 * 2 THEN 2
    WHEN t_med <= lo + (hi - lo) / 5 * 3 THEN 3 WHEN t_med <= lo + (hi - lo) / 5 * 4 THEN 4
    WHEN t_med <= hi THEN 5 END AS band
  FROM clean, rng)"""

_RAIN_LABEL = """CASE WHEN precip > 0 AND precip <= 0.1 THEN 'Sin lluvia'
     WHEN precip > 0.1 AND precip <= 5 THEN 'Lluvia leve'
     WHEN precip > 5 AND precip <= 20 THEN 'Lluvia moderada'
     WHEN precip > 20 AND precip <= 1000 THEN 'Lluvia intensa' END"""

TEMPERATURE_BANDS_SQL = with_clean(_TEMP_BAND_CTE + """
SELECT CAST(k AS INTEGER) AS band,
       ['Muy Frío','Frío','Templado','Cálido','Muy Cálido'][k] AS label,
       lo + (hi - lo) / 5 * (k - 1) AS lower, lo + (hi - lo) / 5 * k AS upper,
       CAST(count(banded.band) AS BIGINT) AS rows, avg(banded.cantidad) AS mean_cantidad
FROM range(1, 6) t(k) CROSS JOIN rng LEFT JOIN banded ON banded.band = k
GROUP BY k, lo, hi""")

RAIN_BANDS_SQL = with_clean(f"""
SELECT {_RAIN_LABEL} AS label, count(*) AS rows, avg(cantidad) AS mean_cantidad
FROM clean GROUP BY 1""")

WEATHER_BAND_DEMAND_SQL = with_clean(_TEMP_BAND_CTE + f"""
SELECT ['Muy Frío','Frío','Templado','Cálido','Muy Cálido'][band] AS temp_bin,
       {_RAIN_LABEL} AS precip_cat, avg(cantidad) AS mean_cantidad
FROM banded WHERE band IS NOT NULL AND ({_RAIN_LABEL}) IS NOT NULL GROUP BY 1, 2""")

DAILY_CALENDAR_SQL = with_clean("""
SELECT CAST(d AS DATE) AS fecha, CAST(isodow(d) - 1 AS INTEGER) AS dia_semana,
       CAST(month(d) AS INTEGER) AS mes, CAST(year(d) AS INTEGER) AS anio,
       CAST(day(d) AS INTEGER) AS dia, CAST(weekofyear(d) AS INTEGER) AS semana_anio,
       CAST(isodow(d) - 1 >= 5 AS INTEGER) AS is_weekend,
       sin(2 * pi() * month(d) / 12) AS mes_sin, cos(2 * pi() * month(d) / 12) AS mes_cos,
       sin(2 * pi() * (isodow(d) - 1) / 7) AS dia_sin, cos(2 * pi() * (isodow(d) - 1) / 7) AS dia_cos,
       ['Lunes','Martes','Miércoles','Jueves','Viernes','Sábado','Domingo'][isodow(d)] AS dia_nombre,
       ['Lun','Mar','Mié','Jue','Vie','Sáb','Dom'][isodow(d)] AS dia_corto,
       ['Ene','Feb','Mar','Abr','May','Jun','Jul','Ago','Sep','Oct','Nov','Dic'][month(d)] AS mes_corto,
       strftime(d, '%Y-%m') AS anio_mes, strftime(d, '%Y-%m-%d') AS fecha_texto
FROM (SELECT unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY)) AS d FROM clean
      HAVING min(fecha) IS NOT NULL)""")

DISTINCT_OPTIONS_SQL = """
WITH v AS (
  SELECT DISTINCT field, regexp_replace(raw, '^\\s+|\\s+$', '', 'g') AS value
  FROM (SELECT 'empresa' AS field, empresa AS raw FROM ridership
        UNION ALL SELECT 'linea', linea FROM ridership
        UNION ALL SELECT 'municipio', municipio FROM ridership)
  WHERE raw IS NOT NULL)
SELECT field, value, CAST(row_number() OVER (PARTITION BY field ORDER BY value) AS INTEGER) AS position
FROM v WHERE value <> ''"""

LINE_MUNICIPALITIES_SQL = with_clean("""
, p AS (SELECT DISTINCT linea, municipio FROM clean WHERE linea IS NOT NULL AND municipio IS NOT NULL)
SELECT linea, municipio,
       CAST(row_number() OVER (PARTITION BY linea ORDER BY municipio) AS INTEGER) AS position,
       count(*) OVER (PARTITION BY linea) AS municipios
FROM p""")

DEFAULT_ATTRIBUTES_SQL = with_clean("""
, s AS (SELECT * FROM clean WHERE linea IS NOT NULL AND municipio IS NOT NULL)
, e AS (SELECT linea, municipio, empresa, row_number() OVER (PARTITION BY linea, municipio
          ORDER BY count(*) DESC, empresa) AS r
        FROM s WHERE empresa IS NOT NULL GROUP BY linea, municipio, empresa)
, p AS (SELECT linea, municipio, provincia, row_number() OVER (PARTITION BY linea, municipio
          ORDER BY count(*) DESC, provincia) AS r
        FROM s WHERE provincia IS NOT NULL GROUP BY linea, municipio, provincia)
, g AS (SELECT linea, municipio, count(*) AS rows FROM s GROUP BY linea, municipio)
SELECT g.linea, g.municipio, coalesce(e.empresa, '') AS empresa,
       coalesce(p.provincia, '') AS provincia, g.rows
FROM g
LEFT JOIN e ON e.linea = g.linea AND e.municipio = g.municipio AND e.r = 1
LEFT JOIN p ON p.linea = g.linea AND p.municipio = g.municipio AND p.r = 1""")
