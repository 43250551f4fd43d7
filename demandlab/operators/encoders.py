"""Target encoders fitted on training rows: historical profiles, weather
sensitivity and monthly seasonality, plus the joins that attach them.

Every fitted table is keyed by series or calendar attributes, so its size
follows the number of series, not the number of rows. The attaching joins
are plain equi-joins: adaptive execution measures the fitted table at run
time and broadcasts it when it is small, and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GRAINS = {
    "lmd": ("linea", "municipio", "dia_semana"),
    "lm": ("linea", "municipio"),
    "ld": ("linea", "dia_semana"),
    "md": ("municipio", "dia_semana"),
    "all": (),
}
PROFILE_KEYS = ("linea", "municipio", "dia_semana")
ROW_ID = ("fecha", "linea", "municipio", "recibido_en")


def profile_stats(train: DataFrame, target: str = "cantidad") -> DataFrame:
    """Target mean, sample std, interpolated median, min, max and count at five grains.

    One grouping-sets aggregate: rows are expanded once per grain and
    pre-aggregated map-side. Groups with a null key part are dropped per
    grain afterwards, while the 'all' grain counts every row.
    """
    y = F.col(target)
    sets = [list(cols) for cols in GRAINS.values()]
    agg = train.groupingSets(sets, *PROFILE_KEYS).agg(
        F.grouping_id().alias("gid"),
        F.avg(y).alias("mean"), F.stddev_samp(y).alias("std"), F.median(y).alias("median"),
        F.min(y).alias("min"), F.max(y).alias("max"), F.count(y).alias("count"))
    grain = None
    keep = None
    for name, cols in GRAINS.items():
        gid = sum(1 << (len(PROFILE_KEYS) - 1 - i) for i, k in enumerate(PROFILE_KEYS) if k not in cols)
        present = F.lit(True)
        for c in cols:
            present = present & F.col(c).isNotNull()
        cond = F.col("gid") == gid
        grain = F.when(cond, F.lit(name)) if grain is None else grain.when(cond, F.lit(name))
        k = cond & present
        keep = k if keep is None else keep | k
    return (agg.where(keep).select(
        grain.alias("grain"), "linea", "municipio", "dia_semana", "mean", "std",
        F.col("median").cast("double").alias("median"), F.col("min").cast("bigint").alias("min"),
        F.col("max").cast("bigint").alias("max"), "count"))


def profile_encode(panel: DataFrame, profiles: DataFrame) -> DataFrame:
    """Attach the four keyed profiles; missing means, stds and medians take the global value."""
    def grain(name, renames):
        cols = GRAINS[name]
        return profiles.where(F.col("grain") == name).select(
            *cols, *[F.col(src).alias(dst) for src, dst in renames.items()])

    glob = profiles.where(F.col("grain") == "all").select(
        F.struct("mean", "std", "median")).scalar()
    out = (panel
           .join(grain("lmd", {"mean": "p_mean", "std": "p_std", "median": "p_median",
                               "min": "min", "max": "max", "count": "count"}),
                 list(GRAINS["lmd"]), "left")
           .join(grain("lm", {"mean": "p_lm_mean", "std": "p_lm_std", "median": "p_lm_median"}),
                 list(GRAINS["lm"]), "left")
           .join(grain("ld", {"mean": "p_ld_mean", "std": "p_ld_std"}), list(GRAINS["ld"]), "left")
           .join(grain("md", {"mean": "p_md_mean", "std": "p_md_std"}), list(GRAINS["md"]), "left"))
    filled = {
        "mean": F.coalesce("p_mean", glob["mean"]),
        "std": F.coalesce("p_std", glob["std"]),
        "median": F.coalesce("p_median", glob["median"]),
        "lm_mean": F.coalesce("p_lm_mean", glob["mean"]),
        "lm_std": F.coalesce("p_lm_std", glob["std"]),
        "lm_median": F.coalesce("p_lm_median", glob["median"]),
        "ld_mean": F.coalesce("p_ld_mean", glob["mean"]),
        "ld_std": F.coalesce("p_ld_std", glob["std"]),
        "md_mean": F.coalesce("p_md_mean", glob["mean"]),
        "md_std": F.coalesce("p_md_std", glob["std"]),
    }
    out = out.withColumns(filled)
    return out.withColumns({
        "volatility": F.try_divide("std", F.col("mean") + 1),
        "normalized_demand": F.try_divide("mean", F.col("lm_mean") + 1),
    })


def weekday_mean(rows: DataFrame, train: DataFrame, output: str = "expected") -> DataFrame:
    """``rows`` with the train mean of their series and weekday, or that of all train rows."""
    means = (train.where(F.col("linea").isNotNull() & F.col("municipio").isNotNull()
                         & F.col("dia_semana").isNotNull())
             .groupBy(*PROFILE_KEYS).agg(F.avg("cantidad").alias("_mean")))
    overall = train.select(F.avg("cantidad")).scalar()
    return (rows.join(means, list(PROFILE_KEYS), "left")
            .withColumn(output, F.coalesce("_mean", overall)).drop("_mean"))


PROFILE_ENCODE_COLUMNS = ROW_ID + (
    "dia_semana", "mean", "std", "median", "min", "max", "count", "lm_mean", "lm_std",
    "lm_median", "ld_mean", "ld_std", "md_mean", "md_std", "volatility", "normalized_demand")


def _guarded_corr(x: str, y: str) -> F.Column:
    """Pearson correlation, null (not an error) when either side is constant."""
    sxy = F.regr_sxy(F.col(y), F.col(x))
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def weather_sensitivity(train: DataFrame, min_rows: int = 10, wet_mm: float = 5.0,
                        target: str = "cantidad") -> DataFrame:
    """Per series with at least ``min_rows`` rows: rain and temperature correlations and rain impact."""
    wet = F.avg(F.when(F.col("precip") > wet_mm, F.col(target)))
    dry = F.avg(F.when(F.col("precip") <= wet_mm, F.col(target)))
    stats = (train.where(F.col("linea").isNotNull() & F.col("municipio").isNotNull())
             .groupBy("linea", "municipio")
             .agg(F.count(F.lit(1)).alias("rows"),
                  _guarded_corr("precip", target).alias("rain_corr"),
                  _guarded_corr("t_med", target).alias("temp_corr"),
                  wet.alias("wet"), dry.alias("dry")))
    impact = F.when(F.col("wet").isNotNull() & (F.col("dry") > 0),
                    (F.col("wet") - F.col("dry")) / F.col("dry")).otherwise(F.lit(0.0))
    return (stats.where(F.col("rows") >= min_rows)
            .select("linea", "municipio", "rows",
                    F.coalesce("rain_corr", F.lit(0.0)).alias("rain_sensitivity"),
                    impact.alias("rain_impact"),
                    F.coalesce("temp_corr", F.lit(0.0)).alias("temp_sensitivity")))


def weather_impact_encode(panel: DataFrame, sensitivity: DataFrame) -> DataFrame:
    """Attach weather sensitivities (0 when unmatched) and the adjusted weather features."""
    out = panel.join(sensitivity.drop("rows"), ["linea", "municipio"], "left")
    out = out.withColumns({c: F.coalesce(c, F.lit(0.0)) for c in
                           ("rain_sensitivity", "rain_impact", "temp_sensitivity")})
    return out.withColumns({
        "adjusted_rain": F.col("precip") * F.col("rain_sensitivity"),
        "adjusted_temp": F.col("t_med") * F.col("temp_sensitivity"),
    })


WEATHER_IMPACT_COLUMNS = ROW_ID + ("rain_sensitivity", "rain_impact", "temp_sensitivity",
                                   "adjusted_rain", "adjusted_temp")


def seasonal_index(train: DataFrame, target: str = "cantidad") -> DataFrame:
    """Each series' month mean over the plain mean of its month means (positive divisors only)."""
    months = (train.where(F.col("linea").isNotNull() & F.col("municipio").isNotNull()
                          & F.col("mes").isNotNull())
              .groupBy("linea", "municipio", "mes").agg(F.avg(target).alias("month_mean")))
    divisor = F.avg("month_mean").over(Window.partitionBy("linea", "municipio"))
    return (months.withColumn("divisor", divisor).where(F.col("divisor") > 0)
            .select("linea", "municipio", "mes", "month_mean",
                    (F.col("month_mean") / F.col("divisor")).alias("seasonal_factor")))


def seasonality_encode(panel: DataFrame, index: DataFrame) -> DataFrame:
    """Attach the series-month seasonal factor, 1.0 when there is none."""
    out = panel.join(index.select("linea", "municipio", "mes", "seasonal_factor"),
                     ["linea", "municipio", "mes"], "left")
    return out.withColumn("seasonal_factor", F.coalesce("seasonal_factor", F.lit(1.0)))


SEASONALITY_COLUMNS = ROW_ID + ("mes", "seasonal_factor")


def profile_coverage(profiles: DataFrame, sensitivity: DataFrame, index: DataFrame,
                     train: DataFrame) -> DataFrame:
    """Sizes of the fitted encoders and the share of train rows the main profiles cover."""
    main = profiles.where(F.col("grain") == "lmd")
    return (main.agg(F.count(F.lit(1)).alias("main_profiles"),
                     F.sum("count").alias("covered"))
            .select("main_profiles",
                    sensitivity.select(F.count(F.lit(1))).scalar().alias("weather_profiles"),
                    index.select(F.count_distinct("linea", "municipio")).scalar()
                    .alias("seasonal_profiles"),
                    (100 * F.coalesce(F.col("covered"), F.lit(0))
                     / train.select(F.count(F.lit(1))).scalar()).alias("coverage_pct")))


def _with_train(sql: str) -> str:
    from demandlab.plans.features import TAGGED_PANEL_SQL
    return (f"WITH panel AS ({TAGGED_PANEL_SQL}),\n"
            f"train AS (SELECT * FROM panel WHERE split = 'train')\n{sql}")


# DuckDB statements of the fitted encoders and their joins.
PROFILE_STATS_SQL = _with_train("""
SELECT * FROM (
  SELECT CASE grouping(linea, municipio, dia_semana) WHEN 0 THEN 'lmd' WHEN 1 THEN 'lm'
              WHEN 2 THEN 'ld' WHEN 4 THEN 'md' ELSE 'all' END AS grain,
         linea, municipio, dia_semana, avg(cantidad) AS mean, stddev_samp(cantidad) AS std,
         quantile_cont(cantidad, 0.5) AS median, min(cantidad) AS min, max(cantidad) AS max,
         count(cantidad) AS count
  FROM train
  GROUP BY GROUPING SETS ((linea, municipio, dia_semana), (linea, municipio), (linea, dia_semana),
                          (municipio, dia_semana), ()))
WHERE (grain = 'lmd' AND linea IS NOT NULL AND municipio IS NOT NULL AND dia_semana IS NOT NULL)
   OR (grain = 'lm' AND linea IS NOT NULL AND municipio IS NOT NULL)
   OR (grain = 'ld' AND linea IS NOT NULL AND dia_semana IS NOT NULL)
   OR (grain = 'md' AND municipio IS NOT NULL AND dia_semana IS NOT NULL)
   OR grain = 'all'""")

WEATHER_SENSITIVITY_SQL = _with_train("""
, s AS (SELECT linea, municipio, count(*) AS rows,
               regr_sxy(cantidad, precip) / nullif(sqrt(regr_sxx(cantidad, precip) * regr_syy(cantidad, precip)), 0) AS rc,
               regr_sxy(cantidad, t_med) / nullif(sqrt(regr_sxx(cantidad, t_med) * regr_syy(cantidad, t_med)), 0) AS tc,
               avg(cantidad) FILTER (WHERE precip > 5) AS wet,
               avg(cantidad) FILTER (WHERE precip <= 5) AS dry
        FROM train WHERE linea IS NOT NULL AND municipio IS NOT NULL GROUP BY linea, municipio)
SELECT linea, municipio, rows, coalesce(rc, 0.0) AS rain_sensitivity,
       CASE WHEN wet IS NOT NULL AND dry > 0 THEN (wet - dry) / dry ELSE 0.0 END AS rain_impact,
       coalesce(tc, 0.0) AS temp_sensitivity
FROM s WHERE rows >= 10""")

SEASONAL_INDEX_SQL = _with_train("""
, m AS (SELECT linea, municipio, mes, avg(cantidad) AS month_mean FROM train
        WHERE linea IS NOT NULL AND municipio IS NOT NULL AND mes IS NOT NULL
        GROUP BY linea, municipio, mes),
d AS (SELECT *, avg(month_mean) OVER (PARTITION BY linea, municipio) AS divisor FROM m)
SELECT linea, municipio, mes, month_mean, month_mean / divisor AS seasonal_factor
FROM d WHERE divisor > 0""")

SEASONALITY_ENCODE_SQL = _with_train("""
, m AS (SELECT linea, municipio, mes, avg(cantidad) AS month_mean FROM train
        WHERE linea IS NOT NULL AND municipio IS NOT NULL AND mes IS NOT NULL
        GROUP BY linea, municipio, mes),
d AS (SELECT *, avg(month_mean) OVER (PARTITION BY linea, municipio) AS divisor FROM m),
idx AS (SELECT linea, municipio, mes, month_mean / divisor AS seasonal_factor FROM d WHERE divisor > 0)
SELECT p.fecha, p.linea, p.municipio, p.recibido_en, p.mes, coalesce(i.seasonal_factor, 1.0) AS seasonal_factor
FROM panel p LEFT JOIN idx i ON i.linea = p.linea AND i.municipio = p.municipio AND i.mes = p.mes""")

BASELINE_METRICS_SQL = _with_train("""
, lmd AS (SELECT linea, municipio, dia_semana, avg(cantidad) AS m FROM train
          WHERE linea IS NOT NULL AND municipio IS NOT NULL AND dia_semana IS NOT NULL
          GROUP BY ALL),
g AS (SELECT avg(cantidad) AS gm FROM train),
s AS (SELECT p.split, CAST(p.cantidad AS DOUBLE) AS y, coalesce(lmd.m, g.gm) AS p
      FROM panel p CROSS JOIN g
      LEFT JOIN lmd ON lmd.linea = p.linea AND lmd.municipio = p.municipio AND lmd.dia_semana = p.dia_semana
      WHERE p.split IS NOT NULL)
SELECT split, count(*) AS n, sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae,
       CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*))
            WHEN sum((y - p) * (y - p)) = 0 THEN 1.0 ELSE 0.0 END AS r2,
       100 * avg(abs(y - p) / CASE WHEN abs(y) < 1e-6 THEN 1e-6 ELSE abs(y) END) AS mape
FROM s GROUP BY split""")

PROFILE_ENCODE_SQL = _with_train("""
, g AS (SELECT avg(cantidad) AS gm, stddev_samp(cantidad) AS gs, quantile_cont(cantidad, 0.5) AS gmed FROM train),
lmd AS (SELECT linea, municipio, dia_semana, avg(cantidad) AS m, stddev_samp(cantidad) AS s,
               quantile_cont(cantidad, 0.5) AS med, min(cantidad) AS mn, max(cantidad) AS mx,
               count(cantidad) AS c
        FROM train WHERE linea IS NOT NULL AND municipio IS NOT NULL AND dia_semana IS NOT NULL
        GROUP BY linea, municipio, dia_semana),
lm AS (SELECT linea, municipio, avg(cantidad) AS m, stddev_samp(cantidad) AS s,
              quantile_cont(cantidad, 0.5) AS med
       FROM train WHERE linea IS NOT NULL AND municipio IS NOT NULL GROUP BY linea, municipio),
ld AS (SELECT linea, dia_semana, avg(cantidad) AS m, stddev_samp(cantidad) AS s FROM train
       WHERE linea IS NOT NULL AND dia_semana IS NOT NULL GROUP BY linea, dia_semana),
md AS (SELECT municipio, dia_semana, avg(cantidad) AS m, stddev_samp(cantidad) AS s FROM train
       WHERE municipio IS NOT NULL AND dia_semana IS NOT NULL GROUP BY municipio, dia_semana),
e AS (
  SELECT p.fecha, p.linea, p.municipio, p.recibido_en, p.dia_semana,
         coalesce(lmd.m, g.gm) AS mean, coalesce(lmd.s, g.gs) AS std, coalesce(lmd.med, g.gmed) AS median,
         lmd.mn AS min, lmd.mx AS max, lmd.c AS count,
         coalesce(lm.m, g.gm) AS lm_mean, coalesce(lm.s, g.gs) AS lm_std, coalesce(lm.med, g.gmed) AS lm_median,
         coalesce(ld.m, g.gm) AS ld_mean, coalesce(ld.s, g.gs) AS ld_std,
         coalesce(md.m, g.gm) AS md_mean, coalesce(md.s, g.gs) AS md_std
  FROM panel p CROSS JOIN g
  LEFT JOIN lmd ON lmd.linea = p.linea AND lmd.municipio = p.municipio AND lmd.dia_semana = p.dia_semana
  LEFT JOIN lm ON lm.linea = p.linea AND lm.municipio = p.municipio
  LEFT JOIN ld ON ld.linea = p.linea AND ld.dia_semana = p.dia_semana
  LEFT JOIN md ON md.municipio = p.municipio AND md.dia_semana = p.dia_semana)
SELECT *, std / (mean + 1) AS volatility, mean / (lm_mean + 1) AS normalized_demand FROM e""")

WEATHER_IMPACT_ENCODE_SQL = WEATHER_SENSITIVITY_SQL.replace(
    "SELECT linea, municipio, rows, coalesce(rc, 0.0) AS rain_sensitivity,",
    ", w AS (SELECT linea, municipio, rows, coalesce(rc, 0.0) AS rain_sensitivity,").replace(
    "FROM s WHERE rows >= 10", """FROM s WHERE rows >= 10)
SELECT p.fecha, p.linea, p.municipio, p.recibido_en,
       coalesce(w.rain_sensitivity, 0.0) AS rain_sensitivity, coalesce(w.rain_impact, 0.0) AS rain_impact,
       coalesce(w.temp_sensitivity, 0.0) AS temp_sensitivity,
       p.precip * coalesce(w.rain_sensitivity, 0.0) AS adjusted_rain,
       p.t_med * coalesce(w.temp_sensitivity, 0.0) AS adjusted_temp
FROM panel p LEFT JOIN w ON w.linea = p.linea AND w.municipio = p.municipio""")
