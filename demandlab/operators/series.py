"""Row-based lag and trailing-mean features per (line, municipality) series.

Lags count rows, not days: gaps in a series are ignored, exactly as the
model was trained. All lags and trailing means share one window order, so
Spark sorts each series once (one shuffle by series key). A series holds a few
different rows per calendar day, so a window partition grows with the calendar
span, not with the total data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES_KEY = ("linea", "municipio")
DEFAULT_LAGS = (1, 7, 28)
DEFAULT_WINDOWS = (7, 28)


# Columns that break the remaining ties (nulls first) so that duplicated
# deliveries always land in the same order, whatever the partitioning.
TIEBREAK_COLUMNS = ("empresa", "provincia", "tipo_transporte", "tmax", "tmin", "precip",
                    "viento", "is_feriado", "tipo_feriado", "nombre_feriado")


def series_order(target: str = "cantidad", columns=(), latest_first: bool = False):
    """Row order inside a series: day (nulls last), delivery time, batch, target, then ties."""
    names = ["recibido_en", "lote", target, *[c for c in TIEBREAK_COLUMNS if c in columns]]
    if latest_first:
        return [F.col("fecha").desc_nulls_first(), *[F.col(c).desc() for c in names]]
    return [F.col("fecha").asc_nulls_last(), *[F.col(c).asc() for c in names]]


def series_window(keys=SERIES_KEY, target: str = "cantidad", columns=()):
    return Window.partitionBy(*keys).orderBy(*series_order(target, columns))


def keyed_rows(df: DataFrame, keys=SERIES_KEY) -> DataFrame:
    """Rows whose series key parts are all present."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


COPY_BLOCK = 100_000


def series_features(df: DataFrame, lags=DEFAULT_LAGS, windows=(), target: str = "cantidad",
                    keys=SERIES_KEY, copy_block: int = COPY_BLOCK) -> DataFrame:
    """``lag_k``, ``has_lag_k`` and ``roll_n`` of every row, in the order of its series.

    ``lag_k`` is the target k rows earlier and ``has_lag_k`` is 1 when that is missing; ``roll_n``
    is the mean target of up to n earlier rows. Rows are shuffled once, by series.

    Only a series of more than ``copy_block`` rows, more than a calendar can fill, has its identical
    rows counted first. They enter the window at most as often as it looks back. Further copies see
    nothing but their own value, so they skip the window and are spread over tasks: a row delivered
    a million times costs its series no more than one delivered 28 times.
    """
    depth = max([*lags, *windows])
    df = df.withColumns({c: F.col(c) + F.lit(0.0) for c, kind in df.dtypes if kind == "double"})  # no -0.0
    cols = df.columns
    value = F.col(target).cast("double")
    w = series_window(keys, target, cols)
    past = {f"lag_{k}": F.lag(value, k).over(w) for k in lags}
    past.update({f"roll_{n}": F.avg(value).over(w.rowsBetween(-n, -1)) for n in windows})
    seen = [*cols, *[c.alias(name) for name, c in past.items()]]
    # At most one series for every ``copy_block`` rows.
    crowded = F.broadcast(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
                          .where(F.col("_rows") > copy_block).select(*keys))
    usual = df.join(crowded, list(keys), "left_anti").select(*seen)

    counted = (df.join(crowded, list(keys), "left_semi")
               .groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")))
    near = (counted.withColumn("_copy", F.explode(F.sequence(
        F.lit(1), F.least("_copies", F.lit(depth)).cast("int"))))
        .select(*seen))

    rest = F.col("_copies") - depth
    blocks = F.ceil(rest / copy_block).cast("int")
    far = (counted.where(rest > 0)
           .select(*cols, rest.alias("_rest"), F.explode(F.sequence(F.lit(1), blocks)).alias("_block"))
           .repartition("_block", *keys)
           .select(*cols, F.explode(F.sequence(F.lit(1), F.least(
               F.lit(copy_block), F.col("_rest") - (F.col("_block") - 1) * copy_block))).alias("_copy"))
           .select(*cols, *[value.alias(name) for name in past]))
    return usual.unionByName(near).unionByName(far).withColumns(
        {f"has_lag_{k}": F.col(f"lag_{k}").isNull().cast("int") for k in lags})


def last_rows(df: DataFrame, count: int, keys=SERIES_KEY) -> DataFrame:
    """The last ``count`` rows of every series, with their place from the end as ``place``.

    Spark applies the limit before the shuffle as well, so each task sends a series' last few
    rows at most.
    """
    order = series_order(columns=df.columns, latest_first=True)
    return (df.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
            .where(F.col("place") <= count))


LAG_COLUMNS = ("linea", "municipio", "fecha", "recibido_en", "cantidad",
               "lag_1", "has_lag_1", "lag_7", "has_lag_7", "lag_28", "has_lag_28")
ROLLING_COLUMNS = ("linea", "municipio", "fecha", "recibido_en", "cantidad", "roll_7", "roll_28")


def lag_features(clean: DataFrame) -> DataFrame:
    return series_features(keyed_rows(clean), DEFAULT_LAGS).select(*LAG_COLUMNS)


def rolling_means(clean: DataFrame) -> DataFrame:
    return series_features(keyed_rows(clean), (), DEFAULT_WINDOWS).select(*ROLLING_COLUMNS)


_LAG_WINDOW = """OVER (PARTITION BY linea, municipio
                ORDER BY fecha ASC NULLS LAST, recibido_en, lote, cantidad ASC NULLS FIRST,
                         empresa NULLS FIRST, provincia NULLS FIRST, tipo_transporte NULLS FIRST,
                         tmax NULLS FIRST, tmin NULLS FIRST, precip NULLS FIRST, viento NULLS FIRST,
                         is_feriado NULLS FIRST, tipo_feriado NULLS FIRST, nombre_feriado NULLS FIRST"""


def _lag_sql(clean_sql: str) -> str:
    lags = ",\n".join(
        f"CAST(lag(cantidad, {k}) {_LAG_WINDOW}) AS DOUBLE) AS lag_{k}" for k in DEFAULT_LAGS)
    return f"""
WITH clean AS ({clean_sql}),
l AS (SELECT linea, municipio, fecha, recibido_en, cantidad,
             {lags}
      FROM clean WHERE linea IS NOT NULL AND municipio IS NOT NULL)
SELECT linea, municipio, fecha, recibido_en, cantidad,
       lag_1, CAST(lag_1 IS NULL AS INTEGER) AS has_lag_1,
       lag_7, CAST(lag_7 IS NULL AS INTEGER) AS has_lag_7,
       lag_28, CAST(lag_28 IS NULL AS INTEGER) AS has_lag_28
FROM l"""


def _rolling_sql(clean_sql: str) -> str:
    rolls = ",\n".join(
        f"avg(cantidad) {_LAG_WINDOW} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) AS roll_{n}"
        for n in DEFAULT_WINDOWS)
    return f"""
WITH clean AS ({clean_sql})
SELECT linea, municipio, fecha, recibido_en, cantidad, {rolls}
FROM clean WHERE linea IS NOT NULL AND municipio IS NOT NULL"""


def _clean_sql() -> str:
    from demandlab.operators.cleaning import CLEAN_PANEL_SQL
    return CLEAN_PANEL_SQL


# DuckDB statements of the lag and trailing-mean features over ``ridership``.
LAG_FEATURES_SQL = _lag_sql(_clean_sql())
ROLLING_MEANS_SQL = _rolling_sql(_clean_sql())
