"""Past forecasts replayed: what the live job would have predicted at earlier month ends."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlab.models.least_squares import fit_least_squares
from demandlab.operators.encoders import weekday_mean
from demandlab.operators.forecast import HORIZON_DAYS
from demandlab.operators.preprocess import CATEGORY, fit_preprocessing

ORIGINS = 12
_REPORT = ("origin date, method string, training_rows bigint, n bigint, rmse double, mae double, "
           "bias double")


def forecast_origins(days: list[dt.date], count: int = ORIGINS,
                     horizon: int = HORIZON_DAYS) -> list[dt.date]:
    """The latest month ends with data before them and within ``horizon`` days after them."""
    known, found = sorted(days), []
    if not known:
        return []
    end = known[-1].replace(day=1) - dt.timedelta(days=1)  # the horizon rules out the last day
    while end >= known[0] and len(found) < count:
        last = end + dt.timedelta(days=horizon)
        if last <= known[-1] and any(end < day <= last for day in known):
            found.append(end)
        end = end.replace(day=1) - dt.timedelta(days=1)
    return found


def replay(panel: DataFrame, origin: dt.date, horizon: int = HORIZON_DAYS) -> list[tuple]:
    """Errors of the linear model and the weekday mean over the days after ``origin``.

    Both know the rows up to ``origin`` alone. As in the live job, scored rows have weather but
    neither a known past nor holidays.
    """
    train = panel.where(F.col("fecha") <= F.lit(origin))
    scored = panel.where((F.col("fecha") > F.lit(origin))
                         & (F.col("fecha") <= F.date_add(F.lit(origin), horizon)))
    state = fit_preprocessing(train)
    label = F.col("cantidad").cast("double")
    model = fit_least_squares(state.compact(train).withColumn("label", label), CATEGORY)
    blind = scored.withColumns({"lag_28": F.lit(None).cast("double"), "has_lag_28": F.lit(1),
                                "is_feriado": F.lit(0)})
    both = weekday_mean(model.predict(state.compact(blind), "model"), train, "weekday_mean")
    rows = train.count()
    error = {m: F.col(m) - label for m in ("model", "weekday_mean")}
    found = both.agg(F.count(F.lit(1)), *[f for e in error.values() for f in (
        F.sqrt(F.avg(e * e)), F.avg(F.abs(e)), F.avg(e))]).first()
    return [(origin, method, rows, found[0], *found[1 + 3 * i:4 + 3 * i])
            for i, method in enumerate(error)]


def backtest(panel: DataFrame, count: int = ORIGINS, horizon: int = HORIZON_DAYS,
             at_once: int = 4) -> DataFrame:
    """One row for each origin and method; ``at_once`` origins are replayed side by side."""
    days = [r[0] for r in panel.where("fecha is not null").select("fecha").distinct().collect()]
    with ThreadPoolExecutor(at_once) as pool:  # the calendar bounds what the driver holds
        rows = [row for found in pool.map(lambda o: replay(panel, o, horizon),
                                          forecast_origins(days, count, horizon)) for row in found]
    return panel.sparkSession.createDataFrame(rows, _REPORT)
