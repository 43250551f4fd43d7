"""Calendar parsing, calendar features and Spanish calendar labels."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish weekday names, Monday first (long and short forms).
DAY_NAMES = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]
DAY_SHORT_NAMES = ["Lun", "Mar", "Mié", "Jue", "Vie", "Sáb", "Dom"]
# Spanish short month names, January first.
MONTH_SHORT_NAMES = ["Ene", "Feb", "Mar", "Abr", "May", "Jun",
                     "Jul", "Ago", "Sep", "Oct", "Nov", "Dic"]

ISO_DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def parse_service_day(text: Column) -> Column:
    """Text to date: only exact ``YYYY-MM-DD`` naming a real day parses.

    Anything else (blank, other layouts, impossible days such as Feb 30,
    padded text) becomes null instead of failing the job.
    """
    return F.when(text.rlike(ISO_DAY_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def weekday(date: Column) -> Column:
    """Day of week, Monday 0 .. Sunday 6."""
    return F.weekday(date)


def is_weekend(weekday_col: Column) -> Column:
    """1 on Saturday and Sunday, else 0 (also 0 for a null day)."""
    return F.coalesce((weekday_col >= 5).cast("int"), F.lit(0))


def label_at(names: list[str], index0: Column) -> Column:
    """Pick ``names[index0]`` (0-based) as a column; null for a null index."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), index0 + 1)


def calendar_columns(date: Column) -> dict[str, Column]:
    """Calendar features of the clean panel: weekday, month, year, weekend."""
    dia = weekday(date)
    return {
        "dia_semana": dia,
        "mes": F.month(date),
        "anio": F.year(date),
        "is_weekend": is_weekend(dia),
    }


def cyclic_columns(month: Column, weekday_col: Column) -> dict[str, Column]:
    """Sine/cosine encodings of month (period 12) and weekday (period 7)."""
    m = 2 * math.pi * month.cast("double") / 12
    d = 2 * math.pi * weekday_col.cast("double") / 7
    return {
        "mes_sin": F.sin(m),
        "mes_cos": F.cos(m),
        "dia_sin": F.sin(d),
        "dia_cos": F.cos(d),
    }


def temperature_columns(tmax: Column, tmin: Column) -> dict[str, Column]:
    """Mean temperature and daily temperature range."""
    return {"t_med": (tmax + tmin) / 2, "t_amp": tmax - tmin}


def month_label(year: Column, month: Column) -> Column:
    """``YYYY-MM`` with a two-digit month."""
    return F.format_string("%04d-%02d", year, month)


def monday_of_week(date: Column) -> Column:
    """The Monday on or before a day."""
    return F.date_sub(date, F.weekday(date))
