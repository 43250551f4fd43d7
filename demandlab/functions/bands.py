"""Temperature bands, rain bands and round histogram steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the five equal-width mean-temperature bands, coldest first.
TEMPERATURE_BAND_LABELS = ["Muy Frío", "Frío", "Templado", "Cálido", "Muy Cálido"]

# Right-closed rain bands in mm: (lower, upper, label).
RAIN_BANDS = [
    (0.0, 0.1, "Sin lluvia"),
    (0.1, 5.0, "Lluvia leve"),
    (5.0, 20.0, "Lluvia moderada"),
    (20.0, 1000.0, "Lluvia intensa"),
]

BAND_COUNT = len(TEMPERATURE_BAND_LABELS)


def equal_width_band(x: Column, lo: Column, hi: Column, bands: int = BAND_COUNT) -> Column:
    """Band number 1..bands of ``x`` over [lo, hi], right-closed.

    Band k covers (lo + (k-1)w, lo + kw] with w = (hi - lo) / bands; ``lo``
    itself falls in band 1 and ``hi`` in the last band. A constant column
    (hi = lo) puts every value in the middle band. Null stays null.
    """
    w = (hi - lo) / bands
    expr = F.when(x.isNull(), F.lit(None).cast("int")).when(hi == lo, F.lit((bands + 1) // 2))
    for k in range(1, bands):
        expr = expr.when(x <= lo + w * k, F.lit(k))
    return expr.when(x <= hi, F.lit(bands))


def temperature_band_label(band: Column) -> Column:
    """Label of a temperature band number."""
    return F.element_at(F.array(*[F.lit(s) for s in TEMPERATURE_BAND_LABELS]), band)


def rain_band_label(precip: Column) -> Column:
    """Right-closed rain band label; 0 mm, negatives and > 1000 mm get null."""
    expr = None
    for lower, upper, label in RAIN_BANDS:
        cond = (precip > lower) & (precip <= upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def round_step(span: Column, max_bins: int = 30) -> Column:
    """Smallest 1, 2 or 5 x 10^k (k >= 0) with span / step < max_bins; 1 if span is 0.

    The decade of span / max_bins is estimated with log10 and the nine
    candidates around it are tested exactly; ``least`` skips the candidates
    that do not fit, so the result does not depend on log10 rounding.
    """
    t = span / max_bins
    decade = F.pow(F.lit(10.0), F.greatest(F.floor(F.log10(t)) - 1, F.lit(0)))
    multiples = (1, 2, 5, 10, 20, 50, 100, 200, 500)
    fitting = F.least(*[F.when(span / (decade * m) < max_bins, decade * m) for m in multiples])
    return F.when(span <= 0, F.lit(1.0)).otherwise(fitting)
