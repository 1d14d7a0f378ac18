"""Exact integer arithmetic for report figures.

Published figures floor some quotients and round others half away from
zero. Doing both on integers keeps Spark and any other engine in agreement
where floating point would round a tie either way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a: Column | str, b: Column | str) -> Column:
    """``floor(a / b)`` for a positive integer ``b``, exact for any long ``a``."""
    a, b = _col(a), _col(b)
    multiple = (a - F.pmod(a, b)).cast("decimal(38,0)")
    return (multiple / b.cast("decimal(38,0)")).cast("long")


def round_ratio_half_up(num: Column | str, den: Column | str, decimals: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``decimals`` places, as a double.

    Computed as ``(2 * |num| * 10^d + den) div (2 * den)`` on integers, so a
    tie such as 1.005 always rounds up. ``den`` must be positive.
    """
    num, den = _col(num), _col(den)
    scale = 10 ** decimals
    mag = F.abs(num).cast("decimal(38,0)") * F.lit(2 * scale) + den
    q = floor_div(mag.cast("long"), (den * F.lit(2)).cast("long"))
    signed = F.when(num < 0, -q).otherwise(q)
    return (signed.cast("double") / F.lit(float(scale))) if decimals else signed.cast("double")


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, null when ``den`` is 0 or null."""
    num, den = _col(num), _col(den)
    return F.when(den != 0, num.cast("double") / den.cast("double"))
