"""Exact rounding of ratios and a null-safe Pearson correlation.

Means and rates are reported rounded half up (away from zero on a tie) on their
exact value. Rounding a floating-point mean, or a decimal quotient that Spark has
already rounded at a fixed scale, can land on the wrong side of a tie once a group
holds millions of rows. These helpers keep the sum and the count as exact integers
and round with integer arithmetic, so the answer does not depend on group size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE_INT = "decimal(38,0)"


def _as_int(c: Column) -> Column:
    return c.cast(_WIDE_INT)


def rounded_units(num: Column, den: Column, places: int, num_scale: int = 0) -> Column:
    """``num / den`` rounded half up to ``places`` decimals, as an integer count of units.

    ``num`` is an exact sum (an integer, or a decimal whose scale is ``num_scale``),
    ``den`` a row or customer count. The result is ``round(num / den, places) * 10**places``
    as ``decimal(38,0)``; null when either side is null or ``den`` is 0.
    """
    unscaled = _as_int(num * F.lit(10**num_scale)) if num_scale else _as_int(num)
    shift = places - num_scale
    if shift >= 0:
        a = unscaled * F.lit(10**shift)
        b = _as_int(den)
    else:
        a = unscaled
        b = _as_int(den) * F.lit(10 ** (-shift))
    a = _as_int(a)
    b = _as_int(b)
    # Half-up integer division: floor((2|a| + b) / 2b), made exact with pmod, then signed.
    x = _as_int(F.abs(a) * F.lit(2) + b)
    y = _as_int(b * F.lit(2))
    q = _as_int((x - F.pmod(x, y)) / y)
    signed = F.when(a < 0, -q).otherwise(q)
    return F.when((b != 0) & a.isNotNull(), _as_int(signed))


def round_ratio(num: Column, den: Column, places: int, num_scale: int = 0) -> Column:
    """``num / den`` rounded half up to ``places`` decimals, returned as a double."""
    return rounded_units(num, den, places, num_scale).cast("double") / F.lit(float(10**places))


def rounded_mean(c: Column, places: int, scale: int = 0) -> Column:
    """Aggregate: mean of non-null ``c`` rounded half up; ``scale`` is ``c``'s decimal scale."""
    return round_ratio(F.sum(c), F.count(c), places, num_scale=scale)


def percent(part: Column, whole: Column, places: int) -> Column:
    """``100 * part / whole`` rounded half up; ``part`` and ``whole`` are integer counts."""
    return round_ratio(_as_int(part) * F.lit(100), whole, places)


def exact_double(c: Column) -> Column:
    """An exact decimal aggregate (sum, min, max) reported as the nearest double."""
    return c.cast("double")


def pearson(x: Column, y: Column) -> Column:
    """Aggregate: Pearson correlation over rows where both ``x`` and ``y`` are non-null.

    Null with fewer than two complete pairs or when either variable is constant.
    ``regr_*`` skip incomplete pairs, and their centred sums are exactly zero for a
    constant column, so ``try_divide`` turns that case into null instead of NaN.
    """
    xd, yd = x.cast("double"), y.cast("double")
    return F.try_divide(F.regr_sxy(yd, xd), F.sqrt(F.regr_sxx(yd, xd) * F.regr_syy(yd, xd)))
