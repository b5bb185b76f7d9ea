"""Exact score arithmetic.

Scores are ratios of counts rounded half-up to four places.  Rounding a
double (57/800 = 0.07125 is stored as 0.0712499...) can go the wrong way,
so ratios are rounded in integer arithmetic: ``floor((2*10^p*n + d) / 2d)``
units of ``10^-p``.  Means of rounded scores are taken from the integer
units the same way, which also makes them independent of the order in
which partial sums are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _idiv(a: Column, b: Column) -> Column:
    """Floor division of a non-negative long by a positive long, exactly."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def half_up_ratio(num: Column, den: Column, places: int = 4) -> Column:
    """``num / den`` rounded half-up to ``places``; 0.0 when ``den`` is 0.

    ``num`` and ``den`` are non-negative integer columns.
    """
    scale = 10 ** places
    n = num.cast("long")
    d = den.cast("long")
    units = F.when(d == 0, F.lit(0).cast("long")).otherwise(
        _idiv(F.lit(2 * scale) * n + d, F.lit(2) * d))
    return units.cast("double") / F.lit(float(scale))


def score_units(score: Column, places: int = 4) -> Column:
    """A score already rounded to ``places`` as an exact integer count of
    ``10^-places`` units."""
    return F.round(score * F.lit(float(10 ** places))).cast("long")


def half_up_mean(unit_sum: Column, count: Column, places: int = 4) -> Column:
    """Mean of scores given as a sum of integer units, rounded half-up;
    NULL when ``count`` is 0."""
    scale = 10 ** places
    s = unit_sum.cast("long")
    c = count.cast("long")
    units = F.when(c > 0, _idiv(F.lit(2) * s + c, F.lit(2) * c))
    return units.cast("double") / F.lit(float(scale))


def two_places(score: Column) -> Column:
    """A 4-place score shown to 2 places, half-up (0.125 gives 0.13)."""
    u = score_units(score, 4)
    return _idiv(u + F.lit(50), F.lit(100)).cast("double") / F.lit(100.0)
