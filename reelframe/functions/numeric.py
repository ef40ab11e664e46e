"""Exact half-up rounding of ratios, and the vote-weighted rating.

Rounded ratios decide rankings, so they must not depend on binary floating
point: 8.25 has to become 8.3.  Every rounded mean is therefore computed from
integer sums as ``(2 * N * 10**s + D) div (2 * D)``, which is the half-up
rounding of ``N / D`` to ``s`` places, and only the final value is turned into
a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a, b) -> Column:
    """Integral division truncating toward zero (SQL ``a div b``)."""
    return F.call_function("div", _col(a), _col(b))


def ratio_half_up_units(num, den, scale: int) -> Column:
    """``num / den`` rounded half away from zero, in units of ``10**-scale``.

    ``num`` and ``den`` are integral columns and ``den`` is non-negative.  The
    result is a long, null when ``den`` is null or zero, or ``num`` is null.
    The work is done in 38 digits, so sums over very large tables don't overflow.
    """
    num, den = _col(num).cast("decimal(38,0)"), _col(den).cast("decimal(38,0)")
    factor = 10**scale
    magnitude = int_div(F.abs(num) * (2 * factor) + den, F.nullif(den * 2, F.lit(0)))
    return F.when(num < 0, -magnitude).otherwise(magnitude)


def ratio_half_up(num, den, scale: int) -> Column:
    """``num / den`` rounded half up to ``scale`` places, as a double."""
    units = ratio_half_up_units(num, den, scale)
    if scale == 0:
        return units.cast("double")
    return units / F.lit(float(10**scale))


def mean_half_up(col, scale: int) -> Column:
    """Aggregate: mean of the non-null values of ``col`` rounded half up.

    ``col`` must be integral.  Null when every value is null.
    """
    c = _col(col)
    return ratio_half_up(F.sum(c), F.count(c), scale)


def wr_numerator(rating="avg_rating", votes="total_votes") -> Column:
    """Aggregate: sum of rating x votes, with ratings in tenths (exact)."""
    return F.sum((_col(rating) * 10).cast("long") * _col(votes))


def wr_denominator(votes="total_votes") -> Column:
    """Aggregate: sum of votes."""
    return F.sum(_col(votes))


def weighted_rating(numerator, denominator) -> Column:
    """Vote-weighted rating from ``wr_numerator`` and ``wr_denominator`` sums.

    ``sum(avg_rating * total_votes) / sum(total_votes)`` rounded half up to one
    decimal place, as a double; null when the vote sum is zero or null.  Both
    sums are additive, so partial sums may be re-aggregated before this step.
    """
    return ratio_half_up_units(numerator, denominator, 0) / F.lit(10.0)
