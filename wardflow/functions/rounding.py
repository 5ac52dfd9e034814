"""Exact half-away-from-zero rounding.

Occupancy percents are reported to one decimal and thresholds (85 %, 95 %)
apply to the rounded value, so the rounding must not depend on floating-point
summation order. We therefore carry percents as integer tenths, sums as
integers, and round integer ratios with integer arithmetic:

    round(n / d) = sign(n) * ((2 * |n| + d) div (2 * d))       (d > 0)

Sample standard deviations are rounded exactly too: for integer sums we find
the integer R with (R - 1/2)^2 <= target^2 < (R + 1/2)^2 by checking the double
estimate with integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(num, den) -> Column:
    """Floor division of a non-negative long by a positive long, exactly."""
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    return ((n - F.pmod(n, d)) / d).cast("long")


def div_round(num, den) -> Column:
    """round_half_away(num / den) as a long, for long num and positive long den.

    Null when den is null or zero, or num is null. For |num| and den below
    2^50 the double quotient of the two integers is exact enough that its
    integer part is the exact floor.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    q = F.try_divide(2 * F.abs(n) + d, 2 * d).cast("long")
    return F.signum(n).cast("long") * q


def round_half_away(x, scale: int) -> Column:
    """Round a double half away from zero at `scale` decimals.

    Spark's ``round`` on doubles already rounds half up (away from zero) on the
    shortest decimal representation; use it only on values that are not the
    result of inexact sums (those go through ``div_round``).
    """
    return F.round(_col(x), scale)


def tenths(pct) -> Column:
    """Integer tenths of a 1-decimal percent column (72.3 -> 723)."""
    return F.round(_col(pct) * 10).cast("long")


def pct_tenths(part, whole) -> Column:
    """Tenths of round(part / whole * 100, 1), exact; null if whole is null or 0."""
    return div_round(_col(part).cast("long") * 1000, whole)


def sample_std_rounded(n, s, q, mult: int) -> Column:
    """round_half_away(mult * sample_std) as a long, from integer aggregates.

    n = count, s = sum and q = sum of squares of integer values. The result R
    is such that R / mult' is the sample standard deviation rounded, where the
    caller picks `mult` to land on the wanted decimal (e.g. values in tenths
    and a 2-decimal result: mult = 10). Null when n < 2.
    """
    n = _col(n).cast("long")
    s = _col(s).cast("long")
    q = _col(q).cast("long")
    a = (n * q - s * s) * (mult * mult)  # mult^2 * n(n-1) * var
    b = n * (n - 1)
    est = F.floor(F.sqrt(a.cast("double") / b.cast("double")) + F.lit(0.5)).cast("long")
    # Half away from zero: R is the largest k >= 0 with (2k - 1)^2 * b <= 4a.
    lo_ok = (2 * est - 1) * (2 * est - 1) * b <= 4 * a
    hi_ok = (2 * est + 1) * (2 * est + 1) * b <= 4 * a
    fixed = F.when((est > 0) & ~lo_ok, est - 1).when(hi_ok, est + 1).otherwise(est)
    return F.when(n >= 2, fixed)
