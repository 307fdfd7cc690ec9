"""Exact rounding and safe division as Spark column expressions.

Reports round half away from zero on the exact value. Spark's decimal ``avg``
already rounds to six places and ``format_number`` rounds half-even, so both
can be a cent off. Here a rounded quotient is computed on integers:

    ratio(n, d, k) = sign(n) * ((2 * |n| * 10^k + d) div (2 * d)) / 10^k

which is exact for any integer numerator and positive integer denominator.
Money is turned into integer cents first, so a mean ticket is
``ratio(sum_cents, 100 * count, 2)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def rounded_quotient(n, d, k: int) -> Column:
    """``n / d`` rounded half away from zero to ``k`` places, as a long count of 10^-k.

    ``n`` and ``d`` are integral (long or scale-0 decimal); null when ``d`` is 0 or null.
    """
    n = _c(n).cast("decimal(38,0)")
    d = F.nullif(_c(d).cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    mag = F.call_function("div", F.abs(n) * (2 * 10**k) + d, d * 2)
    return F.when(n < 0, -mag).otherwise(mag)


def ratio(n, d, k: int) -> Column:
    """``n / d`` rounded half away from zero to ``k`` places, as a double."""
    return rounded_quotient(n, d, k).cast("double") / float(10**k)


def decimal_ratio(n, d, k: int, precision: int = 16) -> Column:
    """``n / d`` rounded half away from zero to ``k`` places, as ``decimal(precision, k)``."""
    q = rounded_quotient(n, d, k).cast("decimal(38,0)")
    return (q / F.lit(10**k).cast("decimal(38,0)")).cast(f"decimal({precision},{k})")


def cents(amount) -> Column:
    """A decimal(., 2) money column as an exact integral count of cents."""
    return (_c(amount) * 100).cast("decimal(38,0)")


def mean_money(sum_amount, count, k: int = 2, precision: int = 16) -> Column:
    """Mean of money from its exact sum and count, rounded half up to ``k`` places."""
    return decimal_ratio(cents(sum_amount), _c(count) * 100, k, precision)


def round_money(amount, k: int = 2, precision: int = 22) -> Column:
    """Round a decimal half away from zero (Spark's decimal ``round`` is HALF_UP)."""
    return F.round(_c(amount), k).cast(f"decimal({precision},{k})")


def pct(n, d) -> Column:
    """100 x n / d as an unrounded double; null when d is 0."""
    return F.try_divide(F.lit(100.0) * _c(n).cast("double"), _c(d).cast("double"))


def pct_or_zero(n, d) -> Column:
    """100 x n / d, or 0 when there is nothing to divide by (the dashboard's DIVIDE(.., 0))."""
    return F.coalesce(pct(n, d), F.lit(0.0))


def share(n, d) -> Column:
    """n / d as an unrounded double."""
    return F.try_divide(_c(n).cast("double"), _c(d).cast("double"))


def safe_divide(n, d, fallback=0.0) -> Column:
    """``n / d`` as double, with ``fallback`` when ``d`` is zero or null."""
    return F.coalesce(F.try_divide(_c(n).cast("double"), _c(d).cast("double")), F.lit(fallback))
