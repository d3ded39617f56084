"""Rounded ratios and money helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,4)"
RATIO = "decimal(38,2)"


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def as_decimal(col) -> Column:
    """Exact decimal view of an integer or decimal column (doubles are converted as they are)."""
    return _c(col).cast("decimal(38,10)")


def rounded_ratio(numerator, denominator, default: Column | float | None = 0) -> Column:
    """``round(n / d, 2)`` half away from zero, exact for whole divisors of up to 31 digits.

    The numerator counts with eight decimals.  Whole quotient and remainder decide, so nothing is
    rounded twice and large divisors lose no digits.  A zero or NULL divisor, or a NULL numerator, gives
    ``default`` (NULL when ``default`` is None).
    """
    n = (_c(numerator).cast("decimal(30,8)") * F.lit(10 ** 8).cast("decimal(9,0)")).cast("decimal(38,0)")
    d = _c(denominator).cast("decimal(31,0)")
    unit = F.when(d != 0, (F.abs(d) * F.lit(10 ** 6).cast("decimal(7,0)")).cast("decimal(38,0)"))
    rest = F.abs(n) % unit
    # the difference is a multiple of the unit, so this quotient is whole
    hundredths = F.try_divide(F.abs(n) - rest, unit).cast("decimal(36,0)") + F.when(rest >= unit - rest, 1).otherwise(0)
    r = (F.signum(n).cast("int") * F.signum(d).cast("int") * hundredths.cast("decimal(36,0)") * F.lit("0.01").cast("decimal(2,2)")).cast(RATIO)
    if default is None:
        return r
    return F.coalesce(r, F.lit(default).cast(RATIO))


def rounded_integer_ratio(numerator, denominator, default: int = 0) -> Column:
    """Integer division truncated toward zero, then defaulted like ``rounded_ratio``."""
    d = _c(denominator)
    q = F.try_divide(_c(numerator), F.when(d != 0, d))
    truncated = F.when(q >= 0, F.floor(q)).otherwise(F.ceil(q))
    return F.coalesce(truncated.cast(RATIO), F.lit(default).cast(RATIO))


def nan_to_null(col) -> Column:
    c = _c(col)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
