"""Calendar arithmetic on wall-clock (zone-less) timestamps and dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def whole_days(start, end) -> Column:
    """Elapsed 24-hour periods from ``start`` to ``end``, truncated toward zero.

    14 days 23 hours gives 14; minus 1.5 days gives -1; NULL if either side is NULL.
    """
    return F.timestamp_diff("DAY", _c(start), _c(end)).cast("int")


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds with microsecond fractions (negative when reversed)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)).cast("double") / F.lit(1_000_000.0)


def completed_years(birth, as_of: dt.date | Column) -> Column:
    """Completed years between a birth date and ``as_of``.

    Year difference, minus one when the anniversary has not been reached: (month, day) of
    ``as_of`` before (month, day) of the birth date, so a 29 February birthday completes on
    1 March of a non-leap year.
    """
    b = _c(birth)
    ref = F.lit(as_of) if isinstance(as_of, dt.date) else as_of
    before = (F.month(ref) < F.month(b)) | ((F.month(ref) == F.month(b)) & (F.dayofmonth(ref) < F.dayofmonth(b)))
    return (F.year(ref) - F.year(b) - F.when(before, 1).otherwise(0)).cast("int")


def symbolic_interval_days(later, earlier_date) -> Column:
    """Days of the calendar interval from ``earlier_date`` to ``later``, counted symbolically.

    The interval is taken field by field (years, months, days, time of day), a negative day
    field borrowing the length of the earlier date's month, and is then converted to seconds
    with 365.25-day years and 30-day months, divided by 86 400 and rounded half away from
    zero.  This is how tenure was defined originally; it differs from elapsed days by a few
    days per year.
    """
    hi = _c(later)
    lo = _c(earlier_date).cast("date")
    forward = hi >= lo.cast("timestamp_ntz")
    years = F.year(hi) - F.year(lo)
    months = F.month(hi) - F.month(lo)
    days = F.dayofmonth(hi) - F.dayofmonth(lo)
    # A negative day field borrows the month length of the earlier date when the interval runs
    # forward, and of the later date's month when it runs backward.
    borrow = F.when(forward, F.dayofmonth(F.last_day(lo))).otherwise(F.dayofmonth(F.last_day(hi.cast("date"))))
    need_day_borrow = forward & (days < 0)
    days = F.when(need_day_borrow, days + borrow).otherwise(days)
    months = F.when(need_day_borrow, months - 1).otherwise(months)
    need_month_borrow = forward & (months < 0)
    months = F.when(need_month_borrow, months + 12).otherwise(months)
    years = F.when(need_month_borrow, years - 1).otherwise(years)
    time_micros = F.timestamp_diff("MICROSECOND", F.date_trunc("day", hi).cast("timestamp_ntz"), hi)
    whole_day_micros = (years.cast("long") * F.lit(31_557_600_000_000)          # 365.25 days
                        + months.cast("long") * F.lit(2_592_000_000_000)        # 30 days
                        + days.cast("long") * F.lit(MICROS_PER_DAY))
    total = whole_day_micros + time_micros
    # Backward intervals are rare (a sign-up after the last session); they use elapsed time.
    total = F.when(forward, total).otherwise(F.timestamp_diff("MICROSECOND", lo.cast("timestamp_ntz"), hi))
    return F.round(total.cast("decimal(38,6)") / F.lit(MICROS_PER_DAY).cast("decimal(38,6)"), 0).cast("long")


def elapsed_days_rounded(later, earlier_date) -> Column:
    """Elapsed days from ``earlier_date`` to ``later``, rounded half away from zero."""
    micros = F.timestamp_diff("MICROSECOND", _c(earlier_date).cast("timestamp_ntz"), _c(later))
    return F.round(micros.cast("decimal(38,6)") / F.lit(MICROS_PER_DAY).cast("decimal(38,6)"), 0).cast("long")


def weekday(col) -> Column:
    """Monday 0 ... Sunday 6."""
    return F.weekday(_c(col).cast("date"))


def weekday_only_trip(departure, ret) -> Column:
    """Departure and return fall Monday to Friday and no date between them is a weekend day.

    Closed form of "no Saturday or Sunday in the series of days from the departure date to the
    return date": starting on weekday ``w`` the series stays inside the week while
    ``w + days < 5``.  A return before the departure gives an empty series, so only the two
    weekday tests apply.  NULL times give FALSE.
    """
    dep_day = _c(departure).cast("date")
    ret_day = _c(ret).cast("date")
    w = F.weekday(dep_day)
    cond = (w < 5) & (F.weekday(ret_day) < 5) & ((w + F.datediff(ret_day, dep_day)) < 5)
    return F.coalesce(cond, F.lit(False))
