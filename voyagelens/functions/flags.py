"""Three-valued flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag01(col: Column | str) -> Column:
    """TRUE -> 1, FALSE -> 0, NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("int")


def is_true(col: Column | str) -> Column:
    """TRUE only for a true value; NULL counts as not true (never NULL itself)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.eqNullSafe(F.lit(True))


def is_false(col: Column | str) -> Column:
    """TRUE only for a false value; NULL counts as not false (never NULL itself)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.eqNullSafe(F.lit(False))


def indicator(cond: Column) -> Column:
    """1 when the condition holds, 0 when it fails or is NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))
