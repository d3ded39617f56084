"""Repeatable row samples for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 30


def fold(key: Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo ``folds``; null keys fall in fold 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def drawn(key: str, share: Column) -> Column:
    """Whether a row is in a sample of about ``share`` of all rows; a hash of ``key`` decides."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(7)), F.lit(_PARTS)) < (F.lit(_PARTS) * share).cast("long")


def about(rows: DataFrame, size: int, key: str, total: int | None = None) -> DataFrame:
    """About ``size`` of the rows, chosen by a hash of ``key``; all of them if there are no more."""
    total = rows.count() if total is None else total
    return rows if total <= size else rows.where(drawn(key, F.lit(size / total)))
