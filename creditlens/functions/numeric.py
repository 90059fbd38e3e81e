"""Numeric Column helpers: finiteness, fixed-width buckets and interest owed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: ColumnOrName) -> Column:
    """True when the value is not NULL, not NaN and not infinite."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def bucket(c: ColumnOrName, width: float = 1000) -> Column:
    """Bucket number ``floor(c / width)`` as BIGINT; NULL for non-finite input
    and for numbers beyond BIGINT.

    Flooring (not truncation) sends -500 to bucket -1, so every bucket is the
    half-open range ``[b * width, (b + 1) * width)``.  NaN must be screened
    out first because Spark's ``floor(NaN)`` is 0.
    """
    x = _col(c)
    number = x / F.lit(width)
    return F.when(is_finite(x) & (F.abs(number) < F.lit(2.0 ** 63)), F.floor(number).cast("bigint"))


def bucket_start(c: ColumnOrName, width: int = 1000) -> Column:
    """Lower bound of the bucket that holds ``c``; NULL where ``bucket`` is, or beyond BIGINT."""
    return F.try_multiply(bucket(c, width), F.lit(width).cast("bigint"))


def total_interest(years: ColumnOrName, payment: ColumnOrName,
                   principal: ColumnOrName) -> Column:
    """Interest owed over the term: ``years * payment * 12 - principal``.

    Evaluated left to right in double precision; NULL operands give NULL and
    NaN operands give NaN.  The result may be negative.
    """
    return _col(years).cast("double") * _col(payment) * F.lit(12.0) - _col(principal)
