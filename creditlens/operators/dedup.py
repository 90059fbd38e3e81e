"""Collapse repeated deliveries: keep one row per key, chosen by an ordering.

``row_number() == 1`` over a key window is planned by Spark as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so every map
task forwards at most one row per key: a key delivered millions of times
costs the shuffle no more than a key delivered once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.schema import KEY


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the first row when sorted by ``order``.

    ``columns`` limits the output (and so the scan) to the listed columns;
    the keys are always kept.
    """
    if columns is not None:
        needed = list(dict.fromkeys([*keys, *columns]))
        order_refs = [c for c in df.columns if c not in needed]
        df = df.select(*needed, *order_refs) if order_refs else df.select(*needed)
        out = needed
    else:
        out = df.columns
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("__rn", F.row_number().over(w))
            .where(F.col("__rn") == 1)
            .select(*out))


def current_loans(records: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current loans: per ``loan_id``, the delivery with the latest ``received_at``.

    Ties on ``received_at`` go to the greater ``source_file`` (code-point
    order).  Identical repeated rows collapse to one.  Pass ``columns`` to
    carry only what the caller needs through the shuffle; Catalyst then
    prunes the parquet scan to those columns plus the ordering columns.
    """
    order = [F.col("received_at").desc_nulls_last(), F.col("source_file").desc_nulls_last()]
    if columns is None:
        return latest_per_key(records, [KEY], order)
    cols = list(columns)
    sel = list(dict.fromkeys([KEY, *cols, "received_at", "source_file"]))
    picked = latest_per_key(records.select(*sel), [KEY], order)
    return picked.select(*dict.fromkeys([KEY, *cols]))


def earliest_deliveries(records: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per ``loan_id``, the first delivery: least ``received_at``, then smaller ``source_file``."""
    order = [F.col("received_at").asc_nulls_last(), F.col("source_file").asc_nulls_last()]
    if columns is None:
        return latest_per_key(records, [KEY], order)
    sel = list(dict.fromkeys([KEY, *columns, "received_at", "source_file"]))
    return latest_per_key(records.select(*sel), [KEY], order).select(*dict.fromkeys([KEY, *columns]))
