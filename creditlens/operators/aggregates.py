"""Grouped counts, rankings, histograms, shares and default rates.

Every aggregate here is a hash aggregation with a map-side partial step, so a
hot group (one industry, one pooled borrower) is pre-aggregated in each map
task before the shuffle and never lands whole in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.numeric import bucket_start, is_finite
from creditlens.schema import LABEL


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per key (NULL is a key of its own): keys, ``count``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def rank_order(*keys: str) -> list[Column]:
    """Count descending, then keys ascending with NULL last."""
    return [F.col("count").desc(), *[F.col(k).asc_nulls_last() for k in keys]]


def rank_by_count(df: DataFrame, *keys: str) -> DataFrame:
    """Counts per key ordered largest first; ties by key ascending, NULL last."""
    return count_by(df, *keys).orderBy(*rank_order(*keys))


def top_k_by_count(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` most frequent key values: ``rank``, key, ``count``.

    Ranking happens after the aggregation, over one row per group, and the
    ordered ``limit`` is planned as a per-partition top-k followed by a merge.
    """
    return top_k(count_by(df, key), rank_order(key), k).select("rank", key, "count")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows of ``df`` in ``order``, numbered by ``rank`` from 1.

    ``orderBy().limit()`` becomes a per-partition top-k and a merge of at most
    ``k`` rows per partition; numbering then runs over those ``k`` rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_total_share(counts: DataFrame, count_col: str = "count",
                     share_col: str = "share") -> DataFrame:
    """Add ``share = count / sum(count)`` over all groups.

    The total is a one-row global aggregate cross-joined back (a broadcast of
    exactly one row), so no unpartitioned window gathers the groups.
    """
    total = counts.agg(F.sum(count_col).alias("__total"))
    return (counts.crossJoin(F.broadcast(total))
            .withColumn(share_col, F.col(count_col) / F.col("__total"))
            .drop("__total"))


def share_by(df: DataFrame, *keys: str) -> DataFrame:
    """Share of rows per key; NULL is a group and counts in the denominator."""
    return with_total_share(count_by(df, *keys))


def histogram(df: DataFrame, col: str, width: int = 1000) -> DataFrame:
    """Fixed-width histogram over finite values: ``lo``, ``hi``, ``count``, ``lo`` ascending.

    Bucket ``[lo, lo + width)`` with ``lo = width * floor(x / width)``; empty
    buckets are omitted and NULL, NaN and infinite values are skipped.
    Finite values whose bucket lies beyond BIGINT are counted in one last row
    with NULL bounds.
    """
    counted = (df.where(is_finite(F.col(col)))
               .groupBy(bucket_start(col, width).alias("lo")).agg(F.count(F.lit(1)).alias("count")))
    return (counted.select("lo", F.try_add("lo", F.lit(width)).alias("hi"), "count")
            .orderBy(F.col("lo").asc_nulls_last()))


def labelled(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows whose label is 0 or 1."""
    return df.where(F.col(label).isin(0, 1))


def default_rate_aggs(label: str = LABEL) -> list[Column]:
    """``loans``, ``defaults`` and ``default_rate`` over labelled rows."""
    return [
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col(label) == 1).alias("defaults"),
        (F.count_if(F.col(label) == 1) / F.count(F.lit(1))).alias("default_rate"),
    ]


def mean_of_numbers(c: str) -> Column:
    """Mean of non-NULL, non-NaN values; NULL when there are none."""
    x = F.col(c)
    return F.avg(F.when(~F.isnan(x), x))


def finite_sum(c: Column) -> Column:
    """Sum of finite values; NULL when there are none."""
    return F.sum(F.when(is_finite(c), c))


def default_rate_by(df: DataFrame, keys: Sequence[Column | str], label: str = LABEL,
                    extra: Sequence[Column] = ()) -> DataFrame:
    """Default rate of labelled rows per key: keys, ``loans``, ``defaults``, ``default_rate``."""
    return labelled(df, label).groupBy(*keys).agg(*default_rate_aggs(label), *extra)
