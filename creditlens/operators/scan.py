"""Ordered scans within groups that stay parallel when one group is huge.

A window ``partitionBy(g).orderBy(o)`` sends each group to one task.  When a
single model, or one pooled borrower account, holds a third of all rows that
task holds a third of the data.  ``ordered_scan`` computes the same
row-number / running-sum / previous-row columns without that funnel:

1. Range-partition on ``(group, order)`` and sort each partition.  Because
   the order columns take part in the range bounds, a hot group is cut
   across many partitions of roughly equal size.  The result is
   checkpointed (reliably, in the shared checkpoint folder) so that the two
   passes below see identical partitions: range bounds come from sampling,
   and recomputing them could move rows between partitions.
2. Windows partitioned by (partition, group) compute positions, running sums
   and previous values relative to the start of the partition.
3. A JVM aggregate over the same checkpointed partitions gives, per (partition, group), the row count, value sums and last row.  A
   window over that summary, partitioned by group, has at most one row per
   partition per group, and only each partition's first group can continue
   from an earlier partition, so the correction table has at most one row
   per partition.  It is broadcast with that bound and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.sources.tables import cut_lineage


@dataclass(frozen=True)
class OrderKey:
    """An order column and its direction.  Columns must be numeric."""

    name: str
    descending: bool = False

    def sort(self) -> Column:
        c = F.col(self.name)
        return c.desc_nulls_last() if self.descending else c.asc_nulls_last()

    def ascending_value(self) -> Column:
        """A value that grows with this key's sort order."""
        c = F.col(self.name)
        return -c if self.descending else c


def _default_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ordered_scan(df: DataFrame, groups: Sequence[str], order: Sequence[OrderKey],
                 sums: Sequence[str] = (), lags: Sequence[str] = (),
                 num_partitions: int | None = None, totals: bool = False,
                 few_groups: bool = False) -> DataFrame:
    """Add, per row, its place in the ``order`` of its ``groups``.

    Adds ``seq`` (1-based row number), ``cum_<s>`` for each of ``sums`` (sum
    of ``s`` over the group's earlier rows, exclusive, as DOUBLE) and
    ``prev_<c>`` for each of ``lags`` (``c`` of the previous row in the group,
    NULL for the first).  With ``totals``, also ``group_rows`` and
    ``group_sum_<s>``, taken from the partition summary rather than from a
    second pass over the input; with ``few_groups``, when the caller knows that
    groups are few, these totals are broadcast.  ``order`` should make rows unique within a
    group; rows tying on every key are numbered in an arbitrary but fixed
    order.
    """
    groups, sums, lags = list(groups), list(sums), list(lags)
    n = num_partitions or _default_partitions(df)
    sort_cols = [F.col(g).asc_nulls_last() for g in groups] + [k.sort() for k in order]
    ranged = cut_lineage(df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols))

    # Summary per (partition, group): counts, sums and the last row's values.
    order_value = F.struct(*[k.ascending_value().alias(f"o{i}") for i, k in enumerate(order)])
    aggs = [F.count(F.lit(1)).alias("__n"),
            *[F.sum(F.coalesce(F.col(s).cast("double"), F.lit(0.0))).alias(f"__s_{s}") for s in sums]]
    if lags:
        # The last row of each (partition, group): the previous row of the
        # group's first row in the next partition that holds it.
        aggs.append(F.max_by(F.struct(*[F.col(c).alias(c) for c in lags]), order_value)
                    .alias("__tail"))
    summary = (ranged.withColumn("__pid", F.spark_partition_id())
               .groupBy("__pid", *groups).agg(*aggs))
    if not lags:
        summary = summary.withColumn("__tail", F.lit(None))
    by_group = Window.partitionBy(*groups).orderBy("__pid")
    before = by_group.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (summary
               .select("__pid", *groups,
                       F.sum("__n").over(before).alias("__off_n"),
                       *[F.sum(f"__s_{s}").over(before).alias(f"__off_{s}") for s in sums],
                       F.lag("__tail").over(by_group).alias("__off_tail"))
               .where(F.col("__off_n").isNotNull()))

    # Places within each partition: a hot group stays cut at partition borders.
    here = Window.partitionBy("__pid", *groups).orderBy(*[k.sort() for k in order])
    earlier = here.rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__pid", F.spark_partition_id()).select(
        "*", F.row_number().over(here).alias("__lpos"),
        *[F.coalesce(F.sum(F.coalesce(F.col(s).cast("double"), F.lit(0.0))).over(earlier), F.lit(0.0))
          .alias(f"__lcum_{s}") for s in sums],
        *[F.lag(c).over(here).alias(f"__lprev_{c}") for c in lags])

    cond = [local["__pid"] == offsets["__pid"]] + [
        local[g].eqNullSafe(offsets[g]) for g in groups]
    joined = local.join(F.broadcast(offsets), cond, "left")
    first_here = F.col("__lpos") == 1
    out_cols = [local[c] for c in df.columns]
    out_cols.append((local["__lpos"] + F.coalesce(offsets["__off_n"], F.lit(0))).alias("seq"))
    out_cols += [(local[f"__lcum_{s}"] + F.coalesce(offsets[f"__off_{s}"], F.lit(0.0)))
                 .alias(f"cum_{s}") for s in sums]
    out_cols += [F.when(first_here, offsets["__off_tail"][c]).otherwise(local[f"__lprev_{c}"])
                 .alias(f"prev_{c}") for c in lags]
    result = joined.select(*out_cols)
    if not totals:
        return result
    group_totals = summary.groupBy(*groups).agg(
        F.sum("__n").alias("group_rows"), *[F.sum(f"__s_{s}").alias(f"group_sum_{s}") for s in sums])
    if few_groups:
        group_totals = F.broadcast(group_totals)
    cond = [result[g].eqNullSafe(group_totals[g]) for g in groups]
    return result.join(group_totals, cond, "left").select(
        result["*"], "group_rows", *[f"group_sum_{s}" for s in sums])
