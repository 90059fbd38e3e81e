"""Streaming change feed: hourly change counts with a lateness limit, and the
loan table kept up to date from the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators.changes import APPLIED_OPS, apply_changes, last_changes
from creditlens.plans.common import loans
from creditlens.schema import CHANGE_VALUE_COLUMNS, KEY
from creditlens.streaming.common import (
    PartedTable,
    VersionedTable,
    fold_log,
    run_available,
    stream_dirs,
    table_stream,
)

LATENESS = "24 hours"


def _distinct_changes(changes: DataFrame) -> DataFrame:
    return changes.dropDuplicates(["change_id"])


def hourly_changes_with_watermark(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  checkpoint_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct changes per UTC hour of change time, on time and late, plus on-time deletes.

    A change is late when it arrives more than a day after it happened.  That is
    decided for each change from its own two times, so files may land in any order.
    Each micro-batch appends its distinct changes to a log; each run folds the new
    part of the log into a table of distinct changes and counts that.
    """
    out, ck = stream_dirs(spark, "hourly_changes_with_watermark", out_dir, checkpoint_dir)
    log = VersionedTable(spark, f"{out}/change_log")
    stream = (table_stream(spark, data_dir, "loan_changes", max_files_per_trigger)
              .select("change_id", "op", "changed_at", "ingested_at"))

    def commit(batch: DataFrame, batch_id: int) -> None:
        log.write(_distinct_changes(batch), batch_id)

    run_available(stream.writeStream.foreachBatch(commit), ck)
    changes = fold_log(log, PartedTable(spark, f"{out}/distinct_changes", "change_id"), _distinct_changes,
                       stream.schema)
    on_time = F.col("ingested_at") <= F.col("changed_at") + F.expr(f"INTERVAL {LATENESS}")
    return changes.groupBy(F.window("changed_at", "1 hour").start.alias("window_start")).agg(
        F.count_if(on_time).alias("on_time"), F.count_if(~on_time).alias("late"),
        F.count_if(on_time & (F.col("op") == "delete")).alias("deletes"))


def streaming_change_apply(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           checkpoint_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply the change stream to the loan table, whatever the arrival order.

    Merge-on-read: each micro-batch keeps, per loan, only its last change in
    that batch and appends those rows as the batch's folder of a change log,
    written once per batch id — so a batch costs what it holds, not what the
    table holds, and a replayed batch is never applied twice.  Each run folds
    the new log folders into a table of the last change per loan: the change
    with the greatest (changed_at, change_id) wins, repeated change ids count
    once, deletes remove the loan.

    The first run applies these changes to the current loans and writes the
    result to ``<out>/loans``.  Later runs go on from what is written there and
    rewrite only the parts that hold a changed loan.
    """
    out, ck = stream_dirs(spark, "streaming_change_apply", out_dir, checkpoint_dir)
    log = VersionedTable(spark, f"{out}/change_log")
    stream = table_stream(spark, data_dir, "loan_changes", max_files_per_trigger)
    columns = [KEY, "change_id", "op", "changed_at", *CHANGE_VALUE_COLUMNS]
    relevant = stream.where(F.col("op").isin(*APPLIED_OPS)).select(*columns)

    def commit(batch: DataFrame, batch_id: int) -> None:
        log.write(last_changes(batch), batch_id)

    run_available(relevant.writeStream.foreachBatch(commit), ck)
    last = fold_log(log, PartedTable(spark, f"{out}/last_changes", KEY), last_changes, relevant.schema)
    table = PartedTable(spark, f"{out}/loans", KEY)
    applied = apply_changes(loans(spark, data_dir, CHANGE_VALUE_COLUMNS), last, CHANGE_VALUE_COLUMNS)
    done, newest = table.latest_version(), log.latest_version()
    if done < 0:
        table.write(applied, newest)
    elif newest > done:
        changed = table.parts_of(log.read_all(after=done))
        table.write(apply_changes(table.read(applied.schema, changed), table.among(last, changed),
                                  CHANGE_VALUE_COLUMNS), newest, changed)
    return table.read(applied.schema)


HOURLY_CHANGES_WITH_WATERMARK_SQL = """WITH d AS (SELECT DISTINCT ON (change_id) * FROM loan_changes),
c AS (SELECT time_bucket(INTERVAL 1 HOUR, changed_at) AS window_start,
        ingested_at <= changed_at + INTERVAL 24 HOUR AS on_time, op FROM d)
SELECT window_start, count(*) FILTER (WHERE on_time) AS on_time,
  count(*) FILTER (WHERE NOT on_time) AS late,
  count(*) FILTER (WHERE on_time AND op = 'delete') AS deletes
FROM c GROUP BY window_start"""
