"""Streaming intake of loan deliveries: running counts that count each loan
once (by its earliest delivery), and daily intake volumes.

Each micro-batch appends the earliest delivery it holds of each loan to a log.
The log is folded into a table with one row per loan, from which the counts
are taken, so a late delivery that turns out to be earlier corrects them.  A
restart from the saved progress neither loses nor repeats a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators.aggregates import count_by, histogram, share_by
from creditlens.operators.dedup import earliest_deliveries
from creditlens.streaming.common import (
    PartedTable,
    VersionedTable,
    fold_log,
    run_available,
    stream_dirs,
    table_stream,
    upsert,
)


def _first_deliveries(spark: SparkSession, data_dir: str, column: str, out: str, checkpoint: str,
                      max_files_per_trigger: int | None) -> DataFrame:
    """``column`` of each loan's earliest delivery among everything streamed so far."""
    log = VersionedTable(spark, f"{out}/delivery_log")
    stream = (table_stream(spark, data_dir, "loan_records", max_files_per_trigger)
              .select("loan_id", "received_at", "source_file", column))

    def commit(batch: DataFrame, batch_id: int) -> None:
        log.write(earliest_deliveries(batch), batch_id)

    run_available(stream.writeStream.foreachBatch(commit), checkpoint)
    return fold_log(log, PartedTable(spark, f"{out}/first_deliveries", "loan_id"), earliest_deliveries,
                    stream.schema)


def _write_counts(spark: SparkSession, counts: DataFrame, out: str) -> DataFrame:
    """Write running counts as the next version of ``<out>/counts``."""
    table = VersionedTable(spark, f"{out}/counts")
    return table.write(counts, table.latest_version() + 1)


def streaming_industry_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              checkpoint_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Running loans per industry, each loan counted once by its earliest delivery."""
    out, ck = stream_dirs(spark, "streaming_industry_counts", out_dir, checkpoint_dir)
    first = _first_deliveries(spark, data_dir, "industry", out, ck, max_files_per_trigger)
    return _write_counts(spark, count_by(first, "industry"), out)


def streaming_amount_histogram(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               checkpoint_dir: str | None = None,
                               max_files_per_trigger: int | None = None,
                               width: int = 1000) -> DataFrame:
    """Running histogram of loan principals, each loan counted once by its earliest delivery."""
    out, ck = stream_dirs(spark, "streaming_amount_histogram", out_dir, checkpoint_dir)
    first = _first_deliveries(spark, data_dir, "total_loan", out, ck, max_files_per_trigger)
    return (_write_counts(spark, histogram(first, "total_loan", width), out)
            .orderBy(F.col("lo").asc_nulls_last()))


def streaming_employer_shares(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              checkpoint_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Running employer-type counts and shares of distinct loans."""
    out, ck = stream_dirs(spark, "streaming_employer_shares", out_dir, checkpoint_dir)
    first = _first_deliveries(spark, data_dir, "employer_type", out, ck, max_files_per_trigger)
    return _write_counts(spark, share_by(first, "employer_type"), out)


def daily_intake_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        checkpoint_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliveries and distinct loans per UTC day of arrival; no delivery is dropped as late.

    Two JVM streaming queries over the same source: a plain count of
    deliveries per day, and a (day, loan) deduplication followed by a count
    of loans per day.  Neither uses a watermark, since arbitrarily late
    deliveries must still count; the dedup state holds one entry per
    (day, loan) seen.
    """
    out, ck = stream_dirs(spark, "daily_intake_counts", out_dir, checkpoint_dir)
    stream = table_stream(spark, data_dir, "loan_records", max_files_per_trigger)
    day = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("received_at")) / 86400) * 86400)
    staged = stream.select(day.alias("day_start"), "loan_id")
    flows = {
        "deliveries": staged.groupBy("day_start").agg(F.count(F.lit(1)).alias("deliveries")),
        "loans": (staged.dropDuplicates(["day_start", "loan_id"])
                  .groupBy("day_start").agg(F.count(F.lit(1)).alias("loans"))),
    }
    results = {}
    for name, agg in flows.items():
        table = VersionedTable(spark, f"{out}/{name}")

        def commit(batch: DataFrame, batch_id: int, table=table) -> None:
            prev = table.read(before=batch_id, schema=batch.schema)
            table.write(upsert(prev, batch, ["day_start"]), batch_id)

        run_available(agg.writeStream.outputMode("update").foreachBatch(commit), f"{ck}/{name}")
        results[name] = table.read(schema=agg.schema)
    return (results["deliveries"].join(results["loans"], "day_start", "full_outer")
            .select("day_start", F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"),
                    F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans")))


# Final results once the whole table has streamed in: each loan counted by
# its earliest delivery (least received_at, then smaller source_file).
_FIRST_DELIVERY_SQL = """first_delivery AS (
  SELECT * EXCLUDE (__rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY received_at, source_file) AS __rn
    FROM loan_records) t WHERE __rn = 1)"""

STREAMING_INDUSTRY_COUNTS_SQL = f"""WITH {_FIRST_DELIVERY_SQL}
SELECT industry, count(*) AS count FROM first_delivery GROUP BY industry"""

STREAMING_AMOUNT_HISTOGRAM_SQL = f"""WITH {_FIRST_DELIVERY_SQL}
SELECT CAST(1000 * floor(total_loan / 1000) AS BIGINT) AS lo,
  CAST(1000 * floor(total_loan / 1000) + 1000 AS BIGINT) AS hi, count(*) AS count
FROM first_delivery WHERE isfinite(total_loan) GROUP BY 1, 2 ORDER BY lo"""

STREAMING_EMPLOYER_SHARES_SQL = f"""WITH {_FIRST_DELIVERY_SQL}
SELECT employer_type, count(*) AS count, count(*) / (SELECT count(*) FROM first_delivery) AS share
FROM first_delivery GROUP BY employer_type"""

DAILY_INTAKE_COUNTS_SQL = """SELECT to_timestamp(floor(epoch(received_at) / 86400) * 86400) AS day_start,
  count(*) AS deliveries, count(DISTINCT loan_id) AS loans
FROM loan_records GROUP BY 1"""
