"""Loan table maintenance from the change feed: full merge, as-of snapshots and history."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.operators.changes import APPLIED_OPS, apply_changes, distinct_changes
from creditlens.plans.common import CURRENT_LOANS_SQL, loans, materialize
from creditlens.schema import CHANGE_VALUE_COLUMNS, KEY
from creditlens.sources.tables import job_output_dir, read_changes

MERGED_COLUMNS = [KEY, *CHANGE_VALUE_COLUMNS]

# Snapshot time of the as-of view.
SNAPSHOT_AS_OF = datetime(2021, 10, 1, tzinfo=timezone.utc)


def _merge_sql(as_of_filter: str) -> str:
    cols = ", ".join(CHANGE_VALUE_COLUMNS)
    picked = ", ".join(f"CASE WHEN c.change_id IS NOT NULL THEN c.{v} ELSE b.{v} END AS {v}"
                       for v in CHANGE_VALUE_COLUMNS)
    return f"""WITH {CURRENT_LOANS_SQL},
b AS (SELECT loan_id, {cols} FROM current_loans),
d AS (SELECT DISTINCT ON (change_id) * FROM loan_changes
      WHERE op IN ('insert', 'update', 'delete') {as_of_filter}),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loan_id
        ORDER BY changed_at DESC, change_id DESC) AS rn FROM d) WHERE rn = 1)
SELECT coalesce(b.loan_id, c.loan_id) AS loan_id, {picked}, c.change_id AS last_change_id
FROM b FULL OUTER JOIN c ON b.loan_id = c.loan_id
WHERE c.change_id IS NULL OR c.op <> 'delete'"""


MERGE_LOAN_CHANGES_SQL = _merge_sql("")
LOAN_SNAPSHOT_AS_OF_SQL = _merge_sql(
    "AND changed_at <= TIMESTAMPTZ '2021-10-01 00:00:00+00'")


def merged_loans(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Current loans with the change feed applied (up to ``as_of`` when given)."""
    base = loans(spark, data_dir, CHANGE_VALUE_COLUMNS)
    return apply_changes(base, read_changes(spark, data_dir), CHANGE_VALUE_COLUMNS, as_of=as_of)


def merge_loan_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply every change as an upsert or delete and write the resulting loan table."""
    out = job_output_dir(spark, "merge_loan_changes", out_dir)
    return materialize(merged_loans(spark, data_dir), f"{out}/loans")


def loan_snapshot_as_of(spark: SparkSession, data_dir: str,
                        as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Loan state as of ``as_of``: only changes made by then are applied."""
    return merged_loans(spark, data_dir, as_of)


_VALUES = ", ".join(CHANGE_VALUE_COLUMNS)
LOAN_HISTORY_SQL = f"""WITH {CURRENT_LOANS_SQL},
d AS (SELECT DISTINCT ON (change_id) * FROM loan_changes WHERE op IN ('insert', 'update', 'delete')),
e AS (SELECT loan_id, NULL AS changed_at, NULL AS change_id, '' AS op, {_VALUES} FROM current_loans
      UNION ALL SELECT loan_id, changed_at, change_id, op, {_VALUES} FROM d),
v AS (SELECT *, lead(changed_at) OVER (PARTITION BY loan_id
        ORDER BY changed_at NULLS FIRST, change_id NULLS FIRST) AS valid_to FROM e)
SELECT loan_id, CAST(row_number() OVER (PARTITION BY loan_id
    ORDER BY changed_at NULLS FIRST, change_id NULLS FIRST) AS INTEGER) AS version,
  changed_at AS valid_from, valid_to, change_id, {_VALUES}
FROM v WHERE op <> 'delete'"""


def loan_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each loan with the time it was valid, written as a table.

    The current loan comes first, without a start; each insert or update adds a
    version that lasts until the loan's next change, deletes included.
    """
    out = job_output_dir(spark, "loan_history", out_dir)
    feed = distinct_changes(read_changes(spark, data_dir)).where(F.col("op").isin(*APPLIED_OPS))
    events = loans(spark, data_dir, CHANGE_VALUE_COLUMNS).unionByName(
        feed.select(KEY, "op", "changed_at", "change_id", *CHANGE_VALUE_COLUMNS), allowMissingColumns=True)
    order = Window.partitionBy(KEY).orderBy(F.col("changed_at").asc_nulls_first(),
                                            F.col("change_id").asc_nulls_first())
    versions = (events.withColumn("valid_to", F.lead("changed_at").over(order))
                .where(F.col("op").isNull() | (F.col("op") != "delete"))
                .withColumn("version", F.row_number().over(order)))
    return materialize(versions.select(KEY, "version", F.col("changed_at").alias("valid_from"), "valid_to",
                                       "change_id", *CHANGE_VALUE_COLUMNS), f"{out}/history")
