"""Data-quality jobs over delivered loan records: the deduplicated loan
table, null profile, rule violations and repeated deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.functions import is_calendar_date
from creditlens.functions.decoders import MONTH_ABBREVIATIONS, TENURE_LABELS
from creditlens.operators.dedup import current_loans as dedup_current
from creditlens.plans.common import CURRENT_LOANS_SQL, materialize
from creditlens.schema import LOAN_COLUMNS
from creditlens.sources.tables import job_output_dir, read_records

CURRENT_LOANS_TABLE_SQL = f"WITH {CURRENT_LOANS_SQL} SELECT * FROM current_loans"


def current_loans(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the deduplicated loan table (one row per loan_id, latest delivery)."""
    out = job_output_dir(spark, "current_loans", out_dir)
    return materialize(dedup_current(read_records(spark, data_dir)), f"{out}/loans")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and NaN counts of every loan_records column over all delivered rows.

    One aggregation pass computes all counts; the single result row is then
    turned into one row per column.
    """
    records = read_records(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in records.schema.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_{f.name}"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(f.name)).alias(f"x_{f.name}"))
    wide = records.agg(*aggs)
    entries = []
    for f in records.schema.fields:
        nans = (F.col(f"x_{f.name}") if isinstance(f.dataType, (T.DoubleType, T.FloatType))
                else F.lit(0).cast("bigint"))
        entries.append(F.struct(F.lit(f.name).alias("column_name"),
                                F.col(f"n_{f.name}").alias("nulls"), nans.alias("nans")))
    long = wide.select("__rows", F.explode(F.array(*entries)).alias("e"))
    return long.select(F.col("e.column_name").alias("column_name"),
                       F.col("__rows").alias("rows"), F.col("e.nulls").alias("nulls"),
                       F.col("e.nans").alias("nans"),
                       (F.col("e.nulls") / F.col("__rows")).alias("null_share"))


def _violations() -> list[tuple[str, F.Column]]:
    c = F.col
    tenure_ok = c("work_year").isin(*TENURE_LABELS)
    month_re = "^(" + "|".join([*MONTH_ABBREVIATIONS, "Dec"]) + ")-[0-9]{4}\\z"
    grade_ok = (c("class").isin(*"ABCDEFG")
                & (F.substring(c("sub_class"), 1, 1) == c("class"))
                & c("sub_class").rlike(r"^[A-G][1-5]\z"))
    return [
        ("amount", ~F.coalesce(~F.isnan("total_loan") & (c("total_loan") > 0)
                               & (F.abs(c("total_loan")) != float("inf")), F.lit(False))),
        ("term", ~F.coalesce(c("year_of_loan").isin(3, 5), F.lit(False))),
        ("grade", ~F.coalesce(grade_ok, F.lit(False))),
        ("industry", F.coalesce(c("industry") != F.trim(c("industry")), F.lit(True))
         | c("industry").rlike(r"^\s|\s\z")),
        ("tenure", c("work_year").isNotNull() & ~tenure_ok),
        ("issue_date", c("issue_date").isNotNull() & ~is_calendar_date(c("issue_date"))),
        ("credit_month", c("earlies_credit_mon").isNotNull()
         & ~c("earlies_credit_mon").rlike(month_re)),
        ("label", ~F.coalesce(c("is_default").isin(0, 1), F.lit(False))),
        ("score_band", c("scoring_low").isNotNull() & c("scoring_high").isNotNull()
         & ~(c("scoring_high") == c("scoring_low") + F.lit(4))),
    ]


def rule_violations(records: DataFrame) -> DataFrame:
    """One row per (record, violated rule): loan_id, received_at, source_file, rule."""
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in _violations()])
    return (records.select("loan_id", "received_at", "source_file",
                           F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("rule")))


VALIDATE_LOAN_RECORDS_SQL = """SELECT loan_id, received_at, source_file, rule FROM (
  SELECT loan_id, received_at, source_file, unnest(list_filter([
    CASE WHEN NOT coalesce(isfinite(total_loan) AND total_loan > 0, false) THEN 'amount' END,
    CASE WHEN NOT coalesce(year_of_loan IN (3, 5), false) THEN 'term' END,
    CASE WHEN NOT coalesce(class IN ('A','B','C','D','E','F','G')
         AND regexp_full_match(sub_class, '[A-G][1-5]') AND left(sub_class, 1) = class, false) THEN 'grade' END,
    CASE WHEN industry IS NULL OR regexp_matches(industry, '^\\s|\\s$') THEN 'industry' END,
    CASE WHEN work_year IS NOT NULL AND work_year NOT IN ('< 1 year', '1 year', '2 years', '3 years',
         '4 years', '5 years', '6 years', '7 years', '8 years', '9 years', '10+ years') THEN 'tenure' END,
    CASE WHEN issue_date IS NOT NULL AND NOT (regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         AND try_strptime(issue_date, '%Y-%m-%d') IS NOT NULL) THEN 'issue_date' END,
    CASE WHEN earlies_credit_mon IS NOT NULL AND NOT regexp_full_match(earlies_credit_mon,
         '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}') THEN 'credit_month' END,
    CASE WHEN NOT coalesce(is_default IN (0, 1), false) THEN 'label' END,
    CASE WHEN scoring_low IS NOT NULL AND scoring_high IS NOT NULL
         AND NOT (scoring_high = scoring_low + 4) THEN 'score_band' END], lambda x: x IS NOT NULL)) AS rule
  FROM loan_records)"""


def validate_loan_records(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Check every delivered row against the field rules; write the violations table."""
    out = job_output_dir(spark, "validate_loan_records", out_dir)
    return materialize(rule_violations(read_records(spark, data_dir)), f"{out}/violations")


DUPLICATE_DELIVERIES_SQL = f"""WITH v AS (
  SELECT loan_id, {', '.join(LOAN_COLUMNS[1:])}, count(*) AS n,
    min(received_at) AS lo, max(received_at) AS hi
  FROM loan_records GROUP BY ALL)
SELECT loan_id, CAST(sum(n) AS BIGINT) AS deliveries, count(*) AS distinct_versions,
  min(lo) AS first_received, max(hi) AS last_received
FROM v GROUP BY loan_id HAVING sum(n) >= 2"""


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans delivered more than once: deliveries, distinct versions, first and last arrival.

    Two-level aggregation: first per (loan, version) — grouping on all 42
    loan columns, where Spark treats NULL as NULL and NaN as NaN — then per
    loan.  Both levels combine map-side, so a much-repeated loan stays cheap.
    """
    records = read_records(spark, data_dir)
    versions = records.groupBy(*LOAN_COLUMNS).agg(
        F.count(F.lit(1)).alias("__n"), F.min("received_at").alias("__lo"),
        F.max("received_at").alias("__hi"))
    return (versions.groupBy("loan_id")
            .agg(F.sum("__n").alias("deliveries"), F.count(F.lit(1)).alias("distinct_versions"),
                 F.min("__lo").alias("first_received"), F.max("__hi").alias("last_received"))
            .where(F.col("deliveries") >= 2))
