"""Loan reports straight from landed loan CSV files, and the import of such files
as a data folder for all other jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions import bucket_start, is_finite, total_interest
from creditlens.operators.aggregates import count_by, share_by
from creditlens.operators.cleaning import exclude_values
from creditlens.plans.common import materialize
from creditlens.plans.reports import SHORT_TENURE_LABELS
from creditlens.schema import LOAN_COLUMNS
from creditlens.sources.csv_lines import bad_lines, parse_loan_lines
from creditlens.sources.reports import write_csv
from creditlens.sources.tables import job_output_dir, read_csv_lines

# Amounts of this size or more are left out of the amount report.
AMOUNT_LIMIT = 1e15


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the CSV files at ``path`` with their file's name and modification time.

    Text files carry no line numbers: ``line_no`` is NULL.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.lit(None).cast("int").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("received_at"), "value")


def _parsed(lines: DataFrame, out: str) -> DataFrame:
    """Typed good lines; all classified lines and the quarantine are written under ``out``."""
    origin = tuple(c for c in ("file_name", "line_no", "received_at") if c in lines.columns)
    parsed = materialize(parse_loan_lines(lines, keep=origin), f"{out}/classified")
    bad_lines(parsed).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return parsed.where(F.col("kind") == "good")


def loan_file_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      csv_path: str | None = None) -> DataFrame:
    """Industries, amounts, employer types, interest owed and long-tenure status codes.

    Reads the landed lines of ``data_dir``, or the CSV files at ``csv_path`` when given.
    Each report is written as headerless CSV under ``<out>/reports``.  Every good line
    counts, repeated loans included.
    """
    out = job_output_dir(spark, "loan_file_reports", out_dir)
    lines = file_lines(spark, csv_path) if csv_path else read_csv_lines(spark, data_dir)
    good = _parsed(lines, out)
    amounts = good.where(is_finite("total_loan") & (F.abs("total_loan") < AMOUNT_LIMIT))

    def entries(rows: DataFrame, key: Column | str, value: Column | str) -> DataFrame:
        key, value = (F.col(c) if isinstance(c, str) else c for c in (key, value))
        return rows.select(key.cast("string").alias("key"), value.cast("double").alias("value"))

    reports = {
        "industry": entries(count_by(good, "industry"), "industry", "count"),
        "amount": entries(count_by(amounts.select(bucket_start("total_loan").alias("lo")), "lo"), "lo", "count"),
        "employer_type": entries(share_by(good, "employer_type"), "employer_type", "share"),
        "interest": entries(good, "user_id", total_interest("year_of_loan", "monthly_payment", "total_loan")),
        "tenure": entries(share_by(exclude_values(good, "work_year", SHORT_TENURE_LABELS), "censor_status"),
                          "censor_status", "share"),
    }
    result = None
    for name, report in reports.items():
        table = materialize(report, f"{out}/tables/{name}")
        write_csv(table, f"{out}/reports/{name}")
        named = table.select(F.lit(name).alias("report"), "key", "value")
        result = named if result is None else result.unionByName(named)
    return result


def import_loan_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn the loan CSV files in ``data_dir`` into ``<out>/loan_records.parquet``.

    Every report, risk and modelling job then runs on ``<out>`` as its data folder.
    A loan's delivery time is its file's modification time; bad lines go to a quarantine.
    """
    out = job_output_dir(spark, "import_loan_files", out_dir)
    records = _parsed(file_lines(spark, data_dir), out)
    return materialize(records.select(*LOAN_COLUMNS, "received_at", F.col("file_name").alias("source_file")),
                       f"{out}/loan_records.parquet")
