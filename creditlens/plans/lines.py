"""Jobs over raw landed CSV lines: the typed loader with quarantine, and the
line-oriented readings that pick fields by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions import is_finite
from creditlens.operators.aggregates import count_by, histogram, rank_order
from creditlens.plans.common import materialize
from creditlens.sources.csv_lines import (
    bad_lines,
    good_lines,
    is_positional_header,
    parse_loan_lines,
    positional_fields,
    positional_integer,
    positional_number,
)
from creditlens.sources.reports import bucket_line, industry_line, write_lines
from creditlens.sources.tables import job_output_dir, read_csv_lines


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line classified as header, empty, good or bad, with typed columns."""
    return parse_loan_lines(read_csv_lines(spark, data_dir))


def load_loan_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse landed lines into typed loans; write the loan table and the quarantine.

    The classified lines are materialised once; the typed table
    (``<out>/loans``) and the quarantine (``<out>/quarantine``, with a
    reason per line) are both cut from that table.
    """
    out = job_output_dir(spark, "load_loan_csv", out_dir)
    parsed = materialize(parsed_lines(spark, data_dir), f"{out}/classified")
    bad_lines(parsed).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return materialize(good_lines(parsed), f"{out}/loans")


def _data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_csv_lines(spark, data_dir)
    f = positional_fields(F.col("value"))
    return (lines.select("line_id", f.alias("__f"))
            .where(~F.coalesce(is_positional_header(F.col("__f")), F.lit(False))))


POSITIONAL_FIELDS_SQL = """WITH s AS (SELECT line_id, string_split(value, ',') AS f FROM loan_csv_lines),
d AS (SELECT * FROM s WHERE NOT coalesce(regexp_replace(f[1], '^﻿', '') = 'loan_id', false))
SELECT line_id,
  CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS loan_id,
  CASE WHEN len(f) < 3 THEN NULL WHEN f[3] = 'NaN' THEN CAST('NaN' AS DOUBLE)
       WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(f[3] AS DOUBLE) END AS total_loan,
  CASE WHEN len(f) >= 11 THEN f[11] END AS industry
FROM d"""


def positional_loan_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan id, amount and industry of every non-header line, picked by position."""
    d = _data_lines(spark, data_dir)
    return d.select("line_id",
                    positional_integer(F.get(F.col("__f"), 0)).alias("loan_id"),
                    positional_number(F.get(F.col("__f"), 2)).alias("total_loan"),
                    F.get(F.col("__f"), 10).alias("industry"))


INDUSTRY_COUNTS_FROM_LINES_SQL = """WITH s AS (SELECT string_split(value, ',') AS f FROM loan_csv_lines),
d AS (SELECT CASE WHEN len(f) >= 11 THEN f[11] END AS industry FROM s
      WHERE NOT coalesce(regexp_replace(f[1], '^﻿', '') = 'loan_id', false))
SELECT industry, count(*) AS count FROM d GROUP BY industry
ORDER BY count DESC, industry ASC NULLS LAST"""


def industry_counts_from_lines(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Data lines per positional industry field, largest first, written as a text report.

    ``data_dir`` is the input location and ``out_dir`` the output location.
    """
    out = job_output_dir(spark, "industry_counts_from_lines", out_dir)
    d = _data_lines(spark, data_dir).select(F.get(F.col("__f"), 10).alias("industry"))
    counts = materialize(count_by(d, "industry"), f"{out}/table")
    write_lines(counts, industry_line(F.col("industry"), F.col("count")),
                rank_order("industry"), f"{out}/report")
    return counts.orderBy(*rank_order("industry"))


LOAN_AMOUNT_HISTOGRAM_FROM_LINES_SQL = """WITH s AS (SELECT string_split(value, ',') AS f FROM loan_csv_lines),
d AS (SELECT CASE WHEN len(f) >= 3
       AND regexp_full_match(f[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(f[3] AS DOUBLE) END AS amount FROM s
      WHERE NOT coalesce(regexp_replace(f[1], '^﻿', '') = 'loan_id', false))
SELECT CAST(1000 * floor(amount / 1000) AS BIGINT) AS lo,
  CAST(1000 * floor(amount / 1000) + 1000 AS BIGINT) AS hi, count(*) AS count
FROM d WHERE isfinite(amount) GROUP BY 1, 2 ORDER BY lo"""


def loan_amount_histogram_from_lines(spark: SparkSession, data_dir: str, width: int = 1000,
                                     out_dir: str | None = None) -> DataFrame:
    """Histogram of positional amounts of raw lines, written as ``((lo,hi),count)`` lines."""
    out = job_output_dir(spark, "loan_amount_histogram_from_lines", out_dir)
    amount = positional_number(F.get(F.col("__f"), 2))
    d = (_data_lines(spark, data_dir).select(amount.alias("amount"))
         .where(is_finite(F.col("amount"))))
    hist = materialize(histogram(d, "amount", width), f"{out}/table")
    write_lines(hist, bucket_line(F.col("lo"), F.col("hi"), F.col("count")),
                [F.col("lo").asc_nulls_last()], f"{out}/report")
    return hist.orderBy(F.col("lo").asc_nulls_last())
