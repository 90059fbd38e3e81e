"""The portfolio reports: industry ranking, amount distribution, employer
shares, interest owed and long-tenure borrowers, over current loans.

Each report is one lazy plan over the deduplicated loans, executed by the
executors and written as part files; only formatting happens at the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions import tenure_years, total_interest
from creditlens.operators.aggregates import (
    count_by,
    histogram,
    rank_order,
    share_by,
    top_k_by_count,
)
from creditlens.operators.cleaning import exclude_values
from creditlens.plans.common import CURRENT_LOANS_SQL, loans, materialize
from creditlens.sources.reports import (
    bucket_line,
    industry_line,
    read_csv_report,
    write_csv,
    write_lines,
)
from creditlens.sources.tables import job_output_dir

INDUSTRY_COUNTS_SQL = f"""WITH {CURRENT_LOANS_SQL}
SELECT industry, count(*) AS count FROM current_loans GROUP BY industry
ORDER BY count DESC, industry ASC NULLS LAST"""


def industry_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current loans per industry, largest first, written as ``<industry> <count>`` lines.

    Writes ``<out>/table`` (parquet) and ``<out>/report`` (text) and returns
    the ranked table.
    """
    out = job_output_dir(spark, "industry_counts", out_dir)
    counts = materialize(count_by(loans(spark, data_dir, ["industry"]), "industry"),
                         f"{out}/table")
    write_lines(counts, industry_line(F.col("industry"), F.col("count")),
                rank_order("industry"), f"{out}/report")
    return counts.orderBy(*rank_order("industry"))


LOAN_AMOUNT_HISTOGRAM_SQL = f"""WITH {CURRENT_LOANS_SQL}
SELECT CAST(1000 * floor(total_loan / 1000) AS BIGINT) AS lo,
       CAST(1000 * floor(total_loan / 1000) + 1000 AS BIGINT) AS hi,
       count(*) AS count
FROM current_loans WHERE isfinite(total_loan)
GROUP BY 1, 2 ORDER BY lo"""


def loan_amount_histogram(spark: SparkSession, data_dir: str, width: int = 1000,
                          out_dir: str | None = None) -> DataFrame:
    """Histogram of current principals, buckets ``width`` wide, as ``((lo,hi),count)`` lines."""
    out = job_output_dir(spark, "loan_amount_histogram", out_dir)
    hist = materialize(histogram(loans(spark, data_dir, ["total_loan"]), "total_loan", width),
                       f"{out}/table")
    write_lines(hist, bucket_line(F.col("lo"), F.col("hi"), F.col("count")),
                [F.col("lo").asc_nulls_last()], f"{out}/report")
    return hist.orderBy(F.col("lo").asc_nulls_last())


EMPLOYER_TYPE_SHARES_SQL = f"""WITH {CURRENT_LOANS_SQL}
SELECT employer_type, count(*) / (SELECT count(*) FROM current_loans) AS share
FROM current_loans GROUP BY employer_type"""


def employer_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of current loans per employer type (NULL a group, in the denominator)."""
    return share_by(loans(spark, data_dir, ["employer_type"]), "employer_type") \
        .select("employer_type", "share")


def employer_type_shares(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Employer-type shares, written as headerless ``employer_type,share`` CSV."""
    out = job_output_dir(spark, "employer_type_shares", out_dir)
    shares = materialize(employer_shares(spark, data_dir), f"{out}/table")
    write_csv(shares, f"{out}/report")
    return shares


def csv_report_roundtrip(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Write employer shares as six-decimal CSV part files and read them back."""
    out = job_output_dir(spark, "csv_report_roundtrip", out_dir)
    path = write_csv(employer_shares(spark, data_dir), f"{out}/report")
    return read_csv_report(spark, path, "employer_type STRING, share DOUBLE")


INTEREST_OWED_SQL = f"""WITH {CURRENT_LOANS_SQL}
SELECT user_id, CAST(year_of_loan AS DOUBLE) * monthly_payment * 12.0 - total_loan AS total_money
FROM current_loans"""


def interest_owed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Interest each loan's borrower pays over the term, one row per current loan.

    Writes the table and a headerless ``user_id,total_money`` CSV report.
    """
    out = job_output_dir(spark, "interest_owed", out_dir)
    cur = loans(spark, data_dir, ["user_id", "year_of_loan", "monthly_payment", "total_loan"])
    owed = cur.select("user_id", total_interest("year_of_loan", "monthly_payment",
                                                "total_loan").alias("total_money"))
    table = materialize(owed, f"{out}/table")
    write_csv(table, f"{out}/report")
    return table


# Tenure labels of five years or less, which the long-tenure list leaves out.
SHORT_TENURE_LABELS = ["< 1 year", "1 year", "2 years", "3 years", "4 years", "5 years"]

_LONG_TENURE_SQL_FILTER = ("work_year IS NOT NULL AND work_year NOT IN "
                           "('< 1 year', '1 year', '2 years', '3 years', '4 years', '5 years')")

LONG_TENURE_BORROWERS_SQL = f"""WITH {CURRENT_LOANS_SQL}
SELECT user_id, censor_status,
       CAST(CASE work_year WHEN '6 years' THEN 6 WHEN '7 years' THEN 7 WHEN '8 years' THEN 8
            WHEN '9 years' THEN 9 WHEN '10+ years' THEN 10 END AS INTEGER) AS work_year
FROM current_loans WHERE {_LONG_TENURE_SQL_FILTER}"""


def long_tenure_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current loans of borrowers with more than five years' tenure (or an unknown label)."""
    cur = loans(spark, data_dir, ["user_id", "censor_status", "work_year"])
    return exclude_values(cur, "work_year", SHORT_TENURE_LABELS)


def long_tenure_borrowers(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """``user_id, censor_status, work_year`` (decoded) per kept loan, written as CSV."""
    out = job_output_dir(spark, "long_tenure_borrowers", out_dir)
    kept = long_tenure_loans(spark, data_dir).select(
        "user_id", "censor_status", tenure_years("work_year").alias("work_year"))
    table = materialize(kept, f"{out}/table")
    write_csv(table, f"{out}/report")
    return table


LONG_TENURE_CENSOR_SHARES_SQL = f"""WITH {CURRENT_LOANS_SQL},
kept AS (SELECT * FROM current_loans WHERE {_LONG_TENURE_SQL_FILTER})
SELECT censor_status, count(*) AS count, count(*) / (SELECT count(*) FROM kept) AS share
FROM kept GROUP BY censor_status"""


def long_tenure_censor_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of ``censor_status`` among the long-tenure loans."""
    return share_by(long_tenure_loans(spark, data_dir), "censor_status") \
        .select("censor_status", "count", "share")


TOP_INDUSTRIES_SQL = f"""WITH {CURRENT_LOANS_SQL}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, industry ASC NULLS LAST) AS INTEGER) AS rank,
       industry, count(*) AS count
FROM current_loans GROUP BY industry
ORDER BY count DESC, industry ASC NULLS LAST LIMIT 5"""


def top_industries(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` industries with the most current loans: ``rank``, ``industry``, ``count``."""
    return top_k_by_count(loans(spark, data_dir, ["industry"]), "industry", k)


REPORT_LINES_SQL = f"""WITH {CURRENT_LOANS_SQL},
ind AS (SELECT industry, count(*) AS n FROM current_loans GROUP BY industry),
amt AS (SELECT CAST(1000 * floor(total_loan / 1000) AS BIGINT) AS lo, count(*) AS n
        FROM current_loans WHERE isfinite(total_loan) GROUP BY 1)
SELECT 'industry' AS report,
       row_number() OVER (ORDER BY n DESC, industry ASC NULLS LAST) AS line_no,
       coalesce(industry, '') || ' ' || CAST(n AS VARCHAR) AS line FROM ind
UNION ALL
SELECT 'amount', row_number() OVER (ORDER BY lo),
       '((' || CAST(lo AS VARCHAR) || ',' || CAST(lo + 1000 AS VARCHAR) || '),' || CAST(n AS VARCHAR) || ')'
FROM amt"""


def report_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both published text reports as rows ``report, line_no, line``.

    Line numbers come from a window over each report's aggregated rows (one
    row per industry or bucket), never over loans.  Each report is also
    written as headerless UTF-8 text.
    """
    out = job_output_dir(spark, "report_lines", out_dir)
    cur = loans(spark, data_dir, ["industry", "total_loan"])
    ind = count_by(cur, "industry")
    amt = histogram(cur, "total_loan", 1000)
    from pyspark.sql import Window
    ind_lines = ind.select(
        F.lit("industry").alias("report"),
        F.row_number().over(Window.orderBy(*rank_order("industry"))).cast("bigint").alias("line_no"),
        industry_line(F.col("industry"), F.col("count")).alias("line"))
    amt_lines = amt.select(
        F.lit("amount").alias("report"),
        F.row_number().over(Window.orderBy("lo")).cast("bigint").alias("line_no"),
        bucket_line(F.col("lo"), F.col("hi"), F.col("count")).alias("line"))
    lines = materialize(ind_lines.unionByName(amt_lines), f"{out}/table")
    for name in ("industry", "amount"):
        write_lines(lines.where(F.col("report") == name), F.col("line"),
                    [F.col("line_no")], f"{out}/{name}")
    return lines.orderBy("report", "line_no")
