"""Default-risk breakdowns of labelled current loans, vintage analysis, credit
age, score bands, and each borrower's loan sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions import bucket_start, credit_age_months, is_finite, issue_month, month_index, tenure_years
from creditlens.operators.aggregates import default_rate_by, finite_sum, mean_of_numbers
from creditlens.operators.scan import OrderKey, ordered_scan
from creditlens.plans.common import CURRENT_LOANS_SQL, loans

_RATE_SQL = ("count(*) AS loans, count(*) FILTER (WHERE is_default = 1) AS defaults, "
             "count(*) FILTER (WHERE is_default = 1) / count(*) AS default_rate")
_LABELLED = f"WITH {CURRENT_LOANS_SQL}, lab AS (SELECT * FROM current_loans WHERE is_default IN (0, 1))"

DEFAULT_RATE_BY_INDUSTRY_SQL = f"""{_LABELLED}
SELECT industry, {_RATE_SQL} FROM lab GROUP BY industry
ORDER BY default_rate DESC, industry ASC NULLS LAST"""


def default_rate_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate of labelled current loans per industry, highest first."""
    cur = loans(spark, data_dir, ["industry", "is_default"])
    return (default_rate_by(cur, ["industry"])
            .orderBy(F.col("default_rate").desc(), F.col("industry").asc_nulls_last()))


DEFAULT_RATE_BY_GRADE_SQL = f"""{_LABELLED}
SELECT class, sub_class, {_RATE_SQL},
  avg(CASE WHEN NOT isnan(interest) THEN interest END) AS mean_interest
FROM lab GROUP BY class, sub_class"""


def default_rate_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate and mean interest per (class, sub_class)."""
    cur = loans(spark, data_dir, ["class", "sub_class", "is_default", "interest"])
    return default_rate_by(cur, ["class", "sub_class"],
                           extra=[mean_of_numbers("interest").alias("mean_interest")])


_TENURE_SQL = ("CAST(CASE work_year WHEN '< 1 year' THEN 0 WHEN '1 year' THEN 1 WHEN '2 years' THEN 2 "
               "WHEN '3 years' THEN 3 WHEN '4 years' THEN 4 WHEN '5 years' THEN 5 WHEN '6 years' THEN 6 "
               "WHEN '7 years' THEN 7 WHEN '8 years' THEN 8 WHEN '9 years' THEN 9 "
               "WHEN '10+ years' THEN 10 END AS INTEGER)")

DEFAULT_RATE_BY_TENURE_SQL = f"""{_LABELLED}
SELECT {_TENURE_SQL} AS tenure, {_RATE_SQL} FROM lab GROUP BY 1"""


def default_rate_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per decoded tenure (NULL for unknown labels)."""
    cur = loans(spark, data_dir, ["work_year", "is_default"])
    return default_rate_by(cur, [tenure_years("work_year").alias("tenure")])


DEFAULT_RATE_BY_AMOUNT_BUCKET_SQL = f"""{_LABELLED}
SELECT CAST(1000 * floor(total_loan / 1000) AS BIGINT) AS lo, {_RATE_SQL},
  avg(CASE WHEN NOT isnan(interest) THEN interest END) AS mean_interest
FROM lab WHERE isfinite(total_loan) GROUP BY 1 ORDER BY lo"""


def default_rate_by_amount_bucket(spark: SparkSession, data_dir: str, width: int = 1000) -> DataFrame:
    """Default rate and mean interest per principal bucket, ``lo`` ascending."""
    cur = loans(spark, data_dir, ["total_loan", "is_default", "interest"]) \
        .where(is_finite(F.col("total_loan")))
    lo = bucket_start("total_loan", width).alias("lo")
    return (default_rate_by(cur, [lo], extra=[mean_of_numbers("interest").alias("mean_interest")])
            .orderBy("lo"))


DEFAULT_VINTAGE_BY_ISSUE_MONTH_SQL = f"""{_LABELLED}
SELECT CASE WHEN regexp_full_match(issue_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             AND try_strptime(issue_date, '%Y-%m-%d') IS NOT NULL
            THEN substr(issue_date, 1, 7) END AS issue_month,
  {_RATE_SQL}, sum(total_loan) FILTER (WHERE isfinite(total_loan)) AS principal
FROM lab GROUP BY 1 ORDER BY issue_month ASC NULLS LAST"""


def default_vintage_by_issue_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, defaults, default rate and principal per issue month."""
    cur = loans(spark, data_dir, ["issue_date", "is_default", "total_loan"])
    return (default_rate_by(cur, [issue_month("issue_date").alias("issue_month")],
                            extra=[finite_sum(F.col("total_loan")).alias("principal")])
            .orderBy(F.col("issue_month").asc_nulls_last()))


_CREDIT_AGE_SQL = """CASE WHEN earlies_credit_mon IS NULL OR earlies_credit_mon = '-1' THEN 0
  WHEN regexp_full_match(right(earlies_credit_mon, 4), '[0-9]{4}')
  THEN (2021 - CAST(right(earlies_credit_mon, 4) AS INTEGER)) * 12 + (12 -
    CASE left(earlies_credit_mon, 3) WHEN 'Jan' THEN 1 WHEN 'Feb' THEN 2 WHEN 'Mar' THEN 3
      WHEN 'Apr' THEN 4 WHEN 'May' THEN 5 WHEN 'Jun' THEN 6 WHEN 'Jul' THEN 7 WHEN 'Aug' THEN 8
      WHEN 'Sep' THEN 9 WHEN 'Oct' THEN 10 WHEN 'Nov' THEN 11 ELSE 12 END) END"""

CREDIT_AGE_DISTRIBUTION_SQL = f"""WITH {CURRENT_LOANS_SQL}
SELECT CAST(floor(({_CREDIT_AGE_SQL}) / 12) AS INTEGER) AS credit_years, count(*) AS loans,
  count(*) FILTER (WHERE is_default IN (0, 1)) AS labelled,
  count(*) FILTER (WHERE is_default = 1) AS defaults,
  CASE WHEN count(*) FILTER (WHERE is_default IN (0, 1)) > 0 THEN
    count(*) FILTER (WHERE is_default = 1) / count(*) FILTER (WHERE is_default IN (0, 1)) END AS default_rate
FROM current_loans GROUP BY 1 ORDER BY credit_years ASC NULLS LAST"""


def credit_age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans and default rate per whole year of credit history."""
    cur = loans(spark, data_dir, ["earlies_credit_mon", "is_default"])
    years = F.floor(credit_age_months("earlies_credit_mon") / F.lit(12)).cast("int")
    lab = F.col("is_default").isin(0, 1)
    return (cur.groupBy(years.alias("credit_years"))
            .agg(F.count(F.lit(1)).alias("loans"), F.count_if(lab).alias("labelled"),
                 F.count_if(F.col("is_default") == 1).alias("defaults"))
            .withColumn("default_rate", F.when(F.col("labelled") > 0,
                                               F.col("defaults") / F.col("labelled")))
            .orderBy(F.col("credit_years").asc_nulls_last()))


DEFAULT_RATE_BY_SCORE_BAND_SQL = f"""{_LABELLED}
SELECT CAST(CASE WHEN NOT isnan(scoring_low) THEN 20 * floor(scoring_low / 20) END AS BIGINT) AS band_lo,
  {_RATE_SQL} FROM lab GROUP BY 1 ORDER BY band_lo ASC NULLS LAST"""


def default_rate_by_score_band(spark: SparkSession, data_dir: str, width: int = 20) -> DataFrame:
    """Default rate per credit-score band ``width`` points wide."""
    cur = loans(spark, data_dir, ["scoring_low", "is_default"])
    return (default_rate_by(cur, [bucket_start("scoring_low", width).alias("band_lo")])
            .orderBy(F.col("band_lo").asc_nulls_last()))


_MONTH_INDEX_SQL = """CASE WHEN issue_date IS NULL OR issue_date = '-1' THEN 0
  WHEN regexp_full_match(substr(issue_date, 1, 4), '[0-9]{4}')
   AND regexp_full_match(substr(issue_date, 6, 2), '[0-9]{2}')
  THEN (CAST(substr(issue_date, 1, 4) AS INTEGER) - 2000) * 12 + CAST(substr(issue_date, 6, 2) AS INTEGER)
  END"""

REPEAT_BORROWER_GAPS_SQL = f"""WITH {CURRENT_LOANS_SQL},
m AS (SELECT loan_id, user_id, CAST({_MONTH_INDEX_SQL} AS INTEGER) AS month_index FROM current_loans)
SELECT loan_id, user_id, month_index,
  row_number() OVER w AS loan_seq, lag(loan_id) OVER w AS prev_loan_id,
  CAST(month_index - lag(month_index) OVER w AS INTEGER) AS gap_months
FROM m WHERE month_index IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY month_index, loan_id)"""


def repeat_borrower_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loan's place in its borrower's sequence, previous loan and months since.

    Uses ``ordered_scan`` rather than a window by ``user_id``: one pooled
    account holds a large share of all loans, and a window would put that
    account in one task.
    """
    cur = loans(spark, data_dir, ["user_id", "issue_date"])
    m = (cur.select("loan_id", "user_id", month_index("issue_date").alias("month_index"))
         .where(F.col("month_index").isNotNull()))
    s = ordered_scan(m, ["user_id"], [OrderKey("month_index"), OrderKey("loan_id")],
                     lags=["loan_id", "month_index"])
    return s.select("loan_id", "user_id", "month_index", F.col("seq").alias("loan_seq"),
                    F.col("prev_loan_id"),
                    (F.col("month_index") - F.col("prev_month_index")).cast("int").alias("gap_months"))


DEFAULT_RATE_BY_REGION_SQL = f"""{_LABELLED}
SELECT CAST(CASE WHEN NOT isnan(region) THEN region END AS BIGINT) AS region, {_RATE_SQL},
  sum(total_loan) FILTER (WHERE isfinite(total_loan)) AS principal
FROM lab GROUP BY 1 ORDER BY default_rate DESC, region ASC NULLS LAST"""


def default_rate_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate and finite principal of labelled current loans per region code.

    Region codes are whole numbers stored as doubles; NULL, NaN and infinities form
    one NULL group.  Rows are ordered by default rate, highest first.
    """
    cur = loans(spark, data_dir, ["region", "is_default", "total_loan"])
    region = F.when(~F.isnan("region"), F.col("region")).try_cast("bigint").alias("region")
    return (default_rate_by(cur, [region], extra=[finite_sum(F.col("total_loan")).alias("principal")])
            .orderBy(F.col("default_rate").desc(), F.col("region").asc_nulls_last()))


EARLY_REPAYMENT_BY_GRADE_SQL = f"""WITH {CURRENT_LOANS_SQL}
SELECT class, count(*) AS loans,
  count(*) FILTER (WHERE early_return > 0) AS early_repaid,
  count(*) FILTER (WHERE early_return > 0) / count(*) AS early_share,
  avg(early_return_amount) FILTER (WHERE early_return > 0 AND isfinite(early_return_amount)) AS mean_early_amount
FROM current_loans GROUP BY class"""


def early_repayment_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grade: current loans, loans with early repayments, their share and mean amount."""
    cur = loans(spark, data_dir, ["class", "early_return", "early_return_amount"])
    early = F.col("early_return") > 0
    amount = F.when(early & is_finite(F.col("early_return_amount")), F.col("early_return_amount"))
    return (cur.groupBy("class")
            .agg(F.count(F.lit(1)).alias("loans"), F.count_if(early).alias("early_repaid"),
                 (F.count_if(early) / F.count(F.lit(1))).alias("early_share"),
                 F.avg(amount).alias("mean_early_amount")))


BORROWER_DEFAULT_HISTORY_SQL = f"""WITH {CURRENT_LOANS_SQL},
m AS (SELECT loan_id, user_id, CAST({_MONTH_INDEX_SQL} AS INTEGER) AS month_index,
        CASE WHEN is_default = 1 THEN 1 ELSE 0 END AS d FROM current_loans),
s AS (SELECT *, row_number() OVER w AS seq,
        coalesce(sum(d) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
        min(month_index) OVER (PARTITION BY user_id) AS first_month,
        count(*) OVER (PARTITION BY user_id) AS loans,
        sum(d) OVER (PARTITION BY user_id) AS defaults
      FROM m WHERE month_index IS NOT NULL
      WINDOW w AS (PARTITION BY user_id ORDER BY month_index, loan_id))
SELECT user_id, loans, CAST(defaults AS BIGINT) AS defaults, loan_id AS first_default_loan_id,
  seq - 1 AS loans_before_first_default,
  CAST(month_index - first_month AS INTEGER) AS months_to_first_default
FROM s WHERE d = 1 AND before = 0"""


def borrower_default_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower with a defaulted loan: loans, defaults, the first defaulting
    loan, how many loans came before it and months from the first loan to it.

    Loans are ordered by issue month (``month_index``) then loan id; loans
    whose issue date cannot be read are left out.  The ordering runs through
    ``ordered_scan``, so the pooled account is spread over many tasks.
    """
    cur = loans(spark, data_dir, ["user_id", "issue_date", "is_default"])
    m = (cur.select("loan_id", "user_id", month_index("issue_date").alias("month_index"),
                    (F.col("is_default") == 1).cast("double").alias("__d"))
         .where(F.col("month_index").isNotNull()))
    s = ordered_scan(m, ["user_id"], [OrderKey("month_index"), OrderKey("loan_id")],
                     sums=["__d"], totals=True)
    first = s.where((F.col("__d") == 1.0) & (F.col("cum___d") == 0.0))
    first_month = m.groupBy("user_id").agg(F.min("month_index").alias("__first_month"))
    return (first.join(first_month, "user_id")
            .select("user_id", F.col("group_rows").alias("loans"),
                    F.col("group_sum___d").cast("bigint").alias("defaults"),
                    F.col("loan_id").alias("first_default_loan_id"),
                    (F.col("seq") - 1).alias("loans_before_first_default"),
                    (F.col("month_index") - F.col("__first_month")).cast("int")
                    .alias("months_to_first_default")))


DEFAULT_RATE_BY_VINTAGE_AND_GRADE_SQL = f"""{_LABELLED}
SELECT CASE WHEN regexp_full_match(issue_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             AND try_strptime(issue_date, '%Y-%m-%d') IS NOT NULL
            THEN substr(issue_date, 1, 7) END AS issue_month, class, {_RATE_SQL}
FROM lab GROUP BY 1, 2 ORDER BY issue_month ASC NULLS LAST, class ASC NULLS LAST"""


def default_rate_by_vintage_and_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate of labelled current loans per issue month and grade (the vintage table)."""
    cur = loans(spark, data_dir, ["issue_date", "class", "is_default"])
    return (default_rate_by(cur, [issue_month("issue_date").alias("issue_month"), "class"])
            .orderBy(F.col("issue_month").asc_nulls_last(), F.col("class").asc_nulls_last()))
