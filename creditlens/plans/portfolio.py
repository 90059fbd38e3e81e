"""Portfolio analytics over current loans: grade mix, work types, headline
counts, borrower exposure, interest statistics and approximate summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions import is_finite, total_interest
from creditlens.operators.aggregates import count_by, finite_sum, share_by, top_k
from creditlens.plans.common import CURRENT_LOANS_SQL, loans
from creditlens.sources.tables import read_records

LOANS_BY_GRADE_SQL = f"""WITH {CURRENT_LOANS_SQL}
SELECT class, sub_class, count(*) AS count FROM current_loans GROUP BY class, sub_class
ORDER BY count DESC, class ASC NULLS LAST, sub_class ASC NULLS LAST"""


def loans_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current loans per (class, sub_class), largest first."""
    return (count_by(loans(spark, data_dir, ["class", "sub_class"]), "class", "sub_class")
            .orderBy(F.col("count").desc(), F.col("class").asc_nulls_last(),
                     F.col("sub_class").asc_nulls_last()))


WORK_TYPE_SHARES_SQL = f"""WITH {CURRENT_LOANS_SQL}
SELECT work_type, count(*) AS count, count(*) / (SELECT count(*) FROM current_loans) AS share
FROM current_loans GROUP BY work_type"""


def work_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of current loans per work type (NULL a group)."""
    return share_by(loans(spark, data_dir, ["work_type"]), "work_type")


LOAN_COUNT_SUMMARY_SQL = f"""WITH {CURRENT_LOANS_SQL}
SELECT (SELECT count(*) FROM loan_records) AS delivered_rows,
  count(*) AS loans,
  count(*) FILTER (WHERE is_default = 1) AS defaults,
  count(*) FILTER (WHERE is_default = 0) AS non_defaults,
  count(*) FILTER (WHERE is_default IS NULL OR is_default NOT IN (0, 1)) AS unlabelled,
  count(DISTINCT user_id) AS borrowers
FROM current_loans"""


def loan_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows, distinct loans, defaults, non-defaults, unlabelled and borrowers."""
    delivered = read_records(spark, data_dir).agg(F.count(F.lit(1)).alias("delivered_rows"))
    cur = loans(spark, data_dir, ["is_default", "user_id"]).agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col("is_default") == 1).alias("defaults"),
        F.count_if(F.col("is_default") == 0).alias("non_defaults"),
        F.count_if(F.coalesce(~F.col("is_default").isin(0, 1), F.lit(True))).alias("unlabelled"),
        F.count_distinct("user_id").alias("borrowers"))
    return delivered.crossJoin(cur)


BORROWER_EXPOSURE_SQL = f"""WITH {CURRENT_LOANS_SQL}
SELECT user_id, count(*) AS loans,
  sum(total_loan) FILTER (WHERE isfinite(total_loan)) AS principal,
  sum(m) FILTER (WHERE isfinite(m)) AS interest_owed,
  count(*) FILTER (WHERE is_default = 1) AS defaults,
  max(interest) FILTER (WHERE NOT isnan(interest)) AS max_interest
FROM (SELECT *, CAST(year_of_loan AS DOUBLE) * monthly_payment * 12.0 - total_loan AS m
      FROM current_loans) GROUP BY user_id"""


def borrower_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower: current loans, principal, interest owed, defaults and top rate.

    A hash aggregation with map-side partial sums, so a pooled account
    holding a large share of loans is combined in every map task first.
    """
    cur = loans(spark, data_dir, ["user_id", "total_loan", "year_of_loan", "monthly_payment",
                                  "is_default", "interest"])
    owed = total_interest("year_of_loan", "monthly_payment", "total_loan")
    return cur.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("loans"),
        finite_sum(F.col("total_loan")).alias("principal"),
        finite_sum(owed).alias("interest_owed"),
        F.count_if(F.col("is_default") == 1).alias("defaults"),
        F.max(F.when(~F.isnan("interest"), F.col("interest"))).alias("max_interest"))


TOP_BORROWERS_BY_EXPOSURE_SQL = f"""WITH {CURRENT_LOANS_SQL},
b AS (SELECT user_id, sum(total_loan) FILTER (WHERE isfinite(total_loan)) AS principal,
      count(*) AS loans FROM current_loans GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY principal DESC, user_id) AS INTEGER) AS rank,
  user_id, principal, loans
FROM b WHERE principal IS NOT NULL ORDER BY principal DESC, user_id LIMIT 100"""


def top_borrowers_by_exposure(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` borrowers with the largest total finite principal."""
    cur = loans(spark, data_dir, ["user_id", "total_loan"])
    per = (cur.groupBy("user_id")
           .agg(finite_sum(F.col("total_loan")).alias("principal"),
                F.count(F.lit(1)).alias("loans"))
           .where(F.col("principal").isNotNull()))
    return top_k(per, [F.col("principal").desc(), F.col("user_id").asc()], k) \
        .select("rank", "user_id", "principal", "loans")


INTEREST_BY_SUBCLASS_SQL = f"""WITH {CURRENT_LOANS_SQL},
x AS (SELECT sub_class, CASE WHEN NOT isnan(interest) THEN interest END AS r FROM current_loans)
SELECT sub_class, count(*) AS loans, count(r) AS rated, min(r) AS min_interest,
  max(r) AS max_interest, avg(r) AS mean_interest, stddev_samp(r) AS stddev_interest
FROM x GROUP BY sub_class"""


def interest_by_subclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest-rate count, min, max, mean and sample stddev per sub-grade."""
    cur = loans(spark, data_dir, ["sub_class", "interest"])
    r = F.when(~F.isnan("interest"), F.col("interest"))
    return cur.groupBy("sub_class").agg(
        F.count(F.lit(1)).alias("loans"), F.count(r).alias("rated"),
        F.min(r).alias("min_interest"), F.max(r).alias("max_interest"),
        F.avg(r).alias("mean_interest"), F.stddev_samp(r).alias("stddev_interest"))


# Probabilities reported by the principal quantile summary.
AMOUNT_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_amount_quantiles(spark: SparkSession, data_dir: str,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of finite current principals (rank error about 1/accuracy)."""
    cur = loans(spark, data_dir, ["total_loan"]).where(is_finite(F.col("total_loan")))
    agg = cur.agg(F.count(F.lit(1)).alias("n"),
                  F.percentile_approx("total_loan", AMOUNT_QUANTILES, accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in AMOUNT_QUANTILES]).alias("p"),
                         F.col("q").alias("value"))
    return (agg.select("n", F.explode(pairs).alias("z"))
            .select(F.col("z.p").alias("p"), "n", F.col("z.value").alias("value")))


def approx_distinct_borrowers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact loans and HyperLogLog++ distinct borrowers per industry."""
    cur = loans(spark, data_dir, ["industry", "user_id"])
    agg = cur.groupBy("industry").agg(F.count(F.lit(1)).alias("loans"),
                                      F.approx_count_distinct("user_id", rsd).alias("__b"))
    return agg.select("industry", "loans",
                      F.least(F.col("__b"), F.col("loans")).cast("bigint").alias("borrowers"))


def approx_interest_quantiles_by_grade(spark: SparkSession, data_dir: str,
                                       accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of interest per grade."""
    cur = loans(spark, data_dir, ["class", "interest"]).where(
        F.col("interest").isNotNull() & ~F.isnan("interest"))
    agg = cur.groupBy("class").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("interest", [0.5, 0.9], accuracy).alias("q"))
    return agg.select("class", "n", F.col("q")[0].alias("median"), F.col("q")[1].alias("p90"))
