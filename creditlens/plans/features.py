"""Per-loan decoded fields and model-input preparation over current loans,
with summary statistics and label correlations of the model inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions import bucket, credit_age_months, month_index, tenure_years
from creditlens.operators.cleaning import decode_inputs, fill_missing
from creditlens.plans.common import CURRENT_LOANS_SQL, loans
from creditlens.plans.risk import _CREDIT_AGE_SQL, _MONTH_INDEX_SQL, _TENURE_SQL
from creditlens.schema import LABEL, LOAN_COLUMNS, LOAN_TYPES, MODEL_INPUTS

AMOUNT_BUCKETS_SQL = f"""WITH {CURRENT_LOANS_SQL}
SELECT loan_id, total_loan,
  CASE WHEN isfinite(total_loan) THEN CAST(floor(total_loan / 1000) AS BIGINT) END AS bucket
FROM current_loans"""


def amount_buckets(spark: SparkSession, data_dir: str, width: int = 1000) -> DataFrame:
    """Bucket number ``floor(total_loan / width)`` of each current loan."""
    cur = loans(spark, data_dir, ["total_loan"])
    return cur.select("loan_id", "total_loan", bucket("total_loan", width).alias("bucket"))


TENURE_YEARS_SQL = f"""WITH {CURRENT_LOANS_SQL}
SELECT loan_id, work_year, {_TENURE_SQL} AS tenure FROM current_loans"""


def loan_tenure_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded whole years of work tenure per current loan."""
    cur = loans(spark, data_dir, ["work_year"])
    return cur.select("loan_id", "work_year", tenure_years("work_year").alias("tenure"))


ISSUE_MONTH_INDEX_SQL = f"""WITH {CURRENT_LOANS_SQL}
SELECT loan_id, issue_date, CAST({_MONTH_INDEX_SQL} AS INTEGER) AS month_index FROM current_loans"""


def issue_month_index(spark: SparkSession, data_dir: str, base_year: int = 2000) -> DataFrame:
    """Month number of each current loan's issue date, counted from ``base_year``."""
    cur = loans(spark, data_dir, ["issue_date"])
    return cur.select("loan_id", "issue_date",
                      month_index("issue_date", base_year).alias("month_index"))


CREDIT_AGE_MONTHS_SQL = f"""WITH {CURRENT_LOANS_SQL}
SELECT loan_id, earlies_credit_mon, CAST({_CREDIT_AGE_SQL} AS INTEGER) AS credit_age FROM current_loans"""


def loan_credit_age_months(spark: SparkSession, data_dir: str, as_of_year: int = 2021) -> DataFrame:
    """Months from each current loan's first credit month to December of ``as_of_year``."""
    cur = loans(spark, data_dir, ["earlies_credit_mon"])
    return cur.select("loan_id", "earlies_credit_mon",
                      credit_age_months("earlies_credit_mon", as_of_year).alias("credit_age"))


def _fill_sql_expr(name: str) -> str:
    t = LOAN_TYPES[name]
    if name == LABEL:
        return name
    type_name = t.simpleString()
    if type_name == "double":
        return f"CASE WHEN {name} IS NULL OR isnan({name}) THEN -1.0 ELSE {name} END AS {name}"
    if type_name in ("int", "bigint"):
        return f"coalesce({name}, -1) AS {name}"
    return f"coalesce({name}, '-1') AS {name}"


FILL_MISSING_VALUES_SQL = f"""WITH {CURRENT_LOANS_SQL}
SELECT {', '.join(_fill_sql_expr(c) for c in LOAN_COLUMNS)} FROM current_loans"""


def filled_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current loans (42 columns) with the modelling sentinels filled in."""
    return fill_missing(loans(spark, data_dir, LOAN_COLUMNS))


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current loans with NULL/NaN numbers as -1 and NULL text as '-1'; label untouched."""
    return filled_loans(spark, data_dir)


def _decoded_sql_expr(name: str) -> str:
    if name == "work_year":
        # A missing label and '-1' both decode to NULL, then -1.
        return f"coalesce({_TENURE_SQL}, -1) AS work_year"
    if name == "issue_date":
        return f"CAST(coalesce({_MONTH_INDEX_SQL}, -1) AS INTEGER) AS issue_date"
    if name == "earlies_credit_mon":
        return f"CAST(coalesce({_CREDIT_AGE_SQL}, -1) AS INTEGER) AS earlies_credit_mon"
    return _fill_sql_expr(name)


DECODED_LOAN_FEATURES_SQL = f"""WITH {CURRENT_LOANS_SQL}
SELECT loan_id, is_default, {', '.join(_decoded_sql_expr(c) for c in MODEL_INPUTS)} FROM current_loans"""


def decoded_loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 34 numeric model inputs per current loan, missing values filled, text decoded."""
    return decode_inputs(filled_loans(spark, data_dir))


def _long_inputs(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per (loan, input): ``feature``, ``x`` (as DOUBLE) plus ``extra`` columns.

    The explode is narrow and feeds a hash aggregate keyed by feature, so
    each task emits at most 34 partial rows; a handful of aggregates per
    feature keeps the plan inside whole-stage code generation, which a
    single row of 34 x 5 aggregates would not.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"),
                                         F.col(c).cast("double").alias("x")) for c in MODEL_INPUTS]))
    return df.select(*extra, pairs.alias("p")).select("p.feature", "p.x", *extra)


FEATURE_SUMMARY_STATS_SQL = "WITH d AS (" + DECODED_LOAN_FEATURES_SQL + ")\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count(*) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM d" for c in MODEL_INPUTS)


def feature_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each decoded model input."""
    long = _long_inputs(decoded_loan_features(spark, data_dir))
    stats = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("stddev"), F.min("x").alias("min"), F.max("x").alias("max"))
    order = F.array_position(F.array(*[F.lit(c) for c in MODEL_INPUTS]), F.col("feature"))
    return stats.orderBy(order).select("feature", "n", "mean", "stddev", "min", "max")


DEFAULT_CORRELATIONS_SQL = ("WITH d AS (SELECT * FROM (" + DECODED_LOAN_FEATURES_SQL
                            + ") WHERE is_default IN (0, 1))\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count(*) AS n, CASE WHEN var_pop({c}) > 0 AND var_pop(is_default) > 0 "
    f"THEN corr({c}, is_default) END AS correlation FROM d" for c in MODEL_INPUTS))


def default_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each decoded input with the label over labelled loans.

    NULL where either side has zero variance.  Computed from centred
    moments (population covariance over the product of population standard
    deviations), one small aggregate per feature.
    """
    d = decoded_loan_features(spark, data_dir).where(F.col(LABEL).isin(0, 1))
    long = _long_inputs(d.withColumn("__y", F.col(LABEL).cast("double")), extra=("__y",))
    m = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("x", "__y").alias("__cov"),
        F.var_pop("x").alias("__vx"), F.var_pop("__y").alias("__vy"))
    ok = (F.col("__vx") > 0) & (F.col("__vy") > 0)
    r = F.col("__cov") / F.sqrt(F.col("__vx") * F.col("__vy"))
    order = F.array_position(F.array(*[F.lit(c) for c in MODEL_INPUTS]), F.col("feature"))
    return m.orderBy(order).select(
        "feature", "n", F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation"))
