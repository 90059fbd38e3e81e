"""Quality and feature-preparation jobs against their reference SQL, and
the decoders on hand-written edge cases."""

import pytest
from conftest import check_against_sql, rows_of_spark

from creditlens.functions import bucket, credit_age_months, month_index, tenure_years
from creditlens.plans import features as Fe
from creditlens.plans import quality as Q

CASES = [
    (Fe.amount_buckets, Fe.AMOUNT_BUCKETS_SQL),
    (Fe.loan_tenure_years, Fe.TENURE_YEARS_SQL),
    (Fe.issue_month_index, Fe.ISSUE_MONTH_INDEX_SQL),
    (Fe.loan_credit_age_months, Fe.CREDIT_AGE_MONTHS_SQL),
    (Fe.fill_missing_values, Fe.FILL_MISSING_VALUES_SQL),
    (Fe.decoded_loan_features, Fe.DECODED_LOAN_FEATURES_SQL),
    (Fe.feature_summary_stats, Fe.FEATURE_SUMMARY_STATS_SQL),
    (Fe.default_correlations, Fe.DEFAULT_CORRELATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf001, job, sql):
    check_against_sql(job(spark, sf001), sf001, sql)


def test_current_loans_table(spark, sf001, out_dir):
    check_against_sql(Q.current_loans(spark, sf001, out_dir=out_dir), sf001,
                      Q.CURRENT_LOANS_TABLE_SQL)


def test_current_loans_unique_on_odd(spark, odd, out_dir):
    df = Q.current_loans(spark, odd, out_dir=out_dir)
    assert df.count() == df.select("loan_id").distinct().count()
    from pyspark.sql import functions as F
    raw = spark.read.parquet(f"{odd}/loan_records.parquet")
    assert df.count() == raw.select("loan_id").distinct().count()
    latest = raw.groupBy("loan_id").agg(F.max("received_at").alias("m"))
    assert df.join(latest, "loan_id").where("received_at <> m").count() == 0


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_record_level_jobs(spark, request, data, out_dir):
    d = request.getfixturevalue(data)
    check_against_sql(Q.validate_loan_records(spark, d, out_dir=out_dir), d,
                      Q.VALIDATE_LOAN_RECORDS_SQL)
    check_against_sql(Q.duplicate_deliveries(spark, d), d, Q.DUPLICATE_DELIVERIES_SQL)


def test_null_profile(spark, odd):
    df = Q.null_profile(spark, odd)
    rows = {r["column_name"]: r for r in df.collect()}
    assert len(rows) == 44
    raw = spark.read.parquet(f"{odd}/loan_records.parquet")
    n = raw.count()
    assert rows["total_loan"]["nans"] == raw.where("isnan(total_loan)").count()
    assert rows["industry"]["nulls"] == raw.where("industry IS NULL").count()
    assert all(r["rows"] == n and r["nulls"] + r["nans"] <= n for r in rows.values())


def _one(spark, expr, values, dtype):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(df.x)).collect()]


def test_decoder_edge_cases(spark):
    assert _one(spark, lambda c: bucket(c, 1000),
                [999.99, 1000.0, 40000.0, -500.0, -1000.0, float("nan"), None, float("inf")],
                "double") == [0, 1, 40, -1, -1, None, None, None]
    assert _one(spark, tenure_years,
                ["< 1 year", "1 year", "10+ years", "-1", "11 years", None, "5 Years", "7 years"],
                "string") == [0, 1, 10, None, None, None, None, 7]
    assert _one(spark, month_index,
                ["2016-07-01", "2000-01-15", "1999-12-01", "1995-01-01", "-1", None, "2016/7/1"],
                "string") == [199, 1, 0, -59, 0, 0, None]
    assert _one(spark, credit_age_months,
                ["Dec-2001", "Jan-2021", "Mar-1999", "Dec-2021", "-1", "jan-2001", "Xyz-2001",
                 "Dec-01", None], "string") == [240, 11, 273, 0, 0, 240, 240, None, 0]
