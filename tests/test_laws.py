"""Laws that hold on the dirty tables (NULLs, repeated rows and keys), where
ties between deliveries make an exact row-for-row oracle ambiguous."""

import pytest
from pyspark.sql import functions as F

from creditlens.plans import evaluation as E
from creditlens.plans import features as Fe
from creditlens.plans import portfolio as P
from creditlens.plans import reports as R
from creditlens.plans import risk as K


@pytest.fixture(scope="module")
def distinct_loans(spark, odd):
    return spark.read.parquet(f"{odd}/loan_records.parquet").select("loan_id").distinct().count()


def test_counts_cover_every_loan(spark, odd, distinct_loans, tmp_path):
    ind = R.industry_counts(spark, odd, out_dir=str(tmp_path / "i"))
    assert ind.agg(F.sum("count")).first()[0] == distinct_loans
    assert ind.where("count < 1").count() == 0
    assert P.loans_by_grade(spark, odd).agg(F.sum("count")).first()[0] == distinct_loans
    assert R.interest_owed(spark, odd, out_dir=str(tmp_path / "o")).count() == distinct_loans
    assert K.credit_age_distribution(spark, odd).agg(F.sum("loans")).first()[0] == distinct_loans


def test_summary_law(spark, odd, distinct_loans):
    r = P.loan_count_summary(spark, odd).first()
    assert r["loans"] == distinct_loans
    assert r["defaults"] + r["non_defaults"] + r["unlabelled"] == r["loans"]


def test_shares_sum_to_one(spark, odd):
    for df in (P.work_type_shares(spark, odd), R.employer_shares(spark, odd),
               R.long_tenure_censor_shares(spark, odd)):
        assert abs(df.agg(F.sum("share")).first()[0] - 1.0) < 1e-9


def test_histogram_law(spark, odd):
    hist = R.loan_amount_histogram(spark, odd).collect()
    assert all(r["hi"] - r["lo"] == 1000 and r["lo"] % 1000 == 0 for r in hist)
    buckets = Fe.amount_buckets(spark, odd)
    bad = buckets.where("bucket IS NOT NULL AND NOT (bucket * 1000 <= total_loan "
                        "AND total_loan < (bucket + 1) * 1000)")
    assert bad.count() == 0


def test_fill_law(spark, odd):
    filled = Fe.fill_missing_values(spark, odd)
    for f in filled.schema.fields:
        if f.name == "is_default":
            continue
        cond = F.col(f.name).isNull()
        if f.dataType.simpleString() == "double":
            cond = cond | F.isnan(f.name)
        assert filled.where(cond).count() == 0, f.name


def test_threshold_laws(spark, odd):
    rows = E.threshold_sweep(spark, odd).orderBy("model", "threshold").collect()
    by_model = {}
    for r in rows:
        by_model.setdefault(r["model"], []).append(r)
    for model_rows in by_model.values():
        assert len(model_rows) == 19
        totals = {r["tp"] + r["fp"] + r["fn"] + r["tn"] for r in model_rows}
        assert len(totals) == 1
        recalls = [r["recall"] for r in model_rows]
        assert all(a >= b for a, b in zip(recalls, recalls[1:]))


def test_calibration_covers_scored_rows(spark, odd):
    cal = E.calibration_bins(spark, odd).groupBy("model").agg(F.sum("rows").alias("n"))
    conf = E.model_scorecard(spark, odd).select("model", "rows")
    assert cal.join(conf, "model").where("n <> rows").count() == 0
