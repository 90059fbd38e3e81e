"""Score evaluation jobs against their reference SQL."""

import pytest
from conftest import check_against_sql, duck

from creditlens.plans import evaluation as E

CASES = [
    (E.confusion_counts, E.CONFUSION_COUNTS_SQL),
    (E.binary_metrics, E.BINARY_METRICS_SQL),
    (E.roc_auc, E.ROC_AUC_SQL),
    (E.model_scorecard, E.MODEL_SCORECARD_SQL),
    (E.threshold_sweep, E.THRESHOLD_SWEEP_SQL),
    (E.lift_by_decile, E.LIFT_BY_DECILE_SQL),
    (E.calibration_bins, E.CALIBRATION_BINS_SQL),
    (E.metrics_by_industry, E.METRICS_BY_INDUSTRY_SQL),
    (E.score_drift_by_month, E.SCORE_DRIFT_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf001, job, sql):
    check_against_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:3] + CASES[4:7], ids=[c[0].__name__ for c in CASES[:3] + CASES[4:7]])
def test_odd_scores(spark, odd, job, sql):
    check_against_sql(job(spark, odd), odd, sql)


def test_binned_auc_close_to_exact(spark, sf001):
    got = {r["model"]: r["auc"] for r in E.roc_auc_binned(spark, sf001).collect()}
    cols, rows = duck(sf001, E.EXACT_RAW_SCORE_AUC_SQL)
    exact = {r[0]: r[3] for r in rows}
    assert set(got) == set(exact)
    for m, a in exact.items():
        assert abs(got[m] - a) <= 0.01 * a


def test_binned_auc_downsamples(spark):
    # made-up scores: 5000 distinct values so ten bins group 500 each
    rows = [("m", i % 2, float(i)) for i in range(5000)]
    df = spark.createDataFrame(rows, "model STRING, is_default INT, raw_score DOUBLE")
    from creditlens.operators.metrics import binned_roc_auc, roc_auc
    exact = roc_auc(df, score="raw_score").first()["auc"]
    binned = binned_roc_auc(df, score="raw_score", num_bins=10).first()["auc"]
    assert abs(binned - exact) < 0.01


def test_binned_auc_never_exceeds_bins(spark):
    from creditlens.operators.metrics import binned_roc_auc, binned_threshold_count, roc_auc
    # made-up scores: 1999 distinct values, just under twice the bin count
    rows = [("m", (i * 7) % 2, float(i)) for i in range(1999)]
    df = spark.createDataFrame(rows, "model STRING, is_default INT, raw_score DOUBLE")
    assert binned_threshold_count(df, num_bins=1000).first()["thresholds"] <= 1000
    exact = roc_auc(df, score="raw_score").first()["auc"]
    assert abs(binned_roc_auc(df, num_bins=1000).first()["auc"] - exact) < 0.01
