"""Physical-plan properties that matter at scale: no row-at-a-time Python,
scans pruned to the needed columns, and dedup limited before its shuffle."""

import re

import pytest

from creditlens.plans import evaluation as E
from creditlens.plans import features as Fe
from creditlens.plans import portfolio as P
from creditlens.plans import quality as Q
from creditlens.plans import reports as R
from creditlens.plans import risk as K


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [K.default_rate_by_industry, K.default_rate_by_grade, K.default_vintage_by_issue_month,
              K.credit_age_distribution, P.borrower_exposure, P.loans_by_grade,
              P.interest_by_subclass, Fe.decoded_loan_features, Fe.feature_summary_stats,
              Q.duplicate_deliveries, Q.null_profile, E.binary_metrics, E.threshold_sweep,
              R.top_industries, R.long_tenure_censor_shares]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_row_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(K.default_rate_by_industry(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas, plan
    cols = {c.split(":")[0] for c in schemas[0].split(",")}
    assert cols == {"loan_id", "industry", "is_default", "received_at", "source_file"}


def test_dedup_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(R.top_industries(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_hot_group_aggregates_combine_map_side(spark, sf001):
    plan = _plan(P.borrower_exposure(spark, sf001))
    assert "partial_sum" in plan and "partial_count" in plan
