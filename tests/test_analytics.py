"""Portfolio and risk jobs against their reference SQL."""

import pytest
from conftest import check_against_sql, duck, rows_of_spark

from creditlens.plans import portfolio as P
from creditlens.plans import risk as K

CASES = [
    (P.loans_by_grade, P.LOANS_BY_GRADE_SQL, True),
    (P.work_type_shares, P.WORK_TYPE_SHARES_SQL, False),
    (P.loan_count_summary, P.LOAN_COUNT_SUMMARY_SQL, False),
    (P.borrower_exposure, P.BORROWER_EXPOSURE_SQL, False),
    (P.top_borrowers_by_exposure, P.TOP_BORROWERS_BY_EXPOSURE_SQL, True),
    (P.interest_by_subclass, P.INTEREST_BY_SUBCLASS_SQL, False),
    (K.default_rate_by_industry, K.DEFAULT_RATE_BY_INDUSTRY_SQL, True),
    (K.default_rate_by_grade, K.DEFAULT_RATE_BY_GRADE_SQL, False),
    (K.default_rate_by_tenure, K.DEFAULT_RATE_BY_TENURE_SQL, False),
    (K.default_rate_by_amount_bucket, K.DEFAULT_RATE_BY_AMOUNT_BUCKET_SQL, True),
    (K.default_vintage_by_issue_month, K.DEFAULT_VINTAGE_BY_ISSUE_MONTH_SQL, True),
    (K.credit_age_distribution, K.CREDIT_AGE_DISTRIBUTION_SQL, True),
    (K.default_rate_by_score_band, K.DEFAULT_RATE_BY_SCORE_BAND_SQL, True),
    (K.repeat_borrower_gaps, K.REPEAT_BORROWER_GAPS_SQL, False),
    (K.default_rate_by_region, K.DEFAULT_RATE_BY_REGION_SQL, True),
    (K.early_repayment_by_grade, K.EARLY_REPAYMENT_BY_GRADE_SQL, False),
    (K.borrower_default_history, K.BORROWER_DEFAULT_HISTORY_SQL, False),
    (K.default_rate_by_vintage_and_grade, K.DEFAULT_RATE_BY_VINTAGE_AND_GRADE_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf001, job, sql, ordered):
    check_against_sql(job(spark, sf001), sf001, sql, ordered=ordered)


def test_approx_amount_quantiles(spark, sf001):
    from creditlens.plans.common import CURRENT_LOANS_SQL
    got = P.approx_amount_quantiles(spark, sf001).collect()
    _, vals = duck(sf001, f"WITH {CURRENT_LOANS_SQL} SELECT total_loan FROM current_loans "
                          "WHERE isfinite(total_loan)")
    xs = sorted(v[0] for v in vals)
    n = len(xs)
    assert [r["p"] for r in got] == P.AMOUNT_QUANTILES
    for r in got:
        assert r["n"] == n
        below = sum(1 for x in xs if x < r["value"])
        at_or_below = sum(1 for x in xs if x <= r["value"])
        assert below <= (r["p"] + 0.01) * n and at_or_below >= (r["p"] - 0.01) * n


def test_approx_distinct_borrowers(spark, sf001):
    from creditlens.plans.common import CURRENT_LOANS_SQL
    got = {r["industry"]: (r["loans"], r["borrowers"])
           for r in P.approx_distinct_borrowers(spark, sf001).collect()}
    _, rows = duck(sf001, f"WITH {CURRENT_LOANS_SQL} SELECT industry, count(*), "
                          "count(DISTINCT user_id) FROM current_loans GROUP BY 1")
    assert len(got) == len(rows)
    for ind, loans_n, exact in rows:
        g_loans, g_b = got[ind]
        assert g_loans == loans_n and g_b <= loans_n
        assert abs(g_b - exact) <= 0.05 * exact


def test_approx_interest_quantiles_by_grade(spark, sf001):
    from creditlens.plans.common import CURRENT_LOANS_SQL
    _, vals = duck(sf001, f"WITH {CURRENT_LOANS_SQL} SELECT class, interest FROM current_loans "
                          "WHERE interest IS NOT NULL AND NOT isnan(interest)")
    groups = {}
    for c, v in vals:
        groups.setdefault(c, []).append(v)
    got = P.approx_interest_quantiles_by_grade(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        xs = groups[r["class"]]
        n = len(xs)
        assert r["n"] == n
        for q, v in ((0.5, r["median"]), (0.9, r["p90"])):
            assert sum(x < v for x in xs) <= (q + 0.01) * n
            assert sum(x <= v for x in xs) >= (q - 0.01) * n


def test_repeat_gaps_hot_borrower_spans_partitions(spark, sf001):
    # The pooled account's sequence must be gap-free from 1 to its loan count.
    df = K.repeat_borrower_gaps(spark, sf001)
    hot = df.groupBy("user_id").count().orderBy("count", ascending=False).first()
    seqs = sorted(r[0] for r in rows_of_spark(
        df.where(df.user_id == hot["user_id"]).select("loan_seq")))
    assert seqs == list(range(1, hot["count"] + 1))
