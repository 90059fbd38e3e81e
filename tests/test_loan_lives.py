"""Survival, versions in force, returns, arrears spells and AUC intervals: reference SQL, laws and plain loops."""

import math
import random
from collections import defaultdict

import pytest
from conftest import check_against_sql
from pyspark.sql import functions as F

from creditlens.functions.returns import yearly_return
from creditlens.operators.metrics import auc_intervals
from creditlens.operators.survival import survival_curve
from creditlens.operators.versions import join_in_force
from creditlens.plans import evaluation as E
from creditlens.plans import loan_lives as L


@pytest.mark.parametrize("job,sql", [
    (L.time_to_default_by_grade, L.TIME_TO_DEFAULT_BY_GRADE_SQL), (L.instalment_terms, L.INSTALMENT_TERMS_SQL),
    (L.arrears_spells, L.ARREARS_SPELLS_SQL), (E.model_auc_comparison, E.MODEL_AUC_COMPARISON_SQL),
], ids=["survival", "terms", "spells", "auc"])
def test_against_sql(spark, sf001, job, sql):
    check_against_sql(job(spark, sf001), sf001, sql)


def test_spells_with_odd_entries(spark, odd):
    check_against_sql(L.arrears_spells(spark, odd), odd, L.ARREARS_SPELLS_SQL)


def test_survival_equals_a_plain_loop(spark):
    rng = random.Random(4)
    lives = [(g, rng.randint(1, 9), g != "safe" and rng.random() < 0.4) for g in ["a", "safe", None] for _ in range(50)]
    rows = survival_curve(spark.createDataFrame(lives, "g string, duration int, event boolean"), ["g"]).collect()
    want = {}
    for group in ["a", "safe", None]:
        own, alive = [(d, e) for g, d, e in lives if g == group], 1.0
        for month in range(1, max(d for d, _ in own) + 1):
            at_risk = sum(d >= month for d, _ in own)
            alive *= 1 - sum(d == month and e for d, e in own) / at_risk
            want[group, month] = at_risk, pytest.approx(alive)
    assert {(r["g"], r["month"]): (r["at_risk"], r["survival"]) for r in rows} == want
    assert {r["survival"] for r in rows if r["g"] == "safe"} == {1.0}


def test_versions_in_force_equal_a_nested_loop(spark):
    rng = random.Random(5)
    versions, number = [], defaultdict(int)
    for key in range(6):
        since = None if key % 2 else rng.randint(0, 10)
        while len(versions) % 7 or not number[key]:
            until = rng.choice([None, (since or 0) + rng.randint(0, 5)])
            number[key] += 1
            versions.append((key, number[key], since, until, f"{key}-{number[key]}"))
            if until is None:
                break
            since = until + rng.choice([0, 0, 2])  # now and then a gap, as after a deletion
    # One key has most of the facts.
    facts = [(i, 0 if i % 3 else rng.randint(0, 7), rng.randint(-3, 40)) for i in range(600)]
    found = join_in_force(spark.createDataFrame(facts, "id int, key int, at long"),
                          spark.createDataFrame(versions, "key int, version int, valid_from long, valid_to long, name string"),
                          "key", "at", ["name"]).collect()
    want = {i: next((n for k, _, a, b, n in versions if k == key and (a is None or a <= at) and (b is None or b > at)), None)
            for i, key, at in facts}
    assert {r["id"]: r["name"] for r in found} == want and len(found) == 600


def returns(spark, loans):
    rows = [(i, float(lent), [(d, float(a)) for d, a in paid], min(d for d, _ in paid), max(d for d, _ in paid),
             float(sum(a for _, a in paid)), sum(d * a for d, a in paid) / sum(a for _, a in paid))
            for i, (lent, paid) in enumerate(loans)]
    table = spark.createDataFrame(rows, "id int, lent double, paid array<struct<day:int,amount:double>>, "
                                        "first int, last int, received double, centre double")
    rate = yearly_return(F.col("lent"), F.lit(0), *[F.col(c) for c in ("paid", "first", "last", "received", "centre")])
    return [r[0] for r in table.orderBy("id").select(rate).collect()]


def test_payments_discounted_by_the_return_are_worth_the_loan(spark):
    rng = random.Random(6)
    loans = [(1000, [(365, 1100)]), (1000, [(730, 1210)]), (1000, [(365, 500), (730, 500)]),
             (1000, [(1, 999), (1800, 1)]), (1000, [(1, 0.01), (1800, 5000)]), (1000, [(1, 900), (1800, 90000)]),
             (1000, [(700, 0.01)]), (1000, [(30, 1), (1825, 1)])]
    loans += [(1000, [(30 * m, rng.uniform(1, 60)) for m in range(1, rng.randint(2, 60))]) for _ in range(200)]
    found = returns(spark, loans)
    assert found[:3] == pytest.approx([0.1, 0.1, 0.0], abs=1e-12)
    for (lent, paid), rate in zip(loans, found, strict=True):
        assert rate > -1
        # Closer to -1 a rate has too few digits to discount with.
        if rate > -1 + 1e-6:
            assert sum(a * math.exp(-math.log1p(rate) * d / 365) for d, a in paid) == pytest.approx(lent, rel=1e-6)
        total = sum(a for _, a in paid)
        assert (rate > 0) == (total > lent) or abs(total - lent) < 1e-6


def test_returns_of_finished_loans(spark, odd):
    loans = {r["loan_id"]: r for r in L.loans(spark, odd, ["total_loan", "issue_date"]).collect()}
    entries = {r["payment_id"]: r for r in L.read_payments(spark, odd).collect()}
    own = defaultdict(list)
    for r in entries.values():
        own[r["loan_id"]].append(r)
    rows = L.loan_yearly_returns(spark, odd).collect()
    finished = {i for i, e in own.items() if i in loans and (any(r["kind"] == "default" for r in e) or not any(
        r["kind"] == "instalment" and r["due_on"] and r["due_on"] >= L.LAST_MONTH for r in e))}
    assert {r["loan_id"] for r in rows} == finished and len(rows) == len(finished)
    for r in rows:
        paid = [(e["paid_on"], e["amount"]) for e in own[r["loan_id"]]
                if e["paid_on"] and e["amount"] and 0 < e["amount"] < math.inf]
        assert r["received"] == pytest.approx(sum(a for _, a in paid))
        lent = loans[r["loan_id"]]["total_loan"]
        if r["yearly_return"] is not None:
            assert (r["yearly_return"] > 0) == (r["received"] > lent)
        else:
            issued = loans[r["loan_id"]]["issue_date"] or ""
            assert (not paid or not lent or not 0 < lent < math.inf or len(issued) != 10 or issued >= str(min(paid)[0]))


def test_intervals_without_enough_loans(spark):
    nan = float("nan")
    rows = [("a", 1, 1, 0.5), ("a", 2, 0, 0.5), ("a", 3, 0, 0.1), ("b", 1, 1, 0.2), ("b", 4, 1, 0.3), ("b", 2, 0, nan)]
    found = auc_intervals(spark.createDataFrame(rows, "model string, loan_id int, is_default int, probability double"))
    # Of b's loans none is sound, and a and b have only a defaulted one in common.
    assert {tuple(r) for r in found.collect()} == {
        ("a", None, 3, 0.75, None, None, None), ("a", "b", 1, None, None, None, None), ("b", None, 2, None, None, None, None)}
