"""Risk bins, scorecard, input importance, reasons, stored quantiles and ledger jobs: SQL, laws and plain loops."""

import math
import random
from datetime import timedelta

import pytest
from conftest import check_against_sql
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from creditlens.operators.binning import monotone_bins, monotone_levels
from creditlens.operators.metrics import roc_auc
from creditlens.plans import modeling, scorecards, servicing, summaries
from creditlens.schema import CATEGORY_COLUMNS, MODEL_INPUTS
from creditlens.sources.csv_lines import good_lines
from creditlens.sources.tables import read_records


@pytest.mark.parametrize("job,sql,digits", [
    (scorecards.monotone_risk_bins, scorecards.MONOTONE_RISK_BINS_SQL, 4),
    (servicing.default_forecast, servicing.DEFAULT_FORECAST_SQL, 6),
    (servicing.loan_performance_tape, servicing.LOAN_PERFORMANCE_TAPE_SQL, 2),
], ids=["bins", "forecast", "tape"])
def test_against_sql(spark, sf001, job, sql, digits):
    check_against_sql(job(spark, sf001), sf001, sql, digits=digits)


def test_levels_are_the_best_monotone_fit():
    rng = random.Random(7)

    def best(loans, defaults, rising):
        # The closed form of the fit: the largest of the smallest means around a group.
        n, outer, inner = len(loans), (max if rising else min), (min if rising else max)
        fit = [outer(inner(sum(defaults[a:b + 1]) / sum(loans[a:b + 1]) for b in range(i, n)) for a in range(i + 1))
               for i in range(n)]
        return [len(set(fit[:i + 1])) for i in range(n)]

    for _ in range(300):
        loans = [rng.randint(1, 6) for _ in range(rng.randint(1, 9))]
        defaults = [rng.randint(0, n) for n in loans]
        for rising in (True, False):
            assert monotone_levels(loans, defaults, rising) == best(loans, defaults, rising)


def test_bins_of_a_missing_and_of_a_constant_input(spark):
    rows = spark.createDataFrame([(i % 2, -1.0, 5.0, float(i % 2)) for i in range(40)], "y int, gone double, same double, split double")
    found = {tuple(r) for r in monotone_bins(rows, ["gone", "same", "split"], "y").collect()}
    assert found == {("gone", 0, -1.0, -1.0, 40, 20), ("same", 1, 5.0, 5.0, 40, 20),
                     ("split", 1, 0.0, 0.0, 20, 0), ("split", 2, 1.0, 1.0, 20, 20)}


def test_scorecard_ranks_test_loans(spark, sf001, out_dir):
    card = scorecards.credit_scorecard(spark, sf001, out_dir)
    bins = {(r["feature"], r["bin"]): r for r in scorecards.monotone_risk_bins(spark, sf001).collect()}
    rows = {(r["feature"], r["bin"]): r for r in card.collect()}
    assert {k: (r["low"], r["high"]) for k, r in rows.items()} == {k: (r["low"], r["high"]) for k, r in bins.items()}
    scores = spark.read.parquet(f"{out_dir}/scores")
    auc = roc_auc(scores.select(F.lit("card").alias("model"), "is_default", (-F.col("score")).cast("double").alias("probability")))
    assert auc.first()["auc"] >= 0.70
    # Scores are the sums of points that a clerk would look up.
    loans = {r["loan_id"]: r for r in modeling.labelled_split(spark, sf001).where("NOT is_train").limit(50).collect()}

    def points(feature, value):
        if value == -1:
            return rows[feature, 0]["points"] if (feature, 0) in rows else 0
        own = [rows[k] for k in sorted(rows) if k[0] == feature and k[1] > 0]
        fitting = [r for r in own if r["low"] <= value] or own[:1]
        return fitting[-1]["points"] if fitting else 0

    for r in scores.where(F.col("loan_id").isin(*loans)).collect():
        assert r["score"] == sum(points(c, loans[r["loan_id"]][c]) for c in MODEL_INPUTS)


def test_reasons_add_up_to_the_prediction(spark, sf0001):
    every = modeling.default_risk_reasons(spark, sf0001, most=39).collect()
    main = modeling.default_risk_reasons(spark, sf0001).collect()
    assert {tuple(r) for r in main} == {tuple(r) for r in every if r["rank"] <= 3} and main
    fitted, train, encode = modeling.newly_landed_model(spark, sf0001)
    means = [encode(train).select(F.avg(vector_to_array("features")[i])).first()[0] for i in range(39)]
    lines = modeling.model_rows(good_lines(modeling.parsed_lines(spark, sf0001)), keep=("file_name", "line_no"))
    names = [*MODEL_INPUTS, *CATEGORY_COLUMNS]
    for line in encode(lines).collect():
        parts = {c: w * (x - m) for c, w, x, m in zip(names, fitted.coefficients, line["features"], means, strict=True)}
        odds = sum(parts.values()) + sum(w * m for w, m in zip(fitted.coefficients, means, strict=True)) + fitted.intercept
        own = {r["feature"]: r["contribution"] for r in every
               if (r["file_name"], r["line_no"]) == (line["file_name"], line["line_no"])}
        if abs(odds) > 1e-9:
            assert own == ({c: pytest.approx(v, abs=1e-9) for c, v in parts.items() if v > 1e-12} if odds > 0 else {})


def test_quantiles_of_stored_days(spark, odd, out_dir):
    records = read_records(spark, odd)
    early = records.where("received_at < TIMESTAMP '2021-03-01'")
    summaries.store_new_days(early, f"{out_dir}/summaries")
    before = {r["day"]: bytes(r["sketch"]) for r in spark.read.parquet(f"{out_dir}/summaries").collect()}
    rows = summaries.rolling_amount_quantiles(spark, odd, out_dir).collect()
    after = {r["day"]: bytes(r["sketch"]) for r in spark.read.parquet(f"{out_dir}/summaries").collect()}
    assert before.items() <= after.items() and len(before) < len(after)
    amounts = [(r[0], r[1]) for r in records.distinct().select(F.to_date("received_at"), "total_loan").collect()
               if r[1] is not None and math.isfinite(r[1])]
    assert len(rows) == 3 * len({day for day, _ in amounts}) == 3 * len(after)
    for r in rows:
        own = [v for day, v in amounts if r["day"] - timedelta(days=30) < day <= r["day"]]
        assert r["n"] == len(own) and r["value"] in own
        assert sum(v < r["value"] for v in own) <= (r["p"] + 0.01) * len(own)
        assert sum(v <= r["value"] for v in own) >= (r["p"] - 0.01) * len(own)
