"""Backtest, tuning, encodings, input drift and published scores."""

import math

from pyspark.sql import functions as F

from creditlens.plans import evaluation as E
from creditlens.plans import modeling as Mo
from creditlens.plans.lines import parsed_lines

AUC_FLOORS = {"decision_tree": 0.65, "logistic_regression": 0.70, "random_forest": 0.70}


def test_published_scores_feed_the_evaluation(spark, sf001, out_dir):
    scores = Mo.publish_model_scores(spark, sf001, out_dir=out_dir)
    assert scores.columns == spark.read.parquet(f"{sf001}/loan_scores.parquet").columns
    per_model = {r["model"]: r["count"] for r in scores.groupBy("model").count().collect()}
    test_loans = Mo.train_test_split(spark, sf001).where("NOT is_train").count()
    assert per_model == dict.fromkeys(AUC_FLOORS, test_loans)
    p, raw = F.col("probability"), F.col("raw_score")
    log_odds = scores.where("model = 'logistic_regression'").where(F.abs(1 / (1 + F.exp(-raw)) - p) > 1e-9)
    votes = scores.where("model = 'random_forest'").where(F.abs(raw - 50 * p) > 1e-9)
    assert log_odds.count() == 0 and votes.count() == 0
    aucs = {r["model"]: r["auc"] for r in E.roc_auc_binned(spark, out_dir).collect()}
    assert all(aucs[m] >= floor for m, floor in AUC_FLOORS.items() if m != "decision_tree")
