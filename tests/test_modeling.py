"""Feature preparation and the three classifiers."""

import pytest
from conftest import check_against_sql, duck
from pyspark.sql import functions as F

from creditlens.operators.features import fit_indexer
from creditlens.operators.metrics import roc_auc
from creditlens.plans import modeling as Mo
from creditlens.schema import CATEGORY_COLUMNS


def test_category_index(spark, sf001):
    check_against_sql(Mo.category_index(spark, sf001), sf001, Mo.CATEGORY_INDEX_SQL)


def test_category_index_matches_string_indexer(spark, sf001):
    from creditlens.plans.common import loans
    cur = loans(spark, sf001, CATEGORY_COLUMNS)
    labels = fit_indexer(cur, handle_invalid="error").labelsArray
    levels = Mo.category_index(spark, sf001)
    for c, lab in zip(CATEGORY_COLUMNS, labels):
        got = [r["value"] for r in levels.where(F.col("column_name") == c).orderBy("index").collect()]
        assert got == list(lab)


def test_one_hot_vectors(spark, sf001):
    df = Mo.one_hot_vectors(spark, sf001)
    levels = {r["column_name"]: r["n"] for r in
              Mo.category_index(spark, sf001).groupBy("column_name").agg(F.count("*").alias("n")).collect()}
    row = df.first()
    for c in CATEGORY_COLUMNS:
        v = row[f"{c}_onehot"]
        assert len(v) == levels[c] and sum(v) == 1.0
    assert df.count() == df.select("loan_id").distinct().count()


def test_feature_vectors(spark, sf001):
    check_against_sql(Mo.feature_vectors(spark, sf001), sf001, Mo.FEATURE_VECTORS_SQL)


def test_train_test_split(spark, sf001):
    check_against_sql(Mo.train_test_split(spark, sf001), sf001, Mo.TRAIN_TEST_SPLIT_SQL)
    a = Mo.train_test_split(spark, sf001)
    b = Mo.train_test_split(spark, sf001).repartition(3)
    assert a.exceptAll(b).count() == 0


@pytest.mark.parametrize("job,floor", [(Mo.decision_tree_model, 0.65),
                                       (Mo.logistic_regression_model, 0.70),
                                       (Mo.random_forest_model, 0.70)])
def test_models_score_exactly_the_test_loans(spark, sf001, job, floor):
    scores = job(spark, sf001)
    _, rows = duck(sf001, f"SELECT loan_id FROM ({Mo.TRAIN_TEST_SPLIT_SQL}) WHERE NOT is_train")
    assert sorted(r["loan_id"] for r in scores.select("loan_id").collect()) == sorted(r[0] for r in rows)
    assert scores.where("probability < 0 OR probability > 1").count() == 0
    auc = roc_auc(scores.withColumn("model", F.lit("m"))).first()["auc"]
    assert auc >= floor


def test_default_prediction(spark, sf0001):
    card = {r["model"]: r for r in Mo.default_prediction(spark, sf0001).collect()}
    assert set(card) == {"decision_tree", "logistic_regression", "random_forest"}
    for r in card.values():
        assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == r["test_rows"]
        assert 0.0 <= r["auc"] <= 1.0


def test_score_new_loans(spark, sf001, out_dir):
    scores = Mo.score_new_loans(spark, sf001, out_dir=out_dir)
    good = spark.read.parquet(f"{out_dir}/classified").where("kind = 'good'")
    assert scores.count() == good.count()
    labelled = scores.join(good.select("file_name", "line_no", "is_default"),
                           ["file_name", "line_no"]).where("is_default IN (0, 1)")
    assert roc_auc(labelled.withColumn("model", F.lit("lr"))).first()["auc"] >= 0.70


def test_training_rows_lie_in_few_partitions(spark, sf0001):
    most = 4 * spark.sparkContext.defaultParallelism
    before = {c: spark.conf.get(c) for c in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", most + 8)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        train, _ = Mo.encoded_split(spark, sf0001)
    finally:
        for c, value in before.items():
            spark.conf.set(c, value)
    assert train.rdd.getNumPartitions() == most
