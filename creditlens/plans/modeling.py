"""Feature preparation, the three default classifiers and their comparison.

Shape of every modelling job: current loans -> fill and decode (native
expressions) -> hash split by loan id -> category indexer fitted on the
training rows only -> 39-value feature vector -> fit on training rows ->
score test rows.  The prepared labelled rows are checkpointed once so the
three fits and the scoring read a fixed table instead of re-running the
deduplication.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import metrics as M
from creditlens.operators.cleaning import decode_inputs, fill_missing
from creditlens.operators.features import (
    FEATURE_COLUMNS,
    assembler,
    category_levels,
    feature_array,
    fit_indexer,
    index_categories,
    is_train,
    one_hot_arrays,
)
from creditlens.operators.models import MODELS, compare_models, few_partitions, scored
from creditlens.plans.common import CURRENT_LOANS_SQL, loans, materialize
from creditlens.plans.features import DECODED_LOAN_FEATURES_SQL
from creditlens.plans.lines import parsed_lines
from creditlens.schema import CATEGORY_COLUMNS, LABEL, LOAN_COLUMNS, MODEL_INPUTS
from creditlens.sources.csv_lines import good_lines
from creditlens.sources.tables import cut_lineage, job_output_dir


def model_rows(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Loan rows -> loan_id, label, 34 decoded inputs and the 5 raw category columns."""
    filled = fill_missing(df.select(*LOAN_COLUMNS, *keep))
    return decode_inputs(filled, keep=("loan_id", LABEL, *CATEGORY_COLUMNS, *keep))


def prepared_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded current loans of ``data_dir`` (all of them, labelled or not)."""
    return model_rows(loans(spark, data_dir, LOAN_COLUMNS))


def labelled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled decoded current loans with the reproducible ``is_train`` flag, checkpointed."""
    rows = prepared_loans(spark, data_dir).where(F.col(LABEL).isin(0, 1))
    return cut_lineage(rows.withColumn("is_train", is_train(F.col("loan_id"))))


CATEGORY_INDEX_SQL = f"""WITH {CURRENT_LOANS_SQL},
p AS (SELECT unnest([
  {{'column_name': 'class', 'value': coalesce(class, '-1')}},
  {{'column_name': 'sub_class', 'value': coalesce(sub_class, '-1')}},
  {{'column_name': 'work_type', 'value': coalesce(work_type, '-1')}},
  {{'column_name': 'employer_type', 'value': coalesce(employer_type, '-1')}},
  {{'column_name': 'industry', 'value': coalesce(industry, '-1')}}], recursive := true) FROM current_loans),
c AS (SELECT column_name, value, count(*) AS count FROM p GROUP BY ALL)
SELECT column_name, value, count,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) - 1 AS DOUBLE) AS index
FROM c"""


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency index of each value of the five category columns over current loans."""
    return category_levels(loans(spark, data_dir, CATEGORY_COLUMNS))


def one_hot_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-width one-hot arrays of each current loan's five category indexes."""
    return one_hot_arrays(loans(spark, data_dir, CATEGORY_COLUMNS))


FEATURE_VECTORS_SQL = f"""WITH d AS ({DECODED_LOAN_FEATURES_SQL}),
{CURRENT_LOANS_SQL.replace('current_loans AS', 'cl AS')},
ci AS ({CATEGORY_INDEX_SQL})
SELECT d.loan_id, d.is_default, [{', '.join(f'CAST(d.{c} AS DOUBLE)' for c in FEATURE_COLUMNS[:34])},
  {', '.join(f"(SELECT index FROM ci WHERE column_name = '{c}' AND value = coalesce(cl.{c}, '-1'))"
             for c in CATEGORY_COLUMNS)}] AS features
FROM d JOIN cl ON d.loan_id = cl.loan_id"""


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 39-value feature array of every current loan (indexes over all current loans)."""
    rows = prepared_loans(spark, data_dir)
    indexed = index_categories(rows, fit_indexer(rows))
    return indexed.select("loan_id", LABEL, feature_array().alias("features"))


TRAIN_TEST_SPLIT_SQL = f"""WITH {CURRENT_LOANS_SQL}
SELECT loan_id, CAST(concat('0x', substr(md5('42:' || CAST(loan_id AS VARCHAR)), 1, 8)) AS BIGINT)
  / 4294967296.0 < 0.8 AS is_train
FROM current_loans WHERE is_default IN (0, 1)"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training or test assignment of each labelled current loan, by hash of its id."""
    cur = loans(spark, data_dir, [LABEL]).where(F.col(LABEL).isin(0, 1))
    return cur.select("loan_id", is_train(F.col("loan_id")).alias("is_train"))


def _fit_and_score(split: DataFrame, model_name: str) -> DataFrame:
    train = split.where(F.col("is_train"))
    test = split.where(~F.col("is_train"))
    indexer = fit_indexer(train)
    vec = assembler()
    fitted = MODELS[model_name]().fit(vec.transform(index_categories(train, indexer)))
    predictions = fitted.transform(vec.transform(index_categories(test, indexer)))
    return scored(predictions, ["loan_id", LABEL])


def decision_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a depth-5 gini tree on the training loans; score the test loans."""
    return _fit_and_score(labelled_split(spark, data_dir), "decision_tree")


def logistic_regression_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit L2 logistic regression on the training loans; score the test loans."""
    return _fit_and_score(labelled_split(spark, data_dir), "logistic_regression")


def random_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 50-tree random forest on the training loans; score the test loans."""
    return _fit_and_score(labelled_split(spark, data_dir), "random_forest")


def encoded_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(training, test) loans with their label and 39-value ``features`` vector."""
    split = labelled_split(spark, data_dir)
    train_rows = split.where(F.col("is_train"))
    indexer = fit_indexer(train_rows)
    vec = assembler()
    train, test = (vec.transform(index_categories(rows, indexer)).select("loan_id", LABEL, "features")
                   for rows in (train_rows, split.where(~F.col("is_train"))))
    return cut_lineage(few_partitions(train)), test


def holdout_card(preds: DataFrame, keys: tuple[str, ...] = ("model",)) -> DataFrame:
    """Confusion counts, precision, recall, F1, accuracy and AUC of scored test loans per key."""
    keys = list(keys)
    conf = preds.groupBy(*keys).agg(F.count(F.lit(1)).alias("test_rows"), *M.confusion_aggs())
    card = conf.select(*keys, "test_rows", "tp", "fp", "fn", "tn", *M.precision_recall_f1(),
                       ((F.col("tp") + F.col("tn")) / F.col("test_rows")).alias("accuracy"))
    return card.join(M.roc_auc(preds, keys).select(*keys, "auc"), keys, "left")


def default_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all three classifiers on one split and compare their hold-out metrics.

    Test predictions of the three models are unioned and evaluated together:
    one grouped aggregate for the confusion counts and one distributed AUC.
    """
    train, test = encoded_split(spark, data_dir)
    return holdout_card(cut_lineage(compare_models(train, test)))


def publish_model_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the three classifiers and write their scores of the test loans.

    The scores become ``<out>/loan_scores.parquet``, so the evaluation jobs run on
    ``<out>`` as their data folder.
    """
    out = job_output_dir(spark, "publish_model_scores", out_dir)
    train, test = encoded_split(spark, data_dir)
    scores = compare_models(train, test).select(
        "loan_id", "model", LABEL, "prediction", "probability", "raw_score",
        F.current_timestamp().alias("scored_at"))
    return materialize(scores, f"{out}/loan_scores.parquet")


def newly_landed_model(spark: SparkSession, data_dir: str) -> tuple[
        LogisticRegressionModel, DataFrame, Callable[[DataFrame], DataFrame]]:
    """Logistic regression fitted on all labelled loans.

    Returns the model, its training loans, and a function that adds the ``features`` vector to
    decoded loans.
    """
    train = cut_lineage(prepared_loans(spark, data_dir).where(F.col(LABEL).isin(0, 1)))
    indexer = fit_indexer(train)
    vec = assembler()

    def encode(rows: DataFrame) -> DataFrame:
        return vec.transform(index_categories(rows, indexer))

    return MODELS["logistic_regression"]().fit(encode(train)), train, encode


def score_new_loans(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score loans of newly landed CSV lines with logistic regression fitted on all labelled loans.

    Lines are parsed and quarantined exactly as the typed loader does; the
    scores (``file_name, line_no, loan_id, probability, prediction``) are
    written to ``<out>/scores``.
    """
    out = job_output_dir(spark, "score_new_loans", out_dir)
    fitted, _, encode = newly_landed_model(spark, data_dir)
    parsed = materialize(parsed_lines(spark, data_dir), f"{out}/classified")
    parsed.where(F.col("kind") == "bad").select("file_name", "line_no", "value", "reason") \
        .write.mode("errorifexists").parquet(f"{out}/quarantine")
    new_rows = model_rows(good_lines(parsed), keep=("file_name", "line_no"))
    scores = scored(fitted.transform(encode(new_rows)), ["file_name", "line_no", "loan_id"])
    return materialize(scores, f"{out}/scores")


def default_risk_reasons(spark: SparkSession, data_dir: str, most: int = 3) -> DataFrame:
    """The main reasons why a newly landed loan is predicted to default, for explaining the decision.

    An input's contribution is what it adds to the log-odds of default compared with an
    average training loan: its weight times the distance from the mean.  Each loan that
    ``score_new_loans`` rates above 0.5 gets its largest contributions above 0, ties by name.
    """
    fitted, train, encode = newly_landed_model(spark, data_dir)
    means = encode(train).select(Summarizer.mean(F.col("features"))).first()[0].tolist()
    lines = model_rows(good_lines(cut_lineage(parsed_lines(spark, data_dir))), keep=("file_name", "line_no"))
    risky = (fitted.transform(encode(lines)).withColumn("x", vector_to_array("features"))
             .where(vector_to_array("probability")[1] > 0.5))
    names = [*MODEL_INPUTS, *CATEGORY_COLUMNS]
    # Ascending order: the largest contribution is the smallest number when negated.
    added = F.array(*[F.struct((-(F.col("x")[i] - mean) * weight).alias("below"), F.lit(name).alias("feature"))
                      for i, (name, mean, weight) in enumerate(zip(names, means, fitted.coefficients.tolist(), strict=True))])
    main = F.slice(F.array_sort(F.filter(added, lambda part: part["below"] < 0)), 1, most)
    return risky.select("file_name", "line_no", "loan_id", F.posexplode(main).alias("at", "part")).select(
        "file_name", "line_no", (F.col("at") + 1).alias("rank"), "loan_id", "part.feature",
        (-F.col("part.below")).alias("contribution"))
