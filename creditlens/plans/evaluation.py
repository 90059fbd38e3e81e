"""Evaluation of stored model scores: confusion counts, metrics, AUC, lift,
calibration and threshold sweeps, each for all models in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import metrics as M
from creditlens.operators.dedup import latest_per_key
from creditlens.plans.common import CURRENT_LOANS_SQL, SCORED_ROWS_SQL, loans
from creditlens.sources.tables import cut_lineage, read_scores


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One score per (model, loan_id): the latest ``scored_at``; copies collapse."""
    return latest_per_key(read_scores(spark, data_dir), ["model", "loan_id"],
                          [F.col("scored_at").desc()])


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest scores with a 0/1 label and both a prediction and a probability."""
    s = latest_scores(spark, data_dir)
    return s.where(F.col("is_default").isin(0, 1) & F.col("prediction").isNotNull()
                   & F.col("probability").isNotNull())


CONFUSION_COUNTS_SQL = f"""WITH {SCORED_ROWS_SQL}
SELECT model,
  count(*) FILTER (WHERE is_default = 1 AND prediction = 1.0) AS tp,
  count(*) FILTER (WHERE is_default = 0 AND prediction = 1.0) AS fp,
  count(*) FILTER (WHERE is_default = 1 AND prediction = 0.0) AS fn,
  count(*) FILTER (WHERE is_default = 0 AND prediction = 0.0) AS tn
FROM scored GROUP BY model"""


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts per model."""
    return M.confusion(scored_rows(spark, data_dir))


BINARY_METRICS_SQL = f"""WITH {SCORED_ROWS_SQL},
c AS (SELECT model,
  count(*) FILTER (WHERE is_default = 1 AND prediction = 1.0) AS tp,
  count(*) FILTER (WHERE is_default = 0 AND prediction = 1.0) AS fp,
  count(*) FILTER (WHERE is_default = 1 AND prediction = 0.0) AS fn,
  count(*) FILTER (WHERE prediction = is_default) AS hit, count(*) AS n
  FROM scored GROUP BY model),
r AS (SELECT model, hit, n,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT model, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
  hit / n AS accuracy FROM r"""


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class precision, recall, F1 and accuracy per model."""
    return M.binary_metrics(scored_rows(spark, data_dir))


def _auc_sql(rows_cte: str, score: str) -> str:
    return f"""WITH {rows_cte},
g AS (SELECT model, {score} AS s, count(*) FILTER (WHERE is_default = 1) AS pos,
             count(*) FILTER (WHERE is_default = 0) AS neg FROM scored GROUP BY model, {score}),
b AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model ORDER BY s
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT model, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0
       THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM b GROUP BY model"""


ROC_AUC_SQL = _auc_sql(SCORED_ROWS_SQL, "probability")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact tie-aware ROC AUC of each model's probability."""
    return M.roc_auc(scored_rows(spark, data_dir))


# Places by comparing all pairs of a defaulted and another loan.
MODEL_AUC_COMPARISON_SQL = f"""WITH {SCORED_ROWS_SQL},
s AS (SELECT model, loan_id, is_default, probability AS p FROM scored WHERE NOT isnan(probability)),
names AS (SELECT DISTINCT model FROM s),
c AS (SELECT model, NULL AS other_model FROM names
      UNION ALL SELECT a.model, b.model FROM names a JOIN names b ON a.model < b.model),
e AS (SELECT model, NULL AS other_model, loan_id, is_default, p, NULL AS q FROM s
      UNION ALL SELECT a.model, b.model, a.loan_id, a.is_default, a.p, b.p
      FROM s a JOIN s b ON a.loan_id = b.loan_id AND a.is_default = b.is_default AND a.model < b.model),
w AS (SELECT d.model, d.other_model, d.loan_id AS d_id, n.loan_id AS n_id,
        (CASE WHEN n.p < d.p THEN 1 WHEN n.p = d.p THEN 0.5 ELSE 0 END)
        - (CASE WHEN d.q IS NULL THEN 0 WHEN n.q < d.q THEN 1 WHEN n.q = d.q THEN 0.5 ELSE 0 END) AS won
      FROM e d JOIN e n ON d.model = n.model AND d.other_model IS NOT DISTINCT FROM n.other_model
        AND d.is_default = 1 AND n.is_default = 0),
v AS (SELECT model, other_model, avg(place) AS estimate, var_samp(place) / count(*) AS spread
      FROM (SELECT model, other_model, avg(won) AS place FROM w GROUP BY model, other_model, d_id) GROUP BY ALL),
u AS (SELECT model, other_model, var_samp(place) / count(*) AS spread
      FROM (SELECT model, other_model, avg(won) AS place FROM w GROUP BY model, other_model, n_id) GROUP BY ALL),
k AS (SELECT model, other_model, count(*) AS loans FROM e GROUP BY ALL)
SELECT c.model, c.other_model, coalesce(loans, 0) AS loans, estimate, sqrt(v.spread + u.spread) AS std_error,
  estimate - 1.96 * sqrt(v.spread + u.spread) AS lower, estimate + 1.96 * sqrt(v.spread + u.spread) AS upper
FROM c LEFT JOIN k ON c.model = k.model AND c.other_model IS NOT DISTINCT FROM k.other_model
LEFT JOIN v ON c.model = v.model AND c.other_model IS NOT DISTINCT FROM v.other_model
LEFT JOIN u ON c.model = u.model AND c.other_model IS NOT DISTINCT FROM u.other_model"""


def model_auc_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is one model really better?  Intervals for each model's AUC and for each two models' difference.

    A difference whose interval from ``lower`` to ``upper`` leaves out 0 is unlikely to be chance.
    """
    return M.auc_intervals(scored_rows(spark, data_dir))


RAW_SCORED_ROWS_SQL = """scored AS (
  SELECT * EXCLUDE (__rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY model, loan_id ORDER BY scored_at DESC) AS __rn
    FROM loan_scores) t
  WHERE __rn = 1 AND is_default IN (0, 1) AND raw_score IS NOT NULL)"""

# Exact AUC by raw score; the binned AUC must stay within 1% of it.
EXACT_RAW_SCORE_AUC_SQL = _auc_sql(RAW_SCORED_ROWS_SQL, "raw_score")


def roc_auc_binned(spark: SparkSession, data_dir: str, num_bins: int = 1000) -> DataFrame:
    """ROC AUC of each model's raw score from at most ``num_bins`` thresholds."""
    s = latest_scores(spark, data_dir)
    rows = s.where(F.col("is_default").isin(0, 1) & F.col("raw_score").isNotNull())
    return M.binned_roc_auc(rows, score="raw_score", num_bins=num_bins)


MODEL_SCORECARD_SQL = f"""WITH {SCORED_ROWS_SQL},
c AS (SELECT model, count(*) AS rows,
  count(*) FILTER (WHERE is_default = 1 AND prediction = 1.0) AS tp,
  count(*) FILTER (WHERE is_default = 0 AND prediction = 1.0) AS fp,
  count(*) FILTER (WHERE is_default = 1 AND prediction = 0.0) AS fn,
  count(*) FILTER (WHERE is_default = 0 AND prediction = 0.0) AS tn FROM scored GROUP BY model),
r AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c),
a AS ({ROC_AUC_SQL.replace('WITH ' + SCORED_ROWS_SQL + ',', 'WITH ')})
SELECT r.model, rows, tp, fp, fn, tn, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
  (tp + tn) / rows AS accuracy, a.auc
FROM r JOIN a ON r.model = a.model"""


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per model: rows, confusion counts, precision, recall, F1, accuracy, AUC.

    The deduplicated score rows (four narrow columns) are checkpointed once;
    the confusion counts and the AUC both read them.
    """
    rows = cut_lineage(scored_rows(spark, data_dir)
                       .select("model", "loan_id", "is_default", "prediction", "probability"))
    conf = (rows.groupBy("model")
            .agg(F.count(F.lit(1)).alias("rows"), *M.confusion_aggs()))
    card = conf.select("model", "rows", "tp", "fp", "fn", "tn", *M.precision_recall_f1(),
                       ((F.col("tp") + F.col("tn")) / F.col("rows")).alias("accuracy"))
    auc = M.roc_auc(rows).select("model", "auc")
    return card.join(auc, "model", "left")


# Probability thresholds 0.05, 0.10, ..., 0.95.
SWEEP_THRESHOLDS = [k / 20 for k in range(1, 20)]

THRESHOLD_SWEEP_SQL = f"""WITH {SCORED_ROWS_SQL},
t AS (SELECT k / 20.0 AS threshold FROM range(1, 20) r(k)),
c AS (SELECT model, threshold,
  count(*) FILTER (WHERE is_default = 1 AND probability >= threshold) AS tp,
  count(*) FILTER (WHERE is_default = 0 AND probability >= threshold) AS fp,
  count(*) FILTER (WHERE is_default = 1 AND probability < threshold) AS fn,
  count(*) FILTER (WHERE is_default = 0 AND probability < threshold) AS tn
  FROM scored CROSS JOIN t GROUP BY model, threshold)
SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of each model at thresholds 0.05 to 0.95."""
    counts = M.threshold_counts(scored_rows(spark, data_dir), SWEEP_THRESHOLDS)
    prf = M.precision_recall_f1()
    return counts.select("model", "threshold", F.col("tp").cast("bigint").alias("tp"),
                         F.col("fp").cast("bigint").alias("fp"),
                         F.col("fn").cast("bigint").alias("fn"),
                         F.col("tn").cast("bigint").alias("tn"), prf[0], prf[1])


LIFT_BY_DECILE_SQL = f"""WITH {SCORED_ROWS_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY probability DESC, loan_id) AS rk,
      count(*) OVER (PARTITION BY model) AS n,
      avg(CASE WHEN is_default = 1 THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY model) AS rate FROM scored),
d AS (SELECT model, CAST(floor(10 * (rk - 1) / n) + 1 AS INTEGER) AS decile, rate, count(*) AS rows,
      count(*) FILTER (WHERE is_default = 1) AS defaults,
      min(probability) AS min_probability, max(probability) AS max_probability
      FROM r GROUP BY ALL)
SELECT model, decile, rows, defaults, defaults / rows AS default_rate,
  CASE WHEN rate <> 0 THEN (defaults / rows) / rate END AS lift, min_probability, max_probability
FROM d"""


def lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate and lift per model and score decile (rank by probability, ties by loan_id)."""
    return M.lift_by_decile(scored_rows(spark, data_dir))


CALIBRATION_BINS_SQL = f"""WITH {SCORED_ROWS_SQL}
SELECT model, CAST(least(floor(probability * 10), 9) AS INTEGER) AS bin, count(*) AS rows,
  avg(probability) AS mean_probability,
  avg(CASE WHEN is_default = 1 THEN 1.0 ELSE 0.0 END) AS observed_rate
FROM scored GROUP BY ALL"""


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted probability against the observed default rate in ten bins."""
    return M.calibration(scored_rows(spark, data_dir))


METRICS_BY_INDUSTRY_SQL = f"""WITH {SCORED_ROWS_SQL}, {CURRENT_LOANS_SQL},
c AS (SELECT s.model, l.industry, count(*) AS rows,
  count(*) FILTER (WHERE s.is_default = 1 AND prediction = 1.0) AS tp,
  count(*) FILTER (WHERE s.is_default = 0 AND prediction = 1.0) AS fp,
  count(*) FILTER (WHERE s.is_default = 1 AND prediction = 0.0) AS fn,
  count(*) FILTER (WHERE s.is_default = 0 AND prediction = 0.0) AS tn
  FROM scored s JOIN current_loans l ON s.loan_id = l.loan_id GROUP BY ALL)
SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c"""


def metrics_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's confusion counts, precision and recall within each industry."""
    rows = scored_rows(spark, data_dir).select("model", "loan_id", "is_default", "prediction")
    ind = loans(spark, data_dir, ["industry"])
    joined = rows.join(ind, "loan_id")
    conf = joined.groupBy("model", "industry").agg(F.count(F.lit(1)).alias("rows"),
                                                  *M.confusion_aggs())
    prf = M.precision_recall_f1()
    return conf.select("model", "industry", "rows", "tp", "fp", "fn", "tn", prf[0], prf[1])


SCORE_DRIFT_BY_MONTH_SQL = f"""WITH {SCORED_ROWS_SQL},
m AS (SELECT *, strftime(CAST(scored_at AT TIME ZONE 'UTC' AS DATE), '%Y-%m') AS score_month FROM scored),
g AS (SELECT model, score_month, probability AS s,
        count(*) FILTER (WHERE is_default = 1) AS pos, count(*) FILTER (WHERE is_default = 0) AS neg
      FROM m GROUP BY ALL),
b AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model, score_month ORDER BY s
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g),
a AS (SELECT model, score_month,
        CASE WHEN sum(pos) > 0 AND sum(neg) > 0
             THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
      FROM b GROUP BY ALL),
r AS (SELECT model, score_month, count(*) AS rows, avg(probability) AS mean_probability,
        avg(CASE WHEN is_default = 1 THEN 1.0 ELSE 0.0 END) AS default_rate FROM m GROUP BY ALL)
SELECT r.model, r.score_month, rows, mean_probability, default_rate, auc
FROM r JOIN a ON r.model = a.model AND r.score_month = a.score_month"""


def score_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and UTC month of scoring: rows, mean probability, default rate and AUC.

    Watching these month by month shows a model drifting: predicted and
    observed rates parting, or ranking power (AUC) falling.  The month is
    taken from the epoch day, so it does not depend on the session time zone.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("scored_at")) / 86400).cast("int"))
    rows = cut_lineage(scored_rows(spark, data_dir)
                       .select("model", F.date_format(day, "yyyy-MM").alias("score_month"),
                               "is_default", "probability"))
    keys = ["model", "score_month"]
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("probability").alias("mean_probability"),
        F.avg((F.col("is_default") == 1).cast("double")).alias("default_rate"))
    auc = M.roc_auc(rows, keys=keys).select(*keys, "auc")
    return stats.join(auc, keys, "left").select(*keys, "rows", "mean_probability",
                                                "default_rate", "auc")
