"""Risk bins of the model inputs, and the points scorecard built on them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from creditlens.operators.binning import MISSING, monotone_bins
from creditlens.operators.features import assembler
from creditlens.operators.models import logistic_regression
from creditlens.plans.common import materialize
from creditlens.plans.features import DECODED_LOAN_FEATURES_SQL
from creditlens.plans.modeling import TRAIN_TEST_SPLIT_SQL, labelled_split
from creditlens.schema import LABEL, MODEL_INPUTS
from creditlens.sources.tables import cut_lineage, job_output_dir

#: Points that double the odds of not defaulting.
DOUBLING_POINTS = 20

# The level of a group in a monotone fit is the largest of the smallest (or the reverse) mean
# over all runs of groups around it.
MONOTONE_RISK_BINS_SQL = f"""WITH d AS ({DECODED_LOAN_FEATURES_SQL}), t AS ({TRAIN_TEST_SPLIT_SQL}),
w AS (SELECT d.is_default, {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in MODEL_INPUTS)}
      FROM d JOIN t ON d.loan_id = t.loan_id WHERE is_train),
u AS (UNPIVOT w ON {', '.join(MODEL_INPUTS)} INTO NAME feature VALUE value),
r AS (SELECT *, floor(20 * (rank() OVER (PARTITION BY feature ORDER BY value) - 1)
        / count(*) OVER (PARTITION BY feature)) AS g FROM u WHERE value <> -1),
c AS (SELECT feature, g, min(value) AS low, max(value) AS high, count(*) AS loans, sum(is_default) AS defaults
      FROM r GROUP BY feature, g),
m AS (SELECT a.feature, a.g AS a, b.g AS b, sum(c.defaults) / sum(c.loans) AS mean
      FROM c a JOIN c b ON a.feature = b.feature AND a.g <= b.g
      JOIN c ON c.feature = a.feature AND c.g BETWEEN a.g AND b.g GROUP BY ALL),
x AS (SELECT c.feature, c.g, m.a, min(mean) AS least, max(mean) AS most
      FROM c JOIN m ON c.feature = m.feature AND c.g BETWEEN m.a AND m.b GROUP BY ALL),
l AS (SELECT feature, g, max(least) AS rising, min(most) AS falling FROM x GROUP BY feature, g),
k AS (SELECT *, dense_rank() OVER (PARTITION BY feature ORDER BY rising) AS up,
        dense_rank() OVER (PARTITION BY feature ORDER BY falling DESC) AS down FROM l),
n AS (SELECT feature, g, CASE WHEN max(up) OVER (PARTITION BY feature) >= max(down) OVER (PARTITION BY feature)
        THEN up ELSE down END AS bin FROM k),
b AS (SELECT feature, bin, min(low) AS low, max(high) AS high, sum(loans) AS loans, sum(defaults) AS defaults
      FROM n JOIN c USING (feature, g) GROUP BY feature, bin
      UNION ALL SELECT feature, 0, -1, -1, count(*), sum(is_default) FROM u WHERE value = -1 GROUP BY feature)
SELECT feature, CAST(bin AS INTEGER) AS bin, low, high, CAST(loans AS BIGINT) AS loans, CAST(defaults AS BIGINT) AS defaults,
  round(ln((loans - defaults + 0.5) / ((SELECT count(*) - sum(is_default) FROM w) + 0.5))
    - ln((defaults + 0.5) / ((SELECT sum(is_default) FROM w) + 0.5)), 4) AS woe FROM b"""


def _bins_with_woe(train: DataFrame) -> DataFrame:
    """Monotone bins of the 34 inputs with their weight of evidence, positive where defaults are rarer than usual."""
    # Every loan is in one bin of each input, so one input has the totals.
    bins = cut_lineage(monotone_bins(train, MODEL_INPUTS, LABEL))
    totals = bins.where(F.col("feature") == MODEL_INPUTS[0]).agg(F.sum("loans"), F.sum("defaults")).first()
    loans, bad = totals[0] or 0, totals[1] or 0
    woe = (F.ln((F.col("loans") - F.col("defaults") + 0.5) / F.lit(loans - bad + 0.5))
           - F.ln((F.col("defaults") + 0.5) / F.lit(bad + 0.5)))
    return bins.withColumn("woe", woe)


def monotone_risk_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bins of each model input whose default rates only rise or only fall, with weight of evidence.

    Bins are made from the training loans.  Bin 0 holds the loans that lack the input.
    """
    bins = _bins_with_woe(labelled_split(spark, data_dir).where("is_train"))
    return bins.withColumn("woe", F.round("woe", 4))


def _looked_up(feature: str, bins: list[Row], values: list[float]) -> Column:
    """The value of the bin that a loan falls in, 0 where its bin is absent.

    Values between two bins belong to the lower one, those below all bins to the first.
    """
    x, found = F.col(feature), F.lit(0.0)
    for row, value in sorted(zip(bins, values, strict=True), key=lambda pair: pair[0]["bin"]):
        if row["bin"]:
            found = F.lit(value) if row["bin"] == 1 else F.when(x >= row["low"], F.lit(value)).otherwise(found)
    absent = next((value for row, value in zip(bins, values, strict=True) if row["bin"] == 0), 0.0)
    return F.when(x == MISSING, F.lit(absent)).otherwise(found)


def credit_scorecard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Points for each bin of each model input; a loan's score is their sum.

    The weights come from a logistic regression of not defaulting on the weight of evidence,
    fitted on the training loans.  ``DOUBLING_POINTS`` more double the odds.  The scorecard is
    written to ``<out>/scorecard``, the scores of the test loans to ``<out>/scores``.
    """
    out = job_output_dir(spark, "credit_scorecard", out_dir)
    split = labelled_split(spark, data_dir)
    train = split.where("is_train")
    # At most 21 bins for each of the 34 inputs.
    bins = _bins_with_woe(train).collect()
    of = {c: [row for row in bins if row["feature"] == c] for c in MODEL_INPUTS}
    evidence = train.select((1 - F.col(LABEL)).alias("good"), *[
        _looked_up(c, of[c], [row["woe"] for row in of[c]]).alias(c) for c in MODEL_INPUTS])
    fitted = logistic_regression("good").fit(cut_lineage(assembler(MODEL_INPUTS).transform(evidence).select("good", "features")))
    weights = dict(zip(MODEL_INPUTS, fitted.coefficients.tolist(), strict=True))

    def points(row: Row) -> int:
        return math.floor(DOUBLING_POINTS * weights[row["feature"]] * row["woe"] / math.log(2) + 0.5)

    score = sum((_looked_up(c, of[c], [float(points(row)) for row in of[c]]) for c in MODEL_INPUTS), F.lit(0.0))
    split.where("NOT is_train").select("loan_id", LABEL, score.cast("int").alias("score")).write.parquet(f"{out}/scores")
    card = spark.createDataFrame([(r["feature"], r["bin"], r["low"], r["high"], points(r)) for r in bins],
                                 "feature string, bin int, low double, high double, points int")
    return materialize(card, f"{out}/scorecard")
