"""Classifier metrics as DataFrames: confusion counts, ratios, ROC AUC, lift.

All metrics are grouped aggregations keyed by model (or any other keys), so
three models are evaluated in one pass.  The AUC is exact and distributed:
scores are pre-aggregated to (score, positives, negatives) and the running
count of lower-scored negatives comes from ``ordered_scan``, which stays
parallel even though each model holds a third of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.operators.scan import OrderKey, ordered_scan
from creditlens.sources.tables import cut_lineage


def _ratio(num: Column, den: Column) -> Column:
    """``num / den``, 0.0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def confusion_aggs(label: str = "is_default", prediction: str = "prediction") -> list[Column]:
    y, p = F.col(label), F.col(prediction)
    return [
        F.count_if((y == 1) & (p == 1.0)).alias("tp"),
        F.count_if((y == 0) & (p == 1.0)).alias("fp"),
        F.count_if((y == 1) & (p == 0.0)).alias("fn"),
        F.count_if((y == 0) & (p == 0.0)).alias("tn"),
    ]


def confusion(df: DataFrame, keys: Sequence[str] = ("model",), label: str = "is_default",
              prediction: str = "prediction") -> DataFrame:
    """``tp, fp, fn, tn`` per key; predictions other than 0.0 and 1.0 count in none."""
    return df.groupBy(*keys).agg(*confusion_aggs(label, prediction))


def precision_recall_f1() -> list[Column]:
    """Positive-class precision, recall and F1 from confusion columns; 0.0 if undefined."""
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    f1 = _ratio(F.lit(2.0) * precision * recall, precision + recall)
    return [precision.alias("precision"), recall.alias("recall"), f1.alias("f1")]


def binary_metrics(df: DataFrame, keys: Sequence[str] = ("model",), label: str = "is_default",
                   prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 for class 1 and accuracy per key."""
    agg = df.groupBy(*keys).agg(
        *confusion_aggs(label, prediction),
        F.count_if(F.col(prediction) == F.col(label)).alias("__hit"),
        F.count(F.lit(1)).alias("__rows"))
    return agg.select(*keys, *precision_recall_f1(),
                      F.try_divide(F.col("__hit"), F.col("__rows")).alias("accuracy"))


def score_counts(df: DataFrame, keys: Sequence[str], label: str, score: str) -> DataFrame:
    """Positives and negatives per (keys, score); rows with a NULL score are dropped."""
    return (df.where(F.col(score).isNotNull())
            .groupBy(*keys, score)
            .agg(F.count_if(F.col(label) == 1).alias("pos"),
                 F.count_if(F.col(label) == 0).alias("neg")))


def auc_from_counts(counts: DataFrame, keys: Sequence[str], score: str,
                    num_partitions: int | None = None) -> DataFrame:
    """Exact tie-aware ROC AUC from (keys, score, pos, neg) rows.

    ``auc = sum(pos * (below + neg / 2)) / (P * N)``, ``below`` being the
    negatives with a lower score; NULL when P or N is 0.
    """
    scanned = ordered_scan(counts, keys, [OrderKey(score)], sums=["neg"],
                           num_partitions=num_partitions)
    return (scanned.groupBy(*keys)
            .agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                 F.sum(F.col("pos") * (F.col("cum_neg") + F.col("neg") / F.lit(2.0))).alias("__area"))
            .select(*keys, "positives", "negatives",
                    F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                           F.col("__area") / (F.col("positives").cast("double")
                                              * F.col("negatives"))).alias("auc")))


def roc_auc(df: DataFrame, keys: Sequence[str] = ("model",), label: str = "is_default",
            score: str = "probability", num_partitions: int | None = None) -> DataFrame:
    """Exact ROC AUC of ``score`` against a 0/1 ``label`` per key."""
    return auc_from_counts(score_counts(df, keys, label, score), keys, score, num_partitions)


def auc_intervals(scores: DataFrame, model: str = "model", key: str = "loan_id", label: str = "is_default",
                  score: str = "probability") -> DataFrame:
    """Confidence intervals (95%) for each model's ROC AUC and for the difference of each two.

    ``scores`` has one row per model and ``key`` with a 0/1 label and a score.  DeLong's method:
    every positive is placed among the negatives (the share of them with a lower score,
    ties half) and every negative among the positives.  The spread of these places gives
    the error of the AUC.  Two models are compared on the rows that both scored with one
    label; the spread of the differences then takes into account that they agree on
    many rows.

    Returns ``model``, ``other_model`` (NULL for a single one), ``loans``, ``estimate``, ``std_error``,
    ``lower`` and ``upper``.  The estimate is NULL without positives or negatives, the rest also with
    only one of either.
    """
    rows = cut_lineage(scores.where(F.col(label).isin(0, 1) & ~F.isnan(score)).select(
        F.col(model).alias("model"), F.col(key).alias("key"), (F.col(label) == 1).alias("y"), F.col(score).alias("score")))
    names = rows.agg(F.array_sort(F.collect_set("model")).alias("names"))
    contests = names.select("names", F.posexplode("names").alias("at", "model")).select("model", F.explode(F.concat(
        F.array(F.lit(None).cast("string")), F.slice("names", F.col("at") + 2, F.size("names")))).alias("other_model"))

    # Each row on its own, and beside the other models' rows for the same key.
    others = rows.select(F.col("model").alias("other_model"), "key", "y", F.col("score").alias("other_score"))
    two = rows.join(others, ["key", "y"]).where("model < other_model")
    one = rows.withColumns({"other_model": F.lit(None).cast("string"), "other_score": F.lit(None).cast("double")})
    sides = F.filter(F.array(F.struct(F.lit(1).alias("sign"), "score"),
                             F.struct(F.lit(-1).alias("sign"), F.col("other_score").alias("score"))),
                     lambda side: side["score"].isNotNull())
    entries = one.unionByName(two).select("model", "other_model", "key", "y", F.explode(sides).alias("side")).select(
        "model", "other_model", "key", "y", "side.*")

    side = ["model", "other_model", "sign"]
    counts = entries.groupBy(*side, "score").agg(F.count_if("y").alias("pos"), F.count_if(~F.col("y")).alias("neg"))
    placed = ordered_scan(counts, side, [OrderKey("score")], sums=["pos", "neg"], totals=True, few_groups=True).select(
        *[F.col(c).alias(f"placed_{c}") for c in [*side, "score"]],
        F.try_divide(F.col("cum_neg") + F.col("neg") / 2, F.col("group_sum_neg")).alias("above"),
        F.try_divide(F.col("group_sum_pos") - F.col("cum_pos") - F.col("pos") / 2, F.col("group_sum_pos")).alias("below"))
    same = [F.col(c).eqNullSafe(F.col(f"placed_{c}")) for c in [*side, "score"]]
    place = F.col("sign") * F.when(F.col("y"), F.col("above")).otherwise(F.col("below"))
    per_key = entries.join(placed, same).groupBy("model", "other_model", "key", "y").agg(F.sum(place).alias("place"))

    positive, negative = (F.when(F.col("y") == y, F.col("place")) for y in (True, False))
    spread = per_key.groupBy(F.col("model").alias("m"), F.col("other_model").alias("o")).agg(
        F.count(F.lit(1)).alias("loans"), F.avg(positive).alias("estimate"),
        F.sqrt(F.var_samp(positive) / F.count_if("y") + F.var_samp(negative) / F.count_if(~F.col("y"))).alias("std_error"))
    margin = 1.96 * F.col("std_error")
    return contests.join(spread, F.col("model").eqNullSafe(F.col("m")) & F.col("other_model").eqNullSafe(F.col("o")),
                         "left").select(
        "model", "other_model", F.coalesce("loans", F.lit(0)).cast("long").alias("loans"), "estimate", "std_error",
        (F.col("estimate") - margin).alias("lower"), (F.col("estimate") + margin).alias("upper"))


def binned_roc_auc(df: DataFrame, keys: Sequence[str] = ("model",), label: str = "is_default",
                   score: str = "raw_score", num_bins: int = 1000) -> DataFrame:
    """ROC AUC from at most about ``num_bins`` thresholds per key.

    Distinct scores are taken in descending order and consecutive runs of
    ``ceil(distinct / num_bins)`` of them form one threshold, so there are
    never more than ``num_bins`` thresholds.  With no more distinct scores
    than bins the result is exact.
    """
    keys = list(keys)
    counts = score_counts(df, keys, label, score)
    scanned = ordered_scan(counts, keys, [OrderKey(score, descending=True)], totals=True,
                           few_groups=True)
    # group_rows of the scan over (score, counts) rows is the number of distinct scores.
    grouping = F.greatest(F.lit(1), F.ceil(F.col("group_rows") / F.lit(num_bins)))
    binned = (scanned
              .withColumn("__bin", F.floor((F.col("seq") - 1) / grouping))
              .groupBy(*keys, "__bin")
              .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    # Higher bin number = lower score; a bin's "below" are negatives in later bins.
    w = Window.partitionBy(*keys).orderBy(F.col("__bin").desc())
    below = F.coalesce(F.sum("neg").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (binned.withColumn("__below", below)
            .groupBy(*keys)
            .agg(F.sum("pos").alias("__p"), F.sum("neg").alias("__n"),
                 F.sum(F.col("pos") * (F.col("__below") + F.col("neg") / F.lit(2.0))).alias("__a"))
            .select(*keys, F.when((F.col("__p") > 0) & (F.col("__n") > 0),
                                  F.col("__a") / (F.col("__p").cast("double") * F.col("__n")))
                    .alias("auc")))


def threshold_counts(df: DataFrame, thresholds: Sequence[float], keys: Sequence[str] = ("model",),
                     label: str = "is_default", score: str = "probability") -> DataFrame:
    """Confusion counts at each threshold (predicted 1 when ``score >= t``).

    Each row is placed once, by how many thresholds it reaches; per-threshold
    counts then come from running sums over that small table.
    """
    keys = list(keys)
    ts = sorted(float(t) for t in thresholds)
    arr = F.array(*[F.lit(t) for t in ts])
    reached = F.size(F.filter(arr, lambda t: t <= F.col(score)))
    per_level = (df.groupBy(*keys, reached.alias("__k"))
                 .agg(F.count_if(F.col(label) == 1).alias("__pos"),
                      F.count_if(F.col(label) == 0).alias("__neg")))
    spark = df.sparkSession
    levels = spark.createDataFrame([(i + 1, t) for i, t in enumerate(ts)],
                                   "__level INT, threshold DOUBLE")
    # A row reaching k thresholds is predicted 1 at levels 1..k.
    crossed = per_level.crossJoin(F.broadcast(levels))
    hit = F.col("__k") >= F.col("__level")
    return (crossed.groupBy(*keys, "threshold")
            .agg(F.sum(F.when(hit, F.col("__pos")).otherwise(0)).alias("tp"),
                 F.sum(F.when(hit, F.col("__neg")).otherwise(0)).alias("fp"),
                 F.sum(F.when(~hit, F.col("__pos")).otherwise(0)).alias("fn"),
                 F.sum(F.when(~hit, F.col("__neg")).otherwise(0)).alias("tn")))


def lift_by_decile(df: DataFrame, keys: Sequence[str] = ("model",), label: str = "is_default",
                   score: str = "probability", tiebreak: str = "loan_id",
                   num_partitions: int | None = None) -> DataFrame:
    """Deciles of rows ranked by ``score`` descending (ties by ``tiebreak``): rates and lift."""
    keys = list(keys)
    staged = df.select(*keys, label, score, tiebreak,
                       (F.col(label) == 1).cast("double").alias("__y"))
    ranked = ordered_scan(staged, keys, [OrderKey(score, descending=True), OrderKey(tiebreak)],
                          sums=["__y"], num_partitions=num_partitions, totals=True,
                          few_groups=True)
    deciles = (ranked
               .withColumn("__rate", F.col("group_sum___y") / F.col("group_rows"))
               .withColumn("decile", (F.floor(F.lit(10) * (F.col("seq") - 1) / F.col("group_rows"))
                                      + 1).cast("int"))
               .groupBy(*keys, "decile", "__rate")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(F.col(label) == 1).alias("defaults"),
                    F.min(score).alias("min_probability"),
                    F.max(score).alias("max_probability")))
    rate = F.col("defaults") / F.col("rows")
    return deciles.select(*keys, "decile", "rows", "defaults", rate.alias("default_rate"),
                          F.when(F.col("__rate") != 0, rate / F.col("__rate")).alias("lift"),
                          "min_probability", "max_probability")


def calibration(df: DataFrame, keys: Sequence[str] = ("model",), label: str = "is_default",
                score: str = "probability", bins: int = 10) -> DataFrame:
    """Mean predicted against observed rate in ``bins`` equal-width probability bins."""
    b = F.least(F.floor(F.col(score) * F.lit(bins)), F.lit(bins - 1)).cast("int")
    return (df.groupBy(*keys, b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg(score).alias("mean_probability"),
                 F.avg((F.col(label) == 1).cast("double")).alias("observed_rate")))


def binned_threshold_count(df: DataFrame, keys: Sequence[str] = ("model",),
                           score: str = "raw_score", num_bins: int = 1000) -> DataFrame:
    """Number of thresholds ``binned_roc_auc`` uses per key (at most ``num_bins``)."""
    distinct = df.where(F.col(score).isNotNull()).groupBy(*keys, score).count() \
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("__d"))
    grouping = F.greatest(F.lit(1), F.ceil(F.col("__d") / F.lit(num_bins)))
    return distinct.select(*keys, F.ceil(F.col("__d") / grouping).cast("bigint").alias("thresholds"))
