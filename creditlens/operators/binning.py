"""Risk bins: ranges of a model input whose default rates only rise or only fall."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.scan import OrderKey, ordered_scan

#: The value that stands for a missing input.
MISSING = -1
BINS = "feature string, bin int, low double, high double, loans long, defaults long"


def monotone_levels(loans: Sequence[int], defaults: Sequence[int], rising: bool) -> list[int]:
    """Number of each group's level, from 1, once neighbours are merged until default rates rise (or fall).

    Merging whenever two neighbours are out of order or equal gives the steps of the
    monotone function that fits best by least squares (pool adjacent violators).
    Rates are compared as whole numbers, so equal ones are always found equal.
    """
    levels: list[tuple[int, int, int]] = []
    for all_, bad in zip(loans, defaults, strict=True):
        groups = 1
        while levels:
            before_all, before_bad, before_groups = levels[-1]
            gain = bad * before_all - before_bad * all_
            if gain > 0 if rising else gain < 0:
                break
            levels.pop()
            all_, bad, groups = all_ + before_all, bad + before_bad, groups + before_groups
        levels.append((all_, bad, groups))
    return [number for number, (_, _, groups) in enumerate(levels, 1) for _ in range(groups)]


def _merged(groups: pd.DataFrame) -> pd.DataFrame:
    """Bins of one input from its groups, of which there are few."""
    groups = groups.sort_values("low")
    rising, falling = (monotone_levels(groups["loans"].tolist(), groups["defaults"].tolist(), up) for up in (True, False))
    groups["bin"] = rising if rising[-1] >= falling[-1] else falling
    return groups.groupby(["feature", "bin"], as_index=False).agg(
        low=("low", "min"), high=("high", "max"), loans=("loans", "sum"), defaults=("defaults", "sum"))


def monotone_bins(rows: DataFrame, features: Sequence[str], label: str, groups: int = 20) -> DataFrame:
    """Bins of each feature: ``feature``, ``bin``, ``low``, ``high``, ``loans`` and ``defaults``.

    Rows with the value ``MISSING`` form bin 0.  The others are cut at quantiles into as many
    ``groups``, which are merged until default rates strictly rise or strictly fall from
    bin 1 on, whichever leaves more bins (rising on ties).

    Values are counted first, and an ordered scan places them, so no task holds a whole input.
    """
    counts = (rows.select(F.col(label).alias("y"), *[F.col(c).cast("double") for c in features])
              .unpivot(["y"], list(features), "feature", "value").groupBy("feature", "value")
              .agg(F.count(F.lit(1)).alias("loans"), F.count_if(F.col("y") == 1).alias("defaults")))
    missing = F.col("value") == MISSING
    placed = ordered_scan(counts.where(~missing), ["feature"], [OrderKey("value")], sums=["loans"], totals=True,
                          few_groups=True)
    cut = placed.groupBy("feature", F.floor(groups * F.col("cum_loans") / F.col("group_sum_loans")).alias("group")).agg(
        F.min("value").alias("low"), F.max("value").alias("high"), F.sum("loans").alias("loans"),
        F.sum("defaults").alias("defaults"))
    return cut.drop("group").groupBy("feature").applyInPandas(_merged, BINS).unionByName(counts.where(missing).select(
        "feature", F.lit(0).alias("bin"), F.col("value").alias("low"), F.col("value").alias("high"), "loans", "defaults"))
