"""Survival curves of groups whose members are watched for different lengths of time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def survival_curve(lives: DataFrame, keys: Sequence[str], duration: str = "duration", event: str = "event",
                   period: str = "month") -> DataFrame:
    """Share of each group without an event after each period (Kaplan-Meier).

    ``lives`` has a row for each member: how many periods it was watched (an INT from 1) and
    whether the watch ended with the event.  Members watched to the end of a period
    count as at risk in it, whatever came later, so unfinished lives don't bias the
    curve.  Returns ``keys``, the period from 1 to the group's longest duration, ``at_risk``,
    ``events`` and ``survival``.

    Lives are counted first; what follows handles a row for each group and period.
    """
    keys = list(keys)
    ended = lives.groupBy(*keys, F.col(duration).alias(period)).agg(
        F.count(F.lit(1)).alias("left"), F.count_if(F.col(event)).alias("events"))
    periods = (ended.groupBy(*keys).agg(F.max(period).alias("last"))
               .select(*keys, F.explode(F.sequence(F.lit(1), "last")).alias(period)))
    counts = (ended.unionByName(periods.withColumns({"left": F.lit(0), "events": F.lit(0)}))
              .groupBy(*keys, period).agg(F.sum("left").alias("left"), F.sum("events").alias("events")))
    later = Window.partitionBy(*keys).orderBy(F.col(period).desc())
    so_far = Window.partitionBy(*keys).orderBy(period)
    at_risk = counts.withColumn("at_risk", F.sum("left").over(later))
    return at_risk.select(*keys, period, "at_risk", "events",
                          F.product(1 - F.col("events") / F.col("at_risk")).over(so_far).alias("survival"))
