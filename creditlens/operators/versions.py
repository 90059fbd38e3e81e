"""Join facts with the version of their key that was in force at the time (an as-of join)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.scan import OrderKey, ordered_scan


def join_in_force(facts: DataFrame, versions: DataFrame, key: str, at: str, columns: Sequence[str]) -> DataFrame:
    """Add ``columns`` of the version in force at each fact's time; NULL where none was.

    ``facts`` has ``key`` and the BIGINT time ``at``.  ``versions`` has ``key``, the numbers
    ``version`` (from 1, in the order of ``valid_from``), and the BIGINT times ``valid_from``
    (NULL: since ever) and ``valid_to`` (NULL: still); a version ends just before ``valid_to``.

    Facts and versions are put in one order of time, in which a fact's place tells how
    many versions began before it.  That number is the version to join, so facts are never
    compared with versions that don't match, and a key with very many facts is spread over
    tasks by the ordered scan and by the join.
    """
    events = facts.select(key, F.col(at).alias("__at"), F.lit(0).alias("__starts"),
                          F.struct(*facts.columns).alias("__fact"))
    starts = versions.select(key, F.coalesce("valid_from", F.lit(-(1 << 63))).alias("__at"), F.lit(1).alias("__starts"))
    placed = ordered_scan(events.unionByName(starts, allowMissingColumns=True), [key],
                          [OrderKey("__at"), OrderKey("__starts", descending=True)], sums=["__starts"])
    numbered = placed.where("__starts = 0").select("__fact.*", F.col("cum___starts").cast("int").alias("__version"))
    begun = versions.select(F.col(key).alias("__key"), F.col("version").alias("__number"), "valid_to",
                            F.struct(*columns).alias("__found"))
    same = (F.col(key) == F.col("__key")) & (F.col("__version") == F.col("__number"))
    in_force = F.col("valid_to").isNull() | (F.col("valid_to") > F.col(at))
    return (numbered.join(begun, same, "left").withColumn("__found", F.when(in_force, F.col("__found")))
            .select(*facts.columns, "__found.*"))
