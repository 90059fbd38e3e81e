"""Applying a change feed of inserts, updates and deletes to a keyed table.

Each insert or update sets every value column, so a key's final state is
decided by its last change alone (by change time, then change id): a delete
removes the row, an insert or update replaces it.  Applying the feed is
therefore a latest-per-key selection over the changes followed by one full
outer join with the base table — no per-key replay, and no task ever holds
all changes of a busy key, because the latest-change window is limited
map-side before its shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.dedup import latest_per_key

APPLIED_OPS = ("insert", "update", "delete")


def distinct_changes(changes: DataFrame, change_id: str = "change_id") -> DataFrame:
    """One row per change id (repeated sends of a change are copies)."""
    return changes.dropDuplicates([change_id])


def last_changes(changes: DataFrame, key: str = "loan_id", as_of: datetime | None = None,
                 time_col: str = "changed_at", change_id: str = "change_id") -> DataFrame:
    """Per key, the last applicable change at or before ``as_of`` (all when None)."""
    c = distinct_changes(changes, change_id).where(F.col("op").isin(*APPLIED_OPS))
    if as_of is not None:
        c = c.where(F.col(time_col) <= F.lit(as_of))
    return latest_per_key(c, [key], [F.col(time_col).desc(), F.col(change_id).desc()])


def apply_changes(base: DataFrame, changes: DataFrame, values: Sequence[str],
                  key: str = "loan_id", as_of: datetime | None = None,
                  change_id: str = "change_id") -> DataFrame:
    """Base rows with the change feed applied: key, ``values``, ``last_change_id``."""
    last = last_changes(changes, key, as_of, change_id=change_id).select(
        key, "op", F.col(change_id).alias("__cid"), *[F.col(v).alias(f"__new_{v}") for v in values])
    b = base.select(key, *values)
    joined = b.join(last, key, "full_outer")
    changed = F.col("__cid").isNotNull()
    out = [F.col(key)]
    for v in values:
        out.append(F.when(changed, F.col(f"__new_{v}")).otherwise(F.col(v)).alias(v))
    out.append(F.col("__cid").alias("last_change_id"))
    return joined.where(~changed | (F.col("op") != "delete")).select(*out)
