"""Pieces shared by the jobs: current loans, materialisation and SQL fragments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from creditlens.operators.dedup import current_loans
from creditlens.sources.tables import read_records

# Reference definition of current loans, shared by the SQL that states each
# job's result: per loan_id the delivery with the latest received_at, ties to
# the greater source_file.
CURRENT_LOANS_SQL = """current_loans AS (
  SELECT * EXCLUDE (__rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY loan_id ORDER BY received_at DESC, source_file DESC) AS __rn
    FROM loan_records) t
  WHERE __rn = 1)"""

# Scored rows used by every evaluation: one row per (model, loan_id), the
# latest scored_at, with a 0/1 label and a prediction and probability.
SCORED_ROWS_SQL = """scored AS (
  SELECT * EXCLUDE (__rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY model, loan_id ORDER BY scored_at DESC) AS __rn
    FROM loan_scores) t
  WHERE __rn = 1 AND is_default IN (0, 1)
    AND prediction IS NOT NULL AND probability IS NOT NULL)"""


def loans(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Current loans of ``data_dir``, restricted to ``columns`` when given."""
    return current_loans(read_records(spark, data_dir), columns)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at ``path`` and return the written table.

    Later steps (reports, the caller's own reads) scan the written table
    instead of recomputing the lineage, which also cuts it for recovery.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
