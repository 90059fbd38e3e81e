"""Parquet tables of a data folder, and where jobs put what they write.

A data folder holds one parquet dataset per table, ``<dir>/<table>.parquet``.
Reads are lazy, so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "creditlens.output.dir"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered loan record (repeats included)."""
    return read_table(spark, data_dir, "loan_records")


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model predictions for held-out loans."""
    return read_table(spark, data_dir, "loan_scores")


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan change feed (inserts, updates, deletes)."""
    return read_table(spark, data_dir, "loan_changes")


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment ledger of serviced loans."""
    return read_table(spark, data_dir, "loan_payments")


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text lines of landed loan CSV files."""
    return read_table(spark, data_dir, "loan_csv_lines")


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs.

    ``creditlens.output.dir`` when set, else the cluster's checkpoint folder
    (``spark.checkpoint.dir``), else the session's warehouse folder.  All
    must name storage every executor can reach; a machine-local temporary
    folder would not survive a lost node.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # The warehouse folder is the session's own table storage.
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def job_output_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Folder a job writes into: ``out_dir`` if given, else a fresh run folder.

    A fresh folder per run means a job never has to delete earlier output.
    """
    if out_dir:
        return out_dir.rstrip("/")
    return f"{output_root(spark)}/creditlens/{job}/run-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set from the output root only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{output_root(spark)}/creditlens/checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint in the shared checkpoint folder.

    Partitions keep their number, order and row order, so partition ids seen
    by later steps are stable even if executors are lost and tasks rerun.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
