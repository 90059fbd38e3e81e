"""Streaming jobs over landed CSV lines: incremental typed ingest, and
scoring of each new loan as it lands.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators.dedup import latest_per_key
from creditlens.operators.features import assembler, fit_indexer, index_categories
from creditlens.operators.models import MODELS, scored
from creditlens.plans.modeling import model_rows, prepared_loans
from creditlens.schema import LABEL, LOAN_COLUMNS
from creditlens.sources.csv_lines import bad_lines, good_lines, parse_loan_lines
from creditlens.sources.tables import cut_lineage
from creditlens.streaming.common import (
    PartedTable,
    VersionedTable,
    fold_log,
    run_available,
    stream_dirs,
    table_stream,
)


def _newest_line(df: DataFrame) -> DataFrame:
    return latest_per_key(df, ["loan_id"], [F.col("file_name").desc(), F.col("line_no").desc()])


def incremental_loan_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            checkpoint_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed lines into a typed loan table keyed by loan_id.

    Each micro-batch parses its lines once into a written table (as the
    batch loader does), appends its bad lines to the quarantine and its
    newest good line per loan to the loan log — each folder written once per
    batch id, so a restart replays at most the unfinished batch and never
    applies a line twice.  The loan table keeps, per loan, the good line
    with the greatest (file_name, line_no).  It is resolved from the log
    (merge-on-read, so a batch never rewrites the table): each run folds only
    the new log folders into ``<out>/loans`` (which keeps ``file_name`` and
    ``line_no``) and rewrites only the parts that hold one of their loans.
    """
    out, ck = stream_dirs(spark, "incremental_loan_ingest", out_dir, checkpoint_dir)
    classified = VersionedTable(spark, f"{out}/classified")
    quarantine = VersionedTable(spark, f"{out}/quarantine")
    log = VersionedTable(spark, f"{out}/loan_log")
    stream = table_stream(spark, data_dir, "loan_csv_lines", max_files_per_trigger)

    def commit(batch: DataFrame, batch_id: int) -> None:
        parsed = classified.write(parse_loan_lines(batch), batch_id)
        quarantine.write(bad_lines(parsed), batch_id)
        log.write(_newest_line(good_lines(parsed)), batch_id)

    run_available(stream.writeStream.foreachBatch(commit), ck)
    empty = good_lines(parse_loan_lines(spark.createDataFrame(
        [], "file_name STRING, line_no INT, value STRING")))
    table = fold_log(log, PartedTable(spark, f"{out}/loans", "loan_id"), _newest_line, empty.schema)
    return table.select(*LOAN_COLUMNS)


def _scoring_model(spark: SparkSession, data_dir: str, root: str) -> tuple[Transformer, Transformer]:
    """Category indexer and logistic model saved under ``root``; fitted and saved there at first.

    They are fitted on all labelled current loans.  Where they were saved is noted
    last, so a fit that was cut off is never loaded.
    """
    saved = VersionedTable(spark, root)
    noted = saved.read()
    if noted is None:
        train = cut_lineage(prepared_loans(spark, data_dir).where(F.col(LABEL).isin(0, 1)))
        indexer = fit_indexer(train)
        model = MODELS["logistic_regression"]().fit(assembler().transform(index_categories(train, indexer)))
        folder = f"{root}/fitted-{uuid.uuid4().hex[:8]}"
        PipelineModel([indexer, model]).save(folder)
        noted = saved.write(spark.createDataFrame([(folder,)], "path STRING").coalesce(1), 0)
    indexer, model = PipelineModel.load(noted.first()["path"]).stages
    return indexer, model


def streaming_default_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              checkpoint_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Score each newly landed loan line for default risk as it arrives.

    A logistic model is fitted in batch on all labelled current loans when the
    job first starts and saved in ``<out>/model``; a restart loads it, so all
    scores come from the same model.  Every batch's lines are parsed once into a written
    table, bad lines are quarantined, and the scores of the good lines
    (``file_name, line_no, loan_id, probability, prediction``) are appended
    as that batch's folder of the scores log, written once per batch id.
    """
    out, ck = stream_dirs(spark, "streaming_default_scoring", out_dir, checkpoint_dir)
    indexer, fitted = _scoring_model(spark, data_dir, f"{out}/model")
    vec = assembler()
    classified = VersionedTable(spark, f"{out}/classified")
    quarantine = VersionedTable(spark, f"{out}/quarantine")
    log = VersionedTable(spark, f"{out}/scores")
    stream = table_stream(spark, data_dir, "loan_csv_lines", max_files_per_trigger)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = classified.write(parse_loan_lines(batch), batch_id)
        quarantine.write(bad_lines(parsed), batch_id)
        rows = model_rows(good_lines(parsed), keep=("file_name", "line_no"))
        predictions = fitted.transform(vec.transform(index_categories(rows, indexer)))
        log.write(scored(predictions, ["file_name", "line_no", "loan_id"]), batch_id)

    run_available(stream.writeStream.foreachBatch(score_batch), ck)
    schema = "file_name STRING, line_no INT, loan_id BIGINT, probability DOUBLE, prediction DOUBLE"
    return log.read_all(schema=spark.createDataFrame([], schema).schema)


def newest_good_lines(parsed: DataFrame) -> DataFrame:
    """Batch form of the ingest result: per loan the good line with the greatest (file, line)."""
    return _newest_line(good_lines(parsed)).select(*LOAN_COLUMNS)
