"""Streaming jobs: final results against batch definitions, and resuming
from saved progress after a stop."""

import os
import shutil

import pytest
from conftest import check_against_sql, rows_of_spark, assert_same_rows

from creditlens.plans import changes as Ch
from creditlens.plans.lines import parsed_lines
from creditlens.streaming import changes as SC
from creditlens.streaming import intake as SI
from creditlens.streaming import lines as SL
from creditlens.streaming.common import PartedTable

SQL_CASES = [
    (SI.streaming_industry_counts, SI.STREAMING_INDUSTRY_COUNTS_SQL),
    (SI.streaming_amount_histogram, SI.STREAMING_AMOUNT_HISTOGRAM_SQL),
    (SI.streaming_employer_shares, SI.STREAMING_EMPLOYER_SHARES_SQL),
    (SI.daily_intake_counts, SI.DAILY_INTAKE_COUNTS_SQL),
    (SC.hourly_changes_with_watermark, SC.HOURLY_CHANGES_WITH_WATERMARK_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_final_result(spark, sf001, job, sql, out_dir):
    check_against_sql(job(spark, sf001, out_dir=out_dir), sf001, sql)


def test_change_apply_equals_batch_merge(spark, sf001, out_dir):
    got = SC.streaming_change_apply(spark, sf001, out_dir=out_dir)
    check_against_sql(got, sf001, Ch.MERGE_LOAN_CHANGES_SQL)


def test_ingest_equals_batch(spark, sf001, out_dir):
    got = SL.incremental_loan_ingest(spark, sf001, out_dir=out_dir)
    want = SL.newest_good_lines(parsed_lines(spark, sf001))
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))
    assert got.count() == got.select("loan_id").distinct().count()


def test_scoring_stream(spark, sf001, out_dir):
    scores = SL.streaming_default_scoring(spark, sf001, out_dir=out_dir)
    good = parsed_lines(spark, sf001).where("kind = 'good'")
    assert scores.count() == good.count()
    assert scores.where("probability < 0 OR probability > 1").count() == 0


def _split_table(spark, src, dst, name, parts, order):
    """Cut a table into files of consecutive arrival, stamped in arrival order."""
    df = spark.read.parquet(f"{src}/{name}.parquet")
    path = f"{dst}/{name}.parquet"
    df.repartitionByRange(parts, order).sortWithinPartitions(order).write.parquet(path)
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    for i, f in enumerate(files):
        os.utime(os.path.join(path, f), (1_600_000_000 + i, 1_600_000_000 + i))
    return files


@pytest.mark.parametrize("job,sql,table,order", [
    (SI.streaming_industry_counts, SI.STREAMING_INDUSTRY_COUNTS_SQL, "loan_records", "loan_id"),
    (SI.streaming_amount_histogram, SI.STREAMING_AMOUNT_HISTOGRAM_SQL, "loan_records", "total_loan"),
    (SI.streaming_employer_shares, SI.STREAMING_EMPLOYER_SHARES_SQL, "loan_records", "user_id"),
    (SI.daily_intake_counts, SI.DAILY_INTAKE_COUNTS_SQL, "loan_records", "user_id"),
    (SC.hourly_changes_with_watermark, SC.HOURLY_CHANGES_WITH_WATERMARK_SQL, "loan_changes",
     "loan_id"),
], ids=["industry", "amount", "employer", "daily", "hourly"])
def test_resume_after_stop(spark, sf001, tmp_path, job, sql, table, order):
    # Rows split by loan id arrive in no particular time order.
    full = tmp_path / "full"
    files = _split_table(spark, sf001, str(full), table, 4, order)
    # First run sees only the first two files, as if the job stopped there.
    partial = tmp_path / "landing"
    (partial / f"{table}.parquet").mkdir(parents=True)
    for f in files[:2]:
        os.link(full / f"{table}.parquet" / f, partial / f"{table}.parquet" / f)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    job(spark, str(partial), out_dir=out, checkpoint_dir=ck, max_files_per_trigger=1)
    for f in files[2:]:
        os.link(full / f"{table}.parquet" / f, partial / f"{table}.parquet" / f)
    resumed = job(spark, str(partial), out_dir=out, checkpoint_dir=ck, max_files_per_trigger=1)
    check_against_sql(resumed, sf001, sql)


def test_change_apply_resumes_with_out_of_order_files(spark, sf001, tmp_path):
    # Changes split by loan id land in no particular time order.
    full = tmp_path / "full"
    files = _split_table(spark, sf001, str(full), "loan_changes", 4, "loan_id")
    landing = tmp_path / "landing"
    (landing / "loan_changes.parquet").mkdir(parents=True)
    shutil.copy(f"{sf001}/loan_records.parquet", landing / "loan_records.parquet")
    for f in files[:2]:
        os.link(full / "loan_changes.parquet" / f, landing / "loan_changes.parquet" / f)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    SC.streaming_change_apply(spark, str(landing), out_dir=out, checkpoint_dir=ck,
                              max_files_per_trigger=1)
    for f in files[2:]:
        os.link(full / "loan_changes.parquet" / f, landing / "loan_changes.parquet" / f)
    resumed = SC.streaming_change_apply(spark, str(landing), out_dir=out, checkpoint_dir=ck,
                                        max_files_per_trigger=1)
    check_against_sql(resumed, sf001, Ch.MERGE_LOAN_CHANGES_SQL)


def test_ingest_resumes_and_folds_only_new_batches(spark, sf001, tmp_path):
    full = tmp_path / "full"
    files = _split_table(spark, sf001, str(full), "loan_csv_lines", 4, "line_id")
    landing = tmp_path / "landing"
    (landing / "loan_csv_lines.parquet").mkdir(parents=True)
    for f in files[:2]:
        os.link(full / "loan_csv_lines.parquet" / f, landing / "loan_csv_lines.parquet" / f)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    SL.incremental_loan_ingest(spark, str(landing), out_dir=out, checkpoint_dir=ck,
                               max_files_per_trigger=1)
    for f in files[2:]:
        os.link(full / "loan_csv_lines.parquet" / f, landing / "loan_csv_lines.parquet" / f)
    resumed = SL.incremental_loan_ingest(spark, str(landing), out_dir=out, checkpoint_dir=ck,
                                         max_files_per_trigger=1)
    want = SL.newest_good_lines(parsed_lines(spark, sf001))
    assert_same_rows(rows_of_spark(resumed), rows_of_spark(want))
    # Two runs, two folded versions of the loan table.
    assert len([d for d in os.listdir(f"{out}/loans/live") if d.startswith("v=")]) == 2


def _part_folders(root):
    return {f"{version}/{part}" for version in os.listdir(f"{root}/parts")
            for part in os.listdir(f"{root}/parts/{version}") if part.startswith("part=")}


def test_change_apply_rewrites_only_touched_parts(spark, sf001, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    (landing / "loan_changes.parquet").mkdir(parents=True)
    shutil.copy(f"{sf001}/loan_records.parquet", landing / "loan_records.parquet")
    changes = spark.read.parquet(f"{sf001}/loan_changes.parquet")
    loan = changes.agg({"loan_id": "min"}).first()[0]
    for number, rows in enumerate([changes.where(f"loan_id <> {loan}"), changes.where(f"loan_id = {loan}")]):
        rows.coalesce(1).write.parquet(str(tmp_path / str(number)))
        name = next(f for f in os.listdir(tmp_path / str(number)) if f.startswith("part-"))
        shutil.copy(tmp_path / str(number) / name, landing / "loan_changes.parquet" / name)
        before = _part_folders(f"{out}/loans") if number else set()
        got = SC.streaming_change_apply(spark, str(landing), out_dir=out)
    check_against_sql(got, sf001, Ch.MERGE_LOAN_CHANGES_SQL)
    assert len(before) == 8
    assert len(_part_folders(f"{out}/loans") - before) <= 1


def test_parted_table_forgets_emptied_parts_and_keeps_its_number(spark, tmp_path):
    table = PartedTable(spark, str(tmp_path / "table"), "k")
    rows = spark.range(100).withColumnRenamed("id", "k")
    assert table.read(rows.schema).count() == 0 and table.latest_version() == -1
    table.write(rows, 0)
    gone = table.parts_of(rows.where("k = 7"))
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        left = rows.exceptAll(table.among(rows, gone))
        table.write(rows.where("false"), 1, gone)
        assert_same_rows(rows_of_spark(table.read(rows.schema)), rows_of_spark(left))
        assert 0 < left.count() < 100 and table.latest_version() == 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_scoring_resumes_with_the_same_model(spark, sf0001, tmp_path):
    full, landing, out = tmp_path / "full", tmp_path / "landing", str(tmp_path / "out")
    files = _split_table(spark, sf0001, str(full), "loan_csv_lines", 2, "line_id")
    (landing / "loan_csv_lines.parquet").mkdir(parents=True)
    shutil.copy(f"{sf0001}/loan_records.parquet", landing / "loan_records.parquet")
    runs = []
    for f in files:
        os.link(full / "loan_csv_lines.parquet" / f, landing / "loan_csv_lines.parquet" / f)
        runs.append(rows_of_spark(SL.streaming_default_scoring(spark, str(landing), out_dir=out)))
    assert len([d for d in os.listdir(f"{out}/model") if d.startswith("fitted-")]) == 1
    assert 0 < len(runs[0]) < len(runs[1]) and set(runs[0]) <= set(runs[1])
    assert len(runs[1]) == parsed_lines(spark, sf0001).where("kind = 'good'").count()
