"""Ledger jobs and loan history against their reference SQL and on made-up rows."""

import pytest
from conftest import check_against_sql
from pyspark.sql import functions as F

from creditlens.plans import changes as Ch
from creditlens.plans import servicing as S


@pytest.mark.parametrize("job,sql", [
    (S.loss_given_default, S.LOSS_GIVEN_DEFAULT_SQL),
    (S.expected_credit_loss, S.EXPECTED_CREDIT_LOSS_SQL),
    (S.delinquency_roll_rates, S.DELINQUENCY_ROLL_RATES_SQL),
], ids=["lgd", "ecl", "rolls"])
def test_against_sql(spark, sf001, job, sql):
    check_against_sql(job(spark, sf001), sf001, sql, digits=3)


def test_loan_history(spark, sf001, out_dir):
    history = Ch.loan_history(spark, sf001, out_dir=out_dir)
    check_against_sql(history, sf001, Ch.LOAN_HISTORY_SQL)
    # Versions still valid are the merged loan table.
    valid = history.where("valid_to IS NULL").drop("version", "valid_from", "valid_to")
    merged = Ch.merged_loans(spark, sf001).withColumnRenamed("last_change_id", "change_id")
    assert valid.unionByName(merged).groupBy(*merged.columns).count().where("count <> 2").count() == 0


def test_arrears_on_made_up_entries(spark, tmp_path):
    # Loan 1 skips February, pays it in April, then defaults in May.
    rows = [(1, 1, "instalment", "2021-01-01", "2021-01-05"), (2, 1, "instalment", "2021-02-01", "2021-04-02"),
            (3, 1, "instalment", "2021-03-01", "2021-03-03"), (4, 1, "instalment", "2021-04-01", "2021-04-01"),
            (5, 1, "instalment", "2021-05-01", None), (6, 1, "default", None, "2021-05-20"),
            (6, 1, "default", None, "2021-05-20"), (7, 1, "instalment", "2021-06-01", None)]
    (spark.createDataFrame(rows, "payment_id LONG, loan_id LONG, kind STRING, due_on STRING, paid_on STRING")
     .selectExpr("payment_id", "loan_id", "kind", "date(due_on) due_on", "date(paid_on) paid_on",
                 "0D amount", "0D principal")
     .write.parquet(f"{tmp_path}/loan_payments.parquet"))
    moves = {(r["from_state"], r["to_state"]): (r["moves"], r["share"])
             for r in S.delinquency_roll_rates(spark, str(tmp_path)).collect()}
    assert moves == {("0", "1"): (1, 0.5), ("1", "1"): (1, 0.5), ("1", "0"): (1, 0.5),
                     ("0", "default"): (1, 0.5), ("default", "default"): (1, 1.0)}


def test_a_larger_ledger_gets_more_partitions_not_larger_ones(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "TASK_ENTRIES", 100)
    (spark.range(6000).selectExpr("id payment_id", "id % 2000 loan_id", "'instalment' kind", "DATE'2021-01-01' due_on",
                                  "DATE'2021-01-02' paid_on", "1D amount", "1D principal")
     .write.parquet(f"{tmp_path}/loan_payments.parquet"))
    per_task = [r["count"] for r in S.ledger(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 6000 and max(per_task) < 300
