"""Reusable operators on small made-up inputs, checked against brute force."""

import random
from datetime import date
from pyspark.sql import Window
from pyspark.sql import functions as F

from creditlens.functions.decoders import month_index_from_date
from creditlens.operators.aggregates import histogram, rank_by_count, share_by
from creditlens.operators.cleaning import exclude_values
from creditlens.operators.features import feature_columns, split
from creditlens.operators.scan import OrderKey, ordered_scan
from creditlens.schema import LOAN_COLUMNS, MODEL_INPUTS
from creditlens.sources.csv_lines import read_fields


def test_ordered_scan_matches_window_with_hot_group(spark):
    # made-up rows: one group holds 60% of them, as a pooled account might
    rng = random.Random(7)
    rows = [("hot" if rng.random() < 0.6 else f"g{rng.randint(0, 30)}", rng.randint(0, 40), i,
             float(rng.randint(0, 5))) for i in range(6000)]
    df = spark.createDataFrame(rows, "g STRING, m INT, id BIGINT, v DOUBLE")
    got = ordered_scan(df, ["g"], [OrderKey("m"), OrderKey("id", descending=True)],
                       sums=["v"], lags=["id", "m"], num_partitions=12)
    w = Window.partitionBy("g").orderBy(F.col("m").asc(), F.col("id").desc())
    want = df.select("*", F.row_number().over(w).alias("seq"),
                     F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                                F.lit(0.0)).alias("cum_v"),
                     F.lag("id").over(w).alias("prev_id"), F.lag("m").over(w).alias("prev_m"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_share_rank_histogram(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k STRING")
    shares = {r["k"]: r["share"] for r in share_by(df, "k").collect()}
    assert shares == {"a": 0.5, "b": 0.25, None: 0.25}
    assert [tuple(r) for r in rank_by_count(df, "k").collect()] == [("a", 2), ("b", 1), (None, 1)]
    amounts = spark.createDataFrame([(-500.0,), (999.99,), (1000.0,), (float("nan"),), (None,)],
                                    "x DOUBLE")
    assert [tuple(r) for r in histogram(amounts, "x").collect()] == [(-1000, 0, 1), (0, 1000, 1),
                                                                   (1000, 2000, 1)]


def test_exclude_values_drops_nulls(spark):
    df = spark.createDataFrame([("5 years",), ("6 years",), (None,), ("n/a",)], "w STRING")
    assert sorted(r[0] for r in exclude_values(df, "w", ["5 years"]).collect()) == ["6 years", "n/a"]


def test_read_fields(spark, tmp_path):
    # made-up lines: a header, a short line and a data line
    path = tmp_path / "lines.txt"
    path.write_text("loan_id,user_id,total_loan\n1,2\n3,4,500.0\n", encoding="utf-8")
    got = read_fields(spark, str(path), {"loan_id": 0, "amount": 2}).collect()
    assert [tuple(r) for r in got] == [("1", None), ("3", "500.0")]


def test_feature_columns_and_split(spark, sf001):
    df = spark.read.parquet(f"{sf001}/loan_records.parquet").select(*LOAN_COLUMNS)
    assert feature_columns(df) == MODEL_INPUTS
    train, test = split(df.select("loan_id").distinct())
    n_train, n_test = train.count(), test.count()
    assert train.join(test, "loan_id").count() == 0
    assert 0.75 < n_train / (n_train + n_test) < 0.85


def test_month_index_from_date(spark):
    df = spark.createDataFrame([(date(2016, 7, 1),), (date(1999, 12, 1),), (None,)], "d DATE")
    assert [r[0] for r in df.select(month_index_from_date("d")).collect()] == [199, 0, 0]


def test_command_line_runs_a_job(spark, sf0001, tmp_path):
    from creditlens.__main__ import available_jobs, main

    jobs = available_jobs()
    assert {"industry_counts_from_lines", "default_prediction", "streaming_change_apply"} <= set(jobs)
    assert main(["industry_counts_from_lines", "--data", sf0001, "--out", str(tmp_path)]) == 0
    result = spark.read.parquet(str(tmp_path / "result"))
    assert result.columns == ["industry", "count"] and result.count() > 0
    assert (tmp_path / "job" / "report").exists()


def test_ordered_scan_totals(spark):
    # made-up rows: one hot group and a few small ones
    rows = [("hot" if i % 4 else f"g{i % 7}", i, float(i % 3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g STRING, o BIGINT, v DOUBLE")
    got = ordered_scan(df, ["g"], [OrderKey("o")], sums=["v"], num_partitions=6, totals=True)
    want = {r["g"]: (r["n"], r["s"]) for r in
            df.groupBy("g").agg(F.count("*").alias("n"), F.sum("v").alias("s")).collect()}
    for r in got.select("g", "group_rows", "group_sum_v").distinct().collect():
        assert (r["group_rows"], r["group_sum_v"]) == want[r["g"]]


def test_ordered_scan_keeps_large_ids_and_null_groups(spark):
    from pyspark.sql import functions as F

    from creditlens.operators.scan import OrderKey, ordered_scan

    first = 2**53 + 1
    rows = spark.range(first, first + 25_000).select("id", F.lit(None).cast("string").alias("g"))
    found = ordered_scan(rows, ["g"], [OrderKey("id")], lags=["id"])
    assert found.agg(F.max("seq")).first()[0] == 25_000
    assert found.where(F.col("prev_id") != F.col("id") - 1).count() == 0
    assert found.where("prev_id is null").count() == 1
