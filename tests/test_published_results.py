"""Reports and metrics of a loan file of 300,000 rows whose results are known."""

import pytest
from pyspark.sql import functions as F

from creditlens.operators.aggregates import count_by, histogram, rank_order, share_by
from creditlens.operators.metrics import binary_metrics
from creditlens.sources.reports import bucket_line, industry_line, write_csv, write_lines

INDUSTRY_LINES = [
    "金融业 48216", "电力、热力生产供应业 36048", "公共服务、社会组织 30262", "住宿和餐饮业 26954",
    "文化和体育业 24211", "信息传输、软件和信息技术服务业 24078", "建筑业 20788", "房地产业 17990",
    "交通运输、仓储和邮政业 15028", "采矿业 14793", "农、林、牧、渔业 14758", "国际组织 9118",
    "批发和零售业 8892", "制造业 8864",
]

# Loans per amount bucket 1,000 wide, from 0 on.
AMOUNT_COUNTS = [
    2, 4043, 6341, 9317, 10071, 16514, 15961, 12789, 16384, 10458, 27170, 7472, 20513, 5928, 8888, 18612,
    11277, 4388, 9342, 4077, 17612, 5507, 3544, 2308, 8660, 8813, 1604, 1645, 5203, 1144, 6864, 752, 1887,
    865, 587, 11427, 364, 59, 85, 30, 1493,
]

# Loans per employer type and the line of the report.
EMPLOYER_LINES = {
    "幼教与中小学校,0.099983": 29995, "上市企业,0.100127": 30038, "政府机构,0.258153": 77446,
    "世界五百强,0.053707": 16112, "高等教育机构,0.033687": 10106, "普通企业,0.454343": 136303,
}

# tp, fp, fn, tn; precision, recall, F1, accuracy.
MODEL_METRICS = {
    "decision_tree": ((3902, 2315, 8193, 45619),
                      (0.6276339070291137, 0.32261264985531213, 0.4261686325906509, 0.824951273551117)),
    "logistic_regression": ((3119, 1588, 9020, 46443),
                            (0.6626301253452305, 0.2569404399044402, 0.3702956191380743, 0.823699518032242)),
    "random_forest": ((2156, 768, 9983, 47263),
                      (0.7373461012311902, 0.17760935826674357, 0.2862643563699131, 0.8213229183978727)),
}


def _repeated(spark, rows, schema):
    """Each row as often as its last column says."""
    df = spark.createDataFrame(rows, f"{schema}, n INT")
    return df.withColumn("copy", F.explode(F.sequence(F.lit(1), "n"))).drop("copy", "n")


def _written(spark, path):
    """Report lines in the order of the part files."""
    lines = spark.read.text(path).select("value", "_metadata.file_name", F.monotonically_increasing_id().alias("i"))
    return [r["value"] for r in lines.orderBy("file_name", "i").collect()]


def test_industry_report(spark, out_dir):
    counts = [line.rsplit(" ", 1) for line in INDUSTRY_LINES]
    loans = _repeated(spark, [(name, int(n)) for name, n in counts], "industry STRING")
    write_lines(count_by(loans, "industry"), industry_line(F.col("industry"), F.col("count")),
                rank_order("industry"), out_dir)
    assert _written(spark, out_dir) == INDUSTRY_LINES


def test_amount_report(spark, out_dir):
    loans = _repeated(spark, [(1000.0 * b + 999.5, n) for b, n in enumerate(AMOUNT_COUNTS)], "total_loan DOUBLE")
    write_lines(histogram(loans, "total_loan"), bucket_line(F.col("lo"), F.col("hi"), F.col("count")),
                [F.col("lo")], out_dir)
    assert _written(spark, out_dir) == [f"(({1000 * b},{1000 * b + 1000}),{n})" for b, n in enumerate(AMOUNT_COUNTS)]


def test_employer_report(spark, out_dir):
    loans = _repeated(spark, [(line.split(",")[0], n) for line, n in EMPLOYER_LINES.items()], "employer_type STRING")
    write_csv(share_by(loans, "employer_type").select("employer_type", "share"), out_dir)
    assert sorted(_written(spark, out_dir)) == sorted(EMPLOYER_LINES)


def test_model_metrics(spark):
    cases = [(1, 1.0), (0, 1.0), (1, 0.0), (0, 0.0)]
    rows = [(model, label, predicted, n) for model, (matrix, _) in MODEL_METRICS.items()
            for (label, predicted), n in zip(cases, matrix)]
    scores = _repeated(spark, rows, "model STRING, is_default INT, prediction DOUBLE")
    for r in binary_metrics(scores).collect():
        want = MODEL_METRICS[r["model"]][1]
        assert (r["precision"], r["recall"], r["f1"], r["accuracy"]) == pytest.approx(want, abs=1e-12)
