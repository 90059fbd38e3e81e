"""The portfolio reports against their reference SQL, and their written files."""

import glob
import os

from conftest import check_against_sql

from creditlens.plans import reports as R


def _read_parts(path, pattern="part-*"):
    lines = []
    for f in sorted(glob.glob(os.path.join(path, pattern))):
        with open(f, encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    return lines


def test_industry_counts(spark, sf001, out_dir):
    df = R.industry_counts(spark, sf001, out_dir=out_dir)
    check_against_sql(df, sf001, R.INDUSTRY_COUNTS_SQL, ordered=True)
    lines = _read_parts(f"{out_dir}/report")
    rows = df.collect()
    assert lines == [f"{r['industry'] or ''} {r['count']}" for r in rows]


def test_loan_amount_histogram(spark, sf001, out_dir):
    df = R.loan_amount_histogram(spark, sf001, out_dir=out_dir)
    check_against_sql(df, sf001, R.LOAN_AMOUNT_HISTOGRAM_SQL, ordered=True)
    lines = _read_parts(f"{out_dir}/report")
    assert lines[0] == "((%d,%d),%d)" % tuple(df.first())


def test_employer_type_shares(spark, sf001, out_dir):
    df = R.employer_type_shares(spark, sf001, out_dir=out_dir)
    check_against_sql(df, sf001, R.EMPLOYER_TYPE_SHARES_SQL)
    lines = _read_parts(f"{out_dir}/report")
    assert len(lines) == df.count()
    assert all(len(line.rsplit(",", 1)[1].split(".")[1]) == 6 for line in lines)


def test_csv_roundtrip(spark, sf001, out_dir):
    back = R.csv_report_roundtrip(spark, sf001, out_dir=out_dir)
    sql = f"SELECT employer_type, round(share, 6) AS share FROM ({R.EMPLOYER_TYPE_SHARES_SQL})"
    check_against_sql(back, sf001, sql)


def test_interest_owed(spark, sf001, out_dir):
    df = R.interest_owed(spark, sf001, out_dir=out_dir)
    check_against_sql(df, sf001, R.INTEREST_OWED_SQL)


def test_long_tenure(spark, sf001, out_dir):
    check_against_sql(R.long_tenure_borrowers(spark, sf001, out_dir=out_dir), sf001,
                      R.LONG_TENURE_BORROWERS_SQL)
    check_against_sql(R.long_tenure_censor_shares(spark, sf001), sf001,
                      R.LONG_TENURE_CENSOR_SHARES_SQL)


def test_top_industries(spark, sf001):
    check_against_sql(R.top_industries(spark, sf001), sf001, R.TOP_INDUSTRIES_SQL, ordered=True)


def test_report_lines(spark, sf001, out_dir):
    df = R.report_lines(spark, sf001, out_dir=out_dir)
    check_against_sql(df, sf001, R.REPORT_LINES_SQL)
    assert _read_parts(f"{out_dir}/amount") == [
        r["line"] for r in df.where("report = 'amount'").orderBy("line_no").collect()]


def test_read_loan_csv_roundtrip(spark, sf001, out_dir):
    from creditlens.schema import LOAN_COLUMNS
    from creditlens.sources.reports import read_loan_csv

    src = spark.read.parquet(f"{sf001}/loan_records.parquet").select(*LOAN_COLUMNS).limit(500)
    rows = src.collect()
    (spark.createDataFrame(rows, src.schema).write.option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(out_dir))
    back = read_loan_csv(spark, out_dir)
    assert back.columns == LOAN_COLUMNS
    diff = back.exceptAll(spark.createDataFrame(rows, src.schema))
    assert diff.count() == 0, diff.limit(3).collect()
