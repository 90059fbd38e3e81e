"""Reports from loan CSV files, and other jobs on imported files."""

import pytest
from conftest import assert_same_rows, rows_of_spark

from creditlens.plans import file_reports as R
from creditlens.plans import reports
from creditlens.schema import LOAN_COLUMNS


def test_reports_from_lines(spark, sf001, out_dir):
    result = R.loan_file_reports(spark, sf001, out_dir=out_dir)
    good = spark.read.parquet(f"{out_dir}/classified").where("kind = 'good'")
    n = good.count()
    assert result.where("report = 'industry'").agg({"value": "sum"}).first()[0] == n
    assert result.where("report = 'interest'").count() == n
    for share in ("employer_type", "tenure"):
        total = result.where(f"report = '{share}'").agg({"value": "sum"}).first()[0]
        assert total == pytest.approx(1.0)


def _line(**values) -> str:
    return ",".join(str(values.get(c, "")) for c in LOAN_COLUMNS)


def test_reports_and_jobs_from_csv_files(spark, tmp_path):
    # Made-up loans: one huge amount, one quoted industry, one line that does not parse.
    lines = [",".join(LOAN_COLUMNS),
             _line(loan_id=1, user_id=7, total_loan=1500.0, year_of_loan=3, monthly_payment=50.0,
                   industry='"Oil, gas"', employer_type="A", work_year="6 years", censor_status=1),
             _line(loan_id=2, user_id=8, total_loan=1e22, industry="Retail", employer_type="B", work_year="1 year"),
             "junk"]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "loans.csv").write_text("\n".join(lines) + "\n")
    landing = str(tmp_path / "landing")
    got = R.loan_file_reports(spark, "", out_dir=str(tmp_path / "reports"), csv_path=landing)
    assert_same_rows(rows_of_spark(got), [
        ("industry", "Oil, gas", 1.0), ("industry", "Retail", 1.0), ("amount", "1000", 1.0),
        ("employer_type", "A", 0.5), ("employer_type", "B", 0.5), ("interest", "7", 300.0),
        ("interest", "8", None), ("tenure", "1", 1.0)])
    assert spark.read.parquet(f"{tmp_path}/reports/quarantine").count() == 1

    data = str(tmp_path / "data")
    assert R.import_loan_files(spark, landing, out_dir=data).count() == 2
    assert rows_of_spark(reports.industry_counts(spark, data, out_dir=str(tmp_path / "i"))) == [
        ("Oil, gas", 1), ("Retail", 1)]
    # An amount whose bucket is beyond BIGINT is counted without bounds.
    assert rows_of_spark(reports.loan_amount_histogram(spark, data, out_dir=str(tmp_path / "h"))) == [
        (1000, 2000, 1), (None, None, 1)]
