"""Raw CSV-line jobs: the typed loader, quarantine and positional readings."""

import glob

import pytest
from conftest import check_against_sql

from creditlens.plans import lines as L
from creditlens.schema import LOAN_COLUMNS
from creditlens.sources.csv_lines import HEADER_LINE, good_lines, parse_loan_lines


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_positional_jobs(spark, request, data, out_dir):
    d = request.getfixturevalue(data)
    check_against_sql(L.positional_loan_fields(spark, d), d, L.POSITIONAL_FIELDS_SQL)
    check_against_sql(L.industry_counts_from_lines(spark, d, out_dir=out_dir + "/i"), d,
                      L.INDUSTRY_COUNTS_FROM_LINES_SQL, ordered=True)
    check_against_sql(L.loan_amount_histogram_from_lines(spark, d, out_dir=out_dir + "/h"), d,
                      L.LOAN_AMOUNT_HISTOGRAM_FROM_LINES_SQL, ordered=True)
    assert glob.glob(out_dir + "/i/report/part-*")


def test_load_accounts_for_every_line(spark, sf001, out_dir):
    good = L.load_loan_csv(spark, sf001, out_dir=out_dir)
    classified = spark.read.parquet(f"{out_dir}/classified")
    total = spark.read.parquet(f"{sf001}/loan_csv_lines.parquet").count()
    kinds = {r["kind"]: r["count"] for r in classified.groupBy("kind").count().collect()}
    assert sum(kinds.values()) == total
    assert kinds["good"] == good.count()
    quarantine = spark.read.parquet(f"{out_dir}/quarantine")
    assert quarantine.count() == kinds.get("bad", 0)
    assert quarantine.where("reason IS NULL").count() == 0
    assert good.columns == LOAN_COLUMNS + ["file_name", "line_no"]


def _lines(spark, values):
    rows = [("f.csv", i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name STRING, line_no INT, value STRING")


GOOD = ("1,2,9875.0,3,14.66,340.68,C,C4,Technical,Private firm,Agriculture,1 year,0.0,1.0,2,"
        "0.0,0.0,2020-10-01,6.0,829.0,23.0,25.8,0.0,715.0,719.0,0.0,0.0,0.0,0.0,8745.0,39.4,"
        "0.0,Jan-2009,0.0,1.0,6.0,8.0,9.0,13.0,1.0,6.0,0")


def test_parse_edge_lines(spark):
    # made-up lines for the parser: header with a byte-order mark, CR ending,
    # quoted comma, short line, bad integer, empty numeric field, NaN and junk
    quoted = GOOD.replace("Agriculture", '"Farming, fishing"')
    values = ["﻿" + HEADER_LINE, GOOD + "\r", quoted, "1,2,3", "",
              GOOD.replace("1,2,9875.0", "x,2,9875.0"),
              GOOD.replace("9875.0", ""), GOOD.replace("9875.0", "NaN"),
              GOOD.replace(",3,14.66", ",3.5,14.66"), "junk " * 50]
    parsed = parse_loan_lines(_lines(spark, values)).orderBy("line_no").collect()
    kinds = [r["kind"] for r in parsed]
    assert kinds == ["header", "good", "good", "bad", "empty", "bad", "good", "good", "bad", "bad"]
    assert parsed[2]["industry"] == "Farming, fishing"
    assert parsed[1]["is_default"] == 0 and parsed[1]["loan_id"] == 1
    assert parsed[6]["total_loan"] is None
    assert parsed[7]["total_loan"] != parsed[7]["total_loan"]
    assert parsed[3]["reason"] == "field_count"
    assert parsed[5]["reason"] == "missing_or_bad_loan_id"
    assert parsed[8]["reason"] == "bad_year_of_loan"
    assert good_lines(parse_loan_lines(_lines(spark, values))).count() == 4


def _classified(spark, line):
    from creditlens.sources.csv_lines import parse_loan_lines

    rows = spark.createDataFrame([("f", 1, line)], "file_name string, line_no int, value string")
    return parse_loan_lines(rows).select("kind", "reason", "industry").first()


def _loan_line(industry):
    from creditlens.schema import LOAN_COLUMNS

    given = {"loan_id": "1", "user_id": "2", "industry": industry}
    return ",".join(given.get(c, "") for c in LOAN_COLUMNS)


def test_quote_marks_in_lines(spark):
    # All lines are made up for the test.
    assert tuple(_classified(spark, _loan_line('Pipes 5" and up'))) == ("good", None, 'Pipes 5" and up')
    assert tuple(_classified(spark, _loan_line('"Oil, gas ""and"" coal"'))) == (
        "good", None, 'Oil, gas "and" coal')
    assert _classified(spark, ",".join(['"x"'] * 50_000)).reason == "field_count"


def test_one_carriage_return_is_removed(spark):
    line = ",".join(_loan_line("Energy").split(",")[:-1] + ["7"])  # the last field is an integer
    assert _classified(spark, line + "\r").kind == "good"
    assert _classified(spark, line + "\r\r").kind == "bad"
