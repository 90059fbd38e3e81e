"""Jobs without a SQL statement of their result, checked against plain Python."""

import csv
import math
import re

import pytest
from pyspark.sql import functions as F

from creditlens.plans import lines as L
from creditlens.plans import modeling as Mo
from creditlens.schema import LOAN_COLUMNS, LOAN_FIELDS
from creditlens.streaming import lines as SL

HEADER = ",".join(LOAN_COLUMNS)
NUMERAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")


def _parse(value):
    """Reference parser: None for header/empty lines, False for bad lines, else typed fields."""
    line = value[:-1] if value.endswith("\r") else value
    line = line[1:] if line.startswith("﻿") else line
    if line == HEADER or line == "":
        return None
    fields = next(csv.reader([line]))
    if len(fields) != len(LOAN_FIELDS):
        return False
    out = []
    for i, ((name, dtype), raw) in enumerate(zip(LOAN_FIELDS, fields)):
        kind = dtype.simpleString()
        if raw == "":
            if i < 2:
                return False
            out.append(None)
        elif kind in ("bigint", "int"):
            if not INTEGER.fullmatch(raw):
                return False
            v = int(raw)
            limit = 2 ** 63 if kind == "bigint" else 2 ** 31
            if not -limit <= v < limit:
                return False
            out.append(v)
        elif kind == "double":
            if raw == "NaN":
                out.append(float("nan"))
            elif NUMERAL.fullmatch(raw):
                out.append(float(raw))
            else:
                return False
        else:
            out.append(raw)
    return out


def _key(row):
    return tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in row)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_loader_matches_reference_parser(spark, request, data, tmp_path):
    d = request.getfixturevalue(data)
    raw = spark.read.parquet(f"{d}/loan_csv_lines.parquet").collect()
    want_good, want_bad = {}, set()
    for r in raw:
        parsed = _parse(r["value"])
        if parsed is False:
            want_bad.add((r["file_name"], r["line_no"]))
        elif parsed is not None:
            want_good[(r["file_name"], r["line_no"])] = _key(parsed)
    good = L.load_loan_csv(spark, d, out_dir=str(tmp_path / "out"))
    got = {(r["file_name"], r["line_no"]): _key([r[c] for c in LOAN_COLUMNS]) for r in good.collect()}
    assert got == want_good
    bad = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert {(r["file_name"], r["line_no"]) for r in bad} == want_bad


def test_stream_scores_equal_batch_scores(spark, sf001, tmp_path):
    stream = SL.streaming_default_scoring(spark, sf001, out_dir=str(tmp_path / "s"))
    batch = Mo.score_new_loans(spark, sf001, out_dir=str(tmp_path / "b"))
    joined = stream.alias("s").join(batch.alias("b"), ["file_name", "line_no"])
    assert joined.count() == batch.count() == stream.count()
    worst = joined.select(F.max(F.abs(F.col("s.probability") - F.col("b.probability")))).first()[0]
    assert worst < 1e-6
