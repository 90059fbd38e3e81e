"""Parsing landed loan CSV lines held one per row in a text column.

Two readings are offered, both native Column expressions:

* ``parse_loan_lines`` – the typed loader: quote-aware split, exact field
  count and per-column type checks, with a quarantine reason for every line
  that does not parse;
* ``positional_field`` – the line-oriented reading: split on every comma
  with no quote handling and pick fields by zero-based position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.schema import LOAN_COLUMNS, LOAN_FIELDS

BOM = "﻿"
HEADER_LINE = ",".join(LOAN_COLUMNS)

# A quoted field with doubled quote marks inside.  Possessive repeats keep the matcher
# from going back, which on long lines would overflow its stack.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# A comma and the field after it; a stray quote mark does not make a field quoted.
_FIELD = rf',(?:{_QUOTED}(?=,|\z)|[^,]*+)'
# Optionally signed decimal numeral with optional fraction and exponent.
NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER = r"^[+-]?[0-9]+\z"


def clean_line(value: Column) -> Column:
    """Drop one trailing carriage return and one leading byte-order mark."""
    no_cr = F.regexp_replace(value, r"\r\z", "")
    return F.regexp_replace(no_cr, f"^{BOM}", "")


def _unquote(field: Column) -> Column:
    """Strip surrounding double quotes and undouble inner ones."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.rlike(rf"\A{_QUOTED}\z"), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _typed(raw: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, field is valid) for one raw field; '' is NULL and valid."""
    empty = raw == ""
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        value = raw.try_cast(dtype)
        ok = empty | (raw.rlike(INTEGER) & value.isNotNull())
    elif isinstance(dtype, T.DoubleType):
        value = F.when(raw == "NaN", F.lit(float("nan"))).otherwise(raw.try_cast("double"))
        ok = empty | (raw == "NaN") | (raw.rlike(NUMERAL) & value.isNotNull())
    else:
        value = raw
        ok = F.lit(True)
    return F.when(~empty, value).cast(dtype), ok


def parse_loan_lines(lines: DataFrame, value: str = "value",
                     keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Classify and parse each line: adds ``kind``, ``reason`` and the 42 typed columns.

    ``kind`` is ``'header'``, ``'empty'``, ``'good'`` or ``'bad'``; ``reason``
    says why a bad line failed (the first failing check).  The work is split
    into flat projections (fields, typed values with one validity flag per
    column, then the classification) so each stays small enough for
    whole-stage code generation.
    """
    line = clean_line(F.col(value))
    # The quote-aware split only runs on lines that hold a quote mark; all other
    # lines take a plain split.
    has_quote = line.contains('"')
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(0))
    quoted_split = F.transform(found, lambda x: _unquote(F.substring(x, F.lit(2), F.length(x))))
    fields = F.when(has_quote, quoted_split).otherwise(F.split(line, ",", -1))
    staged = lines.select(*keep, F.col(value), line.alias("__line"), fields.alias("__f"))

    typed_cols: list[Column] = []
    flags: list[Column] = [(F.size("__f") == len(LOAN_FIELDS)).alias("__ok_count")]
    labels: list[tuple[str, str]] = [("__ok_count", "field_count")]
    for i, (name, dtype) in enumerate(LOAN_FIELDS):
        raw = F.coalesce(F.get(F.col("__f"), i), F.lit(""))
        typed, ok = _typed(raw, dtype)
        if i < 2:
            ok = ok & (raw != "")
            labels.append((f"__ok_{i}", f"missing_or_bad_{name}"))
        else:
            labels.append((f"__ok_{i}", f"bad_{name}"))
        typed_cols.append(typed.alias(name))
        flags.append(ok.alias(f"__ok_{i}"))
    checked = staged.select(*keep, F.col(value), "__line", *typed_cols, *flags)

    failures = F.filter(F.array(*[F.when(~F.col(flag), F.lit(label)) for flag, label in labels]),
                        lambda x: x.isNotNull())
    reasoned = checked.select(*keep, F.col(value), "__line", *LOAN_COLUMNS,
                              F.get(failures, 0).alias("__reason"))
    kind = (F.when(F.col("__line") == HEADER_LINE, F.lit("header"))
            .when(F.col("__line") == "", F.lit("empty"))
            .when(F.col("__reason").isNull(), F.lit("good"))
            .otherwise(F.lit("bad")))
    return reasoned.select(*keep, F.col(value), kind.alias("kind"),
                           F.when(kind == "bad", F.col("__reason")).alias("reason"),
                           *LOAN_COLUMNS)


def good_lines(parsed: DataFrame) -> DataFrame:
    """Typed loan rows of the good lines, with ``file_name`` and ``line_no``."""
    return parsed.where(F.col("kind") == "good").select(*LOAN_COLUMNS, "file_name", "line_no")


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Quarantined lines: ``file_name, line_no, value, reason``."""
    return parsed.where(F.col("kind") == "bad").select("file_name", "line_no", "value", "reason")


def positional_fields(value: Column) -> Column:
    """All fields of a line split on every comma, quotes not honoured."""
    return F.split(value, ",", -1)


def is_positional_header(fields: Column) -> Column:
    """Field 0 equals ``loan_id`` once one leading byte-order mark is removed."""
    return F.regexp_replace(F.get(fields, 0), f"^{BOM}", "") == "loan_id"


def positional_integer(field: Column) -> Column:
    """An optionally signed integer that fits 64 bits, else NULL."""
    return F.when(field.rlike(INTEGER), field.try_cast("bigint"))


def positional_number(field: Column) -> Column:
    """A decimal numeral as DOUBLE, ``'NaN'`` as NaN, else NULL."""
    return (F.when(field == "NaN", F.lit(float("nan")))
            .when(field.rlike(NUMERAL), field.try_cast("double")))


def drop_header(df: DataFrame, fields: str = "__f", token: str = "loan_id") -> DataFrame:
    """Drop rows whose first positional field is the header token (after a byte-order mark)."""
    first = F.regexp_replace(F.get(F.col(fields), 0), f"^{BOM}", "")
    return df.where(~F.coalesce(first == token, F.lit(False)))


def read_fields(spark, path: str, positions: dict[str, int], sep: str = ",",
                header_token: str | None = "loan_id") -> DataFrame:
    """Read text lines and pick named fields by zero-based position.

    Lines are split on every ``sep`` with no quote handling; a missing field
    is NULL (``get`` instead of ``[]``, which would fail under ANSI mode).
    Header lines are dropped when ``header_token`` is given.
    """
    lines = spark.read.text(path).select(F.split(F.col("value"), sep, -1).alias("__f"))
    if header_token is not None:
        lines = drop_header(lines, "__f", header_token)
    return lines.select(*[F.get(F.col("__f"), i).alias(name) for name, i in positions.items()])
