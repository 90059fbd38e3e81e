"""Report sinks: headerless CSV with fixed decimals, and templated text lines.

Reports are written by the executors as part files; nothing is collected to
the driver.  Formatting happens only here, at the sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(df: DataFrame, name: str, decimals: int) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        # format_string('%.6f') prints a fixed six-decimal numeral.
        return F.when(c.isNotNull(), F.format_string(f"%.{decimals}f", c))
    return c.cast("string")


def format_csv(df: DataFrame, decimals: int = 6) -> DataFrame:
    """Columns rendered as the text the CSV report holds (floats at fixed decimals)."""
    return df.select([_as_text(df, f.name, decimals).alias(f.name) for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, decimals: int = 6) -> str:
    """Write a headerless UTF-8 CSV report; NULL becomes an empty field.

    Floating-point columns are pre-formatted with ``decimals`` places so every
    line carries exactly that many digits.
    """
    (format_csv(df, decimals).write.mode("errorifexists")
     .option("header", False).option("nullValue", "").option("emptyValue", "")
     .option("quoteAll", False).option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path


def read_csv_report(spark, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a headerless CSV report back with an explicit schema."""
    return (spark.read.schema(schema).option("header", False)
            .option("nullValue", "").option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def industry_line(industry: Column, count: Column) -> Column:
    """``'<industry> <count>'``, a NULL industry printing as empty text."""
    return F.concat(F.coalesce(industry, F.lit("")), F.lit(" "), count.cast("string"))


def bucket_line(lo: Column, hi: Column, count: Column) -> Column:
    """``'((lo,hi),count)'`` with integers in plain decimal; a NULL bound prints as empty text."""
    bounds = [F.coalesce(c.cast("string"), F.lit("")) for c in (lo, hi)]
    return F.concat(F.lit("(("), bounds[0], F.lit(","), bounds[1],
                    F.lit("),"), count.cast("string"), F.lit(")"))


def write_lines(df: DataFrame, line: Column, order: list[Column], path: str) -> str:
    """Write one text line per row, part files in ``order``.

    The global sort range-partitions the rows, so part-00000, part-00001 ...
    read in sequence give the report order without funnelling through one task.
    """
    df.orderBy(*order).select(line.alias("value")).write.mode("errorifexists").text(path)
    return path


def read_loan_csv(spark, path: str, schema: T.StructType | None = None, sep: str = ",") -> DataFrame:
    """Read loan CSV files with a header row using the explicit loan schema.

    An explicit schema avoids the extra inference pass and keeps text dates as
    text (inference would turn ``yyyy-MM-dd`` into dates).
    """
    from creditlens.schema import LOAN_SCHEMA

    return (spark.read.schema(schema or LOAN_SCHEMA).option("header", True).option("sep", sep)
            .option("enforceSchema", False).option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))
