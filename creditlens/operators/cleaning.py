"""Missing-value handling and the decoded numeric model inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.functions import credit_age_months, month_index, tenure_years
from creditlens.functions.decoders import month_index_from_date
from creditlens.schema import LABEL, MODEL_INPUTS


def exclude_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose ``col`` is none of ``values``; NULL rows are dropped too."""
    return df.where(~F.col(col).isin(*values))


def fill_missing(df: DataFrame, number: int = -1, text: str = "-1",
                 exclude: Sequence[str] = (LABEL,)) -> DataFrame:
    """NULL and NaN numbers become ``number``; NULL text becomes ``text``.

    Columns in ``exclude`` (the label by default) are left as they are.
    Infinities and empty or blank text are not missing.
    """
    cols: list[Column] = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in exclude:
            cols.append(c)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.coalesce(F.nanvl(c, F.lit(float(number))), F.lit(float(number)))
                        .cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.NumericType):
            cols.append(F.coalesce(c, F.lit(number)).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.coalesce(c, F.lit(text)).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def decode_inputs(filled: DataFrame, keep: Sequence[str] = ("loan_id", LABEL)) -> DataFrame:
    """The 34 numeric model inputs from a filled loan table, in table order.

    Tenure, issue date and first credit month are decoded to integers; a
    decoded value that is NULL (unknown label, unreadable date) becomes -1.
    """
    decoders = {"work_year": tenure_years, "issue_date": month_index,
                "earlies_credit_mon": credit_age_months}
    if isinstance(filled.schema["issue_date"].dataType, (T.DateType, T.TimestampType)):
        decoders["issue_date"] = month_index_from_date
    cols = [F.col(k) for k in keep]
    for name in MODEL_INPUTS:
        if name in decoders:
            cols.append(F.coalesce(decoders[name](F.col(name)), F.lit(-1)).cast("int").alias(name))
        else:
            cols.append(F.col(name))
    return filled.select(*cols)
