"""Decoders for the text-coded loan fields (tenure, issue date, credit month).

All are native Column expressions, so they stay inside whole-stage codegen
instead of crossing into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditlens.functions.numeric import ColumnOrName, _col

# Work-tenure labels and the whole years they stand for.
TENURE_LABELS: dict[str, int] = {
    "< 1 year": 0,
    "1 year": 1,
    "2 years": 2,
    "3 years": 3,
    "4 years": 4,
    "5 years": 5,
    "6 years": 6,
    "7 years": 7,
    "8 years": 8,
    "9 years": 9,
    "10+ years": 10,
}

# English month abbreviations, January to November; anything else counts as December.
MONTH_ABBREVIATIONS: list[str] = [
    "Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov",
]


def map_values(c: ColumnOrName, mapping: dict) -> Column:
    """Replace exact matches of ``mapping``'s keys by its values; anything else is NULL."""
    x = _col(c)
    expr = None
    for key, value in mapping.items():
        expr = (F.when(x == key, F.lit(value)) if expr is None
                else expr.when(x == key, F.lit(value)))
    return expr


def tenure_years(c: ColumnOrName) -> Column:
    """Whole years of work tenure from its exact label, NULL for any other text."""
    return map_values(c, TENURE_LABELS).cast("int")


def _digits(c: Column, n: int) -> Column:
    return c.rlike(rf"^[0-9]{{{n}}}\z")


def month_index(c: ColumnOrName, base_year: int = 2000) -> Column:
    """Month number ``(year - base_year) * 12 + month`` of a ``yyyy-MM...`` date text.

    Year is characters 1-4 and month characters 6-7.  ``'-1'`` and NULL give 0;
    text whose year or month characters are missing or not all digits gives
    NULL.  Later dates get larger numbers.
    """
    x = _col(c)
    y = F.substring(x, 1, 4)
    m = F.substring(x, 6, 2)
    value = ((y.cast("int") - F.lit(base_year)) * F.lit(12) + m.cast("int"))
    return (F.when(x.isNull() | (x == "-1"), F.lit(0))
            .when(_digits(y, 4) & _digits(m, 2), value)
            .cast("int"))


def month_index_from_date(c: ColumnOrName, base_year: int = 2000) -> Column:
    """Month number of a DATE or TIMESTAMP issue date; NULL gives 0 like a missing text date."""
    x = _col(c)
    return F.coalesce((F.year(x) - F.lit(base_year)) * F.lit(12) + F.month(x), F.lit(0)).cast("int")


def credit_age_months(c: ColumnOrName, as_of_year: int = 2021) -> Column:
    """Months from a ``Mon-yyyy`` first-credit month to December of ``as_of_year``.

    The year is the last four characters; the month comes from the first
    three, case-sensitively, and any unrecognised month counts as December.
    ``'-1'`` and NULL give 0; a year that is not four digits gives NULL.
    """
    x = _col(c)
    y = F.substring(x, -4, 4)
    prefix = F.substring(x, 1, 3)
    month = F.lit(12)
    for i, name in reversed(list(enumerate(MONTH_ABBREVIATIONS, start=1))):
        month = F.when(prefix == name, F.lit(i)).otherwise(month)
    value = (F.lit(as_of_year) - y.cast("int")) * F.lit(12) + (F.lit(12) - month)
    return (F.when(x.isNull() | (x == "-1"), F.lit(0))
            .when(_digits(y, 4), value)
            .cast("int"))


def is_calendar_date(c: ColumnOrName) -> Column:
    """True when the text is a real calendar date written ``yyyy-MM-dd``."""
    x = _col(c)
    return (F.coalesce(x.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.lit(False))
            & F.try_to_date(x, "yyyy-MM-dd").isNotNull())


def issue_month(c: ColumnOrName) -> Column:
    """``yyyy-MM`` of a calendar issue date, NULL for other layouts."""
    x = _col(c)
    return F.when(is_calendar_date(x), F.substring(x, 1, 7))
