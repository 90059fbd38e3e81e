"""Column expressions used across the jobs; all are built-in Spark functions."""

from creditlens.functions.decoders import (
    credit_age_months,
    is_calendar_date,
    issue_month,
    map_values,
    month_index,
    month_index_from_date,
    tenure_years,
)
from creditlens.functions.numeric import bucket, bucket_start, is_finite, total_interest

__all__ = [
    "bucket",
    "bucket_start",
    "credit_age_months",
    "is_calendar_date",
    "is_finite",
    "issue_month",
    "map_values",
    "month_index",
    "month_index_from_date",
    "tenure_years",
    "total_interest",
]
