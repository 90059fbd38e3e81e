"""Readers and writers: parquet loan tables, raw CSV lines and text reports."""

from creditlens.sources.tables import (
    job_output_dir,
    read_changes,
    read_csv_lines,
    read_records,
    read_scores,
    read_table,
)

__all__ = [
    "job_output_dir",
    "read_changes",
    "read_csv_lines",
    "read_records",
    "read_scores",
    "read_table",
]
