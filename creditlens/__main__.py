"""Run one job from the command line.

    spark-submit -m creditlens <job> --data <input folder> [--out <output folder>]
    python -m creditlens industry_counts_from_lines --data /landing --out /reports/industry

The job's result is written as parquet to ``--out`` (jobs that write their
own tables and reports put them under it as well).  ``--list`` prints the
available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys
import uuid

from creditlens.plans import (
    changes,
    evaluation,
    features,
    file_reports,
    lines,
    loan_lives,
    model_studies,
    modeling,
    portfolio,
    quality,
    reports,
    risk,
    scorecards,
    servicing,
    summaries,
)
from creditlens.streaming import changes as stream_changes
from creditlens.streaming import intake as stream_intake
from creditlens.streaming import lines as stream_lines

_MODULES = [reports, risk, portfolio, quality, features, lines, changes, modeling, evaluation,
            file_reports, model_studies, servicing, loan_lives, scorecards, summaries,
            stream_intake, stream_changes, stream_lines]


def available_jobs() -> dict:
    """Public job functions of the plan and streaming modules, by name."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="creditlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--data", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--checkpoint", help="streaming progress folder (streaming jobs)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.data or not args.out:
        parser.error("need a known job, --data and --out")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"creditlens-{args.job}").getOrCreate()
    fn = jobs[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if "out_dir" in params:
        kwargs["out_dir"] = f"{args.out.rstrip('/')}/job"
    if "checkpoint_dir" in params and args.checkpoint:
        kwargs["checkpoint_dir"] = args.checkpoint
    result = fn(spark, args.data, **kwargs)
    # A resumed stream writes its result anew, into a folder of its own.
    name = f"result-{uuid.uuid4().hex[:8]}" if "checkpoint_dir" in params else "result"
    result.write.mode("errorifexists").parquet(f"{args.out.rstrip('/')}/{name}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
