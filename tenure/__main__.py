"""Run one named job over a folder of raw tables.

    python -m tenure list
    python -m tenure JOB DATA_DIR [--out PATH] [--master local[8]] [--show N]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tenure.plans import (
    churn_reports,
    feature_jobs,
    history_reports,
    ingest,
    membership_reports,
    model_checks,
    modeling,
    profile_reports,
    usage_reports,
)
from tenure.streaming import jobs as streaming_jobs

JOB_MODULES = (
    history_reports,
    usage_reports,
    profile_reports,
    churn_reports,
    feature_jobs,
    membership_reports,
    modeling,
    model_checks,
    ingest,
    streaming_jobs,
)


def available_jobs() -> dict:
    """Public functions of the job modules taking (spark, data_dir)."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tenure")
    parser.add_argument("job")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        for name, fn in sorted(jobs.items()):
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:34s} {summary[0] if summary else ''}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; try 'list'")
    from tenure.session import build_session

    spark = build_session(f"tenure-{args.job}", args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
