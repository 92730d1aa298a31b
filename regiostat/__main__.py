"""Run one job from the command line.

    python -m regiostat incidence_report <source folder> --master "local[8]"

    spark-submit --py-files regiostat.zip --conf spark.checkpoint.dir=<shared folder> \
        regiostat/__main__.py incidence_report <source folder> --output <folder>

Without ``--output`` the first rows are printed. ``daily_refresh`` exits with
an error when a check fails (the report is still written or printed first).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from regiostat.jobs import JOBS
from regiostat.operators.checks import ChecksFailed, raise_if_failed
from regiostat.plans.inputs import Inputs
from regiostat.plans.warehouse import warehouse_for
from regiostat.session import build_session


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run one job and print or write its result; returns the exit status."""
    parser = argparse.ArgumentParser(prog="regiostat", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source_dir", help="folder holding the landed tables, one Parquet dataset per table")
    parser.add_argument("--output", help="write the result here as Parquet (a new folder)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--master", help="Spark master, for runs outside spark-submit")
    parser.add_argument("--date", help="snapshot or run date (yyyy-MM-dd) for jobs that take one; default: the latest")
    parser.add_argument("--published", action="store_true", help="reports read the tables the last refresh published")
    args = parser.parse_args(argv)

    job = JOBS[args.job]
    kwargs = {}
    if args.date:
        names = [p for p in ("snapshot", "run_date", "file_date") if p in inspect.signature(job).parameters]
        if not names:
            parser.error(f"{args.job} takes no date")
        kwargs[names[0]] = dt.date.fromisoformat(args.date) if names[0] == "file_date" else args.date

    spark = build_session(f"regiostat {args.job}", args.master)
    if args.published:
        if "inputs" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} reads the landed snapshots only")
        kwargs["inputs"] = Inputs.published(warehouse_for(spark, args.source_dir))
    try:
        result = job(spark, args.source_dir, **kwargs)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(args.show, truncate=False)
    except LookupError as missing:
        print(missing, file=sys.stderr)
        return 2
    if args.job == "daily_refresh":
        try:
            raise_if_failed(result)
        except ChecksFailed as failure:
            print(failure, file=sys.stderr)
            return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
