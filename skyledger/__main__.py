"""Command line: list the table jobs, or run one and write or show its result.

    python -m skyledger list
    python -m skyledger run top_sellers s3://bucket/airline --out s3://bucket/reports/top_sellers
    python -m skyledger run rules_tickets /data/airline --show 20 --master local[8]

Jobs are the functions of the plan modules that take the airline tables (see ``airline_job``).
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from skyledger.plans import analytics, audit, etl, guards, landing, loads, reports, rules, staff, ticket_changes, views

MODULES = [loads, reports, views, analytics, rules, guards, audit, ticket_changes, landing, staff, etl]


def table_jobs() -> dict[str, Callable]:
    """Every table job of the plan modules, by name."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and getattr(fn, "__wrapped__", None) is not None:
                jobs[name] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the table jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("root", help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None)
    run.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)

    jobs = table_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see `python -m skyledger list`", file=sys.stderr)
        return 2
    from skyledger.session import build_session

    spark = build_session(f"skyledger-{args.job}", master=args.master, shuffle_partitions=args.shuffle_partitions)
    result = jobs[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
