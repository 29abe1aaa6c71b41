"""Command line: run one job over a folder of stored tables.

    python -m dutyworks list
    python -m dutyworks run declaration_ledger --tables /data/tables --out /data/out/ledger
    python -m dutyworks run top_countries --tables /data/tables --show 20
    python -m dutyworks run publish_rates --tables /data/tables --input /data/feeds/rates.parquet
"""

from __future__ import annotations

import argparse
import sys

from dutyworks.jobs import INPUT_JOBS, catalogue
from dutyworks.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="dutyworks")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--input", help="feed of requests or stored ledger, for the jobs that take one")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    jobs = catalogue()
    if args.command == "list":
        for name, fn in sorted({**jobs, **INPUT_JOBS}.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job in INPUT_JOBS and not args.input:
        print(f"{args.job} needs --input", file=sys.stderr)
        return 2
    if args.job not in jobs and args.job not in INPUT_JOBS:
        print(f"unknown job {args.job!r}; see 'python -m dutyworks list'", file=sys.stderr)
        return 2
    spark = build_session(args.master)
    if args.job in INPUT_JOBS:
        result = INPUT_JOBS[args.job](spark, args.tables, args.input)
    else:
        result = jobs[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
