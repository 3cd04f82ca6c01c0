"""Run a query over a folder of feed tables from the command line.

    python -m pricefeed list
    python -m pricefeed run daily_price_stats --tables /data/feed --show 20
    python -m pricefeed run backfill_prices --tables /data/feed --output /data/out/backfill
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pricefeed import batch
from pricefeed.session import build_session


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(batch, inspect.isfunction)
        if fn.__module__ == batch.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m pricefeed")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query")
    run.add_argument("--tables", required=True, help="folder holding the feed tables as <name>.parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    run.add_argument("--output", help="write the result as Parquet here instead of printing it")
    run.add_argument("--master", help="Spark master, for runs outside a cluster launcher")
    args = parser.parse_args(argv)

    queries = available()
    if args.command == "list":
        for name, fn in sorted(queries.items()):
            summary = (inspect.getdoc(fn) or "").splitlines()[:1]
            print(f"{name:34s} {summary[0] if summary else ''}")
        return 0
    if args.query not in queries:
        print(f"unknown query {args.query!r}; see `python -m pricefeed list`", file=sys.stderr)
        return 2
    spark = build_session(args.master)
    result = queries[args.query](spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
