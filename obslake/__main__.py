"""Run one report over a folder of lake tables.

    python -m obslake REPORT --tables DIR [--param name=value ...] [--out PATH]

Without ``--out`` the first rows are shown; with it the whole result is
written as Parquet.  ``python -m obslake --list`` prints the report names.
"""

from __future__ import annotations

import argparse
import inspect

from obslake import reports


def _reports() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(reports, inspect.isfunction)
        if fn.__module__ == reports.__name__
    }


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m obslake", description=__doc__.split("\n\n")[0])
    parser.add_argument("report", nargs="?")
    parser.add_argument("--tables")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = _reports()
    if args.list or not args.report:
        print("\n".join(sorted(available)))
        return
    if args.report not in available or not args.tables:
        parser.error(f"unknown report {args.report!r} or missing --tables")
    params = dict(p.split("=", 1) for p in args.param)
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"obslake-{args.report}").getOrCreate()
    df = available[args.report](spark, args.tables, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
