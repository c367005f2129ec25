"""Run a job from the command line.

    python -m rxlens list
    python -m rxlens run stock_report /data/pharmacy --show 20
    python -m rxlens run monthly_sales /data/pharmacy --out /data/reports/monthly --format csv

Jobs read their tables from the given folder. ``--out`` writes the result (Parquet by
default); without it the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rxlens.plans import diagnosis, ingest, sales, streams

_MODULES = (sales, ingest, diagnosis, streams)
_HELPERS = {"load_sales", "model_path", "fit_and_store_model", "stored_model"}


def jobs() -> dict:
    """Every runnable job by name: functions of the plans taking (spark, folder)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in _HELPERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rxlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding the input tables")
    run.add_argument("--out", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'python -m rxlens list'")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"rxlens-{args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
