"""Run one job from the command line.

    python -m marginlens list
    python -m marginlens run override_recommendations /data/pricing /out/recs [--format parquet|json|csv]

``run`` reads the tables in the folder, runs the job and writes its result to
the output path. Jobs that write tables of their own (builds, streams, the
report) also put those under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marginlens.plans import analysis, builds, report
from marginlens.sources import csv as csv_io


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``(spark, folder)`` job of the analysis, build and report modules."""
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in (analysis, builds, report):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith(("load_", "_")):
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "folder"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marginlens", description="Pricing and margin analytics on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding <table>.parquet inputs")
    run.add_argument("out", help="where to write the result")
    run.add_argument("--format", choices=("parquet", "json", "csv"), default="parquet")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        print("\n".join(available))
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"marginlens-{args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.format == "csv":
        csv_io.write_csv(result, args.out)
    elif args.format == "json":
        result.write.mode("overwrite").option("ignoreNullFields", "false").json(args.out)
    else:
        result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
