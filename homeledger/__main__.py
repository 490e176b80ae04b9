"""Command line: land raw files, list the jobs, or run one and write its result.

    python -m homeledger land CSV_DIR BASE_DIR [--rates FILE] [--single-line] [--master local[*]]
    python -m homeledger list
    python -m homeledger run JOB BASE_DIR OUT [--format parquet|csv] [--run NAME] [--master local[*]]

``BASE_DIR`` holds the landed tables; ``OUT`` receives the job's result as a
folder of parts. A job that stopped goes on from its last finished stage when
it is called again with the same ``--run`` name. Under spark-submit the
cluster's own session settings apply.
"""

from __future__ import annotations

import argparse
import sys

from homeledger.plans.catalog import describe, jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="homeledger")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    land = sub.add_parser("land", help="turn monthly CSV files into the tables that jobs read")
    land.add_argument("csv_dir")
    land.add_argument("base_dir")
    land.add_argument("--rates", default=None, help="the weekly rate series as CSV")
    land.add_argument("--single-line", action="store_true", help="no field holds a newline, so large files can be split")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("base_dir")
    run.add_argument("out")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--run", default=None, help="a name under which a stopped job can be resumed")
    for command in (land, run):
        command.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            print(f"{name:40s} {describe(fn)}")
        return 0
    if args.command == "run" and args.job not in registry:
        print(f"unknown job {args.job!r}; try: python -m homeledger list", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    from homeledger.plans.landing import land_all
    from homeledger.session import RUN_SETTING
    from homeledger.sources.sinks import write_table

    builder = SparkSession.builder.appName(f"homeledger-{args.job if args.command == 'run' else 'land'}")
    if args.master:
        # a local run starts no web UI; under spark-submit the cluster's settings decide
        builder = builder.master(args.master).config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    if args.command == "land":
        for feed, malformed in land_all(spark, args.csv_dir, args.base_dir, args.rates, not args.single_line).items():
            print(f"{feed}: {malformed} rows with too many or too few fields")
        return 0
    if args.run:
        spark.conf.set(RUN_SETTING, args.run)
    write_table(registry[args.job](spark, args.base_dir), args.out, fmt=args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
