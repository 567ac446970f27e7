"""Command line: refresh the warehouse or print a report.

    python -m reviewmart refresh SOURCES ROOT [--tables t1,t2]
    python -m reviewmart report NAME ROOT [--limit N]

``SOURCES`` is a folder of the six source Parquet tables and ``ROOT`` the
warehouse folder (shared by all executors).  The same module runs under
``spark-submit``; the session comes from the submitting environment.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from reviewmart.plans import reports
from reviewmart.plans.warehouse import WAREHOUSE_TABLES, build_tables, open_latest
from reviewmart.sources.catalog import read_sources


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reviewmart")
    commands = parser.add_subparsers(dest="command", required=True)
    refresh = commands.add_parser("refresh", help="build, check and publish the warehouse")
    refresh.add_argument("sources")
    refresh.add_argument("root")
    refresh.add_argument("--tables", default=",".join(WAREHOUSE_TABLES))
    report = commands.add_parser("report", help="print a report of the newest published warehouse")
    report.add_argument("name")
    report.add_argument("root")
    report.add_argument("--limit", type=int, default=50)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"reviewmart-{args.command}").getOrCreate()
    if args.command == "refresh":
        names = [n for n in args.tables.split(",") if n]
        run_path, counts = build_tables(spark, read_sources(spark, args.sources), args.root, names)
        print(f"published {run_path}")
        counts.show(len(names), truncate=False)
    else:
        fn = getattr(reports, args.name, None)
        if fn is None or args.name.startswith("_"):
            parser.error(f"unknown report {args.name}")
        fn(open_latest(spark, args.root)).show(args.limit, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
