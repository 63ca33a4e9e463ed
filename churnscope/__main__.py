"""Command line for the batch jobs.

    python -m churnscope clean  RAW_FOLDER OUT_FOLDER
    python -m churnscope report RAW_FOLDER OUT_FOLDER
    python -m churnscope dashboard RAW_FOLDER OUT_FOLDER
    python -m churnscope show QUERY RAW_FOLDER [--rows N]

On a cluster, ship the package and submit this file:
``spark-submit --py-files churnscope.zip churnscope/__main__.py report RAW OUT``.

``clean`` writes the seven cleaned tables (with quarantine and audits), ``report``
cleans and writes all twenty-six analyses, ``dashboard`` writes the decoded wide
customer table, and ``show`` prints any query of :mod:`churnscope.runs`.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from churnscope import runs
from churnscope.plans import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="churnscope", description="Bank churn analytics on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("clean", "report", "dashboard"):
        p = sub.add_parser(name)
        p.add_argument("raw_folder")
        p.add_argument("out_folder")
    show = sub.add_parser("show")
    show.add_argument("query")
    show.add_argument("raw_folder")
    show.add_argument("--rows", type=int, default=50)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"churnscope-{args.command}").getOrCreate()
    if args.command == "clean":
        result = jobs.clean_bank_tables(spark, args.raw_folder, args.out_folder)
    elif args.command == "report":
        result = jobs.churn_report(spark, args.raw_folder, args.out_folder)
    elif args.command == "dashboard":
        result = jobs.publish_customer_360(spark, args.raw_folder, args.out_folder)
    else:
        query = getattr(runs, args.query, None)
        if query is None or args.query.startswith("_") or not callable(query):
            parser.error(f"unknown query {args.query!r}")
        result = query(spark, args.raw_folder)
    result.show(getattr(args, "rows", 20), truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
