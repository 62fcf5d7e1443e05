"""Command line for the batch report run.

    spark-submit marketlens/__main__.py --purchases PATH --merchants PATH --output ROOT
    python -m marketlens --purchases PATH --merchants PATH --output ROOT

Reads purchases (Parquet) and the merchant list (headed CSV by default, or
Parquet with ``--merchants-format parquet``), builds the clean fact once and
publishes the nine reports under ``ROOT/run_<run id>/``.  ``--resume`` with
the run id of a stopped run finishes it.  The manifest is printed at the end.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from marketlens.plans.publish import publish_reports
from marketlens.sources.readers import read_merchants, read_merchants_csv, read_purchases


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="marketlens", description="Publish the advisory reports.")
    parser.add_argument("--purchases", required=True, help="folder or file of purchase Parquet")
    parser.add_argument("--merchants", required=True, help="merchant list folder")
    parser.add_argument("--merchants-format", choices=["csv", "parquet"], default="csv")
    parser.add_argument("--output", required=True, help="root folder of report runs")
    parser.add_argument("--run-id", default=None, help="YYYYMMDD_HHMMSS; default: start time")
    parser.add_argument("--resume", action="store_true", help="finish a stopped run with --run-id")
    parser.add_argument("--release-fact", action="store_true", help="remove the run's stored clean fact once all reports are complete")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    if args.resume and not args.run_id:
        raise SystemExit("--resume needs --run-id")
    spark = SparkSession.builder.appName("marketlens-report-run").getOrCreate()
    purchases = read_purchases(spark, args.purchases)
    if args.merchants_format == "csv":
        merchants = read_merchants_csv(spark, args.merchants)
    else:
        merchants = read_merchants(spark, args.merchants)
    manifest = publish_reports(
        purchases, merchants, args.output, args.run_id, resume=args.resume, keep_fact=not args.release_fact
    )
    manifest.show(truncate=False)


if __name__ == "__main__":
    main()
