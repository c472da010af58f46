"""Command line: run the jobs as a Spark application.

    python -m spendlens report   --input EXPORTS --prefix OUT/run_ [--threshold 10] [--alert-pct 2.5]
    python -m spendlens generate --campaigns CATALOGUE.parquet --output FACTS_DIR [--rows 1500000]
    python -m spendlens simulate --campaigns CATALOGUE.parquet --output FACTS_DIR --prefix OUT/run_
    python -m spendlens ingest   --input EXPORTS --table TABLE --quarantine Q --rejected R

The same module works under ``spark-submit``; the master and resources come from its options.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys

from pyspark.sql import SparkSession

from spendlens.plans import csv_to_fact_table, efficiency_report, synthetic_facts_export, synthetic_report
from spendlens.sources import numbered_lines
from spendlens.sources.synthetic import DEFAULT_POOL_SIZE, DEFAULT_ROWS


def _report_options(args: argparse.Namespace) -> dict:
    return {
        "threshold": args.threshold,
        "alert_pct": args.alert_pct,
        "k": args.k,
        "only_inefficient": not args.all_campaigns,
        "single_file": not args.many_files,
    }


def _print_summary(result) -> None:
    if result.path is None:
        print(json.dumps({"report": None, "reason": "no input rows"}))
        return
    print(json.dumps({"report": result.path, **result.summary.asDict()}))


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="spendlens", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)

    def report_flags(q: argparse.ArgumentParser) -> None:
        q.add_argument("--prefix", required=True, help="report folder prefix; the run id is appended")
        q.add_argument("--run-id", default=None, help="defaults to the local time as yyyyMMdd_HHmmss")
        q.add_argument("--threshold", type=float, default=10.0, help="EUR per conversion")
        q.add_argument("--alert-pct", type=float, default=2.5)
        q.add_argument("-k", type=int, default=10, help="rows in the worst-campaign preview")
        q.add_argument("--all-campaigns", action="store_true", help="export every campaign")
        q.add_argument("--many-files", action="store_true", help="write the export in parallel, as several files")

    def generate_flags(q: argparse.ArgumentParser) -> None:
        q.add_argument("--campaigns", required=True, help="Parquet catalogue with campaign_name")
        q.add_argument("--output", required=True, help="folder for the CSV facts")
        q.add_argument("--rows", type=int, default=DEFAULT_ROWS)
        q.add_argument("--seed", type=int, default=0)
        q.add_argument("--end-date", default=None, help="yyyy-mm-dd, excluded; defaults to today")
        q.add_argument("--pool-size", type=int, default=DEFAULT_POOL_SIZE)

    report = sub.add_parser("report", help="efficiency report over headered CSV exports")
    report.add_argument("--input", required=True, nargs="+", help="CSV files, folders or globs")
    report.add_argument("--missing-ok", action="store_true", help="skip absent inputs")
    report.add_argument("--reject-incomplete", action="store_true", help="leave out files without a required column")
    report.add_argument("--strict", action="store_true", help="fail on lines that cannot be read")
    report_flags(report)

    generate = sub.add_parser("generate", help="write synthetic campaign facts as CSV")
    generate_flags(generate)

    simulate = sub.add_parser("simulate", help="generate synthetic facts, then report on them")
    generate_flags(simulate)
    report_flags(simulate)

    ingest = sub.add_parser("ingest", help="ingest CSV exports into a date-partitioned table")
    ingest.add_argument("--input", required=True, nargs="+")
    ingest.add_argument("--table", required=True)
    ingest.add_argument("--quarantine", required=True)
    ingest.add_argument("--rejected", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName(f"spendlens-{args.command}").getOrCreate()
    try:
        if args.command == "report":
            result = efficiency_report(
                spark, args.input, args.prefix, args.run_id, args.missing_ok, args.strict,
                "reject" if args.reject_incomplete else "fail",
                **_report_options(args),
            )
            _print_summary(result)
        elif args.command == "generate":
            campaigns = spark.read.parquet(args.campaigns)
            out = synthetic_facts_export(
                campaigns, args.output, args.rows, args.seed, args.end_date, args.pool_size
            )
            print(json.dumps({"facts": out.path, "rows": out.rows, "bytes": out.bytes}))
        elif args.command == "simulate":
            campaigns = spark.read.parquet(args.campaigns)
            result = synthetic_report(
                spark, campaigns, args.output, args.prefix, args.run_id, args.rows, args.seed,
                args.end_date, args.pool_size, **_report_options(args),
            )
            _print_summary(result)
        else:
            with numbered_lines(spark, args.input) as lines:
                result = csv_to_fact_table(lines, args.table, args.quarantine, args.rejected)
                print(json.dumps({"table": args.table, "rejected_files": result.rejected.count()}))
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
