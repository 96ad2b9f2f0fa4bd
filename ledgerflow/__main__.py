"""Command line: run a job over a folder of tables.

    python -m ledgerflow etl --data-dir /data/payments --out /shared/etl
    python -m ledgerflow routing --data-dir /data/payments --out /shared/routing
    python -m ledgerflow ingest --source shop_transactions --format kafka \\
        --table /shared/ingested --checkpoint /shared/ingested_cp \\
        --option kafka.bootstrap.servers=broker:9092
    python -m ledgerflow report load_summary --data-dir /data/payments --out /shared/reports/load_summary

The same module runs under ``spark-submit`` (``spark-submit -m`` is not
available, so submit ``ledgerflow/__main__.py``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

REPORTS = (
    "add_tax",
    "amount_quantiles_daily",
    "anomaly_rate",
    "approx_daily_distinct_users",
    "average_amount",
    "batch_counts",
    "build_alerts",
    "check_accepted_values",
    "check_amount_range",
    "check_min_rows",
    "check_not_null",
    "check_payment_methods",
    "check_row_count_between",
    "check_unique_ids",
    "column_null_profile",
    "daily_method_counts",
    "daily_status_counts",
    "daily_tax_totals",
    "distinct_invalid_values",
    "failure_rate_by_method",
    "filter_invalid_rows",
    "final_report",
    "flag_high_value",
    "gate_route_disagreements",
    "list_anomalies",
    "load_summary",
    "overall_summary",
    "per_user_totals",
    "quality_gate",
    "quality_report",
    "route_batches",
    "success_rate",
    "top_payment_method",
    "total_revenue",
    "transform_batch",
)


def _options(pairs: list[str]) -> dict[str, str]:
    out = {}
    for pair in pairs:
        key, sep, value = pair.partition("=")
        if not sep:
            raise SystemExit(f"--option expects key=value, got {pair!r}")
        out[key] = value
    return out


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerflow", description="Payment-data jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)

    etl = sub.add_parser("etl", help="daily ETL with its quality gate")
    etl.add_argument("--data-dir", required=True)
    etl.add_argument("--out", required=True)
    etl.add_argument("--dates", nargs="*", help="only these days (YYYY-MM-DD); others are left as written")
    etl.add_argument("--now", help="processing time stamp (ISO); default: the run's start")
    etl.add_argument("--fail-on-gate", action="store_true", help="exit with an error when a day fails the gate")

    routing = sub.add_parser("routing", help="daily quality routing: manifests, alerts, loaded rows")
    routing.add_argument("--data-dir", required=True)
    routing.add_argument("--out", required=True)
    routing.add_argument("--dates", nargs="*", help="only these days (YYYY-MM-DD); others are left as written")
    routing.add_argument("--now")

    ingest = sub.add_parser("ingest", help="stream the topic into the ingested table")
    ingest.add_argument("--source", required=True, help="topic name (kafka) or folder/glob of topic files")
    ingest.add_argument("--format", default="kafka")
    ingest.add_argument("--table", required=True)
    ingest.add_argument("--checkpoint", required=True)
    ingest.add_argument("--sink-format", default="parquet")
    ingest.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    ingest.add_argument("--option", action="append", default=[], help="source option key=value")

    report = sub.add_parser("report", help="write one per-day report as Parquet")
    report.add_argument("name", choices=REPORTS)
    report.add_argument("--data-dir", required=True)
    report.add_argument("--out", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    from ledgerflow import build_session

    spark = build_session()
    now = dt.datetime.fromisoformat(args.now) if getattr(args, "now", None) else None
    if args.command == "etl":
        from ledgerflow.plans.etl import run_etl
        from ledgerflow.sources.tables import batch_calendar, calendar_days, etl_raw_files

        result = run_etl(
            spark,
            etl_raw_files(spark, args.data_dir),
            calendar_days(batch_calendar(spark, args.data_dir), "etl"),
            args.out,
            now=now,
            dates=args.dates or None,
            raise_on_failure=args.fail_on_gate,
        )
        result.show(truncate=False)
    elif args.command == "routing":
        from pyspark.sql import functions as F

        from ledgerflow.plans.quality_routing import run_quality_routing
        from ledgerflow.sources.tables import batch_calendar, calendar_days, quality_batches

        rows = quality_batches(spark, args.data_dir)
        days = calendar_days(batch_calendar(spark, args.data_dir), "quality")
        if args.dates:
            wanted = [dt.date.fromisoformat(d) for d in args.dates]
            rows, days = rows.where(F.col("ds").isin(wanted)), days.where(F.col("ds").isin(wanted))
        outcome = run_quality_routing(spark, rows, days, args.out, now=now)
        outcome.show(truncate=False)
    elif args.command == "ingest":
        from ledgerflow.streaming.ingest import ingest_stream

        query = ingest_stream(
            spark,
            args.source,
            args.table,
            args.checkpoint,
            source_format=args.format,
            sink_format=args.sink_format,
            available_now=args.available_now,
            source_options=_options(args.option),
        )
        query.awaitTermination()
    else:
        from ledgerflow.plans import daily

        getattr(daily, args.name)(spark, args.data_dir).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
