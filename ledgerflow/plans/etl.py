"""The daily ETL over landing files, and the reports on landing data.

``run_etl`` reads each day's landing files, adds tax and high-value columns,
writes the clean rows as CSV partitioned by day (failing days too, before
the gate), applies the three-rule gate and summarises the days that pass.
Files that are not one JSON array are written to a quarantine table and
give no rows. Any number of days run in one Spark job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import constants as C
from ledgerflow.operators.enrich import transform_batch
from ledgerflow.operators.metrics import merge_grain, method_grain, quality_report, summary_of_grain
from ledgerflow.operators.quality import enforce_gate, failure_names, gate_error, gate_of_counts, gate_passed
from ledgerflow.schemas import BATCH
from ledgerflow.session import new_run_dir
from ledgerflow.sources import files as sinks
from ledgerflow.sources.landing import invalid_landing_files, landing_inventory, landing_records
from ledgerflow.sources.tables import batch_calendar, calendar_days, etl_raw_files, quality_batches

# Processing time used by the ready-made jobs, so their output is repeatable.
DEFAULT_NOW = dt.datetime(2026, 7, 1, 6, 0, 0)


def _date_list(dates: Sequence[dt.date | str]) -> list[dt.date]:
    return [d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in dates]


def run_etl(
    spark: SparkSession,
    landing: DataFrame,
    days: DataFrame,
    out_dir: str,
    now: dt.datetime | str | None = None,
    dates: Sequence[dt.date | str] | None = None,
    minimum: int = C.GATE_MIN_ROWS,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Run the daily ETL over landing files and return one row per expected day.

    Writes ``{out_dir}/clean`` (CSV, header, partitioned by ``ds``),
    ``{out_dir}/quarantine`` (the unreadable files) and
    ``{out_dir}/summary`` (with each failing day's gate error). Nothing is kept in memory between the
    writes: gate and summary come from one aggregate over the clean rows as they were
    written. With ``dates``, only those days are processed.
    Each processed day's folders are replaced, also where the day has no rows any more;
    other days' folders stay, and are neither returned nor raised for. The summary columns are NULL for
    days that fail the gate. With ``raise_on_failure``, one
    :class:`~ledgerflow.operators.quality.QualityGateError` names every
    failing day once all outputs are written.
    """
    if dates is not None:
        wanted = _date_list(dates)
        landing = landing.where(F.col("ds").isin(wanted))
        days = days.where(F.col("ds").isin(wanted))

    clean = transform_batch(landing_records(landing).select(*BATCH.fieldNames()), now)
    sinks.replace_days(sinks.write_csv, clean, f"{out_dir}/clean", days)
    sinks.replace_days(sinks.write_parquet, invalid_landing_files(landing), f"{out_dir}/quarantine", days)
    written = sinks.read_csv(spark, f"{out_dir}/clean").join(days, on="ds", how="left_semi")
    measures = method_grain(written, by=("ds", "statut"))
    counted = measures.select("ds", "statut", F.col("_rows").alias("rows"), (F.col("_rows") - F.col("_amounts")).alias("null_amounts"))
    gate = gate_of_counts(counted, days, minimum)
    summary = summary_of_grain(merge_grain(measures, by=("ds",)))
    passed = gate_passed()
    result = gate.join(summary, on="ds", how="left").select(
        "ds",
        passed.alias("gate_passed"),
        failure_names().alias("failures"),
        *[F.when(passed, F.col(c)).alias(c) for c in ("total_revenue", "avg_montant", "success_rate_pct", "top_payment_method")],
        F.when(passed, F.coalesce(F.col("total_transactions"), F.lit(0)).cast("long")).alias("total_transactions"),
        gate_error(minimum).alias("error"),
    )
    sinks.write_parquet(result, f"{out_dir}/summary")
    summary_table = spark.read.parquet(f"{out_dir}/summary").join(days, on="ds", how="left_semi")
    ordered = summary_table.select(
        "ds",
        "gate_passed",
        "failures",
        "total_revenue",
        "avg_montant",
        "success_rate_pct",
        "top_payment_method",
        "total_transactions",
    )
    if raise_on_failure:
        enforce_gate(summary_table.select("ds", F.col("gate_passed").alias("passed"), "error"))
    return ordered


def _etl_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return etl_raw_files(spark, data_dir), calendar_days(batch_calendar(spark, data_dir), "etl")


def etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily ETL over every scheduled day; outputs go to a fresh shared folder."""
    landing, days = _etl_inputs(spark, data_dir)
    return run_etl(spark, landing, days, new_run_dir(spark, "etl"), now=DEFAULT_NOW)


def rerun_etl_dates(
    spark: SparkSession,
    data_dir: str,
    dates: Sequence[dt.date | str] = ("2026-06-02", "2026-06-21"),
    first_now: dt.datetime = DEFAULT_NOW,
    second_now: dt.datetime = dt.datetime(2026, 7, 2, 6, 0, 0),
) -> DataFrame:
    """Run the ETL over all days, then again for ``dates``; return the clean table.

    Only the rerun days' folders are replaced: they carry the second run's
    ``processed_at`` and every other day keeps the first run's files.
    """
    landing, days = _etl_inputs(spark, data_dir)
    out_dir = new_run_dir(spark, "etl-rerun")
    run_etl(spark, landing, days, out_dir, now=first_now)
    run_etl(spark, landing, days, out_dir, now=second_now, dates=dates)
    clean = sinks.read_csv(spark, f"{out_dir}/clean")
    return clean.select("ds", *[c for c in clean.columns if c != "ds"])


def read_raw_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every readable landing file, tagged with day and file name."""
    return landing_records(etl_raw_files(spark, data_dir)).select(
        "ds", "file_name", *[c for c in BATCH.fieldNames() if c != "ds"]
    )


def invalid_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files that are not exactly one JSON array."""
    return invalid_landing_files(etl_raw_files(spark, data_dir))


def etl_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The routing flow's quality report over the ETL's landing records, per scheduled day."""
    landing, days = _etl_inputs(spark, data_dir)
    return quality_report(landing_records(landing), days)


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: files, readable and unreadable files, records and write times."""
    return landing_inventory(etl_raw_files(spark, data_dir))


def missing_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled (flow, day) pairs that received no rows at all.

    A quality day is missing when no batch row has its date; an ETL day when
    none of its landing files yields a readable record.
    """
    calendar = batch_calendar(spark, data_dir).where(F.col("ds").isNotNull()).select("flow", "ds").distinct()
    quality_days = quality_batches(spark, data_dir).select(F.lit("quality").alias("flow"), "ds")
    etl_days = landing_records(etl_raw_files(spark, data_dir)).select(F.lit("etl").alias("flow"), "ds")
    present = quality_days.unionByName(etl_days).distinct()
    return calendar.join(present, on=["flow", "ds"], how="left_anti")
