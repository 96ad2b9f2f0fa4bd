"""Ready-made streaming jobs over a folder of topic files.

Each job reads ``{data_dir}/tx_messages.parquet`` as a file stream standing
in for the topic, runs until everything present is processed, and returns
the resulting table. Tables and checkpoints go to a fresh folder under the
shared checkpoint folder. With a broker, call the functions in
:mod:`ledgerflow.streaming.ingest` and :mod:`ledgerflow.streaming.running`
with ``source_format="kafka"`` instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schemas import INGESTED
from ledgerflow.session import new_run_dir
from ledgerflow.streaming.bursts import read_bursts, run_bursts
from ledgerflow.streaming.clean import read_clean_table, run_clean_table
from ledgerflow.streaming.ingest import run_ingest_once
from ledgerflow.streaming.latency import latency_profile
from ledgerflow.streaming.sessions import read_sessions, run_sessions
from ledgerflow.streaming.running import current_revenue, late_window_totals, running_totals, start_running_revenue


def topic_files(data_dir: str) -> tuple[str, dict[str, str]]:
    """Source glob and options that stream the topic file of a table folder."""
    folder = data_dir.rstrip("/")
    return f"{folder}/tx_messages.parquet*", {"basePath": folder}


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole topic and return the ingested table."""
    run_dir = new_run_dir(spark, "ingest")
    source, options = topic_files(data_dir)
    run_ingest_once(
        spark,
        source,
        f"{run_dir}/table",
        f"{run_dir}/checkpoint",
        source_format="parquet",
        source_options=options,
    )
    return spark.read.parquet(f"{run_dir}/table").select(*INGESTED.fieldNames())


def build_clean_stream_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic into the clean table and its quarantine, and return the clean table."""
    run_dir = new_run_dir(spark, "clean")
    source, options = topic_files(data_dir)
    run_clean_table(spark, source, f"{run_dir}/clean", f"{run_dir}/quarantine", source_format="parquet", source_options=options)
    return read_clean_table(spark, f"{run_dir}/clean")


def customer_payment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic into payment sessions and return them."""
    table = new_run_dir(spark, "sessions")
    source, options = topic_files(data_dir)
    run_sessions(spark, source, table, source_format="parquet", source_options=options)
    return read_sessions(spark, table)


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic and return the alerts for customers who fail three times in ten minutes."""
    table = new_run_dir(spark, "bursts")
    source, options = topic_files(data_dir)
    run_bursts(spark, source, table, source_format="parquet", source_options=options)
    return read_bursts(spark, table)


def _whole_topic_totals(spark: SparkSession, data_dir: str, totals_of: Callable[[DataFrame], DataFrame]) -> str:
    """Run a totals stream over the whole topic and return the folder of its totals."""
    run_dir = new_run_dir(spark, "running-totals")
    source, options = topic_files(data_dir)
    query = start_running_revenue(
        spark,
        source,
        f"{run_dir}/totals",
        f"{run_dir}/checkpoint",
        source_format="parquet",
        available_now=True,
        source_options=options,
        totals_of=totals_of,
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return f"{run_dir}/totals"


def stream_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the running totals over the whole topic and return the current totals."""
    return current_revenue(spark, _whole_topic_totals(spark, data_dir, running_totals))


def stream_late_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per event day that close an hour after the day, with later messages counted apart."""
    totals = _whole_topic_totals(spark, data_dir, late_window_totals)
    return current_revenue(spark, totals, by=("ds",), more=("late_rows",))


def ingest_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic keeping broker times, and profile the wait per micro-batch and day."""
    run_dir = new_run_dir(spark, "latency")
    source, options = topic_files(data_dir)
    run_ingest_once(
        spark,
        source,
        f"{run_dir}/table",
        f"{run_dir}/checkpoint",
        source_format="parquet",
        keep=("timestamp",),
        source_options=options,
    )
    return latency_profile(spark.read.parquet(f"{run_dir}/table"))
