"""Round trips through the file sinks: what is written reads back the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.enrich import transform_batch, with_event_day
from ledgerflow.plans.etl import DEFAULT_NOW
from ledgerflow.schemas import BATCH, CLEAN, TRANSACTION_FIELDS
from ledgerflow.session import new_run_dir
from ledgerflow.sources import files as sinks
from ledgerflow.sources.landing import landing_records, read_landing_folder
from ledgerflow.sources.messages import decode_messages
from ledgerflow.sources.stream import write_messages
from ledgerflow.sources.tables import quality_batches, tx_messages


def write_raw_batches_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every day's batch rows as JSON Lines, one folder per day, and read them back."""
    path = f"{new_run_dir(spark, 'raw-json')}/raw"
    sinks.write_json_lines(quality_batches(spark, data_dir), path)
    return sinks.read_json_lines(spark, path, BATCH)


def clean_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich batch rows, write them as CSV per day, read them back with the clean schema."""
    path = f"{new_run_dir(spark, 'clean-csv')}/clean"
    sinks.write_csv(transform_batch(quality_batches(spark, data_dir), now=DEFAULT_NOW), path)
    return sinks.read_csv(spark, path, CLEAN)


def produce_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every batch row to a topic folder and read the published key and value back."""
    path = f"{new_run_dir(spark, 'topic')}/shop_transactions"
    write_messages(quality_batches(spark, data_dir), path, format="parquet")
    return spark.read.parquet(path).select("key", "value")


def stream_to_daily_files(spark: SparkSession, data_dir: str, max_records: int = 10_000) -> DataFrame:
    """Turn decoded topic messages into daily landing files (JSON arrays) and read them back.

    The day is the UTC date of each message's event time; messages whose
    event time is unreadable are left out. Files are chunked so that none
    holds more than about ``max_records`` records.
    """
    decoded = decode_messages(tx_messages(spark, data_dir), keep=())
    dated = with_event_day(decoded)
    path = f"{new_run_dir(spark, 'daily-files')}/landing"
    sinks.write_json_array_files(dated, path, max_records=max_records)
    return landing_records(read_landing_folder(spark, path), keep=("ds",)).select("ds", *TRANSACTION_FIELDS)
