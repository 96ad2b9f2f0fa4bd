"""Readers for the tables a job works on.

Every table lives as ``{data_dir}/{name}.parquet``. Readers select the
columns they declare, so Parquet column pruning keeps scans narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.schemas import BATCH, CALENDAR, LANDING_FILE, MESSAGE


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read one table; with ``schema``, no footer is read to infer it."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def _typed(df: DataFrame, schema) -> DataFrame:
    """Only the declared columns, in declared order (the scan reads just these)."""
    return df.select(*schema.fieldNames())


def quality_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily batches handed to the quality checks (seven columns)."""
    return _typed(read_table(spark, data_dir, "quality_batches", BATCH), BATCH)


def quality_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days delivered again, with the ``run_at`` of each rerun."""
    return read_table(spark, data_dir, "quality_reruns").select(*BATCH.fieldNames(), "run_at")


def tx_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records of the payment topic."""
    return _typed(read_table(spark, data_dir, "tx_messages", MESSAGE), MESSAGE)


def etl_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily landing files of the ETL flow, one row per file."""
    return _typed(read_table(spark, data_dir, "etl_raw_files", LANDING_FILE), LANDING_FILE)


def batch_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return _typed(read_table(spark, data_dir, "batch_calendar", CALENDAR), CALENDAR)


def calendar_days(calendar: DataFrame, flow: str) -> DataFrame:
    """The distinct scheduled dates of one daily flow, as a ``ds`` column."""
    return (
        calendar.where((F.col("flow") == F.lit(flow)) & F.col("ds").isNotNull())
        .select("ds")
        .distinct()
    )
