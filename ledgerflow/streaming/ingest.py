"""Stream ingest: topic messages to an append-only table.

Reads the topic from the earliest offset, decodes each value with the fixed
schema (bad messages become all-NULL rows, never dropped), stamps the
micro-batch's processing time and appends every message to the table. The
checkpoint records committed offsets, so a restart on the same checkpoint
continues where the last committed micro-batch ended: nothing is lost and
nothing is written twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.sources.messages import decode_messages
from ledgerflow.sources.storage import path_exists
from ledgerflow.sources.stream import read_message_stream


class CheckpointMismatchError(RuntimeError):
    """A table exists without the checkpoint that wrote it."""


def stamp_processing_time(rows: DataFrame) -> DataFrame:
    """Add ``processing_timestamp``: fixed per micro-batch, shared by its rows."""
    return rows.withColumn("processing_timestamp", F.current_timestamp())


def ingest_rows(stream: DataFrame, keep: Sequence[str] = (), run: int | None = None) -> DataFrame:
    """Decode streaming topic records into ingested rows.

    ``keep`` carries broker columns (for example ``timestamp``) along;
    ``run`` adds a ``run`` column naming the run that wrote each row.
    """
    rows = stamp_processing_time(decode_messages(stream, keep=tuple(keep)))
    if run is not None:
        rows = rows.withColumn("run", F.lit(run).cast("int"))
    return rows


def append_stream_table(
    rows: DataFrame,
    table_path: str,
    checkpoint_path: str,
    format: str = "parquet",
    available_now: bool = False,
) -> StreamingQuery:
    """Append a streaming DataFrame to a table, committing each micro-batch with a checkpoint.

    ``format`` is the table format: ``parquet`` here, ``delta`` where the
    Delta connector is installed.
    """
    writer = (
        rows.writeStream.format(format)
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(table_path)


def ingest_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint_path: str,
    source_format: str = "kafka",
    sink_format: str = "parquet",
    available_now: bool = False,
    run: int | None = None,
    keep: Sequence[str] = (),
    source_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start the ingest and return the running query.

    ``available_now`` processes what the source holds and stops, for
    scheduled runs. The job refuses to start a fresh checkpoint on an existing
    table (a file sink would then silently skip data). A checkpoint without a
    table is a run that failed before its first commit, and goes on.
    """
    if path_exists(spark, table_path) and not path_exists(spark, checkpoint_path):
        raise CheckpointMismatchError(f"table {table_path} belongs to a checkpoint other than {checkpoint_path}")
    stream = read_message_stream(spark, source, source_format, **(source_options or {}))
    return append_stream_table(ingest_rows(stream, keep, run), table_path, checkpoint_path, sink_format, available_now)


def run_ingest_once(spark: SparkSession, source: str, table_path: str, checkpoint_path: str, **kwargs) -> None:
    """Process everything the source holds now, then stop (raises if the run fails)."""
    query = ingest_stream(spark, source, table_path, checkpoint_path, available_now=True, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
