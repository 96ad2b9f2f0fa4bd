"""Ingested tables that can be compacted and rebuilt while the ingest goes on.

A table is a folder with one small pointer file that says where its rows are:

* a version folder with the stream's checkpoint and one folder for each micro-batch;
* the compacted folder that stands for the micro-batches before a certain one.

Readers open what the pointer names. Compaction and rebuilding write new folders first and
replace the pointer last, in one step, so readers see the old rows or the new ones but
never a mixture, and work that breaks off changes nothing. Only one maintenance job may
work on a table at a time; the ingest needn't stop for a compaction. Folders that the
pointer no longer names stay until the owner of the table deletes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.schemas import TRANSACTION
from ledgerflow.sources.messages import decode_messages
from ledgerflow.sources.storage import folder_names, path_exists, read_text, replace_text, stored_bytes
from ledgerflow.sources.stream import read_message_stream
from ledgerflow.streaming.ingest import stamp_processing_time

POINTER = "current.json"
FILE_BYTES = 128 << 20


class TableChangedError(RuntimeError):
    """The table was switched by another job in the meantime."""


class Pointer(NamedTuple):
    """Where a table's rows are. ``schema`` is the JSON text of its columns' types."""

    version: str
    schema: str
    compacted: str | None = None
    next_epoch: int = 0


def current(spark: SparkSession, table: str) -> Pointer | None:
    """The table's pointer; None when there is no table yet."""
    text = read_text(spark, f"{table}/{POINTER}")
    return Pointer(**json.loads(text)) if text is not None else None


def switch(spark: SparkSession, table: str, before: Pointer | None, after: Pointer) -> None:
    """Make readers follow ``after``; refuses when the table no longer follows ``before``."""
    if current(spark, table) != before:
        raise TableChangedError(f"{table} was changed by another job; nothing was switched")
    replace_text(spark, f"{table}/{POINTER}", json.dumps(after._asdict()))


def new_version(schema: T.StructType) -> Pointer:
    return Pointer(f"version-{uuid.uuid4().hex}", schema.json())


def complete_epochs(spark: SparkSession, table: str, pointer: Pointer) -> list[int]:
    """Micro-batches that were written whole and aren't part of the compacted folder.

    The stream writes one after the other, so only the last can be incomplete.
    """
    folder = f"{table}/{pointer.version}"
    names = [name.removeprefix("batch=") for name in folder_names(spark, folder)]
    epochs = sorted(int(name) for name in names if name.isdecimal() and int(name) >= pointer.next_epoch)
    if epochs and not path_exists(spark, f"{folder}/batch={epochs[-1]}/_SUCCESS"):
        epochs.pop()
    return epochs


def open_table(spark: SparkSession, table: str, schema: T.StructType) -> Pointer:
    """The table's pointer; a table that doesn't exist yet begins empty, with ``schema``."""
    pointer = current(spark, table)
    if pointer is None:
        pointer = new_version(schema)
        switch(spark, table, None, pointer)
    return pointer


def _folders(table: str, pointer: Pointer, epochs: Sequence[int]) -> list[str]:
    names = [pointer.compacted] if pointer.compacted else []
    return [f"{table}/{pointer.version}/{name}" for name in [*names, *(f"batch={epoch}" for epoch in epochs)]]


def _read(spark: SparkSession, table: str, pointer: Pointer, epochs: Sequence[int]) -> DataFrame:
    columns, folders = T.StructType.fromJson(json.loads(pointer.schema)), _folders(table, pointer, epochs)
    if not folders:
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).option("basePath", f"{table}/{pointer.version}").parquet(*folders).select(*columns.fieldNames())


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The table's rows as of now."""
    pointer = current(spark, table)
    if pointer is None:
        raise FileNotFoundError(f"no table in {table}")
    return _read(spark, table, pointer, complete_epochs(spark, table, pointer))


def write_epochs(spark: SparkSession, folder: str, by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """Micro-batch writer: one folder each, partitioned ``by`` columns.

    After a failure, Spark runs the last micro-batch again; when its folder is complete it is left as it is.
    """

    def write(rows: DataFrame, epoch: int) -> None:
        path = f"{folder}/batch={epoch}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            rows.write.mode("overwrite").partitionBy(*by).parquet(path)

    return write


def _start(spark: SparkSession, source: str, table: str, pointer: Pointer, source_format: str, available_now: bool, source_options: dict[str, str] | None) -> StreamingQuery:
    stream = read_message_stream(spark, source, source_format, **(source_options or {}))
    columns = T.StructType.fromJson(json.loads(pointer.schema))
    fields = T.StructType([field for field in columns if field.name != "processing_timestamp"])
    folder = f"{table}/{pointer.version}"
    writer = (
        stamp_processing_time(decode_messages(stream, keep=(), fields=fields))
        .writeStream.foreachBatch(write_epochs(spark, folder))
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def finish(query: StreamingQuery) -> None:
    """Wait until a bounded run ends; raises if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def table_schema(fields: T.StructType) -> T.StructType:
    """Message fields plus the time of the ingest."""
    return T.StructType([*fields.fields, T.StructField("processing_timestamp", T.TimestampType())])


def ingest_table(
    spark: SparkSession,
    source: str,
    table: str,
    source_format: str = "kafka",
    available_now: bool = False,
    source_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start the ingest into the table's current version, going on from its checkpoint.

    A table that doesn't exist yet begins with the six transaction fields.
    """
    pointer = open_table(spark, table, table_schema(TRANSACTION))
    return _start(spark, source, table, pointer, source_format, available_now, source_options)


def run_ingest_table(spark: SparkSession, source: str, table: str, **kwargs) -> None:
    """Ingest everything the source holds now, then stop (raises if the run fails)."""
    finish(ingest_table(spark, source, table, available_now=True, **kwargs))


def compact_table(
    spark: SparkSession,
    table: str,
    file_bytes: int = FILE_BYTES,
    arrange: Callable[[DataFrame], DataFrame] | None = None,
    by: Sequence[str] = (),
) -> None:
    """Rewrite all complete micro-batches as files of about ``file_bytes`` and switch readers to them.

    Small files are read together and written without a shuffle, and no row changes.
    ``arrange`` lays out the rows itself instead, for tables partitioned ``by`` columns, and
    may leave out rows that its readers no longer see.
    """
    pointer = current(spark, table)
    if pointer is None:
        raise FileNotFoundError(f"no table in {table}")
    epochs = complete_epochs(spark, table, pointer)
    if not epochs:
        return
    rows = _read(spark, table, pointer, epochs)
    files = -(-stored_bytes(spark, _folders(table, pointer, epochs)) // file_bytes)
    compacted = f"batch=compacted-{uuid.uuid4().hex}"
    (arrange(rows) if arrange else rows.coalesce(max(files, 1))).write.partitionBy(*by).parquet(f"{table}/{pointer.version}/{compacted}")
    switch(spark, table, pointer, pointer._replace(compacted=compacted, next_epoch=epochs[-1] + 1))


def rebuild_table(
    spark: SparkSession,
    source: str,
    table: str,
    fields: T.StructType,
    source_format: str = "kafka",
    source_options: dict[str, str] | None = None,
) -> None:
    """Read the topic again from its earliest offset with other ``fields``, then switch readers to the result.

    The new version has a checkpoint of its own, from which :func:`ingest_table` goes on
    after the switch. Until then readers, and an ingest that still runs, keep the old version.
    """
    before = current(spark, table)
    pointer = new_version(table_schema(fields))
    finish(_start(spark, source, table, pointer, source_format, True, source_options))
    switch(spark, table, before, pointer)
