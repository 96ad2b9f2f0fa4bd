"""Alerts for customers whose payments fail several times in a short while.

A failed payment raises an alert when two others of the same customer came since the last
alert and the earlier of them lies within the window. Counting then starts anew. Failures
count in the order in which the broker took them, whenever they arrive.

Each transaction counts once, by the message that the broker took first; the state also
remembers all customers and days that its messages named, so a payment can move. For every
customer that a micro-batch touches, alerts are found anew from the first touched day on.
At most two failures matter across midnight; they are stored with each day's alerts. As
messages come nearly in order, this rarely reads more than the current day.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerflow import constants as C
from ledgerflow.functions import utc_day
from ledgerflow.sources.messages import decode_messages
from ledgerflow.sources.stream import read_message_stream
from ledgerflow.streaming import versions

WINDOW = 600
_CUSTOMER_DAY = [T.StructField("day", T.IntegerType()), T.StructField("user_id", T.IntegerType())]

PLACED_FAILURE = T.StructType(
    [
        *_CUSTOMER_DAY,
        T.StructField("id_transaction", T.StringType()),
        T.StructField("epoch", T.LongType()),
        T.StructField("present", T.BooleanType()),
        T.StructField("at", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)
# One row for each alert, and one without an id for each customer and day, with the times still open at its end.
ALERT_ROW = T.StructType(
    [
        *_CUSTOMER_DAY,
        T.StructField("id_transaction", T.StringType()),
        T.StructField("first_at", T.LongType()),
        T.StructField("at", T.LongType()),
        T.StructField("open", T.ArrayType(T.LongType())),
    ]
)


def placed_failures(messages: DataFrame) -> DataFrame:
    """Each transaction with its kept message, and the customer and day of every failure among its messages."""
    decoded = decode_messages(messages, keep=("timestamp", "partition", "offset")).where(F.col("id_transaction").isNotNull())
    failed = (F.col("statut") == F.lit(C.FAILED)) & F.col("user_id").isNotNull()
    place = F.when(failed, F.struct(F.unix_date(utc_day("timestamp")).alias("day"), "user_id"))
    message = F.struct("place", F.unix_micros("timestamp").alias("at"), "partition", "offset")
    return (
        decoded.withColumn("place", place)
        .groupBy("id_transaction")
        .agg(F.min_by(message, F.struct("timestamp", "partition", "offset")).alias("kept"), F.collect_set("place").alias("places"))
    )


def _placed(transactions: DataFrame, epoch: int) -> DataFrame:
    rows = transactions.withColumn("place", F.explode("places"))
    present = F.col("place").eqNullSafe(F.col("kept.place"))
    return rows.select("place.*", "id_transaction", F.lit(epoch).cast("long").alias("epoch"), present.alias("present"), "kept.at", "kept.partition", "kept.offset")


def _find_alerts(window: int):
    """Task over failures sorted by customer and time; it holds two times, whatever a customer's number of failures."""
    names = ["user_id", "day", "id_transaction", "present", "at", "open"]

    def find(batches):
        user, day, recent = None, None, []
        for batch in batches:
            found = []
            for row_user, row_day, name, present, at, before in zip(*(batch[n].to_pylist() for n in names), strict=True):
                if (row_user, row_day) != (user, day):
                    if user is not None:
                        found.append((day, user, None, None, None, recent))
                    if row_user != user:
                        recent = before or []
                    user, day = row_user, row_day
                if not present:
                    continue
                if len(recent) == 2 and at - recent[0] <= window * 1_000_000:
                    found.append((day, user, name, recent[0], at, None))
                    recent = []
                else:
                    recent = [*recent[-1:], at]
            yield _alert_rows(found)
        if user is not None:
            yield _alert_rows([(day, user, None, None, None, recent)])

    return find


def _alert_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
    columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ALERT_ROW.fieldNames())


def alerts_from(failures: DataFrame, touched: DataFrame, earlier: DataFrame, window: int = WINDOW) -> DataFrame:
    """Alerts of the ``touched`` customers from their first touched day on.

    ``failures`` are all stored placed failures, ``earlier`` the alert rows of earlier micro-batches.
    """
    starts = touched.groupBy("user_id").agg(F.min("day").alias("from_day"))
    first_day = starts.agg(F.coalesce(F.min("from_day"), F.lit(0))).first()[0]  # prunes the stored days
    opened = earlier.where((F.col("day") >= first_day - 1) & F.col("id_transaction").isNull())
    opened = opened.groupBy("user_id", (F.col("day") + 1).alias("from_day")).agg(F.max_by("open", "epoch").alias("open"))
    starts = starts.join(opened, ["user_id", "from_day"], "left")
    latest = F.max_by(F.struct("present", "at", "partition", "offset"), "epoch").alias("f")
    current = (
        failures.where(F.col("day") >= first_day)
        .join(starts, "user_id")
        .where("day >= from_day")
        .groupBy("user_id", "day", "id_transaction")
        .agg(latest, F.first("open").alias("open"))
        .select("user_id", "day", "id_transaction", "f.*", "open")
    )
    ordered = current.repartition("user_id").sortWithinPartitions("user_id", "day", "at", "partition", "offset")
    return ordered.mapInArrow(_find_alerts(window), ALERT_ROW)


def start_bursts(
    spark: SparkSession,
    source: str,
    table: str,
    source_format: str = "kafka",
    available_now: bool = False,
    source_options: dict[str, str] | None = None,
    window: int = WINDOW,
) -> StreamingQuery:
    """Start the stream into ``{table}/failures`` and ``{table}/alerts``, or go on from its checkpoint.

    ``window`` is in seconds, a day at most.
    """
    failure_table, alert_table = f"{table}/failures", f"{table}/alerts"
    stored_alert = T.StructType([*ALERT_ROW.fields, T.StructField("epoch", T.LongType())])
    failures, alerts = versions.open_table(spark, failure_table, PLACED_FAILURE), versions.open_table(spark, alert_table, stored_alert)
    write_failures = versions.write_epochs(spark, f"{failure_table}/{failures.version}", by=("day",))
    write_alerts = versions.write_epochs(spark, f"{alert_table}/{alerts.version}", by=("day",))

    def write(transactions: DataFrame, epoch: int) -> None:
        write_failures(_placed(transactions, epoch).select(*PLACED_FAILURE.fieldNames()), epoch)
        stored = versions.read_table(spark, failure_table)
        found = alerts_from(stored, stored.where(F.col("epoch") == epoch), versions.read_table(spark, alert_table), window)
        write_alerts(found.withColumn("epoch", F.lit(epoch).cast("long")), epoch)

    stream = read_message_stream(spark, source, source_format, **(source_options or {}))
    writer = (
        placed_failures(stream)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{failure_table}/{failures.version}/checkpoint")
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_bursts(spark: SparkSession, source: str, table: str, **kwargs) -> None:
    """Process everything the source holds now, then stop (raises if the run fails)."""
    versions.finish(start_bursts(spark, source, table, available_now=True, **kwargs))


def read_bursts(spark: SparkSession, table: str) -> DataFrame:
    """One row for each alert: ``id_transaction, user_id, first_failed_at, alerted_at``."""
    rows = versions.read_table(spark, f"{table}/alerts")
    latest = rows.where(F.col("id_transaction").isNull()).groupBy("user_id", "day").agg(F.max("epoch").alias("epoch"))
    alerts = rows.where(F.col("id_transaction").isNotNull()).join(latest, ["user_id", "day", "epoch"])
    return alerts.select("id_transaction", "user_id", F.timestamp_micros("first_at").alias("first_failed_at"), F.timestamp_micros("at").alias("alerted_at"))
