"""From the payment topic to a clean table with one row for each transaction.

One stream feeds two tables. A payment is valid when it has an id, a readable day, an
amount and an accepted status. Of all valid messages with one id, the clean table keeps
the one that the broker took first, even when it arrives last; all other messages go to a
quarantine with the rules they break.

Spark's state store holds the kept message of every id, so a micro-batch touches only the
ids it brings. It writes their rows to a folder of its own and marks those that had come
before; a marked row takes the place of the id's rows in earlier folders. Nothing is
rewritten until the table is compacted. The state grows with the number of transactions:
on a large topic, use Spark's RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions import event_day, is_missing
from ledgerflow.operators.enrich import add_tax, flag_high_value, is_accepted
from ledgerflow.schemas import TRANSACTION, TRANSACTION_FIELDS
from ledgerflow.sources.messages import decode_messages
from ledgerflow.sources.stream import read_message_stream
from ledgerflow.streaming import versions

MESSAGE_ID = ("topic", "partition", "offset")

CLEAN_PAYMENT = T.StructType(
    [
        T.StructField("ds", T.DateType()),
        *TRANSACTION.fields,
        T.StructField("montant_ttc", T.DoubleType()),
        T.StructField("is_high_value", T.BooleanType()),
    ]
)
# What the stream adds: the micro-batch that wrote a row, and whether its id had come before.
STORED_PAYMENT = T.StructType([*CLEAN_PAYMENT.fields, T.StructField("epoch", T.LongType()), T.StructField("again", T.BooleanType())])

QUARANTINED = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        *TRANSACTION.fields,
        T.StructField("broken_rules", T.ArrayType(T.StringType())),
        T.StructField("value", T.BinaryType()),
    ]
)


def broken_rules() -> Column:
    """Names of the rules that a decoded payment with its day ``ds`` breaks; empty for a valid one."""
    rules = {
        "missing_id": F.col("id_transaction").isNull(),
        "unreadable_day": F.col("ds").isNull(),
        "missing_amount": is_missing("montant"),
        "invalid_status": ~is_accepted("statut"),
    }
    return F.array_compact(F.array(*(F.when(broken, F.lit(name)) for name, broken in rules.items())))


def kept_messages(messages: DataFrame) -> DataFrame:
    """Of each valid transaction the message taken first, with its number of ``copies``, and every invalid message.

    Ties go to the lower partition, then the lower offset. Works on batches and streams.
    """
    decoded = decode_messages(messages, keep=(*MESSAGE_ID, "timestamp", "value")).withColumn("ds", event_day("event_timestamp"))
    checked = decoded.withColumn("broken_rules", broken_rules())
    valid = F.size("broken_rules") == 0
    row = F.struct(*MESSAGE_ID, "timestamp", "ds", *TRANSACTION_FIELDS, "broken_rules", F.when(~valid, F.col("value")).alias("value"))
    grouped = checked.groupBy(F.when(valid, F.col("id_transaction")).alias("valid_id"), F.when(~valid, F.struct(*MESSAGE_ID)).alias("invalid_message"))
    kept = grouped.agg(F.min_by(row, F.struct("timestamp", "partition", "offset")).alias("kept"), F.count(F.lit(1)).alias("copies"))
    return kept.select("kept.*", "copies")


def start_clean_table(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    source_format: str = "kafka",
    available_now: bool = False,
    source_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start the stream into both tables, or go on from its checkpoint."""
    clean, invalid = versions.open_table(spark, table, STORED_PAYMENT), versions.open_table(spark, quarantine, QUARANTINED)
    write_clean = versions.write_epochs(spark, f"{table}/{clean.version}", by=("ds",))
    write_invalid = versions.write_epochs(spark, f"{quarantine}/{invalid.version}")

    def write(kept: DataFrame, epoch: int) -> None:
        # Both tables come from one evaluation of the state.
        kept.persist()
        try:
            valid = F.size("broken_rules") == 0
            payments = flag_high_value(add_tax(kept.where(valid)))
            marked = payments.withColumns({"epoch": F.lit(epoch).cast("long"), "again": F.col("copies") > 1})
            write_invalid(kept.where(~valid).select(*QUARANTINED.fieldNames()), epoch)
            write_clean(marked.select(*STORED_PAYMENT.fieldNames()), epoch)
        finally:
            kept.unpersist()

    stream = read_message_stream(spark, source, source_format, **(source_options or {}))
    writer = kept_messages(stream).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{table}/{clean.version}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_clean_table(spark: SparkSession, source: str, table: str, quarantine: str, **kwargs) -> None:
    """Process everything the source holds now, then stop (raises if the run fails)."""
    versions.finish(start_clean_table(spark, source, table, quarantine, available_now=True, **kwargs))


def _current_rows(stored: DataFrame) -> DataFrame:
    latest = stored.where("again").groupBy("id_transaction").agg(F.max("epoch").alias("latest"))
    return stored.join(latest, "id_transaction", "left").where("latest IS NULL OR epoch = latest").select(*STORED_PAYMENT.fieldNames())


def read_clean_table(spark: SparkSession, table: str) -> DataFrame:
    """One row for each valid transaction; rows whose place a later one took are left out."""
    return _current_rows(versions.read_table(spark, table)).select(*CLEAN_PAYMENT.fieldNames())


def compact_clean_table(spark: SparkSession, table: str) -> None:
    """Rewrite the table as few files for each day, without the rows whose place others took."""
    versions.compact_table(spark, table, arrange=lambda stored: _current_rows(stored).hint("rebalance", "ds"), by=("ds",))
