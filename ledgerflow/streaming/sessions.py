"""Payment sessions of each customer, kept up to date while payments stream in.

A customer's payments belong to one session as long as less than a gap lies between each
and the next. Time is cut into slots of one gap: payments in one slot always share a
session, so a slot needs only its first and last time and its totals, and sessions are
chains of slots. However busy a customer is, a day has few slots.

Each transaction counts once, by the message that the broker took first. When that message
arrives last, the payment may move to another slot. The state therefore remembers every
slot that a transaction was ever in, and each micro-batch writes the transaction to all of
them, marked as present in one. The slots that a micro-batch touches are then totalled
anew from the stored payments of their days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerflow import constants as C
from ledgerflow.functions import exact_amount, other_amount, parse_event_time, round_exact, total
from ledgerflow.functions.amounts import SUM_DECIMAL
from ledgerflow.sources.messages import decode_messages
from ledgerflow.sources.stream import read_message_stream
from ledgerflow.streaming import versions

GAP = 1800
SLOT = ("day", "user_id", "slot")
_SLOT_FIELDS = [T.StructField("day", T.IntegerType()), T.StructField("user_id", T.IntegerType()), T.StructField("slot", T.LongType())]

PLACED_PAYMENT = T.StructType(
    [
        *_SLOT_FIELDS,
        T.StructField("id_transaction", T.StringType()),
        T.StructField("epoch", T.LongType()),
        T.StructField("present", T.BooleanType()),
        T.StructField("at", T.LongType()),
        T.StructField("failed", T.BooleanType()),
        T.StructField("montant", T.DoubleType()),
    ]
)
SLOT_TOTAL = T.StructType(
    [
        *_SLOT_FIELDS,
        T.StructField("epoch", T.LongType()),
        T.StructField("first_at", T.LongType()),
        T.StructField("last_at", T.LongType()),
        T.StructField("payments", T.LongType()),
        T.StructField("failed", T.LongType()),
        T.StructField("amount_sum", SUM_DECIMAL),
        T.StructField("other_sum", T.DoubleType()),
    ]
)


def placed_transactions(messages: DataFrame, gap: int = GAP) -> DataFrame:
    """Each transaction with its kept payment and all slots that any of its messages names."""
    decoded = decode_messages(messages, keep=("timestamp", "partition", "offset")).where(F.col("id_transaction").isNotNull())
    timed = decoded.withColumn("at", F.unix_micros(parse_event_time("event_timestamp")))
    day = F.floor(F.col("at") / F.lit(86_400_000_000)).cast("int")
    slot = F.floor(F.col("at") / F.lit(gap * 1_000_000)).cast("long")
    place = F.when(F.col("user_id").isNotNull() & F.col("at").isNotNull(), F.struct(day.alias("day"), "user_id", slot.alias("slot")))
    payment = F.struct("place", "at", F.coalesce(F.col("statut") == F.lit(C.FAILED), F.lit(False)).alias("failed"), "montant")
    return (
        timed.withColumn("place", place)
        .groupBy("id_transaction")
        .agg(F.min_by(payment, F.struct("timestamp", "partition", "offset")).alias("kept"), F.collect_set("place").alias("places"))
    )


def _placed(transactions: DataFrame, epoch: int) -> DataFrame:
    rows = transactions.withColumn("place", F.explode("places"))
    present = F.col("place").eqNullSafe(F.col("kept.place"))
    return rows.select("place.*", "id_transaction", F.lit(epoch).cast("long").alias("epoch"), present.alias("present"), "kept.at", "kept.failed", "kept.montant")


def slot_totals(payments: DataFrame, touched: DataFrame, epoch: int) -> DataFrame:
    """Totals of the ``touched`` slots from all stored payments; a slot that lost its last payment has none."""
    latest = F.max_by(F.struct("present", "at", "failed", "montant"), "epoch").alias("p")
    current = payments.join(touched, list(SLOT), "left_semi").groupBy(*SLOT, "id_transaction").agg(latest).select(*SLOT, "p.*")
    here = F.col("present")
    amount = F.when(here, F.col("montant"))
    return current.groupBy(*SLOT).agg(
        F.lit(epoch).cast("long").alias("epoch"),
        F.min(F.when(here, F.col("at"))).alias("first_at"),
        F.max(F.when(here, F.col("at"))).alias("last_at"),
        F.count_if(here).alias("payments"),
        F.count_if(here & F.col("failed")).alias("failed"),
        F.sum(exact_amount(amount)).cast(SUM_DECIMAL).alias("amount_sum"),
        F.sum(other_amount(amount)).alias("other_sum"),
    )


def start_sessions(
    spark: SparkSession,
    source: str,
    table: str,
    source_format: str = "kafka",
    available_now: bool = False,
    source_options: dict[str, str] | None = None,
    gap: int = GAP,
) -> StreamingQuery:
    """Start the stream into ``{table}/payments`` and ``{table}/slots``, or go on from its checkpoint.

    Always use the ``gap`` that the table began with.
    """
    placed_table, slot_table = f"{table}/payments", f"{table}/slots"
    placed, slots = versions.open_table(spark, placed_table, PLACED_PAYMENT), versions.open_table(spark, slot_table, SLOT_TOTAL)
    write_placed = versions.write_epochs(spark, f"{placed_table}/{placed.version}", by=("day",))
    write_slots = versions.write_epochs(spark, f"{slot_table}/{slots.version}")

    def write(transactions: DataFrame, epoch: int) -> None:
        write_placed(_placed(transactions, epoch).select(*PLACED_PAYMENT.fieldNames()), epoch)
        stored = versions.read_table(spark, placed_table)
        touched = stored.where(F.col("epoch") == epoch).select(*SLOT).distinct()
        write_slots(slot_totals(stored, touched, epoch).select(*SLOT_TOTAL.fieldNames()), epoch)

    stream = read_message_stream(spark, source, source_format, **(source_options or {}))
    writer = (
        placed_transactions(stream, gap)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{placed_table}/{placed.version}/checkpoint")
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_sessions(spark: SparkSession, source: str, table: str, **kwargs) -> None:
    """Process everything the source holds now, then stop (raises if the run fails)."""
    versions.finish(start_sessions(spark, source, table, available_now=True, **kwargs))


def read_sessions(spark: SparkSession, table: str, gap: int = GAP) -> DataFrame:
    """One row for each session: ``user_id, session_start, session_end, payments, failed, revenue``."""
    totals = [name for name in SLOT_TOTAL.fieldNames() if name not in (*SLOT, "epoch")]
    latest = versions.read_table(spark, f"{table}/slots").groupBy(*SLOT).agg(F.max_by(F.struct(*totals), "epoch").alias("s"))
    # A slot may lie in two days when the gap doesn't divide a day; the first time orders its parts.
    order = Window.partitionBy("user_id").orderBy("first_at")
    begins = F.coalesce(F.col("first_at") - F.lag("last_at").over(order) >= F.lit(gap * 1_000_000), F.lit(True))
    slots = latest.select("user_id", "s.*").where("payments > 0").withColumn("begins", begins)
    sessions = slots.withColumn("session", F.count_if("begins").over(order)).groupBy("user_id", "session").agg(
        F.timestamp_micros(F.min("first_at")).alias("session_start"),
        F.timestamp_micros(F.max("last_at")).alias("session_end"),
        F.sum("payments").alias("payments"),
        F.sum("failed").alias("failed"),
        round_exact(F.coalesce(total(F.sum("amount_sum"), F.sum("other_sum")), F.lit(0.0)), 2).alias("revenue"),
    )
    return sessions.drop("session")
