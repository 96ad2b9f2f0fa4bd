"""Reports over the raw payment topic: coverage, keys, duplicates, lateness.

These read broker records (``key, value, topic, partition, offset,
timestamp``) and decode values with :mod:`ledgerflow.sources.messages`.
Everything is grouped aggregation with partial combining, so a customer
holding a large share of the messages does not pile up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import constants as C
from ledgerflow.functions import parse_event_time, round_exact, total_amount, utc_day
from ledgerflow.sources.messages import classify_messages, decode_messages, field_types
from ledgerflow.schemas import TRANSACTION_FIELDS

MESSAGE_ID = ("topic", "partition", "offset")


def offset_coverage(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset range, missing offsets and time range."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("gaps"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def top_keys(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` message keys with most messages: ``rank, key_text, messages, share_pct``.

    The total is summed from the counts per key, and only the top ``k`` keys reach
    the ranking window. Messages without a key count in the total but are not ranked.
    """
    counted = messages.groupBy(F.col("key").cast("string").alias("key_text")).agg(F.count(F.lit(1)).alias("messages"))
    head = counted.where(F.col("key_text").isNotNull()).orderBy(F.desc("messages"), "key_text").limit(k)
    total = counted.agg(F.sum("messages")).scalar()
    order = Window.partitionBy(F.lit(0)).orderBy(F.desc("messages"), "key_text")
    return head.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "key_text",
        "messages",
        round_exact(F.col("messages") / total * F.lit(100.0), 2).alias("share_pct"),
    )


def unparsed_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is not one JSON object, with the reason.

    Reasons: 'null' (NULL value), 'not_utf8' (invalid UTF-8), 'not_object'
    (malformed JSON, an array, a scalar, 'null' or empty text).
    """
    shaped = classify_messages(messages, keep=(*MESSAGE_ID, "key"))
    return shaped.where(F.col("reason") != F.lit("object"))


def schema_drift(messages: DataFrame, fields: Sequence[str] = TRANSACTION_FIELDS) -> DataFrame:
    """Every field name and JSON type that messages carry: how often, since when, and whether it is one of ``fields``.

    Only messages that are one JSON object count. Fields inside nested values are not listed.
    """
    objects = classify_messages(messages, keep=("value", "timestamp")).where(F.col("reason") == F.lit("object"))
    carried = objects.select("timestamp", F.inline(field_types(F.col("value").cast("string"))))
    counted = carried.groupBy(F.col("name").alias("field"), "type").agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"))
    return counted.withColumn("in_schema", F.col("field").isin(*fields))


def check_message_keys(messages: DataFrame) -> DataFrame:
    """Object messages whose key is NULL or differs from the decimal customer id inside."""
    shaped = classify_messages(messages, keep=(*MESSAGE_ID, "key", "value"))
    objects = shaped.where(F.col("reason") == F.lit("object"))
    decoded = decode_messages(objects, keep=(*MESSAGE_ID, "key"))
    key_text = F.col("key").cast("string")
    mismatch = key_text.isNull() | F.col("user_id").isNull() | (key_text != F.col("user_id").cast("string"))
    return decoded.where(mismatch).select(*MESSAGE_ID, key_text.alias("key_text"), "user_id")


def find_duplicate_transactions(messages: DataFrame) -> DataFrame:
    """Transaction ids delivered in more than one message.

    ``copies`` counts the messages; ``distinct_values`` counts different
    value byte strings among them (1 means identical resends). Counted per
    (id, value digest) first, then per id, so a hot id spreads over tasks.
    """
    decoded = decode_messages(messages, keep=("value",)).where(F.col("id_transaction").isNotNull())
    per_value = decoded.groupBy("id_transaction", F.sha2(F.col("value"), 256).alias("_digest")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_id = per_value.groupBy("id_transaction").agg(
        F.sum("_n").alias("copies"),
        F.count(F.lit(1)).alias("distinct_values"),
    )
    return per_id.where(F.col("copies") > 1)


def dedupe_transactions(decoded: DataFrame) -> DataFrame:
    """One row per transaction id: the copy with the earliest broker time.

    Ties go to the lower partition, then the lower offset. Rows with a NULL
    id are dropped. ``min_by`` combines partially in every task, so no id
    ever gathers all its copies in one place. Input columns: the six fields
    plus ``timestamp, partition, offset``.
    """
    order = F.struct("timestamp", "partition", "offset")
    kept = F.struct(*[F.col(c) for c in TRANSACTION_FIELDS if c != "id_transaction"], "partition", "offset")
    best = (
        decoded.where(F.col("id_transaction").isNotNull())
        .groupBy("id_transaction")
        .agg(F.min_by(kept, order).alias("_kept"))
    )
    return best.select("id_transaction", "_kept.*").select(*TRANSACTION_FIELDS, "partition", "offset")


def failed_payment_recovery(payments: DataFrame, window: int = 3600) -> DataFrame:
    """Per UTC day of failed payments: ``failed``, ``recovered`` and the ``lost_amount`` of the others.

    A failed payment is recovered when the same customer has a successful one later,
    by at most ``window`` seconds. ``payments`` has one row per transaction. Time is cut
    into stretches of one window: the next success lies in the payment's own stretch or
    is the first of the following one, so a busy customer's payments spread over tasks
    and no pairs are made.
    """
    width = window * 1_000_000
    micros = F.unix_micros(parse_event_time("event_timestamp"))
    timed = payments.select("user_id", "montant", "statut", micros.alias("at")).where("user_id IS NOT NULL AND at IS NOT NULL")
    timed = timed.withColumn("stretch", F.floor(F.col("at") / F.lit(width)))
    success = F.when(F.col("statut") == F.lit(C.SUCCESS), F.col("at"))
    later = Window.partitionBy("user_id", "stretch").orderBy("at").rangeBetween(1, Window.unboundedFollowing)
    first = timed.where(success.isNotNull()).groupBy("user_id", (F.col("stretch") - 1).alias("stretch")).agg(F.min("at").alias("first_next"))
    failed = (
        timed.withColumn("next", F.min(success).over(later))
        .where(F.col("statut") == F.lit(C.FAILED))
        .join(first, on=["user_id", "stretch"], how="left")
    )
    recovered = F.coalesce(F.coalesce("next", "first_next") - F.col("at") <= F.lit(width), F.lit(False))
    return (
        failed.select(utc_day(F.timestamp_micros("at")).alias("ds"), recovered.alias("recovered"), "montant")
        .groupBy("ds")
        .agg(
            F.count(F.lit(1)).alias("failed"),
            F.count_if("recovered").alias("recovered"),
            round_exact(F.coalesce(total_amount(F.when(~F.col("recovered"), F.col("montant"))), F.lit(0.0)), 2).alias("lost_amount"),
        )
    )


def event_time_lags(messages: DataFrame) -> DataFrame:
    """Per message: its event time as a UTC timestamp and its lag behind the broker time."""
    decoded = decode_messages(messages, keep=(*MESSAGE_ID, "timestamp"))
    event_time = parse_event_time("event_timestamp")
    staged = decoded.select(*MESSAGE_ID, "timestamp", event_time.alias("event_time"))
    lag = (F.unix_micros("timestamp") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return staged.select(*MESSAGE_ID, "timestamp", "event_time", lag.alias("lag_seconds"))


def late_event_counts(messages: DataFrame, lag: float = 300) -> DataFrame:
    """Per broker day (UTC): messages, late (> ``lag`` s behind), ahead, and unreadable event times."""
    lags = event_time_lags(messages)
    return lags.groupBy(utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("lag_seconds") > F.lit(lag)).alias("late"),
        F.count_if(F.col("event_time") > F.col("timestamp")).alias("ahead"),
        F.count_if(F.col("event_time").isNull()).alias("unreadable"),
    )
