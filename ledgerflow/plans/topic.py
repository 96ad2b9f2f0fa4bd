"""Ready-made reports over the payment topic read as a batch.

The per-event-day summaries decode every message exactly as the stream
ingest does, so they give what the ingested table would give once every
message is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions import parse_event_time as event_time_of
from ledgerflow.operators import enrich, metrics, quality, routing, topic
from ledgerflow.sources.messages import decode_messages, encode_messages
from ledgerflow.sources.tables import quality_batches, tx_messages
from ledgerflow.schemas import TRANSACTION_FIELDS


def stream_rows_by_event_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages with ``ds``, the UTC day of their event time; unreadable times dropped."""
    return enrich.with_event_day(decode_messages(tx_messages(spark, data_dir), keep=()))


def decode_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded to the six fields, with its topic, partition and offset."""
    return decode_messages(tx_messages(spark, data_dir))


def encode_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch row as message bytes: customer id key and JSON value."""
    return encode_messages(quality_batches(spark, data_dir))


def message_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every batch row as a message and decode it again, carrying ``ds`` alongside."""
    messages = encode_messages(quality_batches(spark, data_dir), keep=("ds",))
    return decode_messages(messages, keep=("ds",)).select(*TRANSACTION_FIELDS, "ds")


def offset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, offset range, missing offsets and time range per topic partition."""
    return topic.offset_coverage(tx_messages(spark, data_dir))


def top_users_by_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten message keys (customers) with most messages and their share."""
    return topic.top_keys(tx_messages(spark, data_dir), k=10)


def unparsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose value is not one JSON object, with the reason."""
    return topic.unparsed_messages(tx_messages(spark, data_dir))


def topic_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and value types that messages really carry, against the fixed schema."""
    return topic.schema_drift(tx_messages(spark, data_dir))


def check_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object messages whose key is missing or differs from the customer id inside."""
    return topic.check_message_keys(tx_messages(spark, data_dir))


def find_duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids delivered more than once: copies and distinct payloads."""
    return topic.find_duplicate_transactions(tx_messages(spark, data_dir))


def dedupe_ingested_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One decoded row per transaction id, from its earliest delivery."""
    decoded = decode_messages(tx_messages(spark, data_dir), keep=("timestamp", "partition", "offset"))
    return topic.dedupe_transactions(decoded)


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's event time as a UTC timestamp and its lag behind the broker."""
    return topic.event_time_lags(tx_messages(spark, data_dir)).select(
        "topic", "partition", "offset", "event_time", "lag_seconds"
    )


def late_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late, early and unreadable event times per broker day."""
    return topic.late_event_counts(tx_messages(spark, data_dir))


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load summary per event day of the decoded topic."""
    return metrics.load_summary(stream_rows_by_event_day(spark, data_dir))


def stream_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ETL's three-rule gate per event day of the decoded topic."""
    measures = quality.gate_measures(stream_rows_by_event_day(spark, data_dir))
    return measures.select(
        "ds",
        "rows",
        "null_amounts",
        "invalid_statuses",
        quality.gate_passed().alias("gate_passed"),
        quality.failure_names().alias("failures"),
    )


def stream_quality_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The routing decision per event day of the decoded topic."""
    report = metrics.quality_report(stream_rows_by_event_day(spark, data_dir))
    return routing.routing_outcome(routing.add_route(report))


def hourly_payment_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, revenue and successes per UTC hour of event time, over the whole topic."""
    decoded = decode_messages(tx_messages(spark, data_dir), keep=())
    timed = decoded.withColumn("event_time", event_time_of("event_timestamp"))
    return metrics.hourly_volume(timed)


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed payments per day that the same customer made good within an hour."""
    return topic.failed_payment_recovery(dedupe_ingested_transactions(spark, data_dir))
