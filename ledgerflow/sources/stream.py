"""Topic source and sink: Kafka, or a folder of message files standing in for it.

With ``format="kafka"`` the source subscribes to one topic from the earliest
offset and carries on past lost offsets (``failOnDataLoss=false``); options
such as ``kafka.bootstrap.servers`` pass straight through. Any file format
reads a folder (or glob) of records with the broker's columns, which is how
the jobs run where no broker is reachable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.constants import TOPIC
from ledgerflow.schemas import MESSAGE, TRANSACTION_FIELDS
from ledgerflow.sources.messages import encode_messages


def kafka_source_options(topic: str, **options: str) -> dict[str, str]:
    """Options of the Kafka source: one topic, earliest offsets, tolerate lost offsets.

    On a large topic also pass ``minPartitions`` (split each topic
    partition's offset range over more tasks; ingest needs no per-partition
    order) and ``maxOffsetsPerTrigger`` (bound each micro-batch, so a
    restart after a long stop does not read the whole backlog at once).
    """
    return {"subscribe": topic, "startingOffsets": "earliest", "failOnDataLoss": "false", **options}


def read_message_stream(
    spark: SparkSession,
    source: str,
    format: str = "kafka",
    **options: str,
) -> DataFrame:
    """Streaming DataFrame of topic records.

    For Kafka, ``source`` is the topic name. For a file format, it is the
    folder or glob holding the records (schema :data:`ledgerflow.schemas.MESSAGE`).
    """
    reader = spark.readStream.format(format)
    if format == "kafka":
        return reader.options(**kafka_source_options(source, **options)).load()
    return reader.schema(MESSAGE).options(**options).load(source)


def topic_partition(num_partitions: int, key: str = "user_id"):
    """Topic partition of a transaction: a hash of its message key, or of its fields when unkeyed."""
    keyed = F.xxhash64(F.col(key).cast("string").cast("binary"))
    hashed = F.when(F.col(key).isNotNull(), keyed).otherwise(F.xxhash64(*TRANSACTION_FIELDS))
    return F.pmod(hashed, F.lit(num_partitions)).cast("int")


def write_messages(
    rows: DataFrame,
    target: str,
    format: str = "kafka",
    topic: str = TOPIC,
    num_partitions: int = 12,
    **options: str,
) -> None:
    """Publish transaction rows as keyed JSON messages.

    Each customer's messages go to one topic partition, in ascending
    ``event_timestamp`` order. For Kafka, rows are hash-partitioned by key
    and sorted inside each task, so one producer sends all of a key's
    messages in order (a key with a large share of the traffic is one
    producer's work, as it is one broker partition's); messages without a key
    need no order and go anywhere. For a file target,
    rows are range-partitioned by (key, event time), which splits a hot key
    into several ordered files; ``target`` is then a folder written with
    one sub-folder per topic partition, and ``offset`` rises, with gaps, in the
    order of the messages.
    """
    # Rows are put in order first and encoded last, so each is encoded once.
    if format == "kafka":
        spread = F.coalesce(F.col("user_id").cast("long"), F.xxhash64(*TRANSACTION_FIELDS))
        ordered = rows.repartition(spread).sortWithinPartitions("user_id", "event_timestamp")
        (
            encode_messages(ordered)
            .write.format("kafka")
            .option("topic", topic)
            .options(**options)
            .save()
        )
        return
    ordered = (
        rows.withColumn("partition", topic_partition(num_partitions))
        .repartitionByRange("partition", "user_id", "event_timestamp")
        .sortWithinPartitions("partition", "user_id", "event_timestamp")
    )
    (
        encode_messages(ordered, keep=("partition",)).select(F.lit(topic).alias("topic"), "partition", F.monotonically_increasing_id().alias("offset"), "key", "value")
        .write.mode("overwrite")
        .options(**options)
        .partitionBy("partition")
        .format(format)
        .save(target)
    )
