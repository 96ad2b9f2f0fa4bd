"""How long messages wait between the broker and the ingested table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import utc_day


def latency_profile(ingested: DataFrame) -> DataFrame:
    """Per micro-batch and broker day: message count and wait statistics in seconds.

    Needs an ingested table that kept the broker ``timestamp`` next to
    ``processing_timestamp``. The wait is processing time minus broker time;
    the median and 95th percentile are approximate (mergeable summaries).
    """
    wait = (F.unix_micros("processing_timestamp") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    staged = ingested.select("processing_timestamp", utc_day("timestamp").alias("day"), wait.alias("wait"))
    return staged.groupBy(F.col("processing_timestamp").alias("batch_time"), "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("wait").alias("min_wait_s"),
        F.avg("wait").alias("avg_wait_s"),
        F.percentile_approx("wait", [0.5, 0.95], 10_000).alias("_q"),
        F.max("wait").alias("max_wait_s"),
    ).select(
        "batch_time",
        "day",
        "messages",
        "min_wait_s",
        "avg_wait_s",
        F.col("_q")[0].alias("p50_wait_s"),
        F.col("_q")[1].alias("p95_wait_s"),
        "max_wait_s",
    )
