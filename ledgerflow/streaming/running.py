"""Running per-day, per-method counts and revenue over the payment stream.

A streaming aggregation keeps the totals in Spark's checkpointed state
store: one row per (event day, method), so the state stays small. Each
micro-batch writes the complete current totals into its own epoch folder;
replaying an epoch after a failure rewrites the same folder, so a restart
never double counts. Readers open only the latest epoch, so reading costs
the same however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions import exact_amount, other_amount, round_exact, total
from ledgerflow.operators.enrich import with_event_day
from ledgerflow.sources.messages import decode_messages
from ledgerflow.sources.storage import folder_names, path_exists
from ledgerflow.sources.stream import read_message_stream
from ledgerflow.streaming.ingest import CheckpointMismatchError

GROUP = ("ds", "methode_paiement")


def running_totals(decoded: DataFrame) -> DataFrame:
    """Rows and exact amount sum per event day and method, over decoded messages."""
    dated = with_event_day(decoded)
    return dated.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(exact_amount("montant")).alias("amount_sum"),
        F.sum(other_amount("montant")).alias("other_sum"),
    )


def late_window_totals(decoded: DataFrame, delay: int = 3600) -> DataFrame:
    """Rows and amounts per event day until the day is closed, and messages that came too late.

    A day is closed for a message when its end lies ``delay`` seconds or more before the
    message's own broker time. Late messages are counted apart and change nothing else,
    so the totals do not depend on the order of arrival.
    """
    dated = with_event_day(decoded)
    day_end = (F.unix_date("ds") + 1).cast("long") * 86_400_000_000
    late = F.coalesce(day_end <= F.unix_micros("timestamp") - F.lit(delay * 1_000_000), F.lit(False))
    amount = F.when(~late, F.col("montant"))
    return dated.groupBy("ds").agg(
        F.count_if(~late).alias("rows"),
        F.sum(exact_amount(amount)).alias("amount_sum"),
        F.sum(other_amount(amount)).alias("other_sum"),
        F.count_if(late).alias("late_rows"),
    )


def start_running_revenue(
    spark: SparkSession,
    source: str,
    totals_path: str,
    checkpoint_path: str,
    source_format: str = "kafka",
    available_now: bool = False,
    source_options: dict[str, str] | None = None,
    totals_of: Callable[[DataFrame], DataFrame] = running_totals,
) -> StreamingQuery:
    """Start the running-totals stream; each micro-batch writes the complete totals.

    ``totals_of`` aggregates decoded messages, which carry the broker's ``timestamp``.

    A new checkpoint counts from nothing and numbers its epochs from 0, so it is
    refused where totals of an earlier checkpoint exist.
    """
    if path_exists(spark, totals_path) and not path_exists(spark, checkpoint_path):
        raise CheckpointMismatchError(f"totals {totals_path} belong to a checkpoint other than {checkpoint_path}")
    stream = read_message_stream(spark, source, source_format, **(source_options or {}))
    totals = totals_of(decode_messages(stream, keep=("timestamp",)))

    def write_epoch(changed: DataFrame, epoch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{totals_path}/epoch={epoch_id}")

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(write_epoch)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_revenue(spark: SparkSession, totals_path: str, by: Sequence[str] = GROUP, more: Sequence[str] = ()) -> DataFrame:
    """Current totals from the latest complete epoch folder, revenue rounded R2, with ``more`` counts.

    The latest epoch is found by folder names, so no other epoch's files are opened.
    """
    epochs = [int(name.removeprefix("epoch=")) for name in folder_names(spark, totals_path) if name.startswith("epoch=")]
    latest = next(e for e in sorted(epochs, reverse=True) if path_exists(spark, f"{totals_path}/epoch={e}/_SUCCESS"))
    snapshot = spark.read.parquet(f"{totals_path}/epoch={latest}")
    return snapshot.select(
        *by,
        F.col("rows").cast("long").alias("rows"),
        round_exact(F.coalesce(total(F.col("amount_sum"), F.col("other_sum")), F.lit(0.0)), 2).alias("revenue"),
        *more,
    )
