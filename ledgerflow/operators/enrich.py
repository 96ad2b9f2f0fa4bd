"""Row-level enrichment and filters for daily batches.

All of these are narrow projections or filters: no shuffle, and they work
on batch and streaming input alike.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import constants as C
from ledgerflow.constants import ACCEPTED_STATUSES
from ledgerflow.functions import above, clock_text, event_day, taxed_amount


def add_tax(rows: DataFrame, factor: float = C.TAX_FACTOR, col: str = "montant") -> DataFrame:
    """Add ``montant_ttc``: the amount with tax, rounded to cents half-even."""
    return rows.withColumn("montant_ttc", taxed_amount(col, factor))


def flag_high_value(rows: DataFrame, threshold: float = C.HIGH_VALUE_ABOVE, col: str = "montant") -> DataFrame:
    """Add ``is_high_value``: amount strictly above ``threshold``; false when missing."""
    return rows.withColumn("is_high_value", above(col, threshold))


def stamp_processed_at(rows: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """Add ``processed_at``: one ISO stamp shared by every row of the job."""
    return rows.withColumn("processed_at", clock_text(now))


def transform_batch(
    rows: DataFrame,
    now: dt.datetime | str | None = None,
    factor: float = C.TAX_FACTOR,
    threshold: float = C.HIGH_VALUE_ABOVE,
) -> DataFrame:
    """Enrich batch rows with ``montant_ttc``, ``is_high_value`` and ``processed_at``."""
    return stamp_processed_at(flag_high_value(add_tax(rows, factor), threshold), now)


def is_accepted(col: str = "statut", allowed: Sequence[str] = ACCEPTED_STATUSES):
    """Exact membership test; NULL is never accepted (never NULL itself)."""
    return F.coalesce(F.col(col).isin(*allowed), F.lit(False))


def filter_invalid_rows(rows: DataFrame, col: str = "statut", allowed: Sequence[str] = ACCEPTED_STATUSES) -> DataFrame:
    """Rows whose value is not exactly one of ``allowed`` (NULL included)."""
    return rows.where(~is_accepted(col, allowed))


def list_anomalies(rows: DataFrame, threshold: float = C.ANOMALY_ABOVE, col: str = "montant") -> DataFrame:
    """Rows whose amount is strictly above ``threshold``; missing never qualifies."""
    return rows.where(above(col, threshold))


def with_event_day(rows: DataFrame, col: str = "event_timestamp") -> DataFrame:
    """Add ``ds``, the UTC day of the ISO event time, dropping rows whose time is unreadable.

    Turns decoded messages or the ingested table into daily batches, so the
    daily metrics, gate and routing run on streamed data unchanged.
    """
    return rows.withColumn("ds", event_day(col)).where(F.col("ds").isNotNull())
