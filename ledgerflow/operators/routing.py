"""Route each daily batch to a warehouse load or an alert.

Routing works on the per-day quality report (one small row per day): a day
loads when it has at least ``min_rows`` rows and its rounded anomaly rate is
below ``max_rate``; every other day raises an alert. Missing amounts,
invalid statuses and the success rate do not change the route. The route is
a column, so both branches are filters on one table and each day takes
exactly one of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow import constants as C
from ledgerflow.constants import ALERT, LOAD
from ledgerflow.functions import clock_text, decimal_text
from ledgerflow.functions.text import fill
from ledgerflow.schemas import REPORT


def _threshold_text(value: float) -> str:
    """A threshold as written in reasons: 20.0 as '20', 12.5 as '12.5'."""
    return f"{value:g}"


def add_route(report: DataFrame, min_rows: int = C.LOAD_MIN_ROWS, max_rate: float = C.MAX_ANOMALY_RATE_PCT) -> DataFrame:
    """Add ``route`` to a quality report (compares the rounded anomaly rate)."""
    loads = (F.col("total_rows") >= F.lit(min_rows)) & (F.col("anomaly_rate_pct") < F.lit(max_rate))
    return report.withColumn("route", F.when(loads, F.lit(LOAD)).otherwise(F.lit(ALERT)))


def severity(high_below: int = C.HIGH_SEVERITY_BELOW_ROWS) -> Column:
    """'HIGH' for an alerted day below ``high_below`` rows, 'MEDIUM' for other alerts, NULL when loaded."""
    level = F.when(F.col("total_rows") < F.lit(high_below), F.lit(C.HIGH)).otherwise(F.lit(C.MEDIUM))
    return F.when(F.col("route") == F.lit(ALERT), level)


def alert_reasons(min_rows: int = C.LOAD_MIN_ROWS, max_rate: float = C.MAX_ANOMALY_RATE_PCT) -> Column:
    """Reasons for an alert, in order: low volume, then high anomaly rate."""
    low = fill(C.LOW_VOLUME_REASON, n=F.col("total_rows"), min_rows=min_rows)
    high = fill(C.HIGH_RATE_REASON, rate=decimal_text("anomaly_rate_pct", 2), max_rate=_threshold_text(max_rate))
    return F.array_compact(
        F.array(
            F.when(F.col("total_rows") < F.lit(min_rows), low),
            F.when(F.col("anomaly_rate_pct") >= F.lit(max_rate), high),
        )
    )


def route_batches(routes: DataFrame) -> DataFrame:
    """``ds, total_rows, anomaly_rate_pct, route`` of a routed report."""
    return routes.select("ds", "total_rows", "anomaly_rate_pct", "route")


def build_alerts(
    routes: DataFrame,
    high_below: int = C.HIGH_SEVERITY_BELOW_ROWS,
    min_rows: int = C.LOAD_MIN_ROWS,
    max_rate: float = C.MAX_ANOMALY_RATE_PCT,
) -> DataFrame:
    """One alert per day routed to the alert branch: severity and reasons."""
    return routes.where(F.col("route") == F.lit(ALERT)).select(
        "ds",
        severity(high_below).alias("severity"),
        alert_reasons(min_rows, max_rate).alias("reasons"),
        "total_rows",
        "anomaly_rate_pct",
    )


def final_report(routes: DataFrame) -> DataFrame:
    """For every day, the branch taken and its key figures, whichever route."""
    return routes.select(
        "ds",
        F.col("route").alias("branch_taken"),
        "total_rows",
        "anomaly_rate_pct",
        "success_rate_pct",
        "avg_montant",
    )


def routing_outcome(routes: DataFrame, high_below: int = C.HIGH_SEVERITY_BELOW_ROWS) -> DataFrame:
    """Route, figures and alert severity per day (NULL severity when loaded)."""
    return routes.select(
        "ds",
        "route",
        "total_rows",
        "anomaly_rate_pct",
        "success_rate_pct",
        "avg_montant",
        severity(high_below).alias("severity"),
    )


def _report_struct() -> Column:
    return F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REPORT.fields])


def load_manifests(routes: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """One manifest per loaded day: ``status, ds, report, loaded_at``."""
    return routes.where(F.col("route") == F.lit(LOAD)).select(
        F.lit(C.LOADED).alias("status"),
        "ds",
        _report_struct().alias("report"),
        clock_text(now).alias("loaded_at"),
    )


def alert_records(
    routes: DataFrame,
    now: dt.datetime | str | None = None,
    high_below: int = C.HIGH_SEVERITY_BELOW_ROWS,
    min_rows: int = C.LOAD_MIN_ROWS,
    max_rate: float = C.MAX_ANOMALY_RATE_PCT,
) -> DataFrame:
    """One alert record per alerted day: ``severity, ds, reason, report, alerted_at``."""
    return routes.where(F.col("route") == F.lit(ALERT)).select(
        severity(high_below).alias("severity"),
        "ds",
        alert_reasons(min_rows, max_rate).alias("reason"),
        _report_struct().alias("report"),
        clock_text(now).alias("alerted_at"),
    )
