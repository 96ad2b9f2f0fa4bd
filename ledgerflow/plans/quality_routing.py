"""The daily quality-routing job.

Profiles every scheduled batch day, routes it to a warehouse load or an
alert, and writes the outcome: one JSON manifest per loaded day, one JSON
alert per alerted day, and the loaded days' rows, all partitioned by day and
replacing only the days written. The per-day report is written first and
read back, so the three writes share it instead of recomputing it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import constants as C
from ledgerflow.operators import metrics, routing
from ledgerflow.plans.etl import DEFAULT_NOW
from ledgerflow.plans.joins import keep_days
from ledgerflow.schemas import ALERT, BATCH, MANIFEST
from ledgerflow.session import new_run_dir
from ledgerflow.sources import files as sinks
from ledgerflow.sources.tables import batch_calendar, calendar_days, quality_batches


def write_routes(
    spark: SparkSession,
    rows: DataFrame,
    days: DataFrame,
    out_dir: str,
    min_rows: int = C.LOAD_MIN_ROWS,
    max_rate: float = C.MAX_ANOMALY_RATE_PCT,
) -> DataFrame:
    """Write the routed quality report to ``{out_dir}/report`` and read it back."""
    routes = routing.add_route(metrics.quality_report(rows, days), min_rows, max_rate)
    sinks.write_parquet(routes, f"{out_dir}/report")
    written = spark.read.parquet(f"{out_dir}/report")
    return written.join(days, on="ds", how="left_semi")


def write_manifests(routes: DataFrame, out_dir: str, now: dt.datetime | str | None = None) -> None:
    """Write one JSON manifest per loaded day to ``{out_dir}/manifests/ds=.../``; alerted days keep none."""
    manifests = routing.load_manifests(routes, now)
    sinks.replace_days(sinks.write_json_lines, manifests, f"{out_dir}/manifests", routes.select("ds"))


def write_alerts(
    routes: DataFrame,
    out_dir: str,
    now: dt.datetime | str | None = None,
    high_below: int = C.HIGH_SEVERITY_BELOW_ROWS,
    min_rows: int = C.LOAD_MIN_ROWS,
    max_rate: float = C.MAX_ANOMALY_RATE_PCT,
) -> None:
    """Write one JSON alert per alerted day to ``{out_dir}/alerts/ds=.../``; loaded days keep none."""
    alerts = routing.alert_records(routes, now, high_below, min_rows, max_rate)
    sinks.replace_days(sinks.write_json_lines, alerts, f"{out_dir}/alerts", routes.select("ds"))


def load_rows(rows: DataFrame, routes: DataFrame, out_dir: str) -> None:
    """Write the rows of loaded days to ``{out_dir}/warehouse``, partitioned by day.

    A reloaded day is replaced, never appended to, and an alerted day keeps no rows.
    """
    loaded_days = routes.where(F.col("route") == F.lit(C.LOAD))
    loaded = keep_days(rows, loaded_days)
    sinks.replace_days(sinks.write_parquet, loaded, f"{out_dir}/warehouse", routes.select("ds"))


def run_quality_routing(
    spark: SparkSession,
    rows: DataFrame,
    days: DataFrame,
    out_dir: str,
    now: dt.datetime | str | None = None,
    min_rows: int = C.LOAD_MIN_ROWS,
    max_rate: float = C.MAX_ANOMALY_RATE_PCT,
    high_below: int = C.HIGH_SEVERITY_BELOW_ROWS,
) -> DataFrame:
    """Route every day, write manifests, alerts and loaded rows; return the outcome per day."""
    routes = write_routes(spark, rows, days, out_dir, min_rows, max_rate)
    write_manifests(routes, out_dir, now)
    write_alerts(routes, out_dir, now, high_below, min_rows, max_rate)
    load_rows(rows, routes, out_dir)
    return routing.routing_outcome(routes, high_below)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return quality_batches(spark, data_dir), calendar_days(batch_calendar(spark, data_dir), "quality")


def quality_routing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The routing job over every scheduled day; outputs go to a fresh shared folder."""
    rows, days = _inputs(spark, data_dir)
    return run_quality_routing(spark, rows, days, new_run_dir(spark, "routing"), now=DEFAULT_NOW)


def written_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every day, write the load manifests and read them back."""
    rows, days = _inputs(spark, data_dir)
    out_dir = new_run_dir(spark, "manifests")
    write_manifests(write_routes(spark, rows, days, out_dir), out_dir, DEFAULT_NOW)
    return sinks.read_json_lines(spark, f"{out_dir}/manifests", MANIFEST)


def written_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every day, write the alerts and read them back."""
    rows, days = _inputs(spark, data_dir)
    out_dir = new_run_dir(spark, "alerts")
    write_alerts(write_routes(spark, rows, days, out_dir), out_dir, DEFAULT_NOW)
    return sinks.read_json_lines(spark, f"{out_dir}/alerts", ALERT)


def loaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every day, load the loaded days' rows, and read the table back."""
    rows, days = _inputs(spark, data_dir)
    out_dir = new_run_dir(spark, "warehouse")
    routes = write_routes(spark, rows, days, out_dir)
    load_rows(rows, routes, out_dir)
    return spark.read.schema(BATCH).parquet(f"{out_dir}/warehouse").select(*BATCH.fieldNames())
