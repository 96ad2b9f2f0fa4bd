"""Quality routing of days that are delivered again.

A rerun hands over some days anew; its rows take the place of the days' earlier
ones. Each run routes only its own days and replaces everything that earlier runs
wrote for them, on either route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators import metrics, routing
from ledgerflow.plans.etl import DEFAULT_NOW
from ledgerflow.plans.quality_routing import run_quality_routing
from ledgerflow.schemas import BATCH
from ledgerflow.session import new_run_dir
from ledgerflow.sources.tables import batch_calendar, calendar_days, quality_batches, quality_reruns

DELIVERED = T.StructType([*BATCH.fields, T.StructField("run_at", T.TimestampType())])

ROUTED_DAY_HISTORY_SQL = """
WITH days AS (SELECT DISTINCT ds FROM batch_calendar WHERE flow = 'quality' AND ds IS NOT NULL),
delivered AS (
    SELECT ds, montant, NULL::TIMESTAMP AS run_at FROM quality_batches
    UNION ALL SELECT ds, montant, run_at::TIMESTAMP FROM quality_reruns
),
runs AS (
    SELECT ds, run_at, count(*) AS total_rows,
           count(*) FILTER (WHERE NOT isnan(montant) AND montant > 400) AS anomalies
    FROM delivered JOIN days USING (ds) GROUP BY ds, run_at
    UNION ALL SELECT ds, NULL, 0, 0 FROM days WHERE ds NOT IN (SELECT ds FROM quality_batches WHERE ds IS NOT NULL)
),
rated AS (
    SELECT *, CASE WHEN total_rows = 0 THEN 0.0 ELSE printf('%.2f', anomalies / total_rows * 100.0)::DOUBLE END AS rate FROM runs
),
routed AS (
    SELECT *, CASE WHEN total_rows >= 20 AND rate < 20 THEN 'load_to_warehouse' ELSE 'trigger_alert' END AS route,
           row_number() OVER (PARTITION BY ds ORDER BY run_at DESC NULLS LAST) AS back
    FROM rated
)
SELECT ds, count(*)::BIGINT AS runs, max(run_at) AS last_run_at, max(route) FILTER (WHERE back = 1) AS route,
       max(total_rows) FILTER (WHERE back = 1)::BIGINT AS total_rows, max(rate) FILTER (WHERE back = 1) AS anomaly_rate_pct,
       CASE WHEN count(DISTINCT route) > 1 THEN min(route) FILTER (WHERE route <> last_route) END AS other_route
FROM (SELECT *, first_value(route) OVER (PARTITION BY ds ORDER BY back) AS last_route FROM routed) GROUP BY ds
"""


def day_history(rows: DataFrame, reruns: DataFrame, days: DataFrame) -> DataFrame:
    """Each day's latest route, its figures, the number of runs and the other route if an earlier run took it.

    ``last_run_at`` is NULL for a day that was never delivered again.
    """
    by = ("ds", "run_at")
    first = metrics.quality_report(rows, days).withColumn("run_at", F.lit(None).cast("timestamp"))
    later = metrics.quality_report(reruns.join(days, on="ds", how="left_semi"), by=by)
    runs = routing.add_route(first.unionByName(later))
    latest = F.max(F.struct("run_at", "route", "total_rows", "anomaly_rate_pct"))
    history = runs.groupBy("ds").agg(F.count(F.lit(1)).alias("runs"), latest.alias("last"), F.collect_set("route").alias("routes"))
    others = F.filter("routes", lambda route: route != F.col("last.route"))
    return history.select(
        "ds",
        "runs",
        F.col("last.run_at").alias("last_run_at"),
        F.col("last.route").alias("route"),
        F.col("last.total_rows").alias("total_rows"),
        F.col("last.anomaly_rate_pct").alias("anomaly_rate_pct"),
        F.try_element_at(others, F.lit(1)).alias("other_route"),
    )


def route_deliveries(spark: SparkSession, rows: DataFrame, reruns: DataFrame, days: DataFrame, out_dir: str) -> DataFrame:
    """Route all days, then each rerun's days in the order of the reruns; return the warehouse table.

    Rows carry the ``run_at`` of the rerun that delivered them, NULL for the first run.
    """
    first = rows.withColumn("run_at", F.lit(None).cast("timestamp"))
    run_quality_routing(spark, first, days, out_dir, now=DEFAULT_NOW)
    for (run_at,) in reruns.select("run_at").distinct().orderBy("run_at").collect():  # one row for each rerun
        delivered = reruns.where(F.col("run_at") == F.lit(run_at))
        its_days = days.join(delivered.select("ds").distinct(), on="ds", how="left_semi")
        run_quality_routing(spark, delivered, its_days, out_dir, now=DEFAULT_NOW)
    return spark.read.schema(DELIVERED).parquet(f"{out_dir}/warehouse").select(*DELIVERED.fieldNames())


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    days = calendar_days(batch_calendar(spark, data_dir), "quality")
    return quality_batches(spark, data_dir), quality_reruns(spark, data_dir), days


def routed_day_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest route of every scheduled day over all its deliveries."""
    return day_history(*_inputs(spark, data_dir))


def rerun_quality_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse table after the first routing run and all reruns, in a fresh shared folder."""
    return route_deliveries(spark, *_inputs(spark, data_dir), new_run_dir(spark, "routing-reruns"))
