"""Ready-made per-day reports and rules over the quality batch table.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
Rules and routing cover every scheduled day of the 'quality' flow, so a day
that received no rows still gets a verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import constants as C
from ledgerflow.operators import enrich, metrics, quality, routing
from ledgerflow.plans.etl import DEFAULT_NOW
from ledgerflow.sources.tables import batch_calendar, calendar_days, quality_batches


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_batches(spark, data_dir)


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_days(batch_calendar(spark, data_dir), "quality")


def routed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality report of every scheduled day with its route."""
    return routing.add_route(metrics.quality_report(_rows(spark, data_dir), _days(spark, data_dir)))


# Row-level enrichment and filters.


def add_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch row with ``montant_ttc``, the amount with 20% tax rounded to cents."""
    return enrich.add_tax(_rows(spark, data_dir))


def flag_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch row with ``is_high_value``: amount strictly above 300, false when missing."""
    return enrich.flag_high_value(_rows(spark, data_dir))


def transform_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch row enriched with taxed amount, high-value flag and one processing stamp."""
    return enrich.transform_batch(_rows(spark, data_dir), now=DEFAULT_NOW)


def filter_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch rows whose status is not exactly SUCCESS or FAILED, for quarantine."""
    return enrich.filter_invalid_rows(_rows(spark, data_dir))


def list_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch rows whose amount is strictly above 400 (anomalies)."""
    return enrich.list_anomalies(_rows(spark, data_dir))


# Per-day metrics.


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and high-value rows per day."""
    return metrics.batch_counts(_rows(spark, data_dir))


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue before tax per day, every status, to two decimals."""
    return metrics.total_revenue(_rows(spark, data_dir))


def average_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean present amount per day, to two decimals."""
    return metrics.average_amount(_rows(spark, data_dir))


def success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of SUCCESS rows per day, one decimal."""
    return metrics.success_rate(_rows(spark, data_dir))


def top_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most used payment method per day and its row count."""
    return metrics.top_payment_method(_rows(spark, data_dir))


def anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalous amounts (above 400) per day and their share of rows."""
    return metrics.anomaly_rate(_rows(spark, data_dir))


def distinct_invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's invalid status values (NULL included) with their row counts."""
    return metrics.distinct_invalid_values(_rows(spark, data_dir))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day load summary: revenue, average, success rate, top method, transactions."""
    return metrics.load_summary(_rows(spark, data_dir))


def overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load summary over the whole batch table, as one row."""
    return metrics.overall_summary(_rows(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day quality profile of every scheduled day, empty days included."""
    return metrics.quality_report(_rows(spark, data_dir), _days(spark, data_dir))


def daily_method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and revenue per day and payment method as written."""
    return metrics.breakdown(_rows(spark, data_dir), "methode_paiement")


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and revenue per day and status value as written."""
    return metrics.breakdown(_rows(spark, data_dir), "statut")


def daily_tax_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue before and after tax per day."""
    return metrics.daily_tax_totals(_rows(spark, data_dir))


def per_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, revenue, successes and active days per customer."""
    return metrics.per_user_totals(_rows(spark, data_dir))


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per day and transaction field."""
    return metrics.column_null_profile(_rows(spark, data_dir))


def approx_daily_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and an HLL estimate of distinct customers per day."""
    return metrics.approx_daily_distinct_users(_rows(spark, data_dir))


def amount_quantiles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per day."""
    return metrics.amount_quantiles_daily(_rows(spark, data_dir))


def failure_rate_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """FAILED share per day and payment method, to spot a failing provider."""
    return metrics.failure_rate_by_method(_rows(spark, data_dir))


# Rules and the gate.


def check_min_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume rule per scheduled day: fail below 10 rows."""
    return quality.check_min_rows(_rows(spark, data_dir), _days(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null rule per scheduled day: fail on any missing amount."""
    return quality.check_not_null(_rows(spark, data_dir), _days(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status rule per scheduled day: fail on any status other than SUCCESS or FAILED."""
    return quality.check_accepted_values(_rows(spark, data_dir), _days(spark, data_dir))


def check_row_count_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range rule per scheduled day: pass between 100 and 500 rows."""
    return quality.check_row_count_between(_rows(spark, data_dir), _days(spark, data_dir))


def check_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Method rule per scheduled day: fail on a method outside the three known ones."""
    return quality.check_payment_methods(_rows(spark, data_dir), _days(spark, data_dir))


def check_unique_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniqueness rule per scheduled day: fail when a transaction id repeats."""
    return quality.check_unique_ids(_rows(spark, data_dir), _days(spark, data_dir))


def check_amount_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount rule per scheduled day: fail on an amount outside 10 to 500."""
    return quality.check_amount_range(_rows(spark, data_dir), _days(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ETL's three-rule gate per scheduled day: verdict, failed rules, error text."""
    return quality.quality_gate(_rows(spark, data_dir), _days(spark, data_dir))


# Routing.


def route_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route of every scheduled day: warehouse load or alert."""
    return routing.route_batches(routed_report(spark, data_dir))


def build_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity and reasons for every day routed to an alert."""
    return routing.build_alerts(routed_report(spark, data_dir))


def final_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch taken and key figures for every scheduled day."""
    return routing.final_report(routed_report(spark, data_dir))


def gate_route_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days where the ETL gate and the quality routing reach opposite verdicts.

    Both verdicts come from the same day measures, computed in one scan.
    """
    from pyspark.sql import functions as F

    from ledgerflow.functions import above

    measures = quality.gate_measures(
        _rows(spark, data_dir),
        _days(spark, data_dir),
        extra=[F.count_if(above("montant", C.ANOMALY_ABOVE)).alias("anomaly_count")],
    )
    report = measures.select(
        "*",
        F.col("rows").alias("total_rows"),
        metrics.percent(F.col("anomaly_count"), F.col("rows"), 2).alias("anomaly_rate_pct"),
    )
    routed = routing.add_route(report)
    gate_passed = quality.gate_passed()
    disagree = (gate_passed & (F.col("route") == F.lit(C.ALERT))) | (
        ~gate_passed & (F.col("route") == F.lit(C.LOAD))
    )
    return routed.where(disagree).select(
        "ds",
        gate_passed.alias("gate_passed"),
        quality.failure_names().alias("failures"),
        "route",
        "total_rows",
        "anomaly_rate_pct",
    )


def daily_distinct_users_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and exact number of different customers per day."""
    return metrics.daily_distinct_users(_rows(spark, data_dir))
