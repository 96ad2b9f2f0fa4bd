"""Reports kept current from small stored figures instead of all rows.

Each delivery is read once. What later reports need of it is stored per day: sums and
counts per payment method for the load summary, and a sketch of the customers for weekly
retention. A day that is delivered again replaces its stored figures and no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators import metrics
from ledgerflow.session import new_run_dir
from ledgerflow.sources.files import write_parquet
from ledgerflow.sources.tables import quality_batches, quality_reruns

DAY = ("ds", "run_at")

# Sketches count exactly up to 2^17 customers a day or week, and within 2 % beyond.
SKETCH_LG_ENTRIES = 17


def store_delivery(rows: DataFrame, path: str) -> None:
    """Store the figures of each delivered day in the place of its earlier ones.

    ``rows`` carry the ``run_at`` of their delivery, NULL for the first one. A backlog of
    several deliveries can be stored at once: only each day's latest counts.
    """
    figures = metrics.method_grain(rows, DAY)
    latest = figures.groupBy("ds").agg(F.max("run_at").alias("latest"))
    kept = figures.join(latest, "ds").where(F.col("run_at").eqNullSafe(F.col("latest"))).drop("latest")
    write_parquet(kept, path)


def stored_summary(spark: SparkSession, path: str) -> DataFrame:
    """The load summary of every stored day and of all days together (``period`` 'all')."""
    figures = spark.read.parquet(path)
    days = metrics.summary_of_grain(figures, DAY).withColumn("period", F.col("ds").cast("string"))
    overall = metrics.summary_of_grain(metrics.merge_grain(figures), ())
    overall = overall.withColumns({"period": F.lit("all"), "run_at": F.lit(None).cast("timestamp")})
    columns = ["period", "run_at", "total_revenue", "avg_montant", "success_rate_pct", "top_payment_method", "total_transactions"]
    return days.select(columns).union(overall.select(columns))


def store_customers(rows: DataFrame, path: str, lg_entries: int = SKETCH_LG_ENTRIES) -> None:
    """Store one sketch of each day's customers in the place of the day's earlier one."""
    # Customers are made distinct first, so that a busy day spreads over many tasks.
    customers = rows.select("ds", "user_id").distinct()
    write_parquet(customers.groupBy("ds").agg(F.theta_sketch_agg("user_id", lg_entries).alias("customers")), path)


def weekly_retention(days: DataFrame, lg_entries: int = SKETCH_LG_ENTRIES) -> DataFrame:
    """For each two weeks the earlier one's customers, and how many of them also pay in the later one.

    ``days`` holds the sketches of :func:`store_customers`; weeks begin on Monday.
    """
    week = F.date_trunc("week", "ds").cast("date")
    weeks = days.groupBy(week.alias("week")).agg(F.theta_union_agg("customers", lg_entries).alias("customers"))
    later = weeks.select(F.col("week").alias("later_week"), F.col("customers").alias("later_customers"))
    # One row for each week: a single group is small however many customers there are.
    last = F.max("week").over(Window.partitionBy(F.lit(0)))
    following = F.expr("sequence(week + interval 7 days, last, interval 7 days)")
    pairs = weeks.withColumn("last", last).where("week < last").withColumn("later_week", F.explode(following))
    both = F.theta_intersection("customers", "later_customers")
    return pairs.join(later, "later_week").select(
        "week",
        "later_week",
        F.theta_sketch_estimate("customers").cast("double").alias("customers"),
        F.theta_sketch_estimate(both).cast("double").alias("retained"),
    )


def incremental_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load summary after the first delivery and all later ones, from stored figures."""
    path = new_run_dir(spark, "load-figures")
    store_delivery(quality_batches(spark, data_dir).withColumn("run_at", F.lit(None).cast("timestamp")), path)
    store_delivery(quality_reruns(spark, data_dir), path)
    return stored_summary(spark, path)


def weekly_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who came back between any two weeks, from sketches stored per day."""
    path = new_run_dir(spark, "daily-customers")
    store_customers(quality_batches(spark, data_dir), path)
    return weekly_retention(spark.read.parquet(path))
