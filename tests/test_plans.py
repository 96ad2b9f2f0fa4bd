"""Plan shapes that keep the jobs fast at scale."""

from pyspark.sql import functions as F

from ledgerflow.operators import enrich, metrics
from ledgerflow.plans.joins import keep_days
from ledgerflow.sources.messages import decode_messages
from ledgerflow.sources.tables import etl_raw_files, quality_batches, tx_messages
from table_helpers import data_dir


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def _physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_messages_are_parsed_once_under_filters(spark):
    decoded = enrich.with_event_day(decode_messages(tx_messages(spark, data_dir("sf0.001")), keep=()))
    summary = metrics.load_summary(decoded.where(F.col("statut").isNotNull()))
    plan = _optimized(summary)
    assert plan.count("from_json(ArrayType(") == 1
    # The amount is looked at again where it is a special number, inside the same expression.
    assert plan.count("from_json(") == 2


def test_readers_do_not_shuffle(spark):
    for read in (tx_messages, etl_raw_files, quality_batches):
        assert "Exchange" not in _physical(read(spark, data_dir("sf0.001")))


def test_daily_report_aggregates_by_hash_and_reads_few_columns(spark):
    report = metrics.quality_report(quality_batches(spark, data_dir("sf0.001")))
    plan = _physical(report)
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    # The scan reads only the columns the report uses.
    assert "id_transaction" not in plan and "methode_paiement" not in plan


def test_loaded_days_join_is_a_broadcast(spark, tmp_path):
    rows = quality_batches(spark, data_dir("sf0.001"))
    days_path = str(tmp_path / "days")
    rows.select("ds").distinct().limit(3).write.parquet(days_path)
    joined = keep_days(rows, spark.read.parquet(days_path))
    assert "BroadcastHashJoin" in _physical(joined)
