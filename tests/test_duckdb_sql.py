"""The Spark reports against independent DuckDB SQL over the same tables."""

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from table_helpers import data_dir
from ledgerflow.plans import daily, daily_sql, etl, etl_sql, files, quality_routing, topic, topic_sql
from ledgerflow.streaming import jobs

TABLES = ["quality_batches", "batch_calendar", "tx_messages", "etl_raw_files"]

CASES = {
    "batch_counts": (daily_sql.BATCH_COUNTS_SQL, daily.batch_counts),
    "total_revenue": (daily_sql.TOTAL_REVENUE_SQL, daily.total_revenue),
    "average_amount": (daily_sql.AVERAGE_AMOUNT_SQL, daily.average_amount),
    "success_rate": (daily_sql.SUCCESS_RATE_SQL, daily.success_rate),
    "anomaly_rate": (daily_sql.ANOMALY_RATE_SQL, daily.anomaly_rate),
    "distinct_invalid_values": (daily_sql.DISTINCT_INVALID_VALUES_SQL, daily.distinct_invalid_values),
    "daily_method_counts": (daily_sql.DAILY_METHOD_COUNTS_SQL, daily.daily_method_counts),
    "daily_status_counts": (daily_sql.DAILY_STATUS_COUNTS_SQL, daily.daily_status_counts),
    "per_user_totals": (daily_sql.PER_USER_TOTALS_SQL, daily.per_user_totals),
    "top_payment_method": (daily_sql.TOP_PAYMENT_METHOD_SQL, daily.top_payment_method),
    "quality_report": (daily_sql.QUALITY_REPORT_SQL, daily.quality_report),
    "route_batches": (daily_sql.ROUTE_BATCHES_SQL, daily.route_batches),
    "check_min_rows": (daily_sql.CHECK_MIN_ROWS_SQL, daily.check_min_rows),
    "check_not_null": (daily_sql.CHECK_NOT_NULL_SQL, daily.check_not_null),
    "list_anomalies": (daily_sql.LIST_ANOMALIES_SQL, daily.list_anomalies),
    "filter_invalid_rows": (daily_sql.FILTER_INVALID_ROWS_SQL, daily.filter_invalid_rows),
    "flag_high_value": (daily_sql.FLAG_HIGH_VALUE_SQL, daily.flag_high_value),
    "add_tax": (daily_sql.ADD_TAX_SQL, daily.add_tax),
    "offset_coverage": (topic_sql.OFFSET_COVERAGE_SQL, topic.offset_coverage),
    "load_summary": (daily_sql.LOAD_SUMMARY_SQL, daily.load_summary),
    "overall_summary": (daily_sql.OVERALL_SUMMARY_SQL, daily.overall_summary),
    "final_report": (daily_sql.FINAL_REPORT_SQL, daily.final_report),
    "build_alerts": (daily_sql.BUILD_ALERTS_SQL, daily.build_alerts),
    "check_row_count_between": (daily_sql.CHECK_ROW_COUNT_BETWEEN_SQL, daily.check_row_count_between),
    "check_unique_ids": (daily_sql.CHECK_UNIQUE_IDS_SQL, daily.check_unique_ids),
    "check_amount_range": (daily_sql.CHECK_AMOUNT_RANGE_SQL, daily.check_amount_range),
    "check_accepted_values": (daily_sql.CHECK_ACCEPTED_VALUES_SQL, daily.check_accepted_values),
    "check_payment_methods": (daily_sql.CHECK_PAYMENT_METHODS_SQL, daily.check_payment_methods),
    "daily_tax_totals": (daily_sql.DAILY_TAX_TOTALS_SQL, daily.daily_tax_totals),
    "column_null_profile": (daily_sql.COLUMN_NULL_PROFILE_SQL, daily.column_null_profile),
    "top_users_by_messages": (topic_sql.TOP_USERS_BY_MESSAGES_SQL, topic.top_users_by_messages),
    "quality_gate": (daily_sql.QUALITY_GATE_SQL, daily.quality_gate),
    "gate_route_disagreements": (daily_sql.GATE_ROUTE_DISAGREEMENTS_SQL, daily.gate_route_disagreements),
    "failure_rate_by_method": (daily_sql.FAILURE_RATE_BY_METHOD_SQL, daily.failure_rate_by_method),
    "read_raw_batch_files": (etl_sql.READ_RAW_BATCH_FILES_SQL, etl.read_raw_batch_files),
    "invalid_batch_files": (etl_sql.INVALID_BATCH_FILES_SQL, etl.invalid_batch_files),
    "etl_quality_report": (etl_sql.ETL_QUALITY_REPORT_SQL, etl.etl_quality_report),
    "missing_batches": (etl_sql.MISSING_BATCHES_SQL, etl.missing_batches),
    "decode_messages": (topic_sql.DECODE_MESSAGES_SQL, topic.decode_topic),
    "unparsed_messages": (topic_sql.UNPARSED_MESSAGES_SQL, topic.unparsed_messages),
    "check_message_keys": (topic_sql.CHECK_MESSAGE_KEYS_SQL, topic.check_message_keys),
    "find_duplicate_transactions": (topic_sql.FIND_DUPLICATE_TRANSACTIONS_SQL, topic.find_duplicate_transactions),
    "dedupe_ingested_transactions": (topic_sql.DEDUPE_INGESTED_TRANSACTIONS_SQL, topic.dedupe_ingested_transactions),
    "parse_event_time": (topic_sql.PARSE_EVENT_TIME_SQL, topic.parse_event_time),
    "late_event_counts": (topic_sql.LATE_EVENT_COUNTS_SQL, topic.late_event_counts),
    "message_round_trip": (daily_sql.ROUND_TRIP_SQL, topic.message_round_trip),
    "write_raw_batches_json": (daily_sql.ROUND_TRIP_SQL, files.write_raw_batches_json),
    "transform_batch": (daily_sql.TRANSFORM_BATCH_SQL, daily.transform_batch),
    "clean_csv_round_trip": (daily_sql.CLEAN_CSV_ROUND_TRIP_SQL, files.clean_csv_round_trip),
    "load_routed_rows": (daily_sql.LOAD_ROUTED_ROWS_SQL, quality_routing.loaded_rows),
    "stream_daily_summary": (topic_sql.STREAM_DAILY_SUMMARY_SQL, topic.stream_daily_summary),
    "stream_quality_gate": (topic_sql.STREAM_QUALITY_GATE_SQL, topic.stream_quality_gate),
    "stream_quality_routing": (topic_sql.STREAM_QUALITY_ROUTING_SQL, topic.stream_quality_routing),
    "hourly_payment_volume": (topic_sql.HOURLY_PAYMENT_VOLUME_SQL, topic.hourly_payment_volume),
    "stream_running_revenue": (topic_sql.STREAM_RUNNING_REVENUE_SQL, jobs.stream_running_revenue),
    "stream_to_daily_files": (topic_sql.STREAM_TO_DAILY_FILES_SQL, files.stream_to_daily_files),
    "run_etl": (etl_sql.RUN_ETL_SQL, etl.etl_job),
    "rerun_etl_dates": (etl_sql.RERUN_ETL_DATES_SQL, etl.rerun_etl_dates),
    "landing_file_inventory": (etl_sql.LANDING_FILE_INVENTORY_SQL, etl.landing_file_inventory),
    "run_quality_routing": (daily_sql.RUN_QUALITY_ROUTING_SQL, quality_routing.quality_routing_job),
    "write_load_manifests": (daily_sql.WRITE_LOAD_MANIFESTS_SQL, quality_routing.written_manifests),
    "write_alerts": (daily_sql.WRITE_ALERTS_SQL, quality_routing.written_alerts),
}


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def duck(data: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data}/{name}.parquet')")
    cursor = con.execute(sql)
    columns = [c[0] for c in cursor.description]
    return columns, [dict(zip(columns, row)) for row in cursor.fetchall()]


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, name, dataset):
    sql, job = CASES[name]
    d = data_dir(dataset)
    columns, want = duck(d, sql)
    got = job(spark, d)
    assert got.columns == columns
    bag = lambda rows: Counter(tuple(_norm(r[c]) for c in columns) for r in rows)
    actual, expected = bag([r.asDict() for r in got.collect()]), bag(want)
    assert actual == expected, f"missing {list((expected - actual).items())[:3]} extra {list((actual - expected).items())[:3]}"
