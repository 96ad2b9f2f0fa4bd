"""Every ready-made job keeps its documented output columns, in order, with their types."""

import pytest

from table_helpers import data_dir
from ledgerflow.plans import daily, etl, files, quality_routing, topic
from ledgerflow.streaming import jobs

OUTPUTS = [
    (daily.check_min_rows, "ds date, rule string, passed boolean, observed bigint, message string"),
    (daily.check_not_null, "ds date, rule string, passed boolean, observed bigint, message string"),
    (daily.check_accepted_values, "ds date, rule string, passed boolean, observed bigint, message string"),
    (daily.check_row_count_between, "ds date, rule string, passed boolean, observed bigint, message string"),
    (daily.quality_gate, "ds date, passed boolean, failed_rules array<string>, error string"),
    (daily.route_batches, "ds date, total_rows bigint, anomaly_rate_pct double, route string"),
    (daily.build_alerts, "ds date, severity string, reasons array<string>, total_rows bigint, anomaly_rate_pct double"),
    (daily.final_report, "ds date, branch_taken string, total_rows bigint, anomaly_rate_pct double, success_rate_pct double, avg_montant double"),
    (etl.missing_batches, "flow string, ds date"),
    (daily.gate_route_disagreements, "ds date, gate_passed boolean, failures string, route string, total_rows bigint, anomaly_rate_pct double"),
    (jobs.ingest_stream, "id_transaction string, user_id int, montant double, methode_paiement string, statut string, event_timestamp string, processing_timestamp timestamp"),
    (etl.etl_job, "ds date, gate_passed boolean, failures string, total_revenue double, avg_montant double, success_rate_pct double, top_payment_method string, total_transactions bigint"),
    (quality_routing.quality_routing_job, "ds date, route string, total_rows bigint, anomaly_rate_pct double, success_rate_pct double, avg_montant double, severity string"),
    (files.produce_messages, "key binary, value binary"),
    (etl.rerun_etl_dates, "ds date, id_transaction string, user_id int, montant double, methode_paiement string, statut string, event_timestamp string, montant_ttc double, is_high_value boolean, processed_at string"),
    (topic.stream_daily_summary, "ds date, total_revenue double, avg_montant double, success_rate_pct double, top_payment_method string, total_transactions bigint"),
    (topic.stream_quality_gate, "ds date, rows bigint, null_amounts bigint, invalid_statuses bigint, gate_passed boolean, failures string"),
    (topic.stream_quality_routing, "ds date, route string, total_rows bigint, anomaly_rate_pct double, success_rate_pct double, avg_montant double, severity string"),
    (daily.batch_counts, "ds date, rows bigint, high_value_rows bigint"),
    (daily.total_revenue, "ds date, total_revenue double"),
    (daily.average_amount, "ds date, avg_montant double"),
    (daily.success_rate, "ds date, success_rate_pct double"),
    (daily.top_payment_method, "ds date, top_payment_method string, method_rows bigint"),
    (daily.anomaly_rate, "ds date, anomaly_count bigint, anomaly_rate_pct double"),
    (daily.distinct_invalid_values, "ds date, statut string, rows bigint"),
    (daily.load_summary, "ds date, total_revenue double, avg_montant double, success_rate_pct double, top_payment_method string, total_transactions bigint"),
    (daily.quality_report, "ds date, total_rows bigint, null_pct double, anomaly_count bigint, anomaly_rate_pct double, success_rate_pct double, avg_montant double"),
    (daily.overall_summary, "total_revenue double, avg_montant double, success_rate_pct double, top_payment_method string, total_transactions bigint"),
    (daily.daily_method_counts, "ds date, methode_paiement string, rows bigint, revenue double"),
    (daily.daily_status_counts, "ds date, statut string, rows bigint, revenue double"),
    (daily.daily_tax_totals, "ds date, revenue_ht double, revenue_ttc double"),
    (daily.per_user_totals, "user_id int, transactions bigint, revenue double, success_rows bigint, first_ds date, last_ds date"),
    (topic.top_users_by_messages, "rank int, key_text string, messages bigint, share_pct double"),
    (daily.column_null_profile, "ds date, column_name string, missing bigint, missing_pct double"),
    (daily.check_payment_methods, "ds date, rule string, passed boolean, observed bigint, message string"),
    (daily.check_unique_ids, "ds date, rule string, passed boolean, observed bigint, message string"),
    (daily.check_amount_range, "ds date, rule string, passed boolean, observed bigint, message string"),
    (topic.offset_coverage, "topic string, partition int, messages bigint, first_offset bigint, last_offset bigint, gaps bigint, first_time timestamp, last_time timestamp"),
    (daily.transform_batch, "id_transaction string, user_id int, montant double, methode_paiement string, statut string, event_timestamp string, ds date, montant_ttc double, is_high_value boolean, processed_at string"),
    (daily.add_tax, "id_transaction string, user_id int, montant double, methode_paiement string, statut string, event_timestamp string, ds date, montant_ttc double"),
    (daily.flag_high_value, "id_transaction string, user_id int, montant double, methode_paiement string, statut string, event_timestamp string, ds date, is_high_value boolean"),
    (daily.filter_invalid_rows, "id_transaction string, user_id int, montant double, methode_paiement string, statut string, event_timestamp string, ds date"),
    (daily.list_anomalies, "id_transaction string, user_id int, montant double, methode_paiement string, statut string, event_timestamp string, ds date"),
    (topic.parse_event_time, "topic string, partition int, offset bigint, event_time timestamp, lag_seconds double"),
    (topic.unparsed_messages, "topic string, partition int, offset bigint, key binary, reason string"),
    (topic.check_message_keys, "topic string, partition int, offset bigint, key_text string, user_id int"),
    (topic.find_duplicate_transactions, "id_transaction string, copies bigint, distinct_values bigint"),
    (topic.dedupe_ingested_transactions, "id_transaction string, user_id int, montant double, methode_paiement string, statut string, event_timestamp string, partition int, offset bigint"),
    (topic.decode_topic, "topic string, partition int, offset bigint, id_transaction string, user_id int, montant double, methode_paiement string, statut string, event_timestamp string"),
    (topic.encode_batches, "key binary, value binary"),
    (topic.message_round_trip, "id_transaction string, user_id int, montant double, methode_paiement string, statut string, event_timestamp string, ds date"),
    (etl.read_raw_batch_files, "ds date, file_name string, id_transaction string, user_id int, montant double, methode_paiement string, statut string, event_timestamp string"),
    (etl.invalid_batch_files, "file_name string, ds date, written_at timestamp"),
    (files.write_raw_batches_json, "id_transaction string, user_id int, montant double, methode_paiement string, statut string, event_timestamp string, ds date"),
    (files.clean_csv_round_trip, "id_transaction string, user_id int, montant double, methode_paiement string, statut string, event_timestamp string, ds date, montant_ttc double, is_high_value boolean, processed_at string"),
    (quality_routing.written_manifests, "status string, ds date, report struct<total_rows:bigint,null_pct:double,anomaly_count:bigint,anomaly_rate_pct:double,success_rate_pct:double,avg_montant:double>, loaded_at string"),
    (quality_routing.written_alerts, "severity string, ds date, reason array<string>, report struct<total_rows:bigint,null_pct:double,anomaly_count:bigint,anomaly_rate_pct:double,success_rate_pct:double,avg_montant:double>, alerted_at string"),
    (quality_routing.loaded_rows, "id_transaction string, user_id int, montant double, methode_paiement string, statut string, event_timestamp string, ds date"),
    (topic.late_event_counts, "day date, messages bigint, late bigint, ahead bigint, unreadable bigint"),
    (jobs.stream_running_revenue, "ds date, methode_paiement string, rows bigint, revenue double"),
    (daily.approx_daily_distinct_users, "ds date, rows bigint, approx_users double"),
    (daily.amount_quantiles_daily, "ds date, n bigint, p50 double, p90 double, p99 double"),
    (etl.etl_quality_report, "ds date, total_rows bigint, null_pct double, anomaly_count bigint, anomaly_rate_pct double, success_rate_pct double, avg_montant double"),
    (jobs.ingest_latency_profile, "batch_time timestamp, day date, messages bigint, min_wait_s double, avg_wait_s double, p50_wait_s double, p95_wait_s double, max_wait_s double"),
    (files.stream_to_daily_files, "ds date, id_transaction string, user_id int, montant double, methode_paiement string, statut string, event_timestamp string"),
    (daily.failure_rate_by_method, "ds date, methode_paiement string, rows bigint, failed_rows bigint, failure_rate_pct double"),
    (topic.hourly_payment_volume, "hour_start timestamp, hour_end timestamp, rows bigint, revenue double, success_rows bigint"),
    (etl.landing_file_inventory, "ds date, files bigint, readable_files bigint, unreadable_files bigint, records bigint, first_written_at timestamp, last_written_at timestamp"),
]


@pytest.mark.parametrize("job,columns", OUTPUTS, ids=[job.__name__ for job, _ in OUTPUTS])
def test_output_columns(spark, job, columns):
    df = job(spark, data_dir("sf0.001"))
    assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields) == columns
