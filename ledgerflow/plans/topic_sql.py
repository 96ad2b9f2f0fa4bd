"""DuckDB SQL (independent of Spark) stating what topic reports in :mod:`ledgerflow.plans.topic` return."""

OFFSET_COVERAGE_SQL = """
SELECT topic, "partition", count(*)::BIGINT AS messages,
       min("offset") AS first_offset, max("offset") AS last_offset,
       (max("offset") - min("offset") + 1 - count(*))::BIGINT AS gaps,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM tx_messages GROUP BY topic, "partition"
"""

TOP_USERS_BY_MESSAGES_SQL = """
WITH keyed AS (SELECT decode(key) AS key_text FROM tx_messages),
total AS (SELECT count(*) AS n FROM keyed),
counts AS (SELECT key_text, count(*) AS messages FROM keyed WHERE key_text IS NOT NULL GROUP BY key_text)
SELECT row_number() OVER (ORDER BY messages DESC, key_text)::INTEGER AS rank, key_text, messages::BIGINT AS messages,
       printf('%.2f', messages / (SELECT n FROM total) * 100)::DOUBLE AS share_pct
FROM counts ORDER BY messages DESC, key_text LIMIT 10
"""

# Each message with its value as JSON when it is valid UTF-8 holding one JSON object.
_DECODED = """
    SELECT topic, "partition", "offset", key, value, "timestamp", txt,
           CASE WHEN json_valid(txt) AND json_type(CASE WHEN json_valid(txt) THEN txt END) = 'OBJECT'
                THEN txt::JSON END AS e
    FROM (SELECT *, try(decode(value)) AS txt FROM tx_messages) m
"""


def _text(field: str) -> str:
    return (
        f"CASE json_type(e->'{field}') WHEN 'VARCHAR' THEN e->>'{field}' WHEN 'NULL' THEN NULL "
        f"ELSE (e->'{field}')::VARCHAR END AS {field}"
    )


_FIELDS = f"""
       {_text("id_transaction")},
       CASE WHEN json_type(e->'user_id') IN ('BIGINT', 'UBIGINT')
                 AND (e->>'user_id')::HUGEINT BETWEEN -2147483648 AND 2147483647
            THEN (e->>'user_id')::INTEGER END AS user_id,
       CASE WHEN json_type(e->'montant') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (e->>'montant')::DOUBLE END AS montant,
       {_text("methode_paiement")},
       {_text("statut")},
       {_text("event_timestamp")}
"""

DECODE_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", {_FIELDS} FROM ({_DECODED}) d
"""

UNPARSED_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", key,
       CASE WHEN value IS NULL THEN 'null' WHEN txt IS NULL THEN 'not_utf8' ELSE 'not_object' END AS reason
FROM ({_DECODED}) d WHERE e IS NULL
"""

CHECK_MESSAGE_KEYS_SQL = f"""
WITH decoded AS (SELECT topic, "partition", "offset", try(decode(key)) AS key_text, {_FIELDS} FROM ({_DECODED}) d WHERE e IS NOT NULL)
SELECT topic, "partition", "offset", key_text, user_id FROM decoded
WHERE key_text IS NULL OR user_id IS NULL OR key_text <> user_id::VARCHAR
"""

FIND_DUPLICATE_TRANSACTIONS_SQL = f"""
WITH decoded AS (SELECT value, {_FIELDS} FROM ({_DECODED}) d)
SELECT id_transaction, count(*)::BIGINT AS copies, count(DISTINCT value)::BIGINT AS distinct_values
FROM decoded WHERE id_transaction IS NOT NULL GROUP BY id_transaction HAVING count(*) > 1
"""

DEDUPE_INGESTED_TRANSACTIONS_SQL = f"""
WITH decoded AS (SELECT "timestamp", "partition", "offset", {_FIELDS} FROM ({_DECODED}) d),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id_transaction ORDER BY "timestamp", "partition", "offset") AS rk
    FROM decoded WHERE id_transaction IS NOT NULL
)
SELECT id_transaction, user_id, montant, methode_paiement, statut, event_timestamp, "partition", "offset"
FROM ranked WHERE rk = 1
"""

# Event time: ISO-8601 text (T or space, up to six fraction digits, optional Z or
# +hh:mm), read as UTC when it has no offset.
_EVENT_TIME = r"""
    CASE WHEN regexp_full_match(event_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
         THEN try_cast(CASE WHEN regexp_matches(event_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN event_timestamp
                            ELSE event_timestamp || 'Z' END AS TIMESTAMPTZ) END
"""

PARSE_EVENT_TIME_SQL = f"""
WITH decoded AS (SELECT topic, "partition", "offset", "timestamp", {_FIELDS} FROM ({_DECODED}) d),
timed AS (SELECT *, {_EVENT_TIME} AS event_time FROM decoded)
SELECT topic, "partition", "offset", event_time,
       (epoch_us("timestamp") - epoch_us(event_time)) / 1000000.0 AS lag_seconds
FROM timed
"""

LATE_EVENT_COUNTS_SQL = f"""
WITH lags AS ({PARSE_EVENT_TIME_SQL}),
joined AS (
    SELECT l.*, m."timestamp" FROM lags l JOIN tx_messages m USING (topic, "partition", "offset")
)
SELECT ("timestamp" AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE lag_seconds > 300)::BIGINT AS late,
       count(*) FILTER (WHERE event_time > "timestamp")::BIGINT AS ahead,
       count(*) FILTER (WHERE event_time IS NULL)::BIGINT AS unreadable
FROM joined GROUP BY day
"""


# Decoded messages with ds, the UTC day of a readable event time.
_BY_EVENT_DAY = f"""
    SELECT *, (event_time AT TIME ZONE 'UTC')::DATE AS ds FROM (
        SELECT *, {_EVENT_TIME} AS event_time FROM (SELECT {_FIELDS} FROM ({_DECODED}) d) f
    ) t WHERE event_time IS NOT NULL
"""


def _stream_sql():
    from ledgerflow.plans.daily_sql import EXACT_AMOUNT, PRESENT_AMOUNT, load_summary_sql

    rows = f"({_BY_EVENT_DAY}) rows"
    summary = load_summary_sql(rows)
    gate = f"""
SELECT ds, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE montant IS NULL OR isnan(montant))::BIGINT AS null_amounts,
       count(*) FILTER (WHERE statut IS NULL OR statut NOT IN ('SUCCESS', 'FAILED'))::BIGINT AS invalid_statuses,
       count(*) >= 10 AND count(*) FILTER (WHERE montant IS NULL OR isnan(montant)) = 0
           AND count(*) FILTER (WHERE statut IS NULL OR statut NOT IN ('SUCCESS', 'FAILED')) = 0 AS gate_passed,
       nullif(array_to_string(list_filter([
           CASE WHEN count(*) < 10 THEN 'VOLUME' END,
           CASE WHEN count(*) FILTER (WHERE montant IS NULL OR isnan(montant)) > 0 THEN 'NULLS' END,
           CASE WHEN count(*) FILTER (WHERE statut IS NULL OR statut NOT IN ('SUCCESS', 'FAILED')) > 0 THEN 'STATUT' END
       ], lambda x: x IS NOT NULL), ','), '') AS failures
FROM {rows} GROUP BY ds
"""
    routing = f"""
WITH m AS (
    SELECT ds, count(*) AS n,
           count(*) FILTER (WHERE {PRESENT_AMOUNT} > 400) AS anomalies,
           count(*) FILTER (WHERE statut = 'SUCCESS') AS successes,
           sum({EXACT_AMOUNT}) AS amount_sum, count({PRESENT_AMOUNT}) AS amounts
    FROM {rows} GROUP BY ds
), report AS (
    SELECT ds, n::BIGINT AS total_rows,
           printf('%.2f', anomalies / n * 100)::DOUBLE AS anomaly_rate_pct,
           printf('%.2f', successes / n * 100)::DOUBLE AS success_rate_pct,
           CASE WHEN amounts > 0 THEN printf('%.2f', amount_sum::DOUBLE / amounts)::DOUBLE END AS avg_montant
    FROM m
)
SELECT ds,
       CASE WHEN total_rows >= 20 AND anomaly_rate_pct < 20.0 THEN 'load_to_warehouse' ELSE 'trigger_alert' END AS route,
       total_rows, anomaly_rate_pct, success_rate_pct, avg_montant,
       CASE WHEN total_rows >= 20 AND anomaly_rate_pct < 20.0 THEN NULL WHEN total_rows < 10 THEN 'HIGH' ELSE 'MEDIUM' END AS severity
FROM report
"""
    hourly = f"""
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AT TIME ZONE 'UTC' AS hour_start,
       (time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS hour_end,
       count(*)::BIGINT AS rows,
       printf('%.2f', coalesce(sum({EXACT_AMOUNT})::DOUBLE, 0.0))::DOUBLE AS revenue,
       count(*) FILTER (WHERE statut = 'SUCCESS')::BIGINT AS success_rows
FROM {rows} GROUP BY ALL
"""
    return summary, gate, routing, hourly


STREAM_DAILY_SUMMARY_SQL, STREAM_QUALITY_GATE_SQL, STREAM_QUALITY_ROUTING_SQL, HOURLY_PAYMENT_VOLUME_SQL = _stream_sql()


def _more_stream_sql():
    from ledgerflow.plans.daily_sql import EXACT_AMOUNT

    rows = f"({_BY_EVENT_DAY}) rows"
    running = f"""
SELECT ds, methode_paiement, count(*)::BIGINT AS rows,
       printf('%.2f', coalesce(sum({EXACT_AMOUNT})::DOUBLE, 0.0))::DOUBLE AS revenue
FROM {rows} GROUP BY ds, methode_paiement
"""
    daily_files = f"""
SELECT ds, id_transaction, user_id, montant, methode_paiement, statut, event_timestamp FROM {rows}
"""
    return running, daily_files


STREAM_RUNNING_REVENUE_SQL, STREAM_TO_DAILY_FILES_SQL = _more_stream_sql()
