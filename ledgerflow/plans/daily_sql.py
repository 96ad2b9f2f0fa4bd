"""DuckDB SQL (independent of Spark) stating what the per-day reports in :mod:`ledgerflow.plans.daily` return.

Each constant states what one report returns, over tables registered as
views under their own names. The tests run them in DuckDB and compare with
the Spark jobs. Conventions: an amount is missing when NULL or NaN; sums
are exact decimals; ``printf('%.2f', x)::DOUBLE`` rounds like Python's
``round`` (exact binary value, halves to even).
"""

# Amount that is present (NULL for NULL or NaN).
PRESENT_AMOUNT = "CASE WHEN NOT isnan(montant) THEN montant END"
EXACT_AMOUNT = f"({PRESENT_AMOUNT})::DECIMAL(18,6)"

BATCH_COUNTS_SQL = f"""
SELECT ds, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE {PRESENT_AMOUNT} > 300)::BIGINT AS high_value_rows
FROM quality_batches GROUP BY ds
"""

TOTAL_REVENUE_SQL = f"""
SELECT ds, printf('%.2f', coalesce(sum({EXACT_AMOUNT})::DOUBLE, 0.0))::DOUBLE AS total_revenue
FROM quality_batches GROUP BY ds
"""

AVERAGE_AMOUNT_SQL = f"""
SELECT ds, CASE WHEN count({PRESENT_AMOUNT}) > 0
                THEN printf('%.2f', sum({EXACT_AMOUNT})::DOUBLE / count({PRESENT_AMOUNT}))::DOUBLE END AS avg_montant
FROM quality_batches GROUP BY ds
"""

SUCCESS_RATE_SQL = """
SELECT ds, printf('%.1f', count(*) FILTER (WHERE statut = 'SUCCESS') / count(*) * 100)::DOUBLE AS success_rate_pct
FROM quality_batches GROUP BY ds
"""

ANOMALY_RATE_SQL = f"""
SELECT ds, count(*) FILTER (WHERE {PRESENT_AMOUNT} > 400)::BIGINT AS anomaly_count,
       printf('%.2f', count(*) FILTER (WHERE {PRESENT_AMOUNT} > 400) / count(*) * 100)::DOUBLE AS anomaly_rate_pct
FROM quality_batches GROUP BY ds
"""

DISTINCT_INVALID_VALUES_SQL = """
SELECT ds, statut, count(*)::BIGINT AS rows
FROM quality_batches WHERE statut IS NULL OR statut NOT IN ('SUCCESS', 'FAILED')
GROUP BY ds, statut
"""

DAILY_METHOD_COUNTS_SQL = f"""
SELECT ds, methode_paiement, count(*)::BIGINT AS rows,
       printf('%.2f', coalesce(sum({EXACT_AMOUNT})::DOUBLE, 0.0))::DOUBLE AS revenue
FROM quality_batches GROUP BY ds, methode_paiement
"""

DAILY_STATUS_COUNTS_SQL = f"""
SELECT ds, statut, count(*)::BIGINT AS rows,
       printf('%.2f', coalesce(sum({EXACT_AMOUNT})::DOUBLE, 0.0))::DOUBLE AS revenue
FROM quality_batches GROUP BY ds, statut
"""

PER_USER_TOTALS_SQL = f"""
SELECT user_id, count(*)::BIGINT AS transactions,
       printf('%.2f', coalesce(sum({EXACT_AMOUNT})::DOUBLE, 0.0))::DOUBLE AS revenue,
       count(*) FILTER (WHERE statut = 'SUCCESS')::BIGINT AS success_rows,
       min(ds) AS first_ds, max(ds) AS last_ds
FROM quality_batches WHERE user_id IS NOT NULL GROUP BY user_id
"""

TOP_PAYMENT_METHOD_SQL = """
WITH per_method AS (
    SELECT ds, methode_paiement AS method, count(*) AS n, min(event_timestamp) AS first_time
    FROM quality_batches WHERE methode_paiement IS NOT NULL GROUP BY ds, methode_paiement
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ds ORDER BY n DESC, first_time IS NULL, first_time, method) AS rk
    FROM per_method
)
SELECT d.ds, r.method AS top_payment_method, coalesce(r.n, 0)::BIGINT AS method_rows
FROM (SELECT DISTINCT ds FROM quality_batches) d LEFT JOIN ranked r ON r.ds = d.ds AND r.rk = 1
"""

def quality_report_sql(rows: str = "quality_batches", flow: str = "quality") -> str:
    """The per-day quality report of every scheduled ``flow`` day over the rows of ``rows``."""
    return f"""
WITH days AS (SELECT DISTINCT ds FROM batch_calendar WHERE flow = '{flow}' AND ds IS NOT NULL),
m AS (
    SELECT ds, count(*) AS n,
           count(*) FILTER (WHERE montant IS NULL OR isnan(montant)) AS missing,
           count(*) FILTER (WHERE {PRESENT_AMOUNT} > 400) AS anomalies,
           count(*) FILTER (WHERE statut = 'SUCCESS') AS successes,
           sum({EXACT_AMOUNT}) AS amount_sum, count({PRESENT_AMOUNT}) AS amounts
    FROM {rows} GROUP BY ds
)
SELECT d.ds, coalesce(n, 0)::BIGINT AS total_rows,
       CASE WHEN n > 0 THEN printf('%.2f', missing / n * 100)::DOUBLE ELSE 0.0 END AS null_pct,
       coalesce(anomalies, 0)::BIGINT AS anomaly_count,
       CASE WHEN n > 0 THEN printf('%.2f', anomalies / n * 100)::DOUBLE ELSE 0.0 END AS anomaly_rate_pct,
       CASE WHEN n > 0 THEN printf('%.2f', successes / n * 100)::DOUBLE ELSE 0.0 END AS success_rate_pct,
       CASE WHEN amounts > 0 THEN printf('%.2f', amount_sum::DOUBLE / amounts)::DOUBLE END AS avg_montant
FROM days d LEFT JOIN m ON m.ds = d.ds
"""


QUALITY_REPORT_SQL = quality_report_sql()

ROUTE_BATCHES_SQL = f"""
SELECT ds, total_rows, anomaly_rate_pct,
       CASE WHEN total_rows >= 20 AND anomaly_rate_pct < 20.0 THEN 'load_to_warehouse' ELSE 'trigger_alert' END AS route
FROM ({QUALITY_REPORT_SQL}) report
"""

CHECK_MIN_ROWS_SQL = """
WITH days AS (SELECT DISTINCT ds FROM batch_calendar WHERE flow = 'quality' AND ds IS NOT NULL),
m AS (SELECT ds, count(*) AS n FROM quality_batches GROUP BY ds)
SELECT d.ds, 'VOLUME' AS rule, coalesce(n, 0) >= 10 AS passed, coalesce(n, 0)::BIGINT AS observed,
       CASE WHEN coalesce(n, 0) < 10 THEN 'VOLUME: row_count=' || coalesce(n, 0) || ' < 10' END AS message
FROM days d LEFT JOIN m ON m.ds = d.ds
"""

CHECK_NOT_NULL_SQL = """
WITH days AS (SELECT DISTINCT ds FROM batch_calendar WHERE flow = 'quality' AND ds IS NOT NULL),
m AS (SELECT ds, count(*) FILTER (WHERE montant IS NULL OR isnan(montant)) AS k FROM quality_batches GROUP BY ds)
SELECT d.ds, 'NULLS' AS rule, coalesce(k, 0) = 0 AS passed, coalesce(k, 0)::BIGINT AS observed,
       CASE WHEN coalesce(k, 0) > 0 THEN 'NULLS: ' || k || ' null values in ''montant''' END AS message
FROM days d LEFT JOIN m ON m.ds = d.ds
"""

LIST_ANOMALIES_SQL = f"""
SELECT * FROM quality_batches WHERE {PRESENT_AMOUNT} > 400
"""

FILTER_INVALID_ROWS_SQL = """
SELECT * FROM quality_batches WHERE statut IS NULL OR statut NOT IN ('SUCCESS', 'FAILED')
"""

FLAG_HIGH_VALUE_SQL = f"""
SELECT *, coalesce({PRESENT_AMOUNT} > 300, false) AS is_high_value FROM quality_batches
"""

ADD_TAX_SQL = """
SELECT *, round_even(montant * 1.2 * 100, 0) / 100 AS montant_ttc FROM quality_batches
"""

_QUALITY_DAYS = "SELECT DISTINCT ds FROM batch_calendar WHERE flow = 'quality' AND ds IS NOT NULL"

def load_summary_sql(rows: str = "quality_batches") -> str:
    """The per-day load summary over ``rows``: measures per (day, method), then the day's top method
    (most rows, then earliest event time text with none last, then smallest text)."""
    return f"""
WITH grain AS (
    SELECT ds, methode_paiement AS method, count(*) AS n, count({PRESENT_AMOUNT}) AS amounts,
           sum({EXACT_AMOUNT}) AS amount_sum, count(*) FILTER (WHERE statut = 'SUCCESS') AS successes,
           min(event_timestamp) AS first_time
    FROM {rows} GROUP BY ds, methode_paiement
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ds ORDER BY n DESC, first_time IS NULL, first_time, method) AS rk
    FROM grain WHERE method IS NOT NULL
),
days AS (
    SELECT ds, sum(n) AS n, sum(amounts) AS amounts, sum(amount_sum) AS amount_sum, sum(successes) AS successes
    FROM grain GROUP BY ds
)
SELECT d.ds,
       printf('%.2f', coalesce(d.amount_sum::DOUBLE, 0.0))::DOUBLE AS total_revenue,
       CASE WHEN d.amounts > 0 THEN printf('%.2f', d.amount_sum::DOUBLE / d.amounts)::DOUBLE END AS avg_montant,
       printf('%.1f', d.successes / d.n * 100)::DOUBLE AS success_rate_pct,
       r.method AS top_payment_method,
       d.n::BIGINT AS total_transactions
FROM days d LEFT JOIN ranked r ON r.ds = d.ds AND r.rk = 1
"""


LOAD_SUMMARY_SQL = load_summary_sql()

OVERALL_SUMMARY_SQL = f"""
WITH grain AS (
    SELECT methode_paiement AS method, count(*) AS n, count({PRESENT_AMOUNT}) AS amounts,
           sum({EXACT_AMOUNT}) AS amount_sum, count(*) FILTER (WHERE statut = 'SUCCESS') AS successes,
           min(event_timestamp) AS first_time
    FROM quality_batches GROUP BY methode_paiement
),
top AS (
    SELECT method FROM grain WHERE method IS NOT NULL
    ORDER BY n DESC, first_time IS NULL, first_time, method LIMIT 1
)
SELECT printf('%.2f', coalesce(sum(amount_sum)::DOUBLE, 0.0))::DOUBLE AS total_revenue,
       CASE WHEN sum(amounts) > 0 THEN printf('%.2f', sum(amount_sum)::DOUBLE / sum(amounts))::DOUBLE END AS avg_montant,
       printf('%.1f', sum(successes) / sum(n) * 100)::DOUBLE AS success_rate_pct,
       (SELECT method FROM top) AS top_payment_method,
       sum(n)::BIGINT AS total_transactions
FROM grain
"""

FINAL_REPORT_SQL = f"""
SELECT ds,
       CASE WHEN total_rows >= 20 AND anomaly_rate_pct < 20.0 THEN 'load_to_warehouse' ELSE 'trigger_alert' END AS branch_taken,
       total_rows, anomaly_rate_pct, success_rate_pct, avg_montant
FROM ({QUALITY_REPORT_SQL}) report
"""

BUILD_ALERTS_SQL = f"""
SELECT ds, CASE WHEN total_rows < 10 THEN 'HIGH' ELSE 'MEDIUM' END AS severity,
       list_filter([
           CASE WHEN total_rows < 20 THEN 'Low volume: ' || total_rows || ' rows (min 20)' END,
           CASE WHEN anomaly_rate_pct >= 20.0 THEN 'High anomaly rate: ' || anomaly_rate_pct::VARCHAR || '% (max 20%)' END
       ], lambda x: x IS NOT NULL) AS reasons,
       total_rows, anomaly_rate_pct
FROM ({QUALITY_REPORT_SQL}) report
WHERE NOT (total_rows >= 20 AND anomaly_rate_pct < 20.0)
"""

CHECK_ROW_COUNT_BETWEEN_SQL = f"""
WITH days AS ({_QUALITY_DAYS}), m AS (SELECT ds, count(*) AS n FROM quality_batches GROUP BY ds)
SELECT d.ds, 'ROW_COUNT' AS rule, coalesce(n, 0) BETWEEN 100 AND 500 AS passed, coalesce(n, 0)::BIGINT AS observed,
       CASE WHEN NOT coalesce(n, 0) BETWEEN 100 AND 500
            THEN 'record_count ' || coalesce(n, 0) || ' is outside the expected range [100, 500]' END AS message
FROM days d LEFT JOIN m ON m.ds = d.ds
"""

CHECK_UNIQUE_IDS_SQL = f"""
WITH days AS ({_QUALITY_DAYS}),
ids AS (SELECT ds, id_transaction, count(*) AS c FROM quality_batches WHERE id_transaction IS NOT NULL GROUP BY ALL),
m AS (SELECT ds, count(*) FILTER (WHERE c > 1) AS k FROM ids GROUP BY ds)
SELECT d.ds, 'UNIQUE' AS rule, coalesce(k, 0) = 0 AS passed, coalesce(k, 0)::BIGINT AS observed,
       CASE WHEN coalesce(k, 0) > 0 THEN 'UNIQUE: ' || k || ' repeated values in ''id_transaction''' END AS message
FROM days d LEFT JOIN m ON m.ds = d.ds
"""

CHECK_AMOUNT_RANGE_SQL = f"""
WITH days AS ({_QUALITY_DAYS}),
m AS (SELECT ds, count(*) FILTER (WHERE {PRESENT_AMOUNT} < 10.0 OR {PRESENT_AMOUNT} > 500.0) AS k FROM quality_batches GROUP BY ds)
SELECT d.ds, 'RANGE' AS rule, coalesce(k, 0) = 0 AS passed, coalesce(k, 0)::BIGINT AS observed,
       CASE WHEN coalesce(k, 0) > 0 THEN 'RANGE: ' || k || ' values outside [10.0, 500.0] in ''montant''' END AS message
FROM days d LEFT JOIN m ON m.ds = d.ds
"""


def _accepted_values_sql(col: str, rule: str, allowed: tuple[str, ...]) -> str:
    values = ", ".join(f"'{v}'" for v in allowed)
    return f"""
WITH days AS ({_QUALITY_DAYS}),
bad AS (SELECT ds, {col} AS v FROM quality_batches WHERE {col} IS NULL OR {col} NOT IN ({values})),
m AS (
    SELECT ds, count(*) AS k,
           '[' || array_to_string(
               CASE WHEN bool_or(v IS NULL) THEN ['<NULL>'] ELSE [] END
               || list_transform(list_sort(list_distinct(coalesce(list(v) FILTER (WHERE v IS NOT NULL), []))), lambda x: '''' || x || ''''),
               ', ') || ']' AS listed
    FROM bad GROUP BY ds
)
SELECT d.ds, '{rule}' AS rule, coalesce(k, 0) = 0 AS passed, coalesce(k, 0)::BIGINT AS observed,
       CASE WHEN coalesce(k, 0) > 0 THEN '{rule}: invalid values found: ' || listed END AS message
FROM days d LEFT JOIN m ON m.ds = d.ds
"""


CHECK_ACCEPTED_VALUES_SQL = _accepted_values_sql("statut", "STATUT", ("SUCCESS", "FAILED"))
CHECK_PAYMENT_METHODS_SQL = _accepted_values_sql("methode_paiement", "METHODE", ("Carte Bancaire", "PayPal", "Virement"))

DAILY_TAX_TOTALS_SQL = f"""
SELECT ds, printf('%.2f', coalesce(sum({EXACT_AMOUNT})::DOUBLE, 0.0))::DOUBLE AS revenue_ht,
       printf('%.2f', coalesce(sum((round_even({PRESENT_AMOUNT} * 1.2 * 100, 0) / 100)::DECIMAL(18,6))::DOUBLE, 0.0))::DOUBLE AS revenue_ttc
FROM quality_batches GROUP BY ds
"""

COLUMN_NULL_PROFILE_SQL = """
WITH m AS (
    SELECT ds, count(*) AS n,
           count(*) FILTER (WHERE id_transaction IS NULL) AS id_transaction,
           count(*) FILTER (WHERE user_id IS NULL) AS user_id,
           count(*) FILTER (WHERE montant IS NULL OR isnan(montant)) AS montant,
           count(*) FILTER (WHERE methode_paiement IS NULL) AS methode_paiement,
           count(*) FILTER (WHERE statut IS NULL) AS statut,
           count(*) FILTER (WHERE event_timestamp IS NULL) AS event_timestamp
    FROM quality_batches GROUP BY ds
), long AS (
    UNPIVOT m ON id_transaction, user_id, montant, methode_paiement, statut, event_timestamp
    INTO NAME column_name VALUE missing
)
SELECT ds, column_name, missing::BIGINT AS missing, printf('%.2f', missing / n * 100)::DOUBLE AS missing_pct FROM long
"""

QUALITY_GATE_SQL = f"""
WITH days AS ({_QUALITY_DAYS}),
m AS (
    SELECT ds, count(*) AS n,
           count(*) FILTER (WHERE montant IS NULL OR isnan(montant)) AS nulls,
           count(*) FILTER (WHERE statut IS NULL OR statut NOT IN ('SUCCESS', 'FAILED')) AS bad,
           bool_or(statut IS NULL) AS bad_null,
           list_sort(list_distinct(coalesce(list(statut) FILTER (WHERE statut NOT IN ('SUCCESS', 'FAILED')), []))) AS bad_values
    FROM quality_batches GROUP BY ds
),
rules AS (
    SELECT d.ds, list_filter([
        CASE WHEN coalesce(n, 0) < 10 THEN 'VOLUME: row_count=' || coalesce(n, 0) || ' < 10' END,
        CASE WHEN coalesce(nulls, 0) > 0 THEN 'NULLS: ' || nulls || ' null values in ''montant''' END,
        CASE WHEN coalesce(bad, 0) > 0 THEN 'STATUT: invalid values found: [' || array_to_string(
            CASE WHEN bad_null THEN ['<NULL>'] ELSE [] END || list_transform(bad_values, lambda x: '''' || x || ''''),
            ', ') || ']' END
    ], lambda x: x IS NOT NULL) AS failed_rules
    FROM days d LEFT JOIN m ON m.ds = d.ds
)
SELECT ds, len(failed_rules) = 0 AS passed, failed_rules,
       CASE WHEN len(failed_rules) > 0 THEN 'Quality gate FAILED — ' || len(failed_rules) || ' rule(s) violated:'
            || array_to_string(list_transform(failed_rules, lambda x: chr(10) || '  • ' || x), '') END AS error
FROM rules
"""

GATE_ROUTE_DISAGREEMENTS_SQL = f"""
WITH report AS ({QUALITY_REPORT_SQL}),
m AS (
    SELECT ds, count(*) FILTER (WHERE montant IS NULL OR isnan(montant)) AS nulls,
           count(*) FILTER (WHERE statut IS NULL OR statut NOT IN ('SUCCESS', 'FAILED')) AS bad
    FROM quality_batches GROUP BY ds
),
joined AS (
    SELECT r.*, array_to_string(list_filter([
               CASE WHEN r.total_rows < 10 THEN 'VOLUME' END,
               CASE WHEN coalesce(m.nulls, 0) > 0 THEN 'NULLS' END,
               CASE WHEN coalesce(m.bad, 0) > 0 THEN 'STATUT' END], lambda x: x IS NOT NULL), ',') AS names,
           CASE WHEN r.total_rows >= 20 AND r.anomaly_rate_pct < 20.0 THEN 'load_to_warehouse' ELSE 'trigger_alert' END AS route
    FROM report r LEFT JOIN m ON m.ds = r.ds
)
SELECT ds, names = '' AS gate_passed, nullif(names, '') AS failures, route, total_rows, anomaly_rate_pct
FROM joined
WHERE (names = '') = (route = 'trigger_alert')
"""

FAILURE_RATE_BY_METHOD_SQL = """
SELECT ds, methode_paiement, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE statut = 'FAILED')::BIGINT AS failed_rows,
       printf('%.2f', count(*) FILTER (WHERE statut = 'FAILED') / count(*) * 100)::DOUBLE AS failure_rate_pct
FROM quality_batches GROUP BY ds, methode_paiement
"""


_BATCH_COLUMNS = "id_transaction, user_id, montant, methode_paiement, statut, event_timestamp, ds"

# Writing and reading back (JSON Lines, or messages) returns the rows unchanged.
ROUND_TRIP_SQL = f"SELECT {_BATCH_COLUMNS} FROM quality_batches"

TRANSFORM_BATCH_SQL = f"""
SELECT {_BATCH_COLUMNS},
       round_even(montant * 1.2 * 100, 0) / 100 AS montant_ttc,
       coalesce({PRESENT_AMOUNT} > 300, false) AS is_high_value,
       '2026-07-01T06:00:00' AS processed_at
FROM quality_batches
"""

# CSV may read empty text back as NULL.
CLEAN_CSV_ROUND_TRIP_SQL = f"""
SELECT nullif(id_transaction, '') AS id_transaction, user_id, montant, nullif(methode_paiement, '') AS methode_paiement,
       nullif(statut, '') AS statut, nullif(event_timestamp, '') AS event_timestamp, ds,
       montant_ttc, is_high_value, processed_at
FROM ({TRANSFORM_BATCH_SQL}) t
"""

LOAD_ROUTED_ROWS_SQL = f"""
SELECT {_BATCH_COLUMNS} FROM quality_batches
WHERE ds IN (SELECT ds FROM ({ROUTE_BATCHES_SQL}) r WHERE route = 'load_to_warehouse')
"""

RUN_QUALITY_ROUTING_SQL = f"""
SELECT ds, route, total_rows, anomaly_rate_pct, success_rate_pct, avg_montant,
       CASE WHEN route = 'load_to_warehouse' THEN NULL WHEN total_rows < 10 THEN 'HIGH' ELSE 'MEDIUM' END AS severity
FROM (
    SELECT *, CASE WHEN total_rows >= 20 AND anomaly_rate_pct < 20.0 THEN 'load_to_warehouse' ELSE 'trigger_alert' END AS route
    FROM ({QUALITY_REPORT_SQL}) report
) routed
"""

_REPORT_STRUCT = """
    {'total_rows': total_rows, 'null_pct': null_pct, 'anomaly_count': anomaly_count,
     'anomaly_rate_pct': anomaly_rate_pct, 'success_rate_pct': success_rate_pct, 'avg_montant': avg_montant}
"""

WRITE_LOAD_MANIFESTS_SQL = f"""
SELECT 'LOADED' AS status, ds, {_REPORT_STRUCT} AS report, '2026-07-01T06:00:00' AS loaded_at
FROM ({QUALITY_REPORT_SQL}) report
WHERE total_rows >= 20 AND anomaly_rate_pct < 20.0
"""

WRITE_ALERTS_SQL = f"""
SELECT CASE WHEN total_rows < 10 THEN 'HIGH' ELSE 'MEDIUM' END AS severity, ds,
       list_filter([
           CASE WHEN total_rows < 20 THEN 'Low volume: ' || total_rows || ' rows (min 20)' END,
           CASE WHEN anomaly_rate_pct >= 20.0 THEN 'High anomaly rate: ' || anomaly_rate_pct::VARCHAR || '% (max 20%)' END
       ], lambda x: x IS NOT NULL) AS reason,
       {_REPORT_STRUCT} AS report, '2026-07-01T06:00:00' AS alerted_at
FROM ({QUALITY_REPORT_SQL}) report
WHERE NOT (total_rows >= 20 AND anomaly_rate_pct < 20.0)
"""
