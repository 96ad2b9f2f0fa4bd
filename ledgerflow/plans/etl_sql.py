"""DuckDB SQL (independent of Spark) stating what landing-file reports in :mod:`ledgerflow.plans.etl` return."""

from ledgerflow.plans.daily_sql import quality_report_sql

# Files whose whole content is one JSON array.
_ARRAY_FILES = """
    SELECT ds, file_name, content FROM etl_raw_files
    WHERE json_valid(content) AND json_type(CASE WHEN json_valid(content) THEN content END) = 'ARRAY'
"""


def _text(field: str) -> str:
    """A text field: JSON strings unescaped, other JSON values as their text, missing or null as NULL."""
    return (
        f"CASE json_type(e->'{field}') WHEN 'VARCHAR' THEN e->>'{field}' WHEN 'NULL' THEN NULL "
        f"ELSE (e->'{field}')::VARCHAR END AS {field}"
    )


READ_RAW_BATCH_FILES_SQL = f"""
WITH arr AS ({_ARRAY_FILES}),
el AS (SELECT ds, file_name, unnest(json_extract(content, '$[*]')) AS e FROM arr)
SELECT ds, file_name,
       {_text("id_transaction")},
       CASE WHEN json_type(e->'user_id') IN ('BIGINT', 'UBIGINT')
                 AND (e->>'user_id')::HUGEINT BETWEEN -2147483648 AND 2147483647
            THEN (e->>'user_id')::INTEGER END AS user_id,
       CASE WHEN json_type(e->'montant') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (e->>'montant')::DOUBLE END AS montant,
       {_text("methode_paiement")},
       {_text("statut")},
       {_text("event_timestamp")}
FROM el WHERE json_type(e) = 'OBJECT'
"""

INVALID_BATCH_FILES_SQL = """
SELECT file_name, ds, written_at FROM etl_raw_files
WHERE NOT coalesce(json_valid(content) AND json_type(CASE WHEN json_valid(content) THEN content END) = 'ARRAY', false)
"""

ETL_QUALITY_REPORT_SQL = quality_report_sql(rows=f"({READ_RAW_BATCH_FILES_SQL}) records", flow="etl")

MISSING_BATCHES_SQL = f"""
WITH calendar AS (SELECT DISTINCT flow, ds FROM batch_calendar WHERE ds IS NOT NULL),
present AS (
    SELECT DISTINCT 'quality' AS flow, ds FROM quality_batches
    UNION
    SELECT DISTINCT 'etl' AS flow, ds FROM ({READ_RAW_BATCH_FILES_SQL}) records
)
SELECT c.flow, c.ds FROM calendar c ANTI JOIN present p ON c.flow = p.flow AND c.ds = p.ds
"""


def _etl_sql():
    from ledgerflow.plans.daily_sql import PRESENT_AMOUNT, load_summary_sql

    records = f"({READ_RAW_BATCH_FILES_SQL}) records"
    run_etl = f"""
WITH days AS (SELECT DISTINCT ds FROM batch_calendar WHERE flow = 'etl' AND ds IS NOT NULL),
m AS (
    SELECT ds, count(*) AS n,
           count(*) FILTER (WHERE montant IS NULL OR isnan(montant)) AS nulls,
           count(*) FILTER (WHERE statut IS NULL OR statut NOT IN ('SUCCESS', 'FAILED')) AS bad
    FROM {records} GROUP BY ds
),
gate AS (
    SELECT d.ds, array_to_string(list_filter([
               CASE WHEN coalesce(n, 0) < 10 THEN 'VOLUME' END,
               CASE WHEN coalesce(nulls, 0) > 0 THEN 'NULLS' END,
               CASE WHEN coalesce(bad, 0) > 0 THEN 'STATUT' END], lambda x: x IS NOT NULL), ',') AS names
    FROM days d LEFT JOIN m ON m.ds = d.ds
),
summary AS ({load_summary_sql(records)})
SELECT g.ds, g.names = '' AS gate_passed, nullif(g.names, '') AS failures,
       CASE WHEN g.names = '' THEN s.total_revenue END AS total_revenue,
       CASE WHEN g.names = '' THEN s.avg_montant END AS avg_montant,
       CASE WHEN g.names = '' THEN s.success_rate_pct END AS success_rate_pct,
       CASE WHEN g.names = '' THEN s.top_payment_method END AS top_payment_method,
       CASE WHEN g.names = '' THEN s.total_transactions END AS total_transactions
FROM gate g LEFT JOIN summary s ON s.ds = g.ds
"""
    rerun = f"""
SELECT ds, nullif(id_transaction, '') AS id_transaction, user_id, montant,
       nullif(methode_paiement, '') AS methode_paiement, nullif(statut, '') AS statut,
       nullif(event_timestamp, '') AS event_timestamp,
       round_even(montant * 1.2 * 100, 0) / 100 AS montant_ttc,
       coalesce({PRESENT_AMOUNT} > 300, false) AS is_high_value,
       CASE WHEN ds IN (DATE '2026-06-02', DATE '2026-06-21') THEN '2026-07-02T06:00:00' ELSE '2026-07-01T06:00:00' END AS processed_at
FROM {records}
"""
    inventory = f"""
WITH files AS (
    SELECT ds, file_name, written_at,
           json_valid(content) AND json_type(CASE WHEN json_valid(content) THEN content END) = 'ARRAY' AS readable
    FROM etl_raw_files
),
counted AS (SELECT ds, file_name, count(*) AS records FROM {records} GROUP BY ds, file_name)
SELECT f.ds, count(*)::BIGINT AS files, count(*) FILTER (WHERE readable)::BIGINT AS readable_files,
       count(*) FILTER (WHERE NOT readable)::BIGINT AS unreadable_files,
       coalesce(sum(c.records), 0)::BIGINT AS records,
       min(written_at) AS first_written_at, max(written_at) AS last_written_at
FROM files f LEFT JOIN counted c ON c.file_name = f.file_name
GROUP BY f.ds
"""
    return run_etl, rerun, inventory


RUN_ETL_SQL, RERUN_ETL_DATES_SQL, LANDING_FILE_INVENTORY_SQL = _etl_sql()
