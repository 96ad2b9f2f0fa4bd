"""Schemas shared by the jobs.

The French field names are part of the message wire format and are kept.
"""

from pyspark.sql import types as T

# The six fields of a payment transaction, in wire order.
TRANSACTION_FIELDS = (
    "id_transaction",
    "user_id",
    "montant",
    "methode_paiement",
    "statut",
    "event_timestamp",
)

TRANSACTION = T.StructType(
    [
        T.StructField("id_transaction", T.StringType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("montant", T.DoubleType()),
        T.StructField("methode_paiement", T.StringType()),
        T.StructField("statut", T.StringType()),
        T.StructField("event_timestamp", T.StringType()),
    ]
)

# A daily batch row: the transaction plus its scheduled batch date.
BATCH = T.StructType(TRANSACTION.fields + [T.StructField("ds", T.DateType())])

# Records of the payment topic, as a broker source returns them.
MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Ingested table: decoded transaction plus the micro-batch processing time.
INGESTED = T.StructType(
    TRANSACTION.fields + [T.StructField("processing_timestamp", T.TimestampType())]
)

# Enriched ("clean") batch row written by the daily ETL.
CLEAN = T.StructType(
    BATCH.fields
    + [
        T.StructField("montant_ttc", T.DoubleType()),
        T.StructField("is_high_value", T.BooleanType()),
        T.StructField("processed_at", T.StringType()),
    ]
)

# Landing files of the ETL flow, one row per file.
LANDING_FILE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("ds", T.DateType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

# Quality report of one daily batch, nested in manifests and alerts.
REPORT = T.StructType(
    [
        T.StructField("total_rows", T.LongType()),
        T.StructField("null_pct", T.DoubleType()),
        T.StructField("anomaly_count", T.LongType()),
        T.StructField("anomaly_rate_pct", T.DoubleType()),
        T.StructField("success_rate_pct", T.DoubleType()),
        T.StructField("avg_montant", T.DoubleType()),
    ]
)

MANIFEST = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("ds", T.DateType()),
        T.StructField("report", REPORT),
        T.StructField("loaded_at", T.StringType()),
    ]
)

ALERT = T.StructType(
    [
        T.StructField("severity", T.StringType()),
        T.StructField("ds", T.DateType()),
        T.StructField("reason", T.ArrayType(T.StringType())),
        T.StructField("report", REPORT),
        T.StructField("alerted_at", T.StringType()),
    ]
)

CALENDAR = T.StructType(
    [T.StructField("ds", T.DateType()), T.StructField("flow", T.StringType())]
)

# Verdict of one rule on one batch day.
RULE_VERDICT = T.StructType(
    [
        T.StructField("ds", T.DateType()),
        T.StructField("rule", T.StringType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("observed", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)
