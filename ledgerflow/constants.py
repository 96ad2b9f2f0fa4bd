"""Business values of the payment checks, in one place.

Thresholds, accepted values, route names and message texts that the
reports, rules and alerts use. Every operator takes these as defaults and
accepts other values as parameters. In message templates, names in braces
are filled in per day.
"""

# Accepted payment statuses, exactly as written (case, spaces and accents matter).
ACCEPTED_STATUSES = ("SUCCESS", "FAILED")
SUCCESS = "SUCCESS"
FAILED = "FAILED"

# Known payment methods, exactly as written.
KNOWN_METHODS = ("Carte Bancaire", "PayPal", "Virement")

# Amount thresholds, in euros before tax: high value above 300, anomaly above 400.
HIGH_VALUE_ABOVE = 300
ANOMALY_ABOVE = 400

# Tax factor applied to amounts (20% VAT).
TAX_FACTOR = 1.2

# Quality gate of the daily ETL: fail below 10 rows.
GATE_MIN_ROWS = 10

# Other daily rules: expected row-count range and amount range (both inclusive).
ROW_COUNT_RANGE = (100, 500)
AMOUNT_RANGE = (10.0, 500.0)

# Routing: load with at least 20 rows and a rounded anomaly rate below 20.0%;
# an alerted day below 10 rows is HIGH severity, otherwise MEDIUM.
LOAD_MIN_ROWS = 20
MAX_ANOMALY_RATE_PCT = 20.0
HIGH_SEVERITY_BELOW_ROWS = 10

# Route names, severities and the manifest status.
LOAD = "load_to_warehouse"
ALERT = "trigger_alert"
HIGH = "HIGH"
MEDIUM = "MEDIUM"
LOADED = "LOADED"

# Topic the payment messages are published on.
TOPIC = "shop_transactions"

# Rule messages.
VOLUME_MESSAGE = "VOLUME: row_count={n} < {minimum}"
NULLS_MESSAGE = "NULLS: {k} null values in '{col}'"
INVALID_VALUES_MESSAGE = "{rule}: invalid values found: {values}"
ROW_COUNT_MESSAGE = "record_count {n} is outside the expected range [{lo}, {hi}]"
UNIQUE_MESSAGE = "UNIQUE: {k} repeated values in '{col}'"
RANGE_MESSAGE = "RANGE: {k} values outside [{lo}, {hi}] in '{col}'"

# The gate's error: a header, then one line per failed rule.
GATE_ERROR_HEADER = "Quality gate FAILED — {m} rule(s) violated:"
GATE_ERROR_LINE = "\n  • {message}"

# Alert reasons.
LOW_VOLUME_REASON = "Low volume: {n} rows (min {min_rows})"
HIGH_RATE_REASON = "High anomaly rate: {rate}% (max {max_rate}%)"
