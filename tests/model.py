"""Brute-force, Spark-free versions of the jobs, for checking results.

Plain Python over rows read with pyarrow: ``json`` for decoding, ``Decimal``
for exact sums and Python's ``round`` for reported figures. Slow and simple
on purpose; only used on small tables.
"""

from __future__ import annotations

import collections
import datetime as dt
import json
import math
import re
from decimal import Decimal

import pyarrow.parquet as pq

FIELDS = ("id_transaction", "user_id", "montant", "methode_paiement", "statut", "event_timestamp")
NULL6 = dict.fromkeys(FIELDS)
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"))


def decode_object(o: dict) -> dict:
    uid = o.get("user_id")
    amount = o.get("montant")
    return {
        "id_transaction": _text(o.get("id_transaction")),
        "user_id": uid if isinstance(uid, int) and not isinstance(uid, bool) and INT_MIN <= uid <= INT_MAX else None,
        "montant": float(amount) if isinstance(amount, (int, float)) and not isinstance(amount, bool) else None,
        "methode_paiement": _text(o.get("methode_paiement")),
        "statut": _text(o.get("statut")),
        "event_timestamp": _text(o.get("event_timestamp")),
    }


def shape(value: bytes | None) -> str:
    if value is None:
        return "null"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"
    try:
        o = json.loads(text)
    except ValueError:
        return "not_object"
    return "object" if isinstance(o, dict) else "not_object"


def decode(value: bytes | None) -> dict:
    if shape(value) != "object":
        return dict(NULL6)
    return decode_object(json.loads(value.decode("utf-8")))


def landing_records(files: list[dict]) -> tuple[list[dict], list[dict]]:
    """(records, invalid files) of landing file rows."""
    records, invalid = [], []
    for f in files:
        try:
            doc = json.loads(f["content"]) if f["content"] is not None else None
        except ValueError:
            doc = None
        if not isinstance(doc, list):
            invalid.append(f)
            continue
        for e in doc:
            if isinstance(e, dict):
                records.append({"ds": f["ds"], "file_name": f["file_name"], **decode_object(e)})
    return records, invalid


def missing(m) -> bool:
    return m is None or (isinstance(m, float) and math.isnan(m))


def exact_sum(values) -> Decimal:
    return sum((Decimal(repr(v)) for v in values if not missing(v)), Decimal(0))


def r(x, digits):
    return None if x is None else round(x, digits)


def pct(part, whole, digits):
    return round(part / whole * 100, digits) if whole else 0.0


def mean2(values):
    present = [v for v in values if not missing(v)]
    if not present:
        return None
    return round(float(exact_sum(present) / Decimal(len(present))), 2)


def top_method(rows):
    counts, first = collections.Counter(), {}
    for x in rows:
        m = x["methode_paiement"]
        if m is None:
            continue
        counts[m] += 1
        t = x["event_timestamp"]
        if t is not None and (m not in first or t < first[m]):
            first[m] = t
    if not counts:
        return None, 0
    best = min(counts, key=lambda m: (-counts[m], m not in first, first.get(m, ""), m))
    return best, counts[best]


def by_day(rows):
    groups = collections.defaultdict(list)
    for x in rows:
        groups[x["ds"]].append(x)
    return groups


def calendar_days(calendar, flow):
    return sorted({c["ds"] for c in calendar if c["flow"] == flow and c["ds"] is not None})


def load_summary_of(rows):
    amounts = [x["montant"] for x in rows]
    method, _ = top_method(rows)
    n = len(rows)
    return {
        "total_revenue": round(float(exact_sum(amounts)), 2),
        "avg_montant": mean2(amounts),
        "success_rate_pct": pct(sum(x["statut"] == "SUCCESS" for x in rows), n, 1),
        "top_payment_method": method,
        "total_transactions": n,
    }


def report_of(rows):
    n = len(rows)
    anomalies = sum(1 for x in rows if not missing(x["montant"]) and x["montant"] > 400)
    return {
        "total_rows": n,
        "null_pct": pct(sum(missing(x["montant"]) for x in rows), n, 2),
        "anomaly_count": anomalies,
        "anomaly_rate_pct": pct(anomalies, n, 2),
        "success_rate_pct": pct(sum(x["statut"] == "SUCCESS" for x in rows), n, 2),
        "avg_montant": mean2([x["montant"] for x in rows]),
    }


def route_of(rep, min_rows=20, max_rate=20.0):
    ok = rep["total_rows"] >= min_rows and rep["anomaly_rate_pct"] < max_rate
    return "load_to_warehouse" if ok else "trigger_alert"


def value_list(values):
    vals = set(values)
    items = (["<NULL>"] if None in vals else []) + [f"'{v}'" for v in sorted(v for v in vals if v is not None)]
    return "[" + ", ".join(items) + "]"


def gate_of(rows, minimum=10):
    n = len(rows)
    nulls = sum(missing(x["montant"]) for x in rows)
    bad = [x["statut"] for x in rows if x["statut"] not in ("SUCCESS", "FAILED")]
    failed, names = [], []
    if n < minimum:
        failed.append(f"VOLUME: row_count={n} < {minimum}")
        names.append("VOLUME")
    if nulls:
        failed.append(f"NULLS: {nulls} null values in 'montant'")
        names.append("NULLS")
    if bad:
        failed.append(f"STATUT: invalid values found: {value_list(bad)}")
        names.append("STATUT")
    return n, nulls, len(bad), failed, names


ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?\Z")


def parse_time(text):
    if text is None:
        return None
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None
    if off and off != "Z":
        sign = 1 if off[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return t.replace(tzinfo=dt.timezone.utc)
