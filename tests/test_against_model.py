"""Every batch report checked against its brute-force version on whole small tables."""

import collections
import datetime as dt
import math

import pytest

import model as M
from table_helpers import assert_same, data_dir
from ledgerflow.plans import daily, etl, topic

DATASETS = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(params=DATASETS)
def tables(request):
    d = data_dir(request.param)
    return d, {
        "qb": M.load(d, "quality_batches"),
        "cal": M.load(d, "batch_calendar"),
        "msg": M.load(d, "tx_messages"),
        "files": M.load(d, "etl_raw_files"),
    }


def _quality_days(t):
    return M.calendar_days(t["cal"], "quality"), M.by_day(t["qb"])


def expected_load_summary(t):
    return [{"ds": ds, **M.load_summary_of(rows)} for ds, rows in M.by_day(t["qb"]).items()]


def expected_quality_report(t):
    days, groups = _quality_days(t)
    return [{"ds": ds, **M.report_of(groups.get(ds, []))} for ds in days]


def expected_route(t):
    out = []
    for row in expected_quality_report(t):
        out.append({**row, "route": M.route_of(row)})
    return out


def expected_gate(t):
    days, groups = _quality_days(t)
    out = []
    for ds in days:
        _, _, _, failed, _ = M.gate_of(groups.get(ds, []))
        error = None
        if failed:
            error = f"Quality gate FAILED — {len(failed)} rule(s) violated:" + "".join(f"\n  • {m}" for m in failed)
        out.append({"ds": ds, "passed": not failed, "failed_rules": failed, "error": error})
    return out


def expected_alerts(t):
    out = []
    for row in expected_route(t):
        if row["route"] != "trigger_alert":
            continue
        reasons = []
        if row["total_rows"] < 20:
            reasons.append(f"Low volume: {row['total_rows']} rows (min 20)")
        if row["anomaly_rate_pct"] >= 20.0:
            reasons.append(f"High anomaly rate: {row['anomaly_rate_pct']}% (max 20%)")
        out.append(
            {
                "ds": row["ds"],
                "severity": "HIGH" if row["total_rows"] < 10 else "MEDIUM",
                "reasons": reasons,
                "total_rows": row["total_rows"],
                "anomaly_rate_pct": row["anomaly_rate_pct"],
            }
        )
    return out


def expected_rule(t, rule, observe, message):
    days, groups = _quality_days(t)
    out = []
    for ds in days:
        rows = groups.get(ds, [])
        observed, passed = observe(rows)
        out.append({"ds": ds, "rule": rule, "passed": passed, "observed": observed, "message": None if passed else message(rows, observed)})
    return out


def _invalid(rows, col, allowed):
    return [x[col] for x in rows if x[col] not in allowed]


def expected_checks(t):
    methods = ("Carte Bancaire", "PayPal", "Virement")
    return {
        "check_min_rows": expected_rule(t, "VOLUME", lambda rs: (len(rs), len(rs) >= 10), lambda rs, n: f"VOLUME: row_count={n} < 10"),
        "check_not_null": expected_rule(
            t, "NULLS", lambda rs: (k := sum(M.missing(x["montant"]) for x in rs), k == 0),
            lambda rs, k: f"NULLS: {k} null values in 'montant'",
        ),
        "check_accepted_values": expected_rule(
            t, "STATUT", lambda rs: (k := len(_invalid(rs, "statut", ("SUCCESS", "FAILED"))), k == 0),
            lambda rs, k: "STATUT: invalid values found: " + M.value_list(_invalid(rs, "statut", ("SUCCESS", "FAILED"))),
        ),
        "check_row_count_between": expected_rule(
            t, "ROW_COUNT", lambda rs: (len(rs), 100 <= len(rs) <= 500),
            lambda rs, n: f"record_count {n} is outside the expected range [100, 500]",
        ),
        "check_payment_methods": expected_rule(
            t, "METHODE", lambda rs: (k := len(_invalid(rs, "methode_paiement", methods)), k == 0),
            lambda rs, k: "METHODE: invalid values found: " + M.value_list(_invalid(rs, "methode_paiement", methods)),
        ),
        "check_unique_ids": expected_rule(
            t, "UNIQUE",
            lambda rs: (k := sum(1 for c in collections.Counter(x["id_transaction"] for x in rs if x["id_transaction"] is not None).values() if c > 1), k == 0),
            lambda rs, k: f"UNIQUE: {k} repeated values in 'id_transaction'",
        ),
        "check_amount_range": expected_rule(
            t, "RANGE",
            lambda rs: (k := sum(1 for x in rs if not M.missing(x["montant"]) and (x["montant"] < 10.0 or x["montant"] > 500.0)), k == 0),
            lambda rs, k: f"RANGE: {k} values outside [10.0, 500.0] in 'montant'",
        ),
    }


RULE_COLS = ["ds", "rule", "passed", "observed", "message"]


@pytest.mark.parametrize(
    "name",
    ["check_min_rows", "check_not_null", "check_accepted_values", "check_row_count_between",
     "check_payment_methods", "check_unique_ids", "check_amount_range"],
)
def test_rules(spark, tables, name):
    d, t = tables
    assert_same(getattr(daily, name)(spark, d).collect(), expected_checks(t)[name], RULE_COLS)


def test_quality_gate(spark, tables):
    d, t = tables
    assert_same(daily.quality_gate(spark, d).collect(), expected_gate(t), ["ds", "passed", "failed_rules", "error"])


def test_routing(spark, tables):
    d, t = tables
    assert_same(daily.route_batches(spark, d).collect(), expected_route(t), ["ds", "total_rows", "anomaly_rate_pct", "route"])
    assert_same(
        daily.build_alerts(spark, d).collect(), expected_alerts(t),
        ["ds", "severity", "reasons", "total_rows", "anomaly_rate_pct"],
    )
    final = [{**r, "branch_taken": r["route"]} for r in expected_route(t)]
    assert_same(
        daily.final_report(spark, d).collect(), final,
        ["ds", "branch_taken", "total_rows", "anomaly_rate_pct", "success_rate_pct", "avg_montant"],
    )


def test_quality_report(spark, tables):
    d, t = tables
    cols = ["ds", "total_rows", "null_pct", "anomaly_count", "anomaly_rate_pct", "success_rate_pct", "avg_montant"]
    assert_same(daily.quality_report(spark, d).collect(), expected_quality_report(t), cols)


def test_load_summary(spark, tables):
    d, t = tables
    cols = ["ds", "total_revenue", "avg_montant", "success_rate_pct", "top_payment_method", "total_transactions"]
    assert_same(daily.load_summary(spark, d).collect(), expected_load_summary(t), cols)
    overall = M.load_summary_of(t["qb"])
    assert_same(daily.overall_summary(spark, d).collect(), [overall], cols[1:])


def test_single_metrics(spark, tables):
    d, t = tables
    groups = M.by_day(t["qb"])
    counts = [{"ds": ds, "rows": len(rs), "high_value_rows": sum(1 for x in rs if not M.missing(x["montant"]) and x["montant"] > 300)} for ds, rs in groups.items()]
    assert_same(daily.batch_counts(spark, d).collect(), counts, ["ds", "rows", "high_value_rows"])
    summary = {row["ds"]: row for row in expected_load_summary(t)}
    assert_same(daily.total_revenue(spark, d).collect(), [{"ds": k, "total_revenue": v["total_revenue"]} for k, v in summary.items()], ["ds", "total_revenue"])
    assert_same(daily.average_amount(spark, d).collect(), [{"ds": k, "avg_montant": v["avg_montant"]} for k, v in summary.items()], ["ds", "avg_montant"])
    assert_same(daily.success_rate(spark, d).collect(), [{"ds": k, "success_rate_pct": v["success_rate_pct"]} for k, v in summary.items()], ["ds", "success_rate_pct"])
    tops = [{"ds": ds, "top_payment_method": M.top_method(rs)[0], "method_rows": M.top_method(rs)[1]} for ds, rs in groups.items()]
    assert_same(daily.top_payment_method(spark, d).collect(), tops, ["ds", "top_payment_method", "method_rows"])
    anomalies = []
    for ds, rs in groups.items():
        k = sum(1 for x in rs if not M.missing(x["montant"]) and x["montant"] > 400)
        anomalies.append({"ds": ds, "anomaly_count": k, "anomaly_rate_pct": M.pct(k, len(rs), 2)})
    assert_same(daily.anomaly_rate(spark, d).collect(), anomalies, ["ds", "anomaly_count", "anomaly_rate_pct"])


def test_breakdowns(spark, tables):
    d, t = tables
    for name, col in (("daily_method_counts", "methode_paiement"), ("daily_status_counts", "statut")):
        groups = collections.defaultdict(list)
        for x in t["qb"]:
            groups[(x["ds"], x[col])].append(x)
        want = [{"ds": k[0], col: k[1], "rows": len(v), "revenue": round(float(M.exact_sum(x["montant"] for x in v)), 2)} for k, v in groups.items()]
        assert_same(getattr(daily, name)(spark, d).collect(), want, ["ds", col, "rows", "revenue"])
    invalid = collections.Counter((x["ds"], x["statut"]) for x in t["qb"] if x["statut"] not in ("SUCCESS", "FAILED"))
    assert_same(
        daily.distinct_invalid_values(spark, d).collect(),
        [{"ds": k[0], "statut": k[1], "rows": v} for k, v in invalid.items()], ["ds", "statut", "rows"],
    )


def test_tax_and_users(spark, tables):
    d, t = tables
    want = []
    for ds, rs in M.by_day(t["qb"]).items():
        present = [x["montant"] for x in rs if not M.missing(x["montant"])]
        taxed = [round(m * 1.2 * 100) / 100 for m in present]
        want.append({"ds": ds, "revenue_ht": round(float(M.exact_sum(present)), 2), "revenue_ttc": round(float(M.exact_sum(taxed)), 2)})
    assert_same(daily.daily_tax_totals(spark, d).collect(), want, ["ds", "revenue_ht", "revenue_ttc"])
    users = collections.defaultdict(list)
    for x in t["qb"]:
        if x["user_id"] is not None:
            users[x["user_id"]].append(x)
    want = [
        {"user_id": u, "transactions": len(rs), "revenue": round(float(M.exact_sum(x["montant"] for x in rs)), 2),
         "success_rows": sum(x["statut"] == "SUCCESS" for x in rs), "first_ds": min(x["ds"] for x in rs), "last_ds": max(x["ds"] for x in rs)}
        for u, rs in users.items()
    ]
    assert_same(daily.per_user_totals(spark, d).collect(), want, ["user_id", "transactions", "revenue", "success_rows", "first_ds", "last_ds"])


def test_column_null_profile(spark, tables):
    d, t = tables
    want = []
    for ds, rs in M.by_day(t["qb"]).items():
        for c in M.FIELDS:
            k = sum(M.missing(x[c]) if c == "montant" else x[c] is None for x in rs)
            want.append({"ds": ds, "column_name": c, "missing": k, "missing_pct": M.pct(k, len(rs), 2)})
    assert_same(daily.column_null_profile(spark, d).collect(), want, ["ds", "column_name", "missing", "missing_pct"])


def test_gate_route_disagreements(spark, tables):
    d, t = tables
    days, groups = _quality_days(t)
    want = []
    for ds in days:
        rows = groups.get(ds, [])
        _, _, _, failed, names = M.gate_of(rows)
        rep = M.report_of(rows)
        route = M.route_of(rep)
        if (not failed) == (route == "trigger_alert"):
            want.append({"ds": ds, "gate_passed": not failed, "failures": ",".join(names) or None, "route": route,
                         "total_rows": rep["total_rows"], "anomaly_rate_pct": rep["anomaly_rate_pct"]})
    cols = ["ds", "gate_passed", "failures", "route", "total_rows", "anomaly_rate_pct"]
    assert_same(daily.gate_route_disagreements(spark, d).collect(), want, cols)


def test_decode_and_shapes(spark, tables):
    d, t = tables
    want = [{"topic": m["topic"], "partition": m["partition"], "offset": m["offset"], **M.decode(m["value"])} for m in t["msg"]]
    cols = ["topic", "partition", "offset", *M.FIELDS]
    assert_same(topic.decode_topic(spark, d).collect(), want, cols)
    bad = [{"topic": m["topic"], "partition": m["partition"], "offset": m["offset"], "key": m["key"], "reason": M.shape(m["value"])}
           for m in t["msg"] if M.shape(m["value"]) != "object"]
    assert_same(topic.unparsed_messages(spark, d).collect(), bad, ["topic", "partition", "offset", "key", "reason"])


def test_message_keys_and_duplicates(spark, tables):
    d, t = tables
    want = []
    for m in t["msg"]:
        if M.shape(m["value"]) != "object":
            continue
        uid = M.decode(m["value"])["user_id"]
        key_text = m["key"].decode("utf-8", "replace") if m["key"] is not None else None
        if key_text is None or uid is None or key_text != str(uid):
            want.append({"topic": m["topic"], "partition": m["partition"], "offset": m["offset"], "key_text": key_text, "user_id": uid})
    assert_same(topic.check_message_keys(spark, d).collect(), want, ["topic", "partition", "offset", "key_text", "user_id"])
    by_id = collections.defaultdict(list)
    for m in t["msg"]:
        tid = M.decode(m["value"])["id_transaction"]
        if tid is not None:
            by_id[tid].append(m)
    dups = [{"id_transaction": k, "copies": len(v), "distinct_values": len({m["value"] for m in v})} for k, v in by_id.items() if len(v) > 1]
    assert_same(topic.find_duplicate_transactions(spark, d).collect(), dups, ["id_transaction", "copies", "distinct_values"])
    kept = []
    for k, v in by_id.items():
        best = min(v, key=lambda m: (m["timestamp"], m["partition"], m["offset"]))
        kept.append({**M.decode(best["value"]), "partition": best["partition"], "offset": best["offset"]})
    assert_same(topic.dedupe_ingested_transactions(spark, d).collect(), kept, [*M.FIELDS, "partition", "offset"])


def test_topic_reports(spark, tables):
    d, t = tables
    cov = collections.defaultdict(list)
    for m in t["msg"]:
        cov[(m["topic"], m["partition"])].append(m)
    want = [{"topic": k[0], "partition": k[1], "messages": len(v), "first_offset": min(m["offset"] for m in v),
             "last_offset": max(m["offset"] for m in v), "gaps": max(m["offset"] for m in v) - min(m["offset"] for m in v) + 1 - len(v)}
            for k, v in cov.items()]
    assert_same(topic.offset_coverage(spark, d).collect(), want, ["topic", "partition", "messages", "first_offset", "last_offset", "gaps"])
    keys = collections.Counter(m["key"].decode("utf-8", "replace") for m in t["msg"] if m["key"] is not None)
    ranked = sorted(keys.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    top = [{"rank": i + 1, "key_text": k, "messages": n, "share_pct": round(n / len(t["msg"]) * 100, 2)} for i, (k, n) in enumerate(ranked)]
    assert_same(topic.top_users_by_messages(spark, d).collect(), top, ["rank", "key_text", "messages", "share_pct"])


def test_event_times(spark, tables):
    d, t = tables
    want, days = [], collections.defaultdict(lambda: [0, 0, 0, 0])
    for m in t["msg"]:
        ev = M.parse_time(M.decode(m["value"])["event_timestamp"])
        ts = m["timestamp"].astimezone(dt.timezone.utc)
        lag = None if ev is None else (ts - ev) / dt.timedelta(microseconds=1) / 1e6
        want.append({"topic": m["topic"], "partition": m["partition"], "offset": m["offset"],
                     "event_time": None if ev is None else ev.replace(tzinfo=None), "lag_seconds": lag})
        c = days[ts.date()]
        c[0] += 1
        c[1] += lag is not None and lag > 300
        c[2] += ev is not None and ev > ts
        c[3] += ev is None
    got = topic.parse_event_time(spark, d).collect()
    assert_same(got, want, ["topic", "partition", "offset", "event_time", "lag_seconds"])
    counts = [{"day": k, "messages": v[0], "late": v[1], "ahead": v[2], "unreadable": v[3]} for k, v in days.items()]
    assert_same(topic.late_event_counts(spark, d).collect(), counts, ["day", "messages", "late", "ahead", "unreadable"])


def test_stream_day_reports(spark, tables):
    d, t = tables
    rows = []
    for m in t["msg"]:
        x = M.decode(m["value"])
        ev = M.parse_time(x["event_timestamp"])
        if ev is not None:
            rows.append({**x, "ds": ev.date()})
    groups = M.by_day(rows)
    cols = ["ds", "total_revenue", "avg_montant", "success_rate_pct", "top_payment_method", "total_transactions"]
    assert_same(topic.stream_daily_summary(spark, d).collect(), [{"ds": k, **M.load_summary_of(v)} for k, v in groups.items()], cols)
    gate = []
    for k, v in groups.items():
        n, nulls, bad, failed, names = M.gate_of(v)
        gate.append({"ds": k, "rows": n, "null_amounts": nulls, "invalid_statuses": bad, "gate_passed": not failed, "failures": ",".join(names) or None})
    assert_same(topic.stream_quality_gate(spark, d).collect(), gate, ["ds", "rows", "null_amounts", "invalid_statuses", "gate_passed", "failures"])
    routed = []
    for k, v in groups.items():
        rep = M.report_of(v)
        route = M.route_of(rep)
        sev = None if route == "load_to_warehouse" else ("HIGH" if rep["total_rows"] < 10 else "MEDIUM")
        routed.append({"ds": k, "route": route, **rep, "severity": sev})
    cols = ["ds", "route", "total_rows", "anomaly_rate_pct", "success_rate_pct", "avg_montant", "severity"]
    assert_same(topic.stream_quality_routing(spark, d).collect(), routed, cols)


def test_landing_files(spark, tables):
    d, t = tables
    records, invalid = M.landing_records(t["files"])
    assert_same(etl.read_raw_batch_files(spark, d).collect(), records, ["ds", "file_name", *M.FIELDS])
    assert_same(etl.invalid_batch_files(spark, d).collect(), invalid, ["file_name", "ds"])
    days = M.calendar_days(t["cal"], "etl")
    groups = M.by_day(records)
    cols = ["ds", "total_rows", "null_pct", "anomaly_count", "anomaly_rate_pct", "success_rate_pct", "avg_montant"]
    assert_same(etl.etl_quality_report(spark, d).collect(), [{"ds": ds, **M.report_of(groups.get(ds, []))} for ds in days], cols)
    have_q = {x["ds"] for x in t["qb"]}
    gone = [{"flow": c["flow"], "ds": c["ds"]} for c in t["cal"] if c["ds"] is not None
            and ((c["flow"] == "quality" and c["ds"] not in have_q) or (c["flow"] == "etl" and c["ds"] not in groups))]
    got = etl.missing_batches(spark, d).collect()
    assert set(map(tuple, (r.asDict().values() for r in got))) == {(g["flow"], g["ds"]) for g in gone}
    assert len(got) == len({(g["flow"], g["ds"]) for g in gone})


def test_failure_rate_by_method(spark, tables):
    d, t = tables
    groups = collections.defaultdict(list)
    for x in t["qb"]:
        groups[(x["ds"], x["methode_paiement"])].append(x)
    want = []
    for (ds, method), rs in groups.items():
        failed = sum(x["statut"] == "FAILED" for x in rs)
        want.append({"ds": ds, "methode_paiement": method, "rows": len(rs), "failed_rows": failed, "failure_rate_pct": M.pct(failed, len(rs), 2)})
    cols = ["ds", "methode_paiement", "rows", "failed_rows", "failure_rate_pct"]
    assert_same(daily.failure_rate_by_method(spark, d).collect(), want, cols)


def test_hourly_payment_volume(spark, tables):
    d, t = tables
    hours = collections.defaultdict(list)
    for m in t["msg"]:
        x = M.decode(m["value"])
        ev = M.parse_time(x["event_timestamp"])
        if ev is not None:
            hours[ev.replace(minute=0, second=0, microsecond=0, tzinfo=None)].append(x)
    want = [
        {"hour_start": h, "hour_end": h + dt.timedelta(hours=1), "rows": len(rs),
         "revenue": round(float(M.exact_sum(x["montant"] for x in rs)), 2), "success_rows": sum(x["statut"] == "SUCCESS" for x in rs)}
        for h, rs in hours.items()
    ]
    cols = ["hour_start", "hour_end", "rows", "revenue", "success_rows"]
    assert_same(topic.hourly_payment_volume(spark, d).collect(), want, cols)


def test_approximate_reports_within_bounds(spark, tables):
    d, t = tables
    groups = M.by_day(t["qb"])
    for r in daily.amount_quantiles_daily(spark, d).collect():
        values = sorted(x["montant"] for x in groups[r.ds] if not M.missing(x["montant"]))
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if not values:
                assert v is None
                continue
            k = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rank - k) <= 0.01 * len(values) for rank in ranks), (r.ds, q, v, k)
    for r in daily.approx_daily_distinct_users(spark, d).collect():
        exact = len({x["user_id"] for x in groups[r.ds] if x["user_id"] is not None})
        assert r.rows == len(groups[r.ds])
        assert abs(r.approx_users - exact) <= 0.02 * exact


def test_landing_file_inventory(spark, tables):
    d, t = tables
    by_day = collections.defaultdict(list)
    for f in t["files"]:
        by_day[f["ds"]].append(f)
    want = []
    for ds, fs in by_day.items():
        records, bad = M.landing_records(fs)
        want.append({"ds": ds, "files": len(fs), "readable_files": len(fs) - len(bad), "unreadable_files": len(bad),
                     "records": len(records), "first_written_at": min(f["written_at"] for f in fs).replace(tzinfo=None),
                     "last_written_at": max(f["written_at"] for f in fs).replace(tzinfo=None)})
    cols = ["ds", "files", "readable_files", "unreadable_files", "records", "first_written_at", "last_written_at"]
    got = [{**r.asDict()} for r in etl.landing_file_inventory(spark, d).collect()]
    assert_same(got, want, cols)
