"""Boundary cases on small rows built here, including odd ones."""

import datetime as dt
import math

import pytest

from pyspark.sql import functions as F

from ledgerflow.functions import decimal_text, parse_event_time, round_exact
from ledgerflow.operators import enrich, metrics, routing
from ledgerflow.schemas import BATCH
from ledgerflow.sources.messages import decode_messages, encode_messages, message_shape

D1 = dt.date(2026, 6, 1)
D2 = dt.date(2026, 6, 2)
NAN = float("nan")


def batch(spark, rows):
    """Rows as (montant, statut, methode, event_timestamp[, ds]); ids and users filled in."""
    out = []
    for i, r in enumerate(rows):
        m, s, meth, ts, *rest = r
        out.append((f"id-{i}", i % 7, m, meth, s, ts, rest[0] if rest else D1))
    return spark.createDataFrame(out, BATCH)


def days(spark, *ds):
    return spark.createDataFrame([(d,) for d in ds], "ds date")


def test_rounding_matches_python(spark):
    values = [2.675, 0.125, 0.375, 1.005, 19.996, 6.25, -2.675, 1e-7, 123.455, None, NAN]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(round_exact("x", 2).alias("r2"), round_exact("x", 1).alias("r1")).collect()
    for v, row in zip(values, got):
        if v is None:
            assert row.r2 is None
        elif math.isnan(v):
            assert math.isnan(row.r2)
        else:
            assert row.r2 == round(v, 2) and row.r1 == round(v, 1)
    texts = spark.createDataFrame([(20.0,), (36.84,), (36.8,), (0.0,), (100.0,)], "x double").select(decimal_text("x")).collect()
    assert [t[0] for t in texts] == ["20.0", "36.84", "36.8", "0.0", "100.0"]


def test_tax_and_high_value_flags(spark):
    df = batch(spark, [(150.75, "SUCCESS", "PayPal", "t"), (300.00, "SUCCESS", "PayPal", "t"), (300.01, "SUCCESS", "PayPal", "t"),
                       (None, "SUCCESS", "PayPal", "t"), (NAN, "SUCCESS", "PayPal", "t"), (10.0, "SUCCESS", "PayPal", "t"), (500.0, "SUCCESS", "PayPal", "t")])
    got = enrich.transform_batch(df, now=dt.datetime(2026, 7, 1, 6, 0, 0, 250000)).orderBy("id_transaction").collect()
    ttc = [r.montant_ttc for r in got]
    assert ttc[0] == 180.9 and ttc[1] == 360.0 and ttc[3] is None and math.isnan(ttc[4]) and ttc[5] == 12.0 and ttc[6] == 600.0
    assert [r.is_high_value for r in got] == [False, False, True, False, False, False, True]
    assert {r.processed_at for r in got} == {"2026-07-01T06:00:00.250000"}


def test_summary_cases(spark):
    df = batch(spark, [(10.0, "SUCCESS", "Virement", "2026-06-01T10:00:00"), (20.0, "FAILED", "PayPal", "2026-06-01T10:00:01"),
                       (None, "PENDING", "PayPal", "2026-06-01T10:00:02"), (NAN, None, "Virement", "2026-06-01T10:00:03"),
                       (30.0, "SUCCESS", None, None), (40.0, "success", None, None), (50.0, "SUCCESS ", None, None)])
    s = metrics.load_summary(df).collect()[0]
    assert s.total_revenue == 150.0 and s.avg_montant == 30.0 and s.total_transactions == 7
    assert s.top_payment_method == "Virement"
    assert s.success_rate_pct == round(2 / 7 * 100, 1)
    revenue = metrics.total_revenue(batch(spark, [(10.0, "SUCCESS", "x", "t"), (20.0, "FAILED", "x", "t"), (None, "SUCCESS", "x", "t")]))
    assert revenue.collect()[0].total_revenue == 30.0
    nothing = metrics.load_summary(batch(spark, [(None, "SUCCESS", None, None), (NAN, "FAILED", None, None)])).collect()[0]
    assert nothing.total_revenue == 0.0 and nothing.avg_montant is None and nothing.top_payment_method is None
    avg = metrics.average_amount(batch(spark, [(2.67, "SUCCESS", "x", "t"), (2.68, "SUCCESS", "x", "t")])).collect()[0]
    assert avg.avg_montant == 2.67
    one_in_16 = batch(spark, [(10.0, "SUCCESS" if i == 0 else "FAILED", "x", "t") for i in range(16)])
    assert metrics.success_rate(one_in_16).collect()[0].success_rate_pct == 6.2
    assert metrics.success_rate(one_in_16, digits=2).collect()[0].success_rate_pct == 6.25
    a = metrics.anomaly_rate(batch(spark, [(400.0, "SUCCESS", "x", "t"), (400.01, "SUCCESS", "x", "t")])).collect()[0]
    assert (a.anomaly_count, a.anomaly_rate_pct) == (1, 50.0)


def test_top_method_all_null_and_ties(spark):
    df = batch(spark, [(1.0, "SUCCESS", None, "t"), (1.0, "SUCCESS", None, "t")])
    row = metrics.top_payment_method(df).collect()[0]
    assert row.top_payment_method is None and row.method_rows == 0
    tie = batch(spark, [(1.0, "SUCCESS", "B", None), (1.0, "SUCCESS", "A", None)])
    assert metrics.top_payment_method(tie).collect()[0].top_payment_method == "A"
    timed = batch(spark, [(1.0, "SUCCESS", "A", None), (1.0, "SUCCESS", "B", "2026-06-01T00:00:00")])
    assert metrics.top_payment_method(timed).collect()[0].top_payment_method == "B"


def test_routing_boundaries(spark):
    rows = [(450.0 if i < 1000 else 100.0, "SUCCESS", "x", "t") for i in range(5001)]
    report = routing.add_route(metrics.quality_report(batch(spark, rows)))
    r = report.collect()[0]
    assert r.anomaly_rate_pct == 20.0 and r.route == "trigger_alert"
    empty = routing.add_route(metrics.quality_report(batch(spark, rows[:0] + [(1.0, "SUCCESS", "x", "t", D2)]), days(spark, D1, D2)))
    alerts = {a.ds: a for a in routing.build_alerts(empty).collect()}
    assert alerts[D1].severity == "HIGH" and alerts[D1].reasons == ["Low volume: 0 rows (min 20)"]


# Made-up message values for the decoder, including malformed ones.
MESSAGES = [
    (b'{"id_transaction":"a","user_id":1,"montant":10,"extra":1}', ("a", 1, 10.0, None, None, None), "object"),
    (b'{"id_transaction":"b","user_id":"7","montant":12.5}', ("b", None, 12.5, None, None, None), "object"),
    (b'{"id_transaction":"c","user_id":3000000000,"montant":12.5}', ("c", None, 12.5, None, None, None), "object"),
    (b'{"id_transaction":"d","montant":"12.5"}', ("d", None, None, None, None, None), "object"),
    (b'{"id_transaction":"d2","montant":"NaN"}', ("d2", None, None, None, None, None), "object"),
    (b'{"id_transaction":"e","montant":NaN}', ("e", None, NAN, None, None, None), "object"),
    (b'{"id_transaction":5,"Statut":"SUCCESS"}', ("5", None, None, None, None, None), "object"),
    (b'{"statut":"SUCC\\u00c8S","methode_paiement":"Carte\xc2\xa0Bancaire"}', (None, None, None, "Carte Bancaire", "SUCCÈS", None), "object"),
    (b"{}", (None,) * 6, "object"),
    (b'[{"id_transaction":"f"}]', (None,) * 6, "not_object"),
    (b'{"id_transaction":"g","user_id":1', (None,) * 6, "not_object"),
    (b"not json", (None,) * 6, "not_object"),
    (b"", (None,) * 6, "not_object"),
    (b"null", (None,) * 6, "not_object"),
    (b'{"id_transaction":"\xff\xfe"}', (None,) * 6, "not_utf8"),
    (None, (None,) * 6, "null"),
]


def test_decode_messages(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(MESSAGES)], "offset long, value binary")
    got = decode_messages(df, keep=("offset",)).orderBy("offset").collect()
    shapes = df.select(message_shape("value").alias("s")).collect()
    for (value, want, shape), row, s in zip(MESSAGES, got, shapes):
        fields = tuple(row)[1:]
        assert s.s == shape, value
        for a, b in zip(fields, want):
            assert (a == b) or (isinstance(a, float) and math.isnan(a) and math.isnan(b)), (value, fields)


def test_encode_writes_nulls_and_bare_nan(spark):
    df = batch(spark, [(NAN, None, "Carte Bancaire", None)])
    value = encode_messages(df).collect()[0].value.decode()
    assert '"montant":NaN' in value and '"statut":null' in value and '"event_timestamp":null' in value
    assert encode_messages(df.withColumn("user_id", F.lit(None).cast("int"))).collect()[0].key is None


def test_event_time_forms(spark):
    texts = ["2026-06-01T12:00:00.5", "2026-06-01 12:00:00", "2026-06-01T12:00:00Z", "2026-06-01T14:00:00+02:00",
             "01/06/2026 12:00:00", "", None, "2026-06-01T12:00:00.1234567", "2026-06-01"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_event_time("t")).collect()]
    noon = dt.datetime(2026, 6, 1, 12, 0, 0)
    assert got[:4] == [noon.replace(microsecond=500000), noon, noon, noon]
    assert got[4:] == [None] * 5


def test_approx_and_quantiles_bounds(spark):
    rows = [(float(i % 97 + 10), "SUCCESS", "x", "t", D1 if i % 3 else D2) for i in range(3000)]
    rows += [(NAN, "SUCCESS", "x", "t", D2), (None, "SUCCESS", "x", "t", D2)]
    df = batch(spark, rows)
    exact = {r.ds: r.c for r in df.groupBy("ds").agg(F.countDistinct("user_id").alias("c")).collect()}
    for r in metrics.approx_daily_distinct_users(df).collect():
        assert abs(r.approx_users - exact[r.ds]) <= 0.02 * exact[r.ds]
    for r in metrics.amount_quantiles_daily(df).collect():
        values = sorted(x[0] for x in rows if x[4] == r.ds and x[0] is not None and not math.isnan(x[0]))
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            k = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rank - k) <= 0.01 * len(values) for rank in ranks)


def test_results_do_not_depend_on_partitioning(spark):
    rows = [(float(i % 500) + 0.005 * (i % 3), "SUCCESS" if i % 9 else "FAILED", ["A", "B", "C"][i % 3], f"t{i:05d}") for i in range(2000)]
    df = batch(spark, rows)
    one = metrics.load_summary(df.repartition(1)).collect()
    many = metrics.load_summary(df.repartition(13)).collect()
    assert one == many


def test_invalid_values_of_null_status(spark):
    df = batch(spark, [(1.0, None, "x", "t"), (1.0, "Failed", "x", "t"), (1.0, "SUCCESS", "x", "t")])
    got = {(r.statut, r.rows) for r in metrics.distinct_invalid_values(df).collect()}
    assert got == {(None, 1), ("Failed", 1)}
    kept = enrich.filter_invalid_rows(df).count() + df.where(F.col("statut").isin("SUCCESS", "FAILED")).count()
    assert kept == df.count()
