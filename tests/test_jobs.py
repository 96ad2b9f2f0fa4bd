"""End-to-end jobs: outputs written, reruns, round trips and streaming laws."""

import collections
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

import model as M
from table_helpers import assert_same, data_dir
from ledgerflow.plans import etl, files, quality_routing, topic
from ledgerflow.schemas import INGESTED
from ledgerflow.session import new_run_dir
from ledgerflow.sources.tables import batch_calendar, calendar_days, etl_raw_files, quality_batches, tx_messages
from ledgerflow.streaming import jobs as streaming_jobs
from ledgerflow.streaming.ingest import CheckpointMismatchError, run_ingest_once
from ledgerflow.streaming.running import current_revenue, start_running_revenue

def small():
    return data_dir("sf0.001")


def odd():
    return data_dir("odd")


def _etl_expected(d):
    records, _ = M.landing_records(M.load(d, "etl_raw_files"))
    groups = M.by_day(records)
    out = []
    for ds in M.calendar_days(M.load(d, "batch_calendar"), "etl"):
        rows = groups.get(ds, [])
        _, _, _, failed, names = M.gate_of(rows)
        summary = M.load_summary_of(rows) if not failed else dict.fromkeys(
            ["total_revenue", "avg_montant", "success_rate_pct", "top_payment_method", "total_transactions"])
        out.append({"ds": ds, "gate_passed": not failed, "failures": ",".join(names) or None, **summary})
    return out, records


def test_rerun_replaces_only_chosen_days(spark):
    clean = etl.rerun_etl_dates(spark, small()).collect()
    records, _ = M.landing_records(M.load(small(), "etl_raw_files"))
    assert len(clean) == len(records)
    rerun = {dt.date(2026, 6, 2), dt.date(2026, 6, 21)}
    for row in clean:
        want = "2026-07-02T06:00:00" if row.ds in rerun else "2026-07-01T06:00:00"
        assert row.processed_at == want
        m = row.montant
        if m is None or math.isnan(m):
            assert row.is_high_value is False
        else:
            assert row.montant_ttc == round(m * 1.2 * 100) / 100
            assert row.is_high_value == (m > 300)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_quality_routing_outputs(spark, name):
    d = data_dir(name)
    qb = M.load(d, "quality_batches")
    days = M.calendar_days(M.load(d, "batch_calendar"), "quality")
    groups = M.by_day(qb)
    reports = {ds: M.report_of(groups.get(ds, [])) for ds in days}
    routes = {ds: M.route_of(rep) for ds, rep in reports.items()}
    out_dir = new_run_dir(spark, "routing-test")
    rows, cal = quality_batches(spark, d), calendar_days(batch_calendar(spark, d), "quality")
    outcome = quality_routing.run_quality_routing(spark, rows, cal, out_dir, now=dt.datetime(2026, 7, 1, 6, 0, 0)).collect()
    assert {r.ds: r.route for r in outcome} == routes
    for r in outcome:
        want = None if r.route == "load_to_warehouse" else ("HIGH" if r.total_rows < 10 else "MEDIUM")
        assert r.severity == want
    loaded_days = {ds for ds, route in routes.items() if route == "load_to_warehouse"}
    loaded_count = spark.read.parquet(f"{out_dir}/warehouse").count()
    assert loaded_count == sum(len(groups.get(ds, [])) for ds in loaded_days)
    manifests = spark.read.json(f"{out_dir}/manifests").collect()
    assert {m.ds for m in manifests} == loaded_days
    assert all(m.status == "LOADED" and m.loaded_at == "2026-07-01T06:00:00" for m in manifests)
    for m in manifests:
        assert m.report.asDict() == {k: reports[m.ds][k] for k in m.report.asDict()}
    alerts = spark.read.json(f"{out_dir}/alerts").collect()
    assert {a.ds for a in alerts} == set(days) - loaded_days
    # Loading the same days again leaves the warehouse unchanged.
    quality_routing.load_rows(rows, spark.read.parquet(f"{out_dir}/report"), out_dir)
    assert spark.read.parquet(f"{out_dir}/warehouse").count() == loaded_count


def test_written_manifests_and_alerts(spark):
    manifests = quality_routing.written_manifests(spark, odd()).collect()
    alerts = quality_routing.written_alerts(spark, odd()).collect()
    days = set(M.calendar_days(M.load(odd(), "batch_calendar"), "quality"))
    assert {m.ds for m in manifests} | {a.ds for a in alerts} == days
    assert not {m.ds for m in manifests} & {a.ds for a in alerts}
    for a in alerts:
        n, rate = a.report.total_rows, a.report.anomaly_rate_pct
        expected = ([f"Low volume: {n} rows (min 20)"] if n < 20 else []) + (
            [f"High anomaly rate: {rate}% (max 20%)"] if rate >= 20.0 else [])
        assert a.reason == expected
        assert a.alerted_at == "2026-07-01T06:00:00"
    loaded = quality_routing.loaded_rows(spark, odd())
    assert loaded.count() == sum(1 for x in M.load(odd(), "quality_batches") if x["ds"] in {m.ds for m in manifests})


def _batch_bag(rows):
    return collections.Counter(
        tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in (r[c] for c in [*M.FIELDS, "ds"]))
        for r in rows
    )


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_round_trips(spark, name):
    d = data_dir(name)
    source = [r for r in M.load(d, "quality_batches")]
    want = _batch_bag(source)
    assert _batch_bag([r.asDict() for r in files.write_raw_batches_json(spark, d).collect()]) == want
    assert _batch_bag([r.asDict() for r in topic.message_round_trip(spark, d).collect()]) == want
    csv_rows = [r.asDict() for r in files.clean_csv_round_trip(spark, d).collect()]
    assert len(csv_rows) == len(source)
    blanked = _batch_bag([{k: (None if v == "" else v) for k, v in r.items()} for r in source])
    assert _batch_bag([{k: (None if v == "" else v) for k, v in r.items()} for r in csv_rows]) == blanked
    assert all(r["processed_at"] == "2026-07-01T06:00:00" for r in csv_rows)


def test_produce_messages_keeps_key_order(spark, tmp_path):
    from ledgerflow.sources.stream import write_messages

    target = str(tmp_path / "topic")
    write_messages(quality_batches(spark, odd()), target, format="parquet")
    published = spark.read.parquet(target)
    rows = published.select("partition", "key", "value", F.input_file_name().alias("f")).collect()
    source = M.load(odd(), "quality_batches")
    assert len(rows) == len(source)
    decoded = [M.decode(r.value) for r in rows]
    assert _batch_bag([{**x, "ds": None} for x in decoded]) == _batch_bag([{**x, "ds": None} for x in source])
    partitions = collections.defaultdict(set)
    for r, x in zip(rows, decoded):
        assert r.key == (None if x["user_id"] is None else str(x["user_id"]).encode())
        if r.key is not None:
            partitions[r.key].add(r.partition)
    assert all(len(p) == 1 for p in partitions.values())
    # Within each file, a key's messages are in event time order.
    per_file = collections.defaultdict(list)
    for r, x in zip(rows, decoded):
        if r.key is not None:
            per_file[(r.f, r.key)].append(x["event_timestamp"] or "")
    assert all(v == sorted(v) for v in per_file.values())


def test_stream_to_daily_files(spark):
    got = files.stream_to_daily_files(spark, odd(), max_records=50).collect()
    want = []
    for m in M.load(odd(), "tx_messages"):
        x = M.decode(m["value"])
        ev = M.parse_time(x["event_timestamp"])
        if ev is not None:
            want.append({**x, "ds": ev.date()})
    assert _batch_bag([r.asDict() for r in got]) == _batch_bag(want)


def test_ingest_stream_equals_batch_decoding(spark):
    table = streaming_jobs.ingest_stream(spark, odd())
    rows = table.collect()
    assert table.columns == INGESTED.fieldNames()
    decoded = [M.decode(m["value"]) for m in M.load(odd(), "tx_messages")]
    assert _batch_bag([{**r.asDict(), "ds": None} for r in rows]) == _batch_bag([{**x, "ds": None} for x in decoded])
    assert all(r.processing_timestamp is not None for r in rows)


def test_ingest_refuses_new_checkpoint_on_existing_table(spark, tmp_path):
    source, options = streaming_jobs.topic_files(small())
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    run_ingest_once(spark, source, table, checkpoint, source_format="parquet", source_options=options)
    run_ingest_once(spark, source, table, checkpoint, source_format="parquet", source_options=options)
    assert spark.read.parquet(table).count() == len(M.load(small(), "tx_messages"))
    with pytest.raises(CheckpointMismatchError):
        run_ingest_once(spark, source, table, str(tmp_path / "other"), source_format="parquet", source_options=options)


def test_running_revenue_matches_batch_and_survives_restart(spark, tmp_path):
    source, options = streaming_jobs.topic_files(odd())
    totals, checkpoint = str(tmp_path / "totals"), str(tmp_path / "cp")
    for _ in range(2):
        q = start_running_revenue(spark, source, totals, checkpoint, source_format="parquet", available_now=True, source_options=options)
        q.awaitTermination()
    got = current_revenue(spark, totals).collect()
    groups = collections.defaultdict(list)
    for m in M.load(odd(), "tx_messages"):
        x = M.decode(m["value"])
        ev = M.parse_time(x["event_timestamp"])
        if ev is not None:
            groups[(ev.date(), x["methode_paiement"])].append(x["montant"])
    want = [{"ds": k[0], "methode_paiement": k[1], "rows": len(v), "revenue": round(float(M.exact_sum(v)), 2)} for k, v in groups.items()]
    assert_same(got, want, ["ds", "methode_paiement", "rows", "revenue"])


def test_each_micro_batch_shares_one_processing_time(spark, tmp_path):
    messages = tx_messages(spark, small())
    source = str(tmp_path / "topic")
    for p in range(3):
        messages.where(F.col("partition") % 3 == p).coalesce(1).write.parquet(f"{source}/part={p}")
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "cp")
    run_ingest_once(
        spark, f"{source}/part=*", table, checkpoint, source_format="parquet",
        source_options={"basePath": source, "maxFilesPerTrigger": "1"},
    )
    per_batch = spark.read.parquet(table).groupBy("processing_timestamp").count().collect()
    assert len(per_batch) == 3
    assert sum(r["count"] for r in per_batch) == messages.count()


def test_published_messages_ingest_back_to_the_batch_rows(spark, tmp_path):
    from ledgerflow.sources.stream import write_messages

    topic_dir = str(tmp_path / "topic")
    write_messages(quality_batches(spark, odd()), topic_dir, format="parquet")
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "cp")
    run_ingest_once(spark, f"{topic_dir}/partition=*", table, checkpoint, source_format="parquet",
                    source_options={"basePath": topic_dir})
    ingested = [{**r.asDict(), "ds": None} for r in spark.read.parquet(table).collect()]
    source = [{**r, "ds": None} for r in M.load(odd(), "quality_batches")]
    assert _batch_bag(ingested) == _batch_bag(source)


def test_running_revenue_adds_new_arrivals(spark, tmp_path):
    messages = tx_messages(spark, odd())
    source = str(tmp_path / "topic")
    totals, checkpoint = str(tmp_path / "totals"), str(tmp_path / "cp")
    early = F.col("partition") < 6
    messages.where(early).write.parquet(f"{source}/part=1")

    def run():
        q = start_running_revenue(spark, f"{source}/part=*", totals, checkpoint, source_format="parquet",
                                  available_now=True, source_options={"basePath": source})
        q.awaitTermination()

    run()
    first = {(r.ds, r.methode_paiement): r.rows for r in current_revenue(spark, totals).collect()}
    messages.where(~early).write.parquet(f"{source}/part=2")
    run()
    got = current_revenue(spark, totals).collect()
    groups = collections.defaultdict(list)
    for m in M.load(odd(), "tx_messages"):
        x = M.decode(m["value"])
        ev = M.parse_time(x["event_timestamp"])
        if ev is not None:
            groups[(ev.date(), x["methode_paiement"])].append(x["montant"])
    want = [{"ds": k[0], "methode_paiement": k[1], "rows": len(v), "revenue": round(float(M.exact_sum(v)), 2)} for k, v in groups.items()]
    assert_same(got, want, ["ds", "methode_paiement", "rows", "revenue"])
    assert sum(first.values()) < sum(r.rows for r in got)


def test_routing_rerun_replaces_only_its_days(spark, tmp_path):
    d = small()
    rows, days = quality_batches(spark, d), calendar_days(batch_calendar(spark, d), "quality")
    out_dir = str(tmp_path / "routing")
    first = dt.datetime(2026, 7, 1, 6, 0, 0)
    outcome = {r.ds: r.route for r in quality_routing.run_quality_routing(spark, rows, days, out_dir, now=first).collect()}
    loaded = sorted(ds for ds, route in outcome.items() if route == "load_to_warehouse")
    alerted = sorted(ds for ds, route in outcome.items() if route == "trigger_alert")
    rerun_days = [loaded[0], alerted[0]]
    second = dt.datetime(2026, 7, 2, 6, 0, 0)
    quality_routing.run_quality_routing(
        spark, rows.where(F.col("ds").isin(rerun_days)), days.where(F.col("ds").isin(rerun_days)), out_dir, now=second
    )
    manifests = {m.ds: m.loaded_at for m in spark.read.json(f"{out_dir}/manifests").collect()}
    alerts = {a.ds: a.alerted_at for a in spark.read.json(f"{out_dir}/alerts").collect()}
    assert set(manifests) == set(loaded) and set(alerts) == set(alerted)
    for ds, stamp in {**manifests, **alerts}.items():
        assert stamp == ("2026-07-02T06:00:00" if ds in rerun_days else "2026-07-01T06:00:00")
    warehouse = spark.read.parquet(f"{out_dir}/warehouse")
    assert warehouse.count() == sum(1 for x in M.load(d, "quality_batches") if x["ds"] in set(loaded))
