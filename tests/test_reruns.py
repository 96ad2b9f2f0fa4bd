"""Days delivered again, jobs run twice into one folder, and figures that must lose nothing."""

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import parse_event_time
from ledgerflow.operators import metrics
from ledgerflow.operators.topic import failed_payment_recovery
from ledgerflow.plans import daily, etl, quality_routing, reruns
from ledgerflow.plans.topic import dedupe_ingested_transactions
from ledgerflow.schemas import BATCH, LANDING_FILE
from ledgerflow.sources.messages import decode_messages, decode_value
from ledgerflow.sources.tables import tx_messages
from ledgerflow.streaming import jobs
from ledgerflow.streaming.ingest import CheckpointMismatchError
from ledgerflow.streaming.running import current_revenue, start_running_revenue
from table_helpers import data_dir

DAY = dt.date(2026, 6, 1)
OBJECT = '{"id_transaction":"a","user_id":5,"montant":1.5,"statut":"SUCCESS"}'


def batch(spark, amounts, ds=DAY):
    rows = [(str(i), i % 7, a, "PayPal", "SUCCESS", "2026-06-02T00:00:00", ds) for i, a in enumerate(amounts)]
    return spark.createDataFrame(rows, BATCH)


@pytest.mark.parametrize("amounts, revenue, mean", [([2e12, 10.0], 2e12 + 10, 1e12 + 5), ([4e-7] * 50_000, 0.02, 0.0), ([2.67] * 10_000 + [2.68] * 10_001, 53502.68, 2.68)])
def test_sums_and_means_lose_nothing(spark, amounts, revenue, mean):
    rows = batch(spark, amounts)
    summary = metrics.load_summary(rows).first()
    assert (summary.total_revenue, summary.avg_montant) == (revenue, mean)
    assert metrics.total_revenue(rows).first().total_revenue == revenue
    assert metrics.average_amount(rows).first().avg_montant == mean == metrics.quality_report(rows).first().avg_montant


@pytest.mark.parametrize("text", [OBJECT + " xyz", OBJECT * 2, OBJECT + "]", OBJECT + "}", f"{OBJECT},{OBJECT}", "{'user_id':5}"])
def test_only_one_whole_object_is_decoded(spark, text):
    # Deliberately broken values, made for this test.
    values = spark.createDataFrame([(text.encode(),), (f" {OBJECT}\n".encode(),)], "value binary")
    assert [r.user_id for r in decode_value(values).collect()] == [None, 5]


def landing(spark, contents):
    stamp = dt.datetime(2026, 6, 2)
    return spark.createDataFrame([(f"f{i}", ds, stamp, text) for i, (ds, text) in enumerate(contents)], LANDING_FILE)


def test_etl_replaces_its_days_and_answers_only_for_them(spark, tmp_path):
    other = DAY + dt.timedelta(1)
    days = spark.createDataFrame([(DAY,), (other,)], "ds date")
    out, good = str(tmp_path / "etl"), "[" + ",".join([OBJECT] * 30) + "]"
    etl.run_etl(spark, landing(spark, [(DAY, f"[{OBJECT}] [{OBJECT}]"), (other, f"[{OBJECT}]")]), days, out)
    assert [r.ds for r in spark.read.parquet(f"{out}/quarantine").collect()] == [DAY]
    # The repaired day alone: it leaves quarantine, and the other day's failure isn't raised.
    found = etl.run_etl(spark, landing(spark, [(DAY, good)]), days, out, dates=[DAY], raise_on_failure=True)
    assert [(r.ds, r.gate_passed) for r in found.collect()] == [(DAY, True)]
    assert spark.read.parquet(f"{out}/quarantine").count() == 0
    # A day without readable rows keeps none.
    etl.run_etl(spark, landing(spark, [(DAY, "not json")]), days, out, dates=[DAY])
    assert {r.ds for r in etl.sinks.read_csv(spark, f"{out}/clean").collect()} == {other}


def test_a_day_that_changes_route_keeps_only_the_new_output(spark, tmp_path):
    out, days = str(tmp_path / "routes"), spark.createDataFrame([(DAY,)], "ds date")
    for amounts, loaded in (([10.0] * 30, 30), ([500.0] * 30, 0), ([20.0] * 40, 40)):
        for _ in range(2):  # running again changes nothing
            quality_routing.run_quality_routing(spark, batch(spark, amounts), days, out)
            assert spark.read.schema(BATCH).parquet(f"{out}/warehouse").count() == loaded
            lines = {name: spark.read.schema("ds date, status string, severity string").json(f"{out}/{name}").count() for name in ("manifests", "alerts") if (tmp_path / "routes" / name / f"ds={DAY}").exists()}
            assert lines.get("manifests", 0) == (loaded > 0) and lines.get("alerts", 0) == (loaded == 0)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_history_and_warehouse_of_reruns(spark, name):
    data = data_dir(name)
    con = duckdb.connect()
    for table in ("quality_batches", "quality_reruns", "batch_calendar"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data}/{table}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    history = reruns.routed_day_history(spark, data)
    want = con.execute(reruns.ROUTED_DAY_HISTORY_SQL).fetchall()
    assert Counter(tuple(r) for r in history.collect()) == Counter(want)
    loaded = {(r[0], r[2]): r[4] for r in want if r[3] == "load_to_warehouse"}
    warehouse = reruns.rerun_quality_routing(spark, data).groupBy("ds", "run_at").count().collect()
    assert {(r.ds, r.run_at): r["count"] for r in warehouse} == loaded


def test_exact_distinct_users(spark):
    data = data_dir("odd")
    want = duckdb.sql(f"SELECT ds, count(*), count(DISTINCT user_id) FROM '{data}/quality_batches.parquet' GROUP BY ds").fetchall()
    assert Counter(tuple(r) for r in daily.daily_distinct_users_exact(spark, data).collect()) == Counter(want)


def test_recovered_payments_equal_all_pairs(spark):
    rows = dedupe_ingested_transactions(spark, data_dir("sf0.001")).withColumn("user_id", F.col("user_id") % 5)
    paid = [r for r in rows.withColumn("at", parse_event_time("event_timestamp")).collect() if r.user_id is not None and r.at]
    wins = {u: [r.at for r in paid if r.statut == "SUCCESS" and r.user_id == u] for u in {r.user_id for r in paid}}
    want = Counter()
    for r in paid:
        if r.statut == "FAILED":
            want[r.at.date(), any(dt.timedelta(0) < w - r.at <= dt.timedelta(hours=1) for w in wins[r.user_id])] += 1
    found = failed_payment_recovery(rows).collect()
    assert {(r.ds, r.failed, r.recovered) for r in found} == {(d, want[d, True] + want[d, False], want[d, True]) for d, _ in want}


def test_new_checkpoint_over_old_totals_is_refused(spark, tmp_path):
    source = {"source_format": "parquet", "available_now": True, "source_options": {"basePath": data_dir("sf0.001")}}
    topic, totals = f"{data_dir('sf0.001')}/tx_messages.parquet*", str(tmp_path / "totals")
    start_running_revenue(spark, topic, totals, str(tmp_path / "one"), **source).awaitTermination()
    before = current_revenue(spark, totals).count()
    with pytest.raises(CheckpointMismatchError):
        start_running_revenue(spark, topic, totals, str(tmp_path / "two"), **source)
    assert current_revenue(spark, totals).count() == before > 0


def test_late_messages_are_counted_apart(spark):
    data = data_dir("sf0.001")
    event = parse_event_time("event_timestamp").alias("event")
    rows = decode_messages(tx_messages(spark, data), keep=("timestamp",)).select(event, "timestamp", "montant").where("event IS NOT NULL").collect()
    want = {}
    for r in rows:
        end = dt.datetime.combine(r.event.date() + dt.timedelta(1), dt.time())
        late = end <= r.timestamp - dt.timedelta(hours=1)
        day = want.setdefault(r.event.date(), [0, 0.0, 0])
        day[0] += not late
        day[1] += 0 if late or r.montant is None or math.isnan(r.montant) else r.montant
        day[2] += late
    found = jobs.stream_late_window_totals(spark, data).collect()
    assert sum(r.late_rows for r in found) > 0
    assert {(r.ds, r.rows, r.late_rows) for r in found} == {(d, n, late) for d, (n, _, late) in want.items()}
    assert all(abs(r.revenue - want[r.ds][1]) < 0.006 for r in found)
