"""Payment sessions and failure alerts against brute-force versions, for any arrival order."""

import collections
import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import model as M
from ledgerflow.sources.tables import tx_messages
from ledgerflow.streaming import jobs
from ledgerflow.streaming.bursts import read_bursts, run_bursts
from ledgerflow.streaming.sessions import read_sessions, run_sessions
from table_helpers import assert_same, data_dir

COLUMNS = ["user_id", "session_start", "session_end", "payments", "failed", "revenue"]


def kept_payments(messages):
    """The first message of each transaction, decoded."""
    best = {}
    for m in messages:
        row = M.decode(m["value"])
        order = m["timestamp"], m["partition"], m["offset"]
        if row["id_transaction"] is not None and (row["id_transaction"] not in best or order < best[row["id_transaction"]][0]):
            best[row["id_transaction"]] = order, row
    return list(best.values())


def sessions(messages, gap=1800):
    by_user = collections.defaultdict(list)
    for _, row in kept_payments(messages):
        at = M.parse_time(row["event_timestamp"])
        if row["user_id"] is not None and at is not None:
            by_user[row["user_id"]].append((at, row))
    for user, payments in by_user.items():
        payments.sort(key=lambda p: p[0])
        found = []
        for at, row in payments:
            if not found or at - found[-1][-1][0] >= dt.timedelta(seconds=gap):
                found.append([])
            found[-1].append((at, row))
        for session in found:
            rows = [row for _, row in session]
            yield {
                "user_id": user,
                "session_start": session[0][0].replace(tzinfo=None),
                "session_end": session[-1][0].replace(tzinfo=None),
                "payments": len(rows),
                "failed": sum(row["statut"] == "FAILED" for row in rows),
                "revenue": round(float(M.exact_sum(row["montant"] for row in rows)), 2),
            }


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_sessions_of_the_topic(spark, name):
    want = list(sessions(M.load(data_dir(name), "tx_messages")))
    assert_same(jobs.customer_payment_sessions(spark, data_dir(name)).collect(), want, COLUMNS)


@pytest.mark.parametrize("gap", [1800, 50_000])
def test_sessions_for_any_arrival_order(spark, tmp_path, gap):
    # Latest messages first, so that earlier copies arrive late and payments move; each run is a restart.
    parts = tx_messages(spark, data_dir("odd")).withColumn("part", F.ntile(4).over(Window.orderBy(F.desc("timestamp"), "partition"))).cache()
    for run, wanted in enumerate([(1, 2), (3, 4)]):
        parts.where(F.col("part").isin(*wanted)).repartition("part").write.partitionBy("part").parquet(f"{tmp_path}/topic/run={run}")
        options = {"basePath": f"{tmp_path}/topic", "maxFilesPerTrigger": "1"}
        run_sessions(spark, f"{tmp_path}/topic/run=*/part=*", f"{tmp_path}/table", source_format="parquet", source_options=options, gap=gap)
    want = list(sessions(M.load(data_dir("odd"), "tx_messages"), gap))
    assert_same(read_sessions(spark, f"{tmp_path}/table", gap).collect(), want, COLUMNS)


ALERT_COLUMNS = ["id_transaction", "user_id", "first_failed_at", "alerted_at"]


def bursts(messages, window=600):
    by_user = collections.defaultdict(list)
    for order, row in kept_payments(messages):
        if row["statut"] == "FAILED" and row["user_id"] is not None:
            by_user[row["user_id"]].append((order, row["id_transaction"]))
    for user, failures in by_user.items():
        since = []
        for (at, _, _), name in sorted(failures):
            if len(since) >= 2 and at - since[-2] <= dt.timedelta(seconds=window):
                yield {"id_transaction": name, "user_id": user, "first_failed_at": since[-2].replace(tzinfo=None), "alerted_at": at.replace(tzinfo=None)}
                since = []
            else:
                since.append(at)


def test_alerts_of_the_topic(spark):
    want = list(bursts(M.load(data_dir("sf0.1"), "tx_messages")))
    assert want
    assert_same(jobs.stream_failure_bursts(spark, data_dir("sf0.1")).collect(), want, ALERT_COLUMNS)


@pytest.mark.parametrize("window", [600, 40_000])
def test_alerts_for_any_arrival_order(spark, tmp_path, window):
    # All customers become one, so that alerts are frequent and some span midnight.
    messages = tx_messages(spark, data_dir("odd")).withColumn("value", F.regexp_replace(F.col("value").cast("string"), r'"user_id": ?\d+', '"user_id":1').cast("binary"))
    parts = messages.withColumn("part", F.ntile(5).over(Window.orderBy(F.xxhash64("offset", "partition")))).cache()
    want = list(bursts([r.asDict() | {"value": r.value and bytes(r.value)} for r in parts.collect()], window))
    assert len(want) > 20
    for run, wanted in enumerate([(1, 2, 3), (4, 5)]):
        parts.where(F.col("part").isin(*wanted)).repartition("part").write.partitionBy("part").parquet(f"{tmp_path}/topic/run={run}")
        options = {"basePath": f"{tmp_path}/topic", "maxFilesPerTrigger": "1"}
        run_bursts(spark, f"{tmp_path}/topic/run=*/part=*", f"{tmp_path}/table", source_format="parquet", source_options=options, window=window)
    assert_same(read_bursts(spark, f"{tmp_path}/table").collect(), want, ALERT_COLUMNS)
