"""Field types of messages, text that looks like JSON, and amounts in nested values; all JSON is made up."""

import collections
import datetime as dt
import json

import pytest

import model as M
from ledgerflow.operators.topic import schema_drift
from ledgerflow.plans import topic
from ledgerflow.schemas import MESSAGE
from ledgerflow.sources.messages import decode_messages
from table_helpers import assert_same, data_dir

JSON_TYPES = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def drift(messages):
    seen = collections.defaultdict(list)
    for m in messages:
        if M.shape(m["value"]) == "object":
            for name, value in json.loads(m["value"]).items():
                seen[name, JSON_TYPES[type(value)]].append(m["timestamp"])
    return [{"field": f, "type": t, "messages": len(at), "first_seen": min(at), "in_schema": f in M.FIELDS} for (f, t), at in seen.items()]


def as_messages(texts):
    start = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    return [{"key": None, "value": bytearray(t, "utf-8"), "topic": "t", "partition": 0, "offset": i, "timestamp": start + dt.timedelta(seconds=i), "timestampType": 0} for i, t in enumerate(texts)]


def comparable(rows):
    return [{**r, "first_seen": r["first_seen"].timestamp()} for r in rows]


COLUMNS = ["field", "type", "messages", "first_seen", "in_schema"]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_schema_drift_of_the_topic(spark, name):
    got = [r.asDict() for r in topic.topic_schema_drift(spark, data_dir(name)).collect()]
    assert_same(comparable(got), comparable(drift(M.load(data_dir(name), "tx_messages"))), COLUMNS)


def test_schema_drift_of_odd_fields(spark):
    texts = [
        '{"a":1,"a":"x","b":{"c":1},"Statut":"s","statut":null}',
        '{"a b ":true,"a\\u0062":[1],"s":"true","t":"{}","u":"12","":"","v":NaN,"w":-Infinity}',
        '{"q\\"uote\\\\":"a\\"b: NaN,\\\\","x":false,"NaN":"NaN"}',
        "{}",
        '[{"a":1}]',
        '{"a":1} 2',
        "{'a':1}",
        json.dumps({"note": '\\"' * 20_000, **{f"f{i}": i for i in range(300)}}),
    ]
    rows = as_messages(texts)
    table = spark.createDataFrame([tuple(r.values()) for r in rows], MESSAGE)
    got = [r.asDict() for r in schema_drift(table).collect()]
    assert_same(comparable(got), comparable(drift(rows)), COLUMNS)


def test_nested_amounts_leave_the_amount_alone(spark):
    texts = ['{"montant":NaN,"extra":{"montant":"5"}}', '{"extra":{"montant":NaN},"montant":"NaN"}', '{"montant":"Infinity"}', '{"montant":-Infinity,"note":"montant\\":\\"5"}']
    rows = as_messages(texts)
    table = spark.createDataFrame([tuple(r.values()) for r in rows], MESSAGE)
    assert [str(r.montant) for r in decode_messages(table).orderBy("offset").collect()] == ["nan", "None", "None", "-inf"]
