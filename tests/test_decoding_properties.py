"""Generated message values and landing files, decoded by Spark and by the brute-force model."""

import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import model as M
from ledgerflow.sources.messages import decode_messages, message_shape

# Made-up payment records for the test: every field may be missing, NULL,
# of the wrong JSON type or out of range.
any_text = st.text(max_size=12)
numbers = st.one_of(st.integers(min_value=-(2**40), max_value=2**40), st.floats(allow_nan=True, allow_infinity=True))
field_values = {
    "id_transaction": st.one_of(any_text, st.integers(), st.none()),
    "user_id": st.one_of(st.integers(min_value=-(2**33), max_value=2**33), any_text, st.floats(allow_nan=False), st.none(), st.booleans()),
    "montant": st.one_of(numbers, any_text, st.none(), st.booleans()),
    "methode_paiement": st.one_of(st.sampled_from(["PayPal", "Carte Bancaire", " Virement", "Chèque"]), any_text, st.none()),
    "statut": st.one_of(st.sampled_from(["SUCCESS", "FAILED", "success", "SUCCESS ", "SUCCÈS"]), st.none(), st.integers()),
    "event_timestamp": st.one_of(st.sampled_from(["2026-06-01T10:00:00", "2026-06-01 10:00:00.5Z", ""]), any_text, st.none()),
}


@st.composite
def records(draw):
    rec = {}
    for name, values in field_values.items():
        if draw(st.booleans()) or name == "id_transaction":
            rec[name] = draw(values)
    if draw(st.booleans()):
        rec["Statut"] = "SUCCESS"
    if draw(st.booleans()):
        rec["coupon"] = draw(any_text)
    return rec


@st.composite
def message_values(draw):
    kind = draw(st.sampled_from(["object", "object", "object", "array", "scalar", "cut", "bad_utf8", "none", "empty"]))
    rec = draw(records())
    text = json.dumps(rec, ensure_ascii=draw(st.booleans()))
    if kind == "object":
        return text.encode("utf-8")
    if kind == "array":
        return json.dumps([rec]).encode("utf-8")
    if kind == "scalar":
        return draw(st.sampled_from([b"null", b"5", b'"text"', b"not json", b"true"]))
    if kind == "cut":
        return text[: max(1, len(text) // 2)].encode("utf-8")
    if kind == "bad_utf8":
        return text.encode("utf-8")[:-1] + b"\xff}"
    if kind == "empty":
        return b""
    return None


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@settings(max_examples=12, derandomize=True, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(message_values(), min_size=1, max_size=80))
def test_message_decoding_matches_model(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset long, value binary")
    decoded = decode_messages(df, keep=("offset",)).orderBy("offset").collect()
    shapes = [r[0] for r in df.orderBy("offset").select(message_shape("value")).collect()]
    for value, row, shape in zip(values, decoded, shapes):
        want = M.decode(value)
        assert shape == M.shape(value), value
        for name in M.FIELDS:
            assert _same(row[name], want[name]), (value, name, row[name], want[name])


@st.composite
def landing_contents(draw):
    recs = draw(st.lists(records(), max_size=8))
    kind = draw(st.sampled_from(["array", "array", "array", "lines", "cut", "object", "empty"]))
    if kind == "array":
        return json.dumps(recs, indent=draw(st.sampled_from([None, 2])))
    if kind == "lines":
        return "\n".join(json.dumps(r) for r in recs) + "\n"
    if kind == "cut":
        text = json.dumps(recs)
        return text[: max(1, len(text) - 3)]
    if kind == "object":
        return json.dumps(recs[0] if recs else {})
    return "  [ ]  "


@st.composite
def event_times(draw):
    """Made-up event time texts near the ISO-8601 form, valid or not."""
    y = draw(st.integers(1999, 2031))
    mo = draw(st.integers(0, 13))
    d = draw(st.integers(0, 32))
    h = draw(st.integers(0, 25))
    mi = draw(st.integers(0, 61))
    s = draw(st.integers(0, 61))
    sep = draw(st.sampled_from(["T", " ", "t", "  ", "_"]))
    frac = draw(st.sampled_from(["", ".5", ".123456", ".1234567", ".", ".000000"]))
    zone = draw(st.sampled_from(["", "Z", "+02:00", "-05:30", "+0200", "z", "UTC"]))
    text = f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}"
    return draw(st.sampled_from([text, text, text, f"{d:02d}/{mo:02d}/{y:04d} {h:02d}:{mi:02d}:{s:02d}", "", f" {text}"]))


@settings(max_examples=12, derandomize=True, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event_times(), min_size=1, max_size=100))
def test_event_time_parsing_matches_model(spark, texts):
    from ledgerflow.functions import parse_event_time

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(parse_event_time("t")).collect()]
    for text, value in zip(texts, got):
        want = M.parse_time(text)
        assert value == (None if want is None else want.replace(tzinfo=None)), text
