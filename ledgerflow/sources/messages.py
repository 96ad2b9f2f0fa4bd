"""Payment messages: keyed JSON values on a topic.

Decoding follows the permissive JSON reader: the value is read as one UTF-8
JSON object with a fixed schema; a missing, mistyped or out-of-range field
is NULL while the other fields survive, and a NULL, non-UTF-8, malformed or
non-object value gives six NULLs. Bad messages are kept as rows, never
dropped, so counts always match the topic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.schemas import TRANSACTION, TRANSACTION_FIELDS

# The JSON reader stops after the first document and ignores what follows it. A
# value is therefore read as the first of two elements, the second being this one:
# text after the value then breaks the array or changes its length.
_END = "_end_of_value"
_STRICT_JSON = {"allowSingleQuotes": "false"}

# The reader also takes an amount given as text, such as "NaN" in quotes, for a special
# number. Read as text, only a bare token keeps quotes around it.
_AMOUNT_TEXT = T.StructType([T.StructField("montant", T.StringType())])


def single_object(text: Column, fields: T.StructType) -> Column:
    """The text as one JSON object with ``fields``; NULL unless it is exactly that. Parsed once."""
    schema = T.ArrayType(T.StructType([*fields.fields, T.StructField(_END, T.IntegerType())]))
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":1}}]')), schema, _STRICT_JSON)
    whole = F.transform(F.array(pair), lambda p: F.when((F.size(p) == 2) & (F.try_element_at(p, F.lit(2))[_END] == 1), p[0]))
    return F.element_at(whole, 1)


def mark_strings(text: Column) -> Column:
    """JSON text with an ``s`` in front of every string in it, names included.

    Spark's reader gives values of any type as text; the mark tells strings from the rest.
    """
    return F.regexp_replace(text, r'(?s)"([^"\\]*+(?:\\.[^"\\]*+)*+)"', '"s$1"')


def field_types(text: Column) -> Column:
    """Name and JSON type of every field of a JSON object, as an array of ``name, type``.

    Names are exact text. NaN and infinities are numbers; of a repeated name the last value counts.
    """
    entries = F.map_entries(F.from_json(mark_strings(text), T.MapType(T.StringType(), T.StringType()), _STRICT_JSON))

    def last_of_each(fields: Column) -> Column:
        names = F.transform(fields, lambda f: f["key"])
        last = F.filter(fields, lambda f, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), f["key"]))
        return F.when(F.size(F.array_distinct(names)) == F.size(names), fields).otherwise(last)

    def described(field: Column) -> Column:
        value = field["value"]
        kind = F.when(value.isNull(), "null").otherwise(
            F.element_at(
                F.create_map(*map(F.lit, ("s", "string", "{", "object", "[", "array", "t", "boolean", "f", "boolean"))), F.left(value, F.lit(1))
            )
        )
        return F.struct(F.substring(field["key"], 2, 2**31 - 1).alias("name"), F.coalesce(kind, F.lit("number")).alias("type"))

    # The inner array binds the parsed fields, so that they are parsed once.
    return F.flatten(F.transform(F.array(entries), lambda fields: F.transform(last_of_each(fields), described)))


def message_shape(value: Column | str) -> Column:
    """Classify a message value: 'null', 'not_utf8', 'not_object' or 'object'."""
    v = F.col(value) if isinstance(value, str) else value
    readable = single_object(v.cast("string"), T.StructType()).isNotNull()
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(~F.is_valid_utf8(v), F.lit("not_utf8"))
        .when(readable, F.lit("object"))
        .otherwise(F.lit("not_object"))
    )


def classify_messages(df: DataFrame, value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus ``reason``, the :func:`message_shape` of each value.

    The shape is produced by a generator so that a later filter on
    ``reason`` is not pushed into the shape test and evaluated twice.
    """
    shaped = F.struct(message_shape(value).alias("reason"))
    return df.select(*keep, F.inline(F.array(shaped)))


def decode_value(df: DataFrame, value: str = "value", keep: Sequence[str] = (), fields: T.StructType = TRANSACTION) -> DataFrame:
    """Replace a message value column by its typed ``fields``, the six transaction fields by default.

    ``keep`` names input columns to carry along in front of the fields.
    Works on batch and streaming DataFrames alike.

    The parse is expanded with ``inline`` (a generator), which later filters
    cannot be pushed below; otherwise Catalyst would copy the JSON parse into
    every pushed-down predicate and parse each value several times.
    """
    v = F.col(value)
    parsed = F.when(F.is_valid_utf8(v), single_object(v.cast("string"), fields))
    staged = df.select(*keep, v.alias("_value"), F.inline(F.array(parsed)))
    montant = F.col("montant")
    special = F.isnan(montant) | (F.abs(montant) == F.lit(float("inf")))
    bare = F.from_json(F.col("_value").cast("string"), _AMOUNT_TEXT, _STRICT_JSON)["montant"].startswith('"')
    amount = F.when(~special | montant.isNull() | bare, montant).alias("montant")
    return staged.select(*keep, *(amount if name == "montant" else F.col(name) for name in fields.fieldNames()))


def decode_messages(messages: DataFrame, keep: Sequence[str] = ("topic", "partition", "offset"), fields: T.StructType = TRANSACTION) -> DataFrame:
    """Typed transaction rows of topic records, one per message.

    The broker key, timestamp and type are dropped unless listed in ``keep``.
    """
    return decode_value(messages, "value", keep, fields)


def encode_messages(rows: DataFrame, key: str = "user_id", keep: Sequence[str] = ()) -> DataFrame:
    """Message key and value bytes for transaction rows.

    The key is the customer id as decimal UTF-8 text (NULL for a NULL id).
    The value is one JSON object holding exactly the six fields, NULL fields
    written as JSON null and NaN or infinite amounts as bare JSON tokens, so
    that decoding gives the row back. ``keep`` carries input columns along.
    """
    payload = F.to_json(
        F.struct(*[F.col(name) for name in TRANSACTION_FIELDS]),
        {"ignoreNullFields": "false"},
    )
    payload = F.regexp_replace(payload, r'"montant":"(NaN|Infinity|-Infinity)"', '"montant":$1')
    key_col = F.col(key)
    return rows.select(
        *keep,
        F.when(key_col.isNotNull(), key_col.cast("string").cast("binary")).alias("key"),
        payload.cast("binary").alias("value"),
    )
