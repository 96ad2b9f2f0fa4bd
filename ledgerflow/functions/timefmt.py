"""Time parsing and ISO text stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 event times accepted in messages: date, 'T' or one space,
# hh:mm:ss, an optional fraction of up to six digits, and an optional 'Z' or
# +hh:mm / -hh:mm offset.
ISO_EVENT_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_OFFSET = r"(Z|[+-]\d{2}:\d{2})\z"


def parse_event_time(col: Column | str) -> Column:
    """Read ISO-8601 text as a UTC timestamp; NULL for anything else.

    Text without an offset is taken as UTC whatever the session time zone;
    text with one is converted to UTC. Impossible dates give NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    utc_text = F.when(c.rlike(_HAS_OFFSET), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(ISO_EVENT_TIME), utc_text.try_cast("timestamp"))


def event_day(col: Column | str) -> Column:
    """UTC date of an ISO-8601 event time text; NULL when unreadable."""
    return utc_day(parse_event_time(col))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def iso_text(moment: dt.datetime) -> str:
    """Naive UTC ISO text like Python's ``isoformat``: fraction only when non-zero."""
    if moment.tzinfo is not None:
        moment = moment.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return moment.isoformat()


def clock_text(now: dt.datetime | str | None) -> Column:
    """One stamp for a whole job, as ISO text.

    ``now`` may be a datetime, ready text, or None for the query's start
    time (``current_timestamp`` is fixed for the whole query).
    """
    if isinstance(now, dt.datetime):
        return F.lit(iso_text(now))
    if isinstance(now, str):
        return F.lit(now)
    text = F.date_format(
        F.convert_timezone(None, F.lit("UTC"), F.current_timestamp().cast("timestamp_ntz")),
        "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    )
    return F.regexp_replace(text, r"\.000000$", "")
