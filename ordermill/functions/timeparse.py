"""Date and time expressions.

Event times travel as text ``yyyy-MM-dd HH:mm:ss`` in the producer's clock,
read as UTC. Parsing is strict and never fails a job: anything that is not
exactly that shape, or not a real calendar time, becomes null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Exactly four-digit year, two-digit month, day, hour, minute and second.
EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_event_time(text: Column) -> Column:
    """Strictly parse event-time text as a UTC timestamp; null when malformed.

    The explicit ``+0000`` offset makes the instant independent of the
    session time zone; ``try_to_timestamp`` rejects impossible dates such as
    February 30 instead of raising.
    """
    parsed = F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit(EVENT_TIME_FORMAT + "Z"))
    return F.when(text.rlike(EVENT_TIME_SHAPE), parsed)


def format_event_time(ts: Column) -> Column:
    """The inverse of :func:`parse_event_time` for a zone-less timestamp: whole seconds."""
    # Its own text, not date_format: that reads the time in the session's zone, where some clock times don't exist.
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 19)


def order_date(ts: Column | str = "order_timestamp") -> Column:
    """Calendar date of a zone-less order time, as stored."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def day_bounds(day: str | dt.date) -> tuple[dt.datetime, dt.datetime]:
    """``[d 00:00:00, d+1 00:00:00)`` as zone-less datetimes, for range pushdown."""
    d = as_date(day)
    start = dt.datetime.combine(d, dt.time())
    return start, start + dt.timedelta(days=1)


def on_day(ts: Column, day: str | dt.date) -> Column:
    """Predicate for one calendar day, written as a half-open range on the raw column.

    A range on the stored column reaches the Parquet reader as pushed filters
    (and row-group skipping) where ``to_date(ts) = d`` would not.
    """
    start, end = day_bounds(day)
    return (ts >= ntz_literal(start)) & (ts < ntz_literal(end))


def in_days(ts: Column, start: str | dt.date | None, end: str | dt.date | None) -> Column:
    """Predicate for an inclusive range of calendar days; open ends allowed."""
    cond = ts.isNotNull()
    if start is not None:
        cond = cond & (ts >= ntz_literal(day_bounds(start)[0]))
    if end is not None:
        cond = cond & (ts < ntz_literal(day_bounds(end)[1]))
    return cond


def ntz_literal(value: str | dt.datetime | dt.date) -> Column:
    """A zone-less timestamp literal, from its wall-clock text (never the Python process zone)."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value: str | dt.date) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")
