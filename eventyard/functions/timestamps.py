"""Timestamp parsing, formatting and interval arithmetic.

Event times arrive as text. Only ``yyyy-MM-dd HH:mm:ss`` followed by a dot and
one to six fraction digits is accepted, and the text must name a real
date-time; anything else (no fraction, ISO ``T...Z``, ``N/A``, all zeros)
parses to NULL instead of raising, so one bad row never fails a batch.
All timestamps are ``timestamp_ntz``: the data carries no zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, space, time, dot, 1-6 fraction digits.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}\z"

# Expiration marker of an open (current) dimension version.
OPEN_END_TEXT = "9999-12-31 23:59:59"


def timestamp_literal(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal from text or a naive datetime."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def open_end() -> Column:
    """The open-ended expiration marker as a ``timestamp_ntz`` literal."""
    return timestamp_literal(OPEN_END_TEXT)


def parse_event_time(text: Column) -> Column:
    """Parse event-time text to ``timestamp_ntz``; NULL unless it has the accepted form."""
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def event_day(text: Column) -> Column:
    """The ``yyyy-MM-dd`` day of a parseable event time, else NULL."""
    return F.when(parse_event_time(text).isNotNull(), F.substring(text, 1, 10))


def format_day(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd")


def year_month(ts: Column) -> Column:
    """``yyyy-MM`` of the timestamp's date."""
    return F.date_format(ts.cast("date"), "yyyy-MM")


def days_before(as_of: str | dt.datetime, days: int) -> Column:
    """``as_of`` minus a day-time interval of ``days`` days."""
    return timestamp_literal(as_of) - F.make_dt_interval(F.lit(days))


def months_before(as_of: str | dt.datetime, months: int) -> Column:
    """``as_of`` minus a calendar interval of ``months`` months, keeping the time of day."""
    return timestamp_literal(as_of) - F.make_ym_interval(F.lit(0), F.lit(months))


def cutoff_day(as_of: str | dt.datetime, days: int = 0, months: int = 0) -> str:
    """The day (``yyyy-MM-dd``) of ``as_of`` minus an interval, computed on the client.

    Used to add a partition filter next to a time filter: a fact's batch_date is
    the day of its time_stamp, so ``time_stamp >= c`` implies ``batch_date >= day(c)``.
    """
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    moment = as_of - dt.timedelta(days=days)
    if months:
        month_index = moment.year * 12 + moment.month - 1 - months
        year, month = divmod(month_index, 12)
        day = min(moment.day, _days_in_month(year, month + 1))
        moment = moment.replace(year=year, month=month + 1, day=day)
    return moment.strftime("%Y-%m-%d")


def _days_in_month(year: int, month: int) -> int:
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return (nxt - dt.timedelta(days=1)).day
