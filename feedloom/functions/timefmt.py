"""Parsing of the provider's date text and UTC calendar helpers.

All helpers work on epoch arithmetic, so their results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The provider's form is 'Www Mmm dd HH:mm:ss +hhmm yyyy'.  The weekday is not
# checked; the rest is parsed with English month names and the offset applied.
CREATED_AT_SHAPE = r"^[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"
CREATED_AT_PATTERN = "MMM dd HH:mm:ss Z yyyy"

SECONDS_PER_DAY = 86400


def parse_created_at(c: Column) -> Column:
    """The instant named by a provider date, or null for any other form or impossible value."""
    parsed = F.try_to_timestamp(F.substring(c, 5, 1 << 20), F.lit(CREATED_AT_PATTERN))
    return F.when(F.regexp_like(c, F.lit(CREATED_AT_SHAPE)), parsed)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_seconds_of_day(ts: Column) -> Column:
    return F.pmod(F.unix_seconds(ts), F.lit(SECONDS_PER_DAY))


def utc_hour(ts: Column) -> Column:
    """The UTC hour of an instant, 0 to 23."""
    return (utc_seconds_of_day(ts) / 3600).cast("int")


def utc_time_of_day(ts: Column) -> Column:
    """Six-digit UTC time of day HHmmss, leading zeros kept."""
    s = utc_seconds_of_day(ts)
    hh = (s / 3600).cast("int")
    mm = ((s % 3600) / 60).cast("int")
    ss = (s % 60).cast("int")
    return F.when(ts.isNotNull(), F.format_string("%02d%02d%02d", hh, mm, ss))


def utc_hour_start(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_instant(text: str):
    """A literal instant from 'YYYY-MM-DD HH:MM:SS' read as UTC, whatever the session zone."""
    import datetime as dt

    moment = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    return F.timestamp_seconds(F.lit(int(moment.timestamp())))


def utc_midnight_after(day: Column) -> Column:
    """The instant at which a UTC day ends."""
    return F.timestamp_seconds((F.unix_date(day) + 1).cast("long") * SECONDS_PER_DAY)


def week_start(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))
