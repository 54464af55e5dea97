"""Device-time parsing and published-second formatting.

Both read and write times in UTC; callers run with the session time zone set
to UTC (see :func:`pulsegrid.session.use_utc`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsegrid.config import EVENT_TIME_FORMAT

# Exactly "yyyy-MM-dd HH:mm:ss" with ASCII digits; nothing before or after, not even a line end.
_EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


# ISO 8601 in its extended form: "T" or a space, an optional fraction and an optional zone.
_ISO_TIME_SHAPE = (r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
                   r"(Z|[+-][0-9]{2}:[0-9]{2})?\z")


def parse_event_time(text: Column) -> Column:
    """Device time text to TIMESTAMP, accepting only the producer's exact layout.

    ISO forms with ``T``, zones, fractions, surrounding space and impossible
    dates give null.
    """
    return F.when(text.rlike(_EVENT_TIME_SHAPE), F.try_to_timestamp(text, F.lit(EVENT_TIME_FORMAT)))


def parse_iso_time(text: Column) -> Column:
    """ISO 8601 text to TIMESTAMP, without a zone as UTC; digits beyond microseconds are cut.

    Offsets go up to 18 hours. Other forms, surrounding space and impossible times give null.
    """
    return F.when(text.rlike(_ISO_TIME_SHAPE), text.try_cast("timestamp"))


def format_event_time(ts: Column) -> Column:
    """A time as published second text; fractions are cut, never rounded."""
    return F.date_format(ts, EVENT_TIME_FORMAT)


def second_of(ts: Column) -> Column:
    """A time cut down to its whole second."""
    return F.date_trunc("second", ts)


def micros_within_second(ts: Column) -> Column:
    """Microseconds past the whole second, 0 to 999999."""
    return F.pmod(F.unix_micros(ts), F.lit(1_000_000))


def utc_literal(moment: dt.datetime | str) -> Column:
    """A TIMESTAMP literal for a UTC moment, independent of the session zone."""
    return F.lit(to_utc_datetime(moment).strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")


def to_utc_datetime(moment: dt.datetime | str) -> dt.datetime:
    """Accept a datetime (naive means UTC) or ISO text and return an aware UTC datetime."""
    if isinstance(moment, str):
        moment = dt.datetime.fromisoformat(moment.replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return moment.astimezone(dt.timezone.utc)
