"""Date and time arithmetic on epoch milliseconds.

Jobs represent days and hours as integer offsets from the Unix epoch (``day_no``, ``hour_no``) and
format them as string keys only after aggregation. No expression here depends on the session time
zone.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_EPOCH = date(1970, 1, 1)


def to_epoch_day(day: date) -> int:
    """Return the number of days from 1970-01-01 to ``day``."""
    return (day - _EPOCH).days


def start_of_day_ms(day: date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return to_epoch_day(day) * DAY_MS


def format_day(day: date, separator: str = "") -> str:
    """Format a date as ``yyyyMMdd``, with ``separator`` between year, month and day."""
    return day.isoformat().replace("-", separator)


def parse_day(key: str) -> date:
    """Parse a ``yyyyMMdd`` key into a date."""
    return date(int(key[:4]), int(key[4:6]), int(key[6:]))


def dates_between(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def expand_day_keys(keys: list[str], before: int = 0, after: int = 0) -> list[str]:
    """Expand each day key by ``before`` days back and ``after`` days ahead; sorted and distinct."""
    ordinals = {
        parse_day(key).toordinal() + offset
        for key in keys
        for offset in range(-before, after + 1)
    }
    valid_ordinals = range(date.min.toordinal(), date.max.toordinal() + 1)
    return [
        format_day(date.fromordinal(n)) for n in sorted(ordinals) if n in valid_ordinals
    ]


def is_in_date_range(ts_ms: Column, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp falls within an inclusive range of UTC dates."""
    return ts_ms.between(
        start_of_day_ms(start_date), start_of_day_ms(end_date) + DAY_MS - 1
    )


def is_supported_timestamp(ts_ms: Column) -> Column:
    """Check whether a timestamp is in years 1 to 9999, the range a day key can represent."""
    return is_in_date_range(ts_ms, date.min, date.max)


def period_index(value: Column, period_length: int) -> Column:
    """Return the index of the fixed-length period containing ``value``; negative below zero."""
    return F.floor(value / period_length)


def to_local_time_ms(ts_ms: Column, zone: str) -> Column:
    """Convert ``ts_ms`` to wall-clock time in ``zone``, as milliseconds since 1970-01-01 00:00."""
    if zone == "UTC":
        return ts_ms
    instant = F.timestamp_millis(F.when(is_supported_timestamp(ts_ms), ts_ms))
    return F.unix_millis(F.from_utc_timestamp(instant, zone))


def to_epoch_ms(utc_time: Column) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to epoch milliseconds."""
    return F.timestamp_diff("MILLISECOND", utc_timestamp_literal(0), utc_time)


def utc_timestamp_literal(ts_ms: int) -> Column:
    """Build a ``timestamp_ntz`` literal in UTC from epoch milliseconds."""
    utc_datetime = datetime.combine(_EPOCH, time.min) + timedelta(milliseconds=ts_ms)
    return F.lit(utc_datetime.isoformat()).cast("timestamp_ntz")


def weekday(day_no: Column) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.pmod(day_no + _EPOCH.weekday(), F.lit(7))


def month_start(day_no: Column) -> Column:
    """Truncate an epoch day to the first day of its month."""
    return day_no + 1 - F.dayofmonth(F.date_from_unix_date(day_no))


def day_key(day_no: Column, separator: str = "") -> Column:
    """Format an epoch day as ``yyyyMMdd``, with ``separator`` between year, month and day."""
    return F.replace(
        F.date_from_unix_date(day_no).cast("string"), F.lit("-"), F.lit(separator)
    )


def day_key_to_epoch_day(key: Column) -> Column:
    """Convert a ``yyyyMMdd`` key to an epoch day; null if the date is invalid."""
    parts = [
        F.substring(key, start, length) for start, length in ((1, 4), (5, 2), (7, 2))
    ]
    return F.unix_date(F.concat_ws("-", *parts).try_cast("date"))


def hour_key(hour_no: Column) -> Column:
    """Format an epoch hour as ``yyyyMMddHH``."""
    hour_of_day = F.lpad(F.pmod(hour_no, F.lit(24)).cast("string"), 2, "0")
    return F.concat(day_key(period_index(hour_no, 24)), hour_of_day)


def utc_day_key(ts_ms: Column, separator: str = "") -> Column:
    """Return the UTC day key of a timestamp; null if it is outside the supported range."""
    return F.when(
        is_supported_timestamp(ts_ms), day_key(period_index(ts_ms, DAY_MS), separator)
    )


def iso_date_to_day_key(text: Column) -> Column:
    """Convert a valid date in strict ``yyyy-MM-dd`` format to a day key; null otherwise."""
    is_iso_format = text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return F.when(
        is_iso_format & text.try_cast("date").isNotNull(), F.replace(text, F.lit("-"))
    )
