"""Time arithmetic in integer epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Millisecond precision, with a range small enough that conversion to a timestamp cannot overflow.
_EPOCH_SECONDS_TYPE = "decimal(14,3)"


def ms(length: timedelta) -> int:
    """Convert a duration to integer milliseconds."""
    return length // MILLISECOND


def to_epoch_ms(dt: datetime) -> int:
    """Convert a datetime to epoch milliseconds, treating naive datetimes as UTC."""
    return ms((dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)) - EPOCH)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time(), timezone.utc)


def hours_to_dates(hours: Iterable[int]) -> set[date]:
    """Return the UTC dates of the given hour indices, as produced by :func:`period_index`."""
    return {(EPOCH + hour * HOUR).date() for hour in hours}


def in_hours(ts: Column, hours: Sequence[int]) -> Column:
    """Check whether ``ts`` is in one of the ascending ``hours``, using range predicates to allow data skipping."""
    if not hours:
        return F.lit(False)
    if hours[-1] - hours[0] < len(hours):
        start, end = (
            F.timestamp_millis(F.lit(hour * ms(HOUR)))
            for hour in (hours[0], hours[-1] + 1)
        )
        return (ts >= start) & (ts < end)
    middle = len(hours) // 2
    return in_hours(ts, hours[:middle]) | in_hours(ts, hours[middle:])


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.timestamp_millis(F.lit(to_epoch_ms(dt)))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in milliseconds."""
    return F.unix_millis(end) - F.unix_millis(start)


def period_index(
    ts: Column | str, length: timedelta, shift: timedelta = timedelta(0)
) -> Column:
    """Return the index of the epoch-aligned period of the given length that contains ``ts + shift``."""
    millis = F.unix_millis(ts) + ms(shift) if shift else F.unix_millis(ts)
    return F.floor(millis / ms(length))


def period_start(index: Column, length: timedelta) -> Column:
    """Return the start timestamp of the period with the given :func:`period_index`."""
    return F.timestamp_millis(index * ms(length))


def floor_to_period(ts: Column | str, length: timedelta) -> Column:
    """Truncate ``ts`` to the start of its epoch-aligned period of the given length."""
    return period_start(period_index(ts, length), length)


def to_utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))


def from_epoch_seconds(text: Column) -> Column:
    """Parse epoch seconds such as ``1740593192.017`` or ``1.740593192017E9`` as a timestamp, or null if invalid."""
    return F.timestamp_millis(
        (text.try_cast(_EPOCH_SECONDS_TYPE) * 1000).cast("bigint")
    )


def to_epoch_seconds(ts: Column | str) -> Column:
    """Format a timestamp as a string of epoch seconds with three decimal places."""
    return (
        (F.unix_millis(ts).cast("decimal(17,0)") / 1000)
        .cast("decimal(17,3)")
        .cast("string")
    )
