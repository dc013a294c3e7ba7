"""Time expressions. The session zone is UTC, so dates and hours are UTC ones."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def as_utc(moment: datetime | str) -> datetime:
    """An aware UTC datetime; naive values and ISO text are read as UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def ts_lit(moment: datetime | str) -> Column:
    """A TIMESTAMP literal for an instant."""
    return F.lit(as_utc(moment))


def date_lit(day: date) -> Column:
    return F.lit(day)


def day_start(as_of: datetime | str, days_back: int = 0) -> datetime:
    """Midnight UTC of the date ``days_back`` days before the UTC date of ``as_of``.

    Filtering ``ts >= day_start(as_of, n)`` is the same as ``to_date(ts) >= date(as_of) - n``
    but reaches the Parquet scan as a pushed-down range.
    """
    day = as_utc(as_of).date() - timedelta(days=days_back)
    return datetime.combine(day, time(0), tzinfo=timezone.utc)


def utc_date(col: Column) -> Column:
    return F.to_date(col)


def whole_days_between(later: Column, earlier: Column) -> Column:
    """Whole elapsed 24-hour periods from ``earlier`` to ``later``, rounded down.

    Unlike ``datediff`` this does not count calendar days, and unlike
    ``timestampdiff`` it rounds towards minus infinity for future times.
    """
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")
