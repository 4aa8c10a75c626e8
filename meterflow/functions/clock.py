"""UTC date and time arithmetic.

Everything is derived from seconds since the epoch, so no result depends on the session time zone.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def epoch_hour(ts: str = "ts") -> Column:
    """Return the number of whole hours since the epoch."""
    return F.expr(f"floor(unix_seconds({ts}) / {HOUR_SECONDS})")


def epoch_hour_to_timestamp(hour: Column) -> Column:
    """Convert an :func:`epoch_hour` to the timestamp at the start of that hour."""
    return F.timestamp_seconds(hour * HOUR_SECONDS)


def is_whole_hour(ts: str = "ts") -> Column:
    return F.expr(f"unix_micros({ts}) % {HOUR_SECONDS * 1_000_000} = 0")


def utc_hour(ts: str = "ts") -> Column:
    """Return the hour of day, 0 to 23."""
    return F.expr(f"int(pmod(unix_seconds({ts}), {DAY_SECONDS}) div {HOUR_SECONDS})")


def utc_date(ts: str = "ts") -> Column:
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({ts}) / {DAY_SECONDS})))"
    )


def utc_month(ts: str = "ts") -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(utc_date(ts), "month")


def utc_minute_text(ts: str = "ts") -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm``."""
    minute = F.pmod(F.floor(F.unix_seconds(ts) / 60), 60)
    return F.format_string(
        "%s %02d:%02d", utc_date(ts).cast("string"), utc_hour(ts), minute
    )


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal. Plain ``lit`` goes through Java's legacy calendar, which shifts ancient dates."""
    return F.lit(as_utc(dt).isoformat()).cast("timestamp")


def is_in_dates(day: Column, days: Iterable[date]) -> Column:
    """Check whether ``day`` is in ``days``. Plain ``isin`` fails on the ancient dates that faulty clocks report."""
    return F.unix_date(day).isin([(d - date(1970, 1, 1)).days for d in days])


@dataclass(frozen=True)
class Period:
    """An inclusive range of whole UTC days."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"period ends on {self.last_day}, before it starts on {self.first_day}"
            )

    @property
    def start(self) -> datetime:
        return start_of_day(self.first_day)

    @property
    def end(self) -> datetime:
        """The exclusive end of the period."""
        return start_of_day(self.last_day + timedelta(days=1))

    @property
    def hours(self) -> int:
        return (self.end - self.start) // timedelta(hours=1)

    def contains(self, ts: str = "ts") -> Column:
        """Return a plain range predicate on a timestamp column, so it can be pushed down to the Parquet scan."""
        return (F.col(ts) >= timestamp_literal(self.start)) & (
            F.col(ts) < timestamp_literal(self.end)
        )

    def contains_day(self, day: str = "day") -> Column:
        return F.col(day).between(F.lit(self.first_day), F.lit(self.last_day))


class Grain(Enum):
    """A calendar granularity. Buckets are identified by their first day, and weeks start on Monday."""

    DAY = "day"
    WEEK = "week"
    MONTH = "month"

    def of(self, day: Column) -> Column:
        """Truncate a date column to the start of its bucket."""
        return day if self is Grain.DAY else F.trunc(day, self.value)

    def floor(self, day: date) -> date:
        """Truncate a date to the start of its bucket."""
        if self is Grain.MONTH:
            return day.replace(day=1)
        return day - timedelta(days=day.weekday()) if self is Grain.WEEK else day

    def after(self, day: date) -> date:
        """Return the start of the bucket after the one containing ``day``."""
        max_days = {Grain.DAY: 1, Grain.WEEK: 7, Grain.MONTH: 31}[self]
        return self.floor(self.floor(day) + timedelta(days=max_days))

    def covering(self, period: Period) -> list[date]:
        """Return the buckets that overlap a period."""
        buckets = [self.floor(period.first_day)]
        while self.after(buckets[-1]) <= period.last_day:
            buckets.append(self.after(buckets[-1]))
        return buckets

    def period(self, day: date) -> Period:
        """Return the date range of the bucket containing ``day``."""
        return Period(self.floor(day), self.after(day) - timedelta(days=1))
