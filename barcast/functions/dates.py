"""Date and time helpers. Timestamps are naive UTC, so results never depend on the session time zone."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    convert_timezone,
    date_add,
    date_sub,
    hour,
    last_day,
    lit,
    regexp_replace,
    timestamp_add,
    unix_micros,
    weekday,
    when,
)

from barcast.functions.numeric import as_column

# Run dates use Korea Standard Time, which has no daylight saving time.
RUN_OFFSET_HOURS = 9
SATURDAY = 5


@dataclass(frozen=True)
class Lookback:
    """A trailing date range, inclusive of both its start date and the run date."""

    months: int = 0
    days: int = 0

    def start(self, as_of: Column | dt.date) -> Column:
        """Return the start date. Subtracting months keeps the day of month, clamped to the month's end."""
        return date_sub(add_months(lit(as_of), -self.months), self.days)

    def covers(self, date: Column | str, as_of: Column | dt.date) -> Column:
        return as_column(date).between(self.start(as_of), lit(as_of))

    def last_covering(self, date: Column) -> Column:
        """Return the latest run date whose lookback still includes ``date``."""
        base_date = date_add(date, self.days)
        end_date = add_months(base_date, self.months)
        return when(base_date == last_day(base_date), last_day(end_date)).otherwise(
            end_date
        )


def run_date(timestamp: Column | str, offset_hours: int = RUN_OFFSET_HOURS) -> Column:
    """Return the logical date of a run that starts at ``timestamp``."""
    return timestamp_add("HOUR", lit(offset_hours), timestamp).cast("date")


def run_date_start(date: Column | str, offset_hours: int = RUN_OFFSET_HOURS) -> Column:
    """Return the earliest timestamp whose run date is ``date``."""
    return timestamp_add(
        "HOUR", lit(-offset_hours), as_column(date).cast("timestamp_ntz")
    )


def is_business_day(
    timestamp: Column | str, offset_hours: int = RUN_OFFSET_HOURS
) -> Column:
    """Check whether the run date is a weekday. Holidays are not taken into account."""
    return day_of_week(run_date(timestamp, offset_hours)) < SATURDAY


def day_of_week(date: Column | str) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return weekday(date)


def exchange_date(timestamp: Column | str, offset_minutes: Column | str) -> Column:
    """Return the exchange's local date. A null offset means the timestamp is already local."""
    return timestamp_add("MINUTE", coalesce(offset_minutes, lit(0)), timestamp).cast(
        "date"
    )


def exchange_time(time: Column, data_type: str, zone: str | None) -> Column:
    """Convert a vendor timestamp to exchange-local time in ``zone``, regardless of the session time zone.

    Instants (the ``timestamp`` type) and strings with a UTC offset are converted directly. Naive
    timestamps are assumed to be UTC, and date-only values keep their date. Without ``zone``, values
    are treated as already exchange-local, and instants raise ValueError as they have no local time.
    """
    if data_type == "string":
        # Add missing seconds, because Spark only parses an offset that follows them.
        time = regexp_replace(time, r"^([^:]*:\d\d)(?=\s*[A-Za-z+-])", "$1:00")
    naive_ts = time.try_cast("timestamp_ntz")
    if data_type == "timestamp" and zone is None:
        raise ValueError(
            "an instant has no date until the exchange's time zone is named"
        )
    if zone is None or data_type == "date":
        return naive_ts

    def from_utc(utc_ts: Column) -> Column:
        return convert_timezone(lit("UTC"), lit(zone), utc_ts)

    local_ts = from_utc(to_utc_ntz(time.try_cast("timestamp")))
    if data_type != "string":
        return local_ts if data_type == "timestamp" else from_utc(naive_ts)
    has_offset = time.rlike(r":[0-9.]+\s*[A-Za-z+-]")
    has_time = time.contains(":")
    return (
        when(has_offset, local_ts)
        .when(has_time, from_utc(naive_ts))
        .otherwise(naive_ts)
    )


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert an instant to a UTC ``timestamp_ntz``. A plain cast would use the session time zone."""
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), lit("1970-01-01").cast("timestamp_ntz")
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date, or return null if invalid. A plain cast also accepts '2026-3'."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate to the hour without ``date_trunc``, which converts through the session time zone."""
    midnight = as_column(timestamp).cast("date").cast("timestamp_ntz")
    return timestamp_add("HOUR", hour(timestamp), midnight)


def to_naive_utc(timestamp: dt.datetime) -> dt.datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return (
        timestamp.astimezone(dt.UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_literal(timestamp: dt.datetime) -> Column:
    return lit(to_naive_utc(timestamp).isoformat()).cast("timestamp_ntz")


def business_date(run_time: dt.datetime) -> dt.date | None:
    """Return the run date for ``run_time``, or None if it falls on a weekend."""
    date = (to_naive_utc(run_time) + dt.timedelta(hours=RUN_OFFSET_HOURS)).date()
    return date if date.weekday() < SATURDAY else None
