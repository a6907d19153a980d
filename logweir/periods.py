"""Helpers for the fleet's time zone and for the process times and job IDs that identify load periods."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta, timezone
from itertools import groupby

from pyspark.errors import PySparkRuntimeError
from pyspark.sql import SparkSession

ZONE_SETTING = "spark.logweir.utcOffset"
DEFAULT_OFFSET = "-07:00"

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Matches a process time such as "2014-11-20 13:00 -0700". A value without an offset is local time.
PROCESS_TIME_PATTERN = r"\s*((?!0000)\d{4}-\d\d-\d\d \d\d:\d\d)(?: ([+-]\d{4}))?\s*"


def fleet_zone() -> timezone:
    """Return the fixed UTC offset used for folders, job IDs, dates and naive timestamps.

    This is a session setting because it must be the same for every job on a warehouse. Region-based
    time zones are not supported: under daylight saving time, two hours would share a job ID.
    """
    try:
        offset = SparkSession.active().conf.get(ZONE_SETTING, DEFAULT_OFFSET)
    except PySparkRuntimeError:
        offset = DEFAULT_OFFSET
    if not re.fullmatch(r"[+-]\d\d:\d\d", offset):
        raise ValueError(
            f"{ZONE_SETTING} must be a fixed offset such as {DEFAULT_OFFSET}, not {offset!r}"
        )
    return datetime.strptime(offset, "%z").tzinfo


def parse_process_time(value: str | datetime | None) -> datetime:
    """Parse a process time and convert it to local time. Raise ``ValueError`` on invalid input."""
    zone = fleet_zone()
    if not isinstance(value, datetime):
        match = re.fullmatch(PROCESS_TIME_PATTERN, value or "", re.ASCII)
        if not match:
            raise ValueError(
                f"expected a time such as '2014-11-20 13:00 -0700', not {value!r}"
            )
        datetime_str, offset = match.groups()
        value = datetime.strptime(
            datetime_str + (offset or ""), "%Y-%m-%d %H:%M" + ("%z" if offset else "")
        )
    return value.astimezone(zone) if value.tzinfo else value.replace(tzinfo=zone)


def format_process_time(timestamp: datetime) -> str:
    """Format a timestamp as a string that ``parse_process_time`` accepts."""
    return f"{timestamp.year:04}-{timestamp:%m-%d %H:%M %z}"


def floor_to_hour(timestamp: datetime) -> datetime:
    """Truncate ``timestamp`` to the start of its hour."""
    return timestamp.replace(minute=0, second=0, microsecond=0)


def hours_from(start: datetime, end: datetime) -> list[datetime]:
    """Return hourly timestamps from ``start``, floored to the hour, up to but excluding ``end``."""
    first_hour = floor_to_hour(start)
    num_hours = -((first_hour - end) // HOUR)
    return [first_hour + offset * HOUR for offset in range(num_hours)]


def hours_of_days(days: Iterable[date]) -> list[datetime]:
    """Return the 24 local hours of each given date."""
    zone = fleet_zone()
    return [
        datetime.combine(day, time(hour), zone) for day in days for hour in range(24)
    ]


def split_consecutive_hours(hours: Iterable[datetime]) -> list[list[datetime]]:
    """Deduplicate and sort whole hours, then split them into consecutive runs."""
    indexed_hours = enumerate(sorted(set(hours)))
    return [
        [hour for _, hour in run]
        for _, run in groupby(
            indexed_hours, lambda pair: number_of_hour(pair[1]) - pair[0]
        )
    ]


def batch_hours_by_days(hours: Sequence[datetime], days: int) -> list[list[datetime]]:
    """Split ascending hours into batches of ``days`` calendar days from the first date. No day spans two batches."""
    if days < 1:
        raise ValueError("a stretch needs at least one day")
    return [
        list(batch)
        for _, batch in groupby(
            hours, lambda hour: (hour.date() - hours[0].date()).days // days
        )
    ]


def number_of_hour(hour: datetime) -> int:
    """Return the number of whole hours from local midnight on 1970-01-01 to the given local time."""
    return (hour.replace(tzinfo=None) - datetime(1970, 1, 1)) // HOUR


def day_job_id(day: date) -> str:
    """Return the partition value of a daily load, formatted as yyyyMMdd."""
    return f"{day.year:04}{day:%m%d}"


def hour_job_id(timestamp: datetime) -> str:
    """Return the partition value of an hourly load, formatted as yyyyMMddHH."""
    return f"{day_job_id(timestamp)}{timestamp:%H}"


def parse_hour_job_id(job_id: str) -> datetime:
    """Parse a yyyyMMddHH job ID into a local hour."""
    if not re.fullmatch(r"[0-9]{10}", job_id):
        raise ValueError(f"expected an hour as yyyyMMddHH, not {job_id!r}")
    return datetime.strptime(job_id, "%Y%m%d%H").replace(tzinfo=fleet_zone())
