"""Timestamp parsing and local calendar arithmetic.

Local hours are represented as *hour numbers*: whole hours since local midnight on 1970-01-01. They are
cheap to compute, compare and shuffle, and are converted to labels or timestamps only at plan boundaries.
"""

from __future__ import annotations

from datetime import time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    day,
    floor,
    lit,
    lpad,
    month,
    nullif,
    pmod,
    regexp_extract,
    timestamp_add,
    timestamp_millis,
    unix_millis,
    when,
    year,
)

from logweir.functions import ColumnOrName, as_column
from logweir.periods import DAY, HOUR, PROCESS_TIME_PATTERN, fleet_zone

# Spark's cast is lenient (it parses "13:05:00" as a time today), so each parser validates the format first.
_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d"
_ISO_TIME = _DATE + r"T\d\d:\d\d:\d\d(?:\.\d+)?"
_ISO_WITH_OFFSET = _ISO_TIME + r"(?:Z|[+-]\d\d:?\d\d)\z"
_ISO_WITHOUT_OFFSET = _ISO_TIME + r"\z"
_SERVER_TIME = _DATE + r" \d\d:\d\d:\d\d\z"
_PROCESS_TIME = rf"\A{PROCESS_TIME_PATTERN}\z"


def to_millis(duration: timedelta) -> int:
    """Convert a duration to whole milliseconds."""
    return duration // timedelta(milliseconds=1)


def offset_millis() -> int:
    """Return the local UTC offset in milliseconds, positive when ahead of UTC."""
    return to_millis(fleet_zone().utcoffset(None))


def _local_offset() -> Column:
    return lit(time(tzinfo=fleet_zone()).strftime("%z"))


def _epoch_timestamp_ntz() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, truncated to milliseconds; null if invalid. The offset defaults to local time."""
    text = as_column(text)
    with_local_offset = concat(text, _local_offset())
    normalized = when(text.rlike(_ISO_WITH_OFFSET), text).when(
        text.rlike(_ISO_WITHOUT_OFFSET), with_local_offset
    )
    return timestamp_millis(unix_millis(normalized.try_cast("timestamp")))


def parse_local_timestamp(text: ColumnOrName) -> Column:
    """Parse a local timestamp in strict yyyy-MM-dd HH:mm:ss format; null if invalid."""
    text = as_column(text)
    # Subtracting the offset costs about half as much as appending it to the string.
    wall_clock = when(text.rlike(_SERVER_TIME), text).try_cast("timestamp_ntz")
    seconds = (
        (wall_clock - _epoch_timestamp_ntz()).cast("interval second").cast("bigint")
    )
    return timestamp_millis(seconds * 1000 - offset_millis())


def parse_process_timestamp(text: ColumnOrName) -> Column:
    """Parse yyyy-MM-dd HH:mm with an optional offset such as " -0700"; null if invalid."""
    wall_clock, offset = (
        nullif(regexp_extract(text, _PROCESS_TIME, group), lit("")) for group in (1, 2)
    )
    return concat(wall_clock, lit(":00"), coalesce(offset, _local_offset())).try_cast(
        "timestamp"
    )


def millis_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return the elapsed time in milliseconds."""
    return unix_millis(end) - unix_millis(start)


def whole_units_between(
    end: ColumnOrName, start: ColumnOrName, unit: timedelta
) -> Column:
    """Return the elapsed time in whole units, truncated toward zero: -59 seconds is 0 minutes, not -1."""
    return (millis_between(end, start) / to_millis(unit)).cast("bigint")


def shift_timestamp(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Shift a timestamp by a fixed duration. Adding an interval would use the session's wall-clock time instead."""
    return timestamp_millis(unix_millis(timestamp) + to_millis(duration))


def slot_number(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the slot containing a timestamp. Slots are tumbling windows aligned to local time."""
    return floor((unix_millis(timestamp) + offset_millis()) / to_millis(duration))


def slot_start(slot_index: ColumnOrName, duration: timedelta) -> Column:
    """Return the start timestamp for a slot index."""
    return timestamp_millis(
        as_column(slot_index).cast("bigint") * to_millis(duration) - offset_millis()
    )


def hour_number(timestamp: ColumnOrName) -> Column:
    """Return the local hour number of a timestamp."""
    return slot_number(timestamp, HOUR)


def hour_start(hour: ColumnOrName) -> Column:
    """Return the start timestamp for an hour number."""
    return slot_start(hour, HOUR)


def local_date(timestamp: ColumnOrName) -> Column:
    """Return the local date of a timestamp."""
    return date_from_unix_date(slot_number(timestamp, DAY))


def date_of_hour(hour: ColumnOrName) -> Column:
    """Return the local date for an hour number."""
    return date_from_unix_date(floor(as_column(hour) / 24))


def hour_of_day(hour: ColumnOrName) -> Column:
    """Return the hour of day (0-23) for an hour number."""
    return pmod(hour, 24).cast("int")


def _date_to_int(date: ColumnOrName) -> Column:
    return year(date).cast("bigint") * 10000 + month(date) * 100 + day(date)


def day_label(date: ColumnOrName) -> Column:
    """Format a date as yyyyMMdd."""
    return lpad(_date_to_int(date), len("yyyyMMdd"), "0")


def hour_label(hour: ColumnOrName) -> Column:
    """Format an hour number as yyyyMMddHH."""
    return lpad(
        _date_to_int(date_of_hour(hour)) * 100 + hour_of_day(hour),
        len("yyyyMMddHH"),
        "0",
    )


def format_local(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss.SSS in local time."""
    # Spark drops trailing zeros from fractional seconds. Add one microsecond to preserve them, then truncate it.
    micros = (unix_millis(timestamp) + offset_millis()) * 1000 + 1
    wall_clock = timestamp_add("MICROSECOND", micros, _epoch_timestamp_ntz())
    return wall_clock.cast("string").substr(1, len("yyyy-MM-dd HH:mm:ss.SSS"))
