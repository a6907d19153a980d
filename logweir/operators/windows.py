"""Assign records to loads. A record must be in both the load's time window and its source folder."""

from __future__ import annotations

from datetime import timedelta
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, isnull, sequence, when

from logweir.functions import ColumnOrName, as_column, times
from logweir.functions.folders import folder_start, folder_partition_values
from logweir.periods import HOUR, MINUTE


class WindowMode(str, Enum):
    """How the lower bound of a load window is applied."""

    # The window begins exactly at the period start. Every record belongs to one period.
    EXACT = "exact"
    # Elapsed time is truncated toward zero to whole units, so records less than one unit early are also included.
    TRUNCATED = "truncated"


def _in_window(
    instant: ColumnOrName,
    start: Column,
    unit: timedelta,
    num_units: int,
    mode: WindowMode,
) -> Column:
    in_range = times.whole_units_between(instant, start, unit).between(0, num_units - 1)
    return (
        in_range & (as_column(instant) >= start)
        if WindowMode(mode) is WindowMode.EXACT
        else in_range
    )


def in_hour_window(instant: ColumnOrName, start: Column, mode: WindowMode) -> Column:
    """Check whether ``instant`` is 0 to 59 whole minutes from ``start``."""
    return _in_window(instant, start, MINUTE, 60, mode)


def in_day_window(instant: ColumnOrName, start: Column, mode: WindowMode) -> Column:
    """Check whether ``instant`` is 0 to 23 whole hours from ``start``, which need not be midnight."""
    return _in_window(instant, start, HOUR, 24, mode)


def in_folder_for_hour(hour: ColumnOrName) -> Column:
    """Check whether a record is in its feed's source folder for the given hour number."""
    matches = {
        level: col(level) == value
        for level, value in folder_partition_values(hour, "lag_days").items()
    }
    return (
        (isnull("hour") | matches["hour"])
        & matches["day"]
        & matches["month"]
        & matches["year"]
    )


def in_expected_folder() -> Column:
    """Check whether a record is in its feed's source folder for its event hour."""
    return in_folder_for_hour(times.hour_number("event_time"))


def first_load_hour() -> Column:
    """Return the hour number of the first load that reads a record's folder."""
    return folder_start() + col("lag_days") * 24


def hours_late() -> Column:
    """Return the hours from the start of a record's expected folder to the start of its actual folder."""
    event_hour = times.hour_number("event_time")
    expected_folder_start = when(
        isnull("hour"), event_hour - times.hour_of_day(event_hour)
    ).otherwise(event_hour)
    return first_load_hour() - expected_folder_start


def with_candidate_hours(records: DataFrame, mode: WindowMode) -> DataFrame:
    """Return one row per timestamped record and matching hour window, adding ``load_hour`` and ``job_id``."""
    load_hour = times.hour_number("event_time")
    if WindowMode(mode) is WindowMode.TRUNCATED:
        latest_start = times.shift_timestamp(
            "event_time", MINUTE - timedelta(milliseconds=1)
        )
        load_hour = explode(sequence(load_hour, times.hour_number(latest_start)))
    candidates = records.filter("event_time IS NOT NULL").withColumn(
        "load_hour", load_hour
    )
    return candidates.withColumn("job_id", times.hour_label("load_hour"))


def assign_hours(records: DataFrame, mode: WindowMode) -> DataFrame:
    """Return one row per record and hourly load that includes it, adding ``load_hour`` and ``job_id``.

    A single pass gives the same result as loading each hour separately, without reading a daily folder 24 times.
    """
    return with_candidate_hours(records, mode).filter(in_folder_for_hour("load_hour"))


def with_load_day(records: DataFrame) -> DataFrame:
    """Add the ``load_hour`` (midnight) and ``job_id`` of the daily load that reads each record's folder."""
    with_load_hour = records.withColumn("load_hour", first_load_hour())
    return with_load_hour.withColumn(
        "job_id", times.day_label(times.date_of_hour("load_hour"))
    )


def assign_days(records: DataFrame, mode: WindowMode) -> DataFrame:
    """Filter records to their folder's daily load window, starting at midnight, and add that day as ``job_id``."""
    return with_load_day(records).filter(
        in_day_window("event_time", times.hour_start("load_hour"), mode)
    )
