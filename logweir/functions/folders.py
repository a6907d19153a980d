"""Conversions between hour numbers and feed partitions such as ``year=2014/month=12/day=1/hour=3``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_sub,
    day,
    lit,
    lpad,
    month,
    unix_date,
    when,
    year,
)

from logweir.functions import ColumnOrName
from logweir.functions.times import date_of_hour, hour_of_day


def folder_start() -> Column:
    """Return the hour number at which a row's partition starts, or null if its date or hour is invalid.

    ``hour`` is null for rows in a daily partition.
    """
    hour = coalesce("hour", lit(0))
    date = concat_ws("-", lpad("year", 4, "0"), "month", "day").try_cast("date")
    return when(
        col("year").between(1, 9999) & hour.between(0, 23),
        unix_date(date).cast("bigint") * 24 + hour,
    )


def folder_partition_values(
    hour: ColumnOrName, lag_days: ColumnOrName | int = 0
) -> dict[str, Column]:
    """Return the year, month, day and hour partition values for an hour, with the date shifted back ``lag_days``."""
    date = date_sub(date_of_hour(hour), lag_days)
    return {
        "year": year(date),
        "month": month(date),
        "day": day(date),
        "hour": hour_of_day(hour),
    }


def format_partition_path(partition_values: Mapping[str, ColumnOrName]) -> Column:
    """Format partition values as a Hive-style path, without zero padding."""
    segments = [
        concat(lit(f"{key}="), value) for key, value in partition_values.items()
    ]
    return reduce(lambda acc, segment: concat(acc, lit("/"), segment), segments)


def folder_path(
    hour: ColumnOrName, partition_keys: Sequence[str], lag_days: ColumnOrName | int = 0
) -> Column:
    """Build the partition path for an hour using the given partition keys."""
    partition_values = folder_partition_values(hour, lag_days)
    return format_partition_path({key: partition_values[key] for key in partition_keys})
