"""Forecast each product's hourly requests from its daily and weekly seasonality.

The forecast for an hour is the median of past hours at a similar time on the same day type (weekday or weekend).
The median is robust to one-off spikes and minimises absolute error. Low-traffic products have noisy histories, so
each product's median is averaged with the fleet-wide seasonal median, scaled to the product's typical share.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    median,
    sequence,
    try_divide,
    weekday,
    when,
)

from logweir.functions.times import date_of_hour, hour_label, hour_number, hour_of_day
from logweir.periods import parse_process_time
from logweir.scratch import materialize

log = logging.getLogger(__name__)

# The seasonal median includes this many hours on either side of each hour of day.
_NEARBY_HOURS = 2


@dataclass(frozen=True)
class Forecast:
    """Predictions with their mean absolute error (MAE), and the MAE of a per-product historical mean baseline."""

    hours: DataFrame
    error: float | None
    baseline_error: float | None


def _seasonal_median(
    history: DataFrame, group_keys: list[str], output_col: str
) -> DataFrame:
    """Compute the median ``requests`` over the hours around each ``clock_hour``, by group and day type."""
    hour = col("hour")
    return (
        history.withColumn(
            "nearby_hour", explode(sequence(hour - _NEARBY_HOURS, hour + _NEARBY_HOURS))
        )
        .groupBy(
            *group_keys, "is_weekend", hour_of_day("nearby_hour").alias("clock_hour")
        )
        .agg(median("requests").alias(output_col))
    )


def _hourly_grid(
    requests: DataFrame, start: Column, cutoff: Column, end: Column
) -> DataFrame:
    """Return zero-filled hourly request counts from ``start`` to ``end`` for each product seen before ``cutoff``."""
    counts = materialize(
        requests.withColumn("hour", hour_number("event_time"))
        .filter(isnotnull("product") & col("hour").between(start, end))
        .groupBy("product", "hour")
        .agg(count("*").alias("requests"))
    )
    products = counts.filter(col("hour") < cutoff).select("product").distinct()
    return materialize(
        products.withColumn("hour", explode(sequence(start, end)))
        .join(counts, ["product", "hour"], "left")
        .fillna({"requests": 0})
        .withColumns(
            {
                "is_weekend": weekday(date_of_hour("hour")) >= 5,
                "is_past": col("hour") < cutoff,
            }
        )
    )


def forecast_requests(
    requests: DataFrame,
    learn_from: str | datetime,
    forecast_from: str | datetime,
    horizon_hours: int = 72,
) -> Forecast:
    """Train on ``[learn_from, forecast_from)`` and return predictions and actuals for the next ``horizon_hours``."""
    start, cutoff = (
        hour_number(lit(parse_process_time(time)))
        for time in (learn_from, forecast_from)
    )
    grid = _hourly_grid(requests, start, cutoff, cutoff + horizon_hours - 1)
    history = grid.filter("is_past")
    fleet = history.groupBy("hour", "is_weekend").agg(
        F.sum("requests").alias("requests")
    )
    with_medians = (
        grid.withColumn("clock_hour", hour_of_day("hour"))
        .join(
            _seasonal_median(fleet, [], "fleet_typical"),
            ["is_weekend", "clock_hour"],
            "left",
        )
        .join(
            _seasonal_median(history, ["product"], "own_typical"),
            ["product", "is_weekend", "clock_hour"],
            "left",
        )
    )

    past_requests = when(col("is_past"), col("requests"))
    product_window = Window.partitionBy("product")
    blend = (col("own_typical") + col("usual_share") * col("fleet_typical")) / 2
    predictions = materialize(
        with_medians.withColumn("baseline", avg(past_requests).over(product_window))
        .withColumn(
            "usual_share",
            median(try_divide(past_requests, "fleet_typical")).over(product_window),
        )
        .filter("NOT is_past")
        .select(
            "product",
            hour_label("hour").alias("job_id"),
            col("requests").alias("actual_requests"),
            coalesce(blend, "own_typical", "baseline").alias("predicted_requests"),
            "baseline",
        )
    )
    errors = [
        avg(F.abs(col(name) - col("actual_requests")))
        for name in ("predicted_requests", "baseline")
    ]
    forecast = Forecast(
        predictions.drop("baseline"), *predictions.select(*errors).first()
    )
    log.info(
        "mean absolute error: forecast %s, baseline %s",
        forecast.error,
        forecast.baseline_error,
    )
    return forecast
