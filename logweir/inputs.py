"""Input sources for audits, reports and models: a feed directory or previously loaded requests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from logweir.operators.requests import access_log_rows
from logweir.operators.site_reports import current_installs, site_reports
from logweir.sinks.warehouse import Warehouse
from logweir.sources import FeedSource, open_feeds
from logweir.sources.feeds import SITE_MESSAGES


@dataclass(frozen=True)
class Inputs:
    """Job inputs that can be passed in place of a feed directory path.

    If ``requests`` is set to stored ``access_logs`` rows, reports skip decoding the request feeds, which is most of
    their cost, and read ``feeds`` only for site reports and raw fields. If ``warehouse`` is set, reports and
    models write their tables there instead of to scratch space.
    """

    feeds: FeedSource
    requests: DataFrame | None = None
    warehouse: Warehouse | None = None


InputSource = str | Inputs


def get_feed_source(spark: SparkSession, source: InputSource) -> FeedSource:
    """Return the raw feed source, opening it if given a path."""
    return source.feeds if isinstance(source, Inputs) else open_feeds(spark, source)


def get_warehouse(spark: SparkSession, source: InputSource) -> Warehouse:
    """Return the warehouse for report and model tables, defaulting to a scratch warehouse."""
    return (
        source.warehouse
        if isinstance(source, Inputs) and source.warehouse
        else Warehouse.scratch(spark)
    )


def read_input_requests(
    spark: SparkSession, source: InputSource, *columns: str
) -> DataFrame:
    """Return the stored requests, or rebuild ``access_logs`` rows from the feeds with at least the given columns."""
    if isinstance(source, Inputs) and source.requests is not None:
        return source.requests
    return access_log_rows(get_feed_source(spark, source), *columns)


def read_input_site_reports(
    spark: SparkSession, source: InputSource, *columns: str
) -> DataFrame:
    """Return parseable site reports with ``message_id``, ``event_time`` and the given columns (all by default)."""
    return site_reports(get_feed_source(spark, source).read(SITE_MESSAGES), *columns)


def read_input_installs(
    spark: SparkSession, source: InputSource, *columns: str
) -> DataFrame:
    """Return the latest report per install with ``url``, ``event_time``, ``first_seen`` and the given columns."""
    return current_installs(read_input_site_reports(spark, source, "url", *columns))
