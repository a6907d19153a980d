"""Decode the nightly reports on blog installs."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode_outer,
    max_by,
    posexplode,
    posexplode_outer,
    struct,
)

from logweir.functions.plugins import (
    plugin_elements,
    plugin_map,
    plugin_set,
    sorted_entries,
)
from logweir.operators.decode import extract_raw_records, to_typed_records
from logweir.schemas import SITE_INVENTORY_SCHEMA, SITE_REPORT_COLUMNS
from logweir.sources.feeds import SITE_MESSAGES, MessageFeed

ALL_REPORT_COLUMNS = (*SITE_REPORT_COLUMNS, "plugins")


def site_records(
    messages: DataFrame,
    columns: Collection[str] = ALL_REPORT_COLUMNS,
    feed: MessageFeed = SITE_MESSAGES,
    keep_json: bool = False,
) -> DataFrame:
    """Return one row per message, even if malformed, with source metadata, ``fault``, ``event_time`` and ``columns``.

    ``plugins`` is left as tagged JSON for ``logweir.functions.plugins`` to parse.
    """
    return to_typed_records(
        extract_raw_records(messages, feed, columns, keep_json), feed.record
    )


def site_reports(messages: DataFrame, *columns: str) -> DataFrame:
    """Return well-formed reports with a valid timestamp as ``message_id``, ``event_time`` and all or selected columns."""
    selected_columns = [
        name
        for name in ALL_REPORT_COLUMNS
        if not columns or name in (*columns, "event_time")
    ]
    return (
        site_records(messages, selected_columns)
        .filter("event_time IS NOT NULL")
        .select("message_id", *selected_columns)
    )


def flatten_plugins(reports: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode each report's ``plugins`` array into ``element_index`` and ``plugins_map``.

    A non-array value counts as one element. A report with an empty array is dropped unless ``keep_empty``
    is set, in which case it gets a null map.
    """
    explode = posexplode_outer if keep_empty else posexplode
    return (
        reports.select(
            "*", explode(plugin_elements("plugins")).alias("element_index", "element")
        )
        .withColumn("plugins_map", plugin_map("element"))
        .drop("plugins", "element")
    )


def plugin_entries(reports: DataFrame) -> DataFrame:
    """Return one row per plugin entry: the report's columns, ``element_index``, ``plugin_key``, ``pnum`` and ``pname``."""
    # Use explode_outer: with explode, Spark would build the map a second time to check whether it is empty.
    entries = flatten_plugins(reports).select(
        "*", explode_outer("plugins_map").alias("plugin_key", "entry")
    )
    return (
        entries.filter("plugin_key IS NOT NULL")
        .select("*", "entry.*")
        .drop("plugins_map", "entry")
    )


def inventory_rows(reports: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Convert reports to site inventory table rows. The input must have a ``job_id`` column."""
    return flatten_plugins(reports, keep_empty).select(*SITE_INVENTORY_SCHEMA.names)


def with_sorted_plugin_entries(df: DataFrame) -> DataFrame:
    """Replace ``plugins_map`` with its entries sorted by key."""
    return df.withColumn("plugins_map", sorted_entries("plugins_map"))


def get_latest_reports(
    reports: DataFrame, keys: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the latest report per key, by ``event_time`` and then ``message_id``, along with ``extra_aggs``.

    Uses an aggregation instead of a ranking window, so each task reduces its reports to one per key before the shuffle.
    """
    value_columns = [
        name for name in reports.columns if name not in keys and name not in extra_aggs
    ]
    latest = max_by(struct(*value_columns), struct("event_time", "message_id"))
    return (
        reports.groupBy(*keys)
        .agg(
            latest.alias("latest"),
            *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
        )
        .select(*keys, "latest.*", *extra_aggs)
    )


def current_installs(reports: DataFrame) -> DataFrame:
    """Return the latest report per ``url``, adding ``first_seen`` and converting ``plugins`` to a sorted set."""
    installs = get_latest_reports(
        reports.filter("url IS NOT NULL"), ["url"], first_seen=F.min("event_time")
    )
    return (
        installs.withColumn("plugins", plugin_set("plugins"))
        if "plugins" in reports.columns
        else installs
    )
