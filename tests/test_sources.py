"""Tests for selecting and reading feed partitions in both storage layouts."""

from __future__ import annotations

from datetime import date

import pytest

from logweir.audits.queries import feed_volume_drops
from logweir.audits.filing import missing_folders
from logweir.sources import FeedTables, LandedFeeds, MissingFolderError, open_feeds
from logweir.sources.feeds import (
    APACHE_4GH_LOG,
    CACHE_MESSAGES,
    IIS6_LOG,
    SITE_MESSAGES,
)
from tests.building import FeedBuilder, hours_between, local_time, count_values

parametrize_layouts = pytest.mark.parametrize(
    "lay_out", [FeedBuilder.tables, FeedBuilder.land]
)


@parametrize_layouts
def test_lagged_partitions_resolve_across_year_boundary(feeds, lay_out):
    for partition in (
        (2014, 12, 31, 3),
        (2014, 12, 31, 4),
        (2015, 1, 1, 3),
        (2015, 1, 31, 3),
    ):
        feeds.log("2015-01-01 03:00", IIS6_LOG, partition)
        feeds.report("2015-01-01 03:00", partition[:3])
    source = lay_out(feeds)
    new_year = [local_time("2015-01-01 03:00")]
    assert count_values(source.read(IIS6_LOG, new_year), *IIS6_LOG.levels) == {
        (2014, 12, 31, 3): 1
    }
    assert count_values(
        source.read(SITE_MESSAGES, new_year), *SITE_MESSAGES.levels
    ) == {(2014, 12, 31): 2}
    assert count_values(source.read_days(IIS6_LOG, [date(2014, 12, 31)]), "hour") == {
        3: 1,
        4: 1,
    }


@parametrize_layouts
def test_range_read_selects_only_matching_partitions(feeds, lay_out):
    for time in (
        "11-29 22:00",
        "11-29 23:00",
        "11-30 05:00",
        "12-01 00:00",
        "12-01 01:00",
        "12-30 05:00",
    ):
        feeds.log(f"2014-{time}")
    df = lay_out(feeds).read(
        APACHE_4GH_LOG, hours_between("2014-11-29 23:00", "2014-12-01 01:00")
    )
    assert count_values(df, "month", "day", "hour") == {
        (11, 29, 23): 1,
        (11, 30, 5): 1,
        (12, 1, 0): 1,
    }


@parametrize_layouts
def test_missing_partition_raises_unless_missing_ok(feeds, lay_out):
    feeds.cached("2014-11-20 13:00")
    source = lay_out(feeds, missing_ok=False)
    next_day = [local_time("2014-11-21 13:00")]
    with pytest.raises(
        MissingFolderError, match="cache_messages lacks year=2014/month=11/day=21"
    ):
        source.read(CACHE_MESSAGES, next_day)
    missing_df = missing_folders(source, "2014-11-20 23:00", "2014-11-21 01:00").filter(
        "feed = 'cache_messages'"
    )
    assert count_values(missing_df, "job_id", "folder") == {
        ("2014112100", "year=2014/month=11/day=21"): 1
    }

    source.missing_ok = True
    empty_df = source.read(CACHE_MESSAGES, next_day)
    assert empty_df.isEmpty()
    assert empty_df.columns == CACHE_MESSAGES.schema.names


def test_missing_feed_root_raises(spark, tmp_path):
    with pytest.raises(MissingFolderError, match="cache_messages lacks its root"):
        LandedFeeds(spark, str(tmp_path)).read(CACHE_MESSAGES)


def test_open_feeds_detects_layout(spark, feeds):
    with pytest.raises(MissingFolderError):
        open_feeds(spark, feeds.root)
    feeds.land()
    assert isinstance(open_feeds(spark, feeds.root), LandedFeeds)
    feeds.tables()
    assert isinstance(open_feeds(spark, feeds.root), FeedTables)


def test_volume_audit_infers_dates_from_partitions(spark, feeds):
    feeds.cached("2031-03-04 05:10")
    volumes_df = feed_volume_drops(spark, feeds.write_tables())
    assert count_values(volumes_df.filter("requests > 0"), "feed", "job_id") == {
        ("cache_messages", "2031030405"): 1
    }
    assert volumes_df.count() == 6 * 24
