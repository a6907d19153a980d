"""Feed definitions and readers for the two supported storage layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from logweir.files import SharedPath
from logweir.sources.base import FeedSource, MissingFolderError
from logweir.sources.feeds import ALL_FEEDS, REQUEST_FEEDS, Feed
from logweir.sources.landed import LandedFeeds
from logweir.sources.tables import FeedTables

__all__ = [
    "FeedSource",
    "FeedTables",
    "LandedFeeds",
    "MissingFolderError",
    "open_feeds",
]


def open_feeds(
    spark: SparkSession,
    data_dir: str,
    missing_ok: bool = True,
    request_feeds: Sequence[Feed] = REQUEST_FEEDS,
) -> FeedSource:
    """Return the source for the layout of ``data_dir``: ``<feed>.parquet`` tables or ``<feed>`` landing directories."""
    root = SharedPath(spark, str(data_dir))
    if not root.exists():
        raise MissingFolderError(f"there are no feeds at {root.path}")
    has_tables = any(root.exists(f"{feed.name}.parquet") for feed in ALL_FEEDS)
    return (FeedTables if has_tables else LandedFeeds)(
        spark, root.path, missing_ok, request_feeds
    )
