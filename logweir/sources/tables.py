"""Feeds stored as one Parquet table each, ``<data_dir>/<feed>.parquet``, with partition values as columns."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from logweir.functions.folders import format_partition_path
from logweir.schemas import RELOAD_ORDER_SCHEMA
from logweir.sources.base import FeedSource
from logweir.sources.feeds import (
    DAY_LEVELS,
    REQUEST_FEEDS,
    Feed,
    Folder,
    collapse_full_days,
    relative_path,
)


class FeedTables(FeedSource):
    """Reads feeds from Parquet tables. A partition exists if at least one row has its values."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        missing_ok: bool = False,
        request_feeds: Sequence[Feed] = REQUEST_FEEDS,
    ):
        super().__init__(spark, missing_ok, request_feeds)
        self.data_dir = data_dir

    def missing_folders(
        self, feed: Feed, partitions: Collection[Folder]
    ) -> set[Folder]:
        existing_paths = {
            path for (path,) in self.present_folders(feed, partitions).collect()
        }
        return {
            partition
            for partition in partitions
            if relative_path(partition) not in existing_paths
        }

    def present_folders(self, feed: Feed, partitions: Collection[Folder]) -> DataFrame:
        existing_df = (
            self._read_around(feed, partitions).select(*feed.levels).distinct()
        )
        return existing_df.select(
            format_partition_path({level: level for level in feed.levels}).alias(
                "folder"
            )
        )

    def _folders(
        self, feed: Feed, day_filter: Callable[[Folder], bool]
    ) -> list[Folder]:
        return [
            tuple(row)
            for row in self._read_all(feed)
            .select(*feed.levels)
            .dropna()
            .distinct()
            .collect()
        ]

    def _read_all(self, feed: Feed) -> DataFrame:
        return self.spark.read.schema(feed.schema).parquet(
            f"{self.data_dir}/{feed.name}.parquet"
        )

    def _read_around(self, feed: Feed, partitions: Collection[Folder]) -> DataFrame:
        """Filter each partition column to its requested min/max range, so predicate pushdown can skip row groups."""
        if not partitions:
            return self._no_rows(feed)
        range_filters = (
            col(level).between(min(values), max(values))
            for level, values in zip(feed.levels, zip(*partitions))
        )
        return self._read_all(feed).filter(reduce(and_, range_filters))

    def _read_folders(self, feed: Feed, partitions: Collection[Folder]) -> DataFrame:
        df = self._read_around(feed, partitions)
        if len(partitions) < 2:
            return df
        requested = [
            lit("/".join(map(str, partition)))
            for partition in sorted(collapse_full_days(partitions))
        ]
        return df.filter(
            concat_ws("/", *DAY_LEVELS).isin(requested)
            | concat_ws("/", *feed.levels).isin(requested)
        )


def read_reload_orders(spark: SparkSession, path: str) -> DataFrame:
    """Read operator requests to reprocess ranges of hours."""
    return spark.read.schema(RELOAD_ORDER_SCHEMA).parquet(path)


def read_reload_orders_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reprocessing requests stored alongside the feed tables in ``data_dir``."""
    return read_reload_orders(spark, f"{data_dir}/reprocess_requests.parquet")
