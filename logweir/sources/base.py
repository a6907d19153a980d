"""The common interface that jobs use to read feeds."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from logweir.periods import fleet_zone
from logweir.sources.feeds import REQUEST_FEEDS, Feed, Folder, relative_path


class MissingFolderError(FileNotFoundError):
    """Raised when an input directory required by a load has not arrived."""


class FeedSource(ABC):
    """Base class for reading feeds, with partition values exposed as columns.

    ``request_feeds`` are the feeds that populate ``access_logs``; override them to add a feed or change a
    mapping. If ``missing_ok`` is set, a missing partition is treated as empty instead of failing the load.
    """

    def __init__(
        self,
        spark: SparkSession,
        missing_ok: bool = False,
        request_feeds: Sequence[Feed] = REQUEST_FEEDS,
    ):
        self.spark = spark
        self.missing_ok = missing_ok
        self.request_feeds = tuple(request_feeds)

    def read(
        self, feed: Feed, periods: Collection[datetime] | None = None
    ) -> DataFrame:
        """Read the whole feed, or only the partitions for the periods starting at the given local times."""
        if periods is not None:
            self.require_folders(feed, periods)
        return self.read_present(feed, periods)

    def require_folders(self, feed: Feed, periods: Collection[datetime]) -> None:
        """Raise ``MissingFolderError`` if any period's partition is missing, unless ``missing_ok`` is set."""
        if not self.missing_ok:
            missing = sorted(
                self.missing_folders(
                    feed, {feed.folder_for(start) for start in periods}
                )
            )
            if missing:
                suffix = f" and {len(missing) - 1} more" if len(missing) > 1 else ""
                raise MissingFolderError(
                    f"{feed.name} lacks {relative_path(missing[0])}{suffix}"
                )

    def read_present(
        self, feed: Feed, periods: Collection[datetime] | None = None
    ) -> DataFrame:
        """Like ``read``, but skip missing partitions, for jobs that look ahead to data that may not have arrived."""
        if periods is None:
            return self._read_all(feed)
        return self._read_folders(feed, {feed.folder_for(start) for start in periods})

    def read_days(self, feed: Feed, days: Iterable[date] | None = None) -> DataFrame:
        """Read the whole feed, or only the given partition dates."""
        if days is None:
            return self._read_all(feed)
        return self._read_folders(
            feed, {(day.year, day.month, day.day) for day in days}
        )

    def hours_served(
        self, feed: Feed, hour_filter: Callable[[datetime], bool] = lambda hour: True
    ) -> set[datetime]:
        """Return the local hours that match ``hour_filter`` and have a partition. Cost scales with partitions, not hours."""
        tz = fleet_zone()

        def get_matching_hours(partition: Folder) -> list[datetime]:
            return [
                hour
                for hour in feed.hours_served_by(partition, tz)
                if hour_filter(hour)
            ]

        partitions = self._folders(feed, lambda day: bool(get_matching_hours(day)))
        return {
            hour for partition in partitions for hour in get_matching_hours(partition)
        }

    @abstractmethod
    def _folders(
        self, feed: Feed, day_filter: Callable[[Folder], bool]
    ) -> list[Folder]:
        """List existing partitions, including at least all those whose day matches ``day_filter``."""

    @abstractmethod
    def missing_folders(
        self, feed: Feed, partitions: Collection[Folder]
    ) -> set[Folder]:
        """Return the subset of ``partitions`` missing from the feed."""

    @abstractmethod
    def present_folders(self, feed: Feed, partitions: Collection[Folder]) -> DataFrame:
        """Return the relative paths of the given partitions that exist, as column ``folder``. May include other existing ones."""

    @abstractmethod
    def _read_all(self, feed: Feed) -> DataFrame:
        """Read every partition of the feed."""

    @abstractmethod
    def _read_folders(self, feed: Feed, partitions: Collection[Folder]) -> DataFrame:
        """Read the given partitions, skipping any that do not exist."""

    def _no_rows(self, feed: Feed) -> DataFrame:
        return self.spark.createDataFrame([], feed.schema).limit(0)
