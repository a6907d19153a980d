"""Raw feeds in the landing zone: daily Parquet and hourly Avro partitions under one root per feed."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from logweir.files import SharedPath
from logweir.session import many_files_settings, temporary_settings
from logweir.sources.base import FeedSource, MissingFolderError
from logweir.sources.feeds import (
    ALL_FEEDS,
    HOUR_LEVELS,
    REQUEST_FEEDS,
    Feed,
    Folder,
    collapse_full_days,
    relative_path,
)

# Spark's built-in Avro source. The short name "avro" resolves only if the connector jar is also deployed.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

_AVRO_TYPES = {"string": "string", "int": "int", "bigint": "long"}
# By default, Spark ignores files more than a week older than the newest file it has seen (maxFileAge).
_UNLIMITED_FILE_AGE = timedelta(days=36500)


def to_avro_schema(schema: StructType, record_name: str = "LogEntry") -> str:
    """Convert a flat schema to an Avro record schema. Fields have no defaults, so a file missing one cannot be read."""
    fields = []
    for field in schema:
        avro_type = _AVRO_TYPES[field.dataType.simpleString()]
        fields.append(
            {
                "name": field.name,
                "type": [avro_type, "null"] if field.nullable else avro_type,
            }
        )
    return json.dumps({"type": "record", "name": record_name, "fields": fields})


def _list_subfolders(root: SharedPath, parent: Folder) -> list[Folder]:
    pattern = f"{HOUR_LEVELS[len(parent)]}=(0|[1-9][0-9]*)"
    matches = (
        re.fullmatch(pattern, name) for name in root.names_in(relative_path(parent))
    )
    return [(*parent, int(match[1])) for match in matches if match]


class LandedFeeds(FeedSource):
    """Reads feed partitions by path, so a load never lists the rest of a feed's history."""

    def __init__(
        self,
        spark: SparkSession,
        roots: str | Mapping[str, str],
        missing_ok: bool = False,
        request_feeds: Sequence[Feed] = REQUEST_FEEDS,
        files_stay: timedelta | None = None,
    ):
        """``roots`` maps feed names to directories, or is a single directory with a subdirectory named after each feed.

        A stream lists its entire root on every micro-batch and tracks every file. To bound both costs, use a landing
        directory whose files expire, and set ``files_stay`` to its retention period, measured from arrival, not partition date.
        """
        super().__init__(spark, missing_ok, request_feeds)
        self.files_stay = files_stay or _UNLIMITED_FILE_AGE
        if isinstance(roots, str):
            roots = {
                feed.name: f"{roots.rstrip('/')}/{feed.name}"
                for feed in (*ALL_FEEDS, *request_feeds)
            }
        self.roots = dict(roots)

    def _root(self, feed: Feed) -> str:
        if feed.name not in self.roots:
            raise ValueError(f"no root folder was given for {feed.name}")
        return self.roots[feed.name]

    def missing_folders(
        self, feed: Feed, partitions: Collection[Folder]
    ) -> set[Folder]:
        root = SharedPath(self.spark, self._root(feed))
        parents = {partition[:-1] for partition in partitions}
        return set(partitions).difference(
            *(_list_subfolders(root, parent) for parent in parents)
        )

    def present_folders(self, feed: Feed, partitions: Collection[Folder]) -> DataFrame:
        existing = set(partitions) - self.missing_folders(feed, partitions)
        return self.spark.createDataFrame(
            [(relative_path(partition),) for partition in existing], "folder string"
        )

    def _folders(
        self, feed: Feed, day_filter: Callable[[Folder], bool]
    ) -> list[Folder]:
        root = SharedPath(self.spark, self._root(feed))
        partitions = [()]
        for level in feed.levels:
            parents = filter(day_filter, partitions) if level == "hour" else partitions
            partitions = [
                partition
                for parent in parents
                for partition in _list_subfolders(root, parent)
            ]
        return partitions

    def _present_paths(self, feed: Feed, partitions: Collection[Folder]) -> list[str]:
        requested = collapse_full_days(partitions)
        return [
            relative_path(partition)
            for partition in sorted(requested - self.missing_folders(feed, requested))
        ]

    def _read_all(self, feed: Feed) -> DataFrame:
        root = self._root(feed)
        if SharedPath(self.spark, root).exists():
            return self._load(feed, [root])
        if self.missing_ok:
            return self._no_rows(feed)
        raise MissingFolderError(f"{feed.name} lacks its root {root}")

    def _read_folders(self, feed: Feed, partitions: Collection[Folder]) -> DataFrame:
        paths = [
            f"{self._root(feed)}/{path}"
            for path in self._present_paths(feed, partitions)
        ]
        return self._load(feed, paths) if paths else self._no_rows(feed)

    def _load(self, feed: Feed, paths: list[str]) -> DataFrame:
        with temporary_settings(self.spark, many_files_settings(self.spark)):
            return (
                self._declare(self.spark.read, feed)
                .option("basePath", self._root(feed))
                .load(paths)
            )

    def stream(self, feed: Feed, max_files: int | None = None) -> DataFrame:
        """Stream files as they land under the feed root, including late arrivals, up to ``max_files`` per micro-batch."""
        reader = self._declare(self.spark.readStream, feed).option(
            "maxFileAge", f"{self.files_stay.days + 1}d"
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.load(self._root(feed))

    def _declare(
        self, reader: DataFrameReader | DataStreamReader, feed: Feed
    ) -> DataFrameReader | DataStreamReader:
        if feed.file_format == "avro":
            reader = reader.format(AVRO_FORMAT).option(
                "avroSchema", to_avro_schema(feed.file_schema)
            )
        else:
            reader = reader.format(feed.file_format)
        return reader.schema(feed.schema).option("ignoreCorruptFiles", False)
