"""Test helpers for building small synthetic feeds and inspecting job output."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema

from logweir.periods import hours_from
from logweir.sinks.table import Table
from logweir.sources import FeedTables, LandedFeeds
from logweir.sources.feeds import (
    ALL_FEEDS,
    APACHE_4GH_LOG,
    CACHE_MESSAGES,
    SITE_MESSAGES,
    Feed,
    Folder,
)
from logweir.sources.landed import AVRO_FORMAT, to_avro_schema

LOCAL_TZ = timezone(timedelta(hours=-7))


def local_time(time: str) -> datetime:
    """A local time such as ``2014-11-20 13:05``."""
    return datetime.fromisoformat(time).replace(tzinfo=LOCAL_TZ)


def hours_between(start: str, end: str) -> list[datetime]:
    return hours_from(local_time(start), local_time(end))


def event(time: str, **fields) -> dict:
    """Build a JSON event payload with the given local timestamp."""
    return {
        "event_time_iso8601": local_time(time).isoformat(timespec="milliseconds"),
        **fields,
    }


class FeedBuilder:
    """Accumulates feed rows. Each row is partitioned by its timestamp unless ``folder`` overrides the partition."""

    def __init__(self, root: Path, spark: SparkSession | None = None):
        self.root = root
        self._spark = spark
        self._rows = defaultdict(list)
        self._message_ids = count(1)

    def _add(self, feed: Feed, time: str, folder: Folder | None, row: dict) -> None:
        self._rows[feed.name].append(
            row | dict(zip(feed.levels, folder or feed.folder_for(local_time(time))))
        )

    def log(
        self,
        time: str,
        feed: Feed = APACHE_4GH_LOG,
        folder: Folder | None = None,
        **fields,
    ) -> None:
        defaults = {
            "request_time": f"{local_time(time):%Y-%m-%d %H:%M:%S}",
            "bytes_sent": 100,
            "bytes_received": 10,
        }
        self._add(feed, time, folder, defaults | fields)

    def message(
        self,
        time: str,
        feed: Feed,
        payload: object,
        folder: Folder | None = None,
        message_id: int | None = None,
    ) -> None:
        """Add a message received at ``time``. The payload is serialized to JSON unless it is a string or ``None``."""
        text = (
            payload
            if payload is None or isinstance(payload, str)
            else json.dumps(payload)
        )
        row = {
            "message_id": message_id or next(self._message_ids),
            "received_at": local_time(time),
            "json": text,
        }
        self._add(feed, time, folder, row)

    def cached(self, time: str, folder: Folder | None = None, **fields) -> None:
        self.message(time, CACHE_MESSAGES, event(time, **fields), folder)

    def report(self, time: str, folder: Folder | None = None, **fields) -> None:
        self.message(time, SITE_MESSAGES, event(time, **fields), folder)

    def repeat_last(self, feed: Feed, times: int = 1) -> None:
        self._rows[feed.name] += self._rows[feed.name][-1:] * times

    def _table(self, feed: Feed) -> pa.Table:
        return pa.Table.from_pylist(self._rows[feed.name], to_arrow_schema(feed.schema))

    def write_tables(self) -> str:
        self.root.mkdir(exist_ok=True)
        for feed in ALL_FEEDS:
            pq.write_table(self._table(feed), self.root / f"{feed.name}.parquet")
        return str(self.root)

    def tables(self, missing_ok: bool = True) -> FeedTables:
        """Write the accumulated rows as one Parquet table per feed and return them as a source."""
        return FeedTables(self._spark, self.write_tables(), missing_ok)

    def land(self, missing_ok: bool = True) -> LandedFeeds:
        """Write the rows added since the last call as new files in their partition directories."""
        for feed in ALL_FEEDS:
            root = self.root / feed.name
            rows = self._table(feed)
            root.mkdir(parents=True, exist_ok=True)
            if rows and feed.file_format == "avro":
                writer = (
                    self._spark.createDataFrame(rows)
                    .coalesce(1)
                    .write.partitionBy(*feed.levels)
                )
                writer.save(
                    str(root),
                    AVRO_FORMAT,
                    "append",
                    avroSchema=to_avro_schema(feed.file_schema),
                )
            elif rows:
                pq.write_to_dataset(rows, root, partition_cols=list(feed.levels))
        self._rows.clear()
        return LandedFeeds(self._spark, str(self.root), missing_ok)


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(spark.createDataFrame([], schema).schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def generate_typos(text: str, characters: str) -> list[str]:
    """Return every variant of ``text`` with one character deleted, or one of ``characters`` substituted or appended."""
    return [
        text[:i] + replacement + text[i + 1 :]
        for i in range(len(text) + 1)
        for replacement in ("", *characters)
    ]


def evaluate(
    spark: SparkSession, expression: Column, texts: Sequence[str | None]
) -> list:
    """Evaluate an expression with ``texts`` as the ``text`` column and return the results in input order."""
    df = create_df(spark, enumerate(texts), "position int, text string").select(
        "position", expression.alias("value")
    )
    return df.toArrow().sort_by("position")["value"].to_pylist()


def count_values(df: DataFrame, *expressions: Column | str) -> Counter:
    """Count occurrences of each value of one expression, or each tuple of several. Defaults to all columns."""
    select_exprs = [
        expr(expression) if isinstance(expression, str) else expression
        for expression in expressions
    ]
    columns = [
        column.to_pylist()
        for column in df.select(*select_exprs or ["*"]).toArrow().columns
    ]
    return Counter(columns[0] if len(columns) == 1 else zip(*columns))


def list_data_files(table: Table, partition: str = "") -> set[str]:
    """Return a table's data files, optionally filtered by partition value."""
    return {
        path
        for path in table.read().inputFiles()
        if not partition or f"={partition}/" in path
    }
