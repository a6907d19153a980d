"""Write streams to catalog tables with exactly-once semantics.

The streams store their state in the target tables rather than Spark's state store, so they need no watermark. Late
rows are never dropped, and each micro-batch reads and writes only the partitions its rows belong to.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructField, StructType

from logweir.files import SharedPath
from logweir.functions.times import to_millis, offset_millis
from logweir.schemas import LONG
from logweir.session import many_files_settings, temporary_settings
from logweir.sinks.table import TOMBSTONE_COLUMN, Table, TableSpec


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint and trigger settings for a stream. The ``checkpoint`` directory must be on shared storage."""

    checkpoint: str
    # Trigger interval. If unset, the stream processes the available files and stops.
    every: timedelta | None = None

    def start(
        self,
        rows: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
        *tables: Table,
    ) -> StreamingQuery:
        """Pass each micro-batch of ``rows`` and its batch ID to ``write_batch``, which writes to ``tables``.

        Without a trigger interval, this blocks until the available files have been processed.
        """
        for table in tables:
            self._claim(table)
        writer = rows.writeStream.foreachBatch(write_batch).option(
            "checkpointLocation", self.checkpoint
        )
        with temporary_settings(
            rows.sparkSession, many_files_settings(rows.sparkSession)
        ):
            if self.every:
                return writer.trigger(
                    processingTime=format_interval(self.every)
                ).start()
            query = writer.trigger(availableNow=True).start()
            query.awaitTermination()
        return query

    def _claim(self, table: Table) -> None:
        """Bind the table to its first checkpoint and reject any other, which would reprocess every file."""
        checkpoint = SharedPath(table.spark, self.checkpoint)
        bound_checkpoint = table.read_note("stream").get("checkpoint")
        if bound_checkpoint is None:
            if table.partitions():
                raise ValueError(
                    f"{table.name} holds rows already, which a new stream would store again"
                )
            checkpoint.make_folder()
            table.save_note("stream", {"checkpoint": checkpoint.qualified()})
        elif bound_checkpoint == checkpoint.qualified() and checkpoint.exists():
            table.recover_partitions()
        else:
            raise ValueError(
                f"{table.name} can only be continued from the checkpoint that was at {bound_checkpoint}"
            )


def append_once(table: Table, rows: DataFrame, batch_id: int) -> bool:
    """Append a batch idempotently and return whether this call resumed an interrupted attempt.

    Files are written to a staging directory, marked complete, then moved into the table. A replay moves any that remain.
    """
    staged = table.read_note("staged")
    if staged.get("batch_id") == batch_id:
        table.adopt_files(staged["folder"])
        return True
    with SharedPath(table.spark, table.location).new_subfolder(
        "_batch", keep_on_error=True
    ) as staging_dir:
        table.write_files(rows, staging_dir)
        table.save_note("staged", {"batch_id": batch_id, "folder": staging_dir})
        table.adopt_files(staging_dir)
    return False


def apply_changes_idempotently(
    table: Table,
    keys: Sequence[str],
    batch_id: int,
    compute_changes: Callable[[], DataFrame],
) -> DataFrame:
    """Apply and return a batch's changes, which ``compute_changes`` produces in the format ``Table.apply`` expects.

    Changes may depend on the table's current contents (e.g. running totals), so they are saved to a journal first.
    A replay applies the journaled changes instead of recomputing them.
    """
    fields = [
        *table.spec.fields(),
        StructField(TOMBSTONE_COLUMN, BooleanType()),
        StructField("batch_id", LONG),
    ]
    comment = "The changes of a stream's last batch"
    spec = TableSpec(
        name="journal",
        comment=comment,
        schema=StructType(fields),
        partition_by=("batch_id",),
    )
    journal = table.companion(spec)
    batch_partition = (str(batch_id),)
    if batch_partition not in journal.partitions():
        journal.replace(compute_changes().withColumn("batch_id", lit(batch_id)))
    changes_df = journal.read_partitions([batch_partition]).drop("batch_id")
    table.apply(changes_df, keys)
    return changes_df


def format_interval(duration: timedelta) -> str:
    """Format a duration as a Structured Streaming interval string."""
    return f"{to_millis(duration)} milliseconds"


def local_time_window(duration: timedelta, slide: timedelta) -> Column:
    """Return ``event_time`` windows aligned to multiples of ``slide`` in local time."""
    start_offset = timedelta(milliseconds=-offset_millis() % to_millis(slide))
    return window(
        "event_time",
        format_interval(duration),
        format_interval(slide),
        format_interval(start_offset),
    )
