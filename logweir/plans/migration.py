"""Migrate a request table from truncated to exact hourly windows without rereading the source feeds.

A truncated window also includes the last minute of the previous hour, so a request from that minute may be stored in
its own hour's partition, the next one, or both. The migration first appends to each partition the copies found only
in the next one, then deletes the rows that precede their partition's hour. Both steps are idempotent, so an
interrupted migration is safe to rerun.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql.functions import coalesce, col, count_if, lit

from logweir.functions.times import hour_label, hour_number, shift_timestamp
from logweir.operators.groups import replicate_rows
from logweir.operators.windows import WindowMode
from logweir.periods import MINUTE, fleet_zone
from logweir.plans.rules import TableRules
from logweir.schemas import ACCESS_LOGS_SCHEMA
from logweir.scratch import materialize
from logweir.sinks.table import Table


def convert_to_exact_hours(table: Table) -> None:
    """Move each request to its event hour's partition, keeping the larger of its counts in that hour and the next.

    Only partitions that gain or lose rows are written. The table's window mode is set to exact as the last step.
    """
    rules = TableRules.of(table)
    event_hour = hour_label(hour_number("event_time"))
    shifted_hour = hour_label(hour_number(shift_timestamp("event_time", MINUTE)))
    is_early = coalesce(col("job_id") != event_hour, lit(False))

    table.recover_partitions()
    boundary_rows = materialize(
        table.read_all().filter(is_early | (event_hour != shifted_hour))
    )
    if invalid_partitions := table.partitions_of(
        boundary_rows.filter(is_early & (col("job_id") != shifted_hour))
    ):
        raise ValueError(
            f"hour {min(invalid_partitions)[0]} of {table.name} holds requests that no whole hour's window takes"
        )

    reassigned_rows = rules.permitted(
        table, boundary_rows.withColumns({"is_early": is_early, "job_id": event_hour})
    )
    missing_count = count_if("is_early") - count_if(~col("is_early"))
    missing_rows = materialize(
        reassigned_rows.groupBy(*ACCESS_LOGS_SCHEMA.names)
        .agg(missing_count.alias("copies"))
        .filter("copies > 0")
    )
    if not missing_rows.isEmpty():
        table.append(table.clustered(replicate_rows(missing_rows, "copies")))
    if partitions_to_rewrite := table.partitions_of(boundary_rows.filter(is_early)):
        table.replace(
            table.read_partitions(partitions_to_rewrite).filter(~is_early),
            partitions_to_rewrite,
        )
    replace(rules, window=WindowMode.EXACT.value, utc_offset=str(fleet_zone())).save(
        table
    )
