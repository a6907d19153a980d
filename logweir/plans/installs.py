"""Tables that track each blog install over time: its current state and its version history (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnull, lit, when
from pyspark.sql.types import ArrayType, StructField, StructType

from logweir.functions.times import day_label, hour_number, local_date
from logweir.operators.columns import union_all
from logweir.operators.ordered import run_length_encode
from logweir.operators.site_reports import current_installs, get_latest_reports
from logweir.schemas import LONG, SITE_REPORT_SCHEMA, TEXT, TIME
from logweir.scratch import materialize
from logweir.sinks.table import TOMBSTONE_COLUMN, Table, TableSpec
from logweir.sinks.versioned import VersionedTable

# A change in any of these columns starts a new period in the version history.
TRACKED_COLUMNS = ("version", "theme", "database_host")

CURRENT_INSTALLS_TABLE = TableSpec(
    name="current_installs",
    comment="The latest report of each blog install",
    schema=StructType(
        [
            StructField("message_id", LONG),
            *SITE_REPORT_SCHEMA,
            StructField("plugins", ArrayType(TEXT)),
            StructField("first_seen", TIME),
        ]
    ),
)

VERSION_OBSERVATIONS_TABLE = TableSpec(
    name="version_sightings",
    comment="The tracked values of every site report, from which the version history is corrected",
    schema="url string, event_time timestamp, message_id bigint, version string, theme string, database_host string,"
    " report_day date",
    partition_by=("report_day",),
)

VERSION_HISTORY_TABLE = TableSpec(
    name="version_history",
    comment="Periods in which a blog install kept its version, theme and database host, by their end",
    schema="url string, valid_from timestamp, valid_to timestamp, version string, theme string, database_host string,"
    " reports bigint, last_report timestamp, end_day string",
    partition_by=("end_day",),
)

# Sentinel ``end_day`` for open (current) periods. Only open periods have a ``last_report``.
_OPEN = "open"


def upsert_installs(table: VersionedTable, reports: DataFrame) -> None:
    """Upsert site reports into the current installs table.

    Keeps the latest report and the earliest ``first_seen``, so batches can arrive out of order or be replayed.
    """
    candidates = union_all([table.read(), current_installs(reports)])
    table.replace(
        get_latest_reports(candidates, ["url"], first_seen=F.min("first_seen"))
    )


def _deduplicate_observations(reports: DataFrame) -> DataFrame:
    """Return one row of tracked columns per install and event time, keeping the latest message."""
    observations = reports.filter("url IS NOT NULL").select(
        "url", "event_time", "message_id", *TRACKED_COLUMNS
    )
    return get_latest_reports(observations, ["url", "event_time"])


def _build_history_rows(segments: DataFrame, installs: DataFrame) -> DataFrame:
    """Collapse consecutive segments with the same tracked values into history rows.

    Each segment starts at ``event_time`` and has a ``reports`` count. ``installs`` provides ``last_report``.
    """
    runs = run_length_encode(
        segments,
        "url",
        "event_time",
        hour_number("event_time"),
        TRACKED_COLUMNS,
        col("reports"),
    )
    periods = runs.withColumnsRenamed(
        {"run_start": "valid_from", "next_start": "valid_to", "run_length": "reports"}
    )
    return periods.join(installs.select("url", "last_report"), "url").withColumns(
        {
            "last_report": when(isnull("valid_to"), col("last_report")),
            "end_day": coalesce(day_label(local_date("valid_to")), lit(_OPEN)),
        }
    )


def _new_observations(observations: Table, reports: DataFrame) -> DataFrame:
    """Return the observations in ``reports`` that are not stored yet or that supersede an earlier message."""
    batch = materialize(
        _deduplicate_observations(reports).withColumn(
            "report_day", local_date("event_time")
        )
    )
    stored = observations.read_partitions(observations.partitions_of(batch))
    seen = stored.select("url", "event_time", col("message_id").alias("seen_in"))
    return (
        batch.join(seen, ["url", "event_time"], "left")
        .filter("coalesce(message_id > seen_in, true)")
        .drop("seen_in")
    )


def _diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the symmetric difference of the inputs, marking rows found only in ``old`` as tombstones."""
    signed = union_all(
        [old.withColumn("sign", lit(-1)), new.withColumn("sign", lit(1))]
    )
    net_counts = signed.groupBy(*old.columns).agg(F.sum("sign").alias("sign"))
    return net_counts.filter("sign != 0").withColumn(TOMBSTONE_COLUMN, col("sign") < 0)


def update_version_history(
    history: Table, observations: Table, reports: DataFrame
) -> None:
    """Merge a batch of site reports into the version history.

    A period is a maximal run of an install's consecutive reports with the same ``TRACKED_COLUMNS`` values.

    In-order reports only need the install's open period. A late-arriving report can split a period, which cannot be
    done from the history alone, so that install is recomputed from ``observations``. Observations are written last:
    an interrupted batch is treated as late on retry, and rerunning a completed batch is a no-op.
    """
    incoming = materialize(_new_observations(observations, reports))
    if incoming.isEmpty():
        return
    open_periods = history.read_partitions([(_OPEN,)])
    installs = materialize(
        incoming.groupBy("url")
        .agg(F.min("event_time").alias("earliest"), F.max("event_time").alias("latest"))
        .join(open_periods.select("url", "last_report"), "url", "left")
        .withColumn(
            "is_late", coalesce(col("earliest") <= col("last_report"), lit(False))
        )
        .withColumn("last_report", greatest("latest", "last_report"))
    )
    periods_to_extend = open_periods.join(
        installs.filter("NOT is_late"), "url", "left_semi"
    )
    old_periods = periods_to_extend
    events = incoming
    late_installs = installs.filter("is_late")
    if not late_installs.isEmpty():
        old_periods = periods_to_extend.union(
            history.read().join(late_installs, "url", "left_semi")
        )
        events = _deduplicate_observations(
            union_all(
                [incoming, observations.read().join(late_installs, "url", "left_semi")]
            )
        )

    segments = [
        events.withColumn("reports", lit(1)),
        periods_to_extend.withColumnRenamed("valid_from", "event_time"),
    ]
    history.apply(
        materialize(
            _diff_rows(old_periods, _build_history_rows(union_all(segments), installs))
        ),
        ["url", "valid_from"],
    )
    observations.upsert(incoming, ["url", "event_time"])
