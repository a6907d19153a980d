"""The final step of every load: overwrite the target partitions and report row counts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, count_if

from logweir.operators.decode import fail_on_rejected, is_rejected
from logweir.sinks.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Load metrics: the number of rows written and the number of unreadable records in the source folders."""

    rows_stored: int
    unreadable_records: int


def run_load(
    table: Table,
    records: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    job_ids: Collection[str] | None,
    strict: bool = False,
    gather: bool = False,
) -> LoadReport:
    """Overwrite the ``job_ids`` partitions with ``transform(records)``, or the whole table if ``job_ids`` is ``None``.

    Counts are collected as observed metrics, so they need no extra pass. With ``strict``, an unreadable record
    fails the job before it commits. With ``gather``, the rows are repartitioned to avoid writing many small files.
    """
    input_metrics = Observation()
    output_metrics = Observation()
    checked = fail_on_rejected(records) if strict else records
    rows = transform(
        checked.observe(input_metrics, count_if(is_rejected()).alias("unreadable"))
    )
    if gather:
        rows = table.clustered(rows)
    partitions = None if job_ids is None else [(job_id,) for job_id in job_ids]
    table.replace(rows.observe(output_metrics, count("*").alias("rows")), partitions)
    report = LoadReport(output_metrics.get["rows"], input_metrics.get["unreadable"])
    log.info(
        "%s: stored %d rows, skipped %d unreadable",
        table.name,
        report.rows_stored,
        report.unreadable_records,
    )
    return report
