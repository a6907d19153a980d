"""Hourly rollup of traffic and errors by product and host."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from logweir.functions import http
from logweir.sinks.table import Table, TableSpec

ROLLUP_INPUT_COLUMNS = (
    "product",
    "hostname",
    "client_ip",
    "response_code",
    "response_size",
)

# Partition by day: an hour has only one row per host, too few for its own partition.
ROLLUP_TABLE = TableSpec(
    name="hourly_traffic",
    comment="Traffic and errors per hour, product and host",
    schema="job_id string, product string, hostname string, requests bigint, total_bytes bigint,"
    " distinct_clients bigint, client_errors bigint, server_errors bigint, job_day string",
    partition_by=("job_day",),
)

_DAY_DIGITS = len("yyyyMMdd")


def hourly_traffic(requests: DataFrame) -> DataFrame:
    """Aggregate requests, bytes, distinct clients and errors by ``job_id``, product and host."""
    return requests.groupBy("job_id", "product", "hostname").agg(
        count("*").alias("requests"),
        F.sum(http.bytes_served()).alias("total_bytes"),
        count_distinct("client_ip").alias("distinct_clients"),
        count_if(http.is_client_error()).alias("client_errors"),
        count_if(http.is_server_error()).alias("server_errors"),
    )


def refresh_rollup(
    requests: DataFrame, table: Table, job_ids: Collection[str] | None = None
) -> None:
    """Recompute the rollup from ``requests`` for ``job_ids`` (all hours by default). Other hours are preserved."""

    def build_rollup(df: DataFrame) -> DataFrame:
        return hourly_traffic(df).withColumn(
            "job_day", col("job_id").substr(1, _DAY_DIGITS)
        )

    if job_ids is None:
        table.replace(table.clustered(build_rollup(requests)))
        return
    should_refresh = col("job_id").isin(list(job_ids))
    days = {job_id[:_DAY_DIGITS] for job_id in job_ids}
    unchanged_rows = table.read().filter(col("job_day").isin(days) & ~should_refresh)
    table.replace(
        table.clustered(
            unchanged_rows.unionByName(build_rollup(requests.filter(should_refresh)))
        ),
        [(day,) for day in days],
    )
