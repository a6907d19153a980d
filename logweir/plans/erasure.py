"""Permanently erase accounts from a table. The erasure list is stored in the table's folder and enforced by loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from logweir.files import SharedPath
from logweir.sinks.table import Table


def erase_accounts(
    table: Table, accounts: DataFrame, column: str = "account_id"
) -> int:
    """Delete rows whose ``column`` matches an ``account_id`` in ``accounts``. Return the number of affected partitions.

    Accounts are added to the erasure list first, so the next run completes an interrupted one regardless of its input.
    A scan of ``column`` alone finds the partitions to rewrite. Rows without an account are always kept.
    """
    account_ids = accounts.select(col("account_id").cast("string")).dropna().distinct()
    new_account_ids = exclude_erased_accounts(table, account_ids, "account_id")
    if not new_account_ids.isEmpty():
        new_account_ids.write.mode("append").parquet(_erasure_list_path(table))
    return enforce_erasure(table, column)


def enforce_erasure(table: Table, column: str = "account_id") -> int:
    """Delete all rows for accounts on the table's erasure list. Return the number of affected partitions."""
    if (erased_accounts := _read_erased_accounts(table, column)) is None:
        return 0
    table.recover_partitions()
    affected_partitions = table.partitions_of(
        table.read_all().join(erased_accounts, column, "left_semi")
    )
    if affected_partitions:
        table.replace(
            table.clustered(
                table.read_partitions(affected_partitions).join(
                    erased_accounts, column, "left_anti"
                )
            ),
            affected_partitions,
        )
    return len(affected_partitions)


def exclude_erased_accounts(table: Table, df: DataFrame, column: str) -> DataFrame:
    """Filter out rows whose ``column`` matches an account on the table's erasure list."""
    erased_accounts = _read_erased_accounts(table, column)
    return (
        df if erased_accounts is None else df.join(erased_accounts, column, "left_anti")
    )


def _erasure_list_path(table: Table) -> str:
    return f"{table.location}/_erased/accounts"


def _read_erased_accounts(table: Table, column: str) -> DataFrame | None:
    if not SharedPath(table.spark, _erasure_list_path(table)).exists():
        return None
    return (
        table.spark.read.schema("account_id string")
        .parquet(_erasure_list_path(table))
        .toDF(column)
    )
