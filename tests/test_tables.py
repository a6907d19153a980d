"""Tests for partitioned tables, versioned tables and scratch space."""

from __future__ import annotations

from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from logweir.files import SharedPath
from logweir.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize_as_table,
    get_checkpoint_dir,
    working_tables,
)
from logweir.sinks.table import SchemaMismatchError, TableSpec
from logweir.sinks.warehouse import Warehouse
from tests.building import list_data_files, create_df, count_values

SPEC = TableSpec(
    name="items",
    comment="Items",
    schema="id int, value string, part string",
    partition_by=("part",),
)
UNPARTITIONED_SPEC = replace(SPEC, partition_by=())


@pytest.fixture
def items(spark):
    return lambda *rows: create_df(spark, rows, SPEC.schema)


def inject_failure(df):
    return df.repartition(2).selectExpr(
        "id", "if(id = 2, raise_error('stopped'), value) AS value", "part"
    )


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Open the same location under a fresh database, simulating a new session without a metastore."""
    return Warehouse(
        warehouse.spark, Warehouse.scratch(warehouse.spark).database, warehouse.location
    )


@pytest.fixture
def external(spark, warehouse, tmp_path):
    return Warehouse(spark, warehouse.database, str(tmp_path))


def test_replace_drops_empty_target_partitions_and_preserves_others(warehouse, items):
    table = warehouse.table(SPEC)
    table.append(items((1, "old", "01"), (2, "old", "a/b=c"), (3, "old", "03")))
    untouched_files = list_data_files(table, "03")
    table.replace(items((4, "new", "01")), [("01",), ("a/b=c",)])
    assert count_values(table.read()) == {(4, "new", "01"): 1, (3, "old", "03"): 1}
    assert table.partitions() == {("01",), ("03",)}
    assert list_data_files(table, "03") == untouched_files

    table.replace(table.clustered(items()))
    assert table.partitions() == set()


def test_overwrite_preserves_other_partitions_of_preexisting_table(
    spark, warehouse, items
):
    spark.sql(
        f"CREATE TABLE {warehouse.database}.items ({SPEC.schema}) USING orc PARTITIONED BY (part)"
    )
    table = warehouse.table(SPEC)
    table.append(items((1, "old", "01"), (2, "old", "02")))
    table.overwrite(items((3, "new", "01")))
    assert count_values(table.read(), "id") == {2: 1, 3: 1}
    assert (
        spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    )


@pytest.mark.parametrize(
    "columns",
    [
        "(id bigint, value string, part string) USING orc PARTITIONED BY (part)",
        f"({SPEC.schema}) USING orc",
    ],
)
def test_mismatched_schema_or_partitioning_is_rejected(spark, warehouse, columns):
    spark.sql(f"CREATE TABLE {warehouse.database}.items {columns}")
    with pytest.raises(SchemaMismatchError):
        warehouse.table(SPEC)


def test_failed_write_leaves_table_unchanged(warehouse, items):
    table = warehouse.table(SPEC)
    table.append(items((1, "old", "01")))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(inject_failure(items((1, "new", "01"), (2, "new", "02"))))
    assert count_values(table.read()) == {(1, "old", "01"): 1}
    assert table.partitions() == {("01",)}


def test_upsert_replaces_rows_by_key(warehouse, items):
    table = warehouse.table(SPEC)
    table.append(items((1, "old", "01"), (2, "old", "01"), (3, "old", "02")))
    untouched_files = list_data_files(table, "02")
    for _ in range(2):
        table.upsert(items((2, "new", "01"), (4, "new", "03")), ["id"])
    assert count_values(table.read(), "id", "value") == {
        (1, "old"): 1,
        (2, "new"): 1,
        (3, "old"): 1,
        (4, "new"): 1,
    }
    assert list_data_files(table, "02") == untouched_files


def test_reopened_external_table_excludes_dropped_partitions(external, items):
    with pytest.raises(ValueError, match="there is no table"):
        external.existing_table(SPEC)
    table = external.table(SPEC)
    table.append(items((1, "kept", "01"), (2, "dropped", "02")))
    table.drop_partitions({("02",)})
    reopened_table = reopen_warehouse(external).existing_table(SPEC)
    assert count_values(reopened_table.read()) == {(1, "kept", "01"): 1}
    assert reopened_table.partitions() == {("01",)}


def test_versioned_table_replace_is_atomic(external, items):
    table = external.versioned_table(UNPARTITIONED_SPEC)
    assert table.read().isEmpty()
    table.replace(items((1, "first", "-")))
    table.replace(table.read().union(items((2, "second", "-"))))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(inject_failure(table.read()))
    assert (
        count_values(table.read(), "id")
        == count_values(
            reopen_warehouse(external).versioned_table(UNPARTITIONED_SPEC).read(), "id"
        )
        == {1: 1, 2: 1}
    )

    table.replace(items())
    assert table.read().isEmpty()
    assert (
        reopen_warehouse(external).versioned_table(UNPARTITIONED_SPEC).read().isEmpty()
    )


def test_intermediate_results_are_stored_in_checkpoint_dir(spark, items):
    files = materialize_as_table(items((1, "x", "01"))).inputFiles()
    assert files
    assert all(
        spark.conf.get(CHECKPOINT_DIR_KEY) in path
        for path in [*files, spark.sparkContext.getCheckpointDir()]
    )


def test_working_tables_deletes_only_its_own_files_on_exit(spark, items):
    with working_tables(spark) as materialize:
        temp_df = materialize(items((1, "x", "01")))
        temp_files = temp_df.inputFiles()
        retained_df = materialize_as_table(temp_df)
    assert temp_files and not any(
        SharedPath(spark, path).exists() for path in temp_files
    )
    assert retained_df.count() == 1


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(cluster_session)
