"""Partitioned catalog tables with safe, idempotent partition overwrites."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    from_json,
    lit,
    struct,
)
from pyspark.sql.types import StructField, StructType

from logweir.files import SharedPath
from logweir.operators.groups import null_safe_join
from logweir.scratch import materialize
from logweir.session import SKEW_JOIN_SETTINGS, many_files_settings, temporary_settings
from logweir.sinks.ddl import quoted

# Partition values as strings, in partition column order.
Partition = tuple[str, ...]

# Boolean column that flags deletes in a change set.
TOMBSTONE_COLUMN = "withdrawn"

# Cap the file size and shrink the ORC buffers. ORC allocates two compression buffers for each of a file's many
# streams, which at the default buffer size costs tens of megabytes per file, however small the file is.
_WRITE_OPTIONS = {"maxRecordsPerFile": "5000000", "orc.compress.size": "32768"}


class SchemaMismatchError(ValueError):
    """Raised when an existing table's columns or partitioning differ from its spec."""


@dataclass(frozen=True, kw_only=True)
class TableSpec:
    """A table definition. Partition columns must come last in ``schema``."""

    name: str
    comment: str
    schema: StructType | str
    partition_by: tuple[str, ...] = ()
    file_format: str = "orc"
    options: Mapping[str, str] = field(default_factory=dict)

    def fields(self) -> list[StructField]:
        """Return the fields of ``schema``, which may be a ``StructType`` or a DDL string."""
        return list(
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    def file_options(self) -> dict[str, str]:
        """Return the default write options merged with this table's overrides."""
        return {**_WRITE_OPTIONS, **self.options}


class Table:
    """A catalog table that is created if missing and otherwise validated against its spec.

    Writes are staged and committed only when the job succeeds, so a failed job leaves the table
    unchanged. Empty partitions are never kept, so the partition list shows what has been loaded.

    If ``location`` is set, the table is external and recovers any existing partitions. This lets a
    session without a persistent metastore reuse a table written by an earlier session.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        spec: TableSpec,
        location: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.spec = spec
        self._fields = spec.fields()
        self._external_location = location
        self.columns = [column.name for column in self._fields]
        if spark.catalog.tableExists(name):
            self._verify()
        else:
            self._create(location)

    def _create(self, location: str | None) -> None:
        columns_ddl = ", ".join(
            f"`{column.name}` {column.dataType.simpleString()}"
            + (
                f" COMMENT {quoted(column.metadata['comment'])}"
                if "comment" in column.metadata
                else ""
            )
            for column in self._fields
        )
        options = {"partitionOverwriteMode": "dynamic", **self.spec.file_options()}
        if location:
            SharedPath(self.spark, location).make_folder()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING {self.spec.file_format}"
            f" OPTIONS ({', '.join(f'{quoted(key)} {quoted(value)}' for key, value in options.items())})"
            f" PARTITIONED BY ({', '.join(self.spec.partition_by)}) COMMENT {quoted(self.spec.comment)}"
            + (f" LOCATION {quoted(location)}" if location else "")
        )
        if location:
            self.recover_partitions()

    def _verify(self) -> None:
        actual = [
            (c.name, c.dataType, c.isPartition)
            for c in self.spark.catalog.listColumns(self.name)
        ]
        expected = [
            (c.name, c.dataType.simpleString(), c.name in self.spec.partition_by)
            for c in self._fields
        ]
        if actual != expected:
            raise SchemaMismatchError(
                f"{self.name} has (column, type, partitioned) {actual}, expected {expected}"
            )

    def _in_order(self, df: DataFrame) -> DataFrame:
        return df if df.columns == self.columns else df.select(*self.columns)

    @cached_property
    def location(self) -> str:
        """The table's storage directory."""
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        return next(value for name, value, _ in reversed(details) if name == "Location")

    def read_note(self, key: str) -> dict:
        """Return the metadata last saved under ``key`` by ``save_note``, or an empty dict."""
        sidecar_path = self._note(key)
        return json.loads(sidecar_path.read_text()) if sidecar_path.exists() else {}

    def save_note(self, key: str, metadata: Mapping) -> None:
        """Write a JSON sidecar file to the table directory. Unlike a table property, it persists without a metastore."""
        self._note(key).write_text(json.dumps(metadata, indent=2) + "\n")

    def _note(self, key: str) -> SharedPath:
        # Table readers ignore files whose names start with an underscore.
        return SharedPath(self.spark, f"{self.location}/_{key}.json")

    def companion(self, spec: TableSpec) -> Table:
        """Get or create an auxiliary table named ``<table>_<spec.name>``, stored next to this one."""
        location = self._external_location and f"{self._external_location}_{spec.name}"
        return Table(self.spark, f"{self.name}_{spec.name}", spec, location)

    def read(self) -> DataFrame:
        """Read the committed rows. Files are listed only for the partitions that remain after pruning."""
        return self.spark.table(self.name)

    def read_all(self) -> DataFrame:
        """Read the committed rows for a full scan, eagerly listing all partitions with one task per core."""
        df = self.read()
        with temporary_settings(self.spark, many_files_settings(self.spark)):
            df.isEmpty()
        return df

    def partitions(self) -> set[Partition]:
        """Return the committed partitions, using only catalog metadata."""
        paths = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {_parse_partition_path(path) for (path,) in paths}

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the committed rows of the given partitions without listing any others."""
        requested = from_json(lit(json.dumps(list(partitions))), "array<array<string>>")
        return self.read().filter(array_contains(requested, self._partition_values()))

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``df``."""
        return {
            tuple(values)
            for (values,) in df.select(self._partition_values()).distinct().collect()
        }

    def _partition_values(self) -> Column:
        return array(*(col(name).cast("string") for name in self.spec.partition_by))

    def recover_partitions(self) -> None:
        """Register partitions found in storage with the catalog, e.g. after a crash at the very end of a write."""
        self.spark.catalog.recoverPartitions(self.name)

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid small files. Skewed partitions are split across tasks."""
        return self._in_order(df).hint("rebalance", *self.spec.partition_by)

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        # A table created elsewhere lacks this table option, and Spark's default static mode would truncate it.
        dynamic_overwrite_settings = {
            "spark.sql.sources.partitionOverwriteMode": "dynamic"
        }
        settings = (
            dynamic_overwrite_settings
            | many_files_settings(self.spark)
            | SKEW_JOIN_SETTINGS
        )
        with temporary_settings(df.sparkSession, settings):
            self._in_order(df).write.insertInto(self.name, overwrite=overwrite)
        # Streaming micro-batches use a separate session, so their writes do not refresh this session's cache.
        self.spark.catalog.refreshTable(self.name)

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files."""
        self._insert(df, overwrite=False)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._insert(df, overwrite=True)

    def write_files(self, df: DataFrame, staging_dir: str) -> None:
        """Stage ``df`` in the table's layout for ``adopt_files``. ``staging_dir`` must be on the same file system."""
        writer = (
            self._in_order(df)
            .write.partitionBy(*self.spec.partition_by)
            .options(**self.spec.file_options())
        )
        writer.save(staging_dir, self.spec.file_format, "append")

    def adopt_files(self, staging_dir: str) -> None:
        """Move any remaining files staged by ``write_files`` into the table."""
        staging_root, paths = SharedPath(self.spark, staging_dir), [""]
        for level in self.spec.partition_by:
            paths = [
                f"{path}{name}/"
                for path in paths
                for name in staging_root.names_in(path)
                if name.startswith(level)
            ]
        if paths:
            clauses = " ".join(
                self._partition_clause(_parse_partition_path(path)) for path in paths
            )
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")
            table_root = SharedPath(self.spark, self.location)
            for file in [
                path + name for path in paths for name in staging_root.names_in(path)
            ]:
                staging_root.move_child(file, table_root)
            self.spark.catalog.refreshTable(self.name)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing existing rows that match on ``keys``. Only partitions in ``df`` are rewritten."""
        self.apply(materialize(df).withColumn(TOMBSTONE_COLUMN, lit(False)), keys)

    def apply(self, changes_df: DataFrame, keys: Sequence[str]) -> None:
        """Merge a materialized change set: delete rows matching on ``keys``, then insert the non-tombstone rows.

        Only partitions present in the change set are scanned. The operation is idempotent.
        """
        if affected_partitions := self.partitions_of(changes_df):
            unchanged_df = null_safe_join(
                self.read_partitions(affected_partitions), changes_df, keys, "left_anti"
            )
            self.replace(
                self.clustered(
                    unchanged_df.union(
                        self._in_order(changes_df.filter(~col(TOMBSTONE_COLUMN)))
                    )
                ),
                affected_partitions,
            )

    def replace(
        self, df: DataFrame, partitions: Iterable[Partition] | None = None
    ) -> None:
        """Replace the given partitions, or the whole table, with ``df``, dropping any that receive no rows."""
        stale_partitions = (
            self.partitions()
            if partitions is None
            else self.partitions().intersection(partitions)
        )
        if not stale_partitions:
            self.overwrite(df)
            return
        observation = Observation()
        partition = struct(
            *(col(name).cast("string") for name in self.spec.partition_by)
        )
        self.overwrite(
            df.observe(observation, collect_set(partition).alias("partitions"))
        )
        self.drop_partitions(
            stale_partitions
            - {tuple(values) for values in observation.get["partitions"]}
        )

    def drop_partitions(self, partitions: Collection[Partition]) -> None:
        """Drop the given partitions and delete their data."""
        if not partitions:
            return
        clauses = [
            self._partition_clause(partition) for partition in sorted(partitions)
        ]
        if self.spark.catalog.getTable(self.name).tableType == "EXTERNAL":
            # Truncate first: an external table keeps a dropped partition's data, which partition recovery would restore.
            nulls = ", ".join(
                "NULL" for name in self.columns if name not in self.spec.partition_by
            )
            for clause in clauses:
                self.spark.sql(
                    f"INSERT OVERWRITE {self.name} {clause} SELECT {nulls} LIMIT 0"
                )
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(clauses)}")

    def _partition_clause(self, partition: Partition) -> str:
        values = ", ".join(
            f"{name} = {quoted(value)}"
            for name, value in zip(self.spec.partition_by, partition)
        )
        return f"PARTITION ({values})"


def _parse_partition_path(path: str) -> Partition:
    return tuple(
        unquote(level.partition("=")[2]) for level in path.strip("/").split("/")
    )
