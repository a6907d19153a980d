"""Access to the database that holds the jobs' tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from logweir.files import SharedPath
from logweir.scratch import new_scratch_path
from logweir.sinks.ddl import quoted
from logweir.sinks.table import Table, TableSpec
from logweir.sinks.versioned import VersionedTable


class Warehouse:
    """Opens tables in a single database, creating the database and tables as needed.

    If ``location`` is set, each table is external and stored in a subdirectory named after it, so the
    warehouse persists across sessions even without a metastore.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str = "default",
        location: str | None = None,
    ):
        self.spark = spark
        self.database = database
        # Qualify the path, since Spark resolves relative locations against the database directory.
        self.location = location and SharedPath(spark, location).qualified()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """A new, empty warehouse under ``spark.checkpoint.dir``, for a trial run."""
        database = f"logweir_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE DATABASE {database} LOCATION {quoted(new_scratch_path(spark, 'database'))}"
        )
        return cls(spark, database)

    def table(self, spec: TableSpec, name: str | None = None) -> Table:
        """Get or create the partitioned table for ``spec``. ``name`` defaults to ``spec.name``."""
        name = name or spec.name
        return Table(self.spark, f"{self.database}.{name}", spec, self._folder(name))

    def existing_table(self, spec: TableSpec, name: str | None = None) -> Table:
        """Open an input table. Raise if it is missing, so a mistyped name cannot read as empty and wipe a job's output."""
        name = name or spec.name
        if not self.has_table(name):
            raise ValueError(f"there is no table {self.database}.{name}")
        return self.table(spec, name)

    def has_table(self, name: str) -> bool:
        """Return whether the table is in the catalog or has a directory in the warehouse."""
        table_dir = self._folder(name)
        dir_exists = (
            table_dir is not None and SharedPath(self.spark, table_dir).exists()
        )
        return dir_exists or self.spark.catalog.tableExists(f"{self.database}.{name}")

    def versioned_table(
        self, spec: TableSpec, name: str | None = None
    ) -> VersionedTable:
        """Get or create the versioned table for ``spec``. ``name`` defaults to ``spec.name``."""
        name = name or spec.name
        return VersionedTable(
            self.spark, f"{self.database}.{name}", spec, self._folder(name)
        )

    def _folder(self, name: str) -> str | None:
        return f"{self.location}/{name}" if self.location else None
