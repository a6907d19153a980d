"""Versioned tables whose entire contents are replaced atomically."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from logweir.schemas import LONG
from logweir.sinks.table import Table, TableSpec


class VersionedTable:
    """A view over the latest partition of ``<name>_versions``.

    Each version is written to a new partition, and the view is repointed only after the commit. A new version
    can therefore be derived from the previous one, which stays readable if the job fails at any point.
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
        schema = StructType([*spec.fields(), StructField("table_version", LONG)])
        self.columns = schema.names[:-1]
        self._versions = Table(
            spark,
            f"{name}_versions",
            replace(spec, schema=schema, partition_by=("table_version",)),
            location,
        )
        self._publish(max(self._stored_versions(), default=0))

    def _stored_versions(self) -> set[int]:
        return {int(version) for (version,) in self._versions.partitions()}

    def _publish(self, version: int) -> None:
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} AS"
            f" SELECT {', '.join(self.columns)} FROM {self._versions.name} WHERE table_version = {version}"
        )

    def read(self) -> DataFrame:
        """Read the current version."""
        return self.spark.table(self.name)

    def replace(self, df: DataFrame) -> None:
        """Publish ``df`` as a new version. The previous one is retained until the next call for in-flight readers."""
        existing_versions = self._stored_versions()
        previous_version = max(existing_versions, default=0)
        self._versions.overwrite(
            df.withColumn("table_version", lit(previous_version + 1))
        )
        self._publish(previous_version + 1)
        # An empty version creates no partition. Drop the previous one then, or it would later be mistaken for the latest.
        retained_versions = (
            {previous_version}
            if previous_version + 1 in self._stored_versions()
            else set()
        )
        self._versions.drop_partitions(
            {(str(version),) for version in existing_versions - retained_versions}
        )
