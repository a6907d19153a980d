"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from logweir.files import SharedPath
from logweir.session import SKEW_JOIN_SETTINGS, temporary_settings

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Upstream shuffle files are no longer needed once a result is written to shared storage.
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="logweir-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/logweir-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to avoid recomputation when several branches of a plan read it."""
    get_checkpoint_dir(rows.sparkSession)
    with temporary_settings(rows.sparkSession, SKEW_JOIN_SETTINGS):
        return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` by writing it to Parquet and reading it back.

    Unlike a checkpoint, files give the optimizer accurate size statistics. Iterative self-joins
    need these because size estimates multiply with every iteration.
    """
    return _stored_at(rows, new_scratch_path(rows.sparkSession, "stage"))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize_as_table` whose tables are deleted when the ``with`` block exits."""
    with SharedPath(spark, get_checkpoint_dir(spark)).new_subfolder(
        "logweir-work"
    ) as folder:
        yield lambda rows: _stored_at(rows, f"{folder}/{uuid.uuid4().hex}")


def _stored_at(rows: DataFrame, folder: str) -> DataFrame:
    with temporary_settings(
        rows.sparkSession, {**SKEW_JOIN_SETTINGS, **_RELEASE_SHUFFLES}
    ):
        rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
