"""Small-file I/O and directory listings on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or a mounted disk, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._configuration = spark._jsc.hadoopConfiguration()
        self._path = self._hadoop.Path(path)
        self._system = self._path.getFileSystem(self._configuration)
        self._is_mounted = self._system.getUri().getScheme() == "file"
        if is_instance_of(
            spark.sparkContext._gateway,
            self._system,
            "org.apache.hadoop.fs.ChecksumFileSystem",
        ):
            # Bypass checksums: a stale checksum would make a file unreadable after a manual edit.
            self._system = self._system.getRawFileSystem()

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self, child: str = "") -> bool:
        """Return whether this path, or the relative path ``child`` under it, exists."""
        return self._system.exists(self._path.suffix(f"/{child}"))

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def names_in(self, child: str = "") -> list[str]:
        """List entry names in this directory or its subdirectory ``child``; empty if it does not exist."""
        if not self.exists(child):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path.suffix(f"/{child}"))
        ]

    def move_child(self, child: str, target_dir: SharedPath) -> None:
        """Move ``child`` to the same relative path under ``target_dir``, which must be on the same file system."""
        if not self._system.rename(
            self._path.suffix(f"/{child}"), target_dir._path.suffix(f"/{child}")
        ):
            raise OSError(f"cannot move {child} from {self.path} to {target_dir.path}")

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8", errors="replace")

    def write_text(self, text: str) -> None:
        """Write a small file to a temporary path and rename it into place, so readers never see a partial write."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode("utf-8"))
        if self._is_mounted:
            if not self._system.rename(temp_path, self._path):
                raise OSError(f"cannot replace {self.path}")
            return
        options = self._spark.sparkContext._gateway.new_array(
            self._hadoop.Options.Rename, 1
        )
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._system.getUri(), self._configuration
        )
        context.rename(temp_path, self._path, options)

    @contextmanager
    def claimed(self) -> Iterator[None]:
        """Hold an empty lock file at this path for the duration of a ``with`` block.

        Raises ``FileExistsError`` if the file already exists, leaving it untouched.
        """
        if not self._create_exclusively():
            raise FileExistsError(self.path)
        try:
            yield
        finally:
            self._system.delete(self._path, False)

    @contextmanager
    def new_subfolder(self, prefix: str, keep_on_error: bool = False) -> Iterator[str]:
        """Create a uniquely named temporary subdirectory for the duration of a ``with`` block."""
        subdir = f"/{prefix}-{uuid.uuid4().hex}"
        should_keep = keep_on_error
        self._system.mkdirs(self._path.suffix(subdir))
        try:
            yield self.path + subdir
            should_keep = False
        finally:
            if not should_keep:
                self._system.delete(self._path.suffix(subdir), True)

    def _create_exclusively(self) -> bool:
        if self._is_mounted:
            # Hadoop's local file system checks and creates in two steps; java.io.File does both atomically.
            self._system.mkdirs(self._path.getParent())
            return self._spark._jvm.java.io.File(
                self._system.makeQualified(self._path).toUri()
            ).createNewFile()
        try:
            return self._system.createNewFile(self._path)
        except Py4JJavaError:
            if self.exists():
                return False
            raise
