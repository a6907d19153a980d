"""File-backed cursor that tracks the next hour to process in an incremental load."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime

from pyspark.sql import SparkSession

from logweir.files import SharedPath
from logweir.periods import floor_to_hour, format_process_time, parse_process_time


class CursorError(RuntimeError):
    """The cursor is missing, empty or unreadable, so the next hour cannot be determined."""


class CursorBusyError(CursorError):
    """The cursor is locked by another run."""


class Cursor:
    """A text file on shared storage that holds one process time, such as ``2014-11-20 13:00 -0700``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file = SharedPath(spark, path)
        self._lock = SharedPath(spark, f"{path}.lock")

    def exists(self) -> bool:
        """Return whether the cursor file exists."""
        return self._file.exists()

    def next_hour(self) -> datetime:
        """Return the saved timestamp, floored to the hour."""
        if not self.exists():
            raise CursorError(f"there is no cursor at {self.path}")
        try:
            return floor_to_hour(parse_process_time(self._file.read_text()))
        except ValueError as error:
            raise CursorError(
                f"the cursor at {self.path} is unreadable: {error}"
            ) from error

    def save(self, position: str | datetime) -> None:
        """Save the cursor position atomically."""
        self._file.write_text(format_process_time(parse_process_time(position)) + "\n")

    @contextmanager
    def held(self) -> Iterator[None]:
        """Hold an exclusive lock on the cursor for the duration of a ``with`` block.

        A forcibly killed run leaves a stale lock file. An operator must confirm the run has ended before removing it.
        """
        with ExitStack() as stack:
            try:
                stack.enter_context(self._lock.claimed())
            except FileExistsError:
                raise CursorBusyError(
                    f"another run holds {self._lock.path}; remove it if that run is gone"
                ) from None
            yield
