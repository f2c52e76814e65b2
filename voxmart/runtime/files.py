"""File operations needed for publishing, on any file system that Spark can access."""

from __future__ import annotations

import json
import os
import re
import threading
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import SparkSession

from voxmart.errors import ConcurrentWrite

# A local rename overwrites its target instead of failing, so serialize renames across threads.
_RENAME_LOCK = threading.Lock()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Location:
    """A file or directory on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def uri(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def glob(self, pattern: str) -> list[Location]:
        """Return the paths under this directory that match `pattern`, in alphabetical order."""
        return [
            Location(self.spark, status.getPath().toString())
            for status in self._matches(pattern)
        ]

    def sizes(self, pattern: str) -> dict[str, int]:
        """Map file name to size in bytes for the files in this directory that match `pattern`."""
        return {
            status.getPath().getName(): status.getLen()
            for status in self._matches(pattern)
        }

    def last_child(self, pattern: str) -> Location | None:
        """Return the alphabetically last entry in this directory that matches `pattern`, or None."""
        matches = self._matches(pattern)
        return self / matches[len(matches) - 1].getPath().getName() if matches else None

    def _matches(self, pattern: str) -> Sequence:
        return (
            self._fs.globStatus(
                Location(self.spark, f"{escape_glob(self.path)}/{pattern}")._path
            )
            or ()
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to this file, which must not already exist."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class OwnedLocation(Location):
    """A uniquely named path, and therefore the only kind that the library moves or deletes.

    When used as a context manager, anything left at the path is deleted on exit.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.discard()

    def move_to(self, target: Location) -> None:
        """Atomically move this path to `target`, raising `ConcurrentWrite` if `target` already exists."""
        with _RENAME_LOCK:
            self._fs.mkdirs(target._path.getParent())
            if target.exists() or not self._take_name(target):
                raise ConcurrentWrite(f"{target.path} was written by another job")

    def _take_name(self, target: Location) -> bool:
        if not (self.uri.startswith("file:") and self.is_file()):
            return self._fs.rename(self._path, target._path)
        # Unlike a local rename, a hard link fails if another process has just created the target.
        try:
            os.link(self.uri.removeprefix("file:"), target.uri.removeprefix("file:"))
        except FileExistsError:
            return False
        return True

    def discard(self) -> None:
        self._fs.delete(self._path, True)


class CommitLog:
    """A directory with one small JSON file per version. If two writers commit the same version, one fails."""

    def __init__(self, log_dir: Location):
        self._folder = log_dir

    def last(self) -> tuple[int, dict]:
        """Return the latest version and its entry, or `(0, {})` if the log is empty.

        Versions are contiguous, so an exponential search finds the latest in O(log n) existence checks.
        """
        upper_bound = 1
        while self._entry(upper_bound).exists():
            upper_bound *= 2
        next_version = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda n: not self._entry(n).exists(),
        )
        return next_version - 1, self.get(next_version - 1) if next_version > 1 else {}

    def get(self, version: int) -> dict:
        return json.loads(self._entry(version).read_text())

    def add(self, version: int, entry: dict) -> None:
        with OwnedLocation(
            self._folder.spark, self._folder.path, "_pending"
        ) as temp_file:
            temp_file.write_text(json.dumps(entry, indent=1))
            temp_file.move_to(self._entry(version))

    def _entry(self, version: int) -> Location:
        return self._folder / f"{version:012d}.json"
