"""Folder operations on any file system accessible to the cluster."""

import json
import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from typing import Any, Self

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Folder:
    """A folder accessed through the Hadoop file system for its path."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike) -> None:
        self.spark = spark
        self._new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        root = self._new_path(os.fspath(path))
        self._files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(root).toString()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create a folder shared by all executors and deleted when the application exits."""
        folder = cls(
            spark, f"{_get_checkpoint_root(spark)}/salesprep-{uuid.uuid4().hex}"
        )
        folder.create()
        folder._files.deleteOnExit(folder._new_path(folder.path))
        return folder

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession) -> Iterator[Self]:
        """Yield a new folder shared by all executors and deleted when the context exits."""
        folder = cls.scratch(spark)
        try:
            yield folder
        finally:
            folder._files.delete(folder._new_path(folder.path), True)

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def subfolder(self, name: str) -> Self:
        """Return a subfolder as an instance of the same class."""
        return type(self)(self.spark, self.path_of(name))

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._new_path(self.path))

    def has(self, name: str) -> bool:
        """Return whether an entry exists."""
        return self._files.exists(self._new_path(self.path_of(name)))

    def size_of(self, name: str) -> int:
        """Return the recursive size of an entry in bytes, or 0 if it does not exist."""
        path = self._new_path(self.path_of(name))
        return self._files.getContentSummary(path).getLength() if self.has(name) else 0

    def numbered(self, prefix: str) -> list[int]:
        """Return the numbers n of the entries named ``prefix=n``, in ascending order."""
        root = self._new_path(self.path)
        entries = self._files.listStatus(root) if self._files.exists(root) else []
        matches = [
            re.fullmatch(rf"{prefix}=(-?\d+)", entry.getPath().getName())
            for entry in entries
        ]
        return sorted(int(match[1]) for match in matches if match)

    def hidden_folders(self) -> Iterator[str]:
        """Yield the paths of the outermost hidden subfolders, which Spark's readers skip."""
        pattern = as_pattern(self.path)
        while self._files.globStatus(self._new_path(pattern)):
            hidden = self._files.globStatus(self._new_path(f"{pattern}/[_.]*"))
            yield from (
                entry.getPath().toString() for entry in hidden if entry.isDirectory()
            )
            pattern += "/[^_.]*"

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._files.open(self._new_path(self.path_of(name)))
        with closing(stream):
            return json.loads(stream.readAllBytes())

    def write_json(self, name: str, value: Any) -> None:
        """Write a small JSON file atomically, unless it already exists."""

        def write(path: str) -> None:
            with closing(self._files.create(self._new_path(path), False)) as stream:
                stream.write(json.dumps(value).encode())

        self.publish(name, write)

    def move_in(self, path: str, name: str) -> None:
        """Move ``path`` into this folder as ``name``. The target must not already exist."""
        target = self.path_of(name)
        if self.has(name) or not self._files.rename(
            self._new_path(path), self._new_path(target)
        ):
            raise OSError(f"cannot rename {path} to {target}")

    def publish(self, name: str, write: Callable[[str], object]) -> None:
        """Create an entry atomically, unless an earlier run already created it.

        ``write`` writes to a hidden staging path, which is then renamed. Readers never see a
        partial entry, and existing entries are never overwritten.
        """
        if not self.has(name):
            staging_path = self.path_of(f"_staging-{uuid.uuid4().hex}")
            write(staging_path)
            self.move_in(staging_path, name)


def as_pattern(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="salesprep-"))
    return context.getCheckpointDir()
