"""Hadoop file system operations that Spark's readers and writers do not provide.

The library only deletes directories created by the current run, which it identifies by the run ID in their names.
"""

import re
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.session import new_scratch_dir

_THIS_RUN = uuid.uuid4().hex[-16:]
# Retain several markers so that a reader listing a high-water mark during an update still finds the previous value.
_RETAINED_MARKERS = 4


def generate_run_scoped_name() -> str:
    """Generate a unique name with the run ID. Any directory whose name contains it is owned by the current run."""
    return f"p{_THIS_RUN}{uuid.uuid4().hex[-16:]}"


def is_own(path: str) -> bool:
    """Return whether the current run created the directory."""
    return _THIS_RUN in path.rpartition("/")[2]


class Folder:
    """A directory on any Hadoop-compatible file system, resolved from its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm, self._is_own = spark._jvm, is_own(path)
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, prefix: str) -> Iterator[str]:
        """Create a unique temporary directory on shared storage, yield its path and delete it on exit."""
        path = new_scratch_dir(spark, f"{prefix}-{generate_run_scoped_name()}")
        folder = cls(spark, path)
        folder.create()
        try:
            yield path
        finally:
            folder.remove_if_own()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def remove_if_own(self) -> None:
        """Delete the directory recursively, but only if the current run created it."""
        if self._is_own and not self._files.delete(self._path, True) and self.exists():
            raise OSError(f"could not remove {self._path.toString()}")

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._files.getContentSummary(self._path).getLength()

    def files_and_size(self) -> tuple[int, int]:
        """Return the count and total size in bytes of all files at or under the path."""
        summary = self._files.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def age_seconds(self) -> float:
        """Return the number of seconds since the directory was last modified."""
        return max(
            0.0,
            time.time()
            - self._files.getFileStatus(self._path).getModificationTime() / 1000,
        )

    def partitions[Value](
        self, column: str, parse: Callable[[str], Value] = int
    ) -> list[Value]:
        """Return the sorted values of the ``<column>=<value>`` child directories, skipping any ``parse`` rejects."""
        values = []
        for name in self.below(f"{column}=*"):
            with suppress(ValueError):
                values.append(parse(name.partition("=")[2]))
        return sorted(values)

    def below(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern such as ``date=*/hour=*``."""
        # Fetch the listing as one string: a long-running stream has too many partitions for one JVM call each.
        statuses = self._files.globStatus(self._new_path(self._path, pattern))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(re.findall(f"/({pattern.replace('*', '[^/,}]+')})[,}}]", listing))

    def move_to(self, target: str) -> None:
        """Rename the directory. The target's parent must exist."""
        if not self._files.rename(self._path, self._new_path(target)):
            raise OSError(f"could not move {self._path.toString()} to {target}")


class NumberedFolders:
    """Subdirectories with integer keys encoded in their names, so one listing reads all keys without opening a file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def add(self, *key: int) -> None:
        """Record a key as an empty marker directory."""
        Folder(self.spark, self._new_path(key)).create()

    def write(self, rows: DataFrame, *key: int) -> None:
        """Write rows as Parquet to a subdirectory that becomes visible only once the write is complete."""
        self.publish(self.draft(rows), *key)

    def draft(self, rows: DataFrame) -> str:
        """Write rows as Parquet to a hidden staging directory and return its path."""
        staging_path = f"{self.path}/_{generate_run_scoped_name()}"
        rows.write.parquet(staging_path)
        return staging_path

    def publish(self, staging_path: str, *key: int) -> str:
        """Commit a staging directory under the given key and return its new path."""
        path = self._new_path(key)
        Folder(self.spark, staging_path).move_to(path)
        return path

    def entries(self) -> list[tuple[tuple[int, ...], str]]:
        """Return the key and path of every committed subdirectory, in ascending order."""

        def parse_entry(name: str) -> tuple[tuple[int, ...], str]:
            return (
                tuple(map(int, name.rpartition("_")[0].split("_"))),
                f"{self.path}/at={name}",
            )

        return Folder(self.spark, self.path).partitions("at", parse_entry)

    def keep_last(self, count: int) -> None:
        """Delete all but the last ``count`` subdirectories, skipping any created by other runs."""
        for path in filter(is_own, (path for _, path in self.entries()[:-count])):
            Folder(self.spark, path).remove_if_own()

    def _new_path(self, key: tuple[int, ...]) -> str:
        return f"{self.path}/at={'_'.join(map(str, key))}_{generate_run_scoped_name()}"


class HighWaterMark:
    """A monotonically increasing integer on shared storage that is safe for concurrent writers."""

    def __init__(self, spark: SparkSession, path: str, initial: int) -> None:
        self._marks = NumberedFolders(spark, path)
        self._initial = initial

    def value(self) -> int:
        """Return the highest recorded value, or the initial value if there is none."""
        return max(
            (mark for (mark,), _ in self._marks.entries()), default=self._initial
        )

    def raise_to(self, new_value: int) -> None:
        """Advance the mark to ``new_value`` if that exceeds the current value."""
        if new_value > self.value():
            self._marks.add(new_value)
            self._marks.keep_last(_RETAINED_MARKERS)
