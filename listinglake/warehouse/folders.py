"""Directory operations for tables and streams on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class AppendOnlyFolder:
    """An append-only directory. Its methods never delete or overwrite entries."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._as_path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        # Qualify the path, since a metastore resolves relative paths against its own directory.
        self.path = self._files.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def names(self, pattern: str) -> list[str]:
        """Return the sorted basenames of paths under this directory that match a glob."""
        matches = self._files.globStatus(self._as_path(self / pattern)) or []
        return sorted(match.getPath().getName() for match in matches)

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of this directory or one of its entries."""
        return self._files.getContentSummary(self._as_path(self / name)).getLength()

    def make(self, name: str) -> None:
        """Create a subdirectory and its parents if they do not exist."""
        self._files.mkdirs(self._as_path(self / name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Raise FileExistsError if the target exists or the rename fails."""
        source = self._as_path(self / name)
        target = self._as_path(self / new_name)
        if self._files.exists(target) or not self._files.rename(source, target):
            raise FileExistsError(
                f"Could not create {self / new_name}; is another writer running?"
            )

    def publish(self, name: str, write_fn: Callable[[str], object]) -> None:
        """Publish atomically: run `write_fn` on a staging directory, then rename it to `name`."""
        staging_dir = f"_staging/{uuid.uuid4().hex}"
        write_fn(self / staging_dir)
        self.rename(staging_dir, name)
