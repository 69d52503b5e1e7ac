"""File operations built on the Hadoop FileSystem API, so they work on any storage that Spark supports."""

from collections.abc import Container
from uuid import uuid4

from pyspark.sql import SparkSession

# Folders named and written by this process. These are the only ones it may delete.
_owned_folders: set[str] = set()


def create_unique_path(prefix: str) -> str:
    """Return `prefix` with a UUID appended, and register the path as owned by this process."""
    path = f"{prefix}{uuid4().hex}"
    _owned_folders.add(path)
    return path


def remove_owned_folders(spark: SparkSession, unused_paths: Container[str]) -> None:
    """Delete the folders in `unused_paths` that this process registered through `create_unique_path`."""
    for path in [path for path in tuple(_owned_folders) if path in unused_paths]:
        Folder(spark, path)._remove()
        _owned_folders.discard(path)


class Folder:
    """A folder on a Hadoop file system, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _remove(self) -> None:
        self._files.delete(self._hadoop_path(self.path), True)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._hadoop_path(self.path))

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        path = self._hadoop_path(self.path)
        if not self._files.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def partitions(self, column: str) -> dict[str, str]:
        """Return the paths of the `column=value` partition folders, keyed by partition value."""
        prefix = f"{column}="
        return {
            name.removeprefix(prefix): f"{self.path}/{name}"
            for name in self.names()
            if name.startswith(prefix)
        }

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Encode `text` as UTF-8 and write it with `add_bytes`."""
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Write a small file atomically, never overwriting an existing one."""
        temp_path = self._child(f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")
