"""Read and write binary files directly from tasks, on any filesystem that Arrow supports.

Each task attempt writes to unique file names, and only files from successful attempts are listed in the
manifest, which Spark commits. Orphaned files from a lost executor are therefore never read.
"""

from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

MANIFEST = "manifest"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that tasks resolve it to the same location as Spark."""
    hadoop_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(path)
    filesystem = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return filesystem.makeQualified(hadoop_path).toString()


def unique_file_name(suffix: str) -> str:
    """Return a file name that is unique across task attempts."""
    return f"{uuid4().hex}{suffix}"


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def create_file(folder: str, name: str) -> pa.NativeFile:
    """Open a new file for writing, without compression regardless of its extension."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=1 << 20
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)
