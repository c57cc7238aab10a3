"""Binary file I/O from within Spark tasks, on any file system that PyArrow supports."""

import uuid

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return ``folder`` as a fully qualified URI, so that tasks and Spark resolve it to the same location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toUri()
        .toASCIIString()
    )


def unique_part_name(part_number: int) -> str:
    """Return a file name for ``part_number`` that is unique to this task attempt.

    The table that Spark commits lists the valid files, so failed or duplicate attempts are harmless.
    """
    return f"shard-{part_number:06d}-{uuid.uuid4().hex}"


def create(uri: str) -> pa.NativeFile:
    filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_random_access(uri: str) -> pa.NativeFile:
    filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def open_memory_mapped(uri: str) -> pa.NativeFile:
    """Memory-map a local file. Remote files cannot be mapped, so they are opened for random access instead."""
    filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, pyarrow.fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )
