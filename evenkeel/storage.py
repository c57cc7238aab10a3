"""Storage utilities for any Hadoop-compatible file system.

Writes never overwrite existing data. Use ``VersionedOutput`` for output that must be replaced on a rerun.
"""

import json
import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, closing, contextmanager, suppress

from pyspark import RDD
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from evenkeel.functions.columns import column

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session falls back to a temporary folder when nothing is set.
    """
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if folder is None:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            folder = tempfile.mkdtemp(prefix="evenkeel-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_table(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``table`` to the shared folder so that it survives executor loss."""
    get_shared_folder(table.sparkSession)
    return table.checkpoint()


def delete_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Delete the checkpoint files that this application wrote for ``rdd``, if any."""
    if (checkpoint_path := rdd.getCheckpointFile()) is not None:
        fs, hadoop_path = _resolve_hadoop_path(spark, checkpoint_path)
        fs.delete(hadoop_path, True)


def write_table(
    table: DataFrame, path: str, partition_by: str | None = None, **options
) -> DataFrame:
    """Write a new Parquet table and read it back, which also truncates its lineage."""
    table.write.options(**options).parquet(path, partitionBy=partition_by)
    return (
        table.sparkSession.read.schema(table.schema)
        .parquet(path)
        .select(*map(column, table.columns))
    )


class ScratchFolders:
    """Context manager for temporary folders under the shared folder, which are deleted on exit.

    Garbage collection does not trigger cleanup, because a DataFrame may outlive this object.
    """

    def __init__(self):
        self._made: list[tuple[SparkSession, str]] = []

    def new(self, spark: SparkSession, prefix: str = "scratch") -> str:
        self._made.append((spark, folder := make_unique_path(spark, prefix)))
        return folder

    def keep(
        self, table: DataFrame, partition_by: str | None = None, **options
    ) -> DataFrame:
        """Materialize ``table`` in a new temporary folder and read it back."""
        return write_table(table, self.new(table.sparkSession), partition_by, **options)

    def __enter__(self) -> "ScratchFolders":
        return self

    def __exit__(self, *_) -> None:
        while self._made:
            fs, hadoop_path = _resolve_hadoop_path(*self._made.pop())
            fs.delete(hadoop_path, True)


class _ScratchTable(ScratchFolders):
    def __init__(self, table: DataFrame, partition_by: str | None):
        super().__init__()
        self._table = table
        self._partition_by = partition_by

    def __enter__(self) -> DataFrame:
        try:
            return self.keep(self._table, self._partition_by)
        except BaseException:
            self.__exit__()
            raise


def scratch_table(
    table: DataFrame, partition_by: str | None = None
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that materializes ``table`` in its own temporary folder and deletes it on exit."""
    return _ScratchTable(table, partition_by)


def write_bucketed_table(table: DataFrame, key: str) -> DataFrame:
    """Write ``table`` bucketed and sorted by ``key`` and read it back, so that joins on that key do not shuffle it."""
    spark = table.sparkSession
    table_name = f"evenkeel_{uuid.uuid4().hex}"
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        table.repartition(n_buckets, column(key))
        .write.bucketBy(n_buckets, key)
        .sortBy(key)
    )
    writer.saveAsTable(
        table_name, format="parquet", path=make_unique_path(spark, "buckets")
    )
    bucketed_df = spark.table(table_name)
    # The catalog entry is only needed for the bucketing metadata. Dropping an external table keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def create_file_per_task_session(
    spark: SparkSession, split_bytes: int = 128 * 2**20
) -> SparkSession:
    """Clone the session with the file open cost set to the split size, so that each task reads at most one file."""
    new_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # Application-level settings, such as memory, cannot be set on a session.
        with suppress(AnalysisException):
            new_session.conf.set(name, value)
    file_conf = {
        "maxPartitionBytes": split_bytes,
        "openCostInBytes": split_bytes,
        "maxPartitionNum": 2**31 - 1,
    }
    for name, value in file_conf.items():
        new_session.conf.set(f"spark.sql.files.{name}", value)
    return new_session


def write_json(spark: SparkSession, path: str, state: object) -> None:
    """Serialize a small object, such as fitted state, to a new JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(state).encode())


def read_json(spark: SparkSession, path: str):
    """Read a JSON file written by ``write_json``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


class VersionedOutput:
    """Atomically replaced output, stored in numbered subfolders. The latest committed version is current.

    A version is committed only when its marker file is written, so readers never see partial output
    and a failed write leaves the previous version current. Concurrent writers are not supported.
    """

    MARKER = "_COMPLETE"

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._written_here: list[str] = []

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield a new path to write to, and commit it as the current version if the block succeeds."""
        path = self._path(max(self._numbers(), default=0) + 1)
        yield path
        write_json(self._spark, f"{path}/{self.MARKER}", {})
        self._written_here.append(path)

    def newest_first(self) -> Iterator[str]:
        """Iterate over the paths of committed versions, newest first."""
        paths = map(self._path, sorted(self._numbers(), reverse=True))
        return (path for path in paths if exists(self._spark, f"{path}/{self.MARKER}"))

    def current(self) -> str:
        """Return the path of the latest committed version."""
        path = next(self.newest_first(), None)
        if path is None:
            raise FileNotFoundError(f"Nothing has been published in {self._folder}.")
        return path

    def discard_own(self, keep: int) -> None:
        """Delete all but the latest ``keep`` versions published by this instance."""
        while len(self._written_here) > keep:
            fs, hadoop_path = _resolve_hadoop_path(
                self._spark, self._written_here.pop(0)
            )
            fs.delete(hadoop_path, True)

    def _path(self, version: int) -> str:
        return f"{self._folder}/v{version:06d}"

    def _numbers(self) -> list[int]:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self._folder)
        entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        names = [entry.getPath().getName() for entry in entries]
        return [int(name[1:]) for name in names if re.fullmatch(r"v\d{6,}", name)]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
