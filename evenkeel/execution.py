"""Spark execution helpers: size-limited collects and broadcasts, skew-safe joins and concurrent jobs."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_JOBS = 16
MAX_BROADCAST_ROWS = 1_000_000
NUM_SALT_BUCKETS = 64
# Launching a task and sending it a model costs as much as processing this many bytes of a stored table.
MIN_TASK_BYTES = 128 * 2**10


class TooManyRowsError(ValueError):
    """Raised when a DataFrame that must be small, such as a class list or vocabulary, exceeds its row limit."""


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df``, raising if it has more than ``limit`` rows. At most ``limit + 1`` rows are fetched."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TooManyRowsError(
            f"Expected at most {limit:,} {description}, but there are more."
        )
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a local relation of known size, which Spark reads without starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def map_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``func`` to each item in a thread pool so that the Spark jobs run concurrently."""
    items = list(items)
    if len(items) <= 1:
        return [func(item) for item in items]
    with ThreadPoolExecutor(min(len(items), MAX_CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *funcs: Callable[[], object]) -> list:
    """Run independent functions concurrently and return their results in order."""
    return map_concurrently(spark, lambda func: func(), funcs)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    if not (dfs := list(dfs)):
        raise ValueError("There are no tables to stack.")
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs_by_name: dict, source_col: str) -> DataFrame:
    """Union named DataFrames, adding each one's name as a new first column ``source_col``."""
    return union_all(
        df.select(F.lit(name).alias(source_col), "*")
        for name, df in dfs_by_name.items()
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. It is only used to decide how work is partitioned."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan to parallelize expensive per-row work as far as its size allows. Skip large scans."""
    n_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        estimate_size_bytes(df) // MIN_TASK_BYTES,
    )
    return (
        df.repartition(n_tasks)
        if n_tasks > 1 and df.rdd.getNumPartitions() < n_tasks
        else df
    )


def lookup_join(df: DataFrame, lookup_df: DataFrame, *join_keys: str) -> DataFrame:
    """Left-join a narrow lookup table on join keys that may be heavily skewed.

    The lookup table is broadcast if it has at most ``MAX_BROADCAST_ROWS`` rows. Otherwise ``salted_join`` is used.
    """
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), list(join_keys), "left")
    return salted_join(df, lookup_df, *join_keys)


def salted_join(df: DataFrame, lookup_df: DataFrame, *join_keys: str) -> DataFrame:
    """Left-join with salting to distribute hot keys across tasks.

    The salt is a hash of the whole row and its partition ID. This spreads duplicate rows from different partitions
    and stays deterministic across task retries.
    """
    salted_df = df.withColumn(
        "_salt",
        F.pmod(F.xxhash64("*", F.spark_partition_id()), F.lit(NUM_SALT_BUCKETS)),
    )
    salted_lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], "left").drop("_salt")
