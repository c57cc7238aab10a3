"""DataFrame helpers for sizing partitions, materializing results and joining onto wide rows with minimal shuffle."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.storage import ScratchFolders, make_unique_path, write_table

MIN_TASK_BYTES = 1 << 20
MAX_BLOOM_FILTER_WORDS = 1 << 21
# Spark's default size estimate for a source without statistics.
UNKNOWN_BYTES = (1 << 63) - 1

MaterializeFn = Callable[..., DataFrame]

_result_owner: ContextVar[ScratchFolders | None] = ContextVar(
    "result_owner", default=None
)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``. It is used only for partitioning decisions."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_source_bytes(df: DataFrame) -> int:
    """Sum the known sizes of the sources of ``df``. Unlike ``estimate_size_bytes``, this is not inflated by joins."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return sum(size for size in sizes if size < UNKNOWN_BYTES)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` for parallelism only if it is small and has few files, possibly a single row group."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = estimate_size_bytes(df) // MIN_TASK_BYTES
    needs_repartition = 1 < n_tasks <= 4 * n_cores and len(df.inputFiles()) < min(
        n_tasks, n_cores
    )
    return df.repartition(min(n_tasks, n_cores)) if needs_repartition else df


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")
    )


@contextmanager
def temporary_results() -> Iterator[None]:
    """On exit, delete the results that operators materialized in this block. Write all output inside the block."""
    with ScratchFolders() as folders:
        reset_token = _result_owner.set(folders)
        try:
            yield
        finally:
            _result_owner.reset(reset_token)


def create_result_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new folder for results that outlive the call. It persists unless created in ``temporary_results``."""
    scratch_folders = _result_owner.get()
    return (
        scratch_folders.new(spark, purpose)
        if scratch_folders
        else make_unique_path(spark, purpose)
    )


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder from ``create_result_folder`` and return the stored table."""
    return write_table(df, create_result_folder(df.sparkSession, purpose))


@contextmanager
def scratch_tables() -> Iterator[MaterializeFn]:
    """Yield a function that materializes DataFrames to shared storage until the ``with`` block exits."""
    with ScratchFolders() as folders:
        yield folders.keep


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def split_by_bloom_filter(
    df: DataFrame, ids_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``doc_id`` may be in ``ids_df`` and definite non-matches.

    Uses a Bloom filter of at most ``MAX_BLOOM_FILTER_WORDS`` 64-bit words. Any number of ids is supported, but the
    false positive rate rises beyond about 20 million. ``ids_df`` is read twice, so it should be materialized.
    """
    n_words = min(MAX_BLOOM_FILTER_WORDS, ids_df.count() // 6 + 1)
    doc_id = F.col("doc_id").cast("long")
    word_index = F.pmod(F.xxhash64(doc_id), F.lit(n_words))
    bit_mask = (
        _bloom_bit_mask(doc_id, 1)
        .bitwiseOR(_bloom_bit_mask(doc_id, 2))
        .bitwiseOR(_bloom_bit_mask(doc_id, 3))
    )
    word_col = unique_column_name(df, "filter_word")
    bits_col = unique_column_name(df, "filter_bits")
    bloom_df = (
        ids_df.select("doc_id")
        .groupBy(word_index.alias(word_col))
        .agg(F.bit_or(bit_mask).alias(bits_col))
    )
    joined_df = df.join(F.broadcast(bloom_df), word_index == F.col(word_col), "left")
    is_candidate = (
        F.coalesce(F.col(bits_col), F.lit(0)).bitwiseAND(bit_mask) == bit_mask
    )
    return joined_df.filter(is_candidate).drop(word_col, bits_col), joined_df.filter(
        ~is_candidate
    ).drop(word_col, bits_col)


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    output_col: str,
    extra_keys: Sequence[Column] = (),
) -> DataFrame:
    """Left join the last column of ``lookup_df`` onto ``df`` as ``output_col``, with null for unmatched rows.

    The other columns of ``lookup_df`` form the join key: ``doc_id``, followed by the values of ``extra_keys``. Only
    rows that pass a Bloom filter on ``doc_id`` are shuffled for the join.
    """
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df)
    key_cols = [
        unique_column_name(df, f"note_key_{i}") for i in range(1 + len(extra_keys))
    ]
    join_conditions = [
        value == F.col(key)
        for value, key in zip([F.col("doc_id").cast("long"), *extra_keys], key_cols)
    ]
    joined_df = candidates_df.join(
        lookup_df.toDF(*key_cols, output_col), join_conditions, "left"
    ).drop(*key_cols)
    return joined_df.union(
        unmatched_df.withColumn(
            output_col, F.lit(None).cast(lookup_df.schema.fields[-1].dataType)
        )
    )


def _bloom_bit_mask(value: Column, seed: int) -> Column:
    position = F.pmod(F.xxhash64(value, F.lit(seed)), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)
