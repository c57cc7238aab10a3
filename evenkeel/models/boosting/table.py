"""The binned rows of one or more training sets, stored once as blocks on the executors.

Rows are clustered so that each partition holds few training sets, because a task emits a histogram for every open node
of every set in its partition, however few rows that set has there.
"""

import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, CPickleSerializer, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.execution import union_all
from evenkeel.functions.coding import element_at_index
from evenkeel.functions.probabilities import PROBABILITY_FLOOR
from evenkeel.models.binning import Binning
from evenkeel.models.boosting.blocks import UNUSED, Block
from evenkeel.storage import delete_checkpoint, get_shared_folder

# A task processes its partition one block at a time. Both sizes are bounded regardless of the table size.
BLOCK_BYTES = 16 * 2**20
MAX_PARTITION_BYTES = 512 * 2**20
# Minimum number of rows, counted once per fit, that justifies the overhead of a task.
MIN_TASK_ROWS = 25_000
# Gradient quantisation divides the average row weight into at least half this many steps.
STEPS_PER_ROW = 2**20

# Blocks are already pickled, so the JVM stores their bytes without serialising them again.
STORAGE = StorageLevel.MEMORY_AND_DISK_DESER


@dataclass(frozen=True, eq=False)
class FitRowSpec:
    """Row usage for one fit: each example's role (``use``), and ``weights`` by role and class.

    All learners of a training set use the same ``n_used`` rows, though possibly in different roles.
    """

    use: Column
    weights: np.ndarray
    n_training: int
    n_used: int
    class_totals: np.ndarray

    @property
    def initial_margins(self) -> np.ndarray:
        return np.log(
            np.maximum(self.class_totals / self.class_totals.sum(), PROBABILITY_FLOOR)
        )

    @property
    def resolution(self) -> float:
        """The quantisation step: the smallest power of two whose multiples add exactly up to the total weight.

        Above two billion rows, per-row precision takes priority. Only the sums within a block are then exact, and
        they are merged with compensated summation.
        """
        return 2.0 ** math.ceil(
            math.log2(
                self.class_totals.sum() / max(2**51, self.n_training * STEPS_PER_ROW)
            )
        )


@dataclass(frozen=True, eq=False)
class Subset:
    """One training set: its source ``examples``, its binning, and a row spec for each of its learners."""

    examples: DataFrame
    binning: Binning
    fits: Sequence[FitRowSpec]

    @property
    def row_bytes(self) -> int:
        """Bytes that a pass reads per row, including the state of each fit."""
        return self.binning.n_bytes + sum(
            1 + fit.class_totals.nbytes for fit in self.fits
        )

    @property
    def work(self) -> int:
        """Estimated cost in rows, summed over fits. Each slot costs about one row, regardless of the row count."""
        return sum(fit.n_used + len(self.binning.slots) for fit in self.fits)


class BlockTable:
    """Cached blocks of the ``subsets``, shared by all iterations of all their learners. Use as a context manager."""

    def __init__(self, subsets: Sequence[Subset]):
        self.spark = subsets[0].examples.sparkSession
        self.subsets = subsets
        get_shared_folder(self.spark)
        # Fit states depend on row order, which recomputing the shuffle would not reproduce, so blocks are always read
        # from their checkpoint. Running a job on zero partitions is enough to write it.
        self._written = _as_blocks(subsets)
        self._written.checkpoint()
        self.spark.sparkContext.runJob(self._written, list, partitions=[])
        # Cache a child of the checkpointed RDD so that task locality follows the cached copies rather than the files.
        self.blocks = disable_batching(self._written).persist(STORAGE)

    def __enter__(self) -> "BlockTable":
        return self

    def __exit__(self, *_) -> None:
        self.blocks.unpersist()
        delete_checkpoint(self.spark, self._written)


def disable_batching(rdd: RDD) -> RDD:
    """Pickle records individually. Otherwise ``zip`` would reserialise both RDDs in Python to match batch sizes."""
    return rdd._reserialize(CPickleSerializer())


def _as_blocks(subsets: Sequence[Subset]) -> RDD:
    """Bin the rows, distribute them evenly over partitions of bounded size, and split each partition into blocks."""
    row_bytes = max(subset.row_bytes for subset in subsets)
    shared_bytes = [
        sorted({byte for byte, stride, _ in subset.binning.digits if stride > 1})
        for subset in subsets
    ]

    def build_block(rows: pa.Table) -> "Block":
        subset_id = rows["subset"][0].as_py()
        n_bytes = len(rows["bins"][0].as_py())
        packed_bins = (
            rows["bins"].combine_chunks().cast(pa.binary(n_bytes)).buffers()[1]
        )
        byte_columns = (
            np.frombuffer(packed_bins, np.uint8, len(rows) * n_bytes)
            .reshape(-1, n_bytes)
            .T
        )
        # Sort by the low-cardinality features so that matching rows are adjacent and can be pre-aggregated.
        order = np.lexsort(byte_columns[shared_bytes[subset_id][::-1] or [0]])
        return Block(
            subset=subset_id,
            labels=rows["label"].to_numpy().take(order),
            bins=byte_columns.take(order, axis=1).T,
            uses=pc.list_flatten(rows["uses"])
            .to_numpy()
            .reshape(len(rows), -1)
            .T.take(order, axis=1),
        )

    def batches_to_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            n_extra_batches = max(BLOCK_BYTES // (len(first_batch) * row_bytes) - 1, 0)
            rows = pa.Table.from_batches(
                [first_batch, *islice(batches, n_extra_batches)]
            )
            for subset_id in rows["subset"].unique():
                block = build_block(rows.filter(pc.equal(rows["subset"], subset_id)))
                yield pa.record_batch({"block": [pickle.dumps(block)]})

    n_cores = subsets[0].examples.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(
        sum(subset.fits[0].n_used * subset.row_bytes for subset in subsets)
        / MAX_PARTITION_BYTES
        / n_cores
    )
    n_tasks = min(n_cores, sum(subset.work for subset in subsets) // MIN_TASK_ROWS)
    blocks_df = _partition_by_subset(
        subsets, n_waves * n_cores if n_waves > 1 else max(2, n_tasks)
    ).mapInArrow(batches_to_blocks, "block binary")
    return blocks_df.rdd.map(lambda row: pickle.loads(row.block))


def _partition_by_subset(subsets: Sequence[Subset], n_partitions: int) -> DataFrame:
    """Emit each row once per ``subset`` that uses it, placing each subset in a contiguous range of partitions."""

    def build_subset_struct(subset_id: int, subset: Subset) -> Column:
        uses = F.array(*(fit.use.cast("tinyint") for fit in subset.fits)).alias("uses")
        return F.struct(
            F.lit(subset_id).alias("subset"),
            subset.binning.pack(F.col("features")).alias("bins"),
            uses,
        )

    def repartition_and_explode(
        examples: DataFrame, subset_structs: Sequence[Column]
    ) -> DataFrame:
        binned_df = examples.select(
            F.col("label").cast("smallint"), F.array(*subset_structs).alias("views")
        )
        # Unlike hash partitioning, round-robin also spreads duplicate rows, and Spark reproduces it exactly on retry.
        partitioned_df = binned_df.repartition(n_partitions).withColumn(
            "share", F.spark_partition_id()
        )
        return partitioned_df.select("label", "share", F.inline("views")).filter(
            F.col("uses")[0] != UNUSED
        )

    by_source = groupby(enumerate(subsets), lambda item: item[1].examples)
    rows_df = union_all(
        repartition_and_explode(
            examples, [build_subset_struct(*item) for item in group]
        )
        for examples, group in by_source
    )
    costs = [subset.work for subset in subsets]
    subset_col = F.col("subset")
    offset = (
        element_at_index(list(map(float, accumulate(costs, initial=0))), subset_col)
        * n_partitions
    )
    partition_id = (
        offset
        + element_at_index(list(map(float, costs)), subset_col) * (F.col("share") + 0.5)
    ) / sum(costs)
    return (
        rows_df.repartitionById(n_partitions, partition_id.cast("int"))
        if len(subsets) > 1
        else rows_df
    )
