"""Quantile binning of each feature into at most 255 value bins, with each row's bins packed into a few bytes."""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.models.arrays import coalesce_to_min_rows, to_matrix
from evenkeel.operators.order_statistics import evenly_spaced_values
from evenkeel.storage import scratch_table

BYTE_VALUES = 256
# Approximate number of feature values that a task buffers and pre-aggregates at a time.
POOL_VALUES = 4_000_000


class PackedBinField(NamedTuple):
    """Location of a feature's packed bin index: ``byte // stride % radix``. The highest bin holds missing values."""

    byte: int
    stride: int
    radix: int


class Binning:
    """The upper bin edges of every feature, and the byte layout of a packed row.

    Features with few bins, such as one-hot indicators, share a byte as digits of a mixed-radix
    number. A byte costs the same to store and aggregate whether it holds one feature or five.

    Each (feature, bin) pair has a slot in a node's histogram, which represents the split just after that bin.
    """

    def __init__(self, upper_edges: Sequence[Sequence[float]]):
        self.upper_ends = [np.array(edges, dtype=float) for edges in upper_edges]
        self.digits: list[PackedBinField] = []
        byte, stride = 0, 1
        for edges in self.upper_ends:
            radix = len(edges) + 1
            if stride * radix > BYTE_VALUES:
                byte, stride = byte + 1, 1
            self.digits.append(PackedBinField(byte, stride, radix))
            stride *= radix
        self.n_bytes = byte + 1
        self.radices = np.array([field.radix for field in self.digits])
        self.gap_slots = self.radices.cumsum() - 1
        self.slots = [
            (feature, bin_idx)
            for feature, radix in enumerate(self.radices)
            for bin_idx in range(radix)
        ]

    @classmethod
    def fit_subsets(
        cls, examples: DataFrame, subsets: Sequence[Column], max_bins: int
    ) -> list["Binning"]:
        """Fit one binning per subset, with edges at each feature's minimum and at evenly spaced quantiles.

        All subsets share the same passes, and are padded with unreachable bins so that they have the same layout.
        High-precision values take several passes, so the value counts are materialized to scan the input only once.
        """
        with scratch_table(_count_feature_values(examples, subsets)) as counts_df:
            quantiles = evenly_spaced_values(
                counts_df, ["subset", "position"], max_bins - 1, "copies"
            )
        width = len({position for _, position in quantiles})
        cuts = [
            [quantiles.get((subset, pos), [])[:-1] for pos in range(width)]
            for subset in range(len(subsets))
        ]
        n_bins = [max(map(len, by_subset)) + 1 for by_subset in zip(*cuts)]
        return [
            cls(
                [
                    edges + [math.inf] * (n - len(edges))
                    for edges, n in zip(by_pos, n_bins)
                ]
            )
            for by_pos in cuts
        ]

    def packer(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that maps feature arrays to packed bins, with ``n_bytes`` bytes per row."""
        upper_edges = self.upper_ends
        fields = self.digits
        n_bytes = self.n_bytes

        def pack_batch(feature_arrays: pa.Array) -> np.ndarray:
            matrix = to_matrix(feature_arrays, len(fields))
            packed = np.zeros((len(matrix), n_bytes), dtype=np.uint8)
            for values, edges, field in zip(matrix.T, upper_edges, fields):
                # NaN sorts after infinity, so missing values land in the highest bin.
                packed[:, field.byte] += (
                    edges.searchsorted(values) * field.stride
                ).astype(np.uint8)
            return packed

        return pack_batch

    def pack(self, features: Column) -> Column:
        """Return a binary column with each row's bins packed into ``n_bytes`` bytes."""
        pack_batch, n_bytes = self.packer(), self.n_bytes

        @F.arrow_udf("binary")
        def packed_bins(batch: pa.Array) -> pa.Array:
            rows = pa.Array.from_buffers(
                pa.binary(n_bytes), len(batch), [None, pa.py_buffer(pack_batch(batch))]
            )
            return rows.cast(pa.binary())

        return packed_bins(features)


def _count_feature_values(examples: DataFrame, subsets: Sequence[Column]) -> DataFrame:
    """Return partial counts (``copies``) by ``subset``, ``position`` and ``value``. Missing values are null."""
    n_subsets = len(subsets)

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in filter(len, batches):
            width = len(first_batch["features"][0])
            chunk = coalesce_to_min_rows(
                first_batch, batches, POOL_VALUES // max(width, 1)
            )
            by_position = np.ascontiguousarray(to_matrix(chunk["features"], width).T)
            for subset, is_member in enumerate(
                to_matrix(chunk["member_of"], n_subsets).T
            ):
                rows = np.flatnonzero(is_member)
                for position, column in enumerate(by_position):
                    values, counts = np.unique(column.take(rows), return_counts=True)
                    keys = {
                        "subset": np.full(len(values), subset),
                        "position": np.full(len(values), position),
                    }
                    yield pa.record_batch(
                        keys
                        | {
                            "value": pa.array(values, from_pandas=True),
                            "copies": counts,
                        }
                    )

    member_of = F.array(
        *(F.coalesce(condition, F.lit(False)) for condition in subsets)
    ).cast("array<boolean>")
    flagged_df = examples.select(
        F.col("features").cast("array<double>"), member_of.alias("member_of")
    )
    return flagged_df.mapInArrow(
        count_values, "subset long, position long, value double, copies long"
    )
