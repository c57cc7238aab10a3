"""Build gradient histograms from packed bins, and evaluate splits on binned rows."""

import math
from collections.abc import Sequence
from itertools import accumulate, groupby, pairwise, starmap
from operator import itemgetter

import numpy as np

# A split: the feature index, the last bin that goes left, and whether missing values go left.
Test = tuple[int, int, bool]

# Indices of the statistics aggregated per node and slot. CURVATURE is the hessian.
GRADIENT, CURVATURE, COUNT = range(3)
# Up to about this many bytes of bins are aggregated in one pass. Larger inputs are faster one byte column at a time.
_SWEEP_BYTES = 16_384
# Rows are processed in chunks of this size to keep the working arrays in the CPU cache.
RUN_ROWS = 16_384
# Minimum average run length at which pre-aggregating consecutive identical rows pays off.
_ALIKE_ROWS = 3


class Slots:
    """Histogram layout of the first ``n_features`` features, with one slot per feature and bin.

    ``digits`` holds each feature's ``(byte, stride, radix)``, as laid out by ``Binning``. Rows are passed as the first
    ``n_bytes`` of their ``bins`` and a complex ``grad_hess`` array (real: gradient, imaginary: hessian). If both parts
    are multiples of a given ``resolution`` and no hessian is negative, row counts can be recovered from the sums.
    """

    def __init__(
        self, digits: Sequence[Sequence[int]], n_features: int, resolution: float = 0.0
    ):
        self._resolution = resolution
        self.digits = [tuple(digit) for digit in digits[:n_features]]
        self.n_bytes = self.digits[-1][0] + 1
        radices = [radix for _, _, radix in self.digits]
        self.features = np.repeat(np.arange(n_features), radices)
        self.last_present = np.cumsum(radices) - 2
        self.first = [0, *np.cumsum(radices).tolist()]

        # Each possible value of a byte has one histogram cell. Adjacent bytes form a segment if they hold one feature
        # each or have the same radices.
        byte_radices = [
            tuple(radix for _, _, radix in group)
            for _, group in groupby(digits, itemgetter(0))
        ][: self.n_bytes]
        self._sweep_rows = _SWEEP_BYTES // self.n_bytes + 256
        offsets = [0, *accumulate(map(math.prod, byte_radices))]
        self._byte_cells = list(starmap(slice, pairwise(offsets)))
        self._shared_bytes = [
            byte for byte, layout in enumerate(byte_radices) if len(layout) > 1
        ]
        self._plain_bytes = [
            byte for byte, layout in enumerate(byte_radices) if len(layout) == 1
        ]
        self._first_cells = np.tile(offsets[:-1], self._sweep_rows)
        self._stretches, self._n_cells = [], 0
        for packed_radices, segment in groupby(
            byte_radices, lambda layout: layout if len(layout) > 1 else None
        ):
            ends = np.cumsum(list(map(math.prod, segment)))
            cells = slice(self._n_cells, self._n_cells + ends[-1])
            self._stretches.append(
                (
                    cells,
                    ends[:-1],
                    packed_radices and _slot_inclusion_matrix(packed_radices),
                )
            )
            self._n_cells = cells.stop

    def sums(self, bins: np.ndarray, grad_hess: np.ndarray) -> np.ndarray:
        """Return the gradient, hessian and row count per slot, cumulative over each feature's bins."""
        return self.sums_of_each(bins, [grad_hess])[0]

    def sums_of_each(
        self,
        bins: np.ndarray,
        grad_hess_arrays: Sequence[np.ndarray],
        counts: np.ndarray | None = None,
    ) -> list[np.ndarray]:
        """Compute ``sums`` for several arrays over the same rows, counting the rows once unless ``counts`` is given."""
        totals = np.zeros((len(grad_hess_arrays), self._n_cells), complex)
        cell_counts = np.zeros(self._n_cells)
        # An unpickled array has its own dtype instance, which makes NumPy fall back to a much slower loop.
        grad_hess_arrays, counts_out = [gh.view(complex) for gh in grad_hess_arrays], (
            cell_counts if counts is None else None
        )
        if len(bins) <= self._sweep_rows:
            cells = bins.ravel() + self._first_cells[: bins.size]
            _accumulate_histogram(
                totals,
                counts_out,
                slice(0, self._n_cells),
                cells,
                [gh.repeat(self.n_bytes) for gh in grad_hess_arrays],
            )
        else:
            for start in range(0, len(bins), RUN_ROWS):
                chunk = slice(start, start + RUN_ROWS)
                self._add_plain(
                    totals,
                    counts_out,
                    bins[chunk].T,
                    [gh[chunk] for gh in grad_hess_arrays],
                )
            self._add_shared(totals, counts_out, bins.T, grad_hess_arrays)
        histograms = [
            self._running(np.array([total.real, total.imag, cell_counts]))
            for total in totals
        ]
        if counts is not None:
            for histogram in histograms:
                histogram[COUNT] = counts
        return histograms

    def go_left(self, bins: np.ndarray, test: Test) -> np.ndarray:
        feature, last_bin, missing_goes_left = test
        byte, stride, radix = self.digits[feature]
        values = np.ascontiguousarray(bins[:, byte])
        if 2 * (modulus := stride * radix) <= 256:
            quotient = values // modulus
            values = np.subtract(
                values, np.multiply(quotient, modulus, out=quotient), out=quotient
            )
        first_right = (last_bin + 1) * stride
        first_missing = modulus - stride
        if missing_goes_left and first_right < modulus:
            # Unsigned underflow wraps the left bins past the missing-value bin, so one comparison covers both.
            return values - first_right >= first_missing - first_right
        return values <= first_right - 1

    def _add_plain(
        self,
        totals: np.ndarray,
        cell_counts: np.ndarray | None,
        byte_columns: np.ndarray,
        grad_hess_arrays: list,
    ) -> None:
        """Accumulate a chunk of rows into the cells of the single-feature bytes.

        Each hessian is shifted by the largest offset that keeps the sums exact, so floor-dividing a cell's sum by the
        offset gives its row count. If the hessians in a cell add up to the offset or more, this overcounts, and that
        byte is recounted with ``bincount``.
        """
        if cell_counts is None or len(grad_hess_arrays) > 1 or not self._resolution:
            for byte in self._plain_bytes:
                _accumulate_histogram(
                    totals,
                    cell_counts,
                    self._byte_cells[byte],
                    byte_columns[byte],
                    grad_hess_arrays,
                )
            return
        offset = self._resolution * 2.0 ** (
            52 - ((n_rows := len(grad_hess_arrays[0])) - 1).bit_length()
        )
        shifted = [grad_hess_arrays[0] + offset * 1j]
        chunk_totals = np.zeros_like(totals)
        for byte in self._plain_bytes:
            _accumulate_histogram(
                chunk_totals, None, self._byte_cells[byte], byte_columns[byte], shifted
            )
        chunk_counts = np.floor(chunk_totals[0].imag / offset)
        if chunk_counts.sum() != n_rows * len(self._plain_bytes):
            for byte in self._plain_bytes:
                if (
                    byte_counts := chunk_counts[self._byte_cells[byte]]
                ).sum() != n_rows:
                    byte_counts[:] = np.bincount(
                        byte_columns[byte], minlength=len(byte_counts)
                    )
        chunk_totals.imag -= chunk_counts * offset
        totals += chunk_totals
        cell_counts += chunk_counts

    def _add_shared(
        self,
        totals: np.ndarray,
        cell_counts: np.ndarray | None,
        byte_columns: np.ndarray,
        grad_hess_arrays: list,
    ) -> None:
        """Accumulate rows into the cells of the multi-feature bytes.

        Runs of consecutive rows that match in all of these bytes are pre-aggregated if they are long enough on average.
        """
        shared_columns, run_lengths, is_run_start = (
            [byte_columns[byte] for byte in self._shared_bytes],
            None,
            np.zeros(len(grad_hess_arrays[0]), bool),
        )
        for values in shared_columns:
            is_run_start[1:] |= values[1:] != values[:-1]
        is_run_start[0] = True
        if shared_columns and _ALIKE_ROWS * np.count_nonzero(is_run_start) <= len(
            is_run_start
        ):
            starts = is_run_start.nonzero()[0]
            shared_columns, run_lengths = [
                values.take(starts) for values in shared_columns
            ], np.diff(starts, append=float(len(is_run_start)))
            grad_hess_arrays = [np.add.reduceat(gh, starts) for gh in grad_hess_arrays]
        for byte, values in zip(self._shared_bytes, shared_columns):
            _accumulate_histogram(
                totals,
                cell_counts,
                self._byte_cells[byte],
                values,
                grad_hess_arrays,
                run_lengths,
            )

    def _running(self, cell_stats: np.ndarray) -> np.ndarray:
        cumulative = []
        for cells, feature_boundaries, inclusion_matrix in self._stretches:
            values = cell_stats[:, cells]
            if inclusion_matrix is not None:
                cumulative.append(
                    values.reshape(-1, len(inclusion_matrix))
                    .dot(inclusion_matrix)
                    .reshape(3, -1)
                )
                continue
            if len(feature_boundaries):
                # Every feature's bins sum to the same total, so subtracting it at each boundary resets the cumsum.
                values[:, feature_boundaries] -= values[:, : feature_boundaries[0]].sum(
                    axis=1, keepdims=True
                )
            cumulative.append(values.cumsum(axis=1))
        return np.concatenate(cumulative, axis=1)[:, : len(self.features)]


def _accumulate_histogram(
    totals: np.ndarray,
    cell_counts: np.ndarray | None,
    cell_range: slice,
    cells: np.ndarray,
    grad_hess_arrays: Sequence[np.ndarray],
    copies: np.ndarray | None = None,
) -> None:
    """Scatter-add gradients and hessians into a range of cells, and count the rows, weighted by ``copies`` if given."""
    cells = cells.astype(np.intp, copy=False)
    for i, gh in enumerate(grad_hess_arrays):
        np.add.at(totals[i, cell_range], cells, gh)
    if cell_counts is not None:
        cell_counts[cell_range] += np.bincount(
            cells, copies, cell_range.stop - cell_range.start
        )


def _slot_inclusion_matrix(radices: Sequence[int]) -> np.ndarray:
    """Return a (byte value, slot) matrix that is 1 where the slot's cumulative sum includes the value."""
    values = np.arange(math.prod(radices))[:, None]
    strides = np.cumprod([1, *radices])
    return np.hstack(
        [
            values // stride % radix <= np.arange(radix)
            for stride, radix in zip(strides, radices)
        ],
        dtype=float,
    )
