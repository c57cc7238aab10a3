"""Exact top-k inner-product search over vectors bucketed by norm, based on LEMP (Teflioudi et al., 2015).

Once a query has k results scoring at least ``floor``, a vector can only improve them if its cosine similarity with
the query is at least ``floor / (query norm * vector norm)``. This local threshold is nearly constant within a bucket
of similar norms. If it exceeds 1, the whole bucket is pruned. Otherwise candidates are pruned by norm, by the feasible
range of one coordinate, or by a partial product over the bucket's main coordinates plus a norm bound on the rest.
The strategy that leaves the least work selects the candidates, whose exact products are then computed.

Spark partitions the vectors into blocks of bounded size, by descending norm. Searching the first block gives each
query its score threshold, after which it only searches blocks whose norms are large enough to beat it. Queries are
also partitioned into blocks, so neither side is broadcast and a task never holds more than one block of each.
"""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from evenkeel.execution import create_local_dataframe
from evenkeel.llm.batches import from_list_array, concat_ranges, find_runs
from evenkeel.llm.tables import (
    MaterializeFn,
    scratch_tables,
    get_shuffle_partitions,
    materialize,
)

BLOCK_ROWS = 16_384
BUCKET_ROWS = 1024
QUERY_BATCH_SIZE = 1024
BAND_RATIO = 1.1
# Cost of scoring one pair by random access, relative to one pair in a dense matrix product.
SCATTER_COST = 24
# Fraction of coordinates used for partial products, and number of queries sampled per bucket to see if they pay off.
MAIN_SHARE = 0.25
NUM_SAMPLE_QUERIES = 8
# Relative tolerance for widening bounds, far larger than any floating-point rounding error.
BOUND_TOLERANCE = 1e-9
MIN_NORM = 1e-140
MAX_NORM = 1e300
# Overflowing scores saturate at plus or minus this value, so they only raise an error if they reach the results.
OVERFLOW_SENTINELS = {"long": 2**63 - 1, "double": math.inf}


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_rows: int = BLOCK_ROWS,
    whole_numbers: bool = False,
) -> DataFrame:
    """Return each query's top ``k`` inner products, excluding its own id, as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Scores are exact longs if both hold
    integers, or doubles declared as ``whole_numbers``; otherwise they are doubles. Ties go to the smaller ``vec_id``,
    and a query gets fewer than ``k`` rows only if there are too few vectors. Shorter vectors are zero-padded.
    Rows are deduplicated by id, keeping the lexicographically greatest vector.

    Rows whose id, vector or any component is null or non-finite are dropped. Vectors with large norms are kept, but a
    result whose score overflows raises an error, as does a norm above 1e300. If either input is empty, so is the
    result. Intermediate tables are removed from shared storage, leaving only the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    element_types = (
        df.select("embedding").schema[0].dataType.elementType
        for df in (queries, vectors)
    )
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    with scratch_tables() as materialize_temp:
        queries, vectors = (
            materialize_temp(_prepare_vectors(df, numeric_type))
            for df in (queries, vectors)
        )
        hits = _search_all(
            queries,
            vectors,
            k,
            block_rows,
            "long" if whole_numbers else numeric_type,
            materialize_temp,
        )
        return materialize(hits, "top-hits")


def _search_all(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_rows: int,
    score_type: str,
    materialize_temp: MaterializeFn,
) -> DataFrame:
    """Search the first block for every query, then only the blocks that could improve on those results."""
    n_query_blocks = queries.count() // block_rows + 1
    n_vectors = vectors.count()
    queries = queries.withColumn(
        "query_block", F.pmod(F.xxhash64("vec_id"), F.lit(n_query_blocks))
    )
    block_rows = min(
        block_rows,
        n_vectors // (vectors.sparkSession.sparkContext.defaultParallelism + 1) + k + 1,
    )
    bands = NormBands(vectors, block_rows)
    blocks = bands.blocks().withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(n_query_blocks - 1)))
    )

    def search(query_df: DataFrame, vector_df: DataFrame, n_blocks: int) -> DataFrame:
        # Cells (query block x vector block) are small but CPU-heavy, so assign them round-robin, not by data size.
        n_tasks = min(
            max(n_blocks, 1) * n_query_blocks, get_shuffle_partitions(query_df)
        )
        cell = (F.col("block") * n_query_blocks + F.col("query_block")).cast("int")
        left, right = (
            df.withColumn("cell", cell).repartitionById(n_tasks, "cell")
            for df in (query_df, vector_df)
        )
        schema = f"query_id long, vec_id long, score {score_type}"
        cogrouped = left.groupBy("cell").cogroup(right.groupBy("cell"))
        return cogrouped.applyInArrow(
            lambda query_block, block: _search_block(query_block, block, k, score_type),
            schema,
        )

    unbounded_queries = queries.withColumns(
        {"block": F.lit(0), "floor": F.lit(-math.inf)}
    )
    initial_hits = materialize_temp(
        search(unbounded_queries, blocks.filter("block = 0"), 1)
    )
    valid_hits = initial_hits.filter(F.col("score") > -OVERFLOW_SENTINELS[score_type])
    min_scores = (
        valid_hits.groupBy("query_id")
        .agg(F.when(F.count("*") == k, F.min("score")))
        .toDF("vec_id", "floor")
    )
    bounded_queries = queries.join(min_scores, "vec_id", "left").withColumn(
        "floor", F.coalesce("floor", F.lit(-math.inf))
    )
    min_norm = F.when(
        F.col("floor") > 0, F.col("floor") * (1 - BOUND_TOLERANCE) / F.col("length")
    ).otherwise(0.0)
    probes = bounded_queries.withColumn("last", bands.last_block(min_norm)).filter(
        "last > 0"
    )
    probes = probes.withColumn("block", F.explode(F.sequence(F.lit(1), "last")))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    all_hits = initial_hits.union(
        search(probes, blocks.filter("block > 0"), (n_vectors - 1) // block_rows)
    )
    error_message = F.format_string(
        f"The product of vectors %d and %d overflows a {score_type}.",
        "query_id",
        "vec_id",
    )
    score = F.when(
        F.abs("score") < OVERFLOW_SENTINELS[score_type], F.col("score")
    ).otherwise(F.raise_error(error_message))
    top_hits = all_hits.withColumn("rank", rank).filter(F.col("rank") <= k)
    return top_hits.select("query_id", "rank", "vec_id", score.alias("score"))


class NormBands:
    """Histogram of vector norms in geometric bands, largest first. The range of doubles allows under 7,000 bands.

    Each band covers a contiguous range of positions in descending norm order. Its vectors are hashed across that
    range, so even heavily skewed norms are spread evenly over blocks.
    """

    def __init__(self, vectors: DataFrame, block_rows: int):
        self._block_rows = block_rows
        self._vectors = vectors.withColumn("band", F.ceil(F.log(BAND_RATIO, "length")))
        self._counts = sorted(
            self._vectors.groupBy("band").count().collect(), reverse=True
        )
        self._ends = list(accumulate(count for _, count in self._counts))

    def blocks(self) -> DataFrame:
        """Return the vectors with their assigned ``block``."""
        rows = [
            (band, end - count, count)
            for (band, count), end in zip(self._counts, self._ends)
        ]
        band_ranges = create_local_dataframe(
            self._vectors.sparkSession, rows, "band long, start long, count long"
        )
        position = F.col("start") + F.pmod(F.xxhash64("vec_id", "band"), "count")
        block = F.floor(position / self._block_rows).cast("int").alias("block")
        return self._vectors.join(F.broadcast(band_ranges), "band").select(
            "vec_id", "vector", "length", block
        )

    def last_block(self, min_norm: Column) -> Column:
        """Return the last block that may contain a vector with a norm of at least ``min_norm``."""
        upper_bounds = np.array(
            [BAND_RATIO**band * (1 + BOUND_TOLERANCE) for band, _ in self._counts]
        )
        last_blocks = np.array(
            [0, *((end - 1) // self._block_rows for end in self._ends)], np.int32
        )
        return F.get(
            F.lit(last_blocks),
            F.size(F.filter(F.lit(upper_bounds), lambda bound: bound >= min_norm)),
        )


class VectorBucket:
    """Vectors of similar norm, in descending norm order, with a sorted index on each normalized coordinate."""

    def __init__(self, vectors: np.ndarray, norms: np.ndarray):
        self._vectors = vectors.astype(np.float64)
        self._lengths = norms
        # Normalized coordinates lie in [-1, 1], so offsetting each axis by 4 lets all axes share one sorted array.
        shifted = (self._vectors / norms[:, None] + 4 * np.arange(vectors.shape[1])).T
        order = shifted.argsort(axis=1)
        self._rows = order.ravel()
        self._coordinates = np.take_along_axis(shifted, order, axis=1).ravel()
        axes_by_magnitude = np.argsort(-np.abs(self._vectors).sum(axis=0))
        self._main, self._minor = np.split(
            axes_by_magnitude, [math.ceil(MAIN_SHARE * len(axes_by_magnitude))]
        )

    def candidates(
        self,
        queries: np.ndarray,
        norms: np.ndarray,
        min_scores: np.ndarray,
        wanted: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, row) index pairs that include each query's top ``wanted`` rows reaching its minimum score."""
        directions = queries / norms[:, None]
        thresholds = min_scores / norms - BOUND_TOLERANCE * self._lengths[0]
        n_by_norm = np.searchsorted(-self._lengths, -thresholds, "right")
        starts, n_feasible = self._feasible(directions, thresholds / self._lengths[0])
        use_index = n_feasible * SCATTER_COST < n_by_norm
        indexed = np.flatnonzero(use_index)
        scanned = np.flatnonzero(~use_index)
        query_idx, scan_rows = self._scan(
            directions[scanned],
            thresholds[scanned],
            n_by_norm[scanned].max(initial=0),
            wanted,
        )
        index_rows = self._rows[concat_ranges(starts[indexed], n_feasible[indexed])]
        return np.concatenate(
            [scanned[query_idx], np.repeat(indexed, n_feasible[indexed])]
        ), np.concatenate([scan_rows, index_rows])

    def _scan(
        self, directions: np.ndarray, thresholds: np.ndarray, n_rows: int, wanted: int
    ) -> tuple[np.ndarray, ...]:
        """Return candidate pairs among the first ``n_rows`` rows.

        Uses partial products if they prune well on a sample of the queries, and full products otherwise.
        """
        sample_mask = (
            self._upper_bounds(directions[:NUM_SAMPLE_QUERIES], n_rows)
            >= thresholds[:NUM_SAMPLE_QUERIES, None]
        )
        if sample_mask.sum() * SCATTER_COST < sample_mask.size:
            return np.nonzero(
                self._upper_bounds(directions, n_rows) >= thresholds[:, None]
            )
        products = directions @ self._vectors[:n_rows].T
        is_candidate = products >= thresholds[:, None]
        if len(over_limit := np.flatnonzero(is_candidate.sum(axis=1) > wanted)):
            cutoff = (
                np.partition(products[over_limit], -wanted, axis=1)[:, -wanted]
                - BOUND_TOLERANCE * self._lengths[0]
            )
            is_candidate[over_limit] &= products[over_limit] >= cutoff[:, None]
        return np.nonzero(is_candidate)

    def _upper_bounds(self, directions: np.ndarray, n_rows: int) -> np.ndarray:
        """Return the partial products over the main coordinates plus the Cauchy-Schwarz bound on the rest."""
        left, right = (
            np.column_stack(
                [
                    matrix[:, self._main],
                    np.hypot.reduce(matrix[:, self._minor], axis=1, initial=0.0),
                ]
            )
            for matrix in (directions, self._vectors[:n_rows])
        )
        return left @ right.T

    def _feasible(
        self, directions: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each query's feasible range in the sorted index of its dominant axis.

        A vector that reaches the local threshold is within ``arccos(threshold)`` of the query, so their angles to the
        axis differ by at most that much. A non-positive threshold is not a valid bound for vectors with smaller norms,
        so it selects the whole axis.
        """
        axis = np.abs(directions).argmax(axis=1)
        angle = np.arccos(np.clip(directions[np.arange(len(axis)), axis], -1, 1))
        margin = np.where(
            thresholds > 0,
            np.arccos(np.clip(thresholds, 0, 1)) + math.sqrt(BOUND_TOLERANCE),
            math.pi,
        )
        low = np.cos(np.minimum(angle + margin, math.pi))
        high = np.cos(np.maximum(angle - margin, 0))
        starts = np.searchsorted(
            self._coordinates, 4 * axis + low - BOUND_TOLERANCE, "left"
        )
        return (
            starts,
            np.searchsorted(
                self._coordinates, 4 * axis + high + BOUND_TOLERANCE, "right"
            )
            - starts,
        )


def _prepare_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    """Drop invalid rows, deduplicate by id, and return ``vec_id``, ``vector`` and its L2 norm as ``length``.

    The norm is always positive. Components are scaled before squaring to avoid overflow.
    """
    components = F.col("embedding").cast("array<double>")
    valid_df = df.filter(
        F.col("vec_id").isNotNull()
        & F.forall(components, lambda x: F.abs(x) < math.inf)
    ).select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast(f"array<{numeric_type}>").alias("vector"),
        F.greatest(
            F.array_max(components), -F.array_min(components), F.lit(MIN_NORM)
        ).alias("peak"),
    )
    sum_squares = F.aggregate(
        "vector",
        F.lit(0.0),
        lambda acc, x: acc + (x / F.col("peak")) * (x / F.col("peak")),
    )
    valid_df = valid_df.withColumn(
        "length", F.col("peak") * F.sqrt(sum_squares) + MIN_NORM
    ).drop("peak")
    overflow_error = F.raise_error(
        F.format_string("The length of vector %d overflows.", "vec_id")
    )
    valid_df = valid_df.withColumn(
        "length",
        F.when(F.col("length") < MAX_NORM, F.col("length")).otherwise(overflow_error),
    )
    row_number = F.row_number().over(
        Window.partitionBy("vec_id").orderBy(F.desc("vector"))
    )
    return valid_df.withColumn("place", row_number).filter("place = 1").drop("place")


def _search_block(
    queries: pa.Table, vectors: pa.Table, k: int, score_type: str
) -> pa.Table:
    """Return each query's top ``k`` hits in one block, pruning vectors that cannot reach its ``floor`` score."""
    vectors = vectors.sort_by([("length", "descending"), ("vec_id", "ascending")])
    query_matrix, matrix = _to_padded_matrices(queries["vector"], vectors["vector"])
    keep_idx = _limit_duplicate_rows(matrix, k + 1)
    ids = vectors["vec_id"].to_numpy()[keep_idx]
    norms = vectors["length"].to_numpy()[keep_idx]
    matrix = matrix[keep_idx]
    query_ids = queries["vec_id"].to_numpy()
    query_norms = queries["length"].to_numpy()
    min_scores = queries["floor"].to_numpy().copy()
    score_fn = (
        _integer_inner_products if score_type == "long" else _float_inner_products
    )
    top_hits = (
        np.zeros(0, np.int64),
        np.zeros(0, np.int64),
        score_fn(query_matrix[:0], matrix[:0]),
    )
    start = 0
    while start < len(ids) and len(
        active := np.flatnonzero(
            min_scores <= query_norms * norms[start] * (1 + BOUND_TOLERANCE)
        )
    ):
        band_size = np.searchsorted(-norms, -norms[start] / BAND_RATIO, "right") - start
        bucket_slice = slice(
            start, start + np.clip(band_size, BUCKET_ROWS // 16, BUCKET_ROWS)
        )
        bucket = VectorBucket(matrix[bucket_slice], norms[bucket_slice])
        hits = [top_hits]
        for batch in np.array_split(active, -(-len(active) // QUERY_BATCH_SIZE)):
            query_idx, row_idx = bucket.candidates(
                query_matrix[batch], query_norms[batch], min_scores[batch], k + 1
            )
            not_self = query_ids[batch[query_idx]] != ids[start + row_idx]
            query_idx = batch[query_idx[not_self]]
            row_idx = start + row_idx[not_self]
            for chunk in np.array_split(
                np.arange(len(row_idx)), len(row_idx) * matrix.shape[1] // (1 << 20) + 1
            ):
                hits.append(
                    (
                        query_idx[chunk],
                        ids[row_idx[chunk]],
                        score_fn(
                            query_matrix[query_idx[chunk]], matrix[row_idx[chunk]]
                        ),
                    )
                )
        query_idx, hit_ids, scores = map(np.concatenate, zip(*hits))
        order = np.lexsort((hit_ids, -scores, query_idx))
        run_starts, counts = find_runs(query_idx[order])
        kth = order[run_starts[counts >= k] + k - 1]
        min_scores[query_idx[kth]] = np.maximum(min_scores[query_idx[kth]], scores[kth])
        top_idx = order[concat_ranges(run_starts, np.minimum(counts, k))]
        top_hits = (query_idx[top_idx], hit_ids[top_idx], scores[top_idx])
        start = bucket_slice.stop
    return pa.table(
        {
            "query_id": query_ids[top_hits[0]],
            "vec_id": top_hits[1],
            "score": top_hits[2],
        }
    )


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert list columns to matrices, zero-padded to a common width."""
    flattened = [from_list_array(column.combine_chunks()) for column in columns]
    width = max(np.diff(offsets).max(initial=1) for _, offsets in flattened)
    matrices = [
        np.zeros((len(offsets) - 1, width), values.dtype)
        for values, offsets in flattened
    ]
    for matrix, (values, offsets) in zip(matrices, flattened):
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrices


def _limit_duplicate_rows(matrix: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the indices of the first ``max_copies`` occurrences of each distinct row.

    Later duplicates lose every tie-break, so they can never appear in the results.
    """
    group_ids = np.unique(
        matrix.view(f"V{matrix.shape[1] * matrix.itemsize}").ravel(),
        return_inverse=True,
    )[1]
    order = np.argsort(group_ids, kind="stable")
    run_starts, counts = find_runs(group_ids[order])
    return np.sort(order[concat_ranges(run_starts, np.minimum(counts, max_copies))])


def _float_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products with a fixed summation order, so that identical vectors tie exactly."""
    sums = (left * right).cumsum(axis=1)[:, -1]
    return np.where(np.isnan(sums), math.inf, sums)


def _integer_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact row-wise inner products, falling back to Python integers where int64 might overflow."""
    sums = np.zeros(len(left), np.int64)
    limit = OVERFLOW_SENTINELS["long"]
    fits_int64 = (
        np.prod(
            [np.abs(matrix.astype(float)).sum(axis=1) + 1 for matrix in (left, right)],
            axis=0,
        )
        < limit / 2
    )
    sums[fits_int64] = (
        left[fits_int64].astype(np.int64) * right[fits_int64].astype(np.int64)
    ).sum(axis=1)
    for i in np.flatnonzero(~fits_int64):
        sums[i] = max(
            -limit, min(sum(int(x) * int(y) for x, y in zip(left[i], right[i])), limit)
        )
    return sums
