"""A decision tree stored as a DataFrame of nodes, so it need not fit in the memory of a single process.

A tree within the size limit is shipped to every task and applied map-side. A larger tree is split into subtrees within
that limit, and only the top of the tree is shipped. It routes each row to a subtree, and one shuffle co-locates them.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.execution import TooManyRowsError, create_local_dataframe
from evenkeel.models.arrays import to_matrix
from evenkeel.storage import write_table

NODES = "node long, depth int, shares array<double>, position int, cut double"
MAX_SENT_NODES = 1_000_000
MAX_CROWN_NODES = 5_000_000
# To limit skew, a subtree gets one replica per this many rows routed to it.
ROWS_PER_COPY = 4_000_000

_LEAF = "node long, depth int, shares array<double>"


@dataclass(frozen=True)
class TableTree:
    """A decision tree with one row per ``node`` in ``nodes``, holding its ``depth`` and class proportions (``shares``).

    Split nodes also have a feature index (``position``) and a threshold (``cut``). The root is node 1, and the children
    of node n are 2n and 2n + 1. Missing values and values at or below the threshold go left.
    """

    nodes: DataFrame

    def transform(self, examples: DataFrame) -> DataFrame:
        return self.transform_with_leaves(examples).drop("leaf", "leaf_depth")

    def transform_with_leaves(self, examples: DataFrame) -> DataFrame:
        """Add the ``probabilities``, ``leaf`` and ``leaf_depth`` columns."""
        if self._find_leaf:
            scored_df = examples.withColumn("_last", self._find_leaf("features"))
        else:
            scored_df = self._place_by_branch(examples)
        fields = {"probabilities": "shares", "leaf": "node", "leaf_depth": "depth"}
        return scored_df.withColumns(
            {name: F.col("_last")[field] for name, field in fields.items()}
        ).drop("_last")

    def save(
        self, spark: SparkSession, path: str, feature_names: Sequence[str]
    ) -> None:
        write_table(self.nodes, f"{path}/nodes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TableTree":
        return cls(spark.read.schema(NODES).parquet(f"{path}/nodes"))

    @cached_property
    def _find_leaf(self) -> Callable[[str], Column] | None:
        """A UDF that maps features to their leaf, or None if the tree is too large to ship to every task."""
        return (
            None
            if self.nodes.count() > MAX_SENT_NODES
            else F.arrow_udf(_make_leaf_finder(self.nodes.toArrow()), _LEAF)
        )

    @cached_property
    def _crown(self) -> pa.Table:
        """The top of the tree: nodes whose subtrees are too large to ship, plus their other children as leaves."""
        ancestors_df = self.nodes.selectExpr(
            "node", "explode(sequence(0, depth)) AS up"
        )
        subtree_sizes_df = ancestors_df.groupBy(
            F.expr("shiftright(node, up)").alias("node")
        ).count()
        oversized_df = subtree_sizes_df.filter(F.col("count") > MAX_SENT_NODES)
        top_nodes = (
            self.nodes.join(oversized_df, "node", "left_semi")
            .limit(MAX_CROWN_NODES + 1)
            .toArrow()
        )
        if len(top_nodes) > MAX_CROWN_NODES:
            raise TooManyRowsError(
                f"Expected at most {MAX_CROWN_NODES:,} nodes above the branches, but there are more."
            )
        node_ids = top_nodes["node"].to_numpy()
        root_ids = np.setdiff1d([2 * node_ids, 2 * node_ids + 1], node_ids)
        return pa.concat_tables(
            [top_nodes, pa.table({"node": root_ids})], promote_options="default"
        )

    def _place_by_branch(self, examples: DataFrame) -> DataFrame:
        """Find each row's leaf by shuffling on subtree. Rows are counted first so hot subtrees can be salted."""
        spark = examples.sparkSession
        top_tree = self._crown
        subtree_id = F.arrow_udf(_make_leaf_finder(top_tree), _LEAF)("features")[
            "node"
        ].alias("branch")
        row_counts = examples.select(subtree_id).groupBy("branch").count().collect()
        replicas = [
            (root_id, math.ceil(n_rows / ROWS_PER_COPY))
            for root_id, n_rows in row_counts
        ]
        replicas = F.broadcast(
            create_local_dataframe(spark, replicas, "branch long, n_copies int")
        )

        rows_df = examples.select(F.struct("*").alias("row"), subtree_id).join(
            replicas, "branch", "left"
        )
        rows_df = rows_df.select(
            "branch", F.pmod(F.spark_partition_id(), "n_copies").alias("copy"), "row"
        )
        root_ids = top_tree["node"].filter(top_tree["position"].is_null()).to_numpy()
        nodes_df = self.nodes.select(
            F.struct("*").alias("_last"), _find_subtree_root(root_ids).alias("branch")
        )
        nodes_df = nodes_df.join(replicas, "branch").selectExpr(
            "branch", "explode(sequence(0, n_copies - 1)) AS copy", "_last"
        )

        combined_df = nodes_df.unionByName(
            rows_df, allowMissingColumns=True
        ).repartition("branch", "copy")
        combined_df = combined_df.sortWithinPartitions(
            "branch", "copy", F.col("_last").isNull()
        )
        output_schema = combined_df.select(
            "row", F.lit(None).cast(f"struct<{_LEAF}>").alias("_last")
        ).schema
        return combined_df.mapInArrow(_traverse_subtrees, output_schema).select(
            "row.*", "_last"
        )


def _make_leaf_finder(table: pa.Table) -> Callable[[pa.Array], pa.Array]:
    """Build a function that maps features to their leaf, starting from the topmost node in ``table``."""
    table = table.sort_by("node")
    node_ids, positions, thresholds = (
        table[name].fill_null(-1).to_numpy() for name in ("node", "position", "cut")
    )
    left_indices = np.searchsorted(node_ids, 2 * node_ids)
    node_structs = (
        table.select(["node", "depth", "shares"]).to_struct_array().combine_chunks()
    )

    def find_leaf(features: pa.Array) -> pa.Array:
        inputs = to_matrix(features, len(features[0]))
        node_indices = np.zeros(len(inputs), np.int64)
        active = np.arange(len(inputs))
        while len(active := active[positions[node_indices[active]] >= 0]):
            current = node_indices[active]
            node_indices[active] = left_indices[current] + (
                inputs[active, positions[current]] > thresholds[current]
            )
        return node_structs.take(node_indices)

    return find_leaf


def _find_subtree_root(root_ids: np.ndarray) -> Column:
    """Return each ``node``'s subtree root from the sorted ``root_ids``, or 0 for nodes above all subtrees."""

    @F.arrow_udf("long")
    def find_root(node_ids: pa.Array) -> pa.Array:
        ancestors = node_ids.to_numpy().copy()
        active = np.arange(len(node_ids))
        while len(active):
            is_root = (
                root_ids.take(np.searchsorted(root_ids, ancestors[active]), mode="clip")
                == ancestors[active]
            )
            active = active[~is_root & (ancestors[active] > 0)]
            ancestors[active] >>= 1
        return pa.array(ancestors)

    return find_root("node")


def _traverse_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find each row's leaf, buffering only the nodes. A subtree's nodes must arrive before its rows, which stream."""
    current_key = None
    node_batches = []
    find_leaf = None
    for batch in batches:
        keys = np.column_stack(
            [batch["branch"], batch["copy"], batch["_last"].is_null()]
        )
        starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            *group_key, is_data = keys[start].tolist()
            if group_key != current_key:
                current_key = group_key
                node_batches = []
                find_leaf = None
            if is_data:
                rows = batch["row"][start:end]
                find_leaf = find_leaf or _make_leaf_finder(
                    pa.Table.from_batches(node_batches)
                )
                yield pa.record_batch(
                    {"row": rows, "_last": find_leaf(rows.field("features"))}
                )
            else:
                node_batches.append(
                    pa.RecordBatch.from_struct_array(batch["_last"][start:end])
                )
