"""Connected components of a document graph, using local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.tables import scratch_tables, materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edge_pairs: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the smallest reachable id) for a ``doc_id, other_id`` edge list.

    Each iteration contracts every node into whichever of itself and its neighbours comes first in a random order,
    which shrinks both chains and stars by a constant factor. High-degree nodes are handled by map-side aggregation
    and skew join splitting. Once at most ``edges_per_task`` edges remain, a single task finishes the computation.
    Every iteration and the result are materialized as tables in the shared folder.
    """
    with scratch_tables() as checkpoint:
        edges, contractions = (
            checkpoint(_deduplicate_edges(edge_pairs.select("doc_id", "other_id"))),
            [],
        )
        while edges.count() > edges_per_task:
            endpoints = edges.select(
                F.explode(F.array("one", "other")).alias("node"),
                F.array("one", "other").alias("ends"),
            )
            neighbours = endpoints.select("node", F.explode("ends").alias("near"))
            target = F.min_by("near", F.xxhash64("near", F.lit(len(contractions))))
            contractions.append(
                mapping := checkpoint(
                    neighbours.groupBy("node").agg(target.alias("into"))
                )
            )
            relabelled = edges.join(mapping.toDF("one", "new_one"), "one").join(
                mapping.toDF("other", "new_other"), "other"
            )
            edges = checkpoint(
                _deduplicate_edges(relabelled.select("new_one", "new_other"))
            )

        roots = edges.coalesce(1).mapInArrow(
            _find_local_components, "node long, root long"
        )
        for mapping in reversed(contractions):
            with_roots = mapping.join(roots.toDF("into", "root"), "into", "left")
            roots = checkpoint(
                with_roots.select("node", F.coalesce("root", "into").alias("root"))
            )
        if contractions:
            min_ids = checkpoint(
                roots.groupBy("root").agg(F.min("node").alias("least"))
            )
            roots = roots.join(min_ids, "root").select("node", "least")
        return materialize(roots.toDF("doc_id", "component_id"), "components")


def _deduplicate_edges(pairs: DataFrame) -> DataFrame:
    """Order each edge's endpoints, then drop self-loops and duplicates."""
    ordered = pairs.select(
        F.least(*pairs.columns).alias("one"), F.greatest(*pairs.columns).alias("other")
    )
    return ordered.filter("one != other").distinct()


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    edges = pa.concat_batches(batches)
    nodes, endpoints = np.unique(
        [edges["one"].to_numpy(), edges["other"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (is_unmerged := roots[endpoints[0]] != roots[endpoints[1]]).any():
        endpoints = roots[endpoints[:, is_unmerged]]
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})
