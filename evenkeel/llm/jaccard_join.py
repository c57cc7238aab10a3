"""Exact Jaccard similarity join over word shingles, using parity sketches to group near-duplicate documents.

Each shingle flips one bit of its document's sketch. Shared shingles cancel out, so the Hamming distance between two
sketches is at most the size of the sets' symmetric difference. For similar sets of given sizes, that has a bound ``t``.

1. *Sketching.* Documents are bucketed into size bands, and each band's sketches are split into well over ``t`` blocks.
2. *Candidate generation.* Similar sketches differ in at most ``t`` blocks, so by the pigeonhole principle they share
   one of their ``t + 1`` rarest. Documents that share such a block form a candidate group (``hood``), keyed by the
   block's first document. Edited copies of a text would produce almost one group per copy, so such overlapping groups
   are merged.
3. *Verification.* Within a candidate group, pairs within the Hamming bound have their sets compared, unless other links
   already connect them. A cluster of duplicates therefore costs only a few comparisons per document.
4. *Skew handling.* A group too large for one task (a ``crowd``) is partitioned into cells that share a few pivots.
   Documents that remain unconnected, and have enough shingles in common with other components, are then compared with
   the whole group on a grid of cells.

Shingles are compared by their 64-bit hashes. Nothing is capped or sampled. Grouping does not need the full list of
similar pairs, which is quadratic in the size of a near-duplicate cluster, so that list is only computed on request.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.llm.batches import (
    from_binary_array,
    map_batches,
    map_groups,
    iter_slices,
    make_text_udf,
    to_binary_array,
    to_list_array,
)
from evenkeel.llm.components import connected_components
from evenkeel.llm.parity_sketches import SKETCH_SCHEMA, Similarity
from evenkeel.llm.shared_keys import find_shared_keys
from evenkeel.llm.tables import (
    MaterializeFn,
    select_id_and_text,
    look_up,
    scratch_tables,
    repartition_if_small,
    split_by_bloom_filter,
    materialize,
    unique_column_name,
)
from evenkeel.storage import scratch_table

RANDOM_PIVOTS = 3
# Each set is replicated along a whole grid row or column, so those take this many cells' documents if the shingles fit.
CELLS_PER_SIDE = 8


@dataclass(frozen=True)
class SimilarPairs:
    """All similar pairs of a join, with identical shingle sets collapsed to one canonical document.

    ``copies`` maps each linked ``doc_id`` to its ``original`` (the smallest id with the same set) and the ``n_copies``
    of that set. ``pairs`` contains each similar pair of originals once, with ``doc_id > other_id``.
    """

    copies: DataFrame
    pairs: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``doc_id`` and ``n_links``, the number of other documents similar to it, omitting zero counts."""
        originals = self.copies.filter("doc_id = original").select(
            F.col("doc_id").alias("other_id"), "n_copies"
        )
        symmetric_pairs = self.pairs.union(
            self.pairs.select("other_id", "doc_id")
        ).toDF("original", "other_id")
        near_counts = (
            symmetric_pairs.join(originals, "other_id")
            .groupBy("original")
            .agg(F.sum("n_copies").alias("n_near"))
        )
        # Materialize first: Spark only splits a skewed join key if the other side is not an aggregate on the same key.
        near_counts = materialize(near_counts, "near-counts")
        n_links = F.col("n_copies") - 1 + F.coalesce("n_near", F.lit(0))
        return self.copies.join(near_counts, "original", "left").select(
            "doc_id", n_links.alias("n_links")
        )


@dataclass(frozen=True)
class NearDuplicates:
    """The result of a Jaccard join.

    ``documents`` is the input deduplicated by id. ``sizes`` has each row's ``doc_id`` and ``n_shingles``. ``links``
    has enough verified pairs ``doc_id, other_id`` to connect every component, and ``components`` has
    ``doc_id, component_id`` for the linked documents. ``all_links`` is only set if it was requested.
    """

    documents: DataFrame
    sizes: DataFrame
    links: DataFrame
    components: DataFrame
    all_links: SimilarPairs | None = None

    def classes(self) -> DataFrame:
        """Return every document's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component).

        Also includes ``n_links`` if ``all_links`` is set.
        """
        labelled = self.sizes.join(self.components, "doc_id", "left")
        if self.all_links:
            labelled = labelled.join(
                self.all_links.link_counts(), "doc_id", "left"
            ).fillna({"n_links": 0})
        return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))

    def representatives(self) -> DataFrame:
        """Return the documents with all their columns, keeping only the smallest id of each component."""
        original_col = unique_column_name(self.documents, "original")
        flagged = look_up(
            self.documents,
            self.components.filter("doc_id != component_id"),
            original_col,
        )
        return flagged.filter(F.col(original_col).isNull()).drop(original_col)


@dataclass(frozen=True)
class JaccardJoin:
    """Exact Jaccard self-join, verified in cells of up to about ``cell_documents`` sets and ``cell_shingles`` shingles."""

    similarity: Similarity = Similarity()
    cell_documents: int = 256
    cell_shingles: int = 500_000

    def run(self, documents: DataFrame, all_links: bool = False) -> NearDuplicates:
        """Find near duplicates by comparing full texts of any length, after ASCII lowercasing.

        A text shorter than one shingle is treated as a single shingle. A null text, or one without words, has no
        shingles and is never linked. The ``percent`` threshold is inclusive. Rows that share an id are deduplicated,
        keeping the greatest text. A row with a null id is never linked and has a null component. Other columns are
        passed through, and empty input produces empty tables.
        """
        documents = deduplicate_by_id(documents)
        texts = repartition_if_small(select_id_and_text(documents))
        with scratch_tables() as keep:
            with scratch_table(
                map_batches(texts, self.similarity.sketch, SKETCH_SCHEMA)
            ) as sketches:
                sizes = materialize(
                    sketches.filter("own_band").select("doc_id", "n_shingles"),
                    "shingle-counts",
                )
                block_keys = sketches.filter("doc_id IS NOT NULL").select(
                    "doc_id", "keys"
                )
                with scratch_table(find_shared_keys(block_keys)) as shared_keys:
                    members = keep(
                        _build_candidate_groups(sketches.drop("keys"), shared_keys)
                    )

            members = self._united(members, keep)
            oversized_groups = keep(self._crowds(members))
            links = materialize(
                self._verify(
                    _first_cells(members, oversized_groups), self._sets(texts, members)
                ),
                "links",
            )
            components = connected_components(links)
            if not oversized_groups.isEmpty():
                oversized_members = members.join(
                    oversized_groups, "hood", "left_semi"
                ).join(components, "doc_id", "left")
                oversized_members = oversized_members.withColumn(
                    "component_id", F.coalesce("component_id", "doc_id")
                )
                if (
                    extra_links := self._links_across_cells(
                        keep(oversized_members), texts, keep
                    )
                ) is not None:
                    links = links.union(extra_links)
                    components = connected_components(links)
            pairs = (
                self._all_links(members, components, texts, keep) if all_links else None
            )
        return NearDuplicates(documents, sizes, links, components, pairs)

    def _all_links(
        self,
        members: DataFrame,
        components: DataFrame,
        texts: DataFrame,
        keep: MaterializeFn,
    ) -> SimilarPairs:
        """Find all similar pairs by comparing, on a grid, distinct sets in the same candidate group and component."""
        shingle_sets = keep(
            self._sets(texts, components).join(components, "doc_id", "left_semi")
        )
        digests = keep(
            shingle_sets.select(
                "doc_id", F.unhex(F.sha2("shingles", 256)).alias("digest")
            )
        )
        digest_groups = keep(
            digests.groupBy("digest").agg(
                F.min("doc_id").alias("original"), F.count("*").alias("n_copies")
            )
        )
        copies = materialize(
            digests.join(digest_groups, "digest").drop("digest"), "copies"
        )

        originals = members.join(
            copies.filter("doc_id = original"), "doc_id", "left_semi"
        ).join(components, "doc_id")
        all_pairs_cols = {
            "hood": F.xxhash64("hood", "component_id"),
            "component_id": F.col("doc_id"),
            "stray": F.lit(True),
        }
        originals = keep(originals.withColumns(all_pairs_cols))
        grid_shape = (
            self._n_cells(F.lit(True)).alias(name) for name in ("n_rows", "n_columns")
        )
        grids = keep(
            originals.groupBy("hood")
            .agg(*grid_shape, F.count("*").alias("n_sets"))
            .filter("n_sets > 1")
        )
        pairs = self._verify(
            _assign_grid_cells(originals.join(grids, "hood")),
            shingle_sets,
            spanning=False,
        )
        return SimilarPairs(copies, materialize(pairs.distinct(), "similar-pairs"))

    def _sets(self, texts: DataFrame, wanted: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``shingles`` and ``n_shingles`` for ``wanted`` documents and Bloom filter false positives."""
        compute_shingle_sets = self.similarity.shingle_sets
        shingle_udf = make_text_udf(
            lambda text_batch: to_binary_array(*compute_shingle_sets(text_batch)),
            "binary",
        )
        shingle_sets = split_by_bloom_filter(texts, wanted)[0].select(
            "doc_id", shingle_udf("text").alias("shingles")
        )
        return shingle_sets.withColumn("n_shingles", F.expr("length(shingles) div 8"))

    def _n_cells(self, condition: Column, doc_limit_factor: int = 1) -> Column:
        """Count the cells needed for a group's rows matching ``condition``, with a scaled per-cell document limit."""
        total_shingles = F.sum(F.when(condition, F.col("n_shingles")))
        return F.ceil(
            F.greatest(
                F.count_if(condition) / (doc_limit_factor * self.cell_documents),
                total_shingles / self.cell_shingles,
            )
        )

    def _united(self, members: DataFrame, keep: MaterializeFn) -> DataFrame:
        """Merge candidate groups with the same most common ``home``, if doing so shuffles fewer shingles.

        Groups are never split, so no candidate pair is lost.
        """
        home_counts = members.groupBy("hood", "home").count()
        most_common_home = F.max_by("home", F.struct("count", "home"))
        unmerged = keep(
            members.drop("home").join(
                keep(home_counts.groupBy("hood").agg(most_common_home.alias("family"))),
                "hood",
            )
        )
        merged = unmerged.withColumn("hood", F.col("family")).distinct()

        def estimate_shuffle_cost(groups: DataFrame, sign: float) -> DataFrame:
            worst_case_cost = sign * F.sum("n_shingles") * self._n_cells(F.lit(True))
            return groups.groupBy("family", "hood").agg(worst_case_cost.alias("load"))

        savings = (
            estimate_shuffle_cost(unmerged, 1.0)
            .union(estimate_shuffle_cost(merged, -1.0))
            .groupBy("family")
            .agg(F.sum("load").alias("saved"))
        )
        with_savings = unmerged.join(
            keep(savings.filter("saved > 0")), "family", "left"
        )
        return keep(
            with_savings.selectExpr(
                "if(saved > 0, family, hood) AS hood", "doc_id", "n_shingles"
            ).distinct()
        )

    def _crowds(self, members: DataFrame) -> DataFrame:
        """Return groups that need multiple cells, with their pivots: the smallest document and a few random ones."""
        sort_keys = [
            F.col("n_shingles"),
            *(F.xxhash64("doc_id", F.lit(seed)) for seed in range(RANDOM_PIVOTS)),
        ]
        pivots = F.array_distinct(
            F.array(*(F.min_by("doc_id", sort_key) for sort_key in sort_keys))
        )
        group_sizes = members.groupBy("hood").agg(
            self._n_cells(F.lit(True)).alias("n_cells"), pivots.alias("pivots")
        )
        return group_sizes.filter("n_cells > 1")

    def _links_across_cells(
        self, oversized_members: DataFrame, texts: DataFrame, keep: MaterializeFn
    ) -> DataFrame | None:
        """Return the missing links between the components of each oversized group, or None if there are none."""
        is_disconnected = F.min("component_id") != F.max("component_id")
        disconnected_groups = (
            oversized_members.groupBy("hood")
            .agg(is_disconnected.alias("apart"), F.min("n_shingles").alias("smallest"))
            .filter("apart")
        )
        if (disconnected_groups := keep(disconnected_groups)).isEmpty():
            return None
        oversized_members = oversized_members.join(disconnected_groups, "hood")
        doc_components = keep(
            oversized_members.select("doc_id", "component_id").distinct()
        )
        shingle_sets = keep(
            self._sets(texts, doc_components).join(doc_components, "doc_id")
        )

        # Prune documents that only share a common passage: too few of their shingles occur outside their own component.
        cross_component_keys = find_shared_keys(
            shingle_sets.select("component_id", "shingles"), _shingles_by_component
        )
        overlaps = (
            cross_component_keys.groupBy("doc_id")
            .count()
            .toDF("component_id", "overlap")
        )
        size = F.col("n_shingles")
        overlap = F.least("overlap", "n_shingles")
        percent = self.similarity.percent
        could_link = (100 + percent) * overlap >= percent * (
            size + F.greatest("smallest", overlap)
        )
        candidates = keep(
            oversized_members.join(keep(overlaps), "component_id").filter(could_link)
        )

        component_sizes = candidates.groupBy("hood", "component_id").count()
        largest_components = keep(
            component_sizes.groupBy("hood").agg(
                F.max_by("component_id", "count").alias("main")
            )
        )
        # Materialize first: Spark only splits a skewed group if the join does not feed an aggregate on the same key.
        candidates = keep(
            candidates.join(largest_components, "hood").withColumn(
                "stray", F.col("component_id") != F.col("main")
            )
        )
        axis_conditions = {"n_rows": F.col("stray"), "n_columns": F.lit(True)}
        grid_shape = (
            self._n_cells(condition, CELLS_PER_SIDE).alias(name)
            for name, condition in axis_conditions.items()
        )
        if (
            grids := keep(
                candidates.groupBy("hood").agg(*grid_shape).filter("n_rows > 0")
            )
        ).isEmpty():
            return None
        extra_links = materialize(
            self._verify(
                _assign_grid_cells(candidates.join(grids, "hood")),
                shingle_sets.drop("component_id"),
            ),
            "links",
        )
        return None if extra_links.isEmpty() else extra_links

    def _verify(
        self, cells: DataFrame, shingle_sets: DataFrame, spanning: bool = True
    ) -> DataFrame:
        """Return links that connect all similar documents in each ``cell``, given their current ``component_id``."""
        cell_sets = cells.join(shingle_sets, "doc_id")
        link_fn = partial(self.similarity.link_cells, spanning=spanning)
        return map_groups(
            cell_sets,
            ["cell"],
            link_fn,
            "doc_id long, other_id long",
            ["n_shingles", "doc_id"],
        )


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep the row with the greatest text for each id. Rows with null or unique ids are not shuffled."""
    duplicate_ids = (
        documents.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL")
    )
    if (duplicate_ids := materialize(duplicate_ids, "repeated-ids")).isEmpty():
        return documents
    possible_duplicates, unique_rows = split_by_bloom_filter(
        documents.filter("doc_id IS NOT NULL"), duplicate_ids
    )
    rank_col = unique_column_name(documents, "place")
    ordering = (F.desc("text"), F.to_json(F.struct("*")))
    ranked = possible_duplicates.withColumn(
        rank_col, F.row_number().over(Window.partitionBy("doc_id").orderBy(*ordering))
    )
    return (
        ranked.filter(F.col(rank_col) == 1)
        .drop(rank_col)
        .union(unique_rows)
        .union(documents.filter("doc_id IS NULL"))
    )


def _build_candidate_groups(sketches: DataFrame, shared_keys: DataFrame) -> DataFrame:
    """Return ``hood, doc_id, n_shingles`` for each sketch's shared blocks, skipping its ``spare`` most common ones.

    A sketch's ``home`` is the candidate group that holds most of its shared blocks, including the skipped ones.
    """
    key_counts = shared_keys.filter("doc_id = first_holder").drop("doc_id")
    backfilled = (
        shared_keys.filter("n_holders IS NULL")
        .select("doc_id", "key")
        .join(key_counts, "key")
    )
    blocks = shared_keys.filter("n_holders IS NOT NULL").unionByName(backfilled)
    block_counts = blocks.groupBy(
        "doc_id",
        F.col("key").bitwiseAND(1).alias("parity"),
        "n_holders",
        "first_holder",
    ).count()
    block_counts = (
        block_counts.join(sketches, "doc_id")
        .filter("parity = band % 2")
        .repartition("doc_id")
    )
    by_frequency_desc = Window.partitionBy("doc_id", "band").orderBy(
        F.desc("n_holders"), "first_holder"
    )
    block_counts = block_counts.withColumn("hood", F.xxhash64("first_holder", "band"))
    block_counts = block_counts.withColumn(
        "n_blocks", F.sum("count").over(Window.partitionBy("doc_id", "band", "hood"))
    )
    primary_group = F.max(F.struct("n_blocks", "hood")).over(
        Window.partitionBy("doc_id", "band")
    )["hood"]
    rarest_blocks = block_counts.withColumns(
        {"home": primary_group, "so_far": F.sum("count").over(by_frequency_desc)}
    ).filter("so_far > spare")
    return rarest_blocks.select("hood", "doc_id", "n_shingles", "home").distinct()


def _first_cells(members: DataFrame, crowds: DataFrame) -> DataFrame:
    """Assign one cell per group, but hash-partition oversized groups and replicate their pivots to every cell."""
    bucket = F.pmod(F.xxhash64("doc_id", "hood"), F.coalesce("n_cells", F.lit(1)))
    bucketed = members.join(crowds, "hood", "left").select(
        "hood", bucket.alias("part"), "doc_id"
    )
    bucket_pivots = crowds.select(
        "hood", F.explode(_numbers(F.col("n_cells"))).alias("part"), "pivots"
    )
    assignments = bucketed.union(
        bucket_pivots.select("hood", "part", F.explode("pivots"))
    )
    return assignments.select(
        F.xxhash64("hood", "part").alias("cell"),
        "doc_id",
        F.col("doc_id").alias("component_id"),
    )


def _assign_grid_cells(members: DataFrame) -> DataFrame:
    """Replicate each member along a grid column, and each ``stray`` also along a row to pair it with every member."""
    row, column = (
        F.pmod(F.xxhash64("doc_id"), count_col) for count_col in ("n_rows", "n_columns")
    )
    column_cells = F.transform(
        _numbers(F.col("n_rows")), lambda i: F.xxhash64("hood", i, column)
    )
    row_cells = F.transform(
        _numbers(F.col("n_columns")), lambda j: F.xxhash64("hood", row, j)
    )
    cells = F.when(F.col("stray"), F.array_union(column_cells, row_cells)).otherwise(
        column_cells
    )
    return members.select(F.explode(cells).alias("cell"), "doc_id", "component_id")


def _numbers(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), count - 1)


def _shingles_by_component(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each shingle set as ``keys``, with its component id as the ``doc_id``."""
    for batch in (
        full_batch[row_slice]
        for full_batch in batches
        for row_slice in iter_slices(full_batch["shingles"])
    ):
        keys = to_list_array(*from_binary_array(batch["shingles"], np.int64))
        yield pa.record_batch({"doc_id": batch["component_id"], "keys": keys})
