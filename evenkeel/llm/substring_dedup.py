"""Remove long substrings that already occur in an earlier document, using seed-and-extend matching.

1. *Seed.* Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the half-window with the minimum hash as each
   window's anchor. Identical windows select identical anchors, so only anchors shared by multiple documents matter.
2. *Extend.* Occurrences of a shared anchor are grouped along with their left and right context, and each match
   against the earliest occurrence is extended in both directions. A match of at least one window is a duplicate.
   This runs within each task first and then across each task's earliest occurrences, so common passages cause no skew.
3. *Verify.* A window that differs from the earliest occurrence may still match a later one. These few windows, at
   match boundaries, are compared by hash.

Overlapping duplicates are then merged into maximal spans. Anchors are compared by 64-bit hashes and context words
by 32-bit hashes. Only documents with a shared anchor are shuffled.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.llm.batches import (
    lengths_to_offsets,
    from_list_array,
    map_batches,
    map_groups,
    find_runs,
    make_text_udf,
    to_binary_array,
    to_list_array,
)
from evenkeel.llm.seeds import REPEAT, SPAN_SCHEMA, SeedMatcher
from evenkeel.llm.shared_keys import find_shared_keys
from evenkeel.llm.tables import (
    select_id_and_text,
    look_up,
    repartition_if_small,
    split_by_bloom_filter,
    materialize,
    unique_column_name,
)
from evenkeel.llm.words import Words
from evenkeel.storage import scratch_table

CLEANED_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start long, end long>>"


def remove_duplicate_substrings(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``n_words``, ``n_removed`` and ``removed`` to every row.

    A word is a duplicate if it is in a run of ``window`` words that also occurs in a document with a smaller id.
    ``removed`` lists the maximal duplicate spans as ``[start, end)`` word ranges in the original text. Each word is
    removed with its trailing whitespace; all other characters are preserved. Matching uses the full input texts,
    regardless of length.

    Null, empty and short texts are unchanged, as is repetition within a single document. Rows that share an id are
    each compared against smaller ids only. Rows with a null id are excluded from matching. Other columns are preserved
    unless their names collide with the three new columns. Empty input yields empty output.
    """
    spans_col = unique_column_name(documents, "spans")
    cleaned_col = unique_column_name(documents, "cleaned")
    text = F.col("text").cast("string")
    duplicates_df = _find_duplicate_spans(
        select_id_and_text(documents), SeedMatcher(window)
    )
    joined_df = look_up(
        repartition_if_small(documents), duplicates_df, spans_col, [_text_hash(text)]
    )
    # Mark the UDF nondeterministic so Catalyst does not evaluate it again for a downstream filter on the counts.
    cleaned_df = joined_df.withColumn(
        cleaned_col,
        make_text_udf(_remove_spans, CLEANED_SCHEMA).asNondeterministic()(
            text, F.col(spans_col)
        ),
    )
    fields = ("text", "n_words", "n_removed", "removed")
    return cleaned_df.withColumns(
        {name: F.col(cleaned_col)[name] for name in fields}
    ).drop(spans_col, cleaned_col)


def _find_duplicate_spans(texts: DataFrame, matcher: SeedMatcher) -> DataFrame:
    """Return a materialized table of ``doc_id``, ``text_key`` and the ``spans`` covering the duplicate words."""
    texts = repartition_if_small(texts.filter("doc_id IS NOT NULL")).withColumn(
        "text_key", _text_hash(F.col("text"))
    )
    # Sort by id so that batching is deterministic and a retried task produces identical shuffle output.
    shared_keys_df = find_shared_keys(
        texts.sortWithinPartitions("doc_id", "text_key"), matcher.anchor_lists
    )
    anchors_by_doc = shared_keys_df.groupBy("doc_id").agg(
        F.collect_set(F.col("key").bitwiseAND(0xFFFFFFFF)).alias("anchors")
    )
    with scratch_table(anchors_by_doc) as anchors_df:
        candidates_df = (
            split_by_bloom_filter(texts, anchors_df)[0]
            .join(anchors_df, "doc_id")
            .sortWithinPartitions("doc_id", "text_key")
        )
        spans = map_batches(candidates_df, matcher.extend_in_task, SPAN_SCHEMA)
        spans = map_groups(spans, ["key"], matcher.extend_across_tasks, SPAN_SCHEMA)
        with_earliest_df = spans.withColumn(
            "earliest", F.min("doc_id").over(Window.partitionBy("key", "kind"))
        )
        duplicates_df = with_earliest_df.filter(
            (F.col("kind") == REPEAT) | (F.col("doc_id") > F.col("earliest"))
        )
        packed_span = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
        return materialize(
            duplicates_df.groupBy("doc_id", "text_key").agg(
                F.collect_set(packed_span).alias("spans")
            ),
            "repeats",
        )


def _text_hash(text: Column) -> Column:
    """Hash the text to distinguish different texts that share a ``doc_id``."""
    return F.hash(text)


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Merge each text's overlapping or adjacent spans, packed as ``start << 32 | end``, and remove them."""
    words = Words.of(texts)
    packed_spans, span_offsets = from_list_array(spans)
    row_indices = np.repeat(np.arange(len(texts)), np.diff(span_offsets))
    starts = words.bounds[row_indices] + (packed_spans >> 32)
    ends = words.bounds[row_indices] + (packed_spans & 0xFFFFFFFF)
    order = np.argsort(starts)
    row_indices = row_indices[order]
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    run_starts, run_lengths = find_runs(
        row_indices, np.cumsum(starts > np.roll(ends, 1))
    )
    row_indices = row_indices[run_starts]
    starts = starts[run_starts]
    ends = ends[run_starts + run_lengths - 1]

    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends],
        words.byte_bounds[row_indices + 1],
    )
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    retained_bytes = words.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    merged_offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    cleaned_texts = to_binary_array(
        retained_bytes,
        words.byte_bounds - lengths_to_offsets(byte_ends - byte_starts)[merged_offsets],
    ).view(pa.string())
    removed_spans = pa.StructArray.from_arrays(
        [starts - words.bounds[row_indices], ends - words.bounds[row_indices]],
        ["start", "end"],
    )
    fields = {
        "text": pc.if_else(texts.is_valid(), cleaned_texts, None),
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(ends - starts)[merged_offsets]),
        "removed": to_list_array(removed_spans, merged_offsets),
    }
    return pa.record_batch(fields).to_struct_array()
