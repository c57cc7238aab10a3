"""Compute exact per-language counts of all frequent phrases in a corpus.

Texts are read once and dictionary-encoded in shards of a few megabytes. Joining the per-shard dictionaries assigns
global ids to frequent words, so the vocabulary is never broadcast and even the most common word has one row per shard.
N-grams of ids are then counted in quotient filters, one length at a time. An n-gram can only be frequent if its
(n-1)-gram prefix and suffix both are (Apriori pruning), and a bounded-size bitmap filters out most of the rest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.execution import union_all
from evenkeel.llm.batches import (
    from_binary_array,
    map_batches,
    coalesce_batches,
    split_batches,
    to_binary_array,
    to_list_array,
)
from evenkeel.llm.quotient_filters import KeyPermutation, count_ngrams
from evenkeel.llm.tables import repartition_if_small, materialize
from evenkeel.operators.numbering import write_with_row_numbers
from evenkeel.storage import ScratchFolders

# BREAKS end a phrase; SPACES only separate the words within one.
BREAKS = b".,;:!?\n\x0b\x0c\r"
SPACES = b" \t"
UNKNOWN_LANGUAGE = "und"
SHARD_BYTES = 4 << 20
# Log2 of the maximum bitmap size in bits. Pruning degrades beyond about fifty million frequent phrases.
MAX_BITMAP_BITS = 27

# Each shard is a multi-megabyte row, so Parquet must check sizes after every row and keep row groups small.
_LARGE_ROWS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1}
_SHARDS = "shard long, codes binary, dictionary array<struct<lang string, word binary, count long>>"


@dataclass(frozen=True)
class PhraseCounts:
    """``phrases`` has ``lang``, ``words`` and ``count``, including unigrams. ``totals`` has ``lang`` and ``n``."""

    phrases: DataFrame
    totals: DataFrame


@dataclass(frozen=True)
class _Bitmap:
    """Approximate membership filter for frequent n-grams, indexed by the low bits of each n-gram's key."""

    permutation: KeyPermutation
    words: Broadcast

    @classmethod
    def of(
        cls, frequent_ngrams: DataFrame, n_frequent: int, permutation: KeyPermutation
    ) -> "_Bitmap":
        bitmap = np.zeros(
            1 << min(n_frequent.bit_length(), MAX_BITMAP_BITS - 6), np.int64
        )
        word_index = F.shiftright("head", 6).bitwiseAND(len(bitmap) - 1)
        bit_masks = (
            frequent_ngrams.groupBy(word_index)
            .agg(F.expr("bit_or(shiftleft(1L, int(head & 63)))"))
            .toArrow()
        )
        bitmap[bit_masks[0].to_numpy()] = bit_masks[1].to_numpy()
        return cls(
            permutation, frequent_ngrams.sparkSession.sparkContext.broadcast(bitmap)
        )

    def may_hold(self, ngrams: np.ndarray) -> np.ndarray:
        heads = self.permutation.keys(ngrams)[0].view(np.int64)
        bitmap = self.words.value
        return bitmap[heads >> 6 & len(bitmap) - 1] >> (heads & 63) & 1 == 1


def count_phrases(
    documents: DataFrame, min_count: int = 100, max_words: int = 5
) -> PhraseCounts:
    """Count all phrases of up to ``max_words`` words that occur at least ``min_count`` times in one ``lang``.

    ASCII letters are lowercased. Words are split on spaces and tabs, and phrases never span ``. , ; : ! ?``, line breaks
    or document boundaries. Overlapping occurrences are all counted, and ``n`` is a language's total word count.

    Null and empty texts have no words, and texts may be of any length. A null language becomes ``und``. Duplicate rows
    are all counted, other columns are ignored, and empty input produces empty output. Only the results remain in the
    shared folder.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError(
            "Phrases need at least one occurrence, and room for two words."
        )
    language = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = repartition_if_small(
        documents.select(
            language.alias("lang"), F.col("text").cast("string").alias("text")
        )
    )
    with ScratchFolders() as folders:
        write_scratch = folders.keep
        shards = write_scratch(map_batches(texts, _as_shards, _SHARDS), **_LARGE_ROWS)
        entries = shards.select(
            "shard", F.posexplode("dictionary").alias("code", "entry")
        )
        entries = entries.select("shard", "code", "entry.*")
        word_counts = write_scratch(
            entries.groupBy("lang", "word").agg(F.sum("count").alias("count"))
        )
        numbered_words = write_with_row_numbers(
            word_counts.filter(F.col("count") >= min_count),
            folders.new(word_counts.sparkSession),
            "id",
        )
        vocabulary = numbered_words.withColumn("id", F.col("id") + 1)
        vocab_size, n_occurrences = vocabulary.agg(
            F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
        ).first()
        id_type = np.min_scalar_type(vocab_size)
        id_streams = write_scratch(
            _build_word_id_streams(shards, entries, vocabulary, id_type), **_LARGE_ROWS
        )

        ngram_counts, prev_bitmap = [], None
        for n in range(2, max_words + 1):
            permutation = KeyPermutation.sized_for(n, vocab_size, n_occurrences)
            ngram_counts.append(
                write_scratch(
                    count_ngrams(
                        id_streams,
                        partial(_candidate_ngrams, n, id_type, prev_bitmap),
                        permutation,
                        min_count,
                    )
                )
            )
            if prev_bitmap:
                prev_bitmap.words.destroy()
            if n == max_words or not (n_frequent := ngram_counts[-1].count()):
                break
            prev_bitmap = _Bitmap.of(ngram_counts[-1], n_frequent, permutation)
        totals = materialize(
            word_counts.groupBy("lang").agg(F.sum("count").alias("n")), "word-totals"
        )
        return PhraseCounts(
            materialize(_decode_ngrams(union_all(ngram_counts), vocabulary), "phrases"),
            totals,
        )


def _as_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard_index, texts in enumerate(
        coalesce_batches(split_batches(batches, SHARD_BYTES // 8), SHARD_BYTES)
    ):
        codes, dictionary = _dictionary_encode_words(texts)
        yield pa.record_batch(
            {
                "shard": [TaskContext.get().partitionId() << 32 | shard_index],
                "codes": [codes.tobytes()],
                "dictionary": to_list_array(dictionary, [0, len(dictionary)]),
            }
        )


def _dictionary_encode_words(
    texts: pa.RecordBatch,
) -> tuple[np.ndarray, pa.StructArray]:
    """Encode words as 1-based indices into a (language, word) dictionary, with 0 marking phrase boundaries."""
    data, text_offsets = from_binary_array(texts["text"])
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    break_lookup = np.isin(np.arange(256), list(BREAKS))
    word_lookup = ~np.isin(np.arange(256), list(BREAKS + SPACES))
    is_word_byte = word_lookup[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    words = pc.dictionary_encode(
        to_binary_array(data[is_word_byte], np.append(0, np.cumsum(ends - starts)))
    )
    languages = pc.dictionary_encode(texts["lang"])
    word_offsets = np.searchsorted(starts, text_offsets)
    n_languages = len(languages.dictionary)
    word_languages = np.repeat(languages.indices.to_numpy(), np.diff(word_offsets))
    pairs = pc.dictionary_encode(
        words.indices.to_numpy().astype(np.int64) * n_languages + word_languages
    )
    codes, (word_indices, language_indices) = pairs.indices.to_numpy(), np.divmod(
        pairs.dictionary.to_numpy(), n_languages
    )
    fields = (
        languages.dictionary.take(language_indices),
        words.dictionary.take(word_indices),
        np.bincount(codes),
    )
    phrase_boundaries = np.union1d(
        word_offsets, np.searchsorted(starts, np.flatnonzero(break_lookup[data]))
    )
    return np.insert(codes + 1, phrase_boundaries, 0), pa.StructArray.from_arrays(
        fields, ["lang", "word", "count"]
    )


def _build_word_id_streams(
    shards: DataFrame, entries: DataFrame, vocabulary: DataFrame, id_type: np.dtype
) -> DataFrame:
    """Return each ``shard`` with its global word ``ids``. Rare words end phrases like punctuation, so also map to 0."""

    def map_codes_to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            codes = from_binary_array(shard["codes"], np.int32)[0]
            code_id_pairs = shard["known"].flatten()
            code_to_id = np.zeros(codes.max() + 1, id_type)
            code_to_id[code_id_pairs.field("code").to_numpy() + 1] = (
                code_id_pairs.field("id").to_numpy()
            )
            yield pa.record_batch(
                {"shard": shard["shard"], "ids": [code_to_id[codes].tobytes()]}
            )

    # The vocabulary is comparatively small and evenly distributed, so use a shuffle hash join to avoid sorting all entries.
    entries_with_ids = entries.drop("count").join(
        vocabulary.hint("shuffle_hash"), ["lang", "word"], "left"
    )
    code_id_pairs = F.collect_list(
        F.when(F.col("id").isNotNull(), F.struct("code", "id"))
    )
    shard_mappings = entries_with_ids.groupBy("shard").agg(code_id_pairs.alias("known"))
    joined = shards.select("shard", "codes").join(shard_mappings.hint("merge"), "shard")
    return map_batches(joined, map_codes_to_ids, "shard long, ids binary")


def _candidate_ngrams(
    n: int, id_type: np.dtype, shorter: _Bitmap | None, shard: pa.RecordBatch
) -> np.ndarray:
    """Return a shard's n-grams, one per column, whose (n-1)-gram prefix and suffix may both be frequent."""
    ids = from_binary_array(shard["ids"], id_type)[0]
    starts = np.flatnonzero(ids)
    for offset in range(1, n - 1):
        starts = starts[ids[starts + offset] != 0]
    if shorter:
        starts = starts[
            shorter.may_hold(
                np.array([ids[offset:][starts] for offset in range(n - 1)])
            )
        ]
    starts = starts[:-1][np.diff(starts) == 1]
    return np.array([ids[offset:][starts] for offset in range(n)])


def _decode_ngrams(ngram_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Decode the counted n-grams from ids to ``words`` and append the unigram counts."""
    decoded_vocabulary = vocabulary.withColumn("word", F.col("word").cast("string"))
    ngram_words = ngram_counts.select(
        "ids", "count", F.posexplode("ids").alias("place", "id")
    ).join(decoded_vocabulary.drop("count"), "id")
    ordered_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    phrases = (
        ngram_words.groupBy("ids", "lang", "count")
        .agg(ordered_words.alias("words"))
        .select("lang", "words", "count")
    )
    return phrases.union(decoded_vocabulary.select("lang", F.array("word"), "count"))
