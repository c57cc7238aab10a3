"""MinHash signatures of Lempel-Ziv phrases, for estimating compression-based text similarity.

A text is parsed into the phrases of its LZ78 dictionary. The Jaccard similarity of two phrase sets behaves like a
compression distance (Raff and Nicholas, 2017), and is estimated here with one-permutation MinHash (Li, Owen and
Zhang, 2012). Both column functions are row-wise, so they need no shuffle, give duplicate rows the same result, and
assume no column names.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from evenkeel.llm.batches import (
    from_binary_array,
    iter_strings,
    make_text_udf,
    to_binary_array,
)

MINHASH_DTYPE = np.dtype("<u2")
EMPTY_BIN = np.iinfo(MINHASH_DTYPE).max


def minhash_signature(text: Column, bins: int = 256) -> Column:
    """Compute the MinHash signature of a text of any length, using two bytes for each of ``bins`` bins.

    Identical texts have identical signatures. For null or empty text, every bin is empty.
    """

    def compute_signatures(texts: pa.Array) -> pa.Array:
        min_hashes = np.full((len(texts), bins), np.iinfo(np.uint64).max, np.uint64)
        for row, phrases in zip(
            min_hashes, map(dictionary_phrases, iter_strings(texts))
        ):
            hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, phrases), np.uint64, len(phrases)
            )
            np.minimum.at(row, (hashes >> 16).view(np.int64) % bins, hashes)
        # Keep the low bits of each minimum, which stay uniformly distributed regardless of the number of phrases.
        signatures = np.where(
            min_hashes == np.iinfo(np.uint64).max,
            EMPTY_BIN,
            np.minimum(min_hashes & EMPTY_BIN, EMPTY_BIN - 1),
        )
        return to_binary_array(
            signatures.astype(MINHASH_DTYPE).ravel(), np.arange(len(texts) + 1) * bins
        )

    return make_text_udf(compute_signatures, "binary")(text.cast("string"))


def minhash_similarity(left_signature: Column, right_signature: Column) -> Column:
    """Return the fraction of matching bins in two equal-size signatures, ignoring bins that are empty in both.

    Two empty texts have similarity 1; an empty and a non-empty text have similarity 0. A null signature gives null.
    """

    def compute_similarities(*sides: pa.Array) -> pa.Array:
        both_valid = np.logical_and(
            *(side.is_valid().to_numpy(zero_copy_only=False) for side in sides)
        )
        (left, offsets), (right, right_offsets) = (
            from_binary_array(side.filter(both_valid), MINHASH_DTYPE) for side in sides
        )
        if not np.array_equal(offsets, right_offsets):
            raise ValueError(
                "Only fingerprints with the same number of bins can be compared."
            )
        n_non_empty = np.add.reduceat(
            (left != EMPTY_BIN) | (right != EMPTY_BIN), offsets[:-1]
        )
        similarities = np.zeros(len(both_valid))
        similarities[both_valid] = 1 - np.add.reduceat(
            left != right, offsets[:-1]
        ) / np.maximum(n_non_empty, 1)
        return pa.array(similarities, mask=~both_valid)

    return make_text_udf(compute_similarities, "double")(
        left_signature, right_signature
    )


def dictionary_phrases(text: str) -> set[str]:
    """Return the LZ78 dictionary of a text: each phrase is the shortest unseen prefix of the remaining input."""
    phrases, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases
