"""Batch tokenization with a word-level cache, so that each distinct word is encoded only once."""

import os
import string
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from evenkeel.llm.batches import from_binary_array, split_batches, to_binary_array
from evenkeel.llm.words import string_hashes

ID = np.dtype("<u4")
ENCODE_BYTES = 2 << 20
MAX_CACHED_BYTES = 56 << 20
WORDS_PER_CALL = 128

EncodeFn = Callable[[list[str]], Iterable[list[int]]]


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(directory, name)


def broadcast_cached_loader[T](
    spark: SparkSession, path: str, build: Callable[[bytes], T]
) -> Callable[[], T]:
    """Broadcast a tokenizer file and return a loader that lazily calls ``build`` on its contents inside a task.

    Each worker caches the result in the broadcast value, so it is reused for as long as tasks use that file.
    """
    broadcast = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})

    def load() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["content"])
        return broadcast.value["built"]

    return load


class CachedWordEncoder:
    """Splits texts into words, calls ``encode`` on each uncached word, and caches its token ids.

    Lookups use a 64-bit hash and then compare bytes, so even a crafted hash collision cannot change the output.
    ``split_table[a, b]`` is true if text can be split between bytes ``a`` and ``b`` without affecting ``encode``.
    If it allows no splits, texts are encoded whole. The cache is cleared whenever it exceeds ``MAX_CACHED_BYTES``.
    """

    def __init__(self, encode: EncodeFn, split_table: np.ndarray):
        self._encode = encode
        self._seams = split_table.ravel()
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if (
            self._keys.nbytes
            + self._entries.nbytes
            + self._words.nbytes
            + self._ids.nbytes
            > MAX_CACHED_BYTES
        ):
            self._forget()
        data, text_offsets = from_binary_array(texts)
        split_points = self._cuts(data, text_offsets)
        words = pc.dictionary_encode(to_binary_array(data, split_points))
        ids, word_offsets = from_binary_array(
            self._ids.take(self._entries_of(words.dictionary)).take(words.indices), ID
        )
        return ids, word_offsets[np.searchsorted(split_points, text_offsets)]

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = self._seams[data[:-1].astype(np.uint16) << 8 | data[1:]]
        # Non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3. Never split after a character that has one.
        is_split[2:] &= data[:-1] != 0xC2
        is_split[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        is_split[text_offsets] = True
        return np.flatnonzero(is_split)

    def _entries_of(self, words: pa.BinaryArray) -> np.ndarray:
        """Return the cache entry index of each word, encoding and caching any misses. Words must be distinct."""
        data, offsets = from_binary_array(words)
        keys = string_hashes(data, offsets[:-1], offsets[1:])
        order = np.argsort(keys)
        entries = np.empty(len(keys), np.int32)
        entries[order] = self._entries[np.searchsorted(self._keys, keys[order])]
        misses = order[
            pc.not_equal(self._words.take(entries), words).to_numpy(
                zero_copy_only=False
            )[order]
        ]
        entries[misses] = len(self._keys) + np.arange(len(misses))
        for batch in batched(
            words.take(misses).to_numpy(zero_copy_only=False), WORDS_PER_CALL
        ):
            for word, ids in zip(
                batch, self._encode([word.decode(errors="replace") for word in batch])
            ):
                self._words.append(word)
                self._ids.append(ids)
        insert_positions = np.searchsorted(self._keys, keys[misses])
        self._keys = np.insert(self._keys, insert_positions, keys[misses])
        self._entries = np.insert(self._entries, insert_positions, entries[misses])
        return entries

    def _forget(self) -> None:
        """Reset the cache, which maps sorted hash keys to entry indices.

        The empty word is stored under the maximum key as a sentinel, so binary searches always stay in bounds.
        """
        self._keys, self._entries = np.array([np.iinfo(np.uint64).max]), np.zeros(
            1, np.int32
        )
        self._words, self._ids = _ListBuffer("B"), _ListBuffer("I")


class _ListBuffer:
    """Append-only buffer of numeric lists, stored as a flat array plus offsets. The list at index 0 is empty."""

    def __init__(self, typecode: str):
        self._values = array(typecode)
        self._bounds = array("i", [0, 0])

    @property
    def nbytes(self) -> int:
        return sum(
            len(buffer) * buffer.itemsize for buffer in (self._values, self._bounds)
        )

    def append(self, values: Iterable[int]) -> None:
        self._values.extend(values)
        self._bounds.append(len(self._values))

    def take(self, indices: np.ndarray) -> pa.BinaryArray:
        values = np.frombuffer(self._values, self._values.typecode)
        return to_binary_array(values, np.frombuffer(self._bounds, np.int32)).take(
            indices
        )


@dataclass(frozen=True)
class Tokenization:
    """Tokenization settings: the path of a ``tokenizers`` library file and the end-of-document token id.

    ``by_word`` enables word-level caching. It is many times faster, and gives identical ids for any tokenizer that
    already splits a word from the whitespace or punctuation after it. ``plain_specials`` treats special tokens such
    as ``<|endoftext|>`` as ordinary text.
    """

    path: str
    end_id: int
    by_word: bool = False
    plain_specials: bool = False

    def largest_id(self) -> int:
        return max(self.end_id, *Tokenizer.from_file(self.path).get_vocab().values())

    def encoder(self, content: bytes) -> CachedWordEncoder:
        tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.plain_specials
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

        def encode(texts: list[str]) -> Iterator[list[int]]:
            return (
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            )

        split_table = np.zeros((256, 256), bool)
        split_table[0x21:, list(b" \n")] = self.by_word
        split_table[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))] = (
            self.by_word
        )
        return CachedWordEncoder(encode, split_table)

    def for_tasks(
        self, spark: SparkSession
    ) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Return a function for Spark tasks that maps ``doc_id, text`` batches to ``doc_id, ids`` batches.

        ``ids`` holds little-endian unsigned 32-bit integers and includes the end-of-document token.
        """
        get_encoder = broadcast_cached_loader(spark, self.path, self.encoder)
        end_id = self.end_id

        def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, ENCODE_BYTES):
                ids, offsets = get_encoder()(batch["text"])
                terminated_ids = to_binary_array(
                    np.insert(ids, offsets[1:], end_id),
                    offsets + np.arange(len(offsets)),
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "ids": terminated_ids}
                )

        return tokenize
