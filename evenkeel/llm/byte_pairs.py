"""Byte-level BPE encoding with a lazily determinised transducer, and decoding with an incremental UTF-8 state machine.

A token sequence is a valid BPE encoding if and only if BPE leaves every adjacent pair unchanged (Berglund, Martens
and van der Merwe, 2024). The merges therefore define a nondeterministic transducer that guesses the next token
boundary and validates the token against the previous one. Subset construction with delayed output (Mohri, 1997) makes
it deterministic: a state holds the live candidates, and a token is emitted once they all agree on it. A candidate is
discarded within the length of the longest token, so the lookahead depends on the vocabulary, not the text.

There are too many states to precompute, so each worker builds only those its input reaches. No shuffle is required.
"""

import base64
import marshal
import math
from array import array
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession

from evenkeel.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    iter_strings,
    make_streaming_text_udf,
    to_list_array,
)
from evenkeel.llm.tokens import broadcast_cached_loader

# Matches contractions, then runs of letters, digits or other symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Per-worker cache limits. Eviction costs time but never changes a result.
MAX_MOVES = 690_000
MAX_PIECES = 340_000
LONGEST_REMEMBERED_PIECE = 32

REPLACEMENT = "�"
# Well-formed UTF-8: the continuation byte range, and the lead bytes that restrict the range of the second byte.
CONTINUATIONS = range(0x80, 0xC0)
SECOND_BYTES = {
    0xE0: range(0xA0, 0xC0),
    0xED: range(0x80, 0xA0),
    0xF0: range(0x90, 0xC0),
    0xF4: range(0x80, 0x90),
}

# End-of-input symbol that the transducer reads after the last byte of a piece.
END = 256
_LETTERS = [bytes([byte]) for byte in range(256)]

# A candidate tokenization of the input so far: the pending ids, the last complete token, and the next token's prefix.
MergeCandidate = tuple[tuple[int, ...], bytes, bytes]


class LazyTransitionTable(dict):
    """Lazily populated transition table of a deterministic transducer: ``state + symbol`` to (output, next state).

    ``transition_fn`` computes an entry from a state's serialized bytes. States are numbered from 0 in steps of
    ``n_symbols``. The table resets when full, so a caller must finish its input before another one starts.
    """

    def __init__(
        self, start: bytes, transition_fn: Callable[[bytes, int], tuple], n_symbols: int
    ):
        self._move = transition_fn
        self._n_symbols = n_symbols
        self._contents, self._states = [start], {start: 0}

    def __missing__(self, key: int) -> tuple:
        output, next_content = self._move(
            self._contents[key // self._n_symbols], key % self._n_symbols
        )
        if is_full := len(self) >= MAX_MOVES:
            self.clear()
            self._contents, self._states = self._contents[:1], {self._contents[0]: 0}
        if (state := self._states.get(next_content)) is None:
            state = self._states[next_content] = len(self._contents) * self._n_symbols
            self._contents.append(next_content)
        return (output, state) if is_full else self.setdefault(key, (output, state))


class MergeTransducer:
    """Encodes the bytes of a piece of text to token ids in a single pass. A token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(byte_token not in ranks for byte_token in _LETTERS):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._ranks = ranks
        self._beginnings = {
            token[:end]: token[:end] for token in ranks for end in range(1, len(token))
        }
        self._merges_of = cache(self._merge_alone)
        self._moves = LazyTransitionTable(
            _serialize_candidates([((), b"", b"")]), self._move, END + 1
        )

    def encode(self, piece: Iterable[int]) -> Iterator[int]:
        """Yield each id as soon as it is final. A piece in the vocabulary maps to its own id, regardless of merges."""
        state, transitions = 0, self._moves
        for byte in piece:
            emitted, state = transitions[state + byte]
            if emitted:
                yield from emitted
        yield from transitions[state + END][0]

    def _move(self, content: bytes, byte: int) -> tuple[tuple[int, ...], bytes]:
        """Extend every candidate that is still a prefix of a longer token. Exactly one can also end its token here."""
        candidates = marshal.loads(content)
        if byte == END:
            (_, last_token, prefix), (pending, _, _) = candidates[0], candidates[-1]
            return (
                (self._ranks[prefix],)
                if not last_token and prefix and prefix in self._ranks
                else pending
            ), content
        byte_token, active, completed = _LETTERS[byte], [], None
        for pending, last_token, prefix in candidates:
            rank = self._ranks.get(prefix := prefix + byte_token)
            if next_prefix := self._beginnings.get(
                prefix, not last_token and rank is not None and prefix
            ):
                active.append((pending, last_token, next_prefix))
            if (
                completed is None
                and rank is not None
                and self._may_follow(last_token, prefix)
            ):
                completed = (pending + (rank,), prefix, b"")
        active.append(completed)
        # The common prefix of all candidates' pending ids is that of the lexicographic minimum and maximum.
        if common_ids := active[0][0] and min(active)[0]:
            max_pending = max(active)[0]
            while common_ids != max_pending[: len(common_ids)]:
                common_ids = common_ids[:-1]
            active = [
                (pending[len(common_ids) :], last_token, prefix)
                for pending, last_token, prefix in active
            ]
        return common_ids, _serialize_candidates(active)

    def _may_follow(self, left: bytes, right: bytes) -> bool:
        """Return whether BPE (lowest rank first, then leftmost) encodes ``left + right`` as exactly these two tokens.

        Each side merges as it would in isolation, unless a merge across the boundary takes priority.
        """
        right_merges = self._merges_of(right)
        if not left or not right_merges:
            return bool(right_merges)
        left_steps = iter(self._merges_of(left))
        right_steps = iter(right_merges)
        get_rank = self._ranks.get
        (left_rank, _, tail), (right_rank, head, _) = next(left_steps), next(
            right_steps
        )
        while True:
            if (
                (cross_rank := get_rank(tail + head)) is not None
                and cross_rank < left_rank
                and cross_rank <= right_rank
            ):
                return False
            if right_rank < left_rank:
                right_rank, head, _ = next(right_steps)
            elif left_rank < math.inf:
                left_rank, _, tail = next(left_steps)
            else:
                return True

    def _merge_alone(self, token: bytes) -> list[tuple[float, bytes, bytes]]:
        """Return (next merge rank, first part, last part) before each merge of a token's bytes and after the last.

        The list is empty if the token is unreachable by merging.
        """
        parts = [_LETTERS[byte] for byte in token]
        steps = []
        while True:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            steps.append(
                (min_rank := min(ranks, default=math.inf), parts[0], parts[-1])
            )
            if min_rank == math.inf:
                return steps if len(parts) == 1 else []
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]


class Utf8Decoder:
    """Incremental decoder that consumes one id at a time. A state is the buffered bytes of an incomplete character."""

    def __init__(self, tokens: Mapping[int, bytes]):
        self._tokens = tokens
        self._n_ids = max(tokens, default=0) + 1
        self._moves = LazyTransitionTable(b"", self._move, self._n_ids)

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Yield the text each id completes, then U+FFFD if the last character is incomplete or else an empty string."""
        state = 0
        transitions = self._moves
        n_ids = self._n_ids
        for token_id in ids:
            text, state = (
                transitions[state + token_id] if 0 <= token_id < n_ids else ("", state)
            )
            yield text
        yield REPLACEMENT if state else ""

    def closed_texts(self) -> pa.Array:
        """Return each token's text, indexed by id, or null if decoding it from the start state leaves pending bytes."""
        transitions = (self._move(b"", token_id) for token_id in range(self._n_ids))
        return pa.array(
            [None if pending else text for text, pending in transitions], pa.string()
        )

    def _move(self, pending: bytes, token_id: int) -> tuple[str, bytes]:
        text = ""
        for byte in self._tokens.get(token_id, b""):
            decoded, pending = decode_utf8_byte(pending, byte)
            text += decoded
        return text, pending


def decode_utf8_byte(pending: bytes, byte: int) -> tuple[str, bytes]:
    """Consume one byte and return the decoded text and the pending bytes. Each invalid sequence becomes one U+FFFD."""
    if not pending:
        if 0xC2 <= byte <= 0xF4:
            return "", bytes([byte])
        return chr(byte) if byte < 0x80 else REPLACEMENT, b""
    if byte not in (
        SECOND_BYTES.get(pending[0], CONTINUATIONS)
        if len(pending) == 1
        else CONTINUATIONS
    ):
        text, pending = decode_utf8_byte(b"", byte)
        return REPLACEMENT + text, pending
    pending += bytes([byte])
    is_complete = len(pending) == 2 + (pending[0] >= 0xE0) + (pending[0] >= 0xF0)
    return (pending.decode(), b"") if is_complete else ("", pending)


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file with one base64-encoded token and its rank per line."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, content.splitlines()))
    }


class BytePairCodec:
    """Encodes and decodes Arrow arrays, given the contents of a rank file."""

    def __init__(self, content: bytes, pattern: str = SPLIT_PATTERN):
        ranks = parse_ranks(content)
        self._split = regex.compile(pattern)
        self._pieces = _PieceIdCache(MergeTransducer(ranks))
        self._decoder = Utf8Decoder({rank: token for token, rank in ranks.items()})
        self._closed_texts = self._decoder.closed_texts()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encoded = [
            b"".join(map(self._pieces.__getitem__, self._split.findall(text)))
            for text in iter_strings(texts)
        ]
        ids = np.frombuffer(b"".join(encoded), np.int32)
        return to_list_array(
            ids, lengths_to_offsets(list(map(len, encoded))) // ids.itemsize
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode lists that never leave the decoder's start state by vectorized lookup, and the rest incrementally."""
        ids, offsets = _flatten_ids(id_lists)
        token_texts = self._closed_texts.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._closed_texts)))
        )
        texts = pc.binary_join(to_list_array(token_texts, offsets), "")
        fallback_texts = pa.array(
            map("".join, self._decoded(id_lists.filter(texts.is_null()))), pa.string()
        )
        return pc.replace_with_mask(texts, texts.is_null(), fallback_texts)

    def decode_in_steps(self, id_lists: pa.ListArray) -> pa.ListArray:
        return pa.array(map(list, self._decoded(id_lists)), pa.list_(pa.string()))

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _decoded(self, id_lists: pa.ListArray) -> Iterator[Iterator[str]]:
        ids, offsets = _flatten_ids(id_lists)
        return (
            self._decoder.decode(ids[start:end].tolist())
            for start, end in pairwise(offsets)
        )


class BytePairTokenizer:
    """BPE column functions for one rank file. They are row-wise, need no shuffle, and assume no column names.

    Each match of ``pattern`` is encoded independently, and there are no special tokens. Ties between merges of equal
    rank go to the leftmost. The ids match those of ``tiktoken``, which is not a dependency. They can differ only
    around recently added Unicode letters and digits that just one of the two regex engines recognizes.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ):
        if regex.compile(pattern).groups:
            raise ValueError(
                "The split pattern must not capture; write its groups as (?:...)."
            )
        self._codec = broadcast_cached_loader(
            spark, ranks_path, partial(BytePairCodec, pattern=pattern)
        )

    def encode(self, text: Column) -> Column:
        """Encode text to token ids in linear time, even without spaces. Null or empty text gives an empty array."""
        return self._apply("encode", text.cast("string"), "array<int>")

    def decode(self, ids: Column) -> Column:
        """Decode ids to text. A null list is empty, null and unknown ids are skipped, and invalid UTF-8 is U+FFFD."""
        return self._apply("decode", ids, "string")

    def decode_in_steps(self, ids: Column) -> Column:
        """Decode incrementally, returning the text that each id completes, followed by the end-of-stream flush."""
        return self._apply("decode_in_steps", ids, "array<string>")

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text in a single pass, returning a struct of ``ids`` and ``decoded``."""
        return self._apply(
            "round_trip", text.cast("string"), "ids array<int>, decoded string"
        )

    def _apply(self, method: str, values: Column, return_type: str) -> Column:
        get_codec = self._codec
        return make_streaming_text_udf(
            lambda batch: getattr(get_codec(), method)(batch), return_type, SLICE_BYTES
        )(values)


class _PieceIdCache(dict):
    """Maps a piece of text to its token ids, packed as 32-bit integers. Only short pieces are cached."""

    def __init__(self, transducer: MergeTransducer):
        self._transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self._transducer.encode(piece.encode())).tobytes()
        if len(self) >= MAX_PIECES:
            self.clear()
        if len(piece) <= LONGEST_REMEMBERED_PIECE:
            self[piece] = ids
        return ids


def _serialize_candidates(candidates: list[MergeCandidate]) -> bytes:
    """Serialize candidates to a compact key. Marshal version 2 produces identical bytes for equal values."""
    return marshal.dumps(candidates, 2)


def _flatten_ids(id_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return id_lists.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    )
