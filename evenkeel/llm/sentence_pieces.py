"""SentencePiece encoding (one Viterbi pass over Aho-Corasick matches) and decoding.

The automaton scans the text once. At each position its output links yield every piece that ends there, and each
match relaxes the best score for that position. This is sufficient for a unigram model. A BPE model also restricts
adjacent pieces to pairs that its merge rules leave unchanged; exactly one path satisfies that constraint, and it is
the one that merging produces. The token ids therefore match those of the ``sentencepiece`` library, which is used
here only to load the model file and apply its normalisation rules. The highest-scoring path, which may differ from
the BPE segmentation, is also available.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from sentencepiece import SentencePieceProcessor

from evenkeel.llm.batches import (
    lengths_to_offsets,
    from_binary_array,
    iter_strings,
    make_streaming_text_udf,
    to_binary_array,
    to_list_array,
)
from evenkeel.llm.tokens import ENCODE_BYTES, CachedWordEncoder, broadcast_cached_loader

SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0
MAX_CACHED_PAIRS = 500_000


@dataclass(frozen=True)
class Vocabulary:
    """The id and score of each piece (keyed with plain spaces), plus fallback ids for out-of-vocabulary characters.

    Such characters map to one of ``byte_ids`` per byte or, without byte fallback, to a single ``unknown_id`` per run.
    """

    pieces: dict[str, tuple[int, float]]
    by_merges: bool
    unknown_id: int = 0
    byte_ids: Sequence[int] = ()

    @classmethod
    def of(cls, model: SentencePieceProcessor) -> "Vocabulary":
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        pieces = {
            model.id_to_piece(token_id).replace(SPACE_MARK, " "): (
                token_id,
                model.get_score(token_id),
            )
            for token_id in range(len(model))
            if not any(check(token_id) for check in special_token_checks)
        }
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        # BPE scores are merge ranks, whereas unigram scores are log probabilities.
        is_bpe = all(score.is_integer() for _, score in pieces.values())
        return cls(
            pieces,
            is_bpe,
            model.unk_id(),
            byte_ids if model.is_byte(byte_ids[0]) else (),
        )

    def seams(self) -> np.ndarray:
        """Return a mask of safe split points: byte pairs that end in non-alphanumeric ASCII and occur in no piece."""
        can_split = np.zeros((256, 256), bool)
        can_split[:, [byte for byte in range(128) if not chr(byte).isalnum()]] = True
        for pair in {
            pair for piece in self.pieces for pair in pairwise(piece.encode())
        }:
            can_split[pair] = False
        return can_split


class Segmenter:
    """Finds the best segmentation of normalised text, breaking ties in favour of the longer last piece."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._scores = {piece: score for piece, (_, score) in vocabulary.pieces.items()}
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        self._alphabet = {piece for piece in self._scores if len(piece) == 1}
        self._may_follow: dict[tuple[str, str], bool] = {}
        self._automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            self._automaton.add_word(piece, (piece, score))
        self._automaton.make_automaton()

    def encode(self, text: str, by_score: bool = False) -> list[int]:
        """Encode ``text`` as token ids. With ``by_score``, any piece may follow any other, even in a BPE model."""
        best_scores = [0.0] + [-math.inf] * len(text)
        last_pieces = [""] * (len(text) + 1)
        use_merges = self._vocabulary.by_merges and not by_score
        pair_cache = self._may_follow
        for position, (piece, score) in self._matches(text):
            end = position + 1
            if use_merges and last_pieces[end]:
                continue
            start = end - len(piece)
            if use_merges:
                if (
                    allowed := pair_cache.get(pair := (last_pieces[start], piece))
                ) is None:
                    allowed = pair_cache[pair] = self._survive_merging(*pair)
                if not allowed:
                    continue
            if (path_score := best_scores[start] + score) > best_scores[end]:
                best_scores[end], last_pieces[end] = path_score, piece
        if len(pair_cache) > MAX_CACHED_PAIRS:
            pair_cache.clear()
        return self._trace_back(last_pieces)

    def _matches(self, text: str) -> Iterable[tuple[int, tuple[str, float]]]:
        """Return matches by end position, longest first, with a penalised match for each unknown character."""
        if self._alphabet.issuperset(text):
            return self._automaton.iter(text)
        unknown_matches = [
            (i, (char, self._unknown_score))
            for i, char in enumerate(text)
            if char not in self._alphabet
        ]
        return sorted(
            [*self._automaton.iter(text), *unknown_matches], key=lambda match: match[0]
        )

    def _survive_merging(self, left: str, right: str) -> bool:
        """Check whether BPE merges (best score first, then leftmost) turn ``left + right`` into the same two pieces."""
        symbols = list(left + right)
        get_score = self._scores.get
        while len(symbols) > 1:
            scores = [
                get_score(first + second, -math.inf)
                for first, second in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols == ([left, right] if left else [right])

    def _trace_back(self, last_pieces: list[str]) -> list[int]:
        vocabulary = self._vocabulary
        ids = []
        end = len(last_pieces) - 1
        while end:
            piece = last_pieces[end]
            end -= len(piece)
            if entry := vocabulary.pieces.get(piece):
                ids.append(entry[0])
            elif vocabulary.byte_ids:
                ids.extend(
                    vocabulary.byte_ids[byte] for byte in reversed(piece.encode())
                )
            else:
                ids.append(vocabulary.unknown_id)
        return ids[::-1]


class SentencePieceCodec:
    """Encodes and decodes Arrow arrays with the serialised SentencePiece model in ``content``."""

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        self._added_prefix = (
            " " if self._model.normalize("a").startswith(SPACE_MARK) else ""
        )
        vocabulary = Vocabulary.of(self._model)
        segmenter = Segmenter(vocabulary)
        can_split = vocabulary.seams()
        self._encoders = {
            by_score: CachedWordEncoder(
                partial(map, partial(segmenter.encode, by_score=by_score)), can_split
            )
            for by_score in (False, True)
        }
        id_to_bytes = {
            token_id: piece.encode()
            for piece, (token_id, _) in vocabulary.pieces.items()
        }
        id_to_bytes |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(vocabulary.byte_ids)
        }
        id_to_bytes[vocabulary.unknown_id] = UNKNOWN_TEXT.encode()
        self._surfaces = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(len(self._model) + 1)
            ],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._ids(self._normalised(texts), by_score=False)

    def best_path(self, texts: pa.Array) -> pa.ListArray:
        return self._ids(self._normalised(texts), by_score=True)

    def _normalised(self, texts: pa.Array) -> pa.Array:
        normalised = [
            self._model.normalize(text).replace(SPACE_MARK, " ")
            for text in iter_strings(texts)
        ]
        return pa.array(normalised, pa.string())

    def _ids(self, normalised: pa.Array, by_score: bool) -> pa.ListArray:
        ids, offsets = self._encoders[by_score](normalised)
        unknown_indices = np.flatnonzero(ids == self._model.unk_id())
        repeated_indices = np.setdiff1d(
            unknown_indices[1:][np.diff(unknown_indices) == 1], offsets
        )
        return to_list_array(
            np.delete(ids, repeated_indices).view(np.int32),
            offsets - np.searchsorted(repeated_indices, offsets),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        empty_id = len(self._surfaces) - 1
        data, piece_offsets = from_binary_array(
            self._surfaces.take(np.where((ids < 0) | (ids > empty_id), empty_id, ids))
        )
        text_offsets = piece_offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        texts = iter_strings(to_binary_array(data, text_offsets))
        return pa.array(
            [text.removeprefix(self._added_prefix) for text in texts], pa.string()
        )

    def encode_and_check(self, texts: pa.Array) -> pa.StructArray:
        normalised, fields = self._normalised(texts), {}
        for prefix, by_score in (("", False), ("best_path_", True)):
            ids = self._ids(normalised, by_score)
            fields |= {
                f"{prefix}ids": ids,
                f"{prefix}restored": pc.equal(self.decode(ids), texts.fill_null("")),
            }
        return pa.record_batch(fields).to_struct_array()


class SentencePieceTokenizer:
    """Column functions for one model file. They are deterministic, need no shuffle and assume no column names."""

    def __init__(self, spark: SparkSession, model_path: str):
        self._codec = broadcast_cached_loader(spark, model_path, SentencePieceCodec)

    def encode(self, text: Column) -> Column:
        """Encode text of any length as token ids, without truncation. Null or empty text yields an empty array."""
        return self._apply("encode", text.cast("string"), "array<int>")

    def best_path(self, text: Column) -> Column:
        """Return the token ids of the highest-scoring segmentation. Equivalent to ``encode`` for a unigram model."""
        return self._apply("best_path", text.cast("string"), "array<int>")

    def encode_and_check(self, text: Column) -> Column:
        """Return a struct of token ``ids`` and a round-trip flag, ``restored``, plus the same for the best path."""
        schema = "ids array<int>, restored boolean, best_path_ids array<int>, best_path_restored boolean"
        return self._apply("encode_and_check", text.cast("string"), schema)

    def decode(self, ids: Column) -> Column:
        """Decode token ids to the normalised form of the original text, with ``▁`` replaced by spaces.

        A null array yields an empty string. Control, null and out-of-range ids are skipped, and invalid UTF-8
        bytes are replaced with U+FFFD.
        """
        return self._apply("decode", ids, "string")

    def _apply(self, method_name: str, column: Column, return_type: str) -> Column:
        get_codec = self._codec
        return make_streaming_text_udf(
            lambda batch: getattr(get_codec(), method_name)(batch),
            return_type,
            ENCODE_BYTES,
        )(column)
