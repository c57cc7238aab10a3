"""Tests for per-word encoding and for SentencePiece encoding and decoding."""

import math
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from evenkeel.execution import create_local_dataframe
from evenkeel.llm import tokens
from evenkeel.llm.batches import to_list_array
from evenkeel.llm.sentence_pieces import (
    SentencePieceCodec,
    Segmenter,
    SentencePieceTokenizer,
    Vocabulary,
)
from evenkeel.llm.tokens import Tokenization, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_rows

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
FRAGMENTS = [
    *sorted(set("".join(EDGE_CASE_TEXTS[1:]))),
    "the",
    "'s",
    "'ll",
    "    ",
    "▁",
    " ",
    "<|endoftext|>",
    "<s>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
        "".join
    ),
    max_size=8,
)


@cache
def library_and_encoder(name: str, by_word: bool):
    path = get_tokenizer_path(name)
    with open(path, "rb") as source:
        return Tokenizer.from_file(path), Tokenization(path, 0, by_word).encoder(
            source.read()
        )


@cache
def library_and_codec():
    model = SentencePieceProcessor(model_file=get_tokenizer_path(SENTENCEPIECE_MODEL))
    return model, SentencePieceCodec(model.serialized_model_proto())


def assert_encoding_matches_library(name: str, by_word: bool, texts: list[str]) -> None:
    tokenizer, encoder = library_and_encoder(name, by_word)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert to_list_array(*encoder(pa.array(texts, pa.string()))).to_pylist() == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=200)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert_encoding_matches_library(name, True, texts)


@pytest.mark.parametrize("by_word", [False, True])
def test_cache_eviction_does_not_change_token_ids(monkeypatch, by_word):
    monkeypatch.setattr(tokens, "MAX_CACHED_BYTES", 2000)
    for seed in range(4):
        assert_encoding_matches_library(
            "byte_bpe_50k.json",
            by_word,
            [generate_text(seed, 100, 300), *EDGE_CASE_TEXTS[1:]],
        )


def test_hash_collisions_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(
        tokens,
        "string_hashes",
        lambda data, starts, ends: (ends - starts).astype(np.uint64),
    )
    for seed in range(3):
        assert_encoding_matches_library(
            "byte_bpe_50k.json",
            True,
            [generate_text(seed, 100, 300), *EDGE_CASE_TEXTS[1:]],
        )


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_codec_matches_sentencepiece_library(texts):
    model, codec = library_and_codec()
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [model.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=4), st.floats(-9, -0.1), min_size=1
    ),
    st.text("abc", max_size=9),
)
def test_unigram_segmentation_maximizes_score(scores, text):
    unknown_score = min(scores.values()) - 10

    def best_score(suffix: str) -> float:
        candidates = {suffix[:1]: unknown_score} | {
            piece: scores[piece] for piece in filter(suffix.startswith, scores)
        }
        return (
            max(
                score + best_score(suffix[len(piece) :])
                for piece, score in candidates.items()
            )
            if suffix
            else 0.0
        )

    pieces = {
        piece: (piece_id, score)
        for piece_id, (piece, score) in enumerate(scores.items(), 1)
    }
    ids = Segmenter(Vocabulary(pieces, by_merges=False)).encode(text)
    assert math.isclose(
        sum([unknown_score, *scores.values()][piece_id] for piece_id in ids),
        best_score(text),
    )


def test_best_path_matches_reference_viterbi_on_real_vocabulary(spark):
    tokenizer, (model, _) = (
        SentencePieceTokenizer(spark, get_tokenizer_path(SENTENCEPIECE_MODEL)),
        library_and_codec(),
    )
    vocab = Vocabulary.of(model).pieces

    def reference_viterbi(text: str) -> list[int]:
        best = [(0.0, [])]
        for end in range(1, len(text) + 1):
            steps = [
                (best[start], vocab[text[start:end]])
                for start in range(end)
                if text[start:end] in vocab
            ]
            paths = [
                (total + score, [*ids, piece_id])
                for (total, ids), (piece_id, score) in steps
            ]
            best.append(max(paths, key=lambda path: path[0]))
        return best[-1][1]

    texts = [
        "Unbelievably, the internationalization went on.",
        "Straßenbahnhaltestelle über",
        generate_text(3, 30),
    ]
    ids = tokenizer.best_path(F.col("text"))
    actual = collect_rows(
        documents(spark, enumerate(texts), 1).select("text", ids, tokenizer.decode(ids))
    )
    assert sorted(actual) == sorted(
        (text, reference_viterbi(f" {text}"), text) for text in texts
    )
    assert any(path != model.encode(text) for text, path, _ in actual)


def test_edge_case_rows_round_trip_through_sentencepiece(spark):
    tokenizer, (model, _) = (
        SentencePieceTokenizer(spark, get_tokenizer_path(SENTENCEPIECE_MODEL)),
        library_and_codec(),
    )
    rows = [*make_edge_case_rows(), (50, "=" * 5000), (51, " " * 777 + "x")]
    ids = tokenizer.encode(F.col("text"))
    actual = collect_rows(
        documents(spark, rows).select("text", ids, tokenizer.decode(ids))
    )
    assert len(actual) == len(rows)
    assert all(
        encoded == model.encode(text or "") and decoded == (text or "")
        for text, encoded, decoded in actual
    )
    assert documents(spark, []).select(tokenizer.decode(ids)).collect() == []


def test_decode_handles_null_special_and_invalid_ids(spark):
    model, _ = library_and_codec()
    id_lists = [
        None,
        [],
        [1, *model.encode("a b"), None, -4, 10**6, 2],
        [model.piece_to_id("<0xFF>")],
    ]
    df = create_local_dataframe(spark, [(ids,) for ids in id_lists], "ids array<int>")
    decoded_df = df.select(
        SentencePieceTokenizer(spark, get_tokenizer_path(SENTENCEPIECE_MODEL)).decode(
            F.col("ids")
        )
    )
    assert collect_rows(decoded_df) == [("",), ("",), ("a b",), ("�",)]
