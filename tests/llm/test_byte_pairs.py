"""Test the BPE transducer against a reference implementation and tiktoken. Texts and small vocabularies are synthetic."""

import codecs
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from evenkeel.llm import byte_pairs
from evenkeel.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    BytePairTokenizer,
    MergeTransducer,
    Utf8Decoder,
    parse_ranks,
)
from evenkeel.llm.tokens import get_tokenizer_path
from tests.llm.support import documents, make_edge_case_rows
from tests.support import collect_rows

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def load_tiktoken_encoding(name: str = RANKS_FILE) -> tiktoken.Encoding:
    ranks = parse_ranks(Path(get_tokenizer_path(name)).read_bytes())
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_bpe_encode(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=40),
    st.lists(st.text("abc")),
)
@settings(deadline=None)
def test_transducer_matches_reference_bpe_for_arbitrary_ranks(tokens, pieces):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    transducer = MergeTransducer(ranks)
    for piece in map(str.encode, [*pieces, *tokens, "".join(tokens)]):
        assert list(transducer.encode(piece)) == reference_bpe_encode(piece, ranks)


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_50k.tiktoken"])
def test_token_ids_match_tiktoken_with_small_caches(name, monkeypatch):
    for limit in ("MAX_MOVES", "MAX_PIECES"):
        monkeypatch.setattr(byte_pairs, limit, 50)
    encoding = load_tiktoken_encoding(name)
    rng = random.Random(0)
    texts = [encoding.decode(rng.choices(range(50_000), k=40)) for _ in range(150)]
    texts += [
        "".join(f"a{chr(code)}1{chr(code)}  {chr(code)}" for code in range(0x3100))
    ]
    texts += ["=" * 700 + " " * 300 + "'ll"]
    codec = BytePairCodec(Path(get_tokenizer_path(name)).read_bytes())
    expected = [
        {"ids": encoding.encode_ordinary(text), "decoded": text} for text in texts
    ]
    assert codec.round_trip(pa.array(texts)).to_pylist() == expected


def test_lookahead_is_bounded_regardless_of_piece_length():
    ranks = parse_ranks(Path(get_tokenizer_path(RANKS_FILE)).read_bytes())
    transducer = MergeTransducer(ranks)
    token_lengths = {rank: len(token) for token, rank in ranks.items()}
    for piece in (
        b"a" * 5000,
        b"internationalization" * 250,
        bytes(random.Random(1).choices(b"etaoin", k=5000)),
    ):
        byte_iter, n_encoded_bytes = iter(piece), 0
        for token_id in transducer.encode(byte_iter):
            n_encoded_bytes += token_lengths[token_id]
            assert len(
                piece
            ) - byte_iter.__length_hint__() - n_encoded_bytes <= 2 * max(
                token_lengths.values()
            )
        assert n_encoded_bytes == len(piece)


@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf4\xf5"
            ),
            max_size=4,
        )
    )
)
def test_streaming_decode_matches_one_shot_decode(tokens):
    tokens = list(map(bytes, tokens))
    chunks = list(Utf8Decoder(dict(enumerate(tokens))).decode(range(len(tokens))))
    assert "".join(chunks) == b"".join(tokens).decode(errors="replace")


def test_decoder_emits_character_on_its_last_byte():
    data = "aé梦🙂".encode()
    reference_decoder = codecs.getincrementaldecoder("utf-8")()
    decoder = Utf8Decoder({rank: token for token, rank in SINGLE_BYTE_RANKS.items()})
    assert list(decoder.decode(data)) == [
        *(reference_decoder.decode(bytes([byte])) for byte in data),
        "",
    ]


def test_edge_case_rows_round_trip_without_shuffle(spark):
    tokenizer = BytePairTokenizer(spark, get_tokenizer_path(RANKS_FILE))
    encoding = load_tiktoken_encoding()
    rows = [*make_edge_case_rows(), (30, "ab" * 20_000)]
    encoded_df = documents(spark, rows).select(
        "text", tokenizer.encode(F.col("text")).alias("ids")
    )
    actual = collect_rows(
        encoded_df.withColumn("decoded", tokenizer.decode(F.col("ids")))
    )
    assert len(actual) == len(rows)
    assert all(
        (ids, decoded) == (encoding.encode_ordinary(text or ""), text or "")
        for text, ids, decoded in actual
    )
    plan = (
        spark.range(1)
        .select(tokenizer.round_trip(F.col("id")))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        "Exchange" not in plan
        and documents(spark, []).select(tokenizer.encode(F.col("text"))).collect() == []
    )


def test_decode_handles_nulls_unknown_ids_and_invalid_utf8(spark):
    tokenizer = BytePairTokenizer(spark, get_tokenizer_path(RANKS_FILE))
    encoding = load_tiktoken_encoding()
    first, second = (
        encoding.encode_single_token(bytes([byte])) for byte in "é".encode()
    )
    ids_df = spark.createDataFrame(
        [(None,), ([first, None, -5, 10**6, second],), ([second, first],)],
        "ids array<int>",
    )
    assert collect_rows(
        ids_df.select(
            tokenizer.decode(F.col("ids")), tokenizer.decode_in_steps(F.col("ids"))
        )
    ) == [
        ("", [""]),
        ("é", ["", "", "", "", "é", ""]),
        ("��", ["�", "", "�"]),
    ]


def test_rejects_invalid_vocabulary_and_split_pattern(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        MergeTransducer({b"a": 0})
    with pytest.raises(ValueError, match="capture"):
        BytePairTokenizer(spark, get_tokenizer_path(RANKS_FILE), "(a)|b")
