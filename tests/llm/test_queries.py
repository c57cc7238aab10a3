"""Tests for the predefined queries, run against the generated tables."""

import hashlib
import html
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from evenkeel.llm import html_text, queries, queries_sql
from evenkeel.llm.tokens import get_tokenizer_path
from tests.llm.test_byte_pairs import load_tiktoken_encoding
from tests.support import assert_matches_sql, balanced_accuracy, collect_rows


def read_column_by_id(data_dir: str, table_name: str, column_name: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        sorted(zip(table.column(0).to_pylist(), table[column_name].to_pylist()))
    )


def reference_token_ids(
    data_dir: str, vocab_file: str, eos_id: int
) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(vocab_file))
    texts = read_column_by_id(data_dir, "documents", "text")
    return {
        key: tokenizer.encode(text or "", add_special_tokens=False).ids + [eos_id]
        for key, text in texts.items()
    }


def checksum(ids: list[int]) -> int:
    return zlib.crc32(b"".join(token_id.to_bytes(4, "little") for token_id in ids))


@pytest.mark.parametrize(
    "name", [name.lower() for name in vars(queries_sql) if name.isupper()]
)
def test_query_matches_reference_sql(spark, medium_tables, name):
    assert_matches_sql(
        getattr(queries, name)(spark, medium_tables),
        getattr(queries_sql, name.upper()),
        medium_tables,
    )


def test_packed_pieces_cover_reference_token_ids_with_low_padding(spark, medium_tables):
    ids = reference_token_ids(medium_tables, "word_bpe_49k.json", 2)
    doc_offsets = Counter()
    sequence_lengths = Counter()
    pieces = collect_rows(queries.packed_pieces(spark, medium_tables))
    for doc_id, start, length, crc, doc_tokens, _, _ in sorted(pieces):
        assert (start, crc, doc_tokens) == (
            doc_offsets[doc_id],
            checksum(ids[doc_id][start:][:length]),
            len(ids[doc_id]),
        )
        doc_offsets[doc_id] += length
    for sequence_id, offset, length in sorted(
        (piece[5], piece[6], piece[2]) for piece in pieces
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert doc_offsets == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert max(
        sequence_lengths.values()
    ) <= 4096 and sequence_lengths.total() > 0.99 * 4096 * len(sequence_lengths)


def test_written_records_match_reference_token_ids_in_order(spark, small_tables):
    expected, start = [], 0
    for doc_id, ids in reference_token_ids(
        small_tables, "byte_bpe_50k.json", 0
    ).items():
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert (
        sorted(collect_rows(queries.written_token_records(spark, small_tables)))
        == expected
    )


def test_sentence_piece_ids_match_reference_and_round_trip(spark, medium_tables):
    model = SentencePieceProcessor(model_file=get_tokenizer_path("piece_bpe_32k.model"))
    ids = {
        doc_id: model.encode(text)
        for doc_id, text in read_column_by_id(
            medium_tables, "documents", "text"
        ).items()
    }
    expected = [
        (doc_id, tokens, len(tokens), True, True) for doc_id, tokens in ids.items()
    ]
    assert (
        sorted(
            collect_rows(
                queries.sentence_piece_ids(spark, medium_tables).drop("best_path_ids")
            )
        )
        == expected
    )


def test_quality_scores_are_accurate_on_held_out_documents(spark, medium_tables):
    labels = read_column_by_id(medium_tables, "labels", "quality")
    rows = collect_rows(queries.quality_scores(spark, medium_tables))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _, _ in rows
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in rows
    )
    eval_pairs = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in labels
    ]
    assert len(eval_pairs) > 50 and balanced_accuracy(*zip(*eval_pairs)) > 0.9


def test_page_texts_are_the_articles(spark, medium_tables):
    pages = read_column_by_id(medium_tables, "pages", "html")
    rows = collect_rows(queries.page_texts(spark, medium_tables))
    assert len(rows) == len(pages)
    for page_id, _, text, n_chars in rows:
        article = re.search("<article>(.*)</article>", pages[page_id], re.DOTALL)[1]
        assert text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        ) and n_chars == len(text)


def test_page_texts_depend_on_composite_density(spark, medium_tables, monkeypatch):
    monkeypatch.setattr(html_text, "composite_density", lambda *_: 1.0)
    with pytest.raises(AssertionError):
        test_page_texts_are_the_articles(spark, medium_tables)


def test_byte_pair_digests_match_tiktoken_ids_and_decoded_text(spark, medium_tables):
    encoding, expected = load_tiktoken_encoding(), []
    for doc_id, text in read_column_by_id(medium_tables, "documents", "text").items():
        ids = encoding.encode_ordinary(text or "")
        hash_inputs = ",".join(map(str, ids)).encode(), encoding.decode_bytes(ids)
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in hash_inputs),
            )
        )
    assert (
        sorted(collect_rows(queries.byte_pair_digests(spark, medium_tables)))
        == expected
    )
