from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from evenkeel.execution import create_local_dataframe
from evenkeel.storage import write_table
from tests.llm.support import (
    documents,
    preserves_clashing_columns,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_rows


def write_corpus(spark, data_dir, rows, labels):
    write_table(
        create_local_dataframe(spark, labels, "doc_id long, quality int"),
        f"{data_dir}/labels.parquet",
    )
    df = documents(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", "bigint(length(text)) AS n_chars"
    )
    return write_table(df, f"{data_dir}/documents.parquet")


def test_stages_remove_spam_duplicates_and_repeated_substrings(spark, tmp_path):
    clean = {i: generate_text(i, 100 + 5 * i) for i in range(40)}
    # Mix synthetic spam, duplicates and a quoted passage in with the clean texts.
    spam = {
        100 + i: generate_text(100 + i, 150).upper().replace(" ", "!! ")
        for i in range(20)
    }
    duplicates = {200: clean[30], 201: clean[31].replace(" ", " new ", 1)}
    overlapping = {
        300: f"{generate_text(300, 90)}\n{generate_text(5, 60)} {generate_text(301, 40)}",
        301: generate_text(39, 120),
    }
    labels = [(doc_id, 1) for doc_id in range(30)] + [
        (doc_id, 0) for doc_id in range(100, 112)
    ]
    docs_df = source_df = write_corpus(
        spark, tmp_path, (clean | spam | duplicates | overlapping).items(), labels
    )
    expected_by_stage = [
        clean | duplicates | overlapping,
        clean | overlapping,
        clean | {300: f"{generate_text(300, 90)}\n{generate_text(301, 40)}"},
    ]
    for (name, stage), texts in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = write_table(
            stage(spark, docs_df, str(tmp_path)), f"{tmp_path}/{name}"
        )
        assert docs_df.dtypes == source_df.dtypes and preserves_clashing_columns(
            docs_df
        )
        expected = [(doc_id, text, len(text)) for doc_id, text in texts.items()]
        assert (
            sorted(collect_rows(docs_df.select("doc_id", "text", "n_chars")))
            == expected
        )
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
    assert {
        doc_id for doc_id, in collect_rows(packed_df.select(F.explode("doc_ids")))
    } == set(expected_by_stage[-1])


@pytest.mark.parametrize(
    "name, n_lost",
    [("quality_classifier", 0), ("jaccard_join", 2), ("substring_dedup", 0)],
)
def test_stage_handles_edge_case_rows(spark, tmp_path, name, n_lost):
    docs_df = write_corpus(spark, tmp_path, make_edge_case_rows(), [])
    output_rows = collect_rows(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
    )
    assert len(output_rows) == len(make_edge_case_rows()) - n_lost and set(
        output_rows
    ) <= set(collect_rows(docs_df))


def test_packs_edge_case_rows(spark, tmp_path):
    packed_df = corpus_pipeline.pack_sequences(
        spark, write_corpus(spark, tmp_path, make_edge_case_rows(), []), str(tmp_path)
    )
    first_pieces_df = (
        packed_df.select(F.inline("pieces")).filter("start = 0").select("doc_id")
    )
    assert Counter(doc_id for doc_id, in collect_rows(first_pieces_df)) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )


def test_trained_classifier_treats_null_text_as_empty_and_duplicate_rows_consistently(
    spark, tmp_path
):
    # Synthetic text, with the empty texts labelled as low quality.
    rows = [
        *make_edge_case_rows(),
        *((100 + i, generate_text(i, 100 + i)) for i in range(30)),
        (100, generate_text(0, 100)),
    ]
    docs_df = write_corpus(
        spark, tmp_path, rows, [(1, 0), (2, 0), *((100 + i, 1) for i in range(30))]
    )
    id_counts = Counter(
        collect_rows(
            corpus_pipeline.keep_good_documents(spark, docs_df, str(tmp_path)).select(
                "doc_id"
            )
        )
    )
    assert (id_counts[0,], id_counts[1,], id_counts[100,], id_counts[129,]) == (
        0,
        0,
        2,
        1,
    )


def test_stage_output_is_deleted_after_next_stage_is_written(
    spark, tmp_path, monkeypatch
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_dir_counts = []
    before = set(checkpoint_dir.glob("scratch-*"))

    def drop_first(spark, docs_df, data_dir):
        scratch_dir_counts.append(len(set(checkpoint_dir.glob("scratch-*")) - before))
        return docs_df.filter(F.col("doc_id") >= len(scratch_dir_counts))

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("drop_first", drop_first)] * 4)
    write_corpus(spark, tmp_path, [(doc_id, "text") for doc_id in range(6)], [])
    result_df = corpus_pipeline.write_sequences(
        spark, str(tmp_path), f"{tmp_path}/output"
    )
    assert (
        scratch_dir_counts == [0, 1, 1, 1]
        and set(checkpoint_dir.glob("scratch-*")) == before
    )
    assert sorted(collect_rows(result_df.select("doc_id"))) == [(4,), (5,)]


def test_empty_input_produces_empty_output_and_no_intermediate_tables(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.glob("*/_SUCCESS"))
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    assert len(set(checkpoint_dir.glob("*/_SUCCESS")) - before) == 1
