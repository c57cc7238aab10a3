"""End-to-end tests that run the CLI jobs in sequence on synthetic pages, some of which are spam."""

from pathlib import Path

import pytest

from evenkeel.execution import create_local_dataframe
from evenkeel.llm.cli import main
from evenkeel.llm.packing import explode_pieces
from evenkeel.llm.token_records import read_records
from evenkeel.llm.tokens import get_tokenizer_path
from evenkeel.storage import write_table
from tests.llm.support import generate_text
from tests.support import collect_rows


def test_jobs_convert_pages_to_training_files(spark, tmp_path):
    def write_input(name, rows, schema):
        write_table(create_local_dataframe(spark, rows, schema), f"{tmp_path}/{name}")
        return f"{tmp_path}/{name}"

    def run_job(name, input_path, *options):
        main([name, input_path, f"{tmp_path}/{name}", *options])
        return f"{tmp_path}/{name}"

    clean = {i: generate_text(i, 100 + 5 * i) for i in range(30)}
    spam = {
        100 + i: generate_text(100 + i, 150).upper().replace(" ", "!! ")
        for i in range(15)
    }
    texts = (
        clean
        | spam
        | {
            200: clean[3],
            201: f"{generate_text(201, 120)} {generate_text(5, 30)}",
            999: generate_text(999, 120),
        }
    )
    rows = [
        (
            page_id,
            f"https://a.example/{page_id}",
            f"<nav>Home</nav><div><p>{text}</div>",
        )
        for page_id, text in texts.items()
    ]
    pages_path = write_input("pages", rows, "page_id long, url string, html string")
    rules_path = write_input(
        "rules",
        [("example", "/999", "block")],
        "host string, path string, verdict string",
    )
    labels_path = write_input(
        "labels",
        [(doc_id, int(doc_id in clean)) for doc_id in clean | spam],
        "doc_id long, quality int",
    )

    docs_path = run_job(
        "extract-text", run_job("filter-urls", pages_path, "--rules", rules_path)
    )
    filtered_path = run_job(
        "filter-quality",
        docs_path,
        "--model",
        run_job("fit-quality", docs_path, "--labels", labels_path),
    )
    deduped_path = run_job(
        "cut-repeats", run_job("drop-copies", filtered_path), "--window", "20"
    )
    assert dict(
        collect_rows(spark.read.parquet(deduped_path).select("doc_id", "text"))
    ) == clean | {201: f"{generate_text(201, 120)} "}

    tokenizer_args = (
        "--vocabulary",
        get_tokenizer_path("byte_bpe_50k.json"),
        "--end-id",
        "0",
    )
    sequences_df = spark.read.parquet(
        run_job("pack", deduped_path, *tokenizer_args, "--capacity", "512")
    )
    records_df = read_records(
        spark, run_job("export-records", deduped_path, *tokenizer_args, "--by-word")
    )
    token_counts = dict(
        collect_rows(explode_pieces(sequences_df).groupBy("doc_id").sum("length"))
    )
    assert len(token_counts) == 31 and token_counts == dict(
        collect_rows(records_df.select("doc_id", "n_tokens"))
    )


def test_word_jobs_clean_up_checkpoint_dir(spark, tmp_path):
    rows = [(1, "en", "hello world. " * 6 + "hallo. " * 3)]
    write_table(
        create_local_dataframe(spark, rows, "doc_id long, lang string, text string"),
        f"{tmp_path}/documents",
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.glob("*/_SUCCESS"))

    def run_job(name, *options):
        main([name, f"{tmp_path}/documents", f"{tmp_path}/{name}", *options])
        return spark.read.parquet(f"{tmp_path}/{name}")

    roots = dict(collect_rows(run_job("find-spellings").select("word", "root")))
    assert roots == {"hallo": "hello", "hello": "hello", "world": "world"}
    assert collect_rows(run_job("find-collocations", "--min-count", "5")) == [
        ("en", 1, "hello world", 6, 6, 6, 15, 2500)
    ]
    assert run_job(
        "encode-byte-pairs", "--ranks", get_tokenizer_path("byte_bpe_50k.tiktoken")
    ).first().ids[:2] == [31373, 995]
    assert set(checkpoint_dir.glob("*/_SUCCESS")) == before


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        main(["filter-quality", "documents", "output"])
    assert "--model" in capsys.readouterr().err
