"""Run one corpus operator from a Parquet table to a new output path. Nothing is overwritten."""

import argparse
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.batches import limit_batch_bytes
from evenkeel.llm.byte_pairs import BytePairTokenizer
from evenkeel.llm.collocations import top_collocations
from evenkeel.llm.html_text import extract_main_text
from evenkeel.llm.jaccard_join import JaccardJoin
from evenkeel.llm.packing import pack_documents
from evenkeel.llm.parity_sketches import Similarity
from evenkeel.llm.quality import (
    fit_quality_model,
    load_quality_model,
    save_quality_model,
)
from evenkeel.llm.queries import MIN_QUALITY, SEQUENCE_TOKENS
from evenkeel.llm.spelling import cluster_spelling_variants, explode_words
from evenkeel.llm.substring_dedup import remove_duplicate_substrings
from evenkeel.llm.tables import repartition_if_small, temporary_results
from evenkeel.llm.token_records import write_records
from evenkeel.llm.tokens import Tokenization
from evenkeel.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from evenkeel.session import build_session


def filter_urls(pages: DataFrame, given: Namespace) -> None:
    """Keep the pages whose url is allowed."""
    classified_pages = apply_url_rules(
        pages, pages.sparkSession.read.parquet(given.rules), given.unlisted
    )
    classified_pages.filter(F.col("verdict") == ALLOW).write.parquet(given.output)


def extract_text(pages: DataFrame, given: Namespace) -> None:
    """Convert pages to documents, using page_id as doc_id and replacing html with the extracted main text."""
    documents = repartition_if_small(pages).withColumns(
        {"doc_id": F.col("page_id"), "text": extract_main_text(F.col("html"))}
    )
    documents.drop("html").write.parquet(given.output)


def fit_quality(documents: DataFrame, given: Namespace) -> None:
    """Train a quality model on labelled documents and save it as a JSON file."""
    spark = documents.sparkSession
    save_quality_model(
        spark,
        fit_quality_model(documents, spark.read.parquet(given.labels)),
        given.output,
    )


def filter_quality(documents: DataFrame, given: Namespace) -> None:
    """Keep the documents that reach the minimum score under a saved quality model."""
    score = load_quality_model(documents.sparkSession, given.model).score(F.col("text"))
    repartition_if_small(documents).filter(score >= given.min_score).write.parquet(
        given.output
    )


def drop_copies(documents: DataFrame, given: Namespace) -> None:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates."""
    join = JaccardJoin(Similarity(given.shingle_words, given.percent))
    join.run(documents).representatives().write.parquet(given.output)


def cut_repeats(documents: DataFrame, given: Namespace) -> None:
    """Remove passages that also occur in a document with a smaller id."""
    remove_duplicate_substrings(documents, given.window).write.parquet(given.output)


def pack(documents: DataFrame, given: Namespace) -> None:
    """Tokenize documents and pack them into training sequences."""
    pack_documents(
        documents, _tokenization_from_args(given), given.capacity
    ).write.parquet(given.output)


def export_records(documents: DataFrame, given: Namespace) -> None:
    """Tokenize documents and write them as checksummed binary records with an index."""
    write_records(documents, _tokenization_from_args(given), given.output)


def encode_byte_pairs(documents: DataFrame, given: Namespace) -> None:
    """Replace each text with its BPE token ids."""
    ids = BytePairTokenizer(documents.sparkSession, given.ranks).encode(F.col("text"))
    repartition_if_small(documents).withColumn("ids", ids).drop("text").write.parquet(
        given.output
    )


def find_spellings(documents: DataFrame, given: Namespace) -> None:
    """List each word with its likely correct spelling: a much more frequent word at edit distance 1."""
    cluster_spelling_variants(explode_words(documents), given.min_length).write.parquet(
        given.output
    )


def find_collocations(documents: DataFrame, given: Namespace) -> None:
    """List the highest-scoring collocations for each language."""
    top_collocations(documents, given.top, given.min_count).write.parquet(given.output)


OPTIONS = {
    "--rules": dict(required=True, help="Parquet table of host, path and verdict"),
    "--unlisted": dict(
        choices=(ALLOW, BLOCK), default=ALLOW, help="the verdict where no rule fits"
    ),
    "--labels": dict(
        required=True, help="Parquet table of doc_id and quality, which is 0 or 1"
    ),
    "--model": dict(required=True, help="file written by fit-quality"),
    "--min-score": dict(
        type=float, default=MIN_QUALITY, help="least chance of being good"
    ),
    "--shingle-words": dict(
        type=int, default=Similarity.shingle_words, help="words in a shingle"
    ),
    "--percent": dict(
        type=int,
        default=Similarity.percent,
        help="least Jaccard similarity of near copies",
    ),
    "--window": dict(
        type=int, default=50, help="least number of words in a repeated passage"
    ),
    "--vocabulary": dict(required=True, help="JSON file of the tokenizers library"),
    "--end-id": dict(type=int, required=True, help="the id that ends each document"),
    "--by-word": dict(
        action="store_true",
        help="encode each word once, if no token reaches beyond the end of a word",
    ),
    "--capacity": dict(type=int, default=SEQUENCE_TOKENS, help="ids in a sequence"),
    "--ranks": dict(
        required=True, help="file with a base64 token and its rank on each line"
    ),
    "--min-length": dict(type=int, default=5, help="least number of letters in a word"),
    "--top": dict(type=int, default=2000, help="phrases listed for each language"),
    "--min-count": dict(
        type=int, default=100, help="least number of occurrences of a phrase"
    ),
}
JOBS = {
    filter_urls: ["--rules", "--unlisted"],
    extract_text: [],
    fit_quality: ["--labels"],
    filter_quality: ["--model", "--min-score"],
    drop_copies: ["--shingle-words", "--percent"],
    cut_repeats: ["--window"],
    pack: ["--vocabulary", "--end-id", "--by-word", "--capacity"],
    export_records: ["--vocabulary", "--end-id", "--by-word"],
    encode_byte_pairs: ["--ranks"],
    find_spellings: ["--min-length"],
    find_collocations: ["--top", "--min-count"],
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("python -m evenkeel.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, options in JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help="Parquet table to read")
        subparser.add_argument("output", help="new path to write")
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    limit_batch_bytes(spark := build_session())
    with temporary_results():
        args.job(spark.read.parquet(args.source), args)


def _tokenization_from_args(given: Namespace) -> Tokenization:
    return Tokenization(given.vocabulary, given.end_id, given.by_word)
