"""From raw documents to packed training sequences: filter by quality, remove duplicates and repeats, pack.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <input folder> <new output folder>

The input folder must contain ``documents.parquet`` and ``labels.parquet``. Each stage's output is materialized in the
shared folder and read back by the next stage, so losing an executor recomputes at most the current stage. A stage's
table and its operator's intermediate results are deleted as soon as the next table is written, so the folder never
holds more than two copies of the corpus.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.llm.jaccard_join import JaccardJoin
from evenkeel.llm.packing import pack_documents
from evenkeel.llm.queries import (
    MIN_QUALITY,
    SEQUENCE_TOKENS,
    train_quality_model,
    packing_tokenization,
    read_table,
)
from evenkeel.llm.substring_dedup import remove_duplicate_substrings
from evenkeel.llm.tables import repartition_if_small, temporary_results
from evenkeel.session import build_session
from evenkeel.storage import make_unique_path, scratch_table, write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that the quality classifier rejects. If there are no labels, all documents are kept.

    Each text is scored independently, regardless of length, and null text is scored as an empty string. Duplicate
    rows are either all kept or all dropped.
    """
    return repartition_if_small(docs).filter(
        train_quality_model(docs, sf_dir).score(F.col("text")) >= MIN_QUALITY
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates, and one row per id.

    Documents with no words or a null id are never treated as duplicates and are always kept.
    """
    return JaccardJoin().run(docs).representatives()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a lower id, and update ``n_chars``.

    Documents with all words removed are dropped. Those with no words removed are returned unchanged, including nulls.
    """
    deduped = remove_duplicate_substrings(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("rest"))
    )
    is_unchanged = F.col("n_removed") == 0
    output_cols = {name: F.col("rest")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in output_cols:
        output_cols["n_chars"] = F.when(is_unchanged, output_cols["n_chars"]).otherwise(
            F.length("text")
        )
    retained = deduped.filter(is_unchanged | (F.col("n_removed") < F.col("n_words")))
    return retained.select(*(output_cols[name].alias(name) for name in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, treating null text as empty, and pack the token ids into training sequences."""
    return pack_documents(docs, packing_tokenization(), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def write_sequences(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, write the sequences to a new folder, and return the written table.

    Every stage except the last preserves the input columns, including any extra ones.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as previous_stack:
        for stage in cleaning_stages:
            with ExitStack() as current_stack, temporary_results():
                docs = current_stack.enter_context(
                    scratch_table(stage(spark, docs, sf_dir))
                )
                previous_stack.close()
                previous_stack.enter_context(current_stack.pop_all())
        return write_table(final_stage(spark, docs, sf_dir), output)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the training sequences for ``sf_dir`` to the shared folder and return them. Empty input yields no rows."""
    return write_sequences(spark, sf_dir, make_unique_path(spark, "sequences"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    arguments = parser.parse_args()
    write_sequences(build_session(), arguments.source, arguments.output)
