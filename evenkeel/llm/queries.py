"""Queries that run each corpus operator on a full table and return results small enough to compare.

The input folder contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``<name>.parquet``. Vocabulary
files are loaded from the directory given by ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.execution import create_local_dataframe
from evenkeel.llm.batches import limit_batch_bytes
from evenkeel.llm.byte_pairs import BytePairTokenizer
from evenkeel.llm.collocations import top_collocations
from evenkeel.llm.html_text import extract_main_text
from evenkeel.llm.jaccard_join import JaccardJoin
from evenkeel.llm.packing import pack_documents, explode_pieces
from evenkeel.llm.quality import QualityModel, fit_quality_model
from evenkeel.llm.sentence_pieces import SentencePieceTokenizer
from evenkeel.llm.substring_dedup import remove_duplicate_substrings
from evenkeel.llm.tables import select_id_and_text, repartition_if_small
from evenkeel.llm.token_records import read_records, write_records
from evenkeel.llm.tokens import Tokenization, get_tokenizer_path
from evenkeel.llm.top_k import top_inner_products
from evenkeel.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from evenkeel.storage import make_unique_path

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
MIN_QUALITY = 0.3
SEQUENCE_TOKENS = 4096


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from ``folder``. Every job calls this first, so it also caps the session's batch size."""
    limit_batch_bytes(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packing_tokenization() -> Tokenization:
    return Tokenization(get_tokenizer_path("word_bpe_49k.json"), end_id=2, by_word=True)


def is_held_out() -> Column:
    """Flag the 20% of ids that are held out from training to evaluate the quality model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_quality_model(documents: DataFrame, folder: str) -> QualityModel:
    """Train the quality model on the ``documents`` that have a label in ``folder`` and are not held out."""
    return fit_quality_model(
        documents,
        read_table(documents.sparkSession, folder, "labels").filter(~is_held_out()),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES`` and verdict (allow by default)."""
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(
        read_table(spark, folder, "pages").select("page_id", "url"), rules
    ).drop("url")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences, with a checksum of its token ids."""
    sequences = pack_documents(
        read_table(spark, folder, "documents"), packing_tokenization(), SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return explode_pieces(sequences).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def written_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary records, read them back, and return each one's offset, token count and checksum."""
    tokenizer_config = Tokenization(
        get_tokenizer_path("byte_bpe_50k.json"), end_id=0, by_word=True
    )
    output_path = make_unique_path(spark, "token-records")
    write_records(read_table(spark, folder, "documents"), tokenizer_config, output_path)
    return read_records(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for every 50th id, with vectors quantised in steps of 1/256."""

    def quantise(component: Column) -> Column:
        scaled = component.cast("double") * 256
        # Larger doubles are already integers and could overflow a long.
        return F.when(
            F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantise).alias("embedding")
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5, whole_numbers=True
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages also found under a lower id, and return word counts and a hash of the remaining text."""
    deduped_df = remove_duplicate_substrings(
        select_id_and_text(read_table(spark, folder, "documents"))
    )
    normalised_text = F.trim(
        F.regexp_replace(
            "text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
        )
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label (1 if at least ``MIN_QUALITY``) and holdout flag."""
    documents = select_id_and_text(read_table(spark, folder, "documents"))
    score = train_quality_model(documents, folder).score(F.col("text"))
    scored_df = repartition_if_small(documents).select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY).cast("int")
    )


def sentence_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids, token count and best-path ids, and whether each encoding round-trips."""
    tokenizer = SentencePieceTokenizer(spark, get_tokenizer_path("piece_bpe_32k.model"))
    documents = repartition_if_small(
        select_id_and_text(read_table(spark, folder, "documents"))
    )
    encoded_df = documents.select(
        "doc_id", tokenizer.encode_and_check(F.col("text")).alias("encoded")
    )
    tokens_df = encoded_df.select("doc_id", "encoded.*").withColumn(
        "n_tokens", F.size("ids").cast("long")
    )
    return tokens_df.select(
        "doc_id", "ids", "n_tokens", "restored", "best_path_ids", "best_path_restored"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's 5-word shingle count and the minimum id in its connected component (Jaccard >= 0.8)."""
    return (
        JaccardJoin()
        .run(select_id_and_text(read_table(spark, folder, "documents")))
        .classes()
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page and return it with its length."""
    pages = repartition_if_small(
        read_table(spark, folder, "pages").select("page_id", "url", "html")
    )
    texts = pages.select(
        "page_id", "url", extract_main_text(F.col("html")).alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def byte_pair_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count, with SHA-256 digests of the token ids and of the decoded text."""
    tokenizer = BytePairTokenizer(
        spark, get_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )
    documents = repartition_if_small(
        select_id_and_text(read_table(spark, folder, "documents"))
    )
    return documents.select(
        "doc_id", tokenizer.round_trip(F.col("text")).alias("coded")
    ).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("coded.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def leading_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 collocations per language among phrases of 2 to 5 words that occur at least 100 times."""
    return top_collocations(read_table(spark, folder, "documents"))
