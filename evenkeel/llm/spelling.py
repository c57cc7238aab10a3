"""Cluster rare spellings under common ones with an edit-distance join on asymmetric q-chunks (Qin et al., 2011).

The shorter word of a pair is split into two disjoint chunks, and a single edit leaves one of them intact. That chunk
appears among the other word's positional q-grams, at the same position or shifted by one. Chunks are therefore joined
to q-grams, and each candidate pair is verified. Q-grams at any other position cannot match and are not shuffled.

A chunk may be shared by many words. The edit must then be in the rest of the word, so instead of comparing all pairs
in an oversized bucket, the rest is split into two chunks recursively until the buckets are small. Everything uses the
DataFrame API, so no Python workers are needed.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.execution import union_all
from evenkeel.llm.tables import (
    MaterializeFn,
    select_id_and_text,
    scratch_tables,
    repartition_if_small,
    materialize,
)
from evenkeel.llm.words import ascii_lower

# Matches runs of ASCII letters and the last 64 characters of Latin-1.
LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
# A bucket is split again if it exceeds either limit: words per bucket, or characters compared per pair.
BUCKET_WORDS = 64
COMPARED_LETTERS = 4096

_BUCKET = ["bucket", "span"]


def explode_words(documents: DataFrame, pattern: str = LETTER_RUN) -> DataFrame:
    """Return a ``doc_id, word`` row per match of ``pattern`` in the ASCII-lowercased text. Null text yields no rows."""
    words = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(pattern), 0)
    # With a plain explode, Catalyst infers a non-empty filter and evaluates the regex twice per text.
    exploded_df = repartition_if_small(select_id_and_text(documents)).select(
        "doc_id", F.explode_outer(words).alias("word")
    )
    return exploded_df.filter(F.col("word").isNotNull())


def cluster_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    min_ratio: float = 2,
) -> DataFrame:
    """Map each distinct ``word`` with at least ``min_length`` code points and ``min_count`` rows to a canonical form.

    ``n`` is the word's row count, and ``n_near`` is the number of qualifying words at edit distance 1 (one inserted,
    deleted or substituted code point). The most frequent neighbour, with ties broken by code-point order, becomes its
    ``form`` if that neighbour's count, ``form_n``, is at least ``min_ratio`` times ``n``; otherwise both are null.
    ``root`` is the word reached by following ``form`` transitively.

    Duplicate rows are counted, null words and other columns are ignored, and there is no maximum word length. Empty
    input yields empty output. Intermediate tables are deleted, so only the result remains in shared storage.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must exceed 1, or two words could be each other's form."
        )
    filtered_df = occurrences.select(F.col("word").cast("string")).filter(
        F.length("word") >= min_length
    )
    with scratch_tables() as keep:
        word_counts = keep(
            filtered_df.groupBy("word")
            .agg(F.count("*").alias("n"))
            .filter(F.col("n") >= min_count)
        )
        forms_df = keep(
            _with_canonical_forms(
                word_counts, find_one_edit_pairs(word_counts, keep), min_ratio
            )
        )
        result_df = forms_df.join(
            _resolve_root_forms(forms_df, keep), "word", "left"
        ).withColumn("root", F.coalesce("root", "word"))
        return materialize(
            result_df.select("word", "form", "root", "n", "n_near", "form_n"),
            "spellings",
        )


def find_one_edit_pairs(words: DataFrame, keep: MaterializeFn) -> DataFrame:
    """Return each pair of rows whose ``word`` values are at edit distance 1, once, as structs ``one`` and ``other``.

    Each word is indexed twice: with words of the same length, and with words one character shorter (``extra`` = 1).
    The search for the edit covers ``span`` characters of the shorter word, from the zero-based offset ``start``.
    """
    entries = words.select(
        F.struct("*").alias("row"),
        F.explode(F.lit([0, 1])).alias("extra"),
        F.lit(0).alias("start"),
    )
    entries = entries.withColumn(
        "span", F.length("row.word") - F.col("extra")
    ).withColumn("bucket", F.xxhash64("span"))
    bucketed_df = union_all(_small_buckets(entries, keep))
    word = F.col("row.word")
    position = F.col("start") + 1
    length = F.col("span") + F.col("extra")
    segments = F.substring(word, position, length).alias("inside"), F.overlay(
        word, F.lit(""), position, length
    ).alias("outside")
    grams_df = bucketed_df.select(*_BUCKET, "row", "extra", *segments)
    candidates_df = (
        grams_df.filter("extra = 0")
        .alias("chunk")
        .join(grams_df.alias("gram"), _BUCKET)
    )
    is_ordered_pair = (F.col("gram.extra") == 1) | (
        F.col("chunk.row.word") < F.col("gram.row.word")
    )
    is_one_edit = (F.col("chunk.outside") == F.col("gram.outside")) & (
        F.levenshtein("chunk.inside", "gram.inside", 1) == 1
    )
    return (
        candidates_df.filter(is_ordered_pair & is_one_edit)
        .selectExpr("chunk.row AS one", "gram.row AS other")
        .distinct()
    )


def _small_buckets(entries: DataFrame, keep: MaterializeFn) -> Iterator[DataFrame]:
    """After each split, yield the entries of buckets small enough to self-join. One-character spans are final.

    Bucket sizes are aggregated on the map side, and Spark splits skewed buckets across tasks when joining them back.
    """
    is_large = (F.col("n_words") > BUCKET_WORDS) & (F.col("span") > 1) | (
        F.col("span") > COMPARED_LETTERS
    )
    while True:
        entries = entries.select("row", "extra", F.inline(_chunk_blocking_keys()))
        bucket_stats = entries.groupBy(*_BUCKET).agg(
            F.count("*").alias("n_words"), F.min("extra").alias("least_extra")
        )
        buckets = keep(
            bucket_stats.filter("n_words > 1 AND least_extra = 0").select(
                *_BUCKET, is_large.alias("is_large")
            )
        )
        entries = keep(entries.join(buckets, _BUCKET))
        yield entries.filter("NOT is_large")
        if buckets.filter("is_large").isEmpty():
            return
        entries = entries.filter("is_large")


def _chunk_blocking_keys() -> Column:
    """Return the blocking keys for a span's two chunks (or corresponding q-grams), each with the remaining span.

    An insertion in the first half shifts the q-gram for the second chunk by one.
    """
    word, bucket, start, span, extra = map(
        F.col, ("row.word", "bucket", "start", "span", "extra")
    )
    q = F.shiftright(span, 1)

    def make_entry(
        chunk_index: int, gram: Column, remaining_start: Column, remaining_span: Column
    ) -> Column:
        key = F.xxhash64(bucket, F.lit(chunk_index), gram)
        return F.struct(
            key.alias("bucket"),
            remaining_start.alias("start"),
            remaining_span.alias("span"),
        )

    first_gram = F.substring(word, start + 1, q)
    second_gram = F.substring(word, start + q + extra + 1, span - q)
    return F.array(
        make_entry(0, first_gram, start + q, span - q),
        make_entry(1, second_gram, start, q),
    )


def _with_canonical_forms(
    word_counts: DataFrame, pairs: DataFrame, min_ratio: float
) -> DataFrame:
    def make_edge(src: str, dst: str) -> Column:
        neighbour = F.struct(
            (-F.col(f"{dst}.n")).alias("rarity"), F.col(f"{dst}.word").alias("word")
        )
        return F.struct(F.col(f"{src}.word").alias("word"), neighbour.alias("near"))

    edges_df = pairs.select(
        F.inline(F.array(make_edge("one", "other"), make_edge("other", "one")))
    )
    top_neighbours_df = edges_df.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min("near").alias("near")
    )
    meets_min_ratio = -F.col("near.rarity") >= min_ratio * F.col("n")
    return word_counts.join(top_neighbours_df, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(meets_min_ratio, F.col("near.word")).alias("form"),
        F.when(meets_min_ratio, -F.col("near.rarity")).alias("form_n"),
    )


def _resolve_root_forms(forms_df: DataFrame, keep: MaterializeFn) -> DataFrame:
    """Find the ``root`` of each word with a form by pointer jumping. Chains are short, as counts grow geometrically."""
    roots_df = forms_df.filter("form IS NOT NULL").select(
        "word", F.col("form").alias("root")
    )
    while True:
        joined_df = roots_df.join(roots_df.toDF("root", "beyond"), "root", "left")
        updated_df = keep(
            joined_df.selectExpr(
                "word", "coalesce(beyond, root) AS root", "beyond IS NOT NULL AS moved"
            )
        )
        roots_df = updated_df.drop("moved")
        if updated_df.filter("moved").isEmpty():
            return roots_df
