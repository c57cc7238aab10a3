"""Find collocations: phrases whose words co-occur far more often than expected by chance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.llm.phrase_counts import PhraseCounts, count_phrases
from evenkeel.llm.tables import create_result_folder, temporary_results
from evenkeel.storage import write_table

RANKING_BUCKETS = 256

_PHRASE_KEYS = ["lang", "words"]


def top_collocations(
    documents: DataFrame,
    top: int = 2000,
    min_count: int = 100,
    max_words: int = 5,
    nested_percent: int = 100,
) -> DataFrame:
    """Return the ``top`` rows of ``score_phrases`` per language, with a 1-based ``rank``.

    Score ties are broken by higher frequency, then by UTF-8 byte order. See ``count_phrases`` for how words are
    tokenized and irregular rows are handled. Only the final result is retained in the shared folder.
    """
    folder = create_result_folder(documents.sparkSession, "collocations")
    with temporary_results():
        scored = score_phrases(
            count_phrases(documents, min_count, max_words), nested_percent
        )
        # Phrases may be skewed towards one language, so take the top N per salted bucket first.
        salt = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_BUCKETS))
        top_phrases = _top_n_per_group(
            _top_n_per_group(scored, top, "lang", salt), top, "lang"
        )
        return write_table(
            top_phrases.select("lang", "rank", *scored.columns[1:]), folder
        )


def score_phrases(counts: PhraseCounts, nested_percent: int = 100) -> DataFrame:
    """Score multi-word phrases, returning ``lang, phrase, a, l, r, n, score``.

    A phrase occurs ``a`` times in ``n`` words. Each split into two parts, which occur ``l`` and ``r`` times, scores
    exactly ``floor(1000 a n / (l r))``. The lowest-scoring split is used, with ties going to the earliest. A phrase is
    excluded if a longer phrase containing it accounts for at least ``nested_percent`` percent of its occurrences.
    """
    phrases = counts.phrases
    n_words = F.size("words")
    split_pos = F.col("cut")
    candidates = phrases.filter(n_words > 1).withColumnRenamed("count", "a")
    # A phrase is at least as frequent as any phrase containing it, so only one-word extensions need checking.
    subphrase = F.explode(
        F.array(F.slice("words", 1, n_words - 1), F.slice("words", 2, n_words - 1))
    )
    extension_counts = candidates.filter(n_words > 2).select(
        "lang", subphrase.alias("words"), "a"
    )
    extension_counts = extension_counts.groupBy(*_PHRASE_KEYS).agg(
        F.max("a").alias("around")
    )
    is_nested = 100 * F.col("around") >= nested_percent * F.col("a")
    non_nested = candidates.join(extension_counts, _PHRASE_KEYS, "left").filter(
        F.col("around").isNull() | ~is_nested
    )

    splits = non_nested.withColumn("cut", F.explode(F.sequence(F.lit(1), n_words - 1)))
    splits = splits.withColumns(
        {
            "head": F.slice("words", 1, split_pos),
            "rest": F.slice("words", split_pos + 1, n_words),
        }
    )
    for part_col, count_col in (("head", "l"), ("rest", "r")):
        splits = splits.join(
            phrases.select("lang", "words", "count").toDF("lang", part_col, count_col),
            ["lang", part_col],
        )
    a, n, left, right = (F.col(name).cast("decimal(19)") for name in "anlr")
    scored = splits.join(counts.totals, "lang").withColumn(
        "score", F.call_function("div", a * n * 1000, left * right)
    )
    min_splits = scored.groupBy(*_PHRASE_KEYS, "a", "n").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("cut")
    )
    return min_splits.select(
        "lang",
        F.array_join("words", " ").alias("phrase"),
        "a",
        "cut.l",
        "cut.r",
        "n",
        "cut.score",
    )


def _top_n_per_group(
    scored: DataFrame, top: int, *group_cols: str | Column
) -> DataFrame:
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("score"), F.desc("a"), "phrase"
    )
    ranked = scored.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= top
    )
    return ranked.withColumn("rank", F.col("rank").cast("long"))
