"""Helpers for building small synthetic test corpora."""

import random
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.execution import create_local_dataframe
from tests.support import collect_rows

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "anchors band block bucket cell cleaned component_id count filter_bits filter_word floor found hood ids key keys "
    "length note_key_0 original place quality rest score shard spans start statistics text_key vector a.b"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two  spaces,\n\n lines\r\nand\ttabs. It's ΟΔΟΣ's İ ﬁ é ́x 1,5! ",
    "no  break  　 \u0085\n\x1c \x00 梦 🙂🙂 ... <|endoftext|> end?!",
]


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns that may collide with an operator's internal ones."""
    return with_clashing_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
            num_partitions
        )
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_NAMES))


def preserves_clashing_columns(df: DataFrame) -> bool:
    return set(collect_rows(df.select(*(f"`{name}`" for name in CLASHING_NAMES)))) == {
        ("mine",) * len(CLASHING_NAMES)
    }


def make_edge_case_rows() -> list[tuple]:
    """Return rows with edge-case and very long texts, a duplicate row, two texts sharing an ID, and null and negative IDs."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-7, generate_text(1, 250_000)),
        (None, "no id"),
        (None, None),
    ]
    return [*rows, (20, "said twice"), (20, "said twice"), (21, "this"), (21, "that")]


def ids_in(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()
