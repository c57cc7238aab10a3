"""Frequency-rank encoding for nominal features whose cardinality grows with the data and requires a lookup table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.columns import text
from evenkeel.operators.numbering import write_with_row_numbers
from evenkeel.storage import make_unique_path, write_table


def code_column_name(feature: str) -> str:
    """Return the name of the output column that holds a feature's code."""
    return f"{feature}_code"


@dataclass(frozen=True)
class FrequencyCodes:
    """Lookup table for one feature. ``levels`` holds each training ``level`` with its ``n_rows`` and ``code``.

    Codes start at 0 and are assigned by descending ``n_rows``, with ties broken by code point order. Strings are
    matched exactly.
    """

    feature: str
    levels: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, feature: str) -> "FrequencyCodes":
        counts_df = (
            df.groupBy(text(feature).alias("level"))
            .agg(F.count("*").alias("n_rows"))
            .dropna()
        )
        path = make_unique_path(df.sparkSession, "codes")
        return cls(
            feature,
            write_with_row_numbers(counts_df, path, "code", F.desc("n_rows"), "level"),
        )

    def append_to(self, df: DataFrame) -> DataFrame:
        """Append the code column (see ``code_column_name``), using -1 for null and unseen values.

        Spark broadcasts the lookup table if its files are small, and otherwise splits skewed join keys across tasks.
        """
        lookup_df = self.levels.selectExpr("level AS _level", "code AS _code")
        joined_df = df.join(lookup_df, text(self.feature) == F.col("_level"), "left")
        return joined_df.withColumn(
            code_column_name(self.feature), F.coalesce("_code", F.lit(-1))
        ).drop("_level", "_code")

    def save(self, path: str) -> None:
        write_table(self.levels, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, feature: str) -> "FrequencyCodes":
        return cls(
            feature,
            spark.read.schema("level string, n_rows bigint, code bigint").parquet(path),
        )
