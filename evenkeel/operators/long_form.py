"""Unpivot columns into (position, value) rows so that a single aggregation covers all of them.

Rows identify the source column by position rather than name, because integers are cheaper grouping keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.coding import element_at_index
from evenkeel.functions.columns import column, number, text


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into rows of ``id_cols``, ``position`` and ``value`` (null if missing)."""
    values = F.array(*map(number, columns)).cast("array<double>")
    return df.select(
        *map(column, id_cols), F.posexplode(values).alias("position", "value")
    )


def unpivot_non_null_numeric(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Apply ``unpivot_numeric`` and drop rows with a null ``value``."""
    return unpivot_numeric(df, columns, id_cols).filter(F.col("value").isNotNull())


def unpivot_text(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot text columns into rows of ``id_cols``, ``position`` and ``level`` (null if missing)."""
    values = F.array(*map(text, columns)).cast("array<string>")
    return df.select(
        *map(column, id_cols), F.posexplode(values).alias("position", "level")
    )


def feature_name_column(columns: Sequence[str]) -> Column:
    """Map each row's ``position`` back to its source column name, aliased as ``feature``."""
    return element_at_index(columns, F.col("position")).cast("string").alias("feature")
