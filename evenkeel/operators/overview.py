"""Basic data profiling: row previews, column metadata and missing values. Each takes at most one scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.aggregates import percent
from evenkeel.functions.coding import element_at_index
from evenkeel.functions.columns import column
from evenkeel.operators.cleaning import nan_to_null
from evenkeel.operators.long_form import (
    feature_name_column,
    unpivot_numeric,
    unpivot_text,
)
from evenkeel.operators.totals import column_totals
from evenkeel.roles import ColumnRoles


def head(table: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the ``n`` rows with the lowest keys, numbered from 1 in ``row_no``."""
    first_rows = nan_to_null(table).orderBy(column(key)).limit(n)
    return first_rows.select(
        F.row_number().over(Window.orderBy(column(key))).alias("row_no"), "*"
    )


def column_info(
    table: DataFrame, declared: ColumnRoles, totals: DataFrame | None = None
) -> DataFrame:
    """Return each column's position, data type, role and non-missing count.

    Only the key, target and ordinal roles come from ``declared``; the rest are inferred from the schema.
    """
    roles = ColumnRoles.infer(
        table.schema, declared.keys, declared.target, declared.ordinal
    ).by_column()
    position = F.col("position")
    return column_totals(table, table.columns, totals).select(
        "column_name",
        "position",
        element_at_index([data_type for _, data_type in table.dtypes], position).alias(
            "data_type"
        ),
        element_at_index([roles[name] for name in table.columns], position).alias(
            "role"
        ),
        "n_rows",
        "n_present",
    )


def missing_by_column(
    table: DataFrame, key: str, totals: DataFrame | None = None
) -> DataFrame:
    """Return the count and percentage of missing values for every column except the key."""
    n_missing = F.col("n_rows") - F.col("n_present")
    pct_missing = percent(n_missing, F.col("n_rows"))
    return column_totals(
        table, [name for name in table.columns if name != key], totals
    ).select(
        "column_name",
        n_missing.alias("n_missing"),
        pct_missing.alias("pct_missing"),
        (100.0 - pct_missing).alias("pct_present"),
    )


def missing_overall(
    table: DataFrame, columns: Sequence[str], totals: DataFrame | None = None
) -> DataFrame:
    """Return a single row summarizing missing values across the given columns.

    ``cell_share`` is the fraction of cells that are missing. ``chart_share`` is ``n_missing / (n_rows + n_missing)``,
    as in a pie chart of missing cells versus rows, and so can greatly overstate how much data is missing.
    If given, ``totals`` must have been computed with these columns as the features.
    """
    n_rows = F.max("n_rows")
    n_missing = F.sum(F.col("n_rows") - F.col("n_present"))
    return column_totals(table, columns, totals, required=columns).agg(
        n_rows.alias("n_rows"),
        n_missing.alias("n_missing"),
        F.max("n_incomplete").alias("n_incomplete"),
        F.try_divide(n_missing, n_rows + n_missing).alias("chart_share"),
        F.try_divide(n_missing, n_rows * len(columns)).alias("cell_share"),
    )


def summarize_levels(
    table: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_distinct``, ``has_gaps`` (contains nulls) and ``top_level`` for each text column's ``position``.

    ``top_level`` is the mode, with ties broken by the smallest value. Levels are counted with a
    distributed aggregation, so a high-cardinality free-text column does not overload a single task.
    """
    level = F.col("level")
    counts = (
        unpivot_text(table, columns, by)
        .groupBy(*by, "position", "level")
        .agg(F.count("*").alias("n"))
    )
    mode_sort_key = F.when(level.isNotNull(), F.struct(-F.col("n"), level))
    return counts.groupBy(*by, "position").agg(
        F.count(level).alias("n_distinct"),
        F.bool_or(level.isNull()).alias("has_gaps"),
        F.min(mode_sort_key)["level"].alias("top_level"),
    )


def distinct_values(table: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return the exact ``n_distinct`` per feature of a non-empty table, plus ``top_level`` for text features."""
    numeric_stats = (
        unpivot_numeric(table, roles.numeric)
        .groupBy("position")
        .agg(F.count_distinct("value").alias("n_distinct"))
        .select(feature_name_column(roles.numeric), "n_distinct")
    )
    text_stats = summarize_levels(table, roles.text).select(
        feature_name_column(roles.text), "n_distinct", "top_level"
    )
    return text_stats.unionByName(numeric_stats, allowMissingColumns=True)
