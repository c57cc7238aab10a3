"""Consecutive row numbering for tables of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.columns import column
from evenkeel.storage import scratch_table, write_table


def write_with_row_numbers(
    table: DataFrame, path: str, output_col: str, *order_by: str | Column
) -> DataFrame:
    """Write and return ``table`` with zero-based row numbers in ``output_col``, following ``order_by`` if given.

    Each partition is numbered independently. Only the per-partition row counts are shuffled to a single task.
    """
    ordered_df = table.orderBy(*order_by) if order_by else table
    id_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    with scratch_table(ordered_df.withColumns(id_cols)) as indexed_df:
        partitions = indexed_df.groupBy("_range").agg(
            F.count("*").alias("size"), (F.max("_serial") + 1).alias("end")
        )
        offsets = partitions.select(
            "_range",
            (F.sum("size").over(Window.orderBy("_range")) - F.col("end")).alias(
                "_shift"
            ),
        )
        row_number = (F.col("_serial") + F.col("_shift")).alias(output_col)
        return write_table(
            indexed_df.join(offsets, "_range").select(
                *map(column, table.columns), row_number
            ),
            path,
        )
