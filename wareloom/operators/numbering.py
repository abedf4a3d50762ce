"""Per-key row numbering that avoids shuffling all rows of a key to one task, as a window function would."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareloom.operators.columns import ColumnNames, as_list
from wareloom.operators.joins import join_null_safe
from wareloom.workspace import materialize


def add_row_numbers_by_block(
    df: DataFrame, keys: ColumnNames, block_col: str, output_col: str
) -> DataFrame:
    """Add 1-based row numbers per key, ordered by ascending ``block_col`` and then by physical row order.

    Rows with the same key and block must be contiguous within one partition. The input is materialized once, and
    only one row per key and block is shuffled. The result drops ``block_col`` and adds ``output_col``.
    """
    keys = as_list(keys)
    indexed_df = materialize(
        df.withColumn("_position", F.monotonically_increasing_id())
    )
    stats_df = indexed_df.groupBy(*keys, block_col).agg(
        F.count("*").alias("_rows"), F.max("_position").alias("_last")
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy(block_col))
    offsets_df = materialize(
        stats_df.select(
            *keys, block_col, (running_count - F.col("_last")).alias("_shift")
        )
    )
    return join_null_safe(indexed_df, offsets_df, [*keys, block_col]).select(
        *df.drop(block_col).columns,
        (F.col("_position") + F.col("_shift")).alias(output_col)
    )


def add_sorted_row_numbers(
    df: DataFrame, keys: ColumnNames, output_col: str
) -> DataFrame:
    """Add row numbers per key in ascending order of the non-key columns. Large keys are sorted across tasks."""
    keys = as_list(keys)
    sort_cols = [*keys, *df.drop(*keys).columns]
    # The partition id spreads duplicate rows and, unlike a random number, is deterministic across task retries.
    ranged_df = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *sort_cols, "_origin"
    )
    sorted_df = ranged_df.sortWithinPartitions(*sort_cols).select(
        *df.columns, F.spark_partition_id().alias("_block")
    )
    return add_row_numbers_by_block(sorted_df, keys, "_block", output_col)
