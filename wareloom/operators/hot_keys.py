"""Detect hot keys, which have too many rows for a single task, and process them separately."""

from collections.abc import Callable
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareloom.operators.columns import ColumnNames, as_list
from wareloom.operators.joins import join_null_safe
from wareloom.operators.skew import get_hot_bucket_rows, estimate_shuffle_partitions
from wareloom.workspace import materialize


def find_hot_keys(
    df: DataFrame, keys: ColumnNames, most_rows: float = inf
) -> DataFrame | None:
    """Return the hot keys with their row counts in ``_key_rows``, or None if there are none.

    Any key with more than ``most_rows`` rows is included. Per-key counts are computed only for hot buckets,
    since a hot bucket may just contain many low-frequency keys.
    """
    return _find_hot_keys_and_row_count(df, keys, most_rows)[0]


def split_hot_keys(
    df: DataFrame, keys: ColumnNames, most_rows: float = inf
) -> tuple[DataFrame, DataFrame | None]:
    """Split a DataFrame into non-skewed rows and hot-key rows. The latter is None if there are no hot keys."""
    return _split_by_keys(df, keys, find_hot_keys(df, keys, most_rows))


def apply_with_single_shuffle(
    df: DataFrame,
    keys: ColumnNames,
    transform: Callable[[DataFrame], DataFrame],
    by_range: bool = False,
) -> DataFrame:
    """Apply ``transform``, a chain of progressively coarser aggregations that all include ``keys`` in their grouping.

    By default, Spark shuffles for each aggregation, even if the first barely reduces the row count. Here,
    non-skewed rows are repartitioned once by ``keys`` and every aggregation reuses that partitioning. Hot keys
    still shuffle per aggregation, so their rows are distributed and pre-aggregated before the final merge.

    The partition count scales with the input size, even if the session has few shuffle partitions. With
    ``by_range``, such scaled-up shuffles use range partitioning, which costs an extra pass to find the bounds.
    """
    keys = as_list(keys)
    hot_keys_df, row_count = _find_hot_keys_and_row_count(df, keys)
    non_skewed_df, skewed_df = _split_by_keys(df, keys, hot_keys_df)
    num_partitions = estimate_shuffle_partitions(df.sparkSession, row_count)
    repartition = (
        non_skewed_df.repartitionByRange if by_range else non_skewed_df.repartition
    )
    result_df = transform(
        repartition(num_partitions, *keys)
        if num_partitions
        else non_skewed_df.repartition(*keys)
    )
    return (
        result_df if skewed_df is None else result_df.unionByName(transform(skewed_df))
    )


def _find_hot_keys_and_row_count(
    df: DataFrame, keys: ColumnNames, most_rows: float = inf
) -> tuple[DataFrame | None, int]:
    candidates_df, threshold, row_count = get_hot_bucket_rows(df, keys, most_rows)
    if candidates_df is None:
        return None, row_count
    key_counts_df = candidates_df.groupBy(*as_list(keys)).agg(
        F.count("*").alias("_key_rows")
    )
    hot_keys_df = materialize(key_counts_df.filter(F.col("_key_rows") > threshold))
    return None if hot_keys_df.isEmpty() else hot_keys_df, row_count


def _split_by_keys(
    df: DataFrame, keys: ColumnNames, hot_keys_df: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    if hot_keys_df is None:
        return df, None
    return join_null_safe(df, hot_keys_df, keys, "left_anti"), join_null_safe(
        df, hot_keys_df, keys, "left_semi"
    )
