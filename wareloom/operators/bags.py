"""Multiset (bag) operations on DataFrames: row order is ignored and duplicates are significant."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are filled with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )


def union_tagged(
    dfs: Mapping[str | int, DataFrame], column: str = "source"
) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_all(
        df.select(F.lit(tag).alias(column), "*") for tag, df in dfs.items()
    )


def bag_difference(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between the two DataFrames.

    Adds ``expected_count``, ``actual_count`` and ``difference``, which is ``missing`` or ``unexpected``.
    The comparison is null-safe and covers both directions with a single shuffle of counts.
    """
    side = F.col("_side")
    counts_df = (
        union_tagged({0: expected_df, 1: actual_df}, "_side")
        .groupBy(*expected_df.columns)
        .agg(
            F.count_if(side == 0).alias("expected_count"),
            F.count_if(side == 1).alias("actual_count"),
        )
    )
    count_diff = F.col("expected_count") - F.col("actual_count")
    return counts_df.filter(count_diff != 0).withColumn(
        "difference", F.when(count_diff > 0, "missing").otherwise("unexpected")
    )
