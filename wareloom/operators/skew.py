"""Detect data skew and salt hot keys to distribute their rows across tasks.

Counting rows per key costs about as much as the shuffle being optimized, so rows are counted per hash bucket
instead. This uses a fixed amount of memory, and a bucket's row count is an upper bound for each of its keys.
"""

from collections.abc import Mapping, Sequence
from math import ceil, inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.operators.columns import ColumnNames, as_list
from wareloom.sources.tables import create_literal_table

BUCKETS = 1 << 15
# A bucket is hot if its row count exceeds both this value and twice the mean bucket size.
LEAST_HOT_ROWS = 10_000
# Approximate maximum number of rows that one task should group or sort.
TARGET_ROWS_PER_TASK = 500_000


def estimate_shuffle_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return a partition count that caps tasks at about ``TARGET_ROWS_PER_TASK`` rows, or None to let Spark choose.

    Spark never adds partitions, and coalesces them by compressed size, which is a poor estimate of memory use for
    narrow rows. The choice is therefore left to Spark only when one task per core is enough.
    """
    needed = ceil(row_count / TARGET_ROWS_PER_TASK)
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        max(needed, configured)
        if needed > min(configured, spark.sparkContext.defaultParallelism)
        else None
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: ColumnNames,
    how: str = "inner",
    both_sides: bool = False,
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of ``left_df`` to split them into normal-sized shards.

    Matching rows of ``right_df`` are replicated to every shard, so right and full outer joins are not supported.
    ``both_sides`` also salts the hot keys of ``right_df`` and requires an inner join.
    """
    if how not in (
        ("inner",) if both_sides else ("inner", "left", "left_semi", "left_anti")
    ):
        raise ValueError(f"A {how} join cannot be salted in this way")
    keys = as_list(keys)
    # Cast the join keys to common types, since equal values of different types can hash differently.
    key_schema = left_df.select(*keys).union(right_df.select(*keys)).schema
    cast_keys = [F.col(field.name).cast(field.dataType) for field in key_schema]
    bucket = _bucket(cast_keys)
    left_hot_buckets, left_row_count = _find_hot_buckets(left_df, bucket)
    right_hot_buckets, right_row_count = (
        _find_hot_buckets(right_df, bucket) if both_sides else ({}, 0)
    )
    salt_cols = []
    if left_hot_buckets:
        salt_cols.append("_salt")
        left_df, right_df = _salt(
            left_df, right_df, bucket, left_hot_buckets, salt_cols[-1]
        )
    if right_hot_buckets:
        salt_cols.append("_other_salt")
        right_df, left_df = _salt(
            right_df, left_df, bucket, right_hot_buckets, salt_cols[-1]
        )
    if num_partitions := estimate_shuffle_partitions(
        left_df.sparkSession, left_row_count + right_row_count
    ):
        # Spark shuffles ``left_df`` to match. Repartitioning ``left_df`` would be deferred until after a semi join.
        right_df = right_df.repartition(num_partitions, *cast_keys, *salt_cols)
    return left_df.join(right_df, keys + salt_cols, how).drop(*salt_cols)


def get_hot_bucket_rows(
    df: DataFrame, keys: ColumnNames, most_rows: float = inf
) -> tuple[DataFrame | None, float, int]:
    """Return the rows in hot buckets (or None), the hot bucket size threshold, and the total row count."""
    bucket = _bucket(as_list(keys))
    sizes, threshold = _get_bucket_sizes(df, bucket)
    threshold, row_count = min(threshold, most_rows), sum(sizes.values())
    hot_buckets = [
        (bucket_id,) for bucket_id, size in sizes.items() if size > threshold
    ]
    if not hot_buckets:
        return None, threshold, row_count
    hot_buckets_df = create_literal_table(
        df.sparkSession, hot_buckets, "_bucket bigint"
    )
    return (
        df.join(
            F.broadcast(hot_buckets_df),
            bucket == hot_buckets_df["_bucket"],
            "left_semi",
        ),
        threshold,
        row_count,
    )


def _salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    bucket: Column,
    hot: Mapping[int, int],
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column ``name`` to both sides of a join.

    Each ``skewed_df`` row is assigned one of its bucket's shards. Each ``replicated_df`` row is copied to all of them.
    """
    shards_df = F.broadcast(
        create_literal_table(
            skewed_df.sparkSession, hot.items(), "_bucket bigint, _shards int"
        )
    )
    num_shards = F.coalesce("_shards", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.withColumn("_bucket", bucket).join(shards_df, "_bucket", "left")
        return joined_df.select(*df.columns, salt.alias(name))

    # The partition id spreads even duplicate rows and, unlike a random number, is deterministic across task retries.
    row_salt = F.spark_partition_id() % num_shards
    all_salts = F.explode(F.sequence(F.lit(0), num_shards - 1))
    return add_salt(skewed_df, row_salt), add_salt(replicated_df, all_salts)


def _find_hot_buckets(df: DataFrame, bucket: Column) -> tuple[dict[int, int], int]:
    """Return the required shard count for each hot bucket, and the total row count."""
    sizes, threshold = _get_bucket_sizes(df, bucket)
    return {
        index: ceil(size / threshold)
        for index, size in sizes.items()
        if size > threshold
    }, sum(sizes.values())


def _get_bucket_sizes(df: DataFrame, bucket: Column) -> tuple[dict[int, int], float]:
    """Collect the row count per bucket (at most ``BUCKETS`` entries) and compute the hot bucket size threshold."""
    buckets, sizes = df.groupBy(bucket).count().toArrow().to_pydict().values()
    return dict(zip(buckets, sizes, strict=True)), max(
        LEAST_HOT_ROWS, 2 * sum(sizes) / BUCKETS
    )


def _bucket(keys: Sequence[Column | str]) -> Column:
    return F.xxhash64(*keys).bitwiseAND(BUCKETS - 1)
