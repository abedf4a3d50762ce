"""Equi-joins that tolerate key skew on the large side. Null join keys never match unless stated otherwise."""

from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareloom.functions.numbers import total
from wareloom.operators.bags import union_all
from wareloom.operators.columns import ColumnNames, as_list, key_by
from wareloom.operators.skew import get_hot_bucket_rows, salted_join

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 48
_SCAN_RANGES = 64
_RANGE_STEPS = 1 << 14

# Whether each join type preserves unmatched rows from its (left, right) sides.
JOIN_TYPES = {
    "inner": (False, False),
    "left": (True, False),
    "right": (False, True),
    "full": (True, True),
}


def get_preserved_sides(how: str) -> tuple[bool, bool]:
    """Return whether a join type preserves unmatched rows from its (left, right) sides."""
    if how not in JOIN_TYPES:
        raise ValueError(
            f"Unknown join kind {how!r}; expected one of {list(JOIN_TYPES)}"
        )
    return JOIN_TYPES[how]


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame is small enough to broadcast.

    Size is estimated from the rows, because compressed file size is unreliable.
    """
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
    (total_bytes,) = df.agg(total(row_bytes)).first()
    return total_bytes <= MAX_BROADCAST_BYTES


def join_by_size(
    df: DataFrame, other_df: DataFrame, keys: ColumnNames, how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to ``other_df``, using a broadcast join if it fits and a salted join otherwise."""
    if fits_broadcast(other_df):
        return df.join(F.broadcast(other_df), as_list(keys), how)
    return salted_join(df, other_df, keys, how)


def join_null_safe(
    df: DataFrame, other_df: DataFrame, keys: ColumnNames, how: str = "inner"
) -> DataFrame:
    """Join rows to group-level attributes like ``join_by_size``, but with null-safe key equality."""
    keys = as_list(keys)
    # Unlike plain null columns, structs with null fields compare equal.
    key = F.struct(*keys).alias("_key")
    keyed_df = other_df.select(key, *other_df.drop(*keys).columns)
    return join_by_size(df.select("*", key), keyed_df, "_key", how).drop("_key")


def filter_matching_rows(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join a large DataFrame to ``keys_df`` on all columns of ``keys_df``.

    The first key column must be an integer. A few narrow range predicates on it are pushed down to the scan, so
    files sorted by that column can skip pages outside the ranges. A small key set needs no shuffle.
    """
    range_col = keys_df.columns[0]
    ranges = _compute_covering_ranges(keys_df, range_col)
    predicate = " OR ".join(
        f"(`{range_col}` >= {low}L AND `{range_col}` <= {high}L)"
        for low, high in ranges
    )
    return join_by_size(
        df.filter(predicate or "false"),
        keys_df.distinct(),
        keys_df.columns,
        "left_semi",
    )


def join_pairs(
    left: DataFrame,
    right: DataFrame,
    left_on: ColumnNames,
    right_on: ColumnNames | None = None,
    how: str = "inner",
    small_left: bool = False,
) -> DataFrame:
    """Join two DataFrames into ``lhs`` and ``rhs`` row structs. The struct for a missing side is null.

    Pass the larger DataFrame as ``right``. Hot keys are salted on both sides. Set ``small_left`` to check
    whether ``left`` is small enough to broadcast.

    The preserved side of an outer join cannot be broadcast or replicated across salt buckets, so unmatched left
    rows come from a separate anti join against the distinct right keys. Unmatched right rows are computed the
    same way if the left side has a hot key.
    """
    keep_left, keep_right = get_preserved_sides(how)
    left_keys = as_list(left_on)
    right_keys = as_list(right_on or left_on)
    if len(left_keys) != len(right_keys):
        raise ValueError(f"Cannot match the keys {left_keys} with {right_keys}")
    keys = [f"key_{position}" for position in range(len(left_keys))]
    lhs = left.select(*left_keys, F.struct("*")).toDF(*keys, "lhs")
    rhs = right.select(*right_keys, F.struct("*")).toDF(*keys, "rhs")

    join_type = "left" if keep_right else "inner"
    if small_left and fits_broadcast(lhs):
        result_dfs = [rhs.join(F.broadcast(lhs), keys, join_type)]
        if keep_left:
            # The matched keys are no larger than the left side, so they are also safe to broadcast.
            matched_keys_df = (
                rhs.select(*keys).join(F.broadcast(lhs), keys, "left_semi").distinct()
            )
            result_dfs.append(lhs.join(F.broadcast(matched_keys_df), keys, "left_anti"))
    else:
        if keep_right and get_hot_bucket_rows(lhs, keys)[0] is not None:
            result_dfs = [
                salted_join(rhs, lhs, keys, both_sides=True),
                _get_unmatched_rows(rhs, lhs, keys),
            ]
        else:
            result_dfs = [
                salted_join(rhs, lhs, keys, join_type, both_sides=not keep_right)
            ]
        if keep_left:
            result_dfs.append(_get_unmatched_rows(lhs, rhs, keys))
    return union_all(result_dfs, fill_missing=True).select("lhs", "rhs")


def build_unique_lookup(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return one row for each non-null key that has exactly one distinct non-null value."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(value).alias(value), F.max(value).alias("_greatest"))
        .filter(F.col(value) == F.col("_greatest"))
        .select(key, value)
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: ColumnNames, keep_misses: bool = False
) -> DataFrame:
    """Enrich each row with a lookup table's columns, broadcasting a small lookup to avoid a shuffle.

    Unmatched rows are dropped, or filled with nulls if ``keep_misses`` is set. The join never fans out:
    a duplicate lookup key raises an error.
    """
    keys = as_list(keys)
    duplicate_key_error = F.raise_error(
        F.concat(F.lit("Repeated lookup key: "), F.to_json(F.struct(*keys)))
    )
    validated_df = (
        key_by(lookup_df.dropna(subset=keys), keys, "_entry")
        .groupBy(*keys)
        .agg(F.count("*").alias("_entries"), F.first("_entry").alias("_entry"))
        .filter(F.when(F.col("_entries") > 1, duplicate_key_error).otherwise(True))
        .select(*keys, "_entry.*")
    )
    joined_df = join_by_size(df, validated_df, keys, "left" if keep_misses else "inner")
    return joined_df.select(*df.columns, *lookup_df.drop(*keys).columns)


def _get_unmatched_rows(
    df: DataFrame, other_df: DataFrame, keys: list[str]
) -> DataFrame:
    return salted_join(df, other_df.select(*keys).distinct(), keys, "left_anti")


def _compute_covering_ranges(df: DataFrame, column: str) -> list[tuple[int, int]]:
    """Return at most ``_SCAN_RANGES`` ranges covering an integer column's values, split at the widest gaps."""
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return []
    bucket = F.shiftright(
        column, ((max_value - min_value) // _RANGE_STEPS).bit_length()
    )
    bucket_bounds = df.groupBy(bucket).agg(F.min(column), F.max(column)).toArrow()
    lows, highs = (
        sorted(bounds.drop_null().to_pylist()) for bounds in bucket_bounds.columns[1:]
    )
    gap_indices = [i for i in range(1, len(lows)) if lows[i] - highs[i - 1] > 1]
    split_indices = sorted(
        nlargest(_SCAN_RANGES - 1, gap_indices, key=lambda i: lows[i] - highs[i - 1])
    )
    return [
        (lows[start], highs[end - 1])
        for start, end in pairwise([0, *split_indices, len(lows)])
    ]
