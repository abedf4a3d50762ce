"""Exact per-group order statistics of a 32-bit integer column, for groups of any size.

A single scan reduces the input to a histogram of distinct values, which is bucketed into blocks by the upper 16
bits. A group therefore has at most 65,536 blocks of at most 65,536 values. Cumulative sums are computed across
blocks and then within a block, so no task sorts an entire group. Null keys form their own group.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate
from operator import mul
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wareloom.functions.numbers import zero_if_null
from wareloom.operators.bags import union_all
from wareloom.operators.columns import ColumnNames, as_list
from wareloom.operators.rules import flat_map_rows
from wareloom.workspace import materialize, scratch_folder

BLOCK_BITS = 16
SEGMENT_VALUES = 1 << BLOCK_BITS

_MIN_LONG = -(2**63)
_STEP_SCHEMA = (
    "step int, boundary int, low_count bigint, low_sum bigint, high_count bigint, high_sum bigint, "
    "onward_cut bigint"
)


class Split(NamedTuple):
    """Counts and sums of a group's values below a threshold (low) and at or above it (high)."""

    low_count: int
    low_sum: int
    high_count: int
    high_sum: int


def summarize(df: DataFrame, keys: ColumnNames, column: str) -> DataFrame:
    """Return ``row_count``, ``value_count``, ``min``, ``max``, ``mean`` and the exact ``median`` per group."""
    histogram_df = materialize(_build_histogram(df, keys, column))
    value_count = F.sum(F.when(F.col("value").isNotNull(), F.col("rows")))
    summary_df = histogram_df.groupBy("group").agg(
        F.sum("rows").alias("row_count"),
        zero_if_null(value_count).alias("value_count"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        (F.sum(F.col("value") * F.col("rows")) / value_count).alias("mean"),
    )
    return summary_df.join(_compute_medians(histogram_df), "group", "left").select(
        "group.*", *summary_df.columns[1:], "median"
    )


def fit_split_thresholds(
    df: DataFrame,
    keys: ColumnNames,
    column: str,
    next_cut: Callable[[Split], int],
    segment_size: int = SEGMENT_VALUES,
) -> DataFrame:
    """Iteratively update a threshold over each group's non-null values until the split converges.

    At step 1, all rows are on the high side. ``next_cut`` computes the next threshold from the current ``Split``
    and must not cycle; the maximum value always stays on the high side. Returns one row per group and ``step``,
    with the ``Split`` fields and ``boundary``, the minimum value on the high side.

    A task processes one histogram segment of about ``segment_size`` values and iterates locally while the
    threshold stays within it. Another Spark job is needed only when a threshold moves to a different segment.
    """
    with scratch_folder(df.sparkSession) as scratch_dir:
        histogram_df = materialize(_build_histogram(df, keys, column), scratch_dir)
        segments_df = materialize(
            _build_segments(histogram_df, segment_size), scratch_dir
        )
        active_df = segments_df.filter(F.col("segment.after") == _MIN_LONG).select(
            "*", F.col("segment.values")[0].alias("cut"), F.lit(1).alias("first_step")
        )
        result_dfs = []
        while True:
            steps_df = flat_map_rows(
                active_df,
                partial(_walk, next_cut),
                ["segment", "cut", "first_step"],
                _STEP_SCHEMA,
            )
            result_dfs.append(
                materialize(steps_df.drop("segment", "cut", "first_step"))
            )
            pending_df = result_dfs[-1].filter(F.col("onward_cut").isNotNull())
            if pending_df.isEmpty():
                return (
                    union_all(result_dfs)
                    .select("group.*", "*")
                    .drop("group", "onward_cut")
                )
            active_df = _get_segments_at_thresholds(segments_df, pending_df)


def _build_histogram(df: DataFrame, keys: ColumnNames, column: str) -> DataFrame:
    # Pack the keys into a struct for null-safe joins: structs with null fields compare equal.
    keys = as_list(keys)
    counts_df = df.groupBy(*keys, column).agg(F.count("*").alias("_rows"))
    return counts_df.select(
        F.struct(*keys).alias("group"),
        F.shiftright(column, BLOCK_BITS).alias("block"),
        F.col(column).alias("value"),
        F.col("_rows").alias("rows"),
    )


def _compute_block_offsets(histogram_df: DataFrame) -> DataFrame:
    """Return each block with cumulative totals over the preceding blocks and overall totals for its group."""
    blocks_df = (
        histogram_df.filter(F.col("value").isNotNull())
        .groupBy("group", "block")
        .agg(
            F.count("*").alias("block_values"),
            F.sum("rows").alias("block_rows"),
            F.sum(F.col("value") * F.col("rows")).alias("block_sum"),
            F.max("value").alias("block_max"),
        )
    )
    window = Window.partitionBy("group").orderBy("block")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return blocks_df.withColumns(
        {
            "after": F.coalesce(
                F.max("block_max").over(preceding_window), F.lit(_MIN_LONG)
            ),
            "values_before": zero_if_null(F.sum("block_values").over(preceding_window)),
            "rows_before": zero_if_null(F.sum("block_rows").over(preceding_window)),
            "sum_before": zero_if_null(F.sum("block_sum").over(preceding_window)),
            "group_rows": F.sum("block_rows").over(group_window),
            "group_sum": F.sum("block_sum").over(group_window),
            "group_max": F.max("block_max").over(group_window),
        }
    )


def _compute_medians(histogram_df: DataFrame) -> DataFrame:
    lower_rank = F.shiftright(F.col("group_rows") + 1, 1)
    upper_rank = F.shiftright("group_rows", 1) + 1
    offset = F.col("rows_before")
    median_blocks_df = _compute_block_offsets(histogram_df).filter(
        (offset < upper_rank) & (offset + F.col("block_rows") >= lower_rank)
    )
    cumulative_rows = offset + F.sum("rows").over(
        Window.partitionBy("group", "block").orderBy("value")
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.min(
            F.when(F.col("rows_so_far") >= rank, F.col("value").cast("bigint"))
        )

    return (
        histogram_df.join(median_blocks_df, ["group", "block"])
        .withColumn("rows_so_far", cumulative_rows)
        .groupBy("group")
        .agg(
            ((get_value_at_rank(lower_rank) + get_value_at_rank(upper_rank)) / 2).alias(
                "median"
            )
        )
    )


def _build_segments(histogram_df: DataFrame, segment_size: int) -> DataFrame:
    """Pack consecutive blocks into one row per segment, exceeding ``segment_size`` by less than one block."""
    metadata_cols = [
        "after",
        "rows_before",
        "sum_before",
        "group_rows",
        "group_sum",
        "group_max",
    ]
    packed_df = (
        histogram_df.join(_compute_block_offsets(histogram_df), ["group", "block"])
        .groupBy("group", F.floor(F.col("values_before") / segment_size))
        .agg(
            F.sort_array(F.collect_list(F.struct("value", "rows"))).alias("entries"),
            *(F.min_by(name, "block").alias(name) for name in metadata_cols),
        )
    )
    segment = F.struct(
        F.col("entries.value").alias("values"),
        F.col("entries.rows").alias("rows"),
        *metadata_cols,
    )
    return packed_df.select("group", segment.alias("segment"))


def _get_segments_at_thresholds(
    segments_df: DataFrame, pending_df: DataFrame
) -> DataFrame:
    thresholds_df = pending_df.select(
        "group",
        F.col("onward_cut").alias("cut"),
        (F.col("step") + 1).alias("first_step"),
    )
    in_segment = (F.col("cut") > F.col("segment.after")) & (
        F.col("cut") <= F.element_at("segment.values", -1)
    )
    return segments_df.join(thresholds_df, "group").filter(in_segment)


def _walk(
    next_cut: Callable[[Split], int], segment: dict, cut: int, step: int
) -> Iterator[tuple]:
    values = segment["values"]
    counts = segment["rows"]
    low_counts = list(accumulate(counts, initial=segment["rows_before"]))
    low_sums = list(accumulate(map(mul, values, counts), initial=segment["sum_before"]))
    prev_index = None
    while (index := bisect_left(values, cut)) != prev_index:
        low_count = low_counts[index]
        low_sum = low_sums[index]
        split = Split(
            low_count,
            low_sum,
            segment["group_rows"] - low_count,
            segment["group_sum"] - low_sum,
        )
        cut = min(next_cut(split), segment["group_max"])
        in_segment = segment["after"] < cut <= values[-1]
        yield (step, values[index], *split, None if in_segment else cut)
        if not in_segment:
            return
        prev_index, step = index, step + 1
