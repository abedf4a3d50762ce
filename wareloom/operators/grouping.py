"""Operators that aggregate the rows of each key into an array or a text block.

By default the output has one row per key. A hot key is sorted in chunks across many tasks, but its aggregated value
must still fit in a single task's memory and within Spark's 2 GiB limit per value; otherwise the job fails.

Setting ``page_rows`` avoids this limit. Larger groups are paginated into multiple rows, numbered by ``page_no`` from 1
to ``page_count``, which in page order contain the full sorted group. All other groups have a single page.

Totals, merges and plain joins do not use these operators.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareloom.functions.text import join_fields
from wareloom.operators.bags import union_all
from wareloom.operators.columns import ColumnNames, as_list, key_by
from wareloom.operators.hot_keys import find_hot_keys
from wareloom.operators.joins import join_null_safe, join_pairs, get_preserved_sides
from wareloom.operators.numbering import add_sorted_row_numbers

PIECE_ROWS = 100_000
PAGE_COLUMNS = ("page_no", "page_count")

# A per-chunk aggregate expression, and a function that merges an ordered array of the partial results.
GroupAggregation = tuple[Column, Callable[[Column], Column]]


def collect_groups(
    df: DataFrame, keys: ColumnNames, name: str, page_rows: int | None = None
) -> DataFrame:
    """Collect the non-key columns into a sorted array of structs for each key."""
    return cogroup({name: df}, keys, page_rows)


def cogroup(
    tables: Mapping[str, DataFrame], keys: ColumnNames, page_rows: int | None = None
) -> DataFrame:
    """Cogroup any number of tables by key in one shuffle, producing a sorted, possibly empty array per table."""
    unioned_df = union_all(
        (key_by(df, keys, name) for name, df in tables.items()), fill_missing=True
    )
    aggregations = {
        name: (F.sort_array(F.collect_list(name)), F.flatten) for name in tables
    }
    return _aggregate_groups(unioned_df, as_list(keys), aggregations, page_rows)


def concat_groups(
    df: DataFrame, keys: ColumnNames, page_rows: int | None = None
) -> DataFrame:
    """Format each row's non-key columns as a line and concatenate each key's sorted lines into ``listing``."""
    keys = as_list(keys)
    line = join_fields(df.drop(*keys).columns)

    def concat_lines(lines: Column) -> Column:
        return F.array_join(lines, "\n")

    aggregations = {
        "line_count": (
            F.count("*"),
            lambda counts: F.aggregate(
                counts, F.lit(0).cast("bigint"), lambda acc, x: acc + x
            ),
        ),
        "listing": (concat_lines(F.sort_array(F.collect_list("line"))), concat_lines),
    }
    return _aggregate_groups(
        df.select(*keys, line.alias("line")), keys, aggregations, page_rows
    )


def join_cogrouped(
    grouped_df: DataFrame, keys: ColumnNames, left: str, right: str, how: str = "inner"
) -> DataFrame:
    """Explode two cogrouped arrays into joined ``lhs`` and ``rhs`` pairs.

    Only multi-page groups are reshuffled, so that every left page is paired with every right page.
    Cogrouping puts null keys in the same group, but they never match in the join.
    """
    keep_left, keep_right = get_preserved_sides(how)
    keys = as_list(keys)
    grouped_df = grouped_df.select(
        *keys, "page_count", F.col(left).alias("lefts"), F.col(right).alias("rights")
    )
    is_single_page = F.col("page_count") == 1
    paired_df = _split_null_key_groups(
        grouped_df.filter(is_single_page), keys
    ).unionByName(_join_pages(grouped_df.filter(~is_single_page), keys, how))
    explode_left = F.explode_outer if keep_right else F.explode
    explode_right = F.explode_outer if keep_left else F.explode
    left_exploded_df = paired_df.select(
        *keys, explode_left("lefts").alias("lhs"), "rights"
    )
    return left_exploded_df.select(*keys, "lhs", explode_right("rights").alias("rhs"))


def _aggregate_groups(
    df: DataFrame,
    keys: list[str],
    aggregations: Mapping[str, GroupAggregation],
    page_rows: int | None,
) -> DataFrame:
    agg_exprs = [agg_expr.alias(name) for name, (agg_expr, _) in aggregations.items()]
    chunk_rows = page_rows or PIECE_ROWS
    hot_keys_df = find_hot_keys(df, keys, chunk_rows)
    non_skewed_df = (
        df
        if hot_keys_df is None
        else join_null_safe(df, hot_keys_df, keys, "left_anti")
    )
    single_page_columns = [
        F.lit(1).cast("bigint").alias(name) for name in PAGE_COLUMNS if page_rows
    ]
    # Map-side aggregation into arrays does not shrink the shuffle, so for small groups it is faster to skip it.
    grouped_df = (
        non_skewed_df.repartition(*keys)
        .groupBy(*keys)
        .agg(*single_page_columns, *agg_exprs)
    )
    if hot_keys_df is None:
        return grouped_df

    page_no, page_count = (
        F.ceil(F.col(name) / chunk_rows) for name in ("_row_no", "_key_rows")
    )
    pages = (
        add_sorted_row_numbers(join_null_safe(df, hot_keys_df, keys), keys, "_row_no")
        .groupBy(*keys, page_no.alias("page_no"), page_count.alias("page_count"))
        .agg(*agg_exprs)
    )
    if page_rows:
        return grouped_df.unionByName(pages)
    sorted_pages = F.sort_array(F.collect_list(F.struct("page_no", *aggregations)))
    merge_exprs = (
        merge(sorted_pages[name]).alias(name)
        for name, (_, merge) in aggregations.items()
    )
    return grouped_df.unionByName(pages.groupBy(*keys).agg(*merge_exprs))


def _split_null_key_groups(grouped_df: DataFrame, keys: list[str]) -> DataFrame:
    """Split each group with a null key into separate left and right rows so that its sides do not match."""

    def build_pair(left_rows: Column, right_rows: Column) -> Column:
        return F.struct(left_rows.alias("lefts"), right_rows.alias("rights"))

    left_rows = F.col("lefts")
    right_rows = F.col("rights")
    null_value = F.lit(None)
    has_null_key = F.array_max(F.array(*(F.col(key).isNull() for key in keys)))
    split_rows = F.array(
        build_pair(left_rows, null_value), build_pair(null_value, right_rows)
    )
    paired_rows = F.array(build_pair(left_rows, right_rows))
    return grouped_df.select(
        *keys, F.inline(F.when(has_null_key, split_rows).otherwise(paired_rows))
    )


def _join_pages(pages: DataFrame, keys: list[str], how: str) -> DataFrame:
    left_df, right_df = (
        pages.filter(F.size(side) > 0).select(*keys, side)
        for side in ("lefts", "rights")
    )
    return join_pairs(left_df, right_df, keys, how=how).select(
        *(F.coalesce(F.col("lhs")[key], F.col("rhs")[key]).alias(key) for key in keys),
        "lhs.lefts",
        "rhs.rights",
    )
