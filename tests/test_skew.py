"""Tests for skew handling, with thresholds lowered so a few rows make a hot key and broadcast joins are disabled."""

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_final_plan,
    max_partition_fraction,
    settings,
    write_source_folder,
)
from wareloom.operators import grouping, joins, skew
from wareloom.operators.grouping import collect_groups
from wareloom.operators.hot_keys import apply_with_single_shuffle, split_hot_keys
from wareloom.operators.numbering import add_sorted_row_numbers
from wareloom.operators.skew import salted_join
from wareloom.registry import discover_queries
from wareloom.sources.tables import create_literal_table

SKEW_AWARE_QUERIES = [
    "above_type_average",
    "catalog_four_joins",
    "catalog_lookup",
    "cogroup",
    "duplicate_product_audit",
    "group_concat",
    "join_full",
    "join_on_fields",
    "product_version_history",
    "relisted_product_groups",
    "snapshot_changes",
    "split_by_type",
    "split_crossings",
    "stream_catalog_lookup",
    "stream_price_changes",
    "strict_file_load",
    "type_price_movement",
    "type_total_bridge",
    "user_side_input",
]


@pytest.fixture(autouse=True)
def low_limits(spark, monkeypatch):
    monkeypatch.setattr(skew, "LEAST_HOT_ROWS", 5)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    disabled_optimizations = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.enabled": False,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, disabled_optimizations):
        yield


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: a third of the rows have key 0, a sixth a null key, and other keys two rows each."""
    key = F.expr("case when id % 3 = 0 then 0 when id % 6 > 1 then int(id % 3000) end")
    return spark.range(6000, numPartitions=24).select(key.alias("key"), "id")


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_query_matches_sql_with_hot_keys(spark, tmp_path, name):
    query = discover_queries()[name]
    folder = write_source_folder(tmp_path, generate_edge_case_tables(seed=6))
    assert_matches_sql(query(spark, folder), query, folder)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_with_different_key_types(spark, lopsided, how):
    labels = create_literal_table(
        spark,
        [(0, "a"), (0, "a"), (2, "b"), (3, "c"), (None, "d")],
        "key bigint, label string",
    )
    assert_rows_equal(
        salted_join(lopsided, labels, "key", how), lopsided.join(labels, "key", how)
    )


def test_salted_join_handles_hot_keys_on_either_or_both_sides(spark):
    def create_keyed_df(keys):
        return create_literal_table(spark, enumerate(keys), "number int, key int")

    left = create_keyed_df([1, 2, None] * 30 + [3, 4, 5])
    right = create_keyed_df([1, 3, None] * 20 + [2, 4, 6]).toDF("other", "key")
    assert_rows_equal(
        salted_join(left, right, "key", both_sides=True), left.join(right, "key")
    )


@pytest.mark.parametrize("how", joins.JOIN_TYPES)
def test_join_pairs_splits_left_hot_keys_for_all_join_types(spark, lopsided, how):
    labels = spark.range(0, 4000, 2).selectExpr("int(id) as key", "-id as label")

    pairs = joins.join_pairs(lopsided, labels, "key", how=how)

    assert_rows_equal(
        pairs.select("lhs.id", "rhs.label"),
        lopsided.join(labels, "key", how).drop("key"),
    )
    assert max_partition_fraction(pairs) < 0.25


@pytest.mark.parametrize(("how", "both_sides"), [("full", False), ("left", True)])
def test_salted_join_rejects_outer_join_preserving_replicated_side(
    lopsided, how, both_sides
):
    with pytest.raises(ValueError, match="cannot be salted"):
        salted_join(lopsided, lopsided, "key", how, both_sides)


def test_hot_keys_are_spread_across_partitions(lopsided):
    key_counts = lopsided.groupBy("key").count()

    assert max_partition_fraction(lopsided.join(key_counts, "key")) > 0.4
    assert max_partition_fraction(salted_join(lopsided, key_counts, "key")) < 0.25
    assert (
        max_partition_fraction(
            salted_join(key_counts, lopsided, "key", both_sides=True)
        )
        < 0.25
    )
    assert (
        max_partition_fraction(
            apply_with_single_shuffle(lopsided, "key", lambda df: df.distinct())
        )
        < 0.25
    )


def test_split_hot_keys_returns_disjoint_keys_and_splits_only_when_skewed(
    lopsided, monkeypatch
):
    monkeypatch.setattr(skew, "LEAST_HOT_ROWS", 6000)
    assert split_hot_keys(lopsided, "key") == (lopsided, None)

    regular_df, hot_df = split_hot_keys(lopsided, "key", most_rows=500)

    assert_rows_equal(regular_df.union(hot_df), lopsided)
    regular_keys, hot_keys = (
        {row.key for row in df.collect()} for df in (regular_df, hot_df)
    )
    assert hot_keys == {0, None} and not regular_keys & hot_keys


def test_uniform_bucket_distribution_has_no_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "BUCKETS", 16)
    uniform_df = spark.range(100_000).select((F.col("id") % 25_000).alias("key"))
    assert split_hot_keys(uniform_df, "key", most_rows=10) == (uniform_df, None)


@pytest.mark.parametrize("name", ["group_collect", "cogroup", "group_concat"])
def test_chunked_sort_returns_one_complete_row_per_key(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(grouping, "PIECE_ROWS", 2)
    query = discover_queries()[name]
    folder = write_source_folder(tmp_path, generate_edge_case_tables(seed=6))

    groups = query(spark, folder)

    assert "page_no" in get_final_plan(groups)
    assert_matches_sql(groups, query, folder)


@pytest.mark.parametrize(
    ("page_rows", "paged"), [(2, [(0, 1000), (None, 500)]), (2000, []), (6000, [])]
)
def test_only_large_groups_are_paginated_despite_bucket_collisions(
    lopsided, monkeypatch, page_rows, paged
):
    monkeypatch.setattr(skew, "BUCKETS", 2)
    pages = collect_groups(lopsided, "key", "entries", page_rows)
    assert_rows_equal(pages.filter("page_count > 1").groupBy("key").count(), paged)
    assert_rows_equal(pages.select("key", F.inline("entries")), lopsided)


def test_identical_rows_are_numbered_across_partitions(spark):
    duplicates_df = spark.range(1000, numPartitions=16).selectExpr(
        "int(null) as key", "'same' as value"
    )

    numbered_df = add_sorted_row_numbers(duplicates_df, "key", "number")

    assert_rows_equal(
        numbered_df, [(None, "same", number) for number in range(1, 1001)]
    )
    assert max_partition_fraction(numbered_df) < 0.5
