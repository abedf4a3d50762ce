import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_input_df
from wareloom.functions.numbers import (
    count_distinct_in_bitmap_bucket,
    bitmap_bucket,
    mean_ceiling,
)
from wareloom.operators.aggregates import (
    filter_at_or_above_group_mean,
    filter_at_or_above_mean,
    count_values,
    sum_facts_by_dimension,
    grand_total,
    greatest_per_key,
)
from wareloom.operators.bags import bag_difference, union_tagged
from wareloom.operators.routing import route_by_thresholds, split_by
from wareloom.plans.products.prices import compute_band_totals
from wareloom.sources.tables import create_literal_table


def numbers(spark, values, data_type="int"):
    return create_literal_table(
        spark, [(value,) for value in values], f"value {data_type}"
    )


def test_multiple_transforms_can_share_one_input(spark):
    df = numbers(spark, [1, 2, 3, 4, 5])
    assert_rows_equal(
        df.transform(count_values, "value"), [(value, 1) for value in range(1, 6)]
    )
    assert_rows_equal(df.transform(grand_total, "value"), [(15,)])


@pytest.mark.parametrize(
    ("values", "total"), [([], 0), ([None], 0), ([2**31 - 1, 1], 2**31)]
)
def test_grand_total_defaults_to_zero_and_avoids_int_overflow(spark, values, total):
    assert_rows_equal(grand_total(numbers(spark, values), "value"), [(total,)])


@pytest.mark.parametrize(
    ("values", "ceiling"), [([1, 2], 2), ([-1, -2], -1), ([-2, -4], -3), ([], None)]
)
def test_mean_ceiling(spark, values, ceiling):
    assert_rows_equal(numbers(spark, values).agg(mean_ceiling("value")), [(ceiling,)])


@pytest.mark.parametrize(
    ("values", "data_type", "kept"),
    [
        ([10, 20, 30, None], "int", [20, 30]),
        ([0.25, 0.5, 0.75], "double", [0.5, 0.75]),
        ([2**60, 2**60, 2**60 + 1], "bigint", [2**60 + 1]),
        ([], "int", []),
    ],
)
def test_filters_keep_rows_at_or_above_mean(spark, values, data_type, kept):
    df = numbers(spark, values, data_type)
    group_filtered_df = filter_at_or_above_group_mean(
        df.withColumn("key", F.lit(1)), "key", "value", "mean"
    )
    assert_rows_equal(
        filter_at_or_above_mean(df, "value"), [(value,) for value in kept]
    )
    assert_rows_equal(group_filtered_df.select("value"), [(value,) for value in kept])


def test_bitmap_bucket_counts_sum_to_distinct_count(spark):
    ids = [*range(-70, 130), 0, 63, 64, -1, -(2**63), 2**63 - 1, 2**40, 2**40 + 64]
    buckets_df = (
        numbers(spark, [*ids, None], "bigint")
        .groupBy(bitmap_bucket("value"))
        .agg(count_distinct_in_bitmap_bucket("value"))
    )
    assert sum(count for _, count in buckets_df.collect()) == len(set(ids))


def test_duplicate_dimension_keys_each_get_correct_total(spark):
    dimension_df = create_literal_table(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, label string"
    )
    facts_df = create_literal_table(
        spark, [(1, 100), (1, 200), (3, 5), (None, 5)], "key int, price int"
    )
    totals_df = sum_facts_by_dimension(dimension_df, facts_df, "key", "price", "total")
    assert_rows_equal(
        totals_df, [(1, "a", 300), (1, "b", 300), (2, "c", 0), (None, "d", 0)]
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_greatest_per_key_returns_whole_rows_regardless_of_partitioning(
    spark, partitions
):
    rows = [
        (1, "z", 1),
        (1, None, 2),
        (2, "a", 1),
        (2, "b", 1),
        (2, "z", None),
        (None, None, None),
    ]
    df = create_literal_table(
        spark, rows, "key int, name string, version int"
    ).repartition(partitions)
    latest_df = greatest_per_key(df, "key", "version")
    assert_rows_equal(latest_df, [(1, None, 2), (2, "b", 1), (None, None, None)])
    assert_rows_equal(
        greatest_per_key(latest_df.union(df), "key", "version"), latest_df
    )


def test_union_tagged_matches_columns_by_name(spark):
    df = create_literal_table(spark, [(1, "a")], "id int, name string")
    assert_rows_equal(
        union_tagged({"old": df, "new": df.select("name", "id")}),
        [("old", 1, "a"), ("new", 1, "a")],
    )


def test_bag_difference_reports_count_mismatches(spark):
    expected_df = numbers(spark, [1, 1, 2, None, 3])
    actual_df = numbers(spark, [3, None, None, 2, 1])
    assert_rows_equal(
        bag_difference(expected_df, actual_df),
        [(1, 2, 1, "missing"), (None, 1, 2, "unexpected")],
    )
    assert bag_difference(actual_df, actual_df).isEmpty()


def test_split_by_routes_each_row_to_exactly_one_output(spark):
    outputs = split_by(
        numbers(spark, [551, 550, 100, 100]),
        route_by_thresholds(F.col("value"), [550, 100, 0]),
        4,
    )
    assert {
        route: [row.value for row in df.collect()] for route, df in outputs.items()
    } == {
        1: [551],
        2: [550],
        3: [100, 100],
        4: [],
    }


@pytest.mark.parametrize("stray", [None, 0, 3])
def test_split_by_raises_on_null_or_out_of_range_route(spark, stray):
    with pytest.raises(PySparkException, match="is not between 1 and 2"):
        split_by(numbers(spark, [1, stray]), F.col("value"), 2)[1].count()


def test_band_totals_handle_overlapping_duplicate_and_empty_bands(spark):
    products_df = create_input_df(
        spark, "products", [(1, "a", 1, price) for price in (None, -1, 5, 5, 10)]
    )
    bands = [("low", 0, 5), ("low", 0, 5), ("all", 0, 10), ("none", 11, 20)]
    totals = [(2, 10), (2, 10), (3, 20), (0, 0)]
    assert_rows_equal(
        compute_band_totals(products_df, bands),
        [band + total for band, total in zip(bands, totals, strict=True)],
    )
    assert compute_band_totals(products_df, []).isEmpty()
