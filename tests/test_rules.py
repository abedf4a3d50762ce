from math import nan
from operator import add, or_

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from wareloom.operators.keyed_rules import combine_per_key, combine_rows, map_groups
from wareloom.operators.rules import flat_map_rows, map_rows, with_side_inputs
from wareloom.plans.products.shop_rules import (
    add_tallies,
    drift_alerts,
    shelf_label,
    tally_of,
)
from wareloom.sources.tables import create_literal_table


@pytest.fixture(scope="module")
def numbers(spark):
    return create_literal_table(
        spark, [(1,), (2,), (2,), (0,), (None,), (2**62 + 1,)], "value bigint"
    )


def test_map_rows_passes_exact_values_and_none_for_null(numbers):
    mapped_df = map_rows(
        numbers, lambda value: (repr(value), value), "value", "text string, same bigint"
    )
    assert_rows_equal(
        mapped_df, [(value, repr(value), value) for (value,) in numbers.collect()]
    )


def test_flat_map_rows_emits_zero_or_more_rows_per_input(numbers):
    def generate_steps(value):
        for step in range(value or 0):
            yield (step,)

    result_df = flat_map_rows(
        numbers.filter("value < 9 or value is null"),
        generate_steps,
        "value",
        "step int",
    )
    assert_rows_equal(result_df, [(1, 0), (2, 0), (2, 1), (2, 0), (2, 1)])


def test_side_inputs_do_not_drop_or_duplicate_rows(spark, numbers):
    names_df = create_literal_table(
        spark,
        [(2, "two"), (None, "nothing"), (None, "nil")],
        "value bigint, name string",
    )
    enriched_df = with_side_inputs(
        numbers, {"least": numbers.agg(F.min("value"))}, {"value": names_df}
    )
    assert_rows_equal(
        enriched_df,
        [(value, "two" if value == 2 else None, 0) for (value,) in numbers.collect()],
    )


@pytest.mark.parametrize("count_repeats", [False, True])
@pytest.mark.parametrize("rows", [0, 1, 1000])
def test_combine_rows_is_independent_of_partitioning(spark, rows, count_repeats):
    df = spark.range(rows, numPartitions=7).select(F.col("id") % 13, F.lit(2))
    result_df = combine_rows(
        df, pow, add, 0, "total bigint", lambda total: (total,), count_repeats
    )
    assert_rows_equal(result_df, [(sum((i % 13) ** 2 for i in range(rows)),)])


def test_accumulator_can_be_any_python_value(numbers):
    type_names_df = combine_rows(
        numbers,
        lambda value: {type(value).__name__},
        or_,
        set(),
        "kinds array<string>",
        lambda acc: (sorted(acc),),
    )
    assert_rows_equal(type_names_df, [(["NoneType", "int"],)])


@pytest.mark.parametrize(
    ("product_id", "code"),
    [(1234, "12344"), (18, "182"), (-18, "182"), (0, "00"), (5, "59")],
)
def test_label_codes_end_with_check_digit(product_id, code):
    assert shelf_label(product_id, -3) == (code, "-3")


@pytest.mark.parametrize("count_repeats", [False, True])
def test_combine_per_key_is_exact_for_hot_and_null_keys(spark, count_repeats):
    key_expr = "case id % 3 when 0 then 7 when 1 then null else 8 end"
    price_expr = "if(id % 3 = 2, null, int(2147483647 - id % 30))"
    df = spark.range(90_000, numPartitions=9).selectExpr(
        f"{key_expr} as key", f"{price_expr} as price"
    )
    schema = "rows bigint, total bigint, top array<int>"

    aggregated_df = combine_per_key(
        df,
        "key",
        tally_of,
        add_tallies,
        (0, 0, []),
        schema,
        count_repeats=count_repeats,
    )

    expected = [
        (7, 30_000, 64_424_509_005_000, [2147483647, 2147483644, 2147483641]),
        (None, 30_000, 64_424_508_975_000, [2147483646, 2147483643, 2147483640]),
        (8, 30_000, 0, []),
    ]
    assert_rows_equal(aggregated_df, expected)


def test_map_groups_streams_sorted_inputs_in_declared_order(spark):
    numbers_df = spark.range(30_000, numPartitions=5).selectExpr(
        "double('nan') as key", "-id as rank", "id"
    )
    tags_df = create_literal_table(
        spark, [(nan, "b"), (nan, None), (None, "c")], "key double, tag string"
    )

    def summarize_group(numbers, tags):
        yield [row["id"] for _, row in zip(range(2), numbers)], [
            row["tag"] for row in tags
        ]

    tables = {"numbers": numbers_df, "tags": tags_df}
    schema = "ids array<bigint>, tags array<string>"
    result_df = map_groups(
        tables, "key", summarize_group, schema, {"numbers": "rank", "tags": "tag"}
    )

    expected = [("NaN", [29_999, 29_998], [None, "b"]), (None, [], ["c"])]
    assert_rows_equal(result_df.selectExpr("string(key)", "ids", "tags"), expected)
    with pytest.raises(
        PythonException, match="numbers must be read before those of tags"
    ):
        map_groups(
            tables, "key", lambda numbers, tags: [(len([*tags, *numbers]),)], "rows int"
        ).collect()


@pytest.mark.parametrize(
    ("base", "prices", "alerts"),
    [
        ([90, 100], [105, 110, 111, 100, 99], [(1, 2, 100, 111), (2, 4, 111, 99)]),
        ([], [50, 56], [(1, 1, 50, 56)]),
    ],
)
def test_drift_alerts_only_when_cumulative_change_exceeds_ten_percent(
    base, prices, alerts
):
    snapshots = [
        {"snapshot_date": day, "price": price} for day, price in enumerate(prices)
    ]
    assert list(drift_alerts([{"price": price} for price in base], snapshots)) == alerts
