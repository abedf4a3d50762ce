"""Tests that compare approximate aggregates and balanced splits with exact results."""

import json
import random
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from tests.support import assert_rows_equal, create_input_df
from wareloom.plans.feeds.user_prices import find_frequent_users
from wareloom.plans.history.statistics import (
    PERCENTILES,
    estimate_price_percentiles,
    products_so_far,
)
from wareloom.plans.products.exports import export_balanced

NOON = datetime(2025, 1, 1, 12)


@pytest.fixture(scope="module")
def history():
    rng = random.Random(2)
    group_sizes = {
        None: 60_000,
        1: 5000,
        **{size + 1: size for size in (1, 2, 3, 7, 19, 20, 21, 101, 399, 400, 801)},
    }
    return [
        (
            rng.randrange(size),
            "thing",
            type_id,
            (
                rng.choice([None, 550, *[round(rng.lognormvariate(8, 2))] * 8])
                if size > 3
                else i
            ),
            date(2025, 1, rng.choice([1, 2, 5])),
            NOON,
        )
        for type_id, size in group_sizes.items()
        for i in range(size)
    ]


@pytest.mark.parametrize("partitions", [1, 50])
def test_percentile_rank_error_is_within_one_percent(spark, history, partitions):
    prices_by_type = defaultdict(list)
    for _, _, type_id, price, _, _ in history:
        if price is not None:
            prices_by_type[type_id].append(price)

    estimates = estimate_price_percentiles(
        create_input_df(spark, "product_snapshots", history).repartition(partitions)
    ).collect()

    assert len(estimates) == len(prices_by_type) * len(PERCENTILES)
    for type_id, percentile, count, price in estimates:
        group_prices = prices_by_type[type_id]
        assert count == len(group_prices) and price in group_prices
        assert (
            100 * sum(value < price for value in group_prices)
            <= (percentile + 1) * count
        )
        assert (
            100 * sum(value <= price for value in group_prices)
            >= (percentile - 1) * count
        )


def test_running_distinct_counts_are_within_five_percent(spark, history):
    estimates = products_so_far(
        create_input_df(spark, "product_snapshots", history)
    ).collect()

    assert {row[:2] for row in estimates} == {(row[2], row[4]) for row in history}
    for type_id, snapshot_date, estimate in estimates:
        exact_count = len(
            {row[0] for row in history if row[2] == type_id and row[4] <= snapshot_date}
        )
        assert estimate >= 1 and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )


@pytest.mark.parametrize("partitions", [1, 12])
def test_finds_frequent_users_when_cardinality_exceeds_sketch_capacity(
    spark, partitions
):
    counts = Counter(
        {"hot": 20_000, "": 500, **{f"rare {i}": 1 for i in range(35_000)}}
    )
    counts.update({f"near {count}": count for count in range(50, 130, 2)})
    payloads = [
        json.dumps({"UserID": user, "Price": 1}) for user in counts.elements()
    ] + ['{"UserID":"hot"}', None]
    random.Random(1).shuffle(payloads)
    records_df = create_input_df(
        spark,
        "price_records",
        [(i, NOON, payload) for i, payload in enumerate(payloads)],
    )

    estimates = find_frequent_users(records_df.repartition(partitions)).collect()

    total = counts.total()
    frequent_users = {row.user_id for row in estimates}
    assert len(frequent_users) == len(estimates)
    assert {
        user for user, count in counts.items() if count >= 0.002 * total
    } <= frequent_users
    for user, estimate, valid_row_count in estimates:
        assert (
            counts[user] >= 0.001 * total >= abs(estimate - counts[user])
            and valid_row_count == total
        )


@pytest.mark.parametrize("output_count", [1, 4])
@pytest.mark.parametrize(
    "prices", [[*range(-50, 950), *[550] * 30], [7] * 10, [1, 2]], ids=len
)
def test_balanced_split_produces_ordered_outputs_of_similar_size(
    spark, out, prices, output_count
):
    priced_rows = [
        (product_id, "thing", None, price) for product_id, price in enumerate(prices)
    ]
    null_price_rows = [(-1, None, 1, None)]

    output_rows = export_balanced(
        create_input_df(spark, "products", priced_rows + null_price_rows),
        str(out),
        output_count,
    ).collect()

    assert_rows_equal([row[1:] for row in output_rows], priced_rows)
    assert_rows_equal(spark.read.parquet(str(out / "quarantine")), null_price_rows)
    tolerance = max(Counter(prices).values()) + 0.01 * len(prices)
    for output_no in range(1, output_count + 1):
        assert (
            abs(
                sum(row.output_no <= output_no for row in output_rows)
                - output_no * len(prices) / output_count
            )
            <= tolerance
        )
    price_ranges = {
        row.output_no: row for row in spark.read.parquet(str(out / "limits")).collect()
    }
    for row in output_rows:
        _, lower_bound, upper_bound = price_ranges[row.output_no]
        assert (lower_bound is None or row.price > lower_bound) and (
            upper_bound is None or row.price <= upper_bound
        )
    output_numbers_by_price_desc = [
        row.output_no for row in sorted(output_rows, key=lambda row: -row.price)
    ]
    assert output_numbers_by_price_desc == sorted(output_numbers_by_price_desc)
