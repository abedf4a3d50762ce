import random
from itertools import batched

import pytest
from pyspark.errors import PySparkException

from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_rows_equal, settings, write_source_folder
from wareloom.operators.columns import key_by
from wareloom.operators.grouping import (
    PAGE_COLUMNS,
    cogroup,
    collect_groups,
    concat_groups,
    join_cogrouped,
)
from wareloom.operators.joins import (
    JOIN_TYPES,
    join_pairs,
    lookup_join,
    build_unique_lookup,
)
from wareloom.plans.history.versions import group_collect, group_collect_paged
from wareloom.plans.products.type_joins import join_grouped
from wareloom.sources.tables import create_literal_table

LEFT_ROWS = [
    (1, "a"),
    (1, "a"),
    (1, "b"),
    (2, None),
    (3, "unmatched"),
    (None, None),
    (None, "no key"),
]
RIGHT_ROWS = [(1, 10), (1, 11), (2, None), (4, 40), (4, 40), (None, None), (None, 50)]


@pytest.fixture(scope="module")
def sides(spark):
    return create_literal_table(
        spark, LEFT_ROWS, "key int, label string"
    ), create_literal_table(spark, RIGHT_ROWS, "key int, amount int")


def nested_loop_join(how):
    def keys_match(left, right):
        return left[0] is not None and left[0] == right[0]

    pairs = [
        (left, right)
        for left in LEFT_ROWS
        for right in RIGHT_ROWS
        if keys_match(left, right)
    ]
    if how in ("left", "full"):
        pairs += [
            (left, None)
            for left in LEFT_ROWS
            if not any(keys_match(left, right) for right in RIGHT_ROWS)
        ]
    if how in ("right", "full"):
        pairs += [
            (None, right)
            for right in RIGHT_ROWS
            if not any(keys_match(left, right) for left in LEFT_ROWS)
        ]
    return pairs


@pytest.mark.parametrize("small_left", [False, True])
@pytest.mark.parametrize("how", JOIN_TYPES)
def test_join_pairs_matches_nested_loop_join(sides, how, small_left):
    left_df, right_df = sides
    pairs_df = join_pairs(
        left_df, right_df.withColumnRenamed("key", "id"), "key", "id", how, small_left
    )
    assert_rows_equal(pairs_df, nested_loop_join(how))


@pytest.mark.parametrize("page_rows", [1, 2, 4, 100])
@pytest.mark.parametrize("how", JOIN_TYPES)
def test_join_cogrouped_matches_nested_loop_join(sides, how, page_rows):
    cogrouped_df = cogroup(
        dict(zip(("labels", "amounts"), sides, strict=True)), "key", page_rows
    )
    expected = [
        ((left or right)[0], left and left[1:], right and right[1:])
        for left, right in nested_loop_join(how)
    ]
    assert_rows_equal(
        join_cogrouped(cogrouped_df, "key", "labels", "amounts", how), expected
    )


def test_join_pairs_supports_composite_keys(spark):
    df = create_literal_table(spark, [(1, 2), (2, 1), (1, None)], "a int, b int")
    assert_rows_equal(
        join_pairs(df, df, ["a", "b"], ["b", "a"]), [((1, 2), (2, 1)), ((2, 1), (1, 2))]
    )


def test_join_pairs_rejects_invalid_arguments(sides):
    with pytest.raises(ValueError, match="Unknown join kind"):
        join_pairs(*sides, "key", how="cross")
    with pytest.raises(ValueError, match="Cannot match"):
        join_pairs(*sides, ["key", "label"], "key")


def test_lookup_join_never_duplicates_rows(spark, sides):
    labels_df = create_literal_table(
        spark, [*LEFT_ROWS, (4, "d"), (4, "d"), (4, None)], "key int, label string"
    )
    amounts_df = sides[1]
    lookup_df = build_unique_lookup(labels_df, "key", "label")

    assert_rows_equal(lookup_df, [(3, "unmatched"), (4, "d")])
    assert_rows_equal(lookup_join(amounts_df, lookup_df, "key"), [(4, 40, "d")] * 2)
    expected_with_unmatched = [
        (key, amount, "d" if key == 4 else None) for key, amount in RIGHT_ROWS
    ]
    assert_rows_equal(
        lookup_join(amounts_df, lookup_df, "key", keep_misses=True),
        expected_with_unmatched,
    )
    with pytest.raises(PySparkException, match="Repeated lookup key"):
        lookup_join(amounts_df, labels_df, "key")


def test_key_by_packs_non_key_columns_into_struct(sides):
    assert_rows_equal(
        key_by(sides[1], "key"), [(key, (amount,)) for key, amount in RIGHT_ROWS]
    )


def test_cogroup_returns_sorted_arrays_and_empty_arrays_for_missing_keys(sides):
    cogrouped_df = cogroup(
        {"labels": sides[0], "amounts": sides[1], "none": sides[1].limit(0)}, "key"
    )
    assert_rows_equal(
        cogrouped_df.select("key", "labels.label", "amounts.amount", "none"),
        [
            (None, [None, "no key"], [None, 50], []),
            (1, ["a", "a", "b"], [10, 11], []),
            (2, [None], [None], []),
            (3, ["unmatched"], [], []),
            (4, [], [40, 40], []),
        ],
    )


def test_pages_respect_size_limit_and_cover_sorted_group(spark):
    rng = random.Random(3)
    rows = (
        [(None, i) for i in range(301)] + [(1, 7)] * 300 + [(0, i) for i in range(25)]
    )
    rows += [(rng.randrange(2, 60), rng.choice([None, 1, 2])) for _ in range(300)]
    df = create_literal_table(spark, rng.sample(rows, len(rows)), "key int, value int")

    def generate_expected_pages(format_value, sort_key=None):
        for key in dict(rows):
            pages = list(
                batched(
                    sorted(
                        (
                            format_value(value)
                            for row_key, value in rows
                            if row_key == key
                        ),
                        key=sort_key,
                    ),
                    25,
                )
            )
            yield from (
                (key, page_no, len(pages), page)
                for page_no, page in enumerate(pages, 1)
            )

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        collected_df = collect_groups(df, "key", "entries", 25)
        concatenated_df = concat_groups(df, "key", 25)

    assert_rows_equal(
        collected_df,
        generate_expected_pages(
            lambda value: (value,), sort_key=lambda entry: (entry != (None,), entry)
        ),
    )
    text_pages = generate_expected_pages(
        lambda value: "null" if value is None else str(value)
    )
    assert_rows_equal(
        concatenated_df,
        [
            (*page_metadata, len(lines), "\n".join(lines))
            for *page_metadata, lines in text_pages
        ],
    )


def test_small_groups_fit_on_one_page(spark, tmp_path):
    folder = write_source_folder(tmp_path, generate_edge_case_tables(seed=2))
    assert_rows_equal(
        group_collect_paged(spark, folder).drop(*PAGE_COLUMNS),
        group_collect(spark, folder),
    )


def test_large_product_type_group_is_paginated(spark, tmp_path):
    products = [
        (product_id, None if product_id % 9 == 0 else "nail", 1, 2)
        for product_id in range(2500)
    ]
    unmatched_products = [(1, "no type", None, 1), (2, "unlisted", 5, 1)]
    folder = write_source_folder(
        tmp_path,
        {"products": products + unmatched_products, "product_types": [(1, "tools")]},
    )

    pages = join_grouped(spark, folder).collect()

    assert all(
        page.line_count == len(page.listing.split("\n")) <= 1000 for page in pages
    )
    expected = sorted(
        f"{product_id},{name or 'null'},2,tools" for product_id, name, _, _ in products
    )
    assert (
        sorted(line for page in pages for line in page.listing.split("\n")) == expected
    )
