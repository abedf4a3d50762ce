"""Model tests on a synthetic catalog where the noun in each name determines the type, and type and brand drive price."""

import math
import random
from collections import Counter
from datetime import date
from statistics import fmean

import pytest

from tests.support import assert_rows_equal, create_input_df
from wareloom.models.product_type import product_type_model, predict_product_types

TYPES = [(type_id, f"type {type_id}") for type_id in range(20)]
EDGE_CASE_PRODUCTS = [
    (9001, None, None, None),
    (9002, " ", 99, -1),
    (9003, "never seen", 3, 0),
    (9005, None, None, 5),
] * 2


@pytest.fixture(scope="module")
def catalog():
    rng = random.Random(4)
    products = []
    for product_id in range(4000):
        type_id = rng.randrange(20)
        brand = rng.randrange(10)
        name = f"Brand{brand} {rng.choice(['slim', 'oak'])} noun{type_id} X{rng.randrange(5000)}"
        price = round(50 * 1.2**type_id * 1.1**brand * rng.lognormvariate(0, 0.1))
        products.append((product_id, rng.choice([name, name.upper()]), type_id, price))
    return products


def run_type_prediction(spark, products, output_path):
    return predict_product_types(
        create_input_df(spark, "products", products),
        create_input_df(spark, "product_types", TYPES),
        str(output_path),
    )


def test_type_model_is_accurate_and_predicts_known_type_for_every_row(
    spark, catalog, out
):
    rows = run_type_prediction(spark, catalog + EDGE_CASE_PRODUCTS, out).collect()

    assert_rows_equal(
        [row[:3] for row in rows], [row[:3] for row in catalog + EDGE_CASE_PRODUCTS]
    )
    assert {row.predicted_type_id for row in rows} <= set(dict(TYPES))
    assert len({(row.product_name, row.predicted_type_id) for row in rows}) == len(
        {row.product_name for row in rows}
    )
    holdout_matches = [
        row.predicted_type_id == row.product_type_id
        for row in rows
        if row.held_out and row.product_id < 9000
    ]
    assert fmean(holdout_matches) > 0.95
    train_type_counts = Counter(row.product_type_id for row in rows if not row.held_out)
    majority_type_id = max(
        dict(TYPES), key=lambda type_id: (train_type_counts[type_id], type_id)
    )
    baseline_accuracy = fmean(
        row.product_type_id == majority_type_id
        for row in rows
        if row.held_out and row.product_id < 9000
    )
    assert_rows_equal(
        spark.read.parquet(str(out)),
        [(len(holdout_matches), fmean(holdout_matches), baseline_accuracy)],
    )
