"""Business rules shared by batch and streaming jobs to keep their results consistent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareloom.operators.aggregates import greatest_per_key
from wareloom.operators.columns import ColumnNames, as_list
from wareloom.operators.joins import join_pairs, build_unique_lookup
from wareloom.operators.routing import route_by_thresholds

PRICE_LIMIT = 550
HIGH_OUTPUT, LOW_OUTPUT = 1, 2

# Deduplication keeps each product's highest-ranked row, ordered by these columns.
VERSION_RANKING = ("snapshot_date", "price", "product_type_id", "product_name")


def newest_versions(
    snapshots: DataFrame, keys: ColumnNames = "product_id"
) -> DataFrame:
    """Return the latest full row for each product, breaking ties by highest price, type id and name."""
    order_columns = [
        name
        for name in VERSION_RANKING
        if name in snapshots.columns and name not in as_list(keys)
    ]
    return greatest_per_key(snapshots, keys, order_columns)


def join_types(products: DataFrame, types: DataFrame, how: str) -> DataFrame:
    """Join types (``lhs``) to their products (``rhs``) on ``product_type_id``."""
    return join_pairs(types, products, "product_type_id", how=how, small_left=True)


def get_type_labels(types: DataFrame) -> DataFrame:
    """Return a lookup from type id to label. Ids with conflicting labels get no label."""
    return build_unique_lookup(types, "product_type_id", "product_type")


def route_by_price(threshold: int = PRICE_LIMIT) -> Column:
    """Return ``HIGH_OUTPUT`` if the price exceeds the threshold, otherwise ``LOW_OUTPUT``. Null prices yield null."""
    return route_by_thresholds(F.col("price"), [threshold])
