"""Group each product's snapshot rows, or join them to its rows in the base catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.operators import grouping
from wareloom.operators.joins import join_pairs
from wareloom.sources.tables import load_table

VERSION_PAGE_ROWS = 10_000


def compare_with_base(products: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join every snapshot price to each base price of the same product and compute the difference."""
    base_prices = products.select(
        F.col("product_id").alias("base_id"), F.col("price").alias("base_price")
    )
    snapshot_prices = snapshots.select("product_id", "snapshot_date", "price")
    return (
        join_pairs(
            base_prices, snapshot_prices, left_on="base_id", right_on="product_id"
        )
        .select("lhs.*", "rhs.*")
        .withColumn("price_change", F.col("price").cast("bigint") - F.col("base_price"))
    )


def join_on_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare every snapshot price with the base price."""
    return compare_with_base(
        load_table(spark, sf_dir, "products"),
        load_table(spark, sf_dir, "product_snapshots"),
    )


def group_collect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collect all versions of each product into one sorted array."""
    return grouping.collect_groups(
        _load_versions(spark, sf_dir), "product_id", "versions"
    )


def group_collect_paged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collect each product's versions into numbered pages, bounding row size for readers even on hot keys."""
    return grouping.collect_groups(
        _load_versions(spark, sf_dir), "product_id", "versions", VERSION_PAGE_ROWS
    )


def cogroup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cogroup base rows and snapshot rows into one row per product."""
    return grouping.cogroup(_load_cogroup_inputs(spark, sf_dir), "product_id")


def cogroup_inner(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inner join base rows (``lhs``) and snapshot rows (``rhs``) using a cogroup."""
    return _cogroup_join(spark, sf_dir, "inner")


def cogroup_left(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join using a cogroup, keeping base rows that have no matching snapshot row."""
    return _cogroup_join(spark, sf_dir, "left")


def cogroup_right(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Right join using a cogroup, keeping snapshot rows that have no matching base row."""
    return _cogroup_join(spark, sf_dir, "right")


def cogroup_full(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full outer join using a cogroup, keeping unmatched rows from both sides."""
    return _cogroup_join(spark, sf_dir, "full")


def _cogroup_join(spark: SparkSession, sf_dir: str, how: str) -> DataFrame:
    groups = grouping.cogroup(
        _load_cogroup_inputs(spark, sf_dir), "product_id", VERSION_PAGE_ROWS
    )
    return grouping.join_cogrouped(
        groups, "product_id", "base_rows", "snapshot_rows", how
    )


def _load_cogroup_inputs(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    return {
        "base_rows": load_table(spark, sf_dir, "products"),
        "snapshot_rows": _load_versions(spark, sf_dir),
    }


def _load_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    snapshots = load_table(spark, sf_dir, "product_snapshots")
    return snapshots.select(
        "product_id", "snapshot_date", "product_name", "product_type_id", "price"
    )
