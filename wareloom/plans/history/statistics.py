"""Exact and approximate aggregates over the full history. The approximations use fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wareloom.operators.aggregates import count_values, grand_total
from wareloom.sources.tables import load_table

PERCENTILES = (5, 25, 50, 75, 95)
# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 400
# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def estimate_price_percentiles(
    snapshots: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate price percentiles per product type. Estimates are observed prices, never interpolated."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = (
        snapshots.filter(F.col("price").isNotNull())
        .groupBy("product_type_id")
        .agg(
            F.count("*").alias("price_count"),
            F.percentile_approx("price", quantiles, RANK_ACCURACY).alias("prices"),
        )
    )
    percentile = F.lit(list(percentiles))[F.col("position")].alias("percentile")
    return estimates.select(
        "*", F.posexplode("prices").alias("position", "price")
    ).select("product_type_id", percentile, "price_count", "price")


def products_so_far(snapshots: DataFrame) -> DataFrame:
    """Estimate the cumulative distinct product count per type and date by merging daily HyperLogLog sketches."""
    keys = ("product_type_id", "snapshot_date")
    daily_sketches = snapshots.groupBy(*keys).agg(
        F.hll_sketch_agg("product_id", DISTINCT_SKETCH_BITS).alias("sketch")
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("product_type_id").orderBy("snapshot_date")
    )
    return daily_sketches.select(
        *keys, F.hll_sketch_estimate(cumulative_sketch).alias("products_so_far")
    )


def global_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum all snapshot prices as a 64-bit integer."""
    return grand_total(
        load_table(spark, sf_dir, "product_snapshots"), "price", "total_price"
    )


def count_per_element(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count how often each product name occurs in the history."""
    return count_values(load_table(spark, sf_dir, "product_snapshots"), "product_name")


def approx_price_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate five price percentiles per type."""
    return estimate_price_percentiles(load_table(spark, sf_dir, "product_snapshots"))


def approx_distinct_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the cumulative distinct product count per type."""
    return products_so_far(load_table(spark, sf_dir, "product_snapshots"))
