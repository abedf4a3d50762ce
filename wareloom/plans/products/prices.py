"""Price statistics for the catalogue. Duplicate rows and zero or negative prices are included."""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil, floor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.functions.numbers import mean, zero_if_null
from wareloom.operators.aggregates import (
    filter_at_or_above_group_mean,
    count_values,
    grand_total,
    greatest_per_key,
)
from wareloom.operators.bags import union_tagged
from wareloom.operators.distributions import Split, fit_split_thresholds, summarize
from wareloom.sources.tables import create_literal_table, load_table

PRICE_BANDS = (
    ("free", 0, 0),
    ("budget", 1, 100),
    ("standard", 101, 550),
    ("premium", 551, 10_000_000),
    ("suspect", 10_000_001, 2_147_483_647),
)


def compute_band_totals(
    products: DataFrame, bands: Sequence[tuple[str, int, int]]
) -> DataFrame:
    """Return the product count and total price for each (name, min price, max price) band. Bands may overlap."""
    band_rows = [(band_no, *band) for band_no, band in enumerate(bands)]
    bands_df = create_literal_table(
        products.sparkSession,
        band_rows,
        "band_no int, band string, min_price int, max_price int",
    )
    price, count = F.col("price"), F.col("row_count")
    matches = F.array(
        *(
            F.when(price.between(lower, upper), band_no)
            for band_no, _, lower, upper in band_rows
        )
    )
    totals = (
        count_values(products, "price")
        .withColumn("band_no", F.explode(matches))
        .groupBy("band_no")
        .agg(
            F.sum(count).alias("product_count"),
            F.sum(price * count).alias("total_price"),
        )
    )
    zero_filled_columns = {
        name: zero_if_null(name) for name in ("product_count", "total_price")
    }
    return (
        bands_df.join(totals, "band_no", "left")
        .withColumns(zero_filled_columns)
        .drop("band_no")
    )


def compute_price_tiers(products: DataFrame) -> DataFrame:
    """Build each type's tiers by iteratively filtering to prices at or above the mean until all are equal."""
    return fit_split_thresholds(
        _drop_null_type_or_price(products), "product_type_id", "price", cut_at_high_mean
    ).select(
        "product_type_id",
        F.col("step").alias("tier"),
        F.col("high_count").alias("row_count"),
        F.col("boundary").alias("min_price"),
        (F.col("high_sum") / F.col("high_count")).alias("mean_price"),
    )


def fit_price_limits(products: DataFrame) -> DataFrame:
    """Fit each type's low/high price threshold using k-means (k=2), with the initial split at the mean."""
    steps = fit_split_thresholds(
        _drop_null_type_or_price(products),
        "product_type_id",
        "price",
        cut_between_means,
    )
    low_count = F.col("low_count")
    high_count = F.col("high_count")
    low_mean = F.col("low_sum") / low_count
    high_mean = F.col("high_sum") / high_count
    # A type with one distinct price stops at the first iteration, with no rows above its threshold.
    is_split = low_count > 0
    return greatest_per_key(steps, "product_type_id", "step").select(
        "product_type_id",
        F.when(is_split, (low_mean + high_mean) / 2)
        .otherwise(high_mean)
        .alias("price_limit"),
        F.when(is_split, low_count).otherwise(high_count).alias("low_count"),
        F.when(is_split, high_count).otherwise(0).alias("high_count"),
    )


def cut_at_high_mean(split: Split) -> int:
    """Return the smallest integer price at or above the mean of the high group."""
    return ceil(Fraction(split.high_sum, split.high_count))


def cut_between_means(split: Split) -> int:
    """Return the smallest integer price above the midpoint of the cluster means, or above the mean if not yet split."""
    high_mean = Fraction(split.high_sum, split.high_count)
    low_mean = (
        Fraction(split.low_sum, split.low_count) if split.low_count else high_mean
    )
    return floor((low_mean + high_mean) / 2) + 1


def global_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and mean of the catalogue's non-null prices."""
    products = load_table(spark, sf_dir, "products")
    return products.agg(
        F.count("price").alias("price_count"), mean("price").alias("mean_price")
    )


def price_count_and_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-price counts and the grand total, and union the results tagged by ``branch``."""
    prices = load_table(spark, sf_dir, "products").select("price").dropna()
    counts = prices.transform(count_values, "price", "amount")
    total = prices.transform(grand_total, "price", "amount")
    branches = {
        "count": counts.select(
            F.col("price").cast("string").alias("element"), "amount"
        ),
        "sum": total.select(F.lit("all").alias("element"), "amount"),
    }
    return union_tagged(branches, "branch")


def inline_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the catalogue by the price bands defined inline in ``PRICE_BANDS``."""
    return compute_band_totals(load_table(spark, sf_dir, "products"), PRICE_BANDS)


def above_type_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the products priced at or above the mean for their type."""
    products = _drop_null_type_or_price(load_table(spark, sf_dir, "products"))
    return filter_at_or_above_group_mean(
        products, "product_type_id", "price", "type_mean"
    )


def type_price_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the counts and the min, max, mean and exact median price for each type."""
    summary = summarize(
        load_table(spark, sf_dir, "products"), "product_type_id", "price"
    )
    renames = {stat: f"{stat}_price" for stat in ("min", "max", "mean", "median")}
    return summary.withColumnsRenamed({"value_count": "price_count", **renames})


def above_average_tiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Divide each type's products into nested price tiers."""
    return compute_price_tiers(load_table(spark, sf_dir, "products"))


def split_threshold_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a price threshold for each type as an alternative to the fixed threshold."""
    return fit_price_limits(load_table(spark, sf_dir, "products"))


def _drop_null_type_or_price(products: DataFrame) -> DataFrame:
    return products.filter(
        F.col("product_type_id").isNotNull() & F.col("price").isNotNull()
    )
