"""The price feed. A valid record is a JSON object with a string ``UserID`` and a numeric ``Price``."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from wareloom.sources.records import (
    INCOMPLETE,
    conform_records,
    quarantine_invalid_records,
)
from wareloom.sources.tables import load_table
from wareloom.workspace import new_shared_path

PRICE_RECORD = (
    StructType()
    .add("UserID", StringType(), nullable=False)
    .add("Price", DoubleType(), nullable=False)
)

_SKETCH_GROUPS = 256


def parse_prices(records: DataFrame) -> DataFrame:
    """Parse ``user_id`` and ``price`` from each record, reporting any validation error in ``problem``."""
    return conform_records(records, PRICE_RECORD).withColumnsRenamed(
        {"UserID": "user_id", "Price": "price"}
    )


def get_valid_prices(records: DataFrame) -> DataFrame:
    """Return the valid records with ``user_id`` and ``price`` in place of the raw JSON."""
    return (
        parse_prices(records)
        .filter(F.col("problem").isNull())
        .drop("record_json", "problem")
    )


def extract_prices(records: DataFrame, quarantine_path: str) -> DataFrame:
    """Return each valid record's user and price. Drop incomplete records and quarantine other invalid ones."""
    complete_records = parse_prices(records).filter(
        ~F.col("problem").eqNullSafe(INCOMPLETE)
    )
    return quarantine_invalid_records(complete_records, quarantine_path).select(
        "user_id", "price"
    )


def aggregate_user_prices(records: DataFrame) -> DataFrame:
    """Compute the count, sum, mean and maximum of each user's prices after deduplicating redelivered records."""
    deduplicated = (
        get_valid_prices(records).select("record_id", "user_id", "price").distinct()
    )
    return deduplicated.groupBy("user_id").agg(
        F.count("*").alias("record_count"),
        F.sum("price").alias("total_price"),
        F.avg("price").alias("mean_price"),
        F.max("price").alias("max_price"),
    )


def find_frequent_users(records: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find every user with at least ``min_share`` of the valid records, and none with less than half of that.

    A single pass builds a frequent-items sketch per task, and only the sketches are shuffled. They are sized to
    bound the count error at 25% of ``min_share``, so a threshold at 75% of it satisfies both guarantees.
    """
    # A sketch with n counters has a maximum error of 3.5 / n times the record count.
    sketch_size = F.lit(ceil(3.5 / (min_share / 4)))
    max_users = F.lit(ceil(2 / min_share))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("user_id"), sketch_size
    ).alias("sketch")
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), sketch_size
    ).alias("sketch")
    feed_summary = (
        get_valid_prices(records)
        .withColumn("sketch_group", F.spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("sketch_group")
        .agg(sketch, F.count("*").alias("valid_rows"))
        # Group by a constant so that an empty feed, which has no sketches to merge, produces no rows.
        .groupBy(F.lit("all"))
        .agg(merged_sketch, F.sum("valid_rows").alias("valid_rows"))
    )
    top_users = F.call_function("approx_top_k_estimate", F.col("sketch"), max_users)
    return feed_summary.select(
        F.inline(top_users).alias("user_id", "estimated_count"), "valid_rows"
    ).filter(F.col("estimated_count") >= F.col("valid_rows") * min_share * 0.75)


def user_price_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract typed user and price pairs from the feed."""
    quarantine_path = f"{new_shared_path(spark, 'user_price_extract')}/quarantine"
    return extract_prices(load_table(spark, sf_dir, "price_records"), quarantine_path)


def user_price_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the total and average price per user."""
    return aggregate_user_prices(load_table(spark, sf_dir, "price_records"))


def approx_frequent_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the most frequent users in the feed, with approximate record counts."""
    return find_frequent_users(load_table(spark, sf_dir, "price_records"))
