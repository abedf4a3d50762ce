"""Data quality checks to run on the snapshots before they are merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.functions.numbers import count_distinct_in_bitmap_bucket, bitmap_bucket
from wareloom.operators.aggregates import count_values
from wareloom.operators.bags import bag_difference
from wareloom.operators.calendar import collect_distinct_dates
from wareloom.operators.hot_keys import apply_with_single_shuffle
from wareloom.plans.history.timelines import DAILY_KEY, PRODUCT_VALUES
from wareloom.sources.tables import load_table


def build_delivery_report(snapshots: DataFrame) -> DataFrame:
    """Report each snapshot's row count, distinct ids, incomplete rows, late rows and arrival time range."""
    is_incomplete = (
        F.col("product_name").isNull()
        | F.col("product_type_id").isNull()
        | F.col("price").isNull()
    )
    counts = {
        "row_count": F.count("*"),
        "product_count": count_distinct_in_bitmap_bucket("product_id"),
        "incomplete_rows": F.count_if(is_incomplete),
        "late_rows": F.count_if(
            F.col("arrived_at").cast("date") > F.col("snapshot_date")
        ),
    }
    bucket_stats = snapshots.groupBy("snapshot_date", bitmap_bucket("product_id")).agg(
        *(count.alias(name) for name, count in counts.items()),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    return bucket_stats.groupBy("snapshot_date").agg(
        *(F.sum(name).alias(name) for name in counts),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    )


def find_duplicate_products(snapshots: DataFrame) -> DataFrame:
    """Find duplicate product ids within each snapshot. A ``variant_count`` above 1 means that the rows conflict."""

    def count_variants(df: DataFrame) -> DataFrame:
        variants = count_values(df, [*DAILY_KEY, *PRODUCT_VALUES], "copies")
        return variants.groupBy(*DAILY_KEY).agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("variant_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )

    return apply_with_single_shuffle(snapshots, "product_id", count_variants).filter(
        F.col("row_count") > 1
    )


def diff_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Diff the latest snapshot against the previous one, or against an empty table if there is none."""
    last_two_days = [None, None, *collect_distinct_dates(snapshots, "snapshot_date")][
        -2:
    ]
    expected, actual = (
        snapshots.filter(F.col("snapshot_date") == F.lit(day)).select(
            "product_id", *PRODUCT_VALUES
        )
        for day in last_two_days
    )
    return bag_difference(expected, actual)


def snapshot_delivery_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report on the completeness and timeliness of each snapshot."""
    return build_delivery_report(load_table(spark, sf_dir, "product_snapshots"))


def duplicate_product_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinguish exact duplicates within a snapshot from conflicts that a merge must resolve."""
    return find_duplicate_products(load_table(spark, sf_dir, "product_snapshots"))


def table_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List missing and unexpected rows in the latest snapshot, relative to the previous one."""
    return diff_latest_snapshots(load_table(spark, sf_dir, "product_snapshots"))
