"""Trends in product count, total price and price level per product type across snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wareloom.functions.numbers import zero_if_null, total
from wareloom.operators.calendar import collect_distinct_dates, add_adjacent_days
from wareloom.plans.history.changes import CHANGED, detect_changes
from wareloom.plans.history.timelines import DAILY_KEY, along_timelines, on_previous_day
from wareloom.plans.policies import newest_versions
from wareloom.sources.tables import load_table

CHANGE_CAUSES = ("added", "removed", "moved_in", "moved_out", "repriced")

_TYPE_AND_DAY = ["product_type_id", "snapshot_date"]
_TYPE_AND_PRICE = ("product_type_id", "price")


def compute_daily_totals(snapshots: DataFrame, types: DataFrame) -> DataFrame:
    """Compute the product count, total price and change in total for each type in ``types`` and snapshot date."""
    totals = (
        newest_versions(snapshots.select(*DAILY_KEY, *_TYPE_AND_PRICE), DAILY_KEY)
        .groupBy(*_TYPE_AND_DAY)
        .agg(F.count("*").alias("product_count"), F.sum("price").alias("total_price"))
    )
    days = F.lit(collect_distinct_dates(snapshots, "snapshot_date")).cast("array<date>")
    date_spine = (
        types.select("product_type_id")
        .dropna()
        .distinct()
        .withColumn("snapshot_date", F.explode(days))
    )
    previous_total = F.lag("total_price").over(
        Window.partitionBy("product_type_id").orderBy("snapshot_date")
    )
    return (
        date_spine.join(totals, _TYPE_AND_DAY, "left")
        .withColumns(
            {name: zero_if_null(name) for name in ("product_count", "total_price")}
        )
        .withColumn("total_change", F.col("total_price") - previous_total)
    )


def explain_total_changes(snapshots: DataFrame) -> DataFrame:
    """Break down the change in each type's total price by ``CHANGE_CAUSES``, which sum to ``total_change``.

    A type has a row for a date if a product was added, removed, reclassified or repriced. Null prices count as 0.
    """
    change_kind = F.col("change_kind")
    is_same_type = F.col("old.product_type_id").eqNullSafe(F.col("new.product_type_id"))

    def build_delta(side: str, sign: int, move_cause: str) -> Column:
        cause = (
            F.when(change_kind != CHANGED, change_kind)
            .when(is_same_type, "repriced")
            .otherwise(move_cause)
        )
        amount = F.col(side)["price"].cast("bigint") * sign
        delta = F.struct(
            f"{side}.product_type_id", cause.alias("cause"), amount.alias("amount")
        )
        return F.when(F.col(side).isNotNull(), delta)

    cause_totals = (
        total(F.when(F.col("cause") == cause, F.col("amount"))).alias(cause)
        for cause in CHANGE_CAUSES
    )
    return (
        detect_changes(snapshots, _TYPE_AND_PRICE)
        .select(
            "snapshot_date",
            F.inline(
                F.array(
                    build_delta("old", -1, "moved_out"),
                    build_delta("new", 1, "moved_in"),
                )
            ),
        )
        .filter(F.col("cause").isNotNull())
        .groupBy(*_TYPE_AND_DAY)
        .agg(*cause_totals, total("amount").alias("total_change"))
    )


def compute_price_index(snapshots: DataFrame) -> DataFrame:
    """Compute a price index per type and date from products priced in both that snapshot and the previous one."""
    days = collect_distinct_dates(snapshots, "snapshot_date")
    price = F.col("price")
    previous_price = F.col("earlier_price")

    def add_previous_price(timelines: DataFrame) -> DataFrame:
        return add_adjacent_days(timelines, "snapshot_date", days).withColumn(
            "earlier_price", on_previous_day(price)
        )

    return (
        along_timelines(
            snapshots.filter(price > 0), _TYPE_AND_PRICE, add_previous_price
        )
        .filter(previous_price.isNotNull())
        .groupBy(*_TYPE_AND_DAY)
        .agg(
            F.count("*").alias("matched_count"),
            F.count_if(price > previous_price).alias("raised_count"),
            F.count_if(price < previous_price).alias("lowered_count"),
            F.exp(F.avg(F.log(price / previous_price))).alias("price_index"),
        )
    )


def daily_type_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track the product count and total price of each type in ``product_types`` across snapshots."""
    return compute_daily_totals(
        load_table(spark, sf_dir, "product_snapshots"),
        load_table(spark, sf_dir, "product_types"),
    )


def type_total_bridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute changes in each type's total price to added, removed, reclassified and repriced products."""
    return explain_total_changes(load_table(spark, sf_dir, "product_snapshots"))


def type_price_movement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure like-for-like price movement per type, excluding added and removed products."""
    return compute_price_index(load_table(spark, sf_dir, "product_snapshots"))
