"""Product-level change detection between snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.operators.calendar import collect_distinct_dates, add_adjacent_days
from wareloom.plans.history.timelines import (
    DAILY_KEY,
    PRODUCT_VALUES,
    along_timelines,
    by_day,
    on_previous_day,
)
from wareloom.plans.policies import PRICE_LIMIT
from wareloom.sinks.tables import write_table
from wareloom.sources.tables import load_table
from wareloom.workspace import new_shared_path

ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"


def detect_changes(snapshots: DataFrame, tracked_columns: Sequence[str]) -> DataFrame:
    """List the products that were added, removed or changed in ``tracked_columns`` since the previous snapshot.

    The ``old`` and ``new`` structs hold the tracked values, and are null when the product is absent on that date.
    """
    days = collect_distinct_dates(snapshots, "snapshot_date")
    current = F.struct(*tracked_columns)
    previous = F.col("before")
    is_new_or_changed = F.col("previous_day").isNotNull() & ~current.eqNullSafe(
        previous
    )
    is_removed_next = ~F.col("next_seen").eqNullSafe(F.col("next_day"))
    upsert = _build_change_struct(
        "snapshot_date",
        F.when(previous.isNull(), ADDED).otherwise(CHANGED),
        previous,
        current,
    )
    removal = _build_change_struct("next_day", F.lit(REMOVED), current, F.lit(None))

    def emit_changes(timelines: DataFrame) -> DataFrame:
        return (
            add_adjacent_days(timelines, "snapshot_date", days)
            .withColumns(
                {
                    "before": on_previous_day(current),
                    "next_seen": F.lead("snapshot_date").over(by_day()),
                }
            )
            .select(
                "product_id",
                F.inline(
                    F.array(
                        F.when(is_new_or_changed, upsert),
                        F.when(is_removed_next, removal),
                    )
                ),
            )
            .filter(F.col("change_kind").isNotNull())
        )

    return along_timelines(snapshots, tracked_columns, emit_changes)


def build_change_feed(snapshots: DataFrame) -> DataFrame:
    """List every product addition, removal and change of name, type or price, with the old and new values."""
    value_columns = [
        F.col(side)[field].alias(f"{side}_{field.removeprefix('product_')}")
        for side in ("old", "new")
        for field in PRODUCT_VALUES
    ]
    return detect_changes(snapshots, PRODUCT_VALUES).select(
        *DAILY_KEY, "change_kind", *value_columns
    )


def build_version_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of unchanged values, valid until the next version begins."""
    version = F.struct(*PRODUCT_VALUES)

    def collapse_unchanged_rows(timelines: DataFrame) -> DataFrame:
        version_starts = timelines.withColumn(
            "starts", ~version.eqNullSafe(F.lag(version).over(by_day()))
        ).filter("starts")
        return version_starts.select(
            "product_id",
            F.row_number().over(by_day()).alias("version_no"),
            *PRODUCT_VALUES,
            F.col("snapshot_date").alias("valid_from"),
            F.lead("snapshot_date").over(by_day()).alias("valid_to"),
        )

    return along_timelines(snapshots, PRODUCT_VALUES, collapse_unchanged_rows)


def find_price_limit_crossings(
    snapshots: DataFrame, price_limit: int = PRICE_LIMIT
) -> DataFrame:
    """List price changes that cross the limit in either direction, using the last known price regardless of age."""
    is_high = F.col("price") > price_limit
    was_high = F.col("previous_price") > price_limit
    previous = {
        "previous_date": F.lag("snapshot_date").over(by_day()),
        "previous_price": F.lag("price").over(by_day()),
    }
    return (
        along_timelines(
            snapshots.filter(F.col("price").isNotNull()),
            ["price"],
            lambda df: df.withColumns(previous),
        )
        .filter(is_high != was_high)
        .withColumn("direction", F.when(is_high, "up").otherwise("down"))
    )


def snapshot_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive a change feed from the daily snapshots."""
    return build_change_feed(load_table(spark, sf_dir, "product_snapshots"))


def product_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the table of product versions with their validity periods."""
    versions = build_version_history(load_table(spark, sf_dir, "product_snapshots"))
    return write_table(versions, new_shared_path(spark, "product_version_history"))


def split_crossings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the products that moved between the high-price and the low-price output."""
    return find_price_limit_crossings(load_table(spark, sf_dir, "product_snapshots"))


def _build_change_struct(
    date_column: str, kind: Column, old: Column, new: Column
) -> Column:
    return F.struct(
        F.col(date_column).alias("snapshot_date"),
        kind.alias("change_kind"),
        old.alias("old"),
        new.alias("new"),
    )
