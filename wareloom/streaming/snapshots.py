"""Tables updated incrementally from typed snapshot rows that may arrive out of order."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wareloom.functions.numbers import total
from wareloom.operators.aggregates import greatest_per_key
from wareloom.operators.bags import union_all, union_tagged
from wareloom.operators.hot_keys import apply_with_single_shuffle
from wareloom.plans.history.timelines import DAILY_KEY, by_day
from wareloom.plans.policies import (
    HIGH_OUTPUT,
    LOW_OUTPUT,
    PRICE_LIMIT,
    newest_versions,
)
from wareloom.sinks.keyed_table import KeyedTable
from wareloom.sources.tables import SCHEMAS
from wareloom.streaming.base import STREAM, AppendJob, UpsertJob
from wareloom.workspace import materialize, scratch_folder

_VERSION_SCHEMA = f"{SCHEMAS['products']}, snapshot_date date"
_DAILY_PRICE_SCHEMA = "product_id bigint, snapshot_date date, price int"


@dataclass(frozen=True)
class PriceSplit(AppendJob):
    """Appends rows to ``high`` or ``low`` by price, or to ``quarantine`` if the price is null."""

    source = "product_snapshots"
    schema = _VERSION_SCHEMA

    price_limit: int = PRICE_LIMIT

    def route(self, batch_df: DataFrame) -> DataFrame:
        price = F.col("price")
        output = (
            F.when(price.isNull(), "quarantine")
            .when(price > self.price_limit, "high")
            .otherwise("low")
        )
        return batch_df.drop("arrived_at").withColumn("output", output)

    def read(self) -> DataFrame:
        return union_tagged(
            {HIGH_OUTPUT: self.output("high"), LOW_OUTPUT: self.output("low")},
            "output_no",
        )


class SnapshotMerge(UpsertJob):
    """Upserts each product's latest version. A late row can insert a new product but never overwrites a newer row."""

    source = "product_snapshots"

    @property
    def catalog(self) -> KeyedTable:
        """The merged catalog."""
        return self._table("catalog", _VERSION_SCHEMA, ["product_id"], newest_versions)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.catalog.upsert(batch_df.drop("arrived_at"), STREAM, batch_id)

    def read(self) -> DataFrame:
        return self.catalog.read()


class TypeTotals(UpsertJob):
    """Maintains the row count and total price per snapshot date and type using a streaming aggregation."""

    source = "product_snapshots"

    @property
    def totals(self) -> KeyedTable:
        """The running totals. Counts only increase, so a group's row with the highest count is its latest."""
        schema = "snapshot_date date, product_type_id bigint, row_count bigint, total_price bigint"
        keep_latest = partial(greatest_per_key, ranking="row_count")
        return self._table(
            "totals", schema, ["snapshot_date", "product_type_id"], keep_latest
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        agg_exprs = F.count("*").alias("row_count"), total("price").alias("total_price")
        return (
            super()
            .writer(stream_df.groupBy(*self.totals.keys).agg(*agg_exprs))
            .outputMode("update")
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.totals.has_applied(STREAM, batch_id):
            # Spark only commits aggregation state when a batch is consumed, so replayed batches must be read too.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            with scratch_folder(self.spark) as scratch_dir:
                self.totals.upsert(
                    materialize(batch_df, scratch_dir), STREAM, batch_id, unique=True
                )

    def read(self) -> DataFrame:
        return self.totals.read()


class PriceChanges(UpsertJob):
    """Maintains a log of the dates on which a product's price differs from its previous price.

    A late row can backfill a missing date or raise a day's price, so each batch recomputes the history of the
    affected products and writes only the entries that were inserted, updated or retracted.
    """

    source = "product_snapshots"

    @property
    def prices(self) -> KeyedTable:
        """State table holding the maximum price per product and date."""
        return self._table("prices", _DAILY_PRICE_SCHEMA, DAILY_KEY, greatest_per_key)

    @property
    def log(self) -> KeyedTable:
        """The latest revision of each log entry. A null ``previous_date`` marks a retracted entry."""
        schema = f"{_DAILY_PRICE_SCHEMA}, previous_date date, previous_price int, revision bigint"
        return self._table(
            "log", schema, DAILY_KEY, partial(greatest_per_key, ranking="revision")
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.filter(F.col("price").isNotNull()).select(
            *DAILY_KEY, "price"
        )
        stored_df = self.prices.lookup_unmerged(incoming_df.select("product_id"))
        combined_df = union_all(
            [incoming_df, stored_df.withColumn("stored_price", F.col("price"))],
            fill_missing=True,
        )
        with scratch_folder(self.spark) as scratch_dir:
            revisions_df = materialize(
                apply_with_single_shuffle(
                    combined_df, "product_id", _compute_log_revisions, by_range=True
                ),
                scratch_dir,
            )
            log_updates_df = revisions_df.filter("entry_changed").select(
                *DAILY_KEY, "entry.*", F.lit(batch_id).cast("bigint").alias("revision")
            )
            price_updates_df = revisions_df.filter("price_changed").select(
                *DAILY_KEY, "price"
            )
            self.log.upsert(log_updates_df, STREAM, batch_id, unique=True, ordered=True)
            self.prices.upsert(
                price_updates_df, STREAM, batch_id, unique=True, ordered=True
            )

    def read(self) -> DataFrame:
        return (
            self.log.read().filter(F.col("previous_date").isNotNull()).drop("revision")
        )


def stream_price_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route incoming rows to a high-price or low-price output."""
    return PriceSplit.run_on_folder(spark, sf_dir)


def stream_snapshot_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a table with the latest version of each product."""
    return SnapshotMerge.run_on_folder(spark, sf_dir)


def stream_type_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain running totals per type and snapshot date, including late-arriving rows."""
    return TypeTotals.run_on_folder(spark, sf_dir)


def stream_price_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a price change log, revising it when a late snapshot backfills a missing date."""
    return PriceChanges.run_on_folder(spark, sf_dir)


def _compute_log_revisions(known: DataFrame) -> DataFrame:
    """Compute each date's price and log ``entry`` with and without the incoming prices, and return rows that differ."""
    history_df = known.groupBy(*DAILY_KEY).agg(
        F.max("price").alias("price"), F.max("stored_price").alias("stored_price")
    )
    return (
        history_df.withColumns(
            {
                "entry": _build_log_entry(F.col("price")),
                "stored_entry": _build_log_entry(F.col("stored_price")),
            }
        )
        .select(
            *DAILY_KEY,
            "price",
            "entry",
            (~F.col("price").eqNullSafe(F.col("stored_price"))).alias("price_changed"),
            (~F.col("entry").eqNullSafe(F.col("stored_entry"))).alias("entry_changed"),
        )
        .filter(F.col("price_changed") | F.col("entry_changed"))
        # The window leaves the rows in this order, so Spark does not sort them again.
        .sortWithinPartitions(*DAILY_KEY)
    )


def _build_log_entry(price: Column) -> Column:
    preceding_window = by_day().rowsBetween(Window.unboundedPreceding, -1)
    previous_date = F.max(F.when(price.isNotNull(), F.col("snapshot_date"))).over(
        preceding_window
    )
    previous_price = F.last(price, ignorenulls=True).over(preceding_window)
    entry = F.struct(
        price.alias("price"),
        previous_date.alias("previous_date"),
        previous_price.alias("previous_price"),
    )
    return F.when(price != previous_price, entry)
