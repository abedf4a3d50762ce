"""Incremental aggregates over JSON feeds with late, duplicate or corrected records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.functions.times import hour_start
from wareloom.operators.aggregates import greatest_per_key, sum_per_key
from wareloom.plans.feeds.user_prices import get_valid_prices
from wareloom.plans.feeds.votes import (
    INVALID_RECORD_SCHEMA,
    VOTE_SCHEMA,
    get_invalid_records,
    latest_deliveries,
    parse_votes,
    get_valid_votes,
)
from wareloom.sinks.keyed_table import KeyedTable
from wareloom.streaming.base import STREAM, UpsertJob
from wareloom.workspace import materialize, scratch_folder


class UserPriceHours(UpsertJob):
    """Maintains the record count and total price per user and hour over deduplicated records."""

    source = "price_records"

    @property
    def seen(self) -> KeyedTable:
        """State table of processed record IDs. They never expire because a duplicate may arrive at any time."""
        return self._table(
            "seen",
            "record_id bigint",
            ["record_id"],
            lambda df, keys: df.dropDuplicates(keys),
        )

    @property
    def totals(self) -> KeyedTable:
        """The hourly totals."""
        schema = "user_id string, hour_start timestamp_ntz, record_count bigint, total_price double"
        return self._table("totals", schema, ["user_id", "hour_start"], sum_per_key)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        hour = hour_start(F.col("recorded_at")).alias("hour_start")
        with scratch_folder(self.spark) as scratch_dir:
            records_df = materialize(
                get_valid_prices(batch_df)
                .select("record_id", "user_id", hour, "price")
                .distinct(),
                scratch_dir,
            )
            new_records_df = records_df.join(
                self.seen.lookup(records_df.select("record_id")),
                "record_id",
                "left_anti",
            )
            deltas_df = new_records_df.groupBy(*self.totals.keys).agg(
                F.count("*").alias("record_count"), F.sum("price").alias("total_price")
            )
            self.totals.upsert(
                materialize(deltas_df, scratch_dir), STREAM, batch_id, unique=True
            )
            self.seen.upsert(
                records_df.select("record_id"), STREAM, batch_id, unique=True
            )

    def read(self) -> DataFrame:
        return self.totals.read()


class VoteCounts(UpsertJob):
    """Maintains vote counts per day and type. A corrected vote is subtracted from its previous group."""

    source = "vote_records"

    @property
    def votes(self) -> KeyedTable:
        """State table holding the latest delivery of each vote."""
        return self._table("votes", VOTE_SCHEMA, ["vote_id"], latest_deliveries)

    @property
    def counts(self) -> KeyedTable:
        """The daily counts, including those that have fallen to zero."""
        schema = "vote_date date, vote_type_id bigint, vote_count bigint"
        return self._table("counts", schema, ["vote_date", "vote_type_id"], sum_per_key)

    @property
    def quarantine(self) -> KeyedTable:
        """The vote records that failed validation."""
        return self._table(
            "quarantine", INVALID_RECORD_SCHEMA, ["delivery_id"], greatest_per_key
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_folder(self.spark) as scratch_dir:
            parsed_df = materialize(parse_votes(batch_df), scratch_dir)
            self.quarantine.upsert(get_invalid_records(parsed_df), STREAM, batch_id)
            incoming_df = get_valid_votes(parsed_df)
            stored_df = self.votes.lookup(incoming_df.select("vote_id"))
            latest_df = latest_deliveries(incoming_df.unionByName(stored_df))
            deltas_df = sum_per_key(
                _to_vote_count_deltas(latest_df, 1).unionByName(
                    _to_vote_count_deltas(stored_df, -1)
                ),
                self.counts.keys,
            )
            self.counts.upsert(
                materialize(deltas_df, scratch_dir), STREAM, batch_id, unique=True
            )
            self.votes.upsert(incoming_df, STREAM, batch_id)

    def read(self) -> DataFrame:
        return self.counts.read().filter(F.col("vote_count") > 0)


def stream_user_price_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum prices per user and hour, handling duplicate and late records."""
    return UserPriceHours.run_on_folder(spark, sf_dir)


def stream_vote_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain daily vote counts per type, handling late, duplicate and corrected votes."""
    return VoteCounts.run_on_folder(spark, sf_dir)


def _to_vote_count_deltas(votes_df: DataFrame, delta: int) -> DataFrame:
    vote_date = F.col("created_at").cast("date").alias("vote_date")
    return votes_df.select(vote_date, "vote_type_id", F.lit(delta).alias("vote_count"))
