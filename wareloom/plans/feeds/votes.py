"""The vote feed.

A valid vote is a JSON object whose ``id``, ``post_id`` and ``vote_type_id`` are strings of 1 to 18 digits and
whose ``creation_date`` is a valid timestamp formatted like ``2024-12-27 00:00:00 UTC``. A vote may be redelivered
with corrections; the valid delivery with the highest ``delivery_id`` takes precedence.
"""

from datetime import date
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wareloom.operators.aggregates import count_values, greatest_per_key
from wareloom.operators.calendar import collect_distinct_dates
from wareloom.operators.columns import ColumnNames, add_columns_without_inlining
from wareloom.operators.joins import filter_matching_rows
from wareloom.plans.feeds.schema_loads import parse_feed_text
from wareloom.sinks.daily_table import DailyTable
from wareloom.sinks.tables import append_new_rows
from wareloom.sources.records import conform_records, quarantine_invalid_records
from wareloom.sources.schema_files import schema_from_json
from wareloom.sources.tables import SCHEMAS, load_table
from wareloom.workspace import materialize, new_shared_path, scratch_folder

VOTE_SCHEMA = "vote_id bigint, created_at timestamp_ntz, post_id bigint, vote_type_id bigint, delivery_id bigint"
INVALID_RECORD_SCHEMA = f"{SCHEMAS['vote_records']}, problem string"
INVALID = "invalid"

# Maps each vote column to its source field in the JSON record.
_FIELDS = {
    "vote_id": "id",
    "created_at": "creation_date",
    "post_id": "post_id",
    "vote_type_id": "vote_type_id",
}


def load_vote_record_schema() -> StructType:
    """Load the vote record schema from the bundled Avro schema file."""
    return schema_from_json(
        files(__package__).joinpath("vote.avsc").read_text(encoding="utf-8")
    )


def conform_feed(
    records: DataFrame, schema: StructType, quarantine_path: str
) -> DataFrame:
    """Conform records to a target schema, writing invalid ones to ``quarantine_path``."""
    return quarantine_invalid_records(
        conform_records(records, schema), quarantine_path
    ).drop(*records.columns)


def parse_votes(records: DataFrame) -> DataFrame:
    """Add the typed vote columns and a ``problem`` column. The raw JSON is retained only for invalid records."""
    schema = StructType.fromDDL(VOTE_SCHEMA)
    typed_columns = {
        name: parse_feed_text(F.col(field), schema[name].dataType)
        for name, field in _FIELDS.items()
    }
    vote = F.struct(*(value.alias(name) for name, value in typed_columns.items()))
    parsed = add_columns_without_inlining(
        conform_records(records, load_vote_record_schema()), {"vote": vote}
    )
    problem = F.coalesce(
        "problem",
        *(F.when(F.col("vote")[name].isNull(), INVALID) for name in typed_columns),
    )
    return parsed.select(
        *records.columns, "vote.*", problem.alias("problem")
    ).withColumn(
        "record_json", F.when(F.col("problem").isNotNull(), F.col("record_json"))
    )


def get_valid_votes(parsed: DataFrame) -> DataFrame:
    """Return the valid vote deliveries from the parsed records."""
    return parsed.filter(F.col("problem").isNull()).select(
        *StructType.fromDDL(VOTE_SCHEMA).names
    )


def get_invalid_records(parsed: DataFrame) -> DataFrame:
    """Return the invalid records in their raw form, each with its validation error."""
    return parsed.filter(F.col("problem").isNotNull()).select(
        "delivery_id", "received_at", "record_json", "problem"
    )


def latest_deliveries(votes: DataFrame, keys: ColumnNames = "vote_id") -> DataFrame:
    """Deduplicate votes, keeping the row with the highest ``delivery_id`` per key."""
    return greatest_per_key(votes, keys, "delivery_id")


def open_votes_table(spark: SparkSession, folder: str) -> DailyTable:
    """Open the table of current votes maintained by ``load_votes``, partitioned by ``creation_day``."""
    return DailyTable.open(
        spark, f"{folder}/votes", f"{VOTE_SCHEMA}, creation_day date", "creation_day"
    )


def load_votes(records: DataFrame, folder: str) -> None:
    """Upsert valid records into the votes table and append invalid ones to ``quarantine``. Both are idempotent.

    Rewrites only the date partitions of incoming votes and those that a correction may move a vote out of.
    """
    spark = records.sparkSession
    table = open_votes_table(spark, folder)
    with scratch_folder(spark) as scratch:
        parsed = materialize(parse_votes(records), scratch)
        append_new_rows(
            get_invalid_records(parsed), f"{folder}/quarantine", "delivery_id"
        )
        incoming = get_valid_votes(parsed).withColumn(
            "creation_day", F.col("created_at").cast("date")
        )
        affected_days = (
            _get_affected_days(table.read(), incoming) if table.release else []
        )
        table.replace(
            latest_deliveries(incoming.unionByName(table.read(affected_days))),
            emptied=affected_days,
        )


def compute_vote_shares(votes: DataFrame) -> DataFrame:
    """Compute each post's vote count and share by type. The window runs over pre-aggregated counts."""
    post_total = F.sum("vote_count").over(Window.partitionBy("post_id"))
    counts = count_values(votes, ["post_id", "vote_type_id"], "vote_count")
    return counts.withColumn("vote_share", F.col("vote_count") / post_total)


def count_vote_type_transitions(votes: DataFrame) -> DataFrame:
    """Count redelivered votes, grouped by their first and current vote type."""
    histories = votes.groupBy("vote_id").agg(
        F.count("*").alias("deliveries"),
        F.min_by("vote_type_id", "delivery_id").alias("first_type_id"),
        F.max_by("vote_type_id", "delivery_id").alias("current_type_id"),
    )
    return (
        histories.filter(F.col("deliveries") > 1)
        .groupBy("first_type_id", "current_type_id")
        .agg(
            F.count("*").alias("vote_count"),
            F.sum("deliveries").alias("delivery_count"),
        )
    )


def vote_conform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform the vote records to the bundled Avro schema."""
    quarantine_path = f"{new_shared_path(spark, 'vote_conform')}/quarantine"
    return conform_feed(
        load_table(spark, sf_dir, "vote_records"),
        load_vote_record_schema(),
        quarantine_path,
    )


def vote_typed_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the vote records into a typed table with one current row per vote."""
    folder = new_shared_path(spark, "vote_typed_load")
    load_votes(load_table(spark, sf_dir, "vote_records"), folder)
    return open_votes_table(spark, folder).read().drop("delivery_id", "creation_day")


def post_vote_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the current votes of each post by type."""
    return compute_vote_shares(
        latest_deliveries(
            get_valid_votes(parse_votes(load_table(spark, sf_dir, "vote_records")))
        )
    )


def vote_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how redeliveries change vote types, which explains revisions to published counts."""
    return count_vote_type_transitions(
        get_valid_votes(parse_votes(load_table(spark, sf_dir, "vote_records")))
    )


def _get_affected_days(existing: DataFrame, incoming: DataFrame) -> list[date]:
    return collect_distinct_dates(
        incoming.unionByName(
            filter_matching_rows(existing, incoming.select("vote_id"))
        ),
        "creation_day",
    )
