"""Monitor the feeds for schema drift."""

from pyspark.sql import DataFrame, SparkSession

from wareloom.operators.bags import union_tagged
from wareloom.sources.records import profile_fields
from wareloom.sources.tables import load_table

FEEDS = ("price_records", "vote_records")


def record_field_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the fields and value types observed in each feed."""
    return union_tagged(
        {name: profile_fields(load_table(spark, sf_dir, name)) for name in FEEDS},
        "table_name",
    )
