"""Entity resolution for products relisted under different ids, which a merge by id treats as separate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.functions.text import trim
from wareloom.operators.components import connected_components
from wareloom.operators.skew import salted_join
from wareloom.sources.tables import load_table
from wareloom.workspace import materialize


def find_relisting_groups(snapshots: DataFrame) -> DataFrame:
    """Transitively group the ids that ever shared a type and name, ignoring case and surrounding whitespace.

    Each id is returned with its ``group_id`` (the minimum id in the group) and ``group_size``.
    """
    raw_listings = snapshots.select(
        "product_id", "product_type_id", "product_name"
    ).distinct()
    listings = materialize(
        raw_listings.withColumn("product_name", F.upper(trim(F.col("product_name"))))
    )
    members = connected_components(_build_edges(listings)).toDF(
        "product_id", "group_id"
    )
    sizes = materialize(
        members.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    )
    linked = salted_join(members, sizes, "group_id").unionByName(
        sizes.withColumn("product_id", F.col("group_id"))
    )
    return (
        listings.select("product_id")
        .distinct()
        .join(linked, "product_id", "left")
        .select(
            "product_id",
            F.coalesce("group_id", "product_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def relisted_product_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link the ids under which a product was relisted or renamed."""
    return find_relisting_groups(load_table(spark, sf_dir, "product_snapshots"))


def _build_edges(listings: DataFrame) -> DataFrame:
    """Build an edge from each id to the minimum id with the same type and name, avoiding all-pairs edges."""
    match_keys = ["product_type_id", "product_name"]
    valid_listings = listings.filter(
        F.col("product_type_id").isNotNull() & (F.col("product_name") != "")
    )
    shared_keys = (
        valid_listings.groupBy(*match_keys)
        .agg(
            F.min("product_id").alias("least_id"),
            F.max("product_id").alias("greatest_id"),
        )
        .filter(F.col("least_id") != F.col("greatest_id"))
    )
    return salted_join(valid_listings, shared_keys, match_keys).select(
        "product_id", "least_id"
    )
