"""Joins between product types and products, and a referential integrity audit of the join key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.functions.numbers import total
from wareloom.operators.aggregates import count_values
from wareloom.operators.bags import union_all
from wareloom.operators.grouping import concat_groups
from wareloom.plans.policies import join_types
from wareloom.sources.tables import load_table

LISTING_PAGE_ROWS = 1000


def audit_type_ids(products: DataFrame, types: DataFrame) -> DataFrame:
    """List the type ids that would drop or duplicate rows in a join, with the most severe ``finding`` for each."""
    product_counts = count_values(products, "product_type_id", "product_rows")
    type_counts = types.groupBy("product_type_id").agg(
        F.count("*").alias("type_rows"),
        F.count_distinct("product_type").alias("label_count"),
    )
    measures = ("product_rows", "type_rows", "label_count")
    finding = (
        F.when(F.col("product_type_id").isNull(), "null_id")
        .when(F.col("type_rows") == 0, "unlisted")
        .when(F.col("label_count") > 1, "conflicting")
        .when(F.col("type_rows") > 1, "repeated")
        .when(F.col("product_rows") == 0, "unused")
    )
    return (
        union_all([product_counts, type_counts], fill_missing=True)
        .groupBy("product_type_id")
        .agg(*(total(name).alias(name) for name in measures))
        .select("product_type_id", finding.alias("finding"), *measures)
        .filter(F.col("finding").isNotNull())
    )


def type_reference_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find type ids that are null, missing from the type table, inconsistently labelled, duplicated or unused."""
    return audit_type_ids(
        load_table(spark, sf_dir, "products"),
        load_table(spark, sf_dir, "product_types"),
    )


def join_inner(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inner join types to products."""
    return _flatten(_load_joined_pairs(spark, sf_dir, "inner"))


def join_left(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join types to products, keeping types with no products."""
    return _flatten(_load_joined_pairs(spark, sf_dir, "left"))


def join_right(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Right join type labels to products, keeping products with no matching type."""
    return _load_joined_pairs(spark, sf_dir, "right").select(
        "rhs.*", "lhs.product_type"
    )


def join_full(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full outer join types (``lhs``) to products (``rhs``), returning each side as a struct."""
    return _load_joined_pairs(spark, sf_dir, "full")


def join_grouped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each type's labelled products as text, paginated because the catalogue may be skewed towards one type."""
    labelled = _load_joined_pairs(spark, sf_dir, "inner").select(
        "rhs.*", "lhs.product_type"
    )
    return concat_groups(labelled, "product_type_id", LISTING_PAGE_ROWS)


def _load_joined_pairs(spark: SparkSession, sf_dir: str, how: str) -> DataFrame:
    return join_types(
        load_table(spark, sf_dir, "products"),
        load_table(spark, sf_dir, "product_types"),
        how,
    )


def _flatten(pairs: DataFrame) -> DataFrame:
    return pairs.select("lhs.*", "rhs.product_id", "rhs.product_name", "rhs.price")
