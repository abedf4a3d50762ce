"""Reports on product names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.functions.text import words
from wareloom.operators.grouping import concat_groups
from wareloom.sources.tables import load_table


def count_words(products: DataFrame) -> DataFrame:
    """Count each uppercased word's total occurrences, distinct products and occurrences at the start of a name."""
    tokens = products.select(
        "product_id",
        F.posexplode(words(F.upper("product_name"))).alias("position", "word"),
    )
    return tokens.groupBy("word").agg(
        F.count("*").alias("occurrences"),
        F.count_distinct("product_id").alias("product_count"),
        F.count_if(F.col("position") == 0).alias("leading_count"),
    )


def name_word_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in product names to show which search terms and prefixes have matches."""
    return count_words(load_table(spark, sf_dir, "products"))


def group_concat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group products by name and concatenate each group's rows as sorted lines."""
    return concat_groups(load_table(spark, sf_dir, "products"), "product_name")
