"""Export the catalogue as delimited text, partitioned by type, or partitioned by price quantile."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.operators.joins import lookup_join
from wareloom.operators.routing import route_by_thresholds
from wareloom.sinks.delimited import write_delimited
from wareloom.sinks.tables import write_quarantine, write_table
from wareloom.sources.delimited import PRODUCT_FORMAT, drop_skipped_lines
from wareloom.sources.tables import create_literal_table, load_table
from wareloom.sources.text_files import read_lines
from wareloom.workspace import new_shared_path

BALANCED_OUTPUTS = 4
LIMIT_RANK_ERROR = 0.001


def export_by_type(products: DataFrame, types: DataFrame, path: str) -> DataFrame:
    """Write products partitioned by type. Products with no match in ``types`` go to the ``unmatched`` partition."""
    output_name = F.concat(
        F.lit("type-"), F.col("product_type_id").cast("string")
    ).alias("output_name")
    output_lookup = (
        types.select("product_type_id")
        .distinct()
        .select("product_type_id", output_name)
    )
    routed = lookup_join(
        products, output_lookup, "product_type_id", keep_misses=True
    ).select(
        F.coalesce("output_name", F.lit("unmatched")).alias("output_name"),
        *products.columns,
    )
    return write_table(routed, path, partition_by="output_name", cluster=True)


def export_balanced(
    products: DataFrame, output_dir: str, output_count: int = BALANCED_OUTPUTS
) -> DataFrame:
    """Write products to ``outputs`` in partitions of roughly equal size, numbered from 1 (highest prices).

    Equal prices share a partition. ``limits`` records each partition's price range, and products with a null price
    go to ``quarantine``.
    """
    if output_count < 1:
        raise ValueError("There must be at least one output")
    quantiles = [1 - output_no / output_count for output_no in range(1, output_count)]
    bounds = (
        [
            int(bound)
            for bound in products.approxQuantile("price", quantiles, LIMIT_RANK_ERROR)
        ]
        if quantiles
        else []
    )
    ranges = zip(
        range(1, len(bounds) + 2), [*bounds, None], [None, *bounds], strict=True
    )
    ranges_df = create_literal_table(
        products.sparkSession, ranges, "output_no int, price_over int, price_up_to int"
    )
    write_table(ranges_df.coalesce(1), f"{output_dir}/limits")

    price = F.col("price")
    write_quarantine(products.filter(price.isNull()), f"{output_dir}/quarantine")
    routed = products.filter(price.isNotNull()).select(
        route_by_thresholds(price, bounds).alias("output_no"), "*"
    )
    return write_table(routed, f"{output_dir}/outputs", partition_by="output_no")


def csv_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the catalogue as unquoted CSV and read the lines back, excluding headers."""
    output_dir = new_shared_path(spark, "csv_sink")
    header = PRODUCT_FORMAT.header
    products = load_table(spark, sf_dir, "products")
    output = write_delimited(
        products,
        f"{output_dir}/products",
        header,
        quarantine=f"{output_dir}/quarantine",
    )
    return drop_skipped_lines(read_lines(spark, [output.path]), header).select("line")


def split_by_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the catalogue partitioned by product type."""
    products = load_table(spark, sf_dir, "products")
    types = load_table(spark, sf_dir, "product_types")
    return export_by_type(products, types, new_shared_path(spark, "split_by_type"))


def balanced_price_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the catalogue by price into four partitions of roughly equal size."""
    return export_balanced(
        load_table(spark, sf_dir, "products"),
        new_shared_path(spark, "balanced_price_split"),
    )
