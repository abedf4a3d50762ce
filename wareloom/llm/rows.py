"""Pack input rows into a struct to avoid name collisions with an operator's helper columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareloom.operators.numbering import add_row_numbers_by_block


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct and append the given helper columns."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def unpack_rows(packed_df: DataFrame, **columns: Column) -> DataFrame:
    """Expand the ``row`` struct and append the given columns, replacing any fields with the same name."""
    field_names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in columns
    ]
    return packed_df.select(
        *(F.col("row")[name].alias(name) for name in field_names),
        *(column.alias(name) for name, column in columns.items())
    )


def content_hash() -> Column:
    """Hash a packed row for use as a tiebreaker. Unlike the struct, the hash is sortable regardless of field types."""
    return F.xxhash64(F.col("row").cast("string"))


def add_row_numbers(
    packed_df: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based ``row_no`` within each group. Large groups are sorted across multiple tasks.

    The result is materialized so that losing an executor cannot change row numbers already used downstream.
    """
    sort_cols = [*within, *order_by, "_content"]
    hashed_df = packed_df.select(
        "*", content_hash().alias("_content"), F.spark_partition_id().alias("_origin")
    )
    sorted_df = (
        hashed_df.repartitionByRange(*sort_cols, "_origin")
        .sortWithinPartitions(*sort_cols)
        .select("row", *within, F.spark_partition_id().alias("_block"))
    )
    return add_row_numbers_by_block(sorted_df, within, "_block", "row_no").withColumn(
        "row_no", F.col("row_no") - 1
    )
