"""Aggregations with a map-side combine, so a hot key shuffles only one row per task.

Each function takes the DataFrame as its first argument, for use with ``DataFrame.transform``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wareloom.functions.numbers import mean, mean_ceiling, zero_if_null, total
from wareloom.operators.columns import ColumnNames, as_list
from wareloom.operators.joins import join_by_size
from wareloom.workspace import materialize


def count_values(
    table: DataFrame, columns: ColumnNames, name: str = "row_count"
) -> DataFrame:
    """Count the rows for each distinct value, including null."""
    return table.groupBy(*as_list(columns)).agg(F.count("*").alias(name))


def grand_total(table: DataFrame, column: str, name: str = "total") -> DataFrame:
    """Return a single row with the sum of a column, or 0 for an empty table."""
    return table.agg(total(column).alias(name))


def sum_per_key(table: DataFrame, keys: ColumnNames) -> DataFrame:
    """Group by ``keys`` and sum all non-key columns."""
    keys = as_list(keys)
    return table.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in table.columns if name not in keys)
    )


def sum_facts_by_dimension(
    dim_df: DataFrame, fact_df: DataFrame, keys: ColumnNames, column: str, name: str
) -> DataFrame:
    """Add the sum of the matching fact rows to each dimension row, defaulting to 0.

    Facts are aggregated before the join, so duplicate dimension keys each get the correct total without
    double counting.
    """
    totals_df = fact_df.groupBy(*as_list(keys)).agg(F.sum(column).alias(name))
    return dim_df.join(totals_df, as_list(keys), "left").withColumn(
        name, zero_if_null(name)
    )


def greatest_per_key(
    table: DataFrame, keys: ColumnNames, ranking: ColumnNames = ()
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``ranking`` values. Nulls rank lowest.

    Ties are broken by the remaining columns in schema order, so the result is deterministic.
    Running this incrementally on previous output plus new rows is equivalent to a full recompute.
    """
    keys, ranking = as_list(keys), as_list(ranking)
    value_cols = ranking + [
        name for name in table.columns if name not in keys + ranking
    ]
    if len(value_cols) == 1:
        # A scalar max can use hash aggregation, whereas a struct max requires sort aggregation.
        return (
            table.groupBy(*keys)
            .agg(F.max(*value_cols).alias(*value_cols))
            .select(*table.columns)
        )
    deduplicated_df = table.groupBy(*keys).agg(
        F.max(F.struct(*value_cols)).alias("_winner")
    )
    return deduplicated_df.select(*keys, "_winner.*").select(*table.columns)


def filter_at_or_above_mean(table: DataFrame, column: str) -> DataFrame:
    """Keep the rows whose value is at or above the column's global mean."""
    threshold_fn = mean_ceiling if _is_integer(table, column) else mean
    return table.filter(F.col(column) >= table.agg(threshold_fn(column)).scalar())


def filter_at_or_above_group_mean(
    table: DataFrame, keys: ColumnNames, column: str, name: str
) -> DataFrame:
    """Keep the rows at or above their group mean, which is added as ``name``. Rows with null keys are dropped."""
    keys = as_list(keys)
    threshold_fn = mean_ceiling if _is_integer(table, column) else mean
    means_df = materialize(
        table.groupBy(*keys).agg(
            mean(column).alias(name), threshold_fn(column).alias("_bound")
        )
    )
    return (
        join_by_size(table, means_df, keys)
        .filter(F.col(column) >= F.col("_bound"))
        .select(*table.columns, name)
    )


def _is_integer(table: DataFrame, column: str) -> bool:
    return isinstance(table.schema[column].dataType, IntegralType)
