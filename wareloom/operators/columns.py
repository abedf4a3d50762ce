"""Helpers for adding and restructuring DataFrame columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnNames = str | Sequence[str]


def as_list(names: ColumnNames) -> list[str]:
    """Normalize a column name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def add_columns_without_inlining(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    After a plain projection, Spark inlines the expression into every filter predicate that references the
    column. It does not inline through generators, so the values are wrapped in a single-row generator.
    """
    if not columns:
        return df
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(struct_col)))


def key_by(df: DataFrame, keys: ColumnNames, value_col: str = "value") -> DataFrame:
    """Keep the key columns and pack all others into one struct column."""
    keys = as_list(keys)
    return df.select(
        *keys,
        F.struct(*(name for name in df.columns if name not in keys)).alias(value_col)
    )
