"""Apply user-defined Python rules to a DataFrame.

A rule is a plain function of a row's input values, with ``None`` for null. Only the input columns are transferred
from the JVM, in Arrow batches. Prefer a native column expression where possible.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from wareloom.operators.columns import ColumnNames, as_list
from wareloom.operators.joins import lookup_join


def map_rows(
    df: DataFrame, rule: Callable[..., tuple], input_cols: ColumnNames, schema: str
) -> DataFrame:
    """Apply a rule that returns one tuple per row, and append its values as the columns of ``schema``."""
    result = _apply_rule_udf(rule, input_cols, StructType.fromDDL(schema))
    return df.select("*", result.alias("_result")).select(*df.columns, "_result.*")


def flat_map_rows(
    df: DataFrame,
    rule: Callable[..., Iterable[tuple]],
    input_cols: ColumnNames,
    schema: str,
) -> DataFrame:
    """Explode each row into one row per tuple that the rule yields, appending the columns of ``schema``."""
    results = _apply_rule_udf(
        lambda *values: list(rule(*values)),
        input_cols,
        ArrayType(StructType.fromDDL(schema)),
    )
    return df.select("*", F.inline(results))


def with_side_inputs(
    df: DataFrame,
    scalars: Mapping[str, DataFrame] | None = None,
    lookups: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Add scalar values and lookup columns from other DataFrames for use as rule inputs.

    ``scalars`` maps a new column name to a single-value DataFrame. ``lookups`` maps a join key to a DataFrame with
    one row per key, whose non-key columns are added. No rows are dropped or duplicated.
    """
    for key, lookup_df in (lookups or {}).items():
        df = lookup_join(df, lookup_df, key, keep_misses=True)
    return df.select(
        "*",
        *(scalar_df.scalar().alias(name) for name, scalar_df in (scalars or {}).items())
    )


def _apply_rule_udf(
    rule: Callable, input_cols: ColumnNames, result_type: DataType
) -> Column:
    arrow_type = to_arrow_type(result_type)

    def apply_rule(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [rule(*values) for values in iter_arrow_rows(columns)], arrow_type
        )

    return F.arrow_udf(apply_rule, result_type)(*as_list(input_cols))


def iter_arrow_rows(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    """Convert Arrow columns to an iterator of Python row tuples."""
    return zip(*(column.to_pylist() for column in columns), strict=True)
