"""Route each row to exactly one of several outputs, numbered from 1."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareloom.operators.columns import add_columns_without_inlining


def route_by_thresholds(value: Column, thresholds: Sequence[float]) -> Column:
    """Return the output number: 1 plus the number of thresholds that ``value`` does not exceed."""
    output_no = sum(
        ((value <= threshold).cast("int") for threshold in thresholds), F.lit(1)
    )
    return F.when(value.isNotNull(), output_no)


def split_by(
    df: DataFrame, output_no: Column, output_count: int
) -> dict[int, DataFrame]:
    """Split a DataFrame by ``output_no``. Evaluating an output fails if any row's number is null or out of range."""
    route = F.col("_output_no")
    range_error = F.raise_error(
        F.format_string(f"Output %s is not between 1 and {output_count}", output_no)
    )
    validated_output_no = F.when(
        output_no.between(1, output_count), output_no
    ).otherwise(range_error)
    routed_df = add_columns_without_inlining(df, {"_output_no": validated_output_no})
    return {
        number: routed_df.filter(route == number).drop("_output_no")
        for number in range(1, output_count + 1)
    }
