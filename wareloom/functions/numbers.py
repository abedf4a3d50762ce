"""Exact aggregations over integer columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input. Integers are widened to 64 bits."""
    return zero_if_null(F.sum(value))


def mean(value: Column | str) -> Column:
    """Compute the mean as sum / count. Integer sums are exact, so the result does not depend on row order."""
    return F.try_divide(F.sum(value), F.count(value))


def mean_ceiling(value: Column | str) -> Column:
    """Return the ceiling of the mean of an integer column.

    Integer arithmetic keeps comparisons with the result exact. Over trillions of rows, floating-point error can
    put a double-precision mean on the wrong side of an integer.
    """
    value_sum = F.sum(value)
    count = F.nullif(F.count(value), F.lit(0))
    return F.call_function("div", value_sum + F.pmod(-value_sum, count), count)


def bitmap_bucket(col_name: str) -> Column:
    """Return the bitmap bucket number for an integer column. Each bucket covers 64 consecutive values."""
    return F.shiftright(col_name, 6)


def count_distinct_in_bitmap_bucket(col_name: str) -> Column:
    """Count the distinct values of an integer column in a group that lies within one ``bitmap_bucket``.

    Each value sets one bit of a 64-bit bitmap, so dense ids shuffle 1/64 of the data that ``count_distinct`` would.
    """
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col(col_name).bitwiseAND(63).cast("int")
    )
    return zero_if_null(F.bit_count(F.bit_or(bit_mask)))
