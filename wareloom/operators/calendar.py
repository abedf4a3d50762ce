"""Operations on a DataFrame's distinct dates, whose cardinality is bounded by the date range at any row count."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareloom.sources.tables import create_literal_table


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Return the distinct non-null values of a date column in ascending order."""
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())


def add_adjacent_days(df: DataFrame, column: str, dates: list[date]) -> DataFrame:
    """Add each row's ``previous_day`` and ``next_day`` from ``dates``, which must be sorted ascending."""
    calendar_rows = zip(dates, [None, *dates], [*dates[1:], None], strict=False)
    calendar_df = create_literal_table(
        df.sparkSession,
        calendar_rows,
        f"{column} date, previous_day date, next_day date",
    )
    return df.join(F.broadcast(calendar_df), column)
