"""Helpers for building small inputs and comparing results without regard to row order."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import hypothesis
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from wareloom.definitions import get_sql_definition
from wareloom.registry import Query
from wareloom.sources.tables import SCHEMAS, create_literal_table, table_path

fast_hypothesis_settings = hypothesis.settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)


class Stop(Exception):
    """Raised by a test to simulate a job failure at a chosen point."""


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from literal rows using the named input table's schema."""
    return create_literal_table(spark, rows, SCHEMAS[table_name])


def write_input_parquet(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a Parquet file using the named input table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_source_folder(
    source_dir: Path, tables: Mapping[str, Iterable[Sequence]]
) -> str:
    """Write all input tables as Parquet. Any table missing from ``tables`` is written empty."""
    for table_name in SCHEMAS:
        write_input_parquet(
            Path(table_path(str(source_dir), table_name)),
            table_name,
            tables.get(table_name, []),
        )
    return str(source_dir)


def collect_sorted_rows(data: DataFrame | Iterable) -> list[tuple]:
    """Return rows as nested tuples in a deterministic order."""
    rows = data.collect() if isinstance(data, DataFrame) else data
    return sorted((_plain(row) for row in rows), key=_sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that two multisets of rows are equal, tolerating floating-point error caused by summation order."""
    actual, expected = collect_sorted_rows(actual), collect_sorted_rows(expected)
    mismatch = next(
        (
            (left, right)
            for left, right in zip(actual, expected)
            if not _values_match(left, right)
        ),
        None,
    )
    assert mismatch is None, f"got {mismatch[0]}, expected {mismatch[1]}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, query: Query, source_dir: str) -> None:
    """Assert that the schema and rows match the query's SQL definition, run in DuckDB over ``source_dir``."""
    with duckdb.connect() as conn:
        for path in Path(source_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        expected = conn.sql(get_sql_definition(query)).to_arrow_table()
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result_df.schema.simpleString() == expected_schema.simpleString()
    assert_rows_equal(result_df, expected.to_pylist())


def read_file_lines(path: Path | str) -> list[list[str]]:
    """Read a single file or every part file in a directory, returning one list of lines per file."""
    path = Path(path)
    files = sorted(path.glob("part-*")) if path.is_dir() else [path]
    return [file.read_bytes().decode().split("\n")[:-1] for file in files]


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query and count the rows its Parquet scans output after data skipping."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override Spark session config within a ``with`` block and restore it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _plain(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_plain, value)) if isinstance(value, tuple | list) else value


def _sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), floats


def _values_match(one, other) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
