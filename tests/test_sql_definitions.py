"""Tests that each query with a SQL definition returns exactly the same rows as that SQL run in DuckDB."""

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_matches_sql, write_source_folder
from wareloom.definitions import get_sql_definition
from wareloom.registry import discover_queries

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(
    name for name, query in QUERIES.items() if get_sql_definition(query)
)


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    return {
        "sample": str(data_root / "sf0.01"),
        "odd": write_source_folder(
            tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
        ),
        "empty": write_source_folder(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, folders, name, tables):
    query, folder = QUERIES[name], folders[tables]
    assert_matches_sql(query(spark, folder), query, folder)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - set(QUERIES_WITH_SQL)))
def test_query_without_sql_handles_edge_case_and_empty_tables(spark, folders, name):
    assert QUERIES[name](spark, folders["odd"]).collect()
    assert not QUERIES[name](spark, folders["empty"]).collect()
