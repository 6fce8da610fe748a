"""Tests that compare each named query with its DuckDB reference SQL."""

import pytest

from smeltery.queries.catalog import named_queries
from smeltery.queries.statements import statement_of
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in named_queries().items() if statement_of(query)
}
QUERIES_WITHOUT_SQL = {
    name: query
    for name, query in named_queries().items()
    if name not in QUERIES_WITH_SQL
}


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, data_dir),
        data_dir,
        statement_of(QUERIES_WITH_SQL[name]),
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES_WITHOUT_SQL[name](spark, empty_dir).collect() == []
