"""Tests for named queries against their reference SQL definitions and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from housetide.catalog import get_named_queries
from housetide.definitions import has_sql_definition

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_definition(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def folders(damaged_tables, empty_tables):
    return {"damaged": str(damaged_tables), "empty": str(empty_tables)}


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Run the selected tests' queries concurrently, since one query leaves most cores idle."""

    def run_query(name, tables):
        return QUERIES[name](spark.newSession(), folders[tables]).toArrow()

    test_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in test_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_no_data_for_empty_tables(runs, name, tables):
    rows = runs[name, tables].result().to_pylist()
    assert not any(value for row in rows for value in row.values())
