"""Test queries against their reference SQL on typical and edge-case data, and check empty input handling."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from startally.cli import get_named_queries
from startally.statements import sql_statements
from tests.comparison import assert_matches_sql

QUERIES = get_named_queries()
STATEMENTS = sql_statements()


@pytest.fixture(scope="module")
def folders(data_dir, odd_dir, empty_dir) -> dict[str, str]:
    return {"typical": data_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(
    request, spark, strained_spark, folders
) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield result futures for the selected tests. Small queries mostly wait, so they run concurrently."""

    def run_query(name: str, tables: str):
        return QUERIES[name](
            strained_spark if tables == "odd" else spark, folders[tables]
        ).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["typical", "odd"])
def test_query_matches_reference_sql(results, folders, name, tables):
    result = results[name, tables].result()
    assert result.num_rows > 0
    assert_matches_sql(result, STATEMENTS[name], folders[tables])


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["empty"])
def test_query_handles_empty_tables(results, name, tables):
    assert results[name, tables].result().to_pylist() == (
        [{"n": 0}] if name == "top_rated_count" else []
    )


def test_every_sql_statement_has_matching_query():
    assert set(STATEMENTS) <= set(QUERIES)
