"""Tests that every query with an exact result matches its reference SQL.

The queries for each dataset run concurrently, which is faster and checks that they don't interfere with each other.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallydock.session import clone_session
from tests.stated_queries import REFERENCE_SQL_BY_QUERY
from tests.support import assert_tables_equal, run_sql, sample_dir

SETTINGS = {
    "sample": {},
    "empty": {},
    "odd": {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
}


@pytest.fixture(scope="module", params=list(SETTINGS))
def comparisons(request, spark):
    """Submit a comparison for each query selected for this dataset and yield the futures, keyed by query."""
    dataset = request.param
    data_dir = (
        sample_dir("sf0.01")
        if dataset == "sample"
        else request.getfixturevalue(f"{dataset}_dir")
    )
    session = clone_session(spark, SETTINGS[dataset])

    def assert_matches_sql(query) -> None:
        expected = run_sql(data_dir, REFERENCE_SQL_BY_QUERY[query])
        assert expected.num_rows > 0 or dataset == "empty"
        assert_tables_equal(query(session, data_dir), expected)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    selected_queries = [
        case["query"] for case in cases if case["comparisons"] == dataset
    ]
    pool = ThreadPoolExecutor(6)
    yield {query: pool.submit(assert_matches_sql, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
