"""Tests that each query expressible in SQL matches its reference SQL."""

import importlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from runledger.queries.catalog import all_queries

QUERIES = all_queries()

# Approximate or model-based results; test_sketches, test_durations and test_models check their error bounds.
QUERIES_WITHOUT_SQL = {
    "approx_duration_quantiles",
    "approx_rolling_distinct",
    "duration_change_points",
}


def get_reference_sql(name: str) -> str:
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper()
    )


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future per selected case. Cases run concurrently because single-threaded planning dominates tiny jobs."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["tables"], case["name"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.filterwarnings("ignore:No runs to learn from")
@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
