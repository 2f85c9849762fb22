"""Compare each query with its reference SQL, if it has one, on sample, edge-case and empty tables."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from ordermart.cli import discover_queries
from ordermart.sql import get_query_sql
from ordermart.workspace import scratch_scope
from tests.comparison import assert_same_table, run_sql

QUERIES = discover_queries()
CASES = [
    (dataset, name)
    for dataset in ("sample_dir", "odd_dir", "empty_dir")
    for name, query in QUERIES.items()
    if get_query_sql(query) or dataset == "empty_dir"
]


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single query leaves most cores idle."""

    def run_query(name: str, data_dir: str, scoped: bool):
        with scratch_scope() if scoped else nullcontext():
            return QUERIES[name](spark, data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    selected_cases = [
        case
        for case in selected_cases
        if case["tables"] != "sample_dir" or "TEST_DATA_DIR" in os.environ
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (dataset, name): pool.submit(
            run_query,
            name,
            request.getfixturevalue(dataset),
            scoped=dataset == "odd_dir",
        )
        for dataset, name in ((case["tables"], case["name"]) for case in selected_cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(request, results, tables, name):
    data_dir = request.getfixturevalue(tables)
    result = results[tables, name].result()
    reference_sql = get_query_sql(QUERIES[name])
    if reference_sql:
        assert_same_table(result, run_sql(reference_sql, data_dir))
    else:
        assert result.num_rows == 0
    assert result.num_rows > 0 or tables == "empty_dir"
