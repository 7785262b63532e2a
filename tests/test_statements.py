"""Tests that queries without a reference SQL statement handle empty input tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.comparing import STATEMENTS
from tidegate.plans.catalog import get_all_queries

QUERIES = get_all_queries()


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected queries concurrently, since a single query on these small tables leaves most cores idle."""

    def run_query(name: str, tables_dir: str) -> pa.Table:
        return QUERIES[name](spark.newSession(), tables_dir).toArrow()

    # PySpark initializes `foreachBatch` on first use, and that initialization is not thread-safe.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["given"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["given"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
@pytest.mark.parametrize("given", ["empty_tables"])
def test_queries_without_reference_sql_handle_empty_tables(results, given, name):
    result = results[name, given].result()
    if name == "port_importance_rank":
        assert result["score"].to_pylist() == pytest.approx(
            [1 / result.num_rows] * result.num_rows
        )
    else:
        assert result.num_rows == 0
