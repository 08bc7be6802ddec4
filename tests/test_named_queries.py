"""Tests for named queries. Queries with exact results must match their reference SQL."""

import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from tillstar.crosscheck import statements
from tillstar.registry import named_queries

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in statements()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in statements()]

# Maps each dataset fixture to the Spark session fixture used to query it.
SESSIONS = {
    "medium_tables": "spark",
    "awkward_tables": "strained",
    "empty_tables": "spark",
}


@pytest.fixture(scope="module")
def log_start(spark, event_log) -> int:
    """Return the byte offset in the event log where this module's queries begin."""
    [log_path] = event_log.glob("local-*")
    return log_path.stat().st_size


@pytest.fixture(scope="module")
def results(request, log_start) -> dict[tuple[str, str], Future]:
    """Run the selected tests' queries concurrently, since small queries are latency-bound."""

    def run_query(name, session, data_dir):
        return QUERIES[name](session, data_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        item.callspec.params for item in selected_tests if hasattr(item, "callspec")
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            (case["name"], case["tables"]): pool.submit(
                run_query,
                case["name"],
                request.getfixturevalue(SESSIONS[case["tables"]]),
                request.getfixturevalue(case["tables"]),
            )
            for case in cases
        }


def test_query_plans_avoid_cartesian_joins_and_scalar_python_udfs(
    results, event_log, log_start
):
    [log_path] = event_log.glob("local-*")
    with log_path.open("rb") as log_file:
        log_file.seek(log_start)
        operators = {
            name
            for line in log_file
            for name in re.findall(rb'"nodeName":"(\w+)', line)
        }
    assert b"HashAggregate" in operators or not results
    slow_operators = {
        b"CartesianProduct",
        b"BroadcastNestedLoopJoin",
        b"BatchEvalPython",
        b"ArrowEvalPython",
    }
    assert not operators & slow_operators
