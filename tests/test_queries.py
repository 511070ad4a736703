"""Tests comparing each built-in query that has an exact result with its reference SQL."""

from __future__ import annotations

import importlib
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.compare import assert_same_rows, run_sql
from walletgrade import queries


def get_reference_sql(query: Callable) -> str | None:
    """Return the SQL constant named after the query from its sibling `_sql` module, or None."""
    sql_module = importlib.import_module(f"{query.__module__}_sql")
    return getattr(sql_module, query.__name__.upper(), None)


QUERIES = {
    name: query for name, query in queries.by_name().items() if get_reference_sql(query)
}

# Names of the Spark session and data directory fixtures for each scenario.
SCENARIOS = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("splitting_spark", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module")
def results(request: pytest.FixtureRequest) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases in a thread pool, since a single query leaves most cores idle."""

    def run_query(query, session, data_dir):
        return query(session, data_dir).toArrow()

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_items]
    pool = ThreadPoolExecutor(max_workers=8)
    yield {
        (case["name"], case["setting"]): pool.submit(
            run_query,
            QUERIES[case["name"]],
            *map(request.getfixturevalue, SCENARIOS[case["setting"]]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setting", SCENARIOS)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(name, setting, results, request):
    data_dir = request.getfixturevalue(SCENARIOS[setting][1])
    assert_same_rows(
        results[name, setting].result(),
        run_sql(get_reference_sql(QUERIES[name]), data_dir),
    )
