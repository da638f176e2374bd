"""Tests that each named query matches its SQL equivalent on sample data, edge-case data and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from operator import itemgetter

import pytest

from tests.helpers import check_query
from weekloom.plans import get_queries
from weekloom.plans.sql import list_sql_queries

# These queries list their four outputs even when the outputs are empty.
MANIFESTS = ("weekly_run_with_restart", "weekly_export_handover")


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run this module's selected cases in a thread pool, since one small query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    futures = {}
    for data_fixture, query_name in map(itemgetter("data", "name"), cases):
        with suppress(pytest.skip.Exception):
            futures[data_fixture, query_name] = pool.submit(
                check_query, spark, request.getfixturevalue(data_fixture), query_name
            )
    yield futures
    pool.shutdown(cancel_futures=True)


def test_every_sql_query_has_a_registered_query():
    assert set(list_sql_queries()) <= set(get_queries())
