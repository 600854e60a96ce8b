"""Compare every query that has an exact result with its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from rackrank.queries.listing import get_all_queries
from tests import shops
from tests.helpers import NO_BROADCAST_SETTINGS, assert_matches_sql, session_settings

QUERIES = get_all_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}
# Maps each case name to its data directory fixture and session settings.
CASES = {
    "sample_shop": ("sample_dir", {}),
    "hot_keys_gaps_and_damaged_text": ("awkward_dir", {}),
    "no_history_and_empty_tables": ("one_week_dir", {}),
    "nothing_small_enough_to_broadcast": ("awkward_dir", NO_BROADCAST_SETTINGS),
}


@pytest.fixture(scope="module")
def one_week_dir(tmp_path_factory):
    purchases = [
        (shops.make_date(0), 1, 10, None, None),
        (shops.make_date(0, 6), 1, 11, 2.0, 1),
    ]
    return shops.write_data_folder(
        tmp_path_factory.mktemp("one_week"), {"purchases": purchases}
    )


@pytest.fixture(scope="module", params=CASES)
def comparisons(spark, request):
    """Return one case's comparison futures by selected query. On data this small, concurrent runs save minutes."""
    fixture_name, settings = CASES[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    selected_queries = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare(name):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), REFERENCE_SQL[name], data_dir
        )

    with session_settings(spark, settings), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, name) for name in sorted(selected_queries)}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
