"""Check every job that has an exact result against its SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderflow.jobs import JOBS
from orderflow.session import session_settings
from orderflow.sql_definitions import load_sql_definitions
from tests.support import LARGE_SCALE_CONF, to_multiset, query_duckdb

CONF_BY_SHOP = {"small_shop": {}, "awkward_shop": LARGE_SCALE_CONF, "empty_shop": {}}


@pytest.fixture(scope="module", params=CONF_BY_SHOP)
def runs(request, spark):
    """Run the selected jobs on a shop dataset and return the dataset and a future for each job.

    Small jobs spend most of their time in query planning, so they run concurrently.
    """
    shop = request.getfixturevalue(request.param)
    job_names = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    }
    with session_settings(spark, CONF_BY_SHOP[request.param]), ThreadPoolExecutor(
        6
    ) as pool:
        return shop, {
            name: pool.submit(lambda job: job(spark, shop).toArrow(), JOBS[name])
            for name in job_names
        }


@pytest.mark.parametrize("name", sorted(load_sql_definitions()))
def test_job_matches_sql_definition(runs, awkward_shop, name):
    shop, futures = runs
    actual = futures[name].result()
    expected = query_duckdb(shop, load_sql_definitions()[name])
    assert actual.column_names == expected.column_names
    assert to_multiset(actual) == to_multiset(expected)
    if shop == awkward_shop:
        assert expected.num_rows > 0
