"""Tests comparing each job with its reference SQL on realistic, edge-case and empty tables."""

from __future__ import annotations

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from starmill.cli import find_jobs
from tests.comparing import assert_matches_sql

JOBS = find_jobs()

# Settings an externally created SparkSession might use. Job results must not depend on them.
NON_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_reference_sql(name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{JOBS[name].__module__}_sql"), name.upper(), None
    )


JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]


@pytest.fixture(scope="module", params=["source_dir", "awkward_dir", "empty_dir"])
def results(request, spark):
    """Yield a source folder and a future for each job's result. Jobs run concurrently for speed."""
    folder = request.getfixturevalue(request.param)
    session = spark.newSession()
    if request.param == "source_dir":
        for name, value in NON_DEFAULT_SETTINGS.items():
            session.conf.set(name, value)

    def run_job(name: str):
        return JOBS[name](session, folder).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield folder, {name: pool.submit(run_job, name) for name in JOBS_WITH_SQL}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, name):
    folder, futures = results
    assert_matches_sql(futures[name].result(), get_reference_sql(name), folder)


def test_only_jobs_with_dedicated_tests_lack_reference_sql():
    assert set(JOBS) - set(JOBS_WITH_SQL) == {
        "approx_unique_customers",
        "customer_tier_clusters",
        "daily_orders_repair",
        "external_location_load",
        "seed_inferred_load",
        "source_profile",
        "suite_failures_central",
        "try_changed_models",
        "unused_storage",
    }
