"""Tests that each job matches its SQL definition, with fixtures for sample, dirty and empty data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_tables_equal, run_sql
from tillmarts.definitions import list_definition_names, build_definition_sql
from tillmarts.jobs import JOBS

JOBS_WITH_DEFINITIONS = [name for name in JOBS if name in list_definition_names()]


@pytest.fixture(scope="module")
def cases(spark, strained, data, messy, chain):
    return {
        "sample": (spark, data / "sf0.01"),
        "messy": (strained, messy),
        "empty": (spark, chain([])),
    }


@pytest.fixture(scope="module")
def results(request, cases):
    """Yield futures for the selected jobs, run concurrently because query planning dominates on small inputs."""

    def run_job(name, case):
        return JOBS[name](*cases[case]).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (params["name"], params["case"]): pool.submit(run_job, **params)
            for params in selected_params
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", ["sample", "messy"])
@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_definition(name, case, cases, results):
    result = results[name, case].result()
    assert result.num_rows > 0
    assert_tables_equal(result, run_sql(build_definition_sql(name), cases[case][1]))
