"""Run every job on sample, edge-case, extreme and empty tables and compare the results with reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from clickloom.definitions import has_sql_definition
from clickloom.jobs import JOBS
from tests.events import ExecutionStats, recorded
from tests.support import assert_matches_sql

# Query planning dominates the runtime of small jobs, so run several concurrently.
MAX_CONCURRENT_JOBS = 6


class JobRun(NamedTuple):
    failures: dict[str, BaseException | None]
    work: ExecutionStats


@pytest.fixture(
    scope="module",
    params=["odd_source", "sample_source", "extreme_source", "empty_source"],
)
def run(request, spark) -> JobRun:
    """Run the jobs required by the selected tests against one source, defaulting to all jobs."""
    source = request.getfixturevalue(request.param)
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == "test_job"
    }

    def check_job(name: str) -> None:
        result_df = JOBS[name](spark, source)
        if has_sql_definition(name):
            assert_matches_sql(result_df, name, source)
        else:
            result_df.toArrow()

    with recorded(spark) as stats, ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(check_job, name)
            for name in reversed(JOBS)
            if name in selected_jobs or not selected_jobs
        }
    return JobRun({name: future.exception() for name, future in futures.items()}, stats)


@pytest.mark.parametrize(
    "operator", ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]
)
def test_plans_avoid_cartesian_products_nested_loop_joins_and_python_udfs(
    run, operator
):
    assert run.work.plans
    assert [plan for plan in run.work.plans if operator in plan] == []
