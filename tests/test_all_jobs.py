"""Run every job against sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lectern import jobs
from tests.comparing import SQL_STATEMENTS, assert_same_rows, run_sql


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Return a future per selected job. Jobs run concurrently because they mostly wait on Spark."""

    def run_job(name):
        result = getattr(jobs, name)(spark, data_dir)
        return result.toArrow(), result._jdf.queryExecution().executedPlan().toString()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = {item.callspec.params["name"] for item in selected_tests}
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in sorted(job_names)}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(name, data_dir, results):
    rows, _ = results[name].result()
    assert_same_rows(rows, run_sql(data_dir, SQL_STATEMENTS[name]))


@pytest.mark.parametrize("name", jobs.__all__)
def test_job_plan_has_no_nested_loop_joins_or_row_wise_python_udfs(name, results):
    _, plan = results[name].result()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
