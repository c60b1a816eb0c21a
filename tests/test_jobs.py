"""Run every job on sample, edge-case and empty data, and check that its query plans scale.

Jobs that have a reference SQL query must match its result.
"""

import re
from concurrent.futures import ThreadPoolExecutor, wait
from importlib import import_module
from typing import NamedTuple

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tallyhouse.jobs import AREAS, discover_all_jobs
from tests.support import (
    SIMULATED_SCALE_SETTINGS,
    assert_matches_sql,
    override_spark_conf,
)

JOBS = discover_all_jobs()
STATEMENTS = {
    name.removesuffix("_SQL").lower(): statement
    for area in AREAS
    if area != "models"
    for name, statement in vars(import_module(f"tallyhouse.{area}.sql")).items()
    if name.endswith("_SQL")
}

UNSCALABLE_PLAN_PATTERNS = {
    "a cross join": r"CartesianProduct|BroadcastNestedLoopJoin",
    "a row-at-a-time Python function": r"BatchEvalPython",
    "a window over all rows": r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition",
}


class JobRuns(NamedTuple):
    checks: dict
    plans: list[str]


def check(spark, name: str, archive: str) -> None:
    result_df = JOBS[name](spark, archive)
    if name in STATEMENTS:
        assert_matches_sql(result_df, STATEMENTS[name], archive)
    else:
        result_df.collect()


@pytest.fixture(
    scope="module", params=["small_archive", "awkward_archive", "empty_archive"]
)
def runs(spark, request):
    """Run the selected jobs concurrently, since a single small job leaves most cores idle."""
    archive = request.getfixturevalue(request.param)
    plans = []
    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    names = [
        case["job"]
        for case in cases
        if case.get("runs") == request.param and "job" in case
    ]

    def capture_plans(method):
        def wrapper(df, *args):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return method(df, *args)

        return wrapper

    with (
        override_spark_conf(
            spark,
            SIMULATED_SCALE_SETTINGS if request.param == "awkward_archive" else {},
        ),
        pytest.MonkeyPatch.context() as patch,
        ThreadPoolExecutor(4) as pool,
    ):
        patch.setattr(DataFrame, "collect", capture_plans(DataFrame.collect))
        patch.setattr(DataFrame, "observe", capture_plans(DataFrame.observe))
        yield JobRuns(
            {name: pool.submit(check, spark, name, archive) for name in names}, plans
        )


@pytest.mark.parametrize("job", JOBS)
def test_result(runs, job):
    runs.checks[job].result()


def test_plans_have_no_unscalable_operators(runs):
    wait(runs.checks.values())
    for plan in runs.plans:
        for description, pattern in UNSCALABLE_PLAN_PATTERNS.items():
            assert not re.search(pattern, plan), f"{description} in\n{plan}"
