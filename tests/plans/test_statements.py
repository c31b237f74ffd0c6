"""Check that every job with a SQL equivalent returns exactly the same result as that SQL."""

import re

import pytest

from tests.support.comparing import assert_matches_sql
from tests.support.plans import explain_string
from tickdock.plans.catalog import get_builtin_jobs
from tickdock.plans.statements import sql_statements

JOBS = get_builtin_jobs()
STATEMENTS = sql_statements()
# Allow a single-partition shuffle only for global aggregates, where each task sends one row.
SINGLE_PARTITION_PATTERN = r"SinglePartition.*\n(?!.*Aggregate\(keys?=\[\])"
UNSCALABLE_PLAN_PATTERN = f"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|{SINGLE_PARTITION_PATTERN}"


@pytest.mark.parametrize("folder", ["sample_data", "awkward_data"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_statement(spark, request, name, folder, written_plans):
    data_dir = request.getfixturevalue(folder)
    result_df = JOBS[name](spark, data_dir)
    for plan in [*written_plans, explain_string(result_df)]:
        assert not re.search(UNSCALABLE_PLAN_PATTERN, plan)
    assert_matches_sql(result_df, STATEMENTS[name], data_dir)
