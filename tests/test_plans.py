"""Shape of the physical plans that carry the heavy work."""

import re

import pytest

from leaguecast.plans import features as FE
from leaguecast.plans import standings as S


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [FE.build_feature_table_job, S.build_standings_job])
def test_no_python_udf_cartesian_or_unpartitioned_window(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), "a window without partition keys would run in one task"
