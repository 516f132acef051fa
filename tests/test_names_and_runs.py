"""Team names, runs, score corrections and forecast ranges against DuckDB statements."""

import pytest

from conftest import duck
from helpers import assert_same
from leaguecast.plans import corrections, intervals, names, runs


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (names.resolve_team_names_job, names.RESOLVE_TEAM_NAMES_SQL),
    (runs.longest_runs_job, runs.LONGEST_RUNS_SQL),
    (corrections.correction_impact_job, corrections.CORRECTION_IMPACT_SQL),
    (intervals.forecast_intervals_job, intervals.FORECAST_INTERVALS_SQL),
])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    out = job(spark, data_dir)
    assert out.count() > 0
    assert_same(out, duck(data_dir), sql)
