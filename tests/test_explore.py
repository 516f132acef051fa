import pytest

from conftest import duck
from helpers import assert_same
from leaguecast.plans import explore as X

CASES = [
    (X.describe_goals_job, X.DESCRIBE_GOALS_SQL),
    (X.outcome_shares_job, X.OUTCOME_SHARES_SQL),
    (X.goal_histograms_job, X.GOAL_HISTOGRAMS_SQL),
    (X.title_race_job, X.TITLE_RACE_SQL),
    (X.standings_correlation_job, X.STANDINGS_CORRELATION_SQL),
    (X.goals_by_season_job, X.GOALS_BY_SEASON_SQL),
    (X.points_by_position_job, X.POINTS_BY_POSITION_SQL),
    (X.team_appearances_job, X.TEAM_APPEARANCES_SQL),
    (X.season_overview_job, X.SEASON_OVERVIEW_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_explore_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d), sql)


def test_goal_histogram_counts_every_match_once_per_side(spark, odd_dir):
    from leaguecast.plans import results as R
    n = R.clean_results_job(spark, odd_dir).count()
    rows = X.goal_histograms_job(spark, odd_dir).collect()
    for side in ("home", "away", "total"):
        assert sum(r.matches for r in rows if r.side == side) == n


def test_standings_correlation_has_49_cells(spark, small_dir):
    rows = X.standings_correlation_job(spark, small_dir).collect()
    assert len(rows) == 49
    diag = [r.r for r in rows if r.measure_a == r.measure_b and r.r is not None]
    assert all(abs(v - 1.0) < 1e-9 for v in diag)
