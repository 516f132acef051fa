import pytest

from conftest import duck
from helpers import assert_same
from leaguecast.plans import results as R
from leaguecast.plans import standings as S
from leaguecast.sources import tables


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_clean_results_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(R.clean_results_job(spark, d), duck(d), R.CLEAN_RESULTS_SQL)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_team_matches_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(R.team_matches_job(spark, d), duck(d), R.TEAM_MATCHES_SQL)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_standings_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(S.build_standings_job(spark, d), duck(d), S.STANDINGS_SQL)


def test_standings_take_more_tasks_when_more_matches_are_stored(spark, small_dir, monkeypatch):
    monkeypatch.setattr(S, "MATCHES_PER_PARTITION", 40)
    stored = tables.match_results(spark, small_dir)
    standings = S.build_standings_job(spark, small_dir)
    assert standings.rdd.getNumPartitions() >= stored.count() / 40 > 8
    assert_same(standings, duck(small_dir), S.STANDINGS_SQL)
