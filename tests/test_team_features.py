"""Features continued from stored states against a full rebuild."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import duck
from helpers import assert_same, spark_rows
from leaguecast.plans import results as R
from leaguecast.streaming import team_features as TF


def test_job_equals_rebuild(spark, small_dir):
    assert_same(TF.streaming_feature_refresh_job(spark, small_dir), duck(small_dir), TF.STREAMING_FEATURE_REFRESH_SQL)


@pytest.mark.parametrize("late", [1, 4, 9, 14])
def test_matches_in_any_order_equal_a_full_build(spark, late):
    # Made-up season: six teams, nine rounds, one match of which lands late, early or after a gap.
    rows = [(r * 10 + k, "L", "2020", r, h, a, (r * k + len(h)) % 4, (r + k) % 3)
            for r in range(1, 10) for k, (h, a) in enumerate([("A", "Bb"), ("C", "D"), ("E", "Ff")] if r % 2 else [("D", "A"), ("Ff", "C"), ("Bb", "E")])]
    rows.append((999, "L", "2020", late, "New", "A", 2, 1))
    matches = spark.createDataFrame(rows, "match_id long, league string, season string, gameweek int, home_team string, away_team string, home_goals int, away_goals int")
    comps = spark.createDataFrame([("L", 6, 10, 3, 1, 0, 1, 6)], "league string, n_teams int, n_rounds int, win_points int, draw_points int, loss_points int, top_zone int, relegation_from int")
    sides = R.team_matches(matches, comps)
    stored = TF.advance(None, sides.where("match_id < 70"))
    for ids in ("match_id = 999", "match_id BETWEEN 70 AND 998"):
        stored = TF.advance(stored, sides.where(ids)).checkpoint()
    whole = TF.advance(None, sides).select(*stored.columns)
    assert sorted(map(str, spark_rows(stored)[1])) == sorted(map(str, spark_rows(whole)[1]))


def test_first_build_takes_the_partitions_it_is_given(spark):
    # A made-up match, seen from both sides.
    rows = [(1, "home", "L", "2020", 1, "A", "B", 2, 1, "W", 3), (1, "away", "L", "2020", 1, "B", "A", 1, 2, "L", 0)]
    matches = spark.createDataFrame(rows, "match_id long, venue string, league string, season string, gameweek int, team string, "
                                          "opponent string, gf int, ga int, outcome string, points int")
    rounds = TF.advance(None, matches, 19)
    assert rounds.rdd.getNumPartitions() == 19 and rounds.count() == 2
