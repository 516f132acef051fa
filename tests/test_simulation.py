"""Simulated seasons against chances that can be computed by hand."""

from math import exp, factorial

import pytest

from leaguecast.plans import simulation as SM

RULES = "league string, n_teams int, n_rounds int, win_points int, draw_points int, loss_points int, top_zone int, relegation_from int"
MATCHES = "match_id long, league string, season string, gameweek int, home_team string, away_team string, home_goals int, away_goals int"


def test_one_match_left_has_its_exact_chances(spark):
    # Made-up league of two: A won at home by 2 to 1, and the return match is left.
    matches = spark.createDataFrame([(1, "L", "2020", 1, "A", "B", 2, 1)], MATCHES)
    comps = spark.createDataFrame([("L", 2, 2, 3, 1, 0, 1, 2)], RULES)
    rows = {r["team"]: r for r in SM.simulate_seasons(matches, comps).collect()}
    home, away = 2 * (1 / 1.5) * (1 / 1.5), 1 * (2 / 1.5) * (2 / 1.5)
    chance = lambda k, mean: exp(-mean) * mean**k / factorial(k)
    both = {(x, y): chance(x, home) * chance(y, away) for x in range(25) for y in range(25)}
    # B is champion if it wins by more than A did, or by as much with more goals away from A's 2 and 1.
    champion = sum(p for (x, y), p in both.items() if x > y and (x - y > 1 or (1 + x) > (2 + y)))
    expected = sum(p * (3 if x > y else x == y) for (x, y), p in both.items())
    assert rows["B"]["p_champion"] == pytest.approx(champion, abs=0.02)
    assert rows["B"]["expected_points"] == pytest.approx(expected, abs=0.1)
    assert rows["A"]["p_champion"] == pytest.approx(1 - rows["B"]["p_champion"])
    assert (rows["A"]["current_points"], rows["A"]["matches_left"], rows["B"]["matches_left"]) == (3, 1, 1)


def test_every_place_is_given_once(spark, odd_dir):
    out = SM.season_simulation_job(spark, odd_dir)
    sums = out.groupBy("league").sum("p_champion").collect()
    assert sums and all(r[1] == pytest.approx(1) for r in sums)
    done = out.where("matches_left = 0").where("expected_points <> current_points")
    assert done.isEmpty()


def test_finished_season_is_as_its_table(spark):
    # Made-up league whose meetings are all played, without a goal.
    matches = spark.createDataFrame([(1, "L", "2020", 1, "B", "A", 0, 0), (2, "L", "2020", 2, "A", "B", 0, 0)], MATCHES)
    rows = SM.simulate_seasons(matches, spark.createDataFrame([], RULES)).orderBy("team").collect()
    assert [(r["team"], r["expected_points"], r["p_champion"], r["p_relegation"]) for r in rows] == [("A", 2, 1, 0), ("B", 2, 0, 0)]


def test_league_seasons_are_not_turned_into_objects_by_the_batch(spark, odd_dir):
    plan = SM.season_simulation_job(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan and "MapInPandas" not in plan
