import pytest

from conftest import duck
from helpers import assert_same, count_calls
from leaguecast.plans import checks as C
from leaguecast.plans import results as R
from leaguecast.plans import standings as S
from leaguecast.plans import suites as SU


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_weak_segments_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(SU.weak_segments_job(spark, d), duck(d), SU.WEAK_SEGMENTS_SQL)


def test_check_suites_cover_every_suite(spark, odd_dir):
    rows = SU.check_suites_job(spark, odd_dir).collect()
    assert {r.suite for r in rows} == set(SU.SUITES)
    dup = [r for r in rows if r.check == "duplicate_rows"]
    assert {r.subject for r in dup} == {"match_results", "match_stats", "forecast_log"}
    drift = [r for r in rows if r.check in ("feature_drift", "label_drift")]
    assert {r.subject for r in drift} == set(C.CUMULATIVE_FEATURES) | {"target_final_points"}
    for r in rows:
        if r.passed is not None and r.value is not None and r.check in ("duplicate_rows", "missing_rate"):
            assert r.passed == (r.value <= r.limit)
    # The odd tables carry planted faults, so some integrity check must fail.
    assert any(r.passed is False for r in rows if r.suite == "data_integrity")


def test_check_suites_leave_the_unmeasurable_open_and_name_every_league(spark, small_dir):
    rows = SU.check_suites_job(spark, small_dir).collect()
    assert all(r.passed is None for r in rows if r.value is None)
    leagues = {r.league for r in R.clean_results_job(spark, small_dir).select("league").distinct().collect()}
    for check in ("string_variants", "unseen_categories"):
        got = {r.subject: r for r in rows if r.check == check}
        assert set(got) == leagues and all(r.passed == (r.value == 0) for r in got.values())


def test_weak_segments_join_forecasts_and_features_once(spark):
    key = "league string, season string, team string, gameweek int"
    pairs = spark.createDataFrame([("m", "L", "2020", "A", g, 1.0 * g, 5.0) for g in range(20)], f"model_name string, {key}, predicted double, actual double")
    rates = spark.createDataFrame([("L", "2020", "A", g, g % 4) for g in range(20)], f"{key}, points int")
    found = SU.weak_segments(pairs, rates, ["points"])
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    # Errors are |5 - g|; rounds 3, 7, 11, 15 and 19 have 3 points.
    assert [(r["rows"], r["mae"]) for r in found.orderBy("place").limit(1).collect()] == [(5, 6.8)]


def test_check_suites_build_the_standings_once(spark, small_dir, monkeypatch):
    built = count_calls(monkeypatch, S, "build_standings")
    SU.check_suites_job(spark, small_dir)
    assert len(built) == 1
