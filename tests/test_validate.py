import pytest
from pyspark.sql import functions as F

from conftest import duck
from helpers import assert_same
from leaguecast.plans import checks as C
from leaguecast.plans import validate as V
from leaguecast.sources import tables

CASES = [
    (V.validate_results_job, V.VALIDATE_RESULTS_SQL),
    (V.match_logic_job, V.MATCH_LOGIC_SQL),
    (V.validate_standings_job, V.VALIDATE_STANDINGS_SQL),
    (V.validate_features_job, V.VALIDATE_FEATURES_SQL),
    (V.team_coverage_job, V.TEAM_COVERAGE_SQL),
    (V.round_completeness_job, V.ROUND_COMPLETENESS_SQL),
    (V.points_reconciliation_job, V.POINTS_RECONCILIATION_SQL),
    (V.stats_coverage_job, V.STATS_COVERAGE_SQL),
    (V.stat_catalog_job, V.STAT_CATALOG_SQL),
    (V.validation_summary_job, V.VALIDATION_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_validation_matches_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_missing_column_fails_its_rule_and_skips_dependants(spark, odd_dir):
    from leaguecast.sources import tables

    raw = spark.read.parquet(tables.table_path(odd_dir, "match_results")).drop("home_goals")
    rows = V.validate_results(raw, tables.competitions(spark, odd_dir)).collect()
    exists = [r for r in rows if r["check"] == "column_exists" and r["column"] == "home_goals"]
    assert exists and all(r["observed"] == 1 and not r["success"] for r in exists)
    assert not [r for r in rows if r["check"] == "non_negative" and r["column"] == "home_goals"]


def test_every_match_rule_seen_failing_and_passing(spark):
    from pyspark.sql import functions as F

    # Invented records: one clean match and one carrying every fault at once.
    rows = [
        (1, "L1", "2020-2021", 1, "A", "B", 1, 0, "H"),
        (2, "L1", "2020-2021", 39, "C", "C", -1, 11, "h"),
        (3, "L2", "2020-2021", 1, "A", "B", 2, 2, "D"),
    ]
    df = spark.createDataFrame(rows, "match_id long, league string, season string, gameweek int, home_team string, "
                                     "away_team string, home_goals int, away_goals int, result string")
    comps = spark.createDataFrame([("L1", 20, 38), ("L2", 20, 38)], "league string, n_teams int, n_rounds int")
    comps = comps.select("*", *[F.lit(v).alias(k) for k, v in
                                {"win_points": 3, "draw_points": 1, "loss_points": 0,
                                 "top_zone": 4, "relegation_from": 18}.items()])
    got = {r["league"]: r for r in V.match_logic(df, comps).collect()}
    bad, good = got["L1"], got["L2"]
    for c in ("self_matches", "negative_scores", "contradictions", "invalid_rounds", "high_scores"):
        assert bad[c] == 1 and good[c] == 0, c
    assert not bad["passed"] and good["passed"]


def test_columns_added_to_the_stored_statistics_are_reported(spark, small_dir, tmp_path):
    path = str(tmp_path / "match_stats.parquet")
    stored = tables.match_stats(spark, small_dir)
    stored.write.parquet(path)
    stored.limit(5).withColumn("home_big_chances", F.lit(1.0)).write.mode("append").parquet(path)
    assert "home_big_chances" in {r.column_name for r in V.stat_catalog_job(spark, str(tmp_path)).collect()}
    assert "home_big_chances" in {r.column_name for r in C.feature_profile_job(spark, str(tmp_path)).collect()}
