"""Rule-based validation of stored matches, league tables and features.

Every rule set is one grouped aggregate whose counters are then unpivoted
into a report with one row per rule, so a full table is scanned once per
report however many rules it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguecast.functions.columns import goal_outcome, nan_to_null
from leaguecast.plans import features as FE
from leaguecast.plans import results as R
from leaguecast.plans import standings as S
from leaguecast.sources import tables

KEY = ["league", "season"]
REQUIRED_RESULT_COLUMNS = ("match_id", "gameweek", "home_team", "away_team", "home_goals", "away_goals", "result")
NOT_NULL_RESULT_COLUMNS = ("match_id", "gameweek", "home_team", "away_team")
MAX_SEASON_POINTS = 114
NULL_SHARE_LIMIT = 0.2
LABEL_COVERAGE_MIN = 0.9
HIGH_SCORE = 10


def _unpivot(df: DataFrame, keys: list[str], rules: list[tuple[str, str | None, Column]]) -> DataFrame:
    """One row per (keys, rule) from a wide row of rule counters."""
    items = F.array(*[
        F.struct(F.lit(check).alias("check"), F.lit(col).cast("string").alias("column"),
                 value.cast("long").alias("observed"))
        for check, col, value in rules
    ])
    return df.select(*keys, F.inline(items)).withColumn("success", F.col("observed") == 0)


def validate_results(match_results: DataFrame, competitions: DataFrame) -> DataFrame:
    """Fifteen rules per league-season on stored match records, repeats included.

    A required column missing from the table fails its existence rule and the
    rules that need it are left out.
    """
    present = set(match_results.columns)
    df = R.with_rules(match_results, competitions)
    aggs: list[tuple[str, str | None, Column]] = []
    for c in REQUIRED_RESULT_COLUMNS:
        aggs.append(("column_exists", c, F.lit(0 if c in present else 1)))
    for c in NOT_NULL_RESULT_COLUMNS:
        if c in present:
            aggs.append(("not_null", c, F.count_if(F.col(c).isNull())))
    if "gameweek" in present:
        g = F.col("gameweek")
        aggs.append(("round_in_range", "gameweek", F.count_if((g < 1) | (g > F.col("n_rounds")))))
    for c in ("home_goals", "away_goals"):
        if c in present:
            aggs.append(("non_negative", c, F.count_if(F.col(c) < 0)))
    if "match_id" in present:
        aggs.append(("unique", "match_id", F.count(F.lit(1)) - F.count_distinct("match_id")))
    wide = df.groupBy(*KEY).agg(*[v.alias(f"_r{i}") for i, (_, _, v) in enumerate(aggs)])
    return _unpivot(wide, KEY, [(c, col, F.col(f"_r{i}")) for i, (c, col, _) in enumerate(aggs)])


def match_logic(match_results: DataFrame, competitions: DataFrame) -> DataFrame:
    """Counts of impossible or suspicious match records per league-season."""
    df = R.with_rules(match_results, competitions)
    hg, ag, g = F.col("home_goals"), F.col("away_goals"), F.col("gameweek")
    implied = goal_outcome(hg, ag, "H", "D", "A")
    out = df.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("home_team").isNotNull() & F.col("away_team").isNotNull()
                   & (F.col("home_team") == F.col("away_team"))).alias("self_matches"),
        F.count_if((hg < 0) | (ag < 0)).alias("negative_scores"),
        F.count_if(hg.isNull() | ag.isNull() | ~F.col("result").eqNullSafe(implied)).alias("contradictions"),
        F.count_if(g.isNull() | (g < 1) | (g > F.col("n_rounds"))).alias("invalid_rounds"),
        F.count_if((hg > HIGH_SCORE) | (ag > HIGH_SCORE)).alias("high_scores"),
    )
    return out.withColumn("passed", (F.col("self_matches") == 0) & (F.col("negative_scores") == 0)
                          & (F.col("contradictions") == 0) & (F.col("invalid_rounds") == 0))


def validate_standings(standings: DataFrame, competitions: DataFrame) -> DataFrame:
    """Team counts, points, played and goal identities, and positions per league-season;
    every bad round is counted."""
    df = R.with_rules(standings, competitions)
    per_round = df.groupBy(*KEY, "gameweek").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("team").alias("_teams"),
        F.min("position").alias("_minp"),
        F.max("position").alias("_maxp"),
        F.count_distinct("position").alias("_dp"),
        F.first("n_teams").alias("n_teams"),
        F.count_if(F.col("points") != F.col("win_points") * F.col("won") + F.col("draw_points") * F.col("drawn")
                   + F.col("loss_points") * F.col("lost")).alias("_pts"),
        F.count_if(F.col("played") != F.col("won") + F.col("drawn") + F.col("lost")).alias("_played"),
        F.count_if(F.col("goal_difference") != F.col("goals_for") - F.col("goals_against")).alias("_gd"),
    )
    dense = (F.col("_minp") == 1) & (F.col("_maxp") == F.col("_rows")) & (F.col("_dp") == F.col("_rows"))
    wide = per_round.groupBy(*KEY).agg(
        F.count_if(F.col("_teams") != F.col("n_teams")).alias("teams_per_round"),
        F.sum("_pts").alias("points_identity"),
        F.sum("_played").alias("played_identity"),
        F.sum("_gd").alias("goal_difference_identity"),
        F.count_if(F.col("_minp") != 1).alias("min_position"),
        F.count_if(F.col("_maxp") != F.col("n_teams")).alias("max_position"),
        F.count_if(~dense).alias("positions_dense"),
    )
    checks = ["teams_per_round", "points_identity", "played_identity", "goal_difference_identity",
              "min_position", "max_position", "positions_dense"]
    return _unpivot(wide, KEY, [(c, None, F.col(c)) for c in checks]).drop("column")


def validate_features(rows: DataFrame, competitions: DataFrame) -> DataFrame:
    """Whole-table rules on team-round features joined with their final targets."""
    df = R.with_rules(rows, competitions)
    n = F.count(F.lit(1))
    g = F.col("gameweek")
    wide = df.agg(
        (F.count_if(F.col("current_points").isNull()) / n).alias("ns_cp"),
        (F.count_if(F.col("target_final_points").isNull()) / n).alias("ns_t"),
        (F.count_if(nan_to_null("points_per_game").isNull()) / n).alias("ns_ppg"),
        F.max("current_points").cast("double").alias("maxp"),
        F.count_if((g < 1) | (g > F.col("n_rounds"))).cast("double").alias("rr"),
        (F.count(F.col("target_final_points")) / n).alias("cov"),
        (n - F.count_distinct("league", "season", "team", "gameweek")).cast("double").alias("dup"),
    )
    def rule(check, column, observed, success):
        return F.struct(F.lit(check).alias("check"), F.lit(column).cast("string").alias("column"),
                        observed.cast("double").alias("observed"), success.alias("success"))

    items = F.array(
        rule("null_share", "current_points", F.col("ns_cp"), F.col("ns_cp") < NULL_SHARE_LIMIT),
        rule("null_share", "target_final_points", F.col("ns_t"), F.col("ns_t") < NULL_SHARE_LIMIT),
        rule("null_share", "points_per_game", F.col("ns_ppg"), F.col("ns_ppg") < NULL_SHARE_LIMIT),
        rule("max_points_in_range", "current_points", F.col("maxp"),
             (F.col("maxp") >= 0) & (F.col("maxp") <= MAX_SEASON_POINTS)),
        rule("round_in_range", "gameweek", F.col("rr"), F.col("rr") == 0),
        rule("label_coverage", "target_final_points", F.col("cov"), F.col("cov") > LABEL_COVERAGE_MIN),
        rule("duplicate_keys", None, F.col("dup"), F.col("dup") == 0),
    )
    return wide.select(F.inline(items))


def team_coverage(match_results: DataFrame, match_stats: DataFrame) -> DataFrame:
    """Team names in results but never in the stats of the same league-season, and the reverse."""
    def names(df):
        return (df.select(*KEY, F.explode(F.array("home_team", "away_team")).alias("team"))
                .filter(F.col("team").isNotNull()).distinct())

    res, st = names(match_results), names(match_stats)
    keys = [*KEY, "team"]
    return (res.join(st, keys, "left_anti").withColumn("direction", F.lit("results_only"))
            .unionByName(st.join(res, keys, "left_anti").withColumn("direction", F.lit("stats_only"))))


def round_completeness(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """Rounds whose number of clean matches differs from a full round (a warning)."""
    per = results.groupBy(*KEY, "gameweek").agg(F.count(F.lit(1)).alias("matches"))
    ruled = R.with_rules(per, competitions).withColumn("expected", (F.col("n_teams") / 2).cast("int"))
    return ruled.filter(F.col("matches") != F.col("expected")).select(*KEY, "gameweek", "matches", "expected")


def points_reconciliation(results: DataFrame, standings: DataFrame, competitions: DataFrame) -> DataFrame:
    """Teams whose points from the recorded result text disagree with the final table."""
    ruled = R.with_rules(results, competitions)
    rr = F.col("recorded_result")
    win, draw, loss = F.col("win_points"), F.col("draw_points"), F.col("loss_points")
    sides = F.array(
        F.struct(F.col("home_team").alias("team"),
                 F.when(rr == "H", win).when(rr == "A", loss).when(rr == "D", draw).alias("p")),
        F.struct(F.col("away_team").alias("team"),
                 F.when(rr == "A", win).when(rr == "H", loss).when(rr == "D", draw).alias("p")),
    )
    from_result = ruled.select(*KEY, F.inline(sides)).groupBy(*KEY, "team").agg(
        F.coalesce(F.sum("p"), F.lit(0)).cast("long").alias("points_from_result"))
    last = standings.groupBy(*KEY).agg(F.max("gameweek").alias("gameweek"))
    final = standings.join(last, [*KEY, "gameweek"], "left_semi").select(
        *KEY, "team", F.col("points").alias("standings_points"))
    joined = from_result.join(final, [*KEY, "team"])
    return joined.filter(F.col("points_from_result") != F.col("standings_points"))


def stats_coverage(results: DataFrame, match_stats: DataFrame) -> DataFrame:
    """Clean matches with no statistics row (a warning)."""
    return results.join(match_stats.select("match_id"), "match_id", "left_anti").select(
        "match_id", "league", "season", "gameweek")


def stat_catalog(match_stats: DataFrame) -> DataFrame:
    """Each home_/away_ column: side, statistic name, null share and a mostly-empty flag."""
    cols = [c for c in match_stats.columns if (c.startswith("home_") or c.startswith("away_"))
            and c not in ("home_team", "away_team")]
    n = F.count(F.lit(1))
    wide = match_stats.agg(*[(F.count_if(nan_to_null(c).isNull()) / n).alias(c) for c in cols])
    items = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(c.split("_", 1)[0]).alias("side"),
                 F.lit(c.split("_", 1)[1]).alias("stat"), F.col(c).cast("double").alias("null_share"))
        for c in cols
    ])
    return wide.select(F.inline(items)).withColumn("over_half_null", F.col("null_share") > 0.5)


def validation_summary(results_rules: DataFrame, standings_rules: DataFrame, logic: DataFrame) -> DataFrame:
    """Pass rates and error and warning totals per dataset and league-season."""
    err = F.lit("error")
    rows = (results_rules.select(F.lit("results").alias("dataset"), *KEY, "success", err.alias("severity"))
            .unionByName(standings_rules.select(F.lit("standings").alias("dataset"), *KEY, "success",
                                                err.alias("severity")))
            .unionByName(logic.select(F.lit("match_logic").alias("dataset"), *KEY,
                                      (F.col("high_scores") == 0).alias("success"),
                                      F.lit("warning").alias("severity"))))
    out = rows.groupBy("dataset", *KEY).agg(
        F.count(F.lit(1)).alias("rules"),
        F.count_if("success").alias("passed"),
        F.count_if(~F.col("success") & (F.col("severity") == "error")).alias("errors"),
        F.count_if(~F.col("success") & (F.col("severity") == "warning")).alias("warnings"),
    )
    return out.select("dataset", *KEY, "rules", "passed", (F.col("passed") / F.col("rules")).alias("pass_rate"),
                      "errors", "warnings")


def write_validation_report(summary: DataFrame, path: str) -> None:
    """Save the summary as JSON: a record for each dataset and league-season, and the totals beside them."""
    summary.write.json(f"{path}/datasets")
    totals = summary.agg(
        F.avg("pass_rate").alias("mean_pass_rate"),
        F.sum("errors").alias("total_errors"),
        F.sum("warnings").alias("total_warnings"),
    )
    totals.write.json(f"{path}/totals")


# ---------------------------------------------------------------- jobs

def validate_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = spark.read.parquet(tables.table_path(data_dir, "match_results"))
    return validate_results(raw, tables.competitions(spark, data_dir))


def match_logic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_logic(tables.match_results(spark, data_dir), tables.competitions(spark, data_dir))


def validate_standings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, standings, comps = S.standings_from_tables(spark, data_dir)
    return validate_standings(standings, comps)


def validate_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, standings, comps = S.standings_from_tables(spark, data_dir)
    rows = standings.select(*FE.ROW_KEY, *FE.cumulative_columns()).join(
        FE.final_targets(standings, comps), ["league", "season", "team"], "left")
    return validate_features(rows, comps)


def team_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_coverage(tables.match_results(spark, data_dir), tables.match_stats(spark, data_dir))


def round_completeness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return round_completeness(R.clean_results_job(spark, data_dir), tables.competitions(spark, data_dir))


def points_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    comps = tables.competitions(spark, data_dir)
    results = R.clean_results_job(spark, data_dir)
    standings = S.build_standings(R.team_matches(results, comps), S.partitions_for(tables.match_results(spark, data_dir)))
    return points_reconciliation(results, standings, comps)


def stats_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats_coverage(R.clean_results_job(spark, data_dir), tables.match_stats(spark, data_dir))


def stat_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stat_catalog(tables.read_stored_columns(spark, data_dir, "match_stats"))


def validation_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation_summary(validate_results_job(spark, data_dir), validate_standings_job(spark, data_dir),
                              match_logic_job(spark, data_dir))


# ---------------------------------------------------------------- DuckDB statements

_RULED_RESULTS = """
mr AS (SELECT m.*, coalesce(c.n_rounds, 38) AS n_rounds FROM match_results m LEFT JOIN competitions c USING (league))"""

VALIDATE_RESULTS_SQL = f"""
WITH {_RULED_RESULTS},
a AS (
  SELECT league, season,
         count(*) FILTER (WHERE match_id IS NULL) AS nn_id, count(*) FILTER (WHERE gameweek IS NULL) AS nn_gw,
         count(*) FILTER (WHERE home_team IS NULL) AS nn_h, count(*) FILTER (WHERE away_team IS NULL) AS nn_a,
         count(*) FILTER (WHERE gameweek < 1 OR gameweek > n_rounds) AS rr,
         count(*) FILTER (WHERE home_goals < 0) AS ng_h, count(*) FILTER (WHERE away_goals < 0) AS ng_a,
         count(*) - count(DISTINCT match_id) AS dup
  FROM mr GROUP BY league, season
),
r AS (
""" + "\n  UNION ALL\n".join(
    [f"  SELECT league, season, 'column_exists' AS check, '{c}' AS column, 0 AS observed FROM a"
     for c in REQUIRED_RESULT_COLUMNS]
    + [f"  SELECT league, season, 'not_null', '{c}', {v} FROM a"
       for c, v in (("match_id", "nn_id"), ("gameweek", "nn_gw"), ("home_team", "nn_h"), ("away_team", "nn_a"))]
    + ["  SELECT league, season, 'round_in_range', 'gameweek', rr FROM a",
       "  SELECT league, season, 'non_negative', 'home_goals', ng_h FROM a",
       "  SELECT league, season, 'non_negative', 'away_goals', ng_a FROM a",
       "  SELECT league, season, 'unique', 'match_id', dup FROM a"]
) + """
)
SELECT league, season, "check", "column", CAST(observed AS BIGINT) AS observed, observed = 0 AS success FROM r
"""

MATCH_LOGIC_SQL = f"""
WITH {_RULED_RESULTS},
a AS (
  SELECT league, season, count(*) AS rows,
         count(*) FILTER (WHERE home_team IS NOT NULL AND away_team IS NOT NULL AND home_team = away_team)
           AS self_matches,
         count(*) FILTER (WHERE home_goals < 0 OR away_goals < 0) AS negative_scores,
         count(*) FILTER (WHERE home_goals IS NULL OR away_goals IS NULL OR result IS DISTINCT FROM
           (CASE WHEN home_goals > away_goals THEN 'H' WHEN home_goals = away_goals THEN 'D' ELSE 'A' END))
           AS contradictions,
         count(*) FILTER (WHERE gameweek IS NULL OR gameweek < 1 OR gameweek > n_rounds) AS invalid_rounds,
         count(*) FILTER (WHERE home_goals > 10 OR away_goals > 10) AS high_scores
  FROM mr GROUP BY league, season
)
SELECT *, self_matches = 0 AND negative_scores = 0 AND contradictions = 0 AND invalid_rounds = 0 AS passed FROM a
"""

VALIDATE_STANDINGS_SQL = f"""
WITH standings AS ({S.STANDINGS_SQL}),
s AS (SELECT s.*, coalesce(c.n_teams, 20) AS n_teams, coalesce(c.win_points, 3) AS wp,
             coalesce(c.draw_points, 1) AS dp, coalesce(c.loss_points, 0) AS lp
      FROM standings s LEFT JOIN competitions c USING (league)),
pr AS (
  SELECT league, season, gameweek, any_value(n_teams) AS n_teams, count(*) AS nrows,
         count(DISTINCT team) AS teams, min(position) AS minp, max(position) AS maxp,
         count(DISTINCT position) AS dpos,
         count(*) FILTER (WHERE points <> wp * won + dp * drawn + lp * lost) AS pts,
         count(*) FILTER (WHERE played <> won + drawn + lost) AS pl,
         count(*) FILTER (WHERE goal_difference <> goals_for - goals_against) AS gd
  FROM s GROUP BY league, season, gameweek
),
a AS (
  SELECT league, season,
         count(*) FILTER (WHERE teams <> n_teams) AS teams_per_round, sum(pts) AS points_identity,
         sum(pl) AS played_identity, sum(gd) AS goal_difference_identity,
         count(*) FILTER (WHERE minp <> 1) AS min_position, count(*) FILTER (WHERE maxp <> n_teams) AS max_position,
         count(*) FILTER (WHERE NOT (minp = 1 AND maxp = nrows AND dpos = nrows)) AS positions_dense
  FROM pr GROUP BY league, season
),
u AS (UNPIVOT a ON teams_per_round, points_identity, played_identity, goal_difference_identity, min_position,
      max_position, positions_dense INTO NAME "check" VALUE observed)
SELECT league, season, "check", CAST(observed AS BIGINT) AS observed, observed = 0 AS success FROM u
"""

VALIDATE_FEATURES_SQL = f"""
WITH cr AS ({FE.CUMULATIVE_RATES_SQL}),
t AS ({FE.FINAL_TARGETS_SQL}),
r AS (SELECT cr.*, t.target_final_points, coalesce(c.n_rounds, 38) AS n_rounds
      FROM cr LEFT JOIN t USING (league, season, team) LEFT JOIN competitions c USING (league)),
a AS (
  SELECT count(*) FILTER (WHERE current_points IS NULL) / count(*) AS ns_cp,
         count(*) FILTER (WHERE target_final_points IS NULL) / count(*) AS ns_t,
         count(*) FILTER (WHERE points_per_game IS NULL OR isnan(points_per_game)) / count(*) AS ns_ppg,
         CAST(max(current_points) AS DOUBLE) AS maxp,
         CAST(count(*) FILTER (WHERE gameweek < 1 OR gameweek > n_rounds) AS DOUBLE) AS rr,
         count(target_final_points) / count(*) AS cov,
         CAST(count(*) - count(DISTINCT (league, season, team, gameweek)) AS DOUBLE) AS dup
  FROM r
)
SELECT 'null_share' AS "check", 'current_points' AS "column", ns_cp AS observed, ns_cp < 0.2 AS success FROM a
UNION ALL SELECT 'null_share', 'target_final_points', ns_t, ns_t < 0.2 FROM a
UNION ALL SELECT 'null_share', 'points_per_game', ns_ppg, ns_ppg < 0.2 FROM a
UNION ALL SELECT 'max_points_in_range', 'current_points', maxp, maxp >= 0 AND maxp <= 114 FROM a
UNION ALL SELECT 'round_in_range', 'gameweek', rr, rr = 0 FROM a
UNION ALL SELECT 'label_coverage', 'target_final_points', cov, cov > 0.9 FROM a
UNION ALL SELECT 'duplicate_keys', NULL, dup, dup = 0 FROM a
"""

TEAM_COVERAGE_SQL = """
WITH r AS (SELECT DISTINCT league, season, team FROM (
             SELECT league, season, home_team AS team FROM match_results UNION ALL
             SELECT league, season, away_team FROM match_results) WHERE team IS NOT NULL),
s AS (SELECT DISTINCT league, season, team FROM (
             SELECT league, season, home_team AS team FROM match_stats UNION ALL
             SELECT league, season, away_team FROM match_stats) WHERE team IS NOT NULL)
SELECT league, season, team, 'results_only' AS direction FROM (SELECT * FROM r EXCEPT SELECT * FROM s)
UNION ALL
SELECT league, season, team, 'stats_only' FROM (SELECT * FROM s EXCEPT SELECT * FROM r)
"""

ROUND_COMPLETENESS_SQL = f"""
WITH clean AS ({R.CLEAN_RESULTS_SQL}),
m AS (SELECT league, season, gameweek, count(*) AS matches FROM clean GROUP BY ALL)
SELECT m.league, m.season, m.gameweek, m.matches, CAST(coalesce(c.n_teams, 20) / 2 AS INTEGER) AS expected
FROM m LEFT JOIN competitions c USING (league)
WHERE m.matches <> CAST(coalesce(c.n_teams, 20) / 2 AS INTEGER)
"""

POINTS_RECONCILIATION_SQL = f"""
WITH clean AS ({R.CLEAN_RESULTS_SQL}),
standings AS ({S.STANDINGS_SQL}),
c AS (SELECT r.*, coalesce(k.win_points, 3) AS wp, coalesce(k.draw_points, 1) AS dp,
             coalesce(k.loss_points, 0) AS lp FROM clean r LEFT JOIN competitions k USING (league)),
sides AS (
  SELECT league, season, home_team AS team,
         CASE recorded_result WHEN 'H' THEN wp WHEN 'A' THEN lp WHEN 'D' THEN dp END AS p FROM c
  UNION ALL
  SELECT league, season, away_team,
         CASE recorded_result WHEN 'A' THEN wp WHEN 'H' THEN lp WHEN 'D' THEN dp END FROM c
),
fr AS (SELECT league, season, team, CAST(coalesce(sum(p), 0) AS BIGINT) AS points_from_result
       FROM sides GROUP BY ALL),
fin AS (SELECT league, season, team, points AS standings_points FROM standings
        QUALIFY gameweek = max(gameweek) OVER (PARTITION BY league, season))
SELECT * FROM fr JOIN fin USING (league, season, team) WHERE points_from_result <> standings_points
"""

STATS_COVERAGE_SQL = f"""
WITH clean AS ({R.CLEAN_RESULTS_SQL})
SELECT match_id, league, season, gameweek FROM clean
WHERE match_id NOT IN (SELECT match_id FROM match_stats WHERE match_id IS NOT NULL)
"""

STAT_CATALOG_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, '{c.split("_", 1)[0]}' AS side, '{c.split("_", 1)[1]}' AS stat,
       count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) / count(*) AS null_share,
       count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) / count(*) > 0.5 AS over_half_null
FROM match_stats"""
    for c in tables.STAT_COLUMNS
)

VALIDATION_SUMMARY_SQL = f"""
WITH vr AS ({VALIDATE_RESULTS_SQL}),
vs AS ({VALIDATE_STANDINGS_SQL}),
ml AS ({MATCH_LOGIC_SQL}),
u AS (
  SELECT 'results' AS dataset, league, season, success, 'error' AS severity FROM vr
  UNION ALL SELECT 'standings', league, season, success, 'error' FROM vs
  UNION ALL SELECT 'match_logic', league, season, high_scores = 0, 'warning' FROM ml
)
SELECT dataset, league, season, count(*) AS rules, count(*) FILTER (WHERE success) AS passed,
       count(*) FILTER (WHERE success) / count(*) AS pass_rate,
       count(*) FILTER (WHERE NOT success AND severity = 'error') AS errors,
       count(*) FILTER (WHERE NOT success AND severity = 'warning') AS warnings
FROM u GROUP BY dataset, league, season
"""
