"""Descriptive analytics over clean matches and league tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguecast.functions.columns import pearson
from leaguecast.operators.ordered import exact_quantiles
from leaguecast.plans import features as FE
from leaguecast.plans import results as R
from leaguecast.plans import standings as S
from leaguecast.sources import tables

KEY = ["league", "season"]
KEY_POSITIONS = (1, 4, 17, 18, 20)
FINAL_MEASURES = ("points", "won", "drawn", "lost", "goals_for", "goals_against", "goal_difference")
TITLE_RACE_TOP = 5
APPEARANCE_TOP = 10


def _goal_measures(results: DataFrame) -> DataFrame:
    """(measure, value) for home, away and total goals of every clean match."""
    items = F.array(
        F.struct(F.lit("home_goals").alias("measure"), F.col("home_goals").alias("value")),
        F.struct(F.lit("away_goals").alias("measure"), F.col("away_goals").alias("value")),
        F.struct(F.lit("total_goals").alias("measure"), (F.col("home_goals") + F.col("away_goals")).alias("value")),
    )
    return results.select(F.inline(items))


def describe_goals(results: DataFrame) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of home, away and total goals."""
    long = _goal_measures(results)
    moments = long.groupBy("measure").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").cast("int").alias("min"), F.max("value").cast("int").alias("max"))
    q = exact_quantiles(long, ["measure"], "value", {"q25": 0.25, "median": 0.5, "q75": 0.75}).drop("n")
    return moments.join(q, "measure").select("measure", "count", "mean", "std", "min", "q25", "median", "q75", "max")


def outcome_shares(results: DataFrame) -> DataFrame:
    """Home wins, draws and away wins per league-season, with their percentage."""
    per = results.groupBy(*KEY, "outcome").agg(F.count(F.lit(1)).alias("matches"))
    total = F.sum("matches").over(Window.partitionBy(*KEY))
    return per.select(*KEY, "outcome", "matches", (100.0 * F.col("matches") / total).alias("pct"))


def goal_histograms(results: DataFrame) -> DataFrame:
    """Matches per goal count for home, away and total goals; every count its own bin."""
    long = _goal_measures(results).select(
        F.regexp_replace("measure", "_goals", "").alias("side"), F.col("value").cast("int").alias("goals"))
    return long.groupBy("side", "goals").agg(F.count(F.lit(1)).alias("matches"))


def _final_rows(standings: DataFrame) -> DataFrame:
    """Standings rows at each league-season's last round."""
    last = standings.withColumn("_last", F.max("gameweek").over(Window.partitionBy(*KEY)))
    return last.filter(F.col("gameweek") == F.col("_last")).drop("_last")


def title_race(standings: DataFrame, top: int = TITLE_RACE_TOP) -> DataFrame:
    """Round-by-round points and position of the teams that finished in the top five."""
    final = _final_rows(standings).filter(F.col("position") <= top).select(
        *KEY, "team", F.col("position").alias("final_position"))
    return standings.join(final, [*KEY, "team"]).select(
        *KEY, "team", "gameweek", "points", "position", "final_position")


def standings_correlation(standings: DataFrame) -> DataFrame:
    """Pearson matrix of the final-table measures across all league-seasons (49 rows)."""
    final = _final_rows(standings)
    pairs = [(a, b) for a in FINAL_MEASURES for b in FINAL_MEASURES]
    wide = final.agg(*[pearson(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}__{b}")
                       for a, b in pairs])
    items = F.array(*[F.struct(F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b"),
                               F.col(f"{a}__{b}").alias("r")) for a, b in pairs])
    return wide.select(F.inline(items))


def goals_by_season(results: DataFrame) -> DataFrame:
    """Average home, away and total goals per match for each league-season."""
    return results.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("home_goals").alias("mean_home_goals"),
        F.avg("away_goals").alias("mean_away_goals"),
        F.avg(F.col("home_goals") + F.col("away_goals")).alias("mean_total_goals"),
    )


def points_by_position(targets: DataFrame, positions=KEY_POSITIONS) -> DataFrame:
    """Final points needed for key positions: count, mean, min and max over league-seasons."""
    rows = targets.filter(F.col("target_final_points").isNotNull()
                          & F.col("target_final_position").isin(list(positions)))
    return rows.groupBy(F.col("target_final_position").alias("position")).agg(
        F.count(F.lit(1)).alias("seasons"),
        F.avg("target_final_points").alias("mean_points"),
        F.min("target_final_points").cast("int").alias("min_points"),
        F.max("target_final_points").cast("int").alias("max_points"),
    )


def team_appearances(team_matches: DataFrame, top: int = APPEARANCE_TOP) -> DataFrame:
    """Matches per team over all seasons, with the most and least frequent teams of each league."""
    per = team_matches.groupBy("league", "team").agg(F.count(F.lit(1)).alias("matches"))
    w = Window.partitionBy("league")
    most = per.withColumn("place", F.row_number().over(w.orderBy(F.desc("matches"), F.asc("team"))))
    least = per.withColumn("place", F.row_number().over(w.orderBy(F.asc("matches"), F.asc("team"))))
    cols = ["league", "kind", F.col("place").cast("int").alias("place"), "team", "matches"]
    return (most.filter(F.col("place") <= top).withColumn("kind", F.lit("most")).select(*cols)
            .unionByName(least.filter(F.col("place") <= top).withColumn("kind", F.lit("least")).select(*cols)))


def season_overview(results: DataFrame, standings: DataFrame, match_stats: DataFrame) -> DataFrame:
    """Matches, home teams, latest round, standings rows and stats rows per league-season."""
    m = results.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("matches"), F.count_distinct("home_team").alias("home_teams"),
        F.max("gameweek").alias("latest_round"))
    s = standings.groupBy(*KEY).agg(F.count(F.lit(1)).alias("standings_rows"))
    st = match_stats.groupBy(*KEY).agg(F.count(F.lit(1)).alias("stats_rows"))
    return (m.join(s, KEY, "left").join(st, KEY, "left")
            .select(*KEY, "matches", "home_teams", "latest_round",
                    F.coalesce("standings_rows", F.lit(0)).alias("standings_rows"),
                    F.coalesce("stats_rows", F.lit(0)).alias("stats_rows")))


# ---------------------------------------------------------------- jobs

def describe_goals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_goals(R.clean_results_job(spark, data_dir))


def outcome_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcome_shares(R.clean_results_job(spark, data_dir))


def goal_histograms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return goal_histograms(R.clean_results_job(spark, data_dir))


def title_race_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_race(S.build_standings_job(spark, data_dir))


def standings_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings_correlation(S.build_standings_job(spark, data_dir))


def goals_by_season_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return goals_by_season(R.clean_results_job(spark, data_dir))


def points_by_position_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return points_by_position(FE.final_targets_job(spark, data_dir))


def team_appearances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_appearances(R.team_matches_job(spark, data_dir))


def season_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    comps = tables.competitions(spark, data_dir)
    results = R.clean_results_job(spark, data_dir)
    standings = S.build_standings(R.team_matches(results, comps))
    return season_overview(results, standings, tables.match_stats(spark, data_dir))


# ---------------------------------------------------------------- DuckDB statements

_CLEAN = f"clean AS ({R.CLEAN_RESULTS_SQL})"
_GOAL_LONG = """g AS (
  SELECT 'home_goals' AS measure, home_goals AS value FROM clean
  UNION ALL SELECT 'away_goals', away_goals FROM clean
  UNION ALL SELECT 'total_goals', home_goals + away_goals FROM clean)"""

DESCRIBE_GOALS_SQL = f"""
WITH {_CLEAN}, {_GOAL_LONG}
SELECT measure, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       CAST(min(value) AS INTEGER) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q75, CAST(max(value) AS INTEGER) AS max
FROM g GROUP BY measure
"""

OUTCOME_SHARES_SQL = f"""
WITH {_CLEAN},
p AS (SELECT league, season, outcome, count(*) AS matches FROM clean GROUP BY ALL)
SELECT league, season, outcome, matches, 100.0 * matches / sum(matches) OVER (PARTITION BY league, season) AS pct
FROM p
"""

GOAL_HISTOGRAMS_SQL = f"""
WITH {_CLEAN}, {_GOAL_LONG}
SELECT replace(measure, '_goals', '') AS side, CAST(value AS INTEGER) AS goals, count(*) AS matches
FROM g GROUP BY ALL
"""

_FINAL = f"""standings AS ({S.STANDINGS_SQL}),
final AS (SELECT * FROM standings QUALIFY gameweek = max(gameweek) OVER (PARTITION BY league, season))"""

TITLE_RACE_SQL = f"""
WITH {_FINAL}
SELECT s.league, s.season, s.team, s.gameweek, s.points, s.position, f.position AS final_position
FROM standings s JOIN final f USING (league, season, team)
WHERE f.position <= 5
"""

STANDINGS_CORRELATION_SQL = f"""
WITH {_FINAL},
m AS (
  SELECT ROW_NUMBER() OVER () AS rid, * FROM final
),
l AS (
  UNPIVOT (SELECT rid, CAST(points AS DOUBLE) AS points, CAST(won AS DOUBLE) AS won, CAST(drawn AS DOUBLE) AS drawn,
                  CAST(lost AS DOUBLE) AS lost, CAST(goals_for AS DOUBLE) AS goals_for,
                  CAST(goals_against AS DOUBLE) AS goals_against, CAST(goal_difference AS DOUBLE) AS goal_difference
           FROM m)
  ON points, won, drawn, lost, goals_for, goals_against, goal_difference INTO NAME measure VALUE v
)
SELECT a.measure AS measure_a, b.measure AS measure_b,
       CASE WHEN var_pop(a.v) > 0 AND var_pop(b.v) > 0 THEN corr(a.v, b.v) END AS r
FROM l a JOIN l b USING (rid)
GROUP BY a.measure, b.measure
"""

GOALS_BY_SEASON_SQL = f"""
WITH {_CLEAN}
SELECT league, season, count(*) AS matches, avg(home_goals) AS mean_home_goals, avg(away_goals) AS mean_away_goals,
       avg(home_goals + away_goals) AS mean_total_goals
FROM clean GROUP BY league, season
"""

POINTS_BY_POSITION_SQL = f"""
WITH t AS ({FE.FINAL_TARGETS_SQL})
SELECT target_final_position AS position, count(*) AS seasons, avg(target_final_points) AS mean_points,
       CAST(min(target_final_points) AS INTEGER) AS min_points, CAST(max(target_final_points) AS INTEGER) AS max_points
FROM t WHERE target_final_points IS NOT NULL AND target_final_position IN (1, 4, 17, 18, 20)
GROUP BY target_final_position
"""

TEAM_APPEARANCES_SQL = f"""
WITH tm AS ({R.TEAM_MATCHES_SQL}),
p AS (SELECT league, team, count(*) AS matches FROM tm GROUP BY league, team),
m AS (SELECT league, 'most' AS kind,
             CAST(row_number() OVER (PARTITION BY league ORDER BY matches DESC, team ASC) AS INTEGER) AS place,
             team, matches FROM p),
l AS (SELECT league, 'least' AS kind,
             CAST(row_number() OVER (PARTITION BY league ORDER BY matches ASC, team ASC) AS INTEGER) AS place,
             team, matches FROM p)
SELECT * FROM m WHERE place <= 10 UNION ALL SELECT * FROM l WHERE place <= 10
"""

SEASON_OVERVIEW_SQL = f"""
WITH {_CLEAN},
standings AS ({S.STANDINGS_SQL}),
m AS (SELECT league, season, count(*) AS matches, count(DISTINCT home_team) AS home_teams,
             max(gameweek) AS latest_round FROM clean GROUP BY ALL),
s AS (SELECT league, season, count(*) AS standings_rows FROM standings GROUP BY ALL),
st AS (SELECT league, season, count(*) AS stats_rows FROM match_stats GROUP BY ALL)
SELECT m.league, m.season, m.matches, m.home_teams, m.latest_round, coalesce(s.standings_rows, 0) AS standings_rows,
       coalesce(st.stats_rows, 0) AS stats_rows
FROM m LEFT JOIN s USING (league, season) LEFT JOIN st USING (league, season)
"""
