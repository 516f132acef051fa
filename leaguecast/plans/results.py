"""Trusted match rows and the two-sided team view every downstream job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguecast.functions.columns import goal_outcome
from leaguecast.sources import tables

# Rules used when a league is missing from the competitions table.
DEFAULT_RULES = {
    "n_teams": 20, "n_rounds": 38, "win_points": 3, "draw_points": 1, "loss_points": 0,
    "top_zone": 4, "relegation_from": 18,
}

RESULT_COLUMNS = [
    "match_id", "league", "season", "gameweek", "kickoff", "home_team", "away_team",
    "home_goals", "away_goals", "outcome", "recorded_result", "ingested_at",
]


def clean_results(match_results: DataFrame) -> DataFrame:
    """One trusted row per ``match_id``.

    The earliest stored record wins, so later corrections never rewrite a
    stored match; records stored at the same instant keep the smallest home
    and then away goals (nulls last), then a fixed order on the remaining
    columns. A kept record with a null round, team or goal is left out.
    ``outcome`` is recomputed from the goals; the stored text is kept as
    ``recorded_result``.

    The ``row_number() == 1`` filter plans as a window group limit, so each
    map task already keeps only one record per match before the shuffle;
    repeated copies of one match never pile up in a single task.
    """
    order = Window.partitionBy("match_id").orderBy(
        F.col("ingested_at").asc_nulls_last(),
        F.col("home_goals").asc_nulls_last(),
        F.col("away_goals").asc_nulls_last(),
        F.col("gameweek").asc_nulls_last(),
        F.col("home_team").asc_nulls_last(),
        F.col("away_team").asc_nulls_last(),
        F.col("result").asc_nulls_last(),
        F.col("kickoff").asc_nulls_last(),
        F.col("league").asc_nulls_last(),
        F.col("season").asc_nulls_last(),
    )
    kept = (match_results.withColumn("_rn", F.row_number().over(order))
            .filter(F.col("_rn") == 1))
    return (
        kept.filter(
            F.col("gameweek").isNotNull() & F.col("home_team").isNotNull() & F.col("away_team").isNotNull()
            & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
        )
        .withColumn("outcome", goal_outcome(F.col("home_goals"), F.col("away_goals"), "H", "D", "A"))
        .withColumnRenamed("result", "recorded_result")
        .select(*RESULT_COLUMNS)
    )


def league_rules(competitions: DataFrame) -> DataFrame:
    """Per-league rule columns used by standings and features."""
    return competitions.select(
        "league", "n_teams", "n_rounds", "win_points", "draw_points", "loss_points",
        "top_zone", "relegation_from",
    )


def with_rules(df: DataFrame, competitions: DataFrame) -> DataFrame:
    """Attach each league's rules, falling back to the default 20-team rules.

    The competitions table has one row per league; the join leaves the choice
    of broadcast or sort-merge to adaptive execution, which checks its real size.
    """
    joined = df.join(league_rules(competitions), "league", "left")
    return joined.withColumns({k: F.coalesce(F.col(k), F.lit(v)) for k, v in DEFAULT_RULES.items()})


def team_matches(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """Two rows per clean match, one from each side, with outcome and league points.

    Outcome comes from the goals, never from the stored result text. A
    self-match still gives two rows.
    """
    sides = F.array(
        F.struct(F.lit("home").alias("venue"), F.col("home_team").alias("team"),
                 F.col("away_team").alias("opponent"), F.col("home_goals").alias("gf"),
                 F.col("away_goals").alias("ga")),
        F.struct(F.lit("away").alias("venue"), F.col("away_team").alias("team"),
                 F.col("home_team").alias("opponent"), F.col("away_goals").alias("gf"),
                 F.col("home_goals").alias("ga")),
    )
    both = (results.select("match_id", "league", "season", "gameweek", F.inline(sides))
            .withColumn("outcome", goal_outcome(F.col("gf"), F.col("ga"))))
    rules = league_rules(competitions).select("league", "win_points", "draw_points", "loss_points")
    scored = both.join(rules, "league", "left")
    points = (F.when(F.col("outcome") == "W", F.coalesce("win_points", F.lit(3)))
              .when(F.col("outcome") == "D", F.coalesce("draw_points", F.lit(1)))
              .otherwise(F.coalesce("loss_points", F.lit(0))))
    return scored.select(
        "match_id", "venue", "league", "season", "gameweek", "team", "opponent", "gf", "ga",
        "outcome", points.cast("int").alias("points"),
    )


def clean_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """clean_results over the stored match records of ``data_dir``."""
    return clean_results(tables.match_results(spark, data_dir))


def team_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """team_matches over the clean results of ``data_dir``."""
    return team_matches(clean_results_job(spark, data_dir), tables.competitions(spark, data_dir))


# DuckDB statement of what clean_results returns, used by the tests.
CLEAN_RESULTS_SQL = """
SELECT match_id, league, season, gameweek, kickoff, home_team, away_team, home_goals, away_goals,
       CASE WHEN home_goals > away_goals THEN 'H' WHEN home_goals = away_goals THEN 'D' ELSE 'A' END AS outcome,
       result AS recorded_result, ingested_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY match_id
      ORDER BY ingested_at ASC NULLS LAST, home_goals ASC NULLS LAST, away_goals ASC NULLS LAST,
               gameweek ASC NULLS LAST, home_team ASC NULLS LAST, away_team ASC NULLS LAST,
               result ASC NULLS LAST, kickoff ASC NULLS LAST, league ASC NULLS LAST, season ASC NULLS LAST) AS rn
  FROM match_results
) r
WHERE rn = 1 AND gameweek IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
  AND home_goals IS NOT NULL AND away_goals IS NOT NULL
"""

# League rules with the default 20-team fallback, as a DuckDB sub-query body.
RULES_SQL = """
SELECT league, n_teams, n_rounds, win_points, draw_points, loss_points, top_zone, relegation_from
FROM competitions
"""

# DuckDB statement of the two-sided team view.
TEAM_MATCHES_SQL = f"""
WITH clean AS ({CLEAN_RESULTS_SQL}),
sides AS (
  SELECT match_id, 'home' AS venue, league, season, gameweek, home_team AS team, away_team AS opponent,
         home_goals AS gf, away_goals AS ga FROM clean
  UNION ALL
  SELECT match_id, 'away' AS venue, league, season, gameweek, away_team AS team, home_team AS opponent,
         away_goals AS gf, home_goals AS ga FROM clean
)
SELECT s.match_id, s.venue, s.league, s.season, s.gameweek, s.team, s.opponent, s.gf, s.ga,
       CASE WHEN s.gf > s.ga THEN 'W' WHEN s.gf = s.ga THEN 'D' ELSE 'L' END AS outcome,
       CAST(CASE WHEN s.gf > s.ga THEN coalesce(c.win_points, 3)
                 WHEN s.gf = s.ga THEN coalesce(c.draw_points, 1)
                 ELSE coalesce(c.loss_points, 0) END AS INTEGER) AS points
FROM sides s LEFT JOIN competitions c USING (league)
"""
