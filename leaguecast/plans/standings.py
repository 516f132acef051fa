"""Round-by-round league tables for every league-season."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguecast.plans import results as R
from leaguecast.sources import tables

KEY = ["league", "season"]
TEAM_KEY = ["league", "season", "team"]

STANDINGS_COLUMNS = [
    "league", "season", "team", "gameweek", "played", "won", "drawn", "lost",
    "goals_for", "goals_against", "goal_difference", "points", "position",
]

MATCHES_PER_PARTITION = 50_000  # a task holds its league-seasons several times over, in sorts and aggregates

STANDINGS_SCHEMA = ", ".join(f"{c} {'string' if c in TEAM_KEY else 'int'}" for c in STANDINGS_COLUMNS)


def partitions_for(match_results: DataFrame) -> int:
    """Partitions for league-seasons that leave about ``MATCHES_PER_PARTITION`` stored matches in each.

    Counting a stored table reads only the row counts of its files.
    """
    cores = match_results.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(match_results.count() / MATCHES_PER_PARTITION))


def by_league_season(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-partition by (league, season).

    Every window and join of the standings and feature plans is keyed by a
    superset of (league, season), so one exchange here serves all of them:
    Spark reuses this partitioning instead of shuffling again per step. A
    league-season is bounded by its schedule (at most 24 teams), so no
    group can grow with the number of leagues. Without ``partitions`` Spark
    merges small ones by their compressed size, which suits small tables only.
    """
    return df.repartition(partitions, *KEY) if partitions else df.repartition(*KEY)


def round_totals(team_matches: DataFrame) -> DataFrame:
    """Per team and round: matches, results, goals and points of that round alone."""
    return team_matches.groupBy(*TEAM_KEY, "gameweek").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("outcome") == "W").alias("won"),
        F.count_if(F.col("outcome") == "D").alias("drawn"),
        F.count_if(F.col("outcome") == "L").alias("lost"),
        F.sum("gf").alias("goals_for"),
        F.sum("ga").alias("goals_against"),
        F.sum("points").alias("points"),
    )


def spine_rows(totals: DataFrame) -> DataFrame:
    """Per-round totals spread onto the spine: every round from a team's first
    match to its season's last round, with zero rows for rounds it sat out.

    The team's first played round also emits one zero row for every later
    round, so the spine needs no self-join: the whole plan stays one lineage
    on one (league, season) partitioning.
    """
    counts = ["played", "won", "drawn", "lost", "goals_for", "goals_against", "points"]
    marked = totals.withColumns({
        "_first": F.min("gameweek").over(Window.partitionBy(*TEAM_KEY)),
        "_last": F.max("gameweek").over(Window.partitionBy(*KEY)),
    })
    own = F.struct(F.col("gameweek").alias("_g"), F.lit(True).alias("_own"))
    spread = F.when(
        F.col("gameweek") == F.col("_first"),
        F.transform(F.sequence("_first", "_last"), lambda x: F.struct(x.alias("_g"), (x == F.col("gameweek")).alias("_own"))),
    ).otherwise(F.array(own))
    rows = marked.select(*TEAM_KEY, *counts, F.inline(spread))
    return rows.groupBy(*TEAM_KEY, F.col("_g").alias("gameweek")).agg(
        *[F.sum(F.when(F.col("_own"), F.col(c)).otherwise(0)).alias(c) for c in counts])


def build_standings(team_matches: DataFrame, partitions: int | None = None) -> DataFrame:
    """The league table after every round.

    Totals cover the team's matches with ``gameweek <= g``; a team can play
    twice in one round or sit one out. Positions number the teams of a round
    1..n by points, goal difference and goals for (all descending), then team
    name, and are never shared. Running sums make this linear in rounds.
    """
    rows = spine_rows(round_totals(by_league_season(team_matches, partitions)))
    running = Window.partitionBy(*TEAM_KEY).orderBy("gameweek").rowsBetween(Window.unboundedPreceding, 0)
    counts = ["played", "won", "drawn", "lost", "goals_for", "goals_against", "points"]
    cum = rows.select(
        *TEAM_KEY, "gameweek",
        *[F.sum(c).over(running).cast("int").alias(c) for c in counts],
    ).withColumn("goal_difference", (F.col("goals_for") - F.col("goals_against")).cast("int"))
    table_order = Window.partitionBy(*KEY, "gameweek").orderBy(
        F.desc("points"), F.desc("goal_difference"), F.desc("goals_for"), F.asc("team")
    )
    return cum.withColumn("position", F.row_number().over(table_order).cast("int")).select(*STANDINGS_COLUMNS)


def standings_from_tables(spark: SparkSession, data_dir: str):
    """(team_matches, standings, competitions) built from the stored tables."""
    comps = tables.competitions(spark, data_dir)
    stored = tables.match_results(spark, data_dir)
    tm = R.team_matches(R.clean_results(stored), comps)
    return tm, build_standings(tm, partitions_for(stored)), comps


def build_standings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """build_standings over the stored tables of ``data_dir``."""
    return standings_from_tables(spark, data_dir)[1]


def write_standings(standings: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store standings as Parquet partitioned by league and season.

    With dynamic partition overwrite only the league-seasons present in
    ``standings`` are replaced, so a refresh of touched seasons leaves the
    others as they were.
    """
    (standings.write.mode(mode)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("league", "season")
     .parquet(path))


# DuckDB statement of the standings: totals by a plain inequality join.
STANDINGS_SQL = f"""
WITH tm AS ({R.TEAM_MATCHES_SQL}),
per_round AS (
  SELECT league, season, team, gameweek, count(*) AS played,
         count_if(outcome = 'W') AS won, count_if(outcome = 'D') AS drawn, count_if(outcome = 'L') AS lost,
         sum(gf) AS gf, sum(ga) AS ga, sum(points) AS pts
  FROM tm GROUP BY league, season, team, gameweek
),
firsts AS (SELECT league, season, team, min(gameweek) AS first_round FROM tm GROUP BY league, season, team),
bounds AS (SELECT league, season, max(gameweek) AS last_round FROM tm GROUP BY league, season),
spine AS (
  SELECT f.league, f.season, f.team, unnest(generate_series(f.first_round, b.last_round)) AS gameweek
  FROM firsts f JOIN bounds b USING (league, season)
),
totals AS (
  SELECT s.league, s.season, s.team, s.gameweek,
         CAST(sum(p.played) AS INTEGER) AS played, CAST(sum(p.won) AS INTEGER) AS won,
         CAST(sum(p.drawn) AS INTEGER) AS drawn, CAST(sum(p.lost) AS INTEGER) AS lost,
         CAST(sum(p.gf) AS INTEGER) AS goals_for, CAST(sum(p.ga) AS INTEGER) AS goals_against,
         CAST(sum(p.pts) AS INTEGER) AS points
  FROM spine s JOIN per_round p
    ON p.league = s.league AND p.season = s.season AND p.team = s.team AND p.gameweek <= s.gameweek
  GROUP BY s.league, s.season, s.team, s.gameweek
)
SELECT league, season, team, CAST(gameweek AS INTEGER) AS gameweek, played, won, drawn, lost,
       goals_for, goals_against, CAST(goals_for - goals_against AS INTEGER) AS goal_difference, points,
       CAST(row_number() OVER (PARTITION BY league, season, gameweek
                               ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC, team ASC)
            AS INTEGER) AS position
FROM totals
"""
