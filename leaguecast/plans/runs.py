"""Winning, unbeaten, losing and winless runs of every team across seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguecast.plans import results as R
from leaguecast.plans.names import NAMED_RESULTS_SQL, with_team_names
from leaguecast.sources import tables

#: The outcomes that each kind of run consists of.
KINDS = {"win": "W", "unbeaten": "WD", "loss": "L", "winless": "DL"}


def longest_runs(team_matches: DataFrame) -> DataFrame:
    """Each team's longest run of every kind, where it began and ended, and the length of the run it is in.

    A run number grows at every match that breaks the kind, so a run is the
    group of one number. Of equally long runs the earliest counts.
    """
    team = ["league", "team"]
    order = Window.partitionBy(*team).orderBy("season", "gameweek", "match_id")
    fits = {kind: F.instr(F.lit(outcomes), F.col("outcome")) > 0 for kind, outcomes in KINDS.items()}
    runs = team_matches.where("gameweek IS NOT NULL").select(
        *team, F.struct(F.row_number().over(order).alias("n"), "season", "gameweek").alias("match"),
        *[F.struct(fit.alias("fits"), F.count_if(~fit).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("run")).alias(kind)
          for kind, fit in fits.items()])
    each = runs.select(*team, "match", F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), f"{kind}.fits", f"{kind}.run") for kind in KINDS])))
    fitting = F.when(F.col("fits"), F.col("match"))
    lengths = each.groupBy(*team, "kind", "run").agg(F.count_if("fits").alias("n"), F.min(fitting).alias("start"), F.max(fitting).alias("end"))
    best = lengths.groupBy(*team, "kind").agg(
        F.max_by(F.struct("n", "start", "end"), F.struct("n", -F.col("run"))).alias("best"), F.max_by("n", "run").alias("current"))
    return best.select(
        *team, "kind", F.col("best.n").cast("int").alias("longest"),
        F.col("best.start.season").alias("start_season"), F.col("best.start.gameweek").alias("start_gameweek"),
        F.col("best.end.season").alias("end_season"), F.col("best.end.gameweek").alias("end_gameweek"), F.col("current").cast("int").alias("current"))


def longest_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of every team over all stored seasons, with all spellings of a team taken together."""
    stored = tables.match_results(spark, data_dir)
    return longest_runs(R.team_matches(with_team_names(R.clean_results(stored), stored), tables.competitions(spark, data_dir)))


# DuckDB statement: the length of a run at each match is its distance to the latest match that broke the kind.
LONGEST_RUNS_SQL = f"""
WITH {NAMED_RESULTS_SQL},
tm AS (
  SELECT league, season, gameweek, match_id, home_team AS team, sign(home_goals - away_goals) AS o FROM named
  UNION ALL SELECT league, season, gameweek, match_id, away_team, sign(away_goals - home_goals) FROM named),
k AS (
  SELECT tm.*, kind, list_contains(fits, o) AS ok, row_number() OVER (PARTITION BY league, team, kind ORDER BY season, gameweek, match_id) AS n
  FROM tm, (VALUES ('win', [1]), ('unbeaten', [1, 0]), ('loss', [-1]), ('winless', [0, -1])) v(kind, fits)),
l AS (
  SELECT *, n - coalesce(max(CASE WHEN NOT ok THEN n END) OVER (PARTITION BY league, team, kind ORDER BY n), 0) AS len,
         count(*) OVER (PARTITION BY league, team, kind) AS total
  FROM k),
b AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY league, team, kind ORDER BY len DESC, n) = 1)
SELECT b.league, b.team, b.kind, CAST(b.len AS INTEGER) AS longest, s.season AS start_season, s.gameweek AS start_gameweek,
       CASE WHEN b.len > 0 THEN b.season END AS end_season, CASE WHEN b.len > 0 THEN b.gameweek END AS end_gameweek,
       CAST(e.len AS INTEGER) AS current
FROM b LEFT JOIN l s ON b.len > 0 AND s.league = b.league AND s.team = b.team AND s.kind = b.kind AND s.n = b.n - b.len + 1
  JOIN l e ON e.league = b.league AND e.team = b.team AND e.kind = b.kind AND e.n = e.total
"""
