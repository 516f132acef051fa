"""One name for each team, however results, statistics and forecasts spell it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguecast.plans.checks import NOT_LETTER_OR_DIGIT
from leaguecast.plans.results import CLEAN_RESULTS_SQL
from leaguecast.plans.stores import new_folder
from leaguecast.sources import tables


def _form(name):
    return F.regexp_replace(F.lower(name), NOT_LETTER_OR_DIGIT, "")


def _sides(df: DataFrame, *keep: str) -> DataFrame:
    """Home and away names in one column ``spelling``, beside their ``side``."""
    both = F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"{s}_team").alias("spelling")) for s in ("home", "away")])
    return df.select("league", *keep, F.inline(both)).where("spelling IS NOT NULL")


def _counted(names: DataFrame) -> DataFrame:
    return names.groupBy("league", "spelling").agg(F.count("*").alias("n_values")).withColumn("form", _form("spelling"))


def _most(value: str, n: str):
    """Ordering that puts the largest ``n`` first and then the smallest text."""
    return [F.desc(n), F.asc(value)]


def result_teams(match_results: DataFrame) -> DataFrame:
    """``team`` of every spelling in the results: spellings that differ in case, spaces or punctuation are one
    team, named by the most frequent of them."""
    first = Window.partitionBy("league", "form").orderBy(*_most("spelling", "n_values")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    return _counted(_sides(match_results)).withColumn("team", F.first("spelling").over(first))


def resolve_team_names(match_results: DataFrame, match_stats: DataFrame, forecast_log: DataFrame) -> DataFrame:
    """The team of every spelling per league and source, and what it rests on.

    A spelling whose form occurs in the results belongs to that team (``form``).
    Another one in the statistics belongs to the team that the results name on
    the same side of most of its matches (``match``). The rest have no team (``none``).
    """
    results = result_teams(match_results)
    by_form = results.select("league", "form", "team").distinct()
    sources = {"results": results.drop("team"), "stats": _counted(_sides(match_stats)),
               "forecasts": _counted(forecast_log.select("league", F.col("team").alias("spelling")).where("spelling IS NOT NULL"))}
    spelled = None
    for source, names in sources.items():
        rows = names.withColumn("source", F.lit(source))
        spelled = rows if spelled is None else spelled.unionByName(rows)
    spelled = spelled.join(by_form, ["league", "form"], "left")

    unknown = sources["stats"].join(by_form, ["league", "form"], "left_anti").select("league", "spelling")
    matches = _sides(match_stats, "match_id").join(unknown, ["league", "spelling"])
    named = _sides(match_results, "match_id").join(results.select("league", "spelling", "team"), ["league", "spelling"]).drop("spelling")
    shared = matches.join(named, ["league", "match_id", "side"]).groupBy("league", "spelling", "team").agg(
        F.count_distinct("match_id").alias("n"))
    best = Window.partitionBy("league", "spelling").orderBy(*_most("team", "n"))
    by_match = shared.withColumn("place", F.row_number().over(best)).where("place = 1").select(
        "league", "spelling", F.lit("stats").alias("source"), F.col("team").alias("match_team"))

    basis = F.when(F.col("team").isNotNull(), "form").when(F.col("match_team").isNotNull(), "match").otherwise("none")
    return spelled.join(by_match, ["league", "source", "spelling"], "left").select(
        "league", "source", "spelling", F.coalesce("team", "match_team").alias("team"), basis.alias("basis"), "n_values")


def with_team_names(results: DataFrame, match_results: DataFrame) -> DataFrame:
    """``results`` with every spelling replaced by its team; matches of a team with itself are left out."""
    teams = result_teams(match_results).select("league", "spelling", "team")
    for side in ("home_team", "away_team"):
        named = teams.select("league", F.col("spelling").alias(side), F.col("team").alias("_team"))
        results = results.join(named, ["league", side], "left").withColumn(side, F.coalesce("_team", side)).drop("_team")
    return results.where("home_team <> away_team")


def store_team_names(mapping: DataFrame, path: str) -> DataFrame:
    """Write the mapping and, beside it, the spellings left without a team; return the mapping as stored."""
    mapping.write.parquet(os.path.join(path, "team_names"))
    stored = mapping.sparkSession.read.parquet(os.path.join(path, "team_names"))
    stored.where("team IS NULL").write.parquet(os.path.join(path, "unresolved"))
    return stored


def resolve_team_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the team of every spelling in results, statistics and forecasts."""
    mapping = resolve_team_names(tables.match_results(spark, data_dir), tables.match_stats(spark, data_dir), tables.forecast_log(spark, data_dir))
    return store_team_names(mapping, new_folder(spark, "team-names"))


# DuckDB common tables: rt holds the team of every spelling in the results.
RESULT_TEAMS_SQL = r"""rn AS (
  SELECT match_id, league, 'home' AS side, home_team AS spelling FROM match_results WHERE home_team IS NOT NULL
  UNION ALL SELECT match_id, league, 'away', away_team FROM match_results WHERE away_team IS NOT NULL),
rc AS (SELECT league, spelling, regexp_replace(lower(spelling), '[^\p{L}\p{N}]', '', 'g') AS form, count(*) AS n_values
       FROM rn GROUP BY league, spelling),
rt AS (SELECT *, first(spelling) OVER (PARTITION BY league, form ORDER BY n_values DESC, spelling) AS team FROM rc)"""

RESOLVE_TEAM_NAMES_SQL = rf"""
WITH {RESULT_TEAMS_SQL},
sn AS (
  SELECT match_id, league, 'home' AS side, home_team AS spelling FROM match_stats WHERE home_team IS NOT NULL
  UNION ALL SELECT match_id, league, 'away', away_team FROM match_stats WHERE away_team IS NOT NULL),
spelled AS (
  SELECT league, 'results' AS source, spelling, n_values FROM rc
  UNION ALL SELECT league, 'stats', spelling, count(*) FROM sn GROUP BY league, spelling
  UNION ALL SELECT league, 'forecasts', team, count(*) FROM forecast_log WHERE team IS NOT NULL GROUP BY league, team),
formed AS (
  SELECT s.*, t.team FROM spelled s LEFT JOIN (SELECT DISTINCT league, form, team FROM rt) t
    ON t.league = s.league AND t.form = regexp_replace(lower(s.spelling), '[^\p{{L}}\p{{N}}]', '', 'g')),
shared AS (
  SELECT sn.league, sn.spelling, rt.team, count(DISTINCT sn.match_id) AS n
  FROM sn JOIN rn USING (league, match_id, side) JOIN rt ON rt.league = rn.league AND rt.spelling = rn.spelling
  GROUP BY ALL),
matched AS (SELECT * FROM shared QUALIFY row_number() OVER (PARTITION BY league, spelling ORDER BY n DESC, team) = 1)
SELECT f.league, f.source, f.spelling, coalesce(f.team, m.team) AS team,
       CASE WHEN f.team IS NOT NULL THEN 'form' WHEN m.team IS NOT NULL THEN 'match' ELSE 'none' END AS basis, f.n_values
FROM formed f LEFT JOIN matched m ON f.source = 'stats' AND m.league = f.league AND m.spelling = f.spelling
"""

# DuckDB common tables: named holds the clean matches under their teams' names.
NAMED_RESULTS_SQL = f"""{RESULT_TEAMS_SQL},
named AS (
  SELECT c.* REPLACE (h.team AS home_team, a.team AS away_team) FROM ({CLEAN_RESULTS_SQL}) c
    JOIN rt h ON h.league = c.league AND h.spelling = c.home_team JOIN rt a ON a.league = c.league AND a.spelling = c.away_team
  WHERE h.team <> a.team)"""
