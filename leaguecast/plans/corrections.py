"""What late score corrections would change in the tables, were they accepted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguecast.plans import results as R
from leaguecast.plans import standings as S
from leaguecast.session import cut_lineage
from leaguecast.sources import payloads as P
from leaguecast.sources import tables


def latest_scores(match_results: DataFrame, fixture_payloads: DataFrame) -> DataFrame:
    """The goals of the latest report of every match, be it a stored record or an entry of a landed document.

    Reports of one time are taken in a fixed order: documents before records,
    the greatest payload id, the later entry, then the smallest goals.
    """
    entries, _ = P.parse_fixture_payloads(fixture_payloads)
    none = F.lit(None)
    records = match_results.select("match_id", F.col("ingested_at").alias("at"), F.lit(0).alias("landed"), none.cast("long").alias("payload_id"),
                                   none.cast("int").alias("pos"), "home_goals", "away_goals")
    landed = entries.select("match_id", F.col("landed_at").alias("at"), F.lit(1).alias("landed"), "payload_id", "pos", "home_goals", "away_goals")
    scored = records.unionByName(landed).where("home_goals IS NOT NULL AND away_goals IS NOT NULL")
    order = F.struct("at", "landed", "payload_id", "pos", -F.col("home_goals"), -F.col("away_goals"))
    # An aggregate keeps one report per match and task before the shuffle.
    return scored.groupBy("match_id").agg(F.max_by(F.struct("home_goals", "away_goals"), order).alias("latest"))


def correction_impact(match_results: DataFrame, fixture_payloads: DataFrame, competitions: DataFrame) -> DataFrame:
    """Teams whose points or place at the season's last round differ between stored and corrected scores.

    Only league-seasons with a changed score are built at all. A team can move
    without a corrected match of its own.
    """
    clean = R.clean_results(match_results)
    changed = F.struct("home_goals", "away_goals") != F.col("latest")
    matches = clean.join(latest_scores(match_results, fixture_payloads), "match_id", "left").withColumn(
        "changed", F.coalesce(changed, F.lit(False)))
    touched = matches.where("changed").select(*S.KEY).distinct()
    matches = cut_lineage(matches.join(touched, S.KEY, "left_semi"))
    corrected = matches.withColumns({c: F.when(F.col("changed"), F.col(f"latest.{c}")).otherwise(F.col(c)) for c in ("home_goals", "away_goals")})

    def last_round(rows: DataFrame, name: str) -> DataFrame:
        table = S.build_standings(R.team_matches(rows, competitions))
        return table.groupBy(*S.TEAM_KEY).agg(*[F.max_by(c, "gameweek").alias(f"{name}_{c}") for c in ("points", "position")])

    of_team = matches.where("changed").select("match_id", *S.KEY, F.explode(F.array_distinct(F.array("home_team", "away_team"))).alias("team"))
    counts = of_team.groupBy(*S.TEAM_KEY).agg(F.count("*").alias("corrected_matches"))
    both = last_round(matches, "stored").join(last_round(corrected, "corrected"), S.TEAM_KEY).join(counts, S.TEAM_KEY, "left")
    return both.where("stored_points <> corrected_points OR stored_position <> corrected_position").select(
        *S.TEAM_KEY, "stored_points", "corrected_points", "stored_position", "corrected_position",
        F.coalesce("corrected_matches", F.lit(0)).cast("long").alias("corrected_matches"))


def correction_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """correction_impact of the landed documents on the stored results."""
    return correction_impact(tables.match_results(spark, data_dir), tables.fixture_payloads(spark, data_dir), tables.competitions(spark, data_dir))


CORRECTION_IMPACT_SQL = f"""
WITH {P.FIXTURE_ENTRIES_SQL},
reports AS (
  SELECT match_id, ingested_at AS reported, 0 AS landed, NULL AS payload_id, NULL AS pos, home_goals, away_goals FROM match_results
  UNION ALL SELECT match_id, landed_at, 1, payload_id, pos, home_goals, away_goals FROM x),
latest AS (
  SELECT * FROM reports WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY reported DESC NULLS LAST, landed DESC, payload_id DESC, pos DESC, home_goals, away_goals) = 1),
stored AS ({R.CLEAN_RESULTS_SQL}),
corrected AS (
  SELECT s.* EXCLUDE (outcome, recorded_result) REPLACE (coalesce(l.home_goals, s.home_goals) AS home_goals, coalesce(l.away_goals, s.away_goals) AS away_goals),
         recorded_result AS result, (l.home_goals, l.away_goals) <> (s.home_goals, s.away_goals) AS changed
  FROM stored s LEFT JOIN latest l USING (match_id)),
a AS (SELECT * FROM ({S.STANDINGS_SQL}) QUALIFY gameweek = max(gameweek) OVER (PARTITION BY league, season)),
b AS (SELECT * FROM ({S.STANDINGS_SQL.replace("FROM match_results", "FROM corrected")}) QUALIFY gameweek = max(gameweek) OVER (PARTITION BY league, season))
SELECT league, season, team, a.points AS stored_points, b.points AS corrected_points, a.position AS stored_position, b.position AS corrected_position,
       (SELECT count(*) FROM corrected c WHERE c.changed AND c.league = a.league AND c.season = a.season AND a.team IN (c.home_team, c.away_team)) AS corrected_matches
FROM a JOIN b USING (league, season, team)
WHERE a.points <> b.points OR a.position <> b.position
"""
