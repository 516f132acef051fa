"""Resolving the forecast history into tables: weekly forecasts, latest copies,
ranked projected tables, zones, scorecards and exports.

The forecast log is the largest table. Every job here first narrows it (a
model filter pushed into the scan) and collapses repeated copies with a
partial aggregate before any shuffle, so a run written many times, or one
re-scoring run holding a large share of rows, never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguecast.plans import features as FE
from leaguecast.plans import results as R
from leaguecast.plans import standings as S
from leaguecast.sources import tables

ROUND_KEY = ["model_name", "league", "season", "gameweek"]
DEFAULT_MODEL = "stacking_ensemble"
VOTING_MEMBERS = ("ridge", "random_forest", "gradient_boosting")
RANK_MATRIX_ROUNDS = (10, 20, 30)
EARLY_ROUND = 10
SECONDARY_ZONE_LAST = 6


def _rank_desc(partition: list[str], value: str) -> Column:
    """Rank by ``value`` descending with shared minimum ranks; null values get no rank."""
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc_nulls_last())
    return F.when(F.col(value).isNotNull(), F.rank().over(w)).cast("int")


def weekly_forecasts(log: DataFrame, model: str | None = None) -> DataFrame:
    """One prediction per model, league, season, round and team spelling.

    Per (model, league, season, gameweek) the run with the greatest
    ``run_ts`` wins (ties: greatest ``run_id``), so a later re-scoring run
    replaces the weekly one. A spelling repeated within the run keeps its
    greatest prediction (nulls last). Teams are ranked by prediction with
    shared minimum ranks.
    """
    if model is not None:
        log = log.filter(F.col("model_name") == model)
    per_team = log.groupBy(*ROUND_KEY, "run_id", "run_ts", "team").agg(
        F.max("predicted_final_points").alias("predicted_final_points"))
    best = F.max(F.struct("run_ts", "run_id")).over(Window.partitionBy(*ROUND_KEY))
    winners = (per_team.withColumn("_best", best)
               .filter((F.col("run_ts") == F.col("_best.run_ts")) & (F.col("run_id") == F.col("_best.run_id"))))
    return winners.select(
        *ROUND_KEY, "team", "run_id", "predicted_final_points",
        _rank_desc(ROUND_KEY, "predicted_final_points").alias("predicted_rank"),
    )


def forecast_store_latest(log: DataFrame) -> DataFrame:
    """The latest run's forecast per league-season, as the store's latest copy.

    The latest run is found with a small partial aggregate; the log is then
    filtered against it by a join on (league, season, run_id), so only that
    run's rows move.
    """
    dedup = log.dropDuplicates()
    latest = dedup.groupBy("league", "season").agg(F.max(F.struct("run_ts", "run_id")).alias("_l")).select(
        "league", "season", F.col("_l.run_id").alias("run_id"), F.col("_l.run_ts").alias("run_ts"))
    rows = dedup.join(latest, ["league", "season", "run_id", "run_ts"], "left_semi")
    pick = Window.partitionBy("league", "season", "team").orderBy(
        F.desc("gameweek"), F.col("predicted_final_points").desc_nulls_last(),
        F.asc("model_name"), F.desc("model_version"))
    one = rows.withColumn("_rn", F.row_number().over(pick)).filter("_rn = 1")
    return one.select(
        "league", "season", "team", "run_id", "run_ts", "model_name", "model_version", "gameweek",
        "predicted_final_points", _rank_desc(["league", "season"], "predicted_final_points").alias("predicted_rank"),
    )


def forecast_vs_actual(weekly: DataFrame, targets: DataFrame) -> DataFrame:
    """Each round's forecast beside the final outcome, with both errors."""
    key = ["league", "season", "gameweek"]
    t = targets.select("league", "season", "team", F.col("target_final_points").alias("actual_final_points"))
    joined = weekly.join(t, ["league", "season", "team"], "left")
    return joined.select(
        "league", "season", "gameweek", "team", "predicted_final_points", "predicted_rank",
        "actual_final_points",
        _rank_desc(key, "actual_final_points").alias("actual_rank"),
    ).withColumns({
        "points_error": (F.col("actual_final_points") - F.col("predicted_final_points")).cast("double"),
        "rank_error": (F.col("actual_rank") - F.col("predicted_rank")).cast("int"),
    })


def latest_forecast(weekly: DataFrame) -> DataFrame:
    """Each team's latest-round forecast in its league-season, ranked into a table."""
    latest = weekly.groupBy("league", "season", "team").agg(
        F.max_by(F.struct("gameweek", "predicted_final_points"), "gameweek").alias("_l"))
    return latest.select(
        "league", "season", "team", F.col("_l.gameweek").alias("gameweek"),
        F.col("_l.predicted_final_points").alias("predicted_final_points"),
    ).withColumn("predicted_rank", _rank_desc(["league", "season"], "predicted_final_points"))


def table_zones(latest: DataFrame, competitions: DataFrame) -> DataFrame:
    """Zone of each projected finish: top, secondary qualification, relegation or mid."""
    ruled = R.with_rules(latest.filter(F.col("predicted_rank").isNotNull()), competitions)
    rank = F.col("predicted_rank")
    zone = (F.when(rank <= F.col("top_zone"), "top")
            .when((rank > F.col("top_zone")) & (rank <= SECONDARY_ZONE_LAST), "secondary")
            .when(rank >= F.col("relegation_from"), "relegation")
            .otherwise("mid"))
    return ruled.select("league", "season", "team", "predicted_rank", zone.alias("zone"))


def forecast_scorecard(fva: DataFrame) -> DataFrame:
    """Per round: errors, top-4 and bottom-3 overlap, near misses, and a flag for
    predictions over 100."""
    key = ["league", "season", "gameweek"]
    rows = fva.filter(F.col("predicted_final_points").isNotNull() & F.col("actual_final_points").isNotNull())
    w = Window.partitionBy(*key)
    flags = rows.select(
        "*",
        (F.row_number().over(w.orderBy(F.desc("predicted_final_points"), "team")) <= 4).alias("_pt"),
        (F.row_number().over(w.orderBy(F.desc("actual_final_points"), "team")) <= 4).alias("_at"),
        (F.row_number().over(w.orderBy(F.asc("predicted_final_points"), "team")) <= 3).alias("_pb"),
        (F.row_number().over(w.orderBy(F.asc("actual_final_points"), "team")) <= 3).alias("_ab"),
    )
    return flags.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs("points_error")).alias("mae"),
        F.sqrt(F.avg(F.col("points_error") * F.col("points_error"))).alias("rmse"),
        (100.0 * F.count_if(F.col("_pt") & F.col("_at")) / 4).alias("top4_overlap_pct"),
        (100.0 * F.count_if(F.col("_pb") & F.col("_ab")) / 3).alias("bottom3_overlap_pct"),
        (100.0 * F.count_if(F.abs("rank_error") <= 2) / F.count(F.lit(1))).alias("within2_pct"),
        F.max(F.col("predicted_final_points") > 100).alias("any_over_100"),
    )


def forecast_volatility(weekly: DataFrame) -> DataFrame:
    """How much each team's forecast moved across rounds; the most and least stable team."""
    rows = weekly.filter(F.col("predicted_final_points").isNotNull())
    per_team = rows.groupBy("league", "season", "team").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.avg("predicted_final_points").alias("mean_points"),
        F.stddev_samp("predicted_final_points").alias("std_points"),
        F.avg("predicted_rank").alias("mean_rank"),
        F.stddev_samp("predicted_rank").alias("std_rank"),
    )
    w = Window.partitionBy("league", "season")
    has = F.col("std_points").isNotNull()
    lowest = F.min(F.when(has, F.struct("std_points", "team"))).over(w)["team"]
    return per_team.select(
        "*",
        F.coalesce(F.col("team") == lowest, F.lit(False)).alias("most_stable"),
        F.coalesce(F.col("team") == _least_stable(w), F.lit(False)).alias("least_stable"),
    )


def _least_stable(w: Window) -> Column:
    """Team with the highest std_points in the window; ties go to the smaller name."""
    has = F.col("std_points").isNotNull()
    top = F.max(F.when(has, F.col("std_points"))).over(w)
    return F.min(F.when(has & (F.col("std_points") == top), F.col("team"))).over(w)


def early_vs_late(fva: DataFrame, competitions: DataFrame, early_round: int = EARLY_ROUND) -> DataFrame:
    """Absolute error at the early round and at the final round, and the gain."""
    rows = R.with_rules(fva.filter(F.col("points_error").isNotNull()), competitions)
    g = F.col("gameweek")
    per_team = rows.groupBy("league", "season", "team").agg(
        F.max(F.when(g == early_round, F.abs("points_error"))).alias("early_error"),
        F.max(F.when(g == F.col("n_rounds"), F.abs("points_error"))).alias("late_error"),
    )
    return (per_team.filter(F.col("early_error").isNotNull() & F.col("late_error").isNotNull())
            .withColumn("improvement", F.col("early_error") - F.col("late_error")))


def rank_matrix(weekly: DataFrame, rounds=RANK_MATRIX_ROUNDS) -> DataFrame:
    """Team-by-round matrix of projected ranks at the chosen rounds."""
    rows = weekly.filter(F.col("gameweek").isin(list(rounds)))
    return rows.groupBy("league", "season", "team").agg(*[
        F.max(F.when(F.col("gameweek") == r, F.col("predicted_rank"))).cast("int").alias(f"rank_gw{r}")
        for r in rounds
    ])


def published_table(weekly: DataFrame) -> DataFrame:
    """The projected table at each league-season's latest forecast round, with
    unique positions and points rounded half to even."""
    rows = weekly.filter(F.col("predicted_final_points").isNotNull())
    w = Window.partitionBy("league", "season")
    at_last = rows.withColumn("_last", F.max("gameweek").over(w)).filter(F.col("gameweek") == F.col("_last"))
    order = w.orderBy(F.desc("predicted_final_points"), F.asc("team"))
    return at_last.select(
        "league", "season", "team", "gameweek",
        F.row_number().over(order).cast("int").alias("position"),
        F.bround("predicted_final_points", 0).cast("long").alias("points"),
    )


def season_headlines(published: DataFrame) -> DataFrame:
    """Champion, last team, title gap, mean points and an over-114 flag per league-season."""
    return published.groupBy("league", "season").agg(
        F.max(F.when(F.col("position") == 1, F.col("team"))).alias("champion"),
        F.max_by("team", "position").alias("last_team"),
        (F.max(F.when(F.col("position") == 1, F.col("points")))
         - F.max(F.when(F.col("position") == 2, F.col("points")))).cast("long").alias("title_gap"),
        F.avg("points").alias("mean_points"),
        F.max(F.col("points") > 114).alias("over_114"),
    )


def forecast_json_rows(weekly: DataFrame) -> DataFrame:
    """One row per league, season and round with the projected table as a sorted array."""
    item = F.struct(
        F.col("predicted_rank").isNull().alias("_null_rank"), F.col("predicted_rank").alias("_rank"),
        F.col("team").alias("_team"),
        F.struct("team", "predicted_final_points", "predicted_rank").alias("v"),
    )
    grouped = weekly.groupBy("league", "season", "gameweek").agg(F.sort_array(F.collect_list(item)).alias("_xs"))
    return grouped.select("league", "season", "gameweek", F.transform("_xs", lambda x: x["v"]).alias("forecasts"))


def write_forecast_json(rows: DataFrame, path: str) -> None:
    """Write the projected tables as JSON, one folder per league and season, each with one file."""
    S.by_league_season(rows).write.mode("overwrite").partitionBy("league", "season").json(path)


def write_forecast_store(log_rows: DataFrame, latest: DataFrame, path: str) -> None:
    """Append a forecast batch to the timestamped history and refresh the latest copy.

    ``history/`` keeps every run partitioned by its run date; ``latest/``
    holds one copy per league-season, replaced only for the league-seasons
    present in ``latest``.
    """
    (log_rows.withColumn("run_date", F.to_date("run_ts"))
     .write.mode("append").partitionBy("run_date").parquet(f"{path}/history"))
    (latest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("league", "season").parquet(f"{path}/latest"))


def voting_ensemble(log: DataFrame, members=VOTING_MEMBERS) -> DataFrame:
    """Unweighted mean of the member models' latest predictions per team and round."""
    rows = log.filter(F.col("model_name").isin(list(members)))
    key = F.struct("run_ts", "run_id", F.col("predicted_final_points").isNotNull().alias("_nn"),
                   "predicted_final_points")
    per_member = rows.groupBy("model_name", "league", "season", "gameweek", "team").agg(
        F.max(key).alias("_best"))
    pred = F.col("_best.predicted_final_points")
    out = per_member.groupBy("league", "season", "gameweek", "team").agg(
        F.avg(pred).alias("voting_prediction"), F.count(pred).cast("int").alias("n_members"))
    return out.filter(F.col("n_members") > 0)


# ---------------------------------------------------------------- jobs

def _log(spark, data_dir):
    return tables.forecast_log(spark, data_dir)


def targets_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    _, standings, comps = S.standings_from_tables(spark, data_dir)
    return FE.final_targets(standings, comps)


def weekly_forecasts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_forecasts(_log(spark, data_dir))


def forecast_store_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_store_latest(_log(spark, data_dir))


def forecast_vs_actual_job(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    return forecast_vs_actual(weekly_forecasts(_log(spark, data_dir), model), targets_from_tables(spark, data_dir))


def latest_forecast_job(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    return latest_forecast(weekly_forecasts(_log(spark, data_dir), model))


def table_zones_job(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    return table_zones(latest_forecast_job(spark, data_dir, model), tables.competitions(spark, data_dir))


def forecast_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_scorecard(forecast_vs_actual_job(spark, data_dir))


def forecast_volatility_job(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    return forecast_volatility(weekly_forecasts(_log(spark, data_dir), model))


def early_vs_late_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return early_vs_late(forecast_vs_actual_job(spark, data_dir), tables.competitions(spark, data_dir))


def rank_matrix_job(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    return rank_matrix(weekly_forecasts(_log(spark, data_dir), model))


def published_table_job(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    return published_table(weekly_forecasts(_log(spark, data_dir), model))


def season_headlines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_headlines(published_table_job(spark, data_dir))


def forecast_json_export_job(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    return forecast_json_rows(weekly_forecasts(_log(spark, data_dir), model))


def voting_ensemble_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return voting_ensemble(_log(spark, data_dir))


# ---------------------------------------------------------------- DuckDB statements

def weekly_forecasts_sql(model: str | None = None) -> str:
    """DuckDB statement of weekly_forecasts, optionally for one model."""
    where = f"WHERE model_name = '{model}'" if model else ""
    return f"""
WITH per_team AS (
  SELECT model_name, league, season, gameweek, run_id, run_ts, team, max(predicted_final_points) AS p
  FROM forecast_log {where}
  GROUP BY model_name, league, season, gameweek, run_id, run_ts, team
),
winners AS (
  SELECT * FROM per_team
  QUALIFY dense_rank() OVER (PARTITION BY model_name, league, season, gameweek
                             ORDER BY run_ts DESC, run_id DESC) = 1
)
SELECT model_name, league, season, gameweek, team, run_id, p AS predicted_final_points,
       CAST(CASE WHEN p IS NOT NULL THEN rank() OVER (PARTITION BY model_name, league, season, gameweek
                                                      ORDER BY p DESC NULLS LAST) END AS INTEGER) AS predicted_rank
FROM winners
"""


WEEKLY_FORECASTS_SQL = weekly_forecasts_sql()

FORECAST_STORE_LATEST_SQL = """
WITH d AS (SELECT DISTINCT * FROM forecast_log),
latest AS (
  SELECT league, season, run_id, run_ts FROM (
    SELECT league, season, run_id, run_ts,
           row_number() OVER (PARTITION BY league, season ORDER BY run_ts DESC, run_id DESC) AS rn
    FROM d) WHERE rn = 1
),
one AS (
  SELECT d.* FROM d JOIN latest l USING (league, season, run_id, run_ts)
  QUALIFY row_number() OVER (PARTITION BY d.league, d.season, d.team
                             ORDER BY d.gameweek DESC, d.predicted_final_points DESC NULLS LAST,
                                      d.model_name ASC, d.model_version DESC) = 1
)
SELECT league, season, team, run_id, run_ts, model_name, model_version, gameweek, predicted_final_points,
       CAST(CASE WHEN predicted_final_points IS NOT NULL THEN
         rank() OVER (PARTITION BY league, season ORDER BY predicted_final_points DESC NULLS LAST) END AS INTEGER)
         AS predicted_rank
FROM one
"""


def forecast_vs_actual_sql(model: str = DEFAULT_MODEL) -> str:
    return f"""
WITH weekly AS ({weekly_forecasts_sql(model)}),
targets AS ({FE.FINAL_TARGETS_SQL}),
j AS (
  SELECT w.league, w.season, w.gameweek, w.team, w.predicted_final_points, w.predicted_rank,
         t.target_final_points AS actual_final_points
  FROM weekly w LEFT JOIN targets t ON t.league = w.league AND t.season = w.season AND t.team = w.team
),
r AS (
  SELECT *, CAST(CASE WHEN actual_final_points IS NOT NULL THEN
              rank() OVER (PARTITION BY league, season, gameweek ORDER BY actual_final_points DESC NULLS LAST) END
              AS INTEGER) AS actual_rank
  FROM j
)
SELECT league, season, gameweek, team, predicted_final_points, predicted_rank, actual_final_points, actual_rank,
       CAST(actual_final_points - predicted_final_points AS DOUBLE) AS points_error,
       CAST(actual_rank - predicted_rank AS INTEGER) AS rank_error
FROM r
"""


FORECAST_VS_ACTUAL_SQL = forecast_vs_actual_sql()

LATEST_FORECAST_SQL = f"""
WITH weekly AS ({weekly_forecasts_sql(DEFAULT_MODEL)}),
l AS (SELECT * FROM weekly QUALIFY row_number() OVER (PARTITION BY league, season, team ORDER BY gameweek DESC) = 1)
SELECT league, season, team, gameweek, predicted_final_points,
       CAST(CASE WHEN predicted_final_points IS NOT NULL THEN
         rank() OVER (PARTITION BY league, season ORDER BY predicted_final_points DESC NULLS LAST) END AS INTEGER)
         AS predicted_rank
FROM l
"""

TABLE_ZONES_SQL = f"""
WITH l AS ({LATEST_FORECAST_SQL})
SELECT l.league, l.season, l.team, l.predicted_rank,
       CASE WHEN l.predicted_rank <= coalesce(c.top_zone, 4) THEN 'top'
            WHEN l.predicted_rank <= 6 THEN 'secondary'
            WHEN l.predicted_rank >= coalesce(c.relegation_from, 18) THEN 'relegation'
            ELSE 'mid' END AS zone
FROM l LEFT JOIN competitions c USING (league)
WHERE l.predicted_rank IS NOT NULL
"""

FORECAST_SCORECARD_SQL = f"""
WITH f AS (SELECT * FROM ({FORECAST_VS_ACTUAL_SQL})
           WHERE predicted_final_points IS NOT NULL AND actual_final_points IS NOT NULL),
k AS (
  SELECT *,
    row_number() OVER (PARTITION BY league, season, gameweek ORDER BY predicted_final_points DESC, team) <= 4 AS ptop,
    row_number() OVER (PARTITION BY league, season, gameweek ORDER BY actual_final_points DESC, team) <= 4 AS atop,
    row_number() OVER (PARTITION BY league, season, gameweek ORDER BY predicted_final_points ASC, team) <= 3 AS pbot,
    row_number() OVER (PARTITION BY league, season, gameweek ORDER BY actual_final_points ASC, team) <= 3 AS abot
  FROM f
)
SELECT league, season, gameweek, count(*) AS n, avg(abs(points_error)) AS mae,
       sqrt(avg(points_error * points_error)) AS rmse,
       100.0 * count(*) FILTER (WHERE ptop AND atop) / 4 AS top4_overlap_pct,
       100.0 * count(*) FILTER (WHERE pbot AND abot) / 3 AS bottom3_overlap_pct,
       100.0 * count(*) FILTER (WHERE abs(rank_error) <= 2) / count(*) AS within2_pct,
       bool_or(predicted_final_points > 100) AS any_over_100
FROM k GROUP BY league, season, gameweek
"""

FORECAST_VOLATILITY_SQL = f"""
WITH w AS (SELECT * FROM ({weekly_forecasts_sql(DEFAULT_MODEL)}) WHERE predicted_final_points IS NOT NULL),
t AS (
  SELECT league, season, team, count(*) AS rounds, avg(predicted_final_points) AS mean_points,
         stddev_samp(predicted_final_points) AS std_points, avg(predicted_rank) AS mean_rank,
         stddev_samp(predicted_rank) AS std_rank
  FROM w GROUP BY league, season, team
),
lo AS (SELECT league, season, team FROM t WHERE std_points IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY league, season ORDER BY std_points ASC, team ASC) = 1),
hi AS (SELECT league, season, team FROM t WHERE std_points IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY league, season ORDER BY std_points DESC, team ASC) = 1)
SELECT t.*, lo.team IS NOT NULL AS most_stable, hi.team IS NOT NULL AS least_stable
FROM t LEFT JOIN lo USING (league, season, team) LEFT JOIN hi USING (league, season, team)
"""

EARLY_VS_LATE_SQL = f"""
WITH f AS (SELECT f.*, coalesce(c.n_rounds, 38) AS n_rounds FROM ({FORECAST_VS_ACTUAL_SQL}) f
           LEFT JOIN competitions c USING (league) WHERE f.points_error IS NOT NULL),
e AS (SELECT league, season, team, abs(points_error) AS early_error FROM f WHERE gameweek = 10),
l AS (SELECT league, season, team, abs(points_error) AS late_error FROM f WHERE gameweek = n_rounds)
SELECT league, season, team, early_error, late_error, early_error - late_error AS improvement
FROM e JOIN l USING (league, season, team)
"""

RANK_MATRIX_SQL = f"""
WITH w AS (SELECT * FROM ({weekly_forecasts_sql(DEFAULT_MODEL)}) WHERE gameweek IN (10, 20, 30))
SELECT league, season, team,
       CAST(max(CASE WHEN gameweek = 10 THEN predicted_rank END) AS INTEGER) AS rank_gw10,
       CAST(max(CASE WHEN gameweek = 20 THEN predicted_rank END) AS INTEGER) AS rank_gw20,
       CAST(max(CASE WHEN gameweek = 30 THEN predicted_rank END) AS INTEGER) AS rank_gw30
FROM w GROUP BY league, season, team
"""

PUBLISHED_TABLE_SQL = f"""
WITH w AS (SELECT * FROM ({weekly_forecasts_sql(DEFAULT_MODEL)}) WHERE predicted_final_points IS NOT NULL),
l AS (SELECT * FROM w QUALIFY gameweek = max(gameweek) OVER (PARTITION BY league, season))
SELECT league, season, team, gameweek,
       CAST(row_number() OVER (PARTITION BY league, season ORDER BY predicted_final_points DESC, team ASC)
            AS INTEGER) AS position,
       CAST(round_even(predicted_final_points, 0) AS BIGINT) AS points
FROM l
"""

SEASON_HEADLINES_SQL = f"""
WITH p AS ({PUBLISHED_TABLE_SQL})
SELECT league, season,
       max(CASE WHEN position = 1 THEN team END) AS champion,
       arg_max(team, position) AS last_team,
       CAST(max(CASE WHEN position = 1 THEN points END) - max(CASE WHEN position = 2 THEN points END) AS BIGINT)
         AS title_gap,
       avg(points) AS mean_points,
       bool_or(points > 114) AS over_114
FROM p GROUP BY league, season
"""

FORECAST_JSON_EXPORT_SQL = f"""
WITH w AS ({weekly_forecasts_sql(DEFAULT_MODEL)})
SELECT league, season, gameweek,
       list({{'team': team, 'predicted_final_points': predicted_final_points, 'predicted_rank': predicted_rank}}
            ORDER BY predicted_rank ASC NULLS LAST, team ASC) AS forecasts
FROM w GROUP BY league, season, gameweek
"""

VOTING_ENSEMBLE_SQL = """
WITH m AS (
  SELECT model_name, league, season, gameweek, team, predicted_final_points AS p
  FROM forecast_log WHERE model_name IN ('ridge', 'random_forest', 'gradient_boosting')
  QUALIFY row_number() OVER (PARTITION BY model_name, league, season, gameweek, team
                             ORDER BY run_ts DESC, run_id DESC, predicted_final_points DESC NULLS LAST) = 1
)
SELECT league, season, gameweek, team, avg(p) AS voting_prediction, CAST(count(p) AS INTEGER) AS n_members
FROM m GROUP BY league, season, gameweek, team HAVING count(p) > 0
"""
