"""Ranges of final points around forecasts, from the errors of past seasons."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguecast.operators.ordered import ordered_running_sums
from leaguecast.plans import forecast as FC
from leaguecast.plans.stores import new_folder
from leaguecast.session import cut_lineage

ROW_KEY = ["league", "season", "team", "gameweek"]


def past_error_widths(errors: DataFrame, share: tuple[int, int] = (4, 5)) -> DataFrame:
    """``n_errors`` and ``half_width`` per season and round, from the absolute errors of earlier seasons at that round.

    The width is the k-th smallest error with k = share of (n + 1), rounded up:
    a new error of the same kind lies within it at least that often. It is null
    if there are too few errors. Equal errors are counted before they move, and
    no round's errors are sorted in one task.
    """
    part, whole = share
    counts = errors.where("points_error IS NOT NULL").groupBy("gameweek", "season", F.abs("points_error").alias("size")).agg(F.count("*").alias("n"))
    seasons = errors.select("gameweek", F.col("season").alias("of_season")).distinct()
    earlier = counts.join(seasons, "gameweek").where("season < of_season").groupBy("gameweek", "of_season", "size").agg(F.sum("n").alias("n"))
    running = ordered_running_sums(earlier, ["gameweek", "of_season"], "size", ["n"])
    rank = F.ceil(F.lit(part) * (F.col("total_n") + 1) / whole)
    return running.groupBy("gameweek", F.col("of_season").alias("season")).agg(
        F.max("total_n").alias("n_errors"), F.min(F.when(F.col("cum_n") >= rank, F.col("size"))).alias("half_width"))


def forecast_intervals(compared: DataFrame) -> DataFrame:
    """Every forecast with the range that held for 80% of past ones, and whether the outcome lies in it.

    ``compared`` holds forecasts beside outcomes. Outcomes of the same or a
    later season never affect a range.
    """
    rows = compared.where("predicted_final_points IS NOT NULL")
    width, predicted = F.col("half_width"), F.col("predicted_final_points")
    return rows.join(past_error_widths(rows), ["season", "gameweek"], "left").select(
        *ROW_KEY, "predicted_final_points", F.coalesce("n_errors", F.lit(0)).cast("long").alias("n_errors"), "half_width",
        (predicted - width).alias("lower"), (predicted + width).alias("upper"), (F.abs("points_error") <= width).alias("covered"))


def coverage(intervals: DataFrame) -> DataFrame:
    """The share of judged forecasts whose outcome lay in the range, per season and round."""
    return intervals.where("covered IS NOT NULL").groupBy("season", "gameweek").agg(
        F.count("*").alias("n"), F.avg(F.col("covered").cast("double")).alias("covered_share"))


def forecast_intervals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of all logged forecasts; their coverage is written as a table of its own."""
    out = cut_lineage(forecast_intervals(cut_lineage(FC.forecast_vs_actual_job(spark, data_dir))))
    coverage(out).write.parquet(os.path.join(new_folder(spark, "forecast-coverage"), "coverage"))
    return out


FORECAST_INTERVALS_SQL = f"""
WITH f AS (SELECT *, abs(points_error) AS size FROM ({FC.FORECAST_VS_ACTUAL_SQL}) WHERE predicted_final_points IS NOT NULL),
s AS (SELECT DISTINCT season, gameweek FROM f),
e AS (
  SELECT s.season, s.gameweek, f.size, row_number() OVER g AS k, count(*) OVER (PARTITION BY s.season, s.gameweek) AS n
  FROM s JOIN f ON f.gameweek = s.gameweek AND f.season < s.season AND f.size IS NOT NULL
  WINDOW g AS (PARTITION BY s.season, s.gameweek ORDER BY f.size)),
w AS (SELECT season, gameweek, max(n) AS n, max(CASE WHEN k = (4 * (n + 1) + 4) // 5 THEN size END) AS half_width FROM e GROUP BY season, gameweek)
SELECT league, season, team, gameweek, predicted_final_points, coalesce(n, 0) AS n_errors, half_width,
       predicted_final_points - half_width AS lower, predicted_final_points + half_width AS upper, size <= half_width AS covered
FROM f LEFT JOIN w USING (season, gameweek)
"""
