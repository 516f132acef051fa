"""Drift of every feature between any two seasons, from stored summaries.

A summary holds the points of a column's distribution function at which another
0.25% of the values is reached. Its size is bounded by that step, not by the rows.
Two seasons are compared from their summaries alone; the largest gap between their
distribution functions is then wrong by at most 0.5%. Each summary also holds a
digest of the season's matches, so only seasons whose matches changed are read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguecast.functions.columns import long_form
from leaguecast.operators.ordered import ordered_running_sums
from leaguecast.plans import checks as C
from leaguecast.plans import features as FE
from leaguecast.plans import results as R
from leaguecast.plans import standings as S
from leaguecast.plans.drift import TARGET
from leaguecast.plans.stores import new_folder
from leaguecast.session import cut_lineage, path_exists
from leaguecast.sources import tables

STEPS = 400  # a summary has at most one point more
COLUMNS = (*C.CUMULATIVE_FEATURES, TARGET)
SUMMARY = "column_name string, n bigint, matches bigint, points array<struct<value:double,below:double,upto:double>>, season string"


def summarise(rows: DataFrame, columns=COLUMNS, steps: int = STEPS) -> DataFrame:
    """One summary per ``season`` and column: ``n`` values that are neither null nor NaN, and ``points``.

    A point is a value with the shares of values ``below`` it and ``upto`` it, both
    exact. Less than 1/``steps`` of the values lies strictly between two points.
    """
    long = long_form(rows, list(columns), keep=["season"], cast="double")
    group = ["season", "column_name"]
    counts = long.where(F.col("value").isNotNull() & ~F.isnan("value")).groupBy(*group, "value").agg(F.count("*").alias("times"))
    run = ordered_running_sums(counts, group, "value", ["times"])
    before, upto, total = F.col("cum_times") - F.col("times"), F.col("cum_times"), F.col("total_times")
    reached = (before == 0) | (F.floor(upto * steps / total) > F.floor(before * steps / total))
    point = F.struct("value", (before / total).alias("below"), (upto / total).alias("upto"))
    points = run.where(reached).groupBy(*group).agg(F.max("total_times").alias("n"), F.sort_array(F.collect_list(point)).alias("points"))
    names = F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name")
    return rows.select("season").distinct().select("season", names).join(points, group, "left").withColumn("n", F.coalesce("n", F.lit(0)))


def season_digests(matches: DataFrame) -> DataFrame:
    """A number for the matches of each season that does not depend on their order."""
    row = F.xxhash64("league", "match_id", "gameweek", "home_team", "away_team", "home_goals", "away_goals")
    return matches.groupBy("season").agg(F.bit_xor(row).alias("matches"))


def refresh_summaries(spark: SparkSession, matches: DataFrame, competitions: DataFrame, store: str) -> list[str]:
    """Renew the summaries in ``store`` of seasons whose clean ``matches`` changed, and return these seasons.

    Each season is a folder of its own and replaced as a whole; the others are neither read nor written.
    """
    digests = season_digests(matches)
    if path_exists(spark, store):
        digests = digests.join(summaries(spark, store).select("season", "matches").distinct(), ["season", "matches"], "left_anti")
    changed = cut_lineage(digests)
    seasons = sorted(r["season"] for r in changed.select("season").collect())
    if seasons:
        own = cut_lineage(matches.where(F.col("season").isin(seasons)))
        standings = cut_lineage(S.build_standings(R.team_matches(own, competitions), S.partitions_for(own)))
        rates = standings.select(*FE.ROW_KEY, *FE.cumulative_columns())
        rows = rates.join(FE.final_targets(standings, competitions), ["league", "season", "team"], "left")
        found = summarise(cut_lineage(rows)).join(changed, "season")
        found.repartition("season").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("season").parquet(store)
    return seasons


def summaries(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(store)


def compare_seasons(stored: DataFrame, target: str = TARGET) -> DataFrame:
    """The largest gap between the distribution functions of every column in every two seasons.

    Between two points of a summary its function is taken as the middle of the two
    shares around it. ``statistic`` is null if either season has no value.
    """
    a = stored.select("column_name", F.col("season").alias("season_a"), F.col("n").alias("n_a"), F.col("points").alias("a"))
    b = stored.select("column_name", F.col("season").alias("season_b"), F.col("n").alias("n_b"), F.col("points").alias("b"))
    pairs = a.join(b, "column_name").where("season_a < season_b")
    key = ["column_name", "season_a", "season_b"]

    def tagged(side: str):
        return F.transform(side, lambda point: F.struct(F.lit(side).alias("side"), point.alias("point")))

    both = pairs.where("n_a > 0 AND n_b > 0").select(*key, F.inline(F.concat(tagged("a"), tagged("b"))))
    points = both.groupBy(*key, F.col("point.value").alias("value")).agg(
        *[F.max(F.when(F.col("side") == side, F.col("point"))).alias(side) for side in ("a", "b")])
    order = Window.partitionBy(*key).orderBy("value")
    back, ahead = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)

    def share(side: str, edge: str):
        last = F.coalesce(F.last(f"{side}.upto", ignorenulls=True).over(back), F.lit(0.0))
        following = F.coalesce(F.first(f"{side}.below", ignorenulls=True).over(ahead), F.lit(1.0))
        return F.coalesce(F.col(f"{side}.{edge}"), (last + following) / 2)

    gaps = [F.abs(share("a", edge) - share("b", edge)) for edge in ("below", "upto")]
    largest = points.select(*key, F.greatest(*gaps).alias("gap")).groupBy(*key).agg(F.max("gap").alias("gap"))
    role = F.when(F.col("column_name") == target, F.lit("target")).otherwise(F.lit("feature"))
    return pairs.join(largest, key, "left").select(
        "column_name", role.alias("role"), "season_a", "season_b", "n_a", "n_b", F.col("gap").alias("statistic"))


def drift_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every season of the stored results, and compare all pairs of seasons."""
    store = os.path.join(new_folder(spark, "drift-history"), "summaries")
    refresh_summaries(spark, R.clean_results(tables.match_results(spark, data_dir)), tables.competitions(spark, data_dir), store)
    return compare_seasons(summaries(spark, store))
