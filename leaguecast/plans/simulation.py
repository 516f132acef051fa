"""The rest of a season played out many times, for every team's chances at the end."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguecast.plans import results as R
from leaguecast.plans import standings as S
from leaguecast.plans.names import with_team_names
from leaguecast.sources import tables

#: A chance estimated from this many seasons has a standard error of at most 0.0036.
SEASONS = 20_000
#: Seasons that one task row plays at once; a league's blocks run side by side.
BLOCK = 2_000
RULES = ["win_points", "draw_points", "loss_points", "top_zone", "relegation_from"]


def latest_seasons(results: DataFrame) -> DataFrame:
    """The matches of each league's latest season."""
    latest = results.groupBy("league").agg(F.max("season").alias("season"))
    return results.join(latest, S.KEY)


def season_state(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """One row per league-season: its rules, its mean goals, the sums of every team and the meetings played."""
    sides = R.team_matches(results, competitions)
    sums = sides.groupBy(*S.TEAM_KEY).agg(F.count("*").alias("played"), *[F.sum(c).alias(c) for c in ("points", "gf", "ga")])
    teams = sums.groupBy(*S.KEY).agg(F.array_sort(F.collect_list(F.struct("team", "played", "points", "gf", "ga"))).alias("teams"))
    goals = results.groupBy(*S.KEY).agg(F.avg("home_goals").alias("home_mean"), F.avg("away_goals").alias("away_mean"),
                                        F.collect_set(F.struct("home_team", "away_team")).alias("meetings"))
    return R.with_rules(teams.join(goals, S.KEY), competitions).select(*S.KEY, "teams", "meetings", "home_mean", "away_mean", *RULES)


def _mean(value: np.ndarray) -> np.ndarray:
    """A Poisson mean: 0 where it is negative or undefined."""
    return np.where(np.isfinite(value) & (value > 0), value, 0.0)


def play_block(season: pd.Series, seed: int, size: int) -> pd.DataFrame:
    """Play the meetings left ``size`` times and sum up final points and places of every team."""
    names = [t["team"] for t in season["teams"]]
    n, at = len(names), {name: k for k, name in enumerate(names)}
    played, points, gf, ga = (np.array([t[c] for t in season["teams"]], np.int64) for c in ("played", "points", "gf", "ga"))
    left = np.ones((n, n), bool)
    np.fill_diagonal(left, False)
    for m in season["meetings"]:
        left[at[m["home_team"]], at[m["away_team"]]] = False
    home, away = np.nonzero(left)
    with np.errstate(all="ignore"):
        mean = np.float64(season["home_mean"] + season["away_mean"]) / 2
        attack, defence = gf / played / mean, ga / played / mean
        home_mean, away_mean = _mean(season["home_mean"] * attack[home] * defence[away]), _mean(season["away_mean"] * attack[away] * defence[home])
    rng = np.random.default_rng(seed)
    total, scored, conceded = (np.repeat(v[:, None], size, 1) for v in (points, gf, ga))
    win, draw, loss = (int(season[c]) for c in ("win_points", "draw_points", "loss_points"))
    for h, a, home_rate, away_rate in zip(home, away, home_mean, away_mean):
        x, y = rng.poisson(home_rate, size), rng.poisson(away_rate, size)
        total[h] += np.select([x > y, x == y], [win, draw], loss)
        total[a] += np.select([y > x, x == y], [win, draw], loss)
        scored[h] += x
        conceded[h] += y
        scored[a] += y
        conceded[a] += x
    # Names are in order, so a stable sort leaves equal teams by name.
    order = np.lexsort((-scored, conceded - scored, -total), axis=0)
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(1, n + 1)[:, None], 0)
    return pd.DataFrame({
        "league": season["league"], "season": season["season"], "team": names, "current_points": points,
        "matches_left": left.sum(0) + left.sum(1), "n": size, "points": total.sum(1), "champion": (place == 1).sum(1),
        "top_zone": (place <= season["top_zone"]).sum(1), "relegation": (place >= season["relegation_from"]).sum(1)})


def simulate_seasons(results: DataFrame, competitions: DataFrame, seasons: int = SEASONS) -> DataFrame:
    """Every team's chances when the meetings left are played out, in ``results`` of one season per league.

    Goals are independent Poisson numbers; their means follow from the league's
    home and away goals and both teams' goals for and against. Seeds depend on
    league and block alone, so a repeated task gives equal numbers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                # Only one league-season at a time becomes Python objects, which take many times the memory.
                row = pd.Series(batch.slice(k, 1).to_pylist()[0], dtype=object)
                played = play_block(row, zlib.crc32(f"{row['league']}:{row['block']}".encode()), min(BLOCK, seasons - row["block"] * BLOCK))
                yield pa.RecordBatch.from_pandas(played, schema=out, preserve_index=False)

    blocks = season_state(results, competitions).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit((seasons - 1) // BLOCK))))
    counted = ["n", "points", "champion", "top_zone", "relegation"]
    schema = "league string, season string, team string, current_points int, matches_left int, " + ", ".join(f"{c} long" for c in counted)
    types = {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}
    out = pa.schema([(name, types[kind]) for name, kind in (c.split() for c in schema.split(", "))])
    sums = blocks.repartition("league", "block").mapInArrow(run, schema).groupBy(*S.TEAM_KEY, "current_points", "matches_left").agg(
        *[F.sum(c).alias(c) for c in counted])
    share = lambda c: F.col(c) / F.col("n")
    return sums.select(*S.TEAM_KEY, "current_points", "matches_left", share("points").alias("expected_points"),
                       *[share(c).alias(f"p_{c}") for c in counted[2:]])


def season_simulation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chances of every team in its league's latest season."""
    stored = tables.match_results(spark, data_dir)
    return simulate_seasons(latest_seasons(with_team_names(R.clean_results(stored), stored)), tables.competitions(spark, data_dir))
