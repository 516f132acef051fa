"""Team-round features kept current as fixtures documents land.

Every team-round is stored with its table totals, its matches and the team's
running state after them (recent results, weighted form, runs, opponents met).
A landed match continues from the state stored for the round before it, so a
match in order costs one round, and a late one replays only the rounds of its
league-season from its own on. Features are a projection of the stored rows.

A micro-batch writes the rounds of its league-seasons to a folder of its own
and then lists them in ``heads``. The newest listed folder of a league-season
holds its rounds; folders are never changed afterwards. A batch starts from
what the batches before it listed, so one that is replayed after a stop gives
the same rows, and league-seasons without new matches stay as stored.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguecast.functions.columns import ratio
from leaguecast.plans import features as FT
from leaguecast.plans import results as R
from leaguecast.plans import standings as S
from leaguecast.session import checkpoint_dir, path_exists
from leaguecast.sources import payloads as P
from leaguecast.sources import tables
from leaguecast.streaming import refresh

TOTALS = ["played", "points", "goals_for", "goals_against"]
MATCH = "struct<match_id:bigint,side:int,opponent:string,gf:int,ga:int,outcome:string,points:int>"
STATE = ("struct<n:int,recent:array<struct<outcome:string,points:int>>,ewm_points:double,ewm_goal_diff:double,"
         "unbeaten:int,longest_unbeaten:int,opponent_positions:bigint>")
ROUNDS_SCHEMA = (f"team string, gameweek int, {', '.join(f'{c} int' for c in TOTALS)}, position int, "
                 f"matches array<{MATCH}>, before {STATE}, after {STATE}, batch_id int, league string, season string")
#: Results that form and momentum look back on.
RECENT = 5
#: The batch id of the rounds that the stored results give before any document lands.
FIRST = -1


def _empty_state() -> Column:
    return F.struct(F.lit(0), F.array(), F.lit(0.0), F.lit(0.0), F.lit(0), F.lit(0), F.lit(0)).cast(STATE)


def _after_match(state: Column, match: Column) -> Column:
    """The running state after one more match, given with the opponent's position at its round."""
    recent = F.when(F.size(state["recent"]) < RECENT, state["recent"]).otherwise(F.slice(state["recent"], 2, RECENT - 1))
    unbeaten = F.when(match["outcome"] == "L", 0).otherwise(state["unbeaten"] + 1)

    def weighted(old: Column, value: Column) -> Column:
        return F.when(state["n"] == 0, value).otherwise(old + (value - old) / 3)

    return F.struct(
        state["n"] + 1,
        F.concat(recent, F.array(F.struct(match["outcome"].alias("outcome"), match["points"].alias("points")))),
        weighted(state["ewm_points"], match["points"].cast("double")),
        weighted(state["ewm_goal_diff"], (match["gf"] - match["ga"]).cast("double")),
        unbeaten,
        F.greatest(state["longest_unbeaten"], unbeaten),
        state["opponent_positions"] + match["position"],
    ).cast(STATE)


def _events(team_matches: DataFrame) -> DataFrame:
    """Team-match rows as (team key, round, match)."""
    side = F.when(F.col("venue") == "home", 0).otherwise(1)
    match = F.struct("match_id", side.alias("side"), "opponent", "gf", "ga", "outcome", "points").cast(MATCH)
    return team_matches.select(*S.TEAM_KEY, "gameweek", match.alias("match"))


def advance(stored: DataFrame | None, landed: DataFrame, partitions: int | None = None) -> DataFrame:
    """The rounds of the league-seasons of ``landed`` (team-match rows), continued from the ``stored`` rounds.

    Rounds before a league-season's first new match are taken over as they are.
    Without stored rounds this is a full build.
    """
    events = _events(landed).withColumns({**{c: F.lit(None).cast("int") for c in TOTALS}, "seed": F.lit(None).cast(STATE)})
    kept = None
    if stored is not None:
        first = landed.groupBy(*S.KEY).agg(F.min("gameweek").alias("first"))
        whole = Window.partitionBy(*S.KEY)
        # A match beyond the last round also opens the rounds in between.
        marked = stored.join(first, S.KEY).withColumn("since", F.least("first", F.max("gameweek").over(whole) + 1))
        kept = marked.where(F.col("gameweek") < F.col("since"))
        replayed = marked.where(F.col("gameweek") >= F.col("since")).select(
            *S.TEAM_KEY, "gameweek", F.explode("matches").alias("match"))
        seeds = kept.where(F.col("gameweek") == F.col("since") - 1).select(
            *S.TEAM_KEY, "gameweek", *TOTALS, F.col("after").alias("seed"))
        events = events.unionByName(replayed, allowMissingColumns=True).unionByName(seeds, allowMissingColumns=True)
    rounds = _replay(events, partitions)
    return rounds if kept is None else rounds.unionByName(kept.select(*rounds.columns))


def _replay(events: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rounds from matches, and from one seed for every team that has earlier rounds."""
    rows = S.by_league_season(events, partitions).withColumns({
        "start": F.min("gameweek").over(Window.partitionBy(*S.TEAM_KEY)),
        "end": F.max("gameweek").over(Window.partitionBy(*S.KEY)),
    })
    spread = F.when(F.col("gameweek") == F.col("start"), F.sequence("start", "end")).otherwise(F.array("gameweek"))
    rows = rows.withColumn("round", F.explode(spread))
    own = F.col("round") == F.col("gameweek")
    of_match = {"played": F.lit(1), "points": F.col("match.points"), "goals_for": F.col("match.gf"), "goals_against": F.col("match.ga")}
    value = {c: F.when(F.col("match").isNotNull(), m).otherwise(F.col(c)) for c, m in of_match.items()}
    per_round = rows.groupBy(*S.TEAM_KEY, F.col("round").alias("gameweek")).agg(
        *[F.coalesce(F.sum(F.when(own, v)), F.lit(0)).alias(c) for c, v in value.items()],
        F.array_sort(F.collect_list(F.when(own, F.col("match")))).alias("matches"),
        F.max_by("seed", F.when(own & F.col("seed").isNotNull(), 1)).alias("seed"))

    team = Window.partitionBy(*S.TEAM_KEY).orderBy("gameweek")
    so_far = team.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    table = per_round.withColumns({c: F.sum(c).over(so_far).cast("int") for c in TOTALS})
    order = Window.partitionBy(*S.KEY, "gameweek").orderBy(
        F.desc("points"), F.desc(F.col("goals_for") - F.col("goals_against")), F.desc("goals_for"), "team")
    table = table.withColumn("position", F.row_number().over(order))
    # A league has few teams, so each round carries its whole table to look opponents up.
    places = F.map_from_entries(F.collect_list(F.struct("team", "position")).over(Window.partitionBy(*S.KEY, "gameweek")))
    placed = F.transform("matches", lambda m: m.withField("position", F.try_element_at(F.col("places"), m["opponent"])))
    table = table.withColumn("places", places).withColumn("placed", placed)
    past = F.flatten(F.collect_list("placed").over(so_far))
    seed = F.coalesce(F.first("seed", ignorenulls=True).over(so_far), _empty_state())
    states = table.withColumns({"past": past, "start": seed}).withColumn("after", F.aggregate("past", F.col("start"), _after_match))
    return states.withColumn("before", F.lag("after").over(team)).where(F.col("seed").isNull()).select(
        *S.TEAM_KEY, "gameweek", *TOTALS, "position", "matches", "before", "after")


def current_rounds(spark: SparkSession, store: str, until: int | None = None) -> DataFrame:
    """The newest stored rounds of every league-season, or those that batch ``until`` started from."""
    heads = spark.read.schema("league string, season string, batch_id int").parquet(os.path.join(store, "heads"))
    if until is not None:
        heads = heads.where(F.col("batch_id") < until)
    newest = heads.groupBy(*S.KEY).agg(F.max("batch_id").alias("batch_id"))
    rounds = spark.read.schema(ROUNDS_SCHEMA).parquet(os.path.join(store, "team_rounds"))
    return rounds.join(newest, [*S.KEY, "batch_id"]).drop("batch_id")


def _store_rounds(rounds: DataFrame, store: str, batch_id: int, partitions: int | None = None) -> None:
    path = os.path.join(store, "team_rounds", f"batch_id={batch_id}")
    S.by_league_season(rounds, partitions).write.mode("overwrite").partitionBy(*S.KEY).parquet(path)
    written = rounds.sparkSession.read.schema(ROUNDS_SCHEMA).parquet(path)
    written.select(*S.KEY).distinct().write.mode("overwrite").parquet(os.path.join(store, "heads", f"batch_id={batch_id}"))


class FeatureRefresh:
    """The per-batch handler: ``results`` are the stored match records as they were when ``store`` was begun."""

    def __init__(self, results: DataFrame, competitions: DataFrame, store: str):
        self.results, self.competitions, self.store = results, competitions, store

    def begin(self) -> None:
        """Build the rounds of the stored results, unless an earlier run did."""
        if not path_exists(self.results.sparkSession, os.path.join(self.store, "heads", f"batch_id={FIRST}", "_SUCCESS")):
            matches = R.team_matches(R.clean_results(self.results), self.competitions)
            partitions = S.partitions_for(self.results)
            _store_rounds(advance(None, matches, partitions), self.store, FIRST, partitions)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        landed = P.complete_matches(refresh.land_batch(batch, batch_id, self.results, self.store))
        if not landed.isEmpty():
            stored = current_rounds(batch.sparkSession, self.store, batch_id)
            _store_rounds(advance(stored, R.team_matches(landed, self.competitions)), self.store, batch_id)


def team_round_features(rounds: DataFrame, competitions: DataFrame) -> DataFrame:
    """Features of stored rounds: the table at the round itself, form and opponents from the matches before it."""
    state = F.coalesce("before", _empty_state())
    rows = R.with_rules(rounds.withColumn("state", state), competitions)
    n, recent = F.col("state.n"), F.col("state.recent")
    form = F.aggregate(recent, F.lit(0), lambda total, r: total + r["points"])
    score = lambda r: F.when(r["outcome"] == "W", FT.MOMENTUM_SCORES["W"]).when(r["outcome"] == "D", FT.MOMENTUM_SCORES["D"]).otherwise(FT.MOMENTUM_SCORES["L"])
    weights = F.array(*map(F.lit, FT.MOMENTUM_WEIGHTS_TENTHS))
    momentum = F.aggregate(F.transform(recent, lambda r, i: score(r) * F.get(weights, i)), F.lit(0), lambda total, x: total + x)
    pace = F.when(F.col("gameweek") > 0, F.col("points") / F.col("gameweek")).otherwise(0.0)
    return rows.select(
        *S.TEAM_KEY, "gameweek",
        F.col("position").alias("current_position"),
        F.col("points").alias("current_points"),
        ratio("points", "played").alias("points_per_game"),
        form.alias("form_last_5_points"),
        ratio(form, F.size(recent)).alias("form_last_5_ppg"),
        *[F.when(n >= 3, F.col(f"state.{c}")).otherwise(0.0).alias(c) for c in ("ewm_points", "ewm_goal_diff")],
        F.col("state.longest_unbeaten").alias("longest_unbeaten_streak"),
        (momentum / 10.0).alias("momentum_score"),
        F.when(n > 0, F.col("state.opponent_positions") / n).otherwise((F.col("n_teams") + 1) / 2.0).alias("avg_opponent_position"),
        (pace * F.col("n_rounds")).alias("projected_final_points"),
    )


def run_feature_refresh(spark: SparkSession, payload_dir: str, results: DataFrame, competitions: DataFrame,
                        root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Land every document not yet seen and return the features of the league-seasons that ever gained a match.

    ``root`` holds the stream checkpoint and the stored rounds, for the next
    run to go on from; by default a new folder under the session's shared
    checkpoint directory.
    """
    root = root or os.path.join(checkpoint_dir(spark), f"feature-refresh-{uuid.uuid4().hex}")
    store = os.path.join(root, "store")
    handler = FeatureRefresh(results, competitions, store)
    handler.begin()
    query = refresh.start_stream(spark, payload_dir, handler, os.path.join(root, "checkpoint"), files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    rounds = current_rounds(spark, store)
    if path_exists(spark, os.path.join(store, "new_matches")):
        gained = spark.read.parquet(os.path.join(store, "new_matches")).select(*S.KEY).distinct()
        rounds = rounds.join(gained, S.KEY, "left_semi")
    else:
        rounds = rounds.limit(0)
    return team_round_features(rounds, competitions)


def streaming_feature_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features after the landed fixtures documents of ``data_dir``."""
    return run_feature_refresh(spark, tables.table_path(data_dir, "fixture_payloads"), tables.match_results(spark, data_dir),
                               tables.competitions(spark, data_dir))


def _rebuilt(sql: str) -> str:
    return sql.replace("FROM match_results", "FROM all_results")


# DuckDB statement of what the stream must equal: every feature rebuilt from all matches.
STREAMING_FEATURE_REFRESH_SQL = f"""
WITH {refresh.LANDED_RESULTS_SQL},
c AS ({_rebuilt(FT.CUMULATIVE_RATES_SQL)}), f AS ({_rebuilt(FT.ROLLING_FORM_SQL)}), e AS ({_rebuilt(FT.EWM_FORM_SQL)}),
s AS ({_rebuilt(FT.STREAKS_AND_MOMENTUM_SQL)}), o AS ({_rebuilt(FT.SCHEDULE_STRENGTH_SQL)}), p AS ({_rebuilt(FT.PACE_PROJECTION_SQL)})
SELECT league, season, team, gameweek, current_position, current_points, points_per_game, f.points AS form_last_5_points,
       f.ppg AS form_last_5_ppg, ewm_points, ewm_goal_diff, longest_unbeaten_streak, momentum_score, avg_opponent_position,
       projected_final_points
FROM c JOIN (SELECT * FROM f WHERE "window" = 5) f USING (league, season, team, gameweek)
  JOIN e USING (league, season, team, gameweek) JOIN s USING (league, season, team, gameweek)
  JOIN o USING (league, season, team, gameweek) JOIN p USING (league, season, team, gameweek)
WHERE EXISTS (SELECT 1 FROM new_matches n WHERE n.league = c.league AND n.season = c.season)
"""
