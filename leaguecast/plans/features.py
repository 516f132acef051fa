"""Point-in-time team features for every standings row.

Two clocks share a row: standings columns include round ``g`` itself, while
history features cover only the team's matches with ``gameweek < g``.

History features are computed once per team-match row as running state over
``Window.partitionBy(league, season, team).orderBy(gameweek, match_id, venue)``
(home before away for a team playing itself), then attached to the standings
rows with the strict as-of attach. Every window partition is one team-season,
so its size is fixed by the schedule however many leagues are processed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguecast.functions.columns import nan_to_null, ratio
from leaguecast.operators.asof import attach_latest_before
from leaguecast.session import cut_lineage
from leaguecast.plans import results as R
from leaguecast.plans import standings as S
from leaguecast.sources import tables

TEAM_KEY = ["league", "season", "team"]
ROW_KEY = ["league", "season", "team", "gameweek"]
FORM_WINDOWS = (3, 5, 10)
FORM_MEASURES = ("points", "wins", "draws", "losses", "goals_for", "goals_against", "goal_diff", "ppg")
# Momentum weights in tenths, from the oldest of the last five results to the newest.
MOMENTUM_WEIGHTS_TENTHS = (5, 7, 9, 10, 10)
# Momentum score of each outcome.
MOMENTUM_SCORES = {"W": 3, "D": 1, "L": -1}
TOP_TIER_MAX_POSITION = 6
BOTTOM_TIER_SIZE = 6

GROUPS = ("form", "ewm", "venue", "goals", "streaks", "schedule", "tiers")


def _venue_rank() -> Column:
    return F.when(F.col("venue") == "home", F.lit(0)).otherwise(F.lit(1))


def _team_window() -> Window:
    return Window.partitionBy(*TEAM_KEY).orderBy("gameweek", "match_id", "_venue_rank")


def _running(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _opponent_standing(team_matches: DataFrame, standings: DataFrame) -> DataFrame:
    """Each team-match row with the opponent's standing at the match's own round."""
    opp = standings.select(
        "league", "season", F.col("team").alias("opponent"), "gameweek",
        F.col("position").alias("opp_position"), F.col("points").alias("opp_points"),
    )
    return team_matches.join(opp, ["league", "season", "opponent", "gameweek"], "left")


def _state_fields(groups) -> tuple[list[Column], list[Column]]:
    """Running-state expressions per team-match row, in two passes.

    The second pass reads first-pass columns (run lengths need the index of
    the latest non-win first).
    """
    wt = _team_window()
    wc = _running(wt)
    is_w, is_d, is_l = (F.col("outcome") == c for c in ("W", "D", "L"))
    first: list[Column] = [F.row_number().over(wt).alias("n")]
    second: list[Column] = [F.col("n")]
    if "form" in groups:
        for w in FORM_WINDOWS:
            ww = wt.rowsBetween(1 - w, Window.currentRow)
            first += [
                F.count(F.lit(1)).over(ww).alias(f"f{w}_n"),
                F.sum("points").over(ww).alias(f"f{w}_points"),
                F.count_if(is_w).over(ww).alias(f"f{w}_wins"),
                F.count_if(is_d).over(ww).alias(f"f{w}_draws"),
                F.count_if(is_l).over(ww).alias(f"f{w}_losses"),
                F.sum("gf").over(ww).alias(f"f{w}_gf"),
                F.sum("ga").over(ww).alias(f"f{w}_ga"),
            ]
            second += [F.col(f"f{w}_{m}") for m in ("n", "points", "wins", "draws", "losses", "gf", "ga")]
    if "ewm" in groups:
        xs = F.collect_list(F.struct(
            F.col("points").cast("double").alias("p"), F.col("gf").cast("double").alias("f"),
            F.col("ga").cast("double").alias("a"), (F.col("gf") - F.col("ga")).cast("double").alias("d"),
        )).over(wc)
        first.append(xs.alias("_ewm_xs"))
        def step(acc, x):
            return F.struct(*[(acc[k] + (x[k] - acc[k]) / 3).alias(k) for k in ("p", "f", "a", "d")])

        second.append(F.aggregate("_ewm_xs", F.get(F.col("_ewm_xs"), 0), step).alias("ewm"))
    if "venue" in groups:
        for v in ("home", "away"):
            at = F.col("venue") == v
            first += [
                F.count_if(at).over(wc).alias(f"{v}_n"),
                F.sum(F.when(at, F.col("points")).otherwise(0)).over(wc).alias(f"{v}_points"),
                F.sum(F.when(at, F.col("gf")).otherwise(0)).over(wc).alias(f"{v}_gf"),
                F.count_if(at & is_w).over(wc).alias(f"{v}_wins"),
            ]
            second += [F.col(f"{v}_{m}") for m in ("n", "points", "gf", "wins")]
    if "goals" in groups:
        gf, ga = F.col("gf"), F.col("ga")
        conds = {
            "clean_sheets": ga == 0, "failed_to_score": gf == 0, "wins_to_nil": is_w & (ga == 0),
            "btts": (gf > 0) & (ga > 0), "scored_2plus": gf >= 2, "scored_3plus": gf >= 3,
            "conceded_2plus": ga >= 2, "high_scoring": (gf + ga) >= 3,
        }
        first += [F.count_if(c).over(wc).alias(f"g_{k}") for k, c in conds.items()]
        second += [F.col(f"g_{k}") for k in conds]
    if "streaks" in groups:
        first += [
            F.max(F.when(~is_w, F.col("n_"))).over(wc).alias("_last_nonwin"),
            F.last(F.when(~is_w, F.col("outcome")), ignorenulls=True).over(wc).alias("_last_nonwin_outcome"),
            F.max(F.when(is_l, F.col("n_"))).over(wc).alias("_last_loss"),
            F.least(F.col("n_"), F.lit(len(MOMENTUM_WEIGHTS_TENTHS))).alias("_k"),
        ]
        score = (F.when(is_w, MOMENTUM_SCORES["W"]).when(is_d, MOMENTUM_SCORES["D"])
                 .otherwise(MOMENTUM_SCORES["L"]))
        first += [F.lag(score, i).over(wt).alias(f"_sc{i}") for i in range(len(MOMENTUM_WEIGHTS_TENTHS))]
        weights = F.array(*[F.lit(x) for x in MOMENTUM_WEIGHTS_TENTHS])
        trailing_wins = F.col("n") - F.coalesce(F.col("_last_nonwin"), F.lit(0))
        win_run = F.when(F.col("outcome") == "W", trailing_wins).otherwise(0)
        unbeaten_run = F.when(F.col("outcome") != "L",
                              F.col("n") - F.coalesce(F.col("_last_loss"), F.lit(0))).otherwise(0)
        momentum = sum(
            F.when(F.lit(i) < F.col("_k"), F.col(f"_sc{i}") * F.element_at(weights, F.col("_k") - i)).otherwise(0)
            for i in range(len(MOMENTUM_WEIGHTS_TENTHS))
        )
        second += [
            trailing_wins.alias("cur_win"),
            (trailing_wins + F.when(F.col("_last_nonwin_outcome") == "D", 1).otherwise(0)).alias("cur_unbeaten"),
            F.when(F.col("_last_nonwin_outcome") == "L", 1).otherwise(0).alias("cur_loss"),
            F.when(F.col("_last_nonwin_outcome").isNotNull(), 1).otherwise(0).alias("cur_winless"),
            F.max(win_run).over(wc).alias("longest_win"),
            F.max(unbeaten_run).over(wc).alias("longest_unbeaten"),
            momentum.alias("momentum_tenths"),
        ]
    if "stats" in groups:
        for st in tables.STAT_NAMES:
            for part in ("n", "s", "q"):
                c = f"st_{part}_{st}"
                first.append(F.sum(F.coalesce(F.col(c), F.lit(0))).over(wc).alias(c))
                second.append(F.col(c))
    if "schedule" in groups or "tiers" in groups:
        pos = F.col("opp_position")
        top = pos <= TOP_TIER_MAX_POSITION
        bottom = pos >= F.col("n_teams") - (BOTTOM_TIER_SIZE - 1)
        if "schedule" in groups:
            first += [
                F.count(pos).over(wc).alias("opp_found"),
                F.sum(pos).over(wc).alias("opp_pos_sum"),
                F.sum(F.col("opp_points")).over(wc).alias("opp_pts_sum"),
                F.count_if(top).over(wc).alias("faced_top"),
                F.count_if(bottom).over(wc).alias("faced_bottom"),
            ]
            second += [F.col(c) for c in ("opp_found", "opp_pos_sum", "opp_pts_sum", "faced_top", "faced_bottom")]
        if "tiers" in groups:
            tier = F.when(top, "top").when(bottom, "bottom").when(pos.isNotNull(), "mid")
            for t in ("top", "mid", "bottom"):
                first += [
                    F.count_if(tier == t).over(wc).alias(f"t_{t}_n"),
                    F.sum(F.when(tier == t, F.col("points")).otherwise(0)).over(wc).alias(f"t_{t}_points"),
                ]
                second += [F.col(f"t_{t}_n"), F.col(f"t_{t}_points")]
    return first, second


def history_state(team_matches: DataFrame, standings: DataFrame, competitions: DataFrame, groups=GROUPS,
                  match_stats: DataFrame | None = None) -> DataFrame:
    """Standings rows with ``hist``: the running state after the team's latest
    match before the row's round (null when there is none).

    The "stats" group needs ``match_stats``; its running count, sum and sum
    of squares per statistic give the mean and sample spread.
    """
    groups = set(groups)
    if match_stats is None:
        groups.discard("stats")
    tm = team_matches
    if "schedule" in groups or "tiers" in groups:
        tm = R.with_rules(_opponent_standing(tm, standings), competitions)
    if "stats" in groups:
        tm = _with_stat_sums(tm, match_stats)
    tm = tm.withColumn("_venue_rank", _venue_rank()).withColumn("n_", F.row_number().over(_team_window()))
    first, second = _state_fields(groups)
    keep = [*TEAM_KEY, "gameweek", "match_id", "_venue_rank", "outcome"]
    stage1 = tm.select(*keep, *first)
    stage2 = stage1.select(*keep, F.struct(*second).alias("hist"))
    return attach_latest_before(
        standings, stage2, TEAM_KEY, "gameweek", "hist", [F.col("match_id"), F.col("_venue_rank")]
    )


def _n() -> Column:
    return F.coalesce(F.col("hist.n"), F.lit(0))


def _int(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast("int")


def cumulative_columns() -> list[Column]:
    """Standing copies and per-match rates, including round g itself."""
    return [
        F.col("position").alias("current_position"),
        F.col("points").alias("current_points"),
        F.col("played").alias("matches_played"),
        F.col("won").alias("wins"),
        F.col("drawn").alias("draws"),
        F.col("lost").alias("losses"),
        F.col("goals_for"), F.col("goals_against"), F.col("goal_difference"),
        ratio("points", "played").alias("points_per_game"),
        ratio("won", "played").alias("win_rate"),
        ratio("drawn", "played").alias("draw_rate"),
        ratio("lost", "played").alias("loss_rate"),
        ratio("goals_for", "played").alias("goals_per_game"),
        ratio("goals_against", "played").alias("goals_conceded_per_game"),
        ratio("goal_difference", "played").alias("goal_diff_per_game"),
    ]


def form_values(w: int) -> dict[str, Column]:
    """Form over the last ``w`` history matches (fewer if history is shorter)."""
    def h(m):
        return F.col(f"hist.f{w}_{m}")

    return {
        "points": _int(h("points")), "wins": _int(h("wins")), "draws": _int(h("draws")),
        "losses": _int(h("losses")), "goals_for": _int(h("gf")), "goals_against": _int(h("ga")),
        "goal_diff": _int(h("gf") - h("ga")), "ppg": ratio(h("points"), h("n")),
    }


def form_columns() -> list[Column]:
    return [c.alias(f"form_last_{w}_{m}") for w in FORM_WINDOWS for m, c in form_values(w).items()]


def ewm_columns() -> list[Column]:
    ready = _n() >= 3
    return [
        F.when(ready, F.col(f"hist.ewm.{k}")).otherwise(0.0).alias(f"ewm_{name}")
        for k, name in (("p", "points"), ("f", "goals_for"), ("a", "goals_against"), ("d", "goal_diff"))
    ]


def venue_columns() -> list[Column]:
    def h(v, m):
        return F.col(f"hist.{v}_{m}")

    home_ppg, away_ppg = ratio(h("home", "points"), h("home", "n")), ratio(h("away", "points"), h("away", "n"))
    both = (F.coalesce(h("home", "n"), F.lit(0)) > 0) & (F.coalesce(h("away", "n"), F.lit(0)) > 0)
    return [
        _int(h("home", "points")).alias("home_points"), _int(h("away", "points")).alias("away_points"),
        home_ppg.alias("home_ppg"), away_ppg.alias("away_ppg"),
        ratio(h("home", "gf"), h("home", "n")).alias("home_goals_per_game"),
        ratio(h("away", "gf"), h("away", "n")).alias("away_goals_per_game"),
        ratio(h("home", "wins"), h("home", "n")).alias("home_win_rate"),
        ratio(h("away", "wins"), h("away", "n")).alias("away_win_rate"),
        F.when(both, home_ppg - away_ppg).otherwise(0.0).alias("home_away_ppg_diff"),
    ]


def goal_columns() -> list[Column]:
    def g(k):
        return F.col(f"hist.g_{k}")

    n = _n()
    return [
        _int(g("clean_sheets")).alias("clean_sheets"),
        _int(g("failed_to_score")).alias("failed_to_score"),
        _int(g("wins_to_nil")).alias("wins_to_nil"),
        ratio(g("clean_sheets"), n).alias("clean_sheet_rate"),
        ratio(g("btts"), n).alias("btts_rate"),
        ratio(g("scored_2plus"), n).alias("scored_2plus_rate"),
        ratio(g("scored_3plus"), n).alias("scored_3plus_rate"),
        ratio(g("conceded_2plus"), n).alias("conceded_2plus_rate"),
        ratio(g("high_scoring"), n).alias("high_scoring_rate"),
        ratio(g("clean_sheets") - g("conceded_2plus"), n).alias("defensive_solidity"),
    ]


def streak_columns() -> list[Column]:
    def h(k):
        return F.col(f"hist.{k}")

    return [
        _int(h("cur_win")).alias("current_win_streak"),
        _int(h("cur_unbeaten")).alias("current_unbeaten_streak"),
        _int(h("cur_loss")).alias("current_loss_streak"),
        _int(h("cur_winless")).alias("current_winless_streak"),
        _int(h("longest_win")).alias("longest_win_streak"),
        _int(h("longest_unbeaten")).alias("longest_unbeaten_streak"),
        (F.coalesce(h("momentum_tenths"), F.lit(0)) / 10.0).alias("momentum_score"),
    ]


def schedule_columns() -> list[Column]:
    def h(k):
        return F.col(f"hist.{k}")

    neutral = (F.col("n_teams") + 1) / 2.0
    found = F.coalesce(h("opp_found"), F.lit(0))
    avg_pos = F.when(found > 0, h("opp_pos_sum") / found).otherwise(neutral)
    return [
        avg_pos.cast("double").alias("avg_opponent_position"),
        F.when(found > 0, h("opp_pts_sum") / found).otherwise(0.0).cast("double").alias("avg_opponent_points"),
        _int(h("faced_top")).alias("faced_top6"),
        _int(h("faced_bottom")).alias("faced_bottom6"),
        F.when(_n() > 0, avg_pos).cast("double").alias("sos_difficulty"),
    ]


def tier_columns() -> list[Column]:
    def h(k):
        return F.col(f"hist.{k}")

    return [
        ratio(h("t_top_points"), h("t_top_n")).alias("vs_top6_ppg"),
        ratio(h("t_mid_points"), h("t_mid_n")).alias("vs_mid_ppg"),
        ratio(h("t_bottom_points"), h("t_bottom_n")).alias("vs_bottom6_ppg"),
        _int(h("t_top_n")).alias("vs_top6_matches"),
        _int(h("t_bottom_n")).alias("vs_bottom6_matches"),
    ]


def pace_columns() -> list[Column]:
    g, r = F.col("gameweek"), F.col("n_rounds")
    rate = F.when(g > 0, F.col("points") / g).otherwise(0.0).cast("double")
    return [
        (r - g).cast("int").alias("matches_remaining"),
        rate.alias("progression_rate"),
        (rate * r).alias("projected_final_points"),
        ratio(g, r).alias("season_completion"),
    ]


def interaction_columns() -> list[Column]:
    """Combinations of the standing at g with history before g."""
    goals_pg, conceded_pg = ratio("goals_for", "played"), ratio("goals_against", "played")
    home_ppg = ratio(F.col("hist.home_points"), F.col("hist.home_n"))
    away_ppg = ratio(F.col("hist.away_points"), F.col("hist.away_n"))
    momentum = F.coalesce(F.col("hist.momentum_tenths"), F.lit(0)) / 10.0
    return [
        (F.col("position") * form_values(5)["ppg"]).alias("position_form_interaction"),
        (goals_pg / (conceded_pg + 0.1)).alias("offensive_defensive_balance"),
        (home_ppg - away_ppg).alias("home_advantage_score"),
        (momentum * (F.col("n_teams") + 1 - F.col("position"))).cast("double").alias("momentum_position_product"),
        (F.col("goal_difference") * F.col("played") / F.col("n_rounds")).cast("double").alias("gd_trajectory"),
    ]


def final_target_columns() -> list[Column]:
    """Points and position at the league's final round, over the whole team-season."""
    whole = Window.partitionBy(*TEAM_KEY)
    at_end = F.col("gameweek") == F.col("n_rounds")
    return [
        F.max(F.when(at_end, F.col("points"))).over(whole).cast("int").alias("target_final_points"),
        F.max(F.when(at_end, F.col("position"))).over(whole).cast("int").alias("target_final_position"),
    ]


def final_targets(standings: DataFrame, competitions: DataFrame) -> DataFrame:
    """One row per team-season: points and position at round ``n_rounds``, null if not reached."""
    ruled = R.with_rules(standings, competitions)
    at_end = F.col("gameweek") == F.col("n_rounds")
    return ruled.groupBy(*TEAM_KEY).agg(
        F.max(F.when(at_end, F.col("points"))).cast("int").alias("target_final_points"),
        F.max(F.when(at_end, F.col("position"))).cast("int").alias("target_final_position"),
    )


# ---------------------------------------------------------------- statistics

def stat_sums(match_stats: DataFrame) -> DataFrame:
    """Per (match_id, team): count, sum and sum of squares of each statistic.

    Exact repeated stats rows count once. A stats row whose home (away) team
    equals the team contributes its home_ (away_) value; names are matched
    exactly, so a differently spelled name contributes nothing, and a team
    playing itself contributes both sides of the one match.
    """
    stats = match_stats.dropDuplicates()
    sides = F.array(*[
        F.struct(F.col(f"{side}_team").alias("team"),
                 *[nan_to_null(f"{side}_{st}").alias(st) for st in tables.STAT_NAMES])
        for side in ("home", "away")
    ])
    long = stats.select("match_id", F.inline(sides))
    aggs = []
    for st in tables.STAT_NAMES:
        v = F.col(st)
        aggs += [F.count(v).alias(f"st_n_{st}"), F.sum(v).alias(f"st_s_{st}"), F.sum(v * v).alias(f"st_q_{st}")]
    return long.groupBy("match_id", "team").agg(*aggs)


def _with_stat_sums(team_matches: DataFrame, match_stats: DataFrame) -> DataFrame:
    """Team-match rows with their own statistics sums; a team playing itself
    carries them on its home row only, so the match counts once."""
    sums = stat_sums(match_stats)
    joined = team_matches.join(sums, ["match_id", "team"], "left")
    keep = (F.col("venue") == "home") | (F.col("team") != F.col("opponent"))
    return joined.withColumns({
        c: F.when(keep, F.col(c)) for c in sums.columns if c.startswith("st_")
    })


ROUNDING = 1e-13


def _stat_values(st: str) -> tuple[Column, Column, Column]:
    """(count, mean, sample std) of one statistic from the attached running sums."""
    n = F.coalesce(F.col(f"hist.st_n_{st}"), F.lit(0)).cast("long")
    total, sq = F.col(f"hist.st_s_{st}"), F.col(f"hist.st_q_{st}")
    mean = F.when(n > 0, total / n)
    around = sq - total * total / n
    # Equal values leave only the rounding of the two sums, which is no spread.
    var = F.when(n > 1, F.when(around > sq * ROUNDING, around / (n - 1)).otherwise(0.0))
    return n, mean, F.sqrt(var)


def stats_columns() -> list[Column]:
    """avg_<stat> then std_<stat> for each statistic, then pass and shot accuracy."""
    cols = []
    for st in tables.STAT_NAMES:
        _, mean, std = _stat_values(st)
        cols += [mean.alias(f"avg_{st}"), std.alias(f"std_{st}")]
    _, acc, _ = _stat_values("accurate_pass")
    _, passes, _ = _stat_values("total_pass")
    _, on_target, _ = _stat_values("ontarget_scoring_att")
    _, shots, _ = _stat_values("total_scoring_att")
    return cols + [(acc / (passes + 0.1)).alias("pass_accuracy"),
                   (on_target / (shots + 0.1)).alias("shot_accuracy")]


def expanding_stats_long() -> Column:
    """One (stat, n_values, avg_value, std_value) struct per statistic, for ``inline``."""
    items = []
    for st in tables.STAT_NAMES:
        n, mean, std = _stat_values(st)
        items.append(F.struct(F.lit(st).alias("stat"), n.alias("n_values"), mean.alias("avg_value"),
                              std.alias("std_value")))
    return F.array(*items)


# ---------------------------------------------------------------- the table

FEATURE_GROUP_COLUMNS = {
    "cumulative": cumulative_columns, "form": form_columns, "ewm": ewm_columns, "venue": venue_columns,
    "goals": goal_columns, "streaks": streak_columns, "schedule": schedule_columns,
    "tiers": tier_columns, "interaction": interaction_columns, "pace": pace_columns,
}


def feature_table(team_matches: DataFrame, standings: DataFrame, competitions: DataFrame,
                  match_stats: DataFrame | None = None) -> DataFrame:
    """One row per standings row: keys, every history, standing and pace
    feature, the statistics features when ``match_stats`` is given, and the
    final targets. Column order puts ``sos_difficulty`` after the pace
    features and the statistics last, so order-dependent pruning is stable.

    All history features come from one running-state window and one as-of
    attach, so the whole table costs a single sort per team-season.
    """
    groups = list(GROUPS) + (["stats"] if match_stats is not None else [])
    state = R.with_rules(history_state(team_matches, standings, competitions, groups, match_stats), competitions)
    sched = schedule_columns()
    cols = (cumulative_columns() + form_columns() + ewm_columns() + venue_columns() + goal_columns()
            + streak_columns() + sched[:4] + tier_columns() + interaction_columns() + pace_columns()
            + [sched[4]])
    if match_stats is not None:
        cols += stats_columns()
    return state.select(*ROW_KEY, *cols, *final_target_columns())


def feature_names(df: DataFrame) -> list[str]:
    """Feature columns of a feature table, in table order."""
    return [c for c in df.columns if c not in ROW_KEY + ["target_final_points", "target_final_position"]]


# ---------------------------------------------------------------- jobs

def _inputs(spark: SparkSession, data_dir: str):
    """Team-match rows and standings, each stored once in the checkpoint folder.

    Both are read by several branches of a feature plan (the spine, the
    opponent lookup, the statistics join). Cutting their lineage after one
    (league, season)-partitioned build means each branch scans a stored
    table instead of re-running cleaning and standings, and a lost executor
    re-reads the checkpoint rather than recomputing the chain.
    """
    comps, stored = tables.competitions(spark, data_dir), tables.match_results(spark, data_dir)
    partitions = S.partitions_for(stored)
    tm = cut_lineage(S.by_league_season(R.team_matches(R.clean_results(stored), comps), partitions))
    standings = cut_lineage(S.build_standings(tm, partitions))
    return tm, standings, comps


def _group_job(spark, data_dir, groups, columns) -> DataFrame:
    tm, standings, comps = _inputs(spark, data_dir)
    state = R.with_rules(history_state(tm, standings, comps, groups), comps)
    return state.select(*ROW_KEY, *columns)


def cumulative_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standing and per-match rates at every round, round g included."""
    _, standings, _ = _inputs(spark, data_dir)
    return standings.select(*ROW_KEY, *cumulative_columns())


def rolling_form_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form over the last 3, 5 and 10 matches before every round, one row per window."""
    tm, standings, comps = _inputs(spark, data_dir)
    state = history_state(tm, standings, comps, ["form"])
    per_window = F.array(*[
        F.struct(F.lit(w).alias("window"), *[c.alias(m) for m, c in form_values(w).items()])
        for w in FORM_WINDOWS
    ])
    return state.select(*ROW_KEY, F.inline(per_window))


def ewm_form_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially weighted points and goals before every round."""
    return _group_job(spark, data_dir, ["ewm"], ewm_columns())


def venue_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home and away performance before every round."""
    return _group_job(spark, data_dir, ["venue"], venue_columns())


def goal_patterns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sheets, scoring and conceding patterns before every round."""
    return _group_job(spark, data_dir, ["goals"], goal_columns())


def streaks_and_momentum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current and longest streaks and weighted momentum before every round."""
    return _group_job(spark, data_dir, ["streaks"], streak_columns())


def schedule_strength_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strength of the opponents faced before every round."""
    return _group_job(spark, data_dir, ["schedule"], schedule_columns())


def tiered_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per match against top, middle and bottom opponents before every round."""
    return _group_job(spark, data_dir, ["tiers"], tier_columns())


def interaction_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, form, venue and momentum combinations at every round."""
    return _group_job(spark, data_dir, ["form", "venue", "streaks"], interaction_columns())


def pace_projection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final points projected from the current pace at every round."""
    _, standings, comps = _inputs(spark, data_dir)
    return R.with_rules(standings, comps).select(*ROW_KEY, *pace_columns())


def final_targets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final points and position of every team-season (null before the last round)."""
    _, standings, comps = _inputs(spark, data_dir)
    return final_targets(standings, comps)


def expanding_match_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean and spread of each team's own statistics before every round."""
    tm, standings, comps = _inputs(spark, data_dir)
    state = history_state(tm, standings, comps, ["stats"], tables.match_stats(spark, data_dir))
    return state.select(*ROW_KEY, F.inline(expanding_stats_long()))


def build_feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full point-in-time feature table with statistics and final targets."""
    tm, standings, comps = _inputs(spark, data_dir)
    return feature_table(tm, standings, comps, tables.match_stats(spark, data_dir))


def write_feature_table(features: DataFrame, path: str) -> None:
    """Store the feature table as Parquet partitioned by season."""
    features.write.mode("overwrite").partitionBy("season").parquet(path)


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored feature table back, keeping the first row per panel key."""
    df = spark.read.parquet(path)
    order = Window.partitionBy(*ROW_KEY).orderBy(*[F.col(c).asc_nulls_last() for c in df.columns
                                                   if c not in ROW_KEY])
    return df.withColumn("_rn", F.row_number().over(order)).filter("_rn = 1").drop("_rn")


# ---------------------------------------------------------------- DuckDB statements
# Statements of what the feature jobs return, written as plain ``gameweek < g``
# joins so they share nothing with the window design above.

_HISTORY_CTES = f"""
standings AS ({S.STANDINGS_SQL}),
tm AS ({R.TEAM_MATCHES_SQL}),
rules AS (
  SELECT s.league, s.season, s.team, s.gameweek, s.points, s.position, s.played, s.goals_for,
         s.goals_against, s.goal_difference,
         coalesce(c.n_teams, 20) AS n_teams, coalesce(c.n_rounds, 38) AS n_rounds
  FROM standings s LEFT JOIN competitions c USING (league)
),
hist AS (
  SELECT s.league, s.season, s.team, s.gameweek, t.match_id, t.gameweek AS mg, t.opponent, t.gf, t.ga,
         t.outcome, t.points AS pts, t.venue, CASE WHEN t.venue = 'home' THEN 0 ELSE 1 END AS vr
  FROM standings s JOIN tm t
    ON t.league = s.league AND t.season = s.season AND t.team = s.team AND t.gameweek < s.gameweek
)"""

ROLLING_FORM_SQL = f"""
WITH {_HISTORY_CTES},
back AS (
  SELECT *, row_number() OVER (PARTITION BY league, season, team, gameweek
                               ORDER BY mg DESC, match_id DESC, vr DESC) AS back FROM hist
),
sw AS (SELECT s.league, s.season, s.team, s.gameweek, w.w FROM standings s, (SELECT unnest([3, 5, 10]) AS w) w)
SELECT sw.league, sw.season, sw.team, sw.gameweek, CAST(sw.w AS INTEGER) AS "window",
       CAST(coalesce(sum(b.pts), 0) AS INTEGER) AS points,
       CAST(count(*) FILTER (WHERE b.outcome = 'W') AS INTEGER) AS wins,
       CAST(count(*) FILTER (WHERE b.outcome = 'D') AS INTEGER) AS draws,
       CAST(count(*) FILTER (WHERE b.outcome = 'L') AS INTEGER) AS losses,
       CAST(coalesce(sum(b.gf), 0) AS INTEGER) AS goals_for,
       CAST(coalesce(sum(b.ga), 0) AS INTEGER) AS goals_against,
       CAST(coalesce(sum(b.gf), 0) - coalesce(sum(b.ga), 0) AS INTEGER) AS goal_diff,
       CASE WHEN count(b.pts) > 0 THEN sum(b.pts) / count(b.pts) ELSE 0.0 END AS ppg
FROM sw LEFT JOIN back b
  ON b.league = sw.league AND b.season = sw.season AND b.team = sw.team AND b.gameweek = sw.gameweek
 AND b.back <= sw.w
GROUP BY sw.league, sw.season, sw.team, sw.gameweek, sw.w
"""

EWM_FORM_SQL = f"""
WITH {_HISTORY_CTES}
SELECT s.league, s.season, s.team, s.gameweek,
""" + ",\n".join(
    f"""       CASE WHEN count(h.match_id) >= 3 THEN
         list_reduce(list(CAST({expr} AS DOUBLE) ORDER BY h.mg, h.match_id, h.vr), lambda a, x: a + (x - a) / 3)
       ELSE 0.0 END AS {name}"""
    for expr, name in (("h.pts", "ewm_points"), ("h.gf", "ewm_goals_for"), ("h.ga", "ewm_goals_against"),
                       ("h.gf - h.ga", "ewm_goal_diff"))
) + """
FROM standings s LEFT JOIN hist h
  ON h.league = s.league AND h.season = s.season AND h.team = s.team AND h.gameweek = s.gameweek
GROUP BY s.league, s.season, s.team, s.gameweek
"""

VENUE_SPLIT_SQL = f"""
WITH {_HISTORY_CTES},
v AS (
  SELECT s.league, s.season, s.team, s.gameweek,
         count(*) FILTER (WHERE h.venue = 'home') AS hn, coalesce(sum(CASE WHEN h.venue = 'home' THEN h.pts END), 0) AS hp,
         coalesce(sum(CASE WHEN h.venue = 'home' THEN h.gf END), 0) AS hg,
         count(*) FILTER (WHERE h.venue = 'home' AND h.outcome = 'W') AS hw,
         count(*) FILTER (WHERE h.venue = 'away') AS an, coalesce(sum(CASE WHEN h.venue = 'away' THEN h.pts END), 0) AS ap,
         coalesce(sum(CASE WHEN h.venue = 'away' THEN h.gf END), 0) AS ag,
         count(*) FILTER (WHERE h.venue = 'away' AND h.outcome = 'W') AS aw
  FROM standings s LEFT JOIN hist h
    ON h.league = s.league AND h.season = s.season AND h.team = s.team AND h.gameweek = s.gameweek
  GROUP BY s.league, s.season, s.team, s.gameweek
)
SELECT league, season, team, gameweek, CAST(hp AS INTEGER) AS home_points, CAST(ap AS INTEGER) AS away_points,
       CASE WHEN hn > 0 THEN hp / hn ELSE 0.0 END AS home_ppg,
       CASE WHEN an > 0 THEN ap / an ELSE 0.0 END AS away_ppg,
       CASE WHEN hn > 0 THEN hg / hn ELSE 0.0 END AS home_goals_per_game,
       CASE WHEN an > 0 THEN ag / an ELSE 0.0 END AS away_goals_per_game,
       CASE WHEN hn > 0 THEN hw / hn ELSE 0.0 END AS home_win_rate,
       CASE WHEN an > 0 THEN aw / an ELSE 0.0 END AS away_win_rate,
       CASE WHEN hn > 0 AND an > 0 THEN hp / hn - ap / an ELSE 0.0 END AS home_away_ppg_diff
FROM v
"""

GOAL_PATTERNS_SQL = f"""
WITH {_HISTORY_CTES},
g AS (
  SELECT s.league, s.season, s.team, s.gameweek, count(h.match_id) AS n,
         count(*) FILTER (WHERE h.ga = 0) AS cs, count(*) FILTER (WHERE h.gf = 0) AS fts, count(*) FILTER (WHERE h.outcome = 'W' AND h.ga = 0) AS wtn,
         count(*) FILTER (WHERE h.gf > 0 AND h.ga > 0) AS btts, count(*) FILTER (WHERE h.gf >= 2) AS s2, count(*) FILTER (WHERE h.gf >= 3) AS s3,
         count(*) FILTER (WHERE h.ga >= 2) AS c2, count(*) FILTER (WHERE h.gf + h.ga >= 3) AS hs
  FROM standings s LEFT JOIN hist h
    ON h.league = s.league AND h.season = s.season AND h.team = s.team AND h.gameweek = s.gameweek
  GROUP BY s.league, s.season, s.team, s.gameweek
)
SELECT league, season, team, gameweek,
       CAST(cs AS INTEGER) AS clean_sheets, CAST(fts AS INTEGER) AS failed_to_score,
       CAST(wtn AS INTEGER) AS wins_to_nil,
       CASE WHEN n > 0 THEN cs / n ELSE 0.0 END AS clean_sheet_rate,
       CASE WHEN n > 0 THEN btts / n ELSE 0.0 END AS btts_rate,
       CASE WHEN n > 0 THEN s2 / n ELSE 0.0 END AS scored_2plus_rate,
       CASE WHEN n > 0 THEN s3 / n ELSE 0.0 END AS scored_3plus_rate,
       CASE WHEN n > 0 THEN c2 / n ELSE 0.0 END AS conceded_2plus_rate,
       CASE WHEN n > 0 THEN hs / n ELSE 0.0 END AS high_scoring_rate,
       CASE WHEN n > 0 THEN (cs - c2) / n ELSE 0.0 END AS defensive_solidity
FROM g
"""

STREAKS_AND_MOMENTUM_SQL = f"""
WITH {_HISTORY_CTES},
seq AS (
  SELECT s.league, s.season, s.team, s.gameweek,
         coalesce(string_agg(h.outcome, '' ORDER BY h.mg, h.match_id, h.vr), '') AS h
  FROM standings s LEFT JOIN hist h
    ON h.league = s.league AND h.season = s.season AND h.team = s.team AND h.gameweek = s.gameweek
  GROUP BY s.league, s.season, s.team, s.gameweek
),
parts AS (SELECT *, rtrim(h, 'W') AS rest, right(h, 5) AS t5 FROM seq)
SELECT league, season, team, gameweek,
       CAST(length(h) - length(rest) AS INTEGER) AS current_win_streak,
       CAST(length(h) - length(rest) + CASE WHEN right(rest, 1) = 'D' THEN 1 ELSE 0 END AS INTEGER)
         AS current_unbeaten_streak,
       CASE WHEN right(rest, 1) = 'L' THEN 1 ELSE 0 END AS current_loss_streak,
       CASE WHEN length(rest) > 0 THEN 1 ELSE 0 END AS current_winless_streak,
       CAST(coalesce(list_max(list_transform(string_split_regex(h, '[DL]'), lambda x: length(x))), 0) AS INTEGER)
         AS longest_win_streak,
       CAST(coalesce(list_max(list_transform(string_split(h, 'L'), lambda x: length(x))), 0) AS INTEGER)
         AS longest_unbeaten_streak,
       coalesce(list_sum(list_transform(range(1, length(t5) + 1), lambda i:
           (CASE substr(t5, i, 1) WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE -1 END) * [5, 7, 9, 10, 10][i])), 0) / 10.0
         AS momentum_score
FROM parts
"""

_OPPONENT_CTES = f"""
{_HISTORY_CTES},
opp AS (
  SELECT h.*, o.position AS op, o.points AS opts
  FROM hist h LEFT JOIN standings o
    ON o.league = h.league AND o.season = h.season AND o.team = h.opponent AND o.gameweek = h.mg
)"""

SCHEDULE_STRENGTH_SQL = f"""
WITH {_OPPONENT_CTES},
a AS (
  SELECT r.league, r.season, r.team, r.gameweek, r.n_teams, count(o.match_id) AS n, count(o.op) AS found,
         avg(o.op) AS ap, avg(o.opts) AS apts, count(*) FILTER (WHERE o.op <= 6) AS top, count(*) FILTER (WHERE o.op >= r.n_teams - 5) AS bot
  FROM rules r LEFT JOIN opp o
    ON o.league = r.league AND o.season = r.season AND o.team = r.team AND o.gameweek = r.gameweek
  GROUP BY r.league, r.season, r.team, r.gameweek, r.n_teams
)
SELECT league, season, team, gameweek,
       CASE WHEN found > 0 THEN ap ELSE (n_teams + 1) / 2.0 END AS avg_opponent_position,
       CASE WHEN found > 0 THEN apts ELSE 0.0 END AS avg_opponent_points,
       CAST(top AS INTEGER) AS faced_top6, CAST(bot AS INTEGER) AS faced_bottom6,
       CASE WHEN n > 0 THEN (CASE WHEN found > 0 THEN ap ELSE (n_teams + 1) / 2.0 END) END AS sos_difficulty
FROM a
"""

TIERED_PERFORMANCE_SQL = f"""
WITH {_OPPONENT_CTES},
t AS (
  SELECT o.*, r2.n_teams,
         CASE WHEN o.op <= 6 THEN 'top' WHEN o.op >= r2.n_teams - 5 THEN 'bottom'
              WHEN o.op IS NOT NULL THEN 'mid' END AS tier
  FROM opp o JOIN rules r2
    ON r2.league = o.league AND r2.season = o.season AND r2.team = o.team AND r2.gameweek = o.gameweek
),
a AS (
  SELECT r.league, r.season, r.team, r.gameweek,
         count(*) FILTER (WHERE t.tier = 'top') AS tn, sum(CASE WHEN t.tier = 'top' THEN t.pts END) AS tp,
         count(*) FILTER (WHERE t.tier = 'mid') AS mn, sum(CASE WHEN t.tier = 'mid' THEN t.pts END) AS mp,
         count(*) FILTER (WHERE t.tier = 'bottom') AS bn, sum(CASE WHEN t.tier = 'bottom' THEN t.pts END) AS bp
  FROM rules r LEFT JOIN t
    ON t.league = r.league AND t.season = r.season AND t.team = r.team AND t.gameweek = r.gameweek
  GROUP BY r.league, r.season, r.team, r.gameweek
)
SELECT league, season, team, gameweek,
       CASE WHEN tn > 0 THEN tp / tn ELSE 0.0 END AS vs_top6_ppg,
       CASE WHEN mn > 0 THEN mp / mn ELSE 0.0 END AS vs_mid_ppg,
       CASE WHEN bn > 0 THEN bp / bn ELSE 0.0 END AS vs_bottom6_ppg,
       CAST(tn AS INTEGER) AS vs_top6_matches, CAST(bn AS INTEGER) AS vs_bottom6_matches
FROM a
"""

CUMULATIVE_RATES_SQL = f"""
WITH standings AS ({S.STANDINGS_SQL})
SELECT league, season, team, gameweek, position AS current_position, points AS current_points,
       played AS matches_played, won AS wins, drawn AS draws, lost AS losses, goals_for, goals_against,
       goal_difference,
       CASE WHEN played > 0 THEN points / played ELSE 0.0 END AS points_per_game,
       CASE WHEN played > 0 THEN won / played ELSE 0.0 END AS win_rate,
       CASE WHEN played > 0 THEN drawn / played ELSE 0.0 END AS draw_rate,
       CASE WHEN played > 0 THEN lost / played ELSE 0.0 END AS loss_rate,
       CASE WHEN played > 0 THEN goals_for / played ELSE 0.0 END AS goals_per_game,
       CASE WHEN played > 0 THEN goals_against / played ELSE 0.0 END AS goals_conceded_per_game,
       CASE WHEN played > 0 THEN goal_difference / played ELSE 0.0 END AS goal_diff_per_game
FROM standings
"""

PACE_PROJECTION_SQL = f"""
WITH {_HISTORY_CTES}
SELECT league, season, team, gameweek, CAST(n_rounds - gameweek AS INTEGER) AS matches_remaining,
       CASE WHEN gameweek > 0 THEN points / gameweek ELSE 0.0 END AS progression_rate,
       CASE WHEN gameweek > 0 THEN points / gameweek ELSE 0.0 END * n_rounds AS projected_final_points,
       gameweek / n_rounds AS season_completion
FROM rules
"""

FINAL_TARGETS_SQL = f"""
WITH {_HISTORY_CTES}
SELECT league, season, team,
       CAST(max(CASE WHEN gameweek = n_rounds THEN points END) AS INTEGER) AS target_final_points,
       CAST(max(CASE WHEN gameweek = n_rounds THEN position END) AS INTEGER) AS target_final_position
FROM rules GROUP BY league, season, team
"""

INTERACTION_FEATURES_SQL = f"""
WITH {_HISTORY_CTES},
back AS (
  SELECT *, row_number() OVER (PARTITION BY league, season, team, gameweek
                               ORDER BY mg DESC, match_id DESC, vr DESC) AS back FROM hist
),
f5 AS (
  SELECT r.league, r.season, r.team, r.gameweek,
         CASE WHEN count(b.pts) > 0 THEN sum(b.pts) / count(b.pts) ELSE 0.0 END AS ppg5
  FROM rules r LEFT JOIN back b
    ON b.league = r.league AND b.season = r.season AND b.team = r.team AND b.gameweek = r.gameweek AND b.back <= 5
  GROUP BY r.league, r.season, r.team, r.gameweek
),
venue AS ({VENUE_SPLIT_SQL}),
streak AS ({STREAKS_AND_MOMENTUM_SQL})
SELECT r.league, r.season, r.team, r.gameweek,
       r.position * f5.ppg5 AS position_form_interaction,
       (CASE WHEN r.played > 0 THEN r.goals_for / r.played ELSE 0.0 END)
         / ((CASE WHEN r.played > 0 THEN r.goals_against / r.played ELSE 0.0 END) + 0.1)
         AS offensive_defensive_balance,
       v.home_ppg - v.away_ppg AS home_advantage_score,
       st.momentum_score * (r.n_teams + 1 - r.position) AS momentum_position_product,
       r.goal_difference * r.played / r.n_rounds AS gd_trajectory
FROM rules r
JOIN f5 USING (league, season, team, gameweek)
JOIN venue v USING (league, season, team, gameweek)
JOIN streak st USING (league, season, team, gameweek)
"""

_STAT_LONG = "\n  UNION ALL\n".join(
    f"  SELECT match_id, {side}_team AS side_team, '{stat}' AS stat, {side}_{stat} AS value FROM stats"
    for stat in tables.STAT_NAMES for side in ("home", "away")
)

EXPANDING_MATCH_STATS_SQL = f"""
WITH {_HISTORY_CTES},
stats AS (SELECT DISTINCT * FROM match_stats),
long AS (
{_STAT_LONG}
),
hm AS (SELECT DISTINCT league, season, team, gameweek, match_id FROM tm),
contrib AS (
  SELECT hm.league, hm.season, hm.team, hm.gameweek AS mg, l.stat, l.value
  FROM hm JOIN long l ON l.match_id = hm.match_id AND l.side_team = hm.team
  WHERE l.value IS NOT NULL AND NOT isnan(l.value)
),
spine AS (
  SELECT s.league, s.season, s.team, s.gameweek, st.stat
  FROM standings s, (SELECT unnest({list(tables.STAT_NAMES)}) AS stat) st
)
SELECT sp.league, sp.season, sp.team, sp.gameweek, sp.stat, count(c.value) AS n_values,
       avg(c.value) AS avg_value, stddev_samp(c.value) AS std_value
FROM spine sp LEFT JOIN contrib c
  ON c.league = sp.league AND c.season = sp.season AND c.team = sp.team AND c.stat = sp.stat
 AND c.mg < sp.gameweek
GROUP BY sp.league, sp.season, sp.team, sp.gameweek, sp.stat
"""
