"""Named groups of checks with thresholds, and forecast-error segments.

``check_suites`` runs the data-integrity, split-validation and
model-evaluation checks of this package and folds their reports into one
long pass/fail table: one row per suite, check and subject (a table, a
column, a model or a league-season), with the observed value and the limit.
``passed`` is null where the value cannot be measured, such as test error
while the test season is unfinished. The standings, final points and season
split that several checks read are built and stored once; the suite is the union
of its checks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguecast.functions.columns import long_form
from leaguecast.plans import checks as C
from leaguecast.plans import drift as D
from leaguecast.plans import evaluate as EV
from leaguecast.plans import features as FE
from leaguecast.plans import forecast as FC
from leaguecast.plans import splits as SP
from leaguecast.plans import validate as V
from leaguecast.session import cut_lineage
from leaguecast.sources import tables

SUITES = ("data_integrity", "train_test_validation", "model_evaluation")
MISSING_RATE_LIMIT = 0.2
OVERLAP_LIMIT = 0.05
SYMBOL_LIMIT = 0.001
SEGMENT_BINS = 10
SEGMENT_MIN_SHARE = 0.05
SEGMENT_TOP = 10
ALL_ROWS = "_all"

SUITE_COLUMNS = ["suite", "check", "subject", "value", "limit", "passed"]


def _rows(df: DataFrame, suite: str, check: str, subject: Column, value: Column, limit: float | None,
          passed: Column) -> DataFrame:
    return df.select(F.lit(suite).alias("suite"), F.lit(check).alias("check"), subject.cast("string").alias("subject"),
                     value.cast("double").alias("value"), F.lit(limit).cast("double").alias("limit"),
                     passed.alias("passed"))


def _per_league(results: DataFrame, findings: DataFrame) -> DataFrame:
    """Findings per league of ``results``, 0 for a league without any."""
    found = findings.groupBy("league").agg(F.count(F.lit(1)).alias("_k"))
    return results.select("league").filter(F.col("league").isNotNull()).distinct().join(found, "league", "left").select(
        "league", F.coalesce("_k", F.lit(0)).alias("_k"))


def data_integrity(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    mr, ms = tables.match_results(spark, data_dir), tables.match_stats(spark, data_dir)
    dup = C.duplicate_rows({n: tables.read_table(spark, data_dir, n)
                            for n in ("match_results", "match_stats", "forecast_log")})
    spellings = C.mixed_nulls(mr).groupBy("column_name").agg(F.count(F.lit(1)).alias("_k"))
    symbols = C.special_characters(mr)
    sparse = C.prune_sparse(ms, MISSING_RATE_LIMIT)
    logic = V.match_logic(mr, tables.competitions(spark, data_dir))
    bad = (F.col("self_matches") + F.col("negative_scores") + F.col("contradictions") + F.col("invalid_rounds"))
    variants = _per_league(mr, C.string_variants(mr))
    return [
        _rows(dup, "data_integrity", "duplicate_rows", F.col("table_name"), F.col("duplicate_share"),
              C.DUPLICATE_LIMIT, F.col("passed")),
        _rows(spellings, "data_integrity", "mixed_nulls", F.col("column_name"), F.col("_k"), 1.0, F.col("_k") <= 1),
        _rows(symbols, "data_integrity", "special_characters", F.col("column_name"),
              F.col("symbol_share"), SYMBOL_LIMIT, F.col("symbol_share") <= SYMBOL_LIMIT),
        _rows(sparse, "data_integrity", "missing_rate", F.col("column_name"), F.col("null_share"),
              MISSING_RATE_LIMIT, ~F.col("dropped")),
        _rows(logic, "data_integrity", "match_logic", F.concat_ws("/", "league", "season"), bad, 0.0, bad == 0),
        _rows(variants, "data_integrity", "string_variants", F.col("league"), F.col("_k"), 0.0, F.col("_k") == 0),
    ]


@dataclass
class SeasonTables:
    """What the split and model checks have in common."""

    results: DataFrame
    rows: DataFrame
    targets: DataFrame
    splits: DataFrame


def season_tables(spark: SparkSession, data_dir: str) -> SeasonTables:
    """Matches, team-round rows with their final points and split, final points and splits, from one build of the standings."""
    team_matches, standings, comps = FE._inputs(spark, data_dir)
    results = team_matches.filter(F.col("venue") == "home").select(
        "match_id", "league", "season", F.col("team").alias("home_team"), F.col("opponent").alias("away_team"))
    targets, splits = cut_lineage(FE.final_targets(standings, comps)), cut_lineage(SP.temporal_split(results))
    return SeasonTables(results, SP.with_split(C.rates_and_targets(standings, targets), splits), targets, splits)


def train_test_validation(spark: SparkSession, data_dir: str, season: SeasonTables) -> list[DataFrame]:
    rows, results = season.rows, season.results
    late = rows.filter(F.col("gameweek") >= SP.MIN_GAMEWEEK)
    leak = SP.split_leakage(late)
    overlap = C.sample_overlap(rows)
    forecasts = FC.weekly_forecasts(tables.forecast_log(spark, data_dir), FC.DEFAULT_MODEL)
    drift = D.split_drift(late, SP.with_split(forecasts, season.splits)).filter(F.col("split") == "test")
    unseen = _per_league(results, C.unseen_categories(results, season.splits))
    return [
        _rows(leak, "train_test_validation", "split_leakage", F.col("split"),
              F.col("shared_keys") + F.col("shared_seasons") + F.col("duplicate_keys"), 0.0,
              ~F.col("leak") & (F.col("duplicate_keys") == 0)),
        _rows(overlap, "train_test_validation", "sample_overlap", F.lit("test"),
              F.col("overlap_share"), OVERLAP_LIMIT, F.col("overlap_share") <= OVERLAP_LIMIT),
        drift.select(F.lit("train_test_validation").alias("suite"), F.concat("role", F.lit("_drift")).alias("check"),
                     F.col("column_name").alias("subject"), F.col("statistic").alias("value"), "limit",
                     (~F.col("drift")).alias("passed")),
        _rows(unseen, "train_test_validation", "unseen_categories", F.col("league"), F.col("_k"), 0.0,
              F.col("_k") == 0),
    ]


def model_evaluation(spark: SparkSession, data_dir: str, season: SeasonTables) -> list[DataFrame]:
    pairs = EV.forecast_pairs(tables.forecast_log(spark, data_dir), season.targets, season.splits)
    metrics = cut_lineage(EV.regression_metrics(pairs))
    gap = EV.generalization_gap(metrics)
    naive = EV.naive_model_comparison(pairs, season.targets, season.splits)
    val = metrics.filter(F.col("split") == "val")
    return [
        _rows(gap, "model_evaluation", "test_r2", F.col("model_name"), F.col("test_r2"), EV.R2_LIMIT,
              F.col("test_r2") >= EV.R2_LIMIT),
        _rows(gap, "model_evaluation", "test_mae", F.col("model_name"), F.col("test_mae"), EV.MAE_LIMIT,
              F.col("test_mae") <= EV.MAE_LIMIT),
        _rows(val, "model_evaluation", "val_r2", F.col("model_name"), F.col("r2"), EV.R2_LIMIT,
              F.col("r2") >= EV.R2_LIMIT),
        _rows(naive, "model_evaluation", "beats_naive", F.col("model_name"), F.col("gain"), 0.0,
              F.col("beats_naive")),
    ]


def check_suites(spark: SparkSession, data_dir: str, suites=SUITES) -> DataFrame:
    """One pass/fail table over the chosen suites."""
    builders = {"train_test_validation": train_test_validation, "model_evaluation": model_evaluation}
    season = season_tables(spark, data_dir) if set(suites) & set(builders) else None
    parts = [p for s in suites
             for p in (data_integrity(spark, data_dir) if s == "data_integrity" else builders[s](spark, data_dir, season))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*SUITE_COLUMNS)


def check_suites_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_suites(spark, data_dir)


# ---------------------------------------------------------------- weak segments

def weak_segments(pairs: DataFrame, feature_rows: DataFrame, features=C.CUMULATIVE_FEATURES,
                  bins: int = SEGMENT_BINS, min_share: float = SEGMENT_MIN_SHARE, top: int = SEGMENT_TOP) -> DataFrame:
    """Per model, the feature ranges holding at least ``min_share`` of its forecasts
    whose MAE most exceeds the model's overall MAE.

    Forecasts meet the team-round features of the round they were made at;
    each feature's range is cut into equal-width bins. Errors are first summed up
    for every value of a feature, within each task: the values are counts and
    rates of one season, so only few rows are left to find ranges and bins from.
    """
    key = ["league", "season", "team", "gameweek"]
    joined = pairs.join(feature_rows.select(*key, *features), key).withColumn(
        "_err", F.abs(F.col("actual") - F.col("predicted")))
    # A constant stands for all forecasts of a model, so one pass gives the overall error, too.
    long = long_form(joined.withColumn(ALL_ROWS, F.lit(0.0)), [*features, ALL_ROWS], keep=["model_name", "_err"], cast="double")
    values = long.filter(F.col("value").isNotNull()).groupBy("model_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("_k"), F.count("_err").alias("_known"), F.sum("_err").alias("_sum"))
    feature = Window.partitionBy("model_name", "column_name")
    width = F.col("_hi") - F.col("_lo")
    binned = values.withColumns({"_lo": F.min("value").over(feature), "_hi": F.max("value").over(feature)}).withColumn(
        "bin", F.when(width == 0, F.lit(0)).otherwise(
            F.least(F.floor((F.col("value") - F.col("_lo")) / width * bins), F.lit(bins - 1))).cast("int"))
    seg = binned.groupBy("model_name", "column_name", "bin").agg(
        F.sum("_k").alias("rows"), F.try_divide(F.sum("_sum"), F.sum("_known")).alias("mae"), F.min("value").alias("lower"),
        F.max("value").alias("upper"))
    model, is_all = Window.partitionBy("model_name"), F.col("column_name") == ALL_ROWS
    scored = seg.withColumns({"_n": F.max(F.when(is_all, F.col("rows"))).over(model),
                              "overall_mae": F.max(F.when(is_all, F.col("mae"))).over(model)})
    scored = scored.filter(~is_all & (F.col("rows") >= F.col("_n") * min_share))
    scored = scored.withColumn("excess", F.col("mae") - F.col("overall_mae"))
    w = Window.partitionBy("model_name").orderBy(F.desc("excess"), "column_name", "bin")
    return scored.withColumn("place", F.row_number().over(w)).filter(F.col("place") <= top).select(
        "model_name", "place", F.col("column_name").alias("feature"), "bin", "lower", "upper", "rows", "mae",
        "overall_mae", "excess")


def weak_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, standings, _ = FE._inputs(spark, data_dir)
    rates = standings.select(*FE.ROW_KEY, *FE.cumulative_columns())
    return weak_segments(EV.pairs_from_tables(spark, data_dir), rates)



_SEG_FEATURES = list(C.CUMULATIVE_FEATURES)

# DuckDB statement of the weak segments, from the logged forecasts and cumulative_rates.
WEAK_SEGMENTS_SQL = f"""
WITH p AS ({EV.PAIRS_SQL}),
r AS ({FE.CUMULATIVE_RATES_SQL}),
j AS (SELECT p.model_name, abs(p.actual - p.predicted) AS err, {", ".join(f"CAST(r.{c} AS DOUBLE) AS {c}" for c in _SEG_FEATURES)}
      FROM p JOIN r USING (league, season, team, gameweek)),
o AS (SELECT model_name, count(*) AS n, avg(err) AS overall_mae FROM j GROUP BY model_name),
l AS (UNPIVOT j ON {", ".join(_SEG_FEATURES)} INTO NAME column_name VALUE x),
rg AS (SELECT model_name, column_name, min(x) AS lo, max(x) AS hi FROM l GROUP BY ALL),
b AS (SELECT l.model_name, l.column_name, l.err, l.x,
             CAST(CASE WHEN rg.hi = rg.lo THEN 0 ELSE least(floor((l.x - rg.lo) / (rg.hi - rg.lo) * 10), 9) END AS INTEGER)
               AS bin
      FROM l JOIN rg USING (model_name, column_name)),
s AS (SELECT model_name, column_name, bin, count(*) AS rows, avg(err) AS mae, min(x) AS lower, max(x) AS upper
      FROM b GROUP BY ALL),
k AS (SELECT s.*, o.overall_mae, s.mae - o.overall_mae AS excess FROM s JOIN o USING (model_name)
      WHERE s.rows >= o.n * 0.05),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY model_name ORDER BY excess DESC, column_name, bin) AS INTEGER)
                 AS place FROM k)
SELECT model_name, place, column_name AS feature, bin, lower, upper, rows, mae, overall_mae, excess
FROM rk WHERE place <= 10
"""
