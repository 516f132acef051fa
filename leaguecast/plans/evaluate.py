"""Forecast error analysis, model comparison and selection from logged forecasts.

A pair is one logged prediction (exact repeats once) matched to the final
points of the same league, season and exactly spelled team.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguecast.operators.ordered import exact_quantiles
from leaguecast.plans import features as FE
from leaguecast.plans import forecast as FC
from leaguecast.plans import splits as SP
from leaguecast.sources import tables

# Upper edges of the predicted-points bands, closed on the right, after a lower edge of 0.
RANGE_EDGES = (0, 30, 40, 50, 60, 70, 80, 100)
R2_LIMIT = 0.70
MAE_LIMIT = 15.0
INCUMBENT = "stacking_ensemble"
CHALLENGER = "gradient_boosting"


def performance_tier(mae: Column) -> Column:
    """excellent under 5, good under 7, average under 10, else poor."""
    return (F.when(mae < 5, "excellent").when(mae < 7, "good").when(mae < 10, "average")
            .when(mae.isNotNull(), "poor"))


def forecast_pairs(log: DataFrame, targets: DataFrame, splits: DataFrame) -> DataFrame:
    """(model_name, league, season, gameweek, team, predicted, actual, split)."""
    rows = log.dropDuplicates().filter(F.col("predicted_final_points").isNotNull())
    t = targets.filter(F.col("target_final_points").isNotNull()).select(
        "league", "season", "team", F.col("target_final_points").alias("actual"))
    joined = rows.join(t, ["league", "season", "team"])
    return SP.with_split(joined, splits).select(
        "model_name", "league", "season", "gameweek", "team",
        F.col("predicted_final_points").alias("predicted"), F.col("actual").cast("double").alias("actual"), "split")


def _error_aggs(pred: str = "predicted", actual: str = "actual") -> list[Column]:
    err = F.col(actual) - F.col(pred)
    mse = F.avg(err * err)
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(mse).alias("rmse"),
        (F.lit(1.0) - F.try_divide(mse, F.var_pop(actual))).alias("r2"),
    ]


def regression_metrics(pairs: DataFrame) -> DataFrame:
    """n, MAE, RMSE, R² and a tier per model and split."""
    m = pairs.groupBy("model_name", "split").agg(*_error_aggs())
    return m.withColumn("tier", performance_tier(F.col("mae")))


def residual_summary(pairs: DataFrame) -> DataFrame:
    """Bias, spread, typical and tail absolute error per model, with exact medians."""
    res = pairs.select("model_name", (F.col("actual") - F.col("predicted")).alias("r"))
    moments = res.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg("r").alias("mean_residual"), F.stddev_samp("r").alias("std_residual"))
    # Residuals and absolute errors share one exact-quantile pass, keyed by (model, measure).
    both = res.select("model_name", F.inline(F.array(
        F.struct(F.lit("residual").alias("measure"), F.col("r").alias("v")),
        F.struct(F.lit("abs_error").alias("measure"), F.abs("r").alias("v")))))
    q = exact_quantiles(both, ["model_name", "measure"], "v", {"q50": 0.5, "q95": 0.95}).groupBy("model_name").agg(
        F.max(F.when(F.col("measure") == "residual", F.col("q50"))).alias("median_residual"),
        F.max(F.when(F.col("measure") == "abs_error", F.col("q50"))).alias("median_abs_error"),
        F.max(F.when(F.col("measure") == "abs_error", F.col("q95"))).alias("p95_abs_error"))
    return moments.join(q, "model_name").select(
        "model_name", "n", "mean_residual", "median_residual", "std_residual", "median_abs_error", "p95_abs_error")


def error_by_gameweek(fva: DataFrame) -> DataFrame:
    """Mean, exact median and sample std of absolute error per forecast round, to 2 decimals."""
    rows = fva.filter(F.col("points_error").isNotNull()).select("gameweek", F.abs("points_error").alias("e"))
    moments = rows.groupBy("gameweek").agg(
        F.count(F.lit(1)).alias("n"), F.avg("e").alias("m"), F.stddev_samp("e").alias("s"))
    med = exact_quantiles(rows, ["gameweek"], "e", {"md": 0.5}).drop("n")
    return moments.join(med, "gameweek").select(
        "gameweek", "n", F.bround("m", 2).alias("mean_abs_error"), F.bround("md", 2).alias("median_abs_error"),
        F.bround("s", 2).alias("std_abs_error"))


def range_bins(spark: SparkSession) -> DataFrame:
    """The predicted-points bands as a small dimension table."""
    edges = list(RANGE_EDGES)
    rows = [(f"{lo}-{hi}", float(lo), float(hi)) for lo, hi in zip(edges[:-1], edges[1:])]
    return spark.createDataFrame(rows, "bin_label string, lower double, upper double")


def error_by_range(fva: DataFrame) -> DataFrame:
    """Absolute error per band of predicted points; bands are closed on the right
    and every band is present even when empty."""
    edges = list(RANGE_EDGES)
    p = F.col("predicted_final_points")
    label = None
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = (p > lo) & (p <= hi)
        label = F.when(cond, F.lit(f"{lo}-{hi}")) if label is None else label.when(cond, F.lit(f"{lo}-{hi}"))
    rows = fva.filter(F.col("points_error").isNotNull()).select(label.alias("bin_label"),
                                                                 F.abs("points_error").alias("e"))
    per = rows.filter(F.col("bin_label").isNotNull()).groupBy("bin_label").agg(
        F.count(F.lit(1)).alias("n"), F.avg("e").alias("m"), F.stddev_samp("e").alias("s"))
    bins = range_bins(fva.sparkSession)
    return bins.join(per, "bin_label", "left").select(
        "bin_label", "lower", "upper", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.bround("m", 2).alias("mean_abs_error"), F.bround("s", 2).alias("std_abs_error"))


def best_worst_forecasts(fva: DataFrame, k: int = 5) -> DataFrame:
    """The k smallest and k largest absolute errors of each league-season at its
    last round with errors."""
    rows = fva.filter(F.col("points_error").isNotNull()).withColumn("abs_error", F.abs("points_error"))
    w = Window.partitionBy("league", "season")
    last = rows.withColumn("_last", F.max("gameweek").over(w)).filter(F.col("gameweek") == F.col("_last"))
    best = last.withColumn("place", F.row_number().over(w.orderBy(F.asc("abs_error"), F.asc("team"))))
    worst = last.withColumn("place", F.row_number().over(w.orderBy(F.desc("abs_error"), F.asc("team"))))
    cols = ["league", "season", "kind", F.col("place").cast("int").alias("place"), "team", "gameweek", "abs_error"]
    return (best.filter(F.col("place") <= k).withColumn("kind", F.lit("best")).select(*cols)
            .unionByName(worst.filter(F.col("place") <= k).withColumn("kind", F.lit("worst")).select(*cols)))


def model_leaderboard(metrics: DataFrame, top: int = 10) -> DataFrame:
    """Models ranked by validation MAE (ties by name); the first is selected.

    The input has one row per model, so a single ordered window is cheap.
    """
    val = metrics.filter(F.col("split") == "val")
    w = Window.orderBy(F.asc("mae"), F.asc("model_name"))
    ranked = val.withColumn("place", F.row_number().over(w).cast("int")).filter(F.col("place") <= top)
    return ranked.select("model_name", "place", F.col("mae").alias("val_mae"), F.col("rmse").alias("val_rmse"),
                         F.col("r2").alias("val_r2"), (F.col("place") == 1).alias("selected"))


def champion_challenger(metrics: DataFrame, incumbent: str = INCUMBENT, challenger: str = CHALLENGER) -> DataFrame:
    """One decision row: promote when the incumbent has no validation row or the
    challenger's MAE is strictly lower, else stage."""
    val = metrics.filter(F.col("split") == "val")

    def pick(model, col):
        return F.max(F.when(F.col("model_name") == model, F.col(col)))

    # The validation metrics hold one row per model; this reduces them to one row.
    row = val.agg(pick(incumbent, "mae").alias("incumbent_mae"), pick(challenger, "mae").alias("challenger_mae"),
                  pick(incumbent, "r2").alias("incumbent_r2"), pick(challenger, "r2").alias("challenger_r2"))
    im, cm = F.col("incumbent_mae"), F.col("challenger_mae")
    decision = (F.when(cm.isNull(), F.lit(None).cast("string"))
                .when(im.isNull() | (cm < im), F.lit("promote")).otherwise(F.lit("stage")))
    return row.select("*", (im - cm).alias("mae_gain"),
                      (F.col("challenger_r2") - F.col("incumbent_r2")).alias("r2_gain"),
                      decision.alias("decision"))


def generalization_gap(metrics: DataFrame, r2_limit: float = R2_LIMIT, mae_limit: float = MAE_LIMIT) -> DataFrame:
    """Train against test error per model, checked against the configured limits."""
    def pick(split, col):
        return F.max(F.when(F.col("split") == split, F.col(col)))

    per = metrics.groupBy("model_name").agg(
        F.count_if(F.col("split") == "train").alias("_has_train"),
        pick("train", "mae").alias("train_mae"), pick("train", "r2").alias("train_r2"),
        pick("test", "mae").alias("test_mae"), pick("test", "r2").alias("test_r2"))
    within = F.when(F.col("test_mae").isNotNull() & F.col("test_r2").isNotNull(),
                    (F.col("test_r2") >= r2_limit) & (F.col("test_mae") <= mae_limit))
    return per.filter(F.col("_has_train") > 0).select(
        "model_name", "train_mae", "train_r2", "test_mae", "test_r2",
        F.abs(F.col("test_mae") - F.col("train_mae")).alias("mae_gap"),
        F.abs(F.col("train_r2") - F.col("test_r2")).alias("r2_gap"),
        within.alias("within_limits"))


def naive_model_comparison(pairs: DataFrame, targets: DataFrame, splits: DataFrame) -> DataFrame:
    """Validation MAE of each model beside always predicting the train mean of final points."""
    # The naive model is one fitted number, the train mean; it enters the scoring pass as a literal.
    train_mean = SP.with_split(targets, splits).filter(F.col("split") == "train").agg(
        F.avg("target_final_points")).first()[0]
    val = pairs.filter(F.col("split") == "val").withColumn("_naive", F.lit(train_mean).cast("double"))
    out = val.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("model_mae"),
        F.avg(F.abs(F.col("actual") - F.col("_naive"))).alias("naive_mae"))
    return out.withColumns({"gain": F.col("naive_mae") - F.col("model_mae")}).withColumn(
        "beats_naive", F.col("gain") > 0)


def approx_error_quantiles(pairs: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """n and approximate q50, q90 and q99 of absolute error per model, with
    bounded memory per task (mergeable quantile sketches)."""
    e = F.abs(F.col("actual") - F.col("predicted"))
    q = F.percentile_approx(e, [0.5, 0.9, 0.99], accuracy)
    out = pairs.groupBy("model_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("model_name", "n", F.get("_q", 0).alias("q50"), F.get("_q", 1).alias("q90"),
                      F.get("_q", 2).alias("q99"))


# ---------------------------------------------------------------- jobs

def pairs_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_pairs(tables.forecast_log(spark, data_dir), FC.targets_from_tables(spark, data_dir),
                          SP.splits_from_tables(spark, data_dir))


def metrics_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression_metrics(pairs_from_tables(spark, data_dir))


def regression_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics_from_tables(spark, data_dir)


def residual_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return residual_summary(pairs_from_tables(spark, data_dir))


def error_by_gameweek_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_by_gameweek(FC.forecast_vs_actual_job(spark, data_dir))


def error_by_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_by_range(FC.forecast_vs_actual_job(spark, data_dir))


def best_worst_forecasts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_worst_forecasts(FC.forecast_vs_actual_job(spark, data_dir))


def model_leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_leaderboard(metrics_from_tables(spark, data_dir))


def champion_challenger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return champion_challenger(metrics_from_tables(spark, data_dir))


def generalization_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return generalization_gap(metrics_from_tables(spark, data_dir))


def naive_model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return naive_model_comparison(pairs_from_tables(spark, data_dir), FC.targets_from_tables(spark, data_dir),
                                  SP.splits_from_tables(spark, data_dir))


def approx_error_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_error_quantiles(pairs_from_tables(spark, data_dir))


# ---------------------------------------------------------------- DuckDB statements

PAIRS_SQL = f"""
WITH targets AS ({FE.FINAL_TARGETS_SQL}),
splits AS ({SP.TEMPORAL_SPLIT_SQL}),
d AS (SELECT DISTINCT * FROM forecast_log)
SELECT d.model_name, d.league, d.season, d.gameweek, d.team, d.predicted_final_points AS predicted,
       CAST(t.target_final_points AS DOUBLE) AS actual, s.split
FROM d JOIN targets t ON t.league = d.league AND t.season = d.season AND t.team = d.team
JOIN splits s ON s.season = d.season
WHERE d.predicted_final_points IS NOT NULL AND t.target_final_points IS NOT NULL
"""

REGRESSION_METRICS_SQL = f"""
WITH p AS ({PAIRS_SQL})
SELECT model_name, split, count(*) AS n, avg(abs(actual - predicted)) AS mae,
       sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse,
       CASE WHEN var_pop(actual) > 0 THEN 1 - avg((actual - predicted) * (actual - predicted)) / var_pop(actual) END
         AS r2,
       CASE WHEN avg(abs(actual - predicted)) < 5 THEN 'excellent' WHEN avg(abs(actual - predicted)) < 7 THEN 'good'
            WHEN avg(abs(actual - predicted)) < 10 THEN 'average' ELSE 'poor' END AS tier
FROM p GROUP BY model_name, split
"""

RESIDUAL_SUMMARY_SQL = f"""
WITH p AS ({PAIRS_SQL})
SELECT model_name, count(*) AS n, avg(actual - predicted) AS mean_residual,
       quantile_cont(actual - predicted, 0.5) AS median_residual, stddev_samp(actual - predicted) AS std_residual,
       quantile_cont(abs(actual - predicted), 0.5) AS median_abs_error,
       quantile_cont(abs(actual - predicted), 0.95) AS p95_abs_error
FROM p GROUP BY model_name
"""

_FVA_ERR = f"""f AS (SELECT * FROM ({FC.FORECAST_VS_ACTUAL_SQL}) WHERE points_error IS NOT NULL)"""

ERROR_BY_GAMEWEEK_SQL = f"""
WITH {_FVA_ERR}
SELECT gameweek, count(*) AS n, round_even(avg(abs(points_error)), 2) AS mean_abs_error,
       round_even(quantile_cont(abs(points_error), 0.5), 2) AS median_abs_error,
       round_even(stddev_samp(abs(points_error)), 2) AS std_abs_error
FROM f GROUP BY gameweek
"""

ERROR_BY_RANGE_SQL = f"""
WITH {_FVA_ERR},
bins AS (SELECT * FROM (VALUES ('0-30', 0.0, 30.0), ('30-40', 30.0, 40.0), ('40-50', 40.0, 50.0),
                               ('50-60', 50.0, 60.0), ('60-70', 60.0, 70.0), ('70-80', 70.0, 80.0),
                               ('80-100', 80.0, 100.0)) AS b(bin_label, lower, upper))
SELECT b.bin_label, b.lower, b.upper, count(f.points_error) AS n,
       round_even(avg(abs(f.points_error)), 2) AS mean_abs_error,
       round_even(stddev_samp(abs(f.points_error)), 2) AS std_abs_error
FROM bins b LEFT JOIN f ON f.predicted_final_points > b.lower AND f.predicted_final_points <= b.upper
GROUP BY b.bin_label, b.lower, b.upper
"""

BEST_WORST_FORECASTS_SQL = f"""
WITH {_FVA_ERR},
l AS (SELECT *, abs(points_error) AS abs_error FROM f
      QUALIFY gameweek = max(gameweek) OVER (PARTITION BY league, season)),
b AS (SELECT league, season, 'best' AS kind,
             CAST(row_number() OVER (PARTITION BY league, season ORDER BY abs_error ASC, team ASC) AS INTEGER) AS place,
             team, gameweek, abs_error FROM l),
w AS (SELECT league, season, 'worst' AS kind,
             CAST(row_number() OVER (PARTITION BY league, season ORDER BY abs_error DESC, team ASC) AS INTEGER) AS place,
             team, gameweek, abs_error FROM l)
SELECT * FROM b WHERE place <= 5 UNION ALL SELECT * FROM w WHERE place <= 5
"""

MODEL_LEADERBOARD_SQL = f"""
WITH m AS ({REGRESSION_METRICS_SQL}),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY mae ASC, model_name ASC) AS INTEGER) AS place FROM m
      WHERE split = 'val')
SELECT model_name, place, mae AS val_mae, rmse AS val_rmse, r2 AS val_r2, place = 1 AS selected
FROM r WHERE place <= 10
"""

CHAMPION_CHALLENGER_SQL = f"""
WITH m AS (SELECT * FROM ({REGRESSION_METRICS_SQL}) WHERE split = 'val'),
r AS (SELECT max(CASE WHEN model_name = 'stacking_ensemble' THEN mae END) AS incumbent_mae,
             max(CASE WHEN model_name = 'gradient_boosting' THEN mae END) AS challenger_mae,
             max(CASE WHEN model_name = 'stacking_ensemble' THEN r2 END) AS incumbent_r2,
             max(CASE WHEN model_name = 'gradient_boosting' THEN r2 END) AS challenger_r2
      FROM m)
SELECT *, incumbent_mae - challenger_mae AS mae_gain, challenger_r2 - incumbent_r2 AS r2_gain,
       CASE WHEN challenger_mae IS NULL THEN NULL
            WHEN incumbent_mae IS NULL OR challenger_mae < incumbent_mae THEN 'promote' ELSE 'stage' END AS decision
FROM r
"""

GENERALIZATION_GAP_SQL = f"""
WITH m AS ({REGRESSION_METRICS_SQL}),
t AS (SELECT model_name, mae AS train_mae, r2 AS train_r2 FROM m WHERE split = 'train'),
s AS (SELECT model_name, mae AS test_mae, r2 AS test_r2 FROM m WHERE split = 'test')
SELECT t.model_name, train_mae, train_r2, test_mae, test_r2, abs(test_mae - train_mae) AS mae_gap,
       abs(train_r2 - test_r2) AS r2_gap,
       CASE WHEN test_mae IS NOT NULL AND test_r2 IS NOT NULL THEN test_r2 >= 0.70 AND test_mae <= 15 END
         AS within_limits
FROM t LEFT JOIN s USING (model_name)
"""

NAIVE_MODEL_COMPARISON_SQL = f"""
WITH p AS (SELECT * FROM ({PAIRS_SQL}) WHERE split = 'val'),
targets AS ({FE.FINAL_TARGETS_SQL}),
splits AS ({SP.TEMPORAL_SPLIT_SQL}),
nv AS (SELECT avg(t.target_final_points) AS naive FROM targets t JOIN splits s USING (season)
       WHERE s.split = 'train')
SELECT model_name, count(*) AS n, avg(abs(actual - predicted)) AS model_mae,
       avg(abs(actual - (SELECT naive FROM nv))) AS naive_mae,
       avg(abs(actual - (SELECT naive FROM nv))) - avg(abs(actual - predicted)) AS gain,
       avg(abs(actual - (SELECT naive FROM nv))) - avg(abs(actual - predicted)) > 0 AS beats_naive
FROM p GROUP BY model_name
"""
