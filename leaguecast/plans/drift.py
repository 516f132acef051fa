"""Drift between two versions of a dataset: distributions, moments,
correlations with the label, the retraining decision, and sizes.

Versions are any two row sets with the same columns; the jobs compare the
team-round rows of two seasons. Every comparison is one pass over a long
(column, value, version) form, grouped by column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguecast.functions.columns import combine_single_rows, long_form, nan_to_null, pearson
from leaguecast.operators.ks import ks_p_value, two_sample_ks
from leaguecast.operators.ordered import ordered_running_sums
from leaguecast.plans import checks as C
from leaguecast.plans import forecast as FC
from leaguecast.plans import splits as SP
from leaguecast.sources import tables

VERSION_A = "2023-2024"
VERSION_B = "2024-2025"
TARGET = "target_final_points"
DRIFT_P = 0.05
RETRAIN_SHARE = 0.3
PREDICTION = "predicted_final_points"
FEATURE_LIMIT = 0.15
LABEL_LIMIT = 0.10


def _versions(rows: DataFrame, version_a: str, version_b: str, by: str = "season") -> DataFrame:
    """Rows of the two versions tagged ``sample`` a or b; others are pruned at the scan."""
    return (rows.filter(F.col(by).isin(version_a, version_b))
            .withColumn("sample", F.when(F.col(by) == version_a, F.lit("a")).otherwise(F.lit("b"))))


def ks_drift(rows: DataFrame, version_a: str = VERSION_A, version_b: str = VERSION_B,
             features=C.CUMULATIVE_FEATURES, target: str = TARGET, p_limit: float = DRIFT_P) -> DataFrame:
    """Two-sample KS statistic, asymptotic p-value and verdict for every feature and the target."""
    cols = [*features, target]
    tagged = _versions(rows, version_a, version_b)
    long = long_form(tagged, cols, keep=["sample"], cast="double")
    ks = two_sample_ks(long)
    roles = rows.sparkSession.createDataFrame(
        [(c, "target" if c == target else "feature", i) for i, c in enumerate(cols)],
        "column_name string, role string, _pos int")
    # The role list is as long as the column list.
    joined = F.broadcast(roles).join(ks, "column_name", "left")
    n_a, n_b = F.coalesce("n_a", F.lit(0)), F.coalesce("n_b", F.lit(0))
    usable = (n_a > 0) & (n_b > 0)
    stat = F.when(usable, F.col("statistic"))
    p = F.when(usable, ks_p_value(F.col("statistic"), n_a.cast("double"), n_b.cast("double")))
    return joined.select("column_name", "role", n_a.cast("long").alias("n_a"), n_b.cast("long").alias("n_b"),
                         stat.alias("statistic"), p.alias("p_value"),
                         F.coalesce(p < p_limit, F.lit(False)).alias("drift"))


def moment_shift(rows: DataFrame, version_a: str = VERSION_A, version_b: str = VERSION_B,
                 features=C.CUMULATIVE_FEATURES, target: str = TARGET) -> DataFrame:
    """Mean and sample std per version, and the percentage change of the mean."""
    cols = [*features, target]
    long = long_form(_versions(rows, version_a, version_b), cols, keep=["sample"], cast="double").withColumn(
        "value", nan_to_null("value"))
    a, b = F.col("sample") == "a", F.col("sample") == "b"
    agg = long.groupBy("column_name").agg(
        F.avg(F.when(a, F.col("value"))).alias("mean_a"), F.stddev_samp(F.when(a, F.col("value"))).alias("std_a"),
        F.avg(F.when(b, F.col("value"))).alias("mean_b"), F.stddev_samp(F.when(b, F.col("value"))).alias("std_b"))
    pct = F.when(F.col("mean_a") != 0, 100.0 * (F.col("mean_b") - F.col("mean_a")) / F.col("mean_a"))
    return agg.select("column_name", "mean_a", "std_a", "mean_b", "std_b", pct.alias("pct_change"))


def correlation_shift(rows: DataFrame, version_a: str = VERSION_A, version_b: str = VERSION_B,
                      features=C.CUMULATIVE_FEATURES, target: str = TARGET) -> DataFrame:
    """Each feature's Pearson r with the target in both versions, and the change."""
    tagged = _versions(rows, version_a, version_b)
    long = long_form(tagged, list(features), keep=["sample", F.col(target).cast("double").alias("_y")],
                     cast="double").withColumn("value", nan_to_null("value"))
    a, b = F.col("sample") == "a", F.col("sample") == "b"
    y = nan_to_null("_y")
    agg = long.groupBy("column_name").agg(
        pearson(F.when(a, F.col("value")), F.when(a, y)).alias("r_a"),
        pearson(F.when(b, F.col("value")), F.when(b, y)).alias("r_b"))
    change = F.col("r_b") - F.col("r_a")
    return agg.select("column_name", "r_a", "r_b", change.alias("change"), F.abs(change).alias("abs_change"))


def retrain_decision(ks: DataFrame, share_limit: float = RETRAIN_SHARE) -> DataFrame:
    """One row: how many features drifted, whether the target did, and the graded recommendation."""
    agg = ks.agg(
        F.count_if(F.col("role") == "feature").alias("features"),
        F.count_if((F.col("role") == "feature") & F.col("drift")).alias("drifted"),
        F.coalesce(F.bool_or(F.when(F.col("role") == "target", F.col("drift"))), F.lit(False)).alias("target_drift"))
    share = F.try_divide(F.col("drifted"), F.col("features")).cast("double")
    s = F.coalesce(share, F.lit(0.0))
    severity = (F.when(F.col("target_drift"), "critical").when(s > 0.5, "high").when(s > 0.3, "moderate")
                .when(s > 0.1, "low").otherwise("minimal"))
    return agg.select(F.col("features").cast("long"), F.col("drifted").cast("long"), share.alias("drift_share"),
                      "target_drift", (F.col("target_drift") | (s > share_limit)).alias("retrain"),
                      severity.alias("severity"))


def size_comparison(rows_a: DataFrame, rows_b: DataFrame) -> DataFrame:
    """Row counts of two versions with their difference, ratio and growth."""
    one = combine_single_rows(rows_a.agg(F.count(F.lit(1)).alias("rows_a")),
                              rows_b.agg(F.count(F.lit(1)).alias("rows_b")))
    diff = F.col("rows_b") - F.col("rows_a")
    return one.select("rows_a", "rows_b", diff.alias("difference"),
                      F.try_divide(F.col("rows_b"), F.col("rows_a")).cast("double").alias("ratio"),
                      F.try_divide(100.0 * diff, F.col("rows_a")).cast("double").alias("growth_pct"))


def split_drift(rows: DataFrame, forecasts: DataFrame, features=C.CUMULATIVE_FEATURES, label: str = TARGET,
                prediction: str = PREDICTION) -> DataFrame:
    """KS distance of every feature, the label and the predictions between train and the later splits.

    ``rows`` holds features and label, ``forecasts`` the predictions, both
    with a ``split`` column. One row per column and later split. What has no
    values on one side has no statistic, and what has no statistic or no limit
    has no verdict. Train values are ordered once for both comparisons.
    """
    roles = [*[(c, "feature", FEATURE_LIMIT) for c in features], (label, "label", LABEL_LIMIT),
             (prediction, "prediction", None)]
    long = long_form(rows, [*features, label], keep=["split"], cast="double").unionByName(
        long_form(forecasts, [prediction], keep=["split"], cast="double"))
    counts = long.filter(F.col("value").isNotNull() & ~F.isnan("value")).groupBy("column_name", "value").agg(
        *[F.count_if(F.col("split") == s).alias(s) for s in SP.SPLITS])
    run = ordered_running_sums(counts, ["column_name"], "value", list(SP.SPLITS))

    def share(s: str) -> F.Column:
        return F.try_divide(F.col(f"cum_{s}"), F.col(f"total_{s}"))

    later = SP.SPLITS[1:]
    gaps = run.groupBy("column_name").agg(
        *[F.max(f"total_{s}").alias(f"n_{s}") for s in SP.SPLITS],
        *[F.max(F.abs(share("train") - share(s))).alias(f"gap_{s}") for s in later])
    names = rows.sparkSession.createDataFrame(roles, "column_name string, role string, limit double")
    per_split = names.join(gaps, "column_name", "left").select(
        "column_name", "role", "limit", F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"),
        F.inline(F.array(*[F.struct(F.lit(s).alias("split"), F.coalesce(f"n_{s}", F.lit(0)).cast("long").alias("n_split"),
                                    F.col(f"gap_{s}").alias("statistic")) for s in later])))
    return per_split.select("column_name", "role", "split", "n_train", "n_split", "statistic", "limit",
                            (F.col("statistic") > F.col("limit")).alias("drift"))


# ---------------------------------------------------------------- jobs

def ks_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ks_drift(C.rates_with_targets(spark, data_dir))


def moment_shift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return moment_shift(C.rates_with_targets(spark, data_dir))


def correlation_shift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation_shift(C.rates_with_targets(spark, data_dir))


def retrain_decision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return retrain_decision(ks_drift_job(spark, data_dir))


def size_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    mr = tables.match_results(spark, data_dir)
    return size_comparison(mr.filter(F.col("season") == VERSION_A), mr.filter(F.col("season") == VERSION_B))


def split_drift_job(spark: SparkSession, data_dir: str, model: str = FC.DEFAULT_MODEL) -> DataFrame:
    """Drift of team-round rows from round 10 and of one model's logged forecasts."""
    splits = SP.splits_from_tables(spark, data_dir)
    rows = SP.with_split(C.rates_with_targets(spark, data_dir), splits).filter(F.col("gameweek") >= SP.MIN_GAMEWEEK)
    return split_drift(rows, SP.with_split(FC.weekly_forecasts(tables.forecast_log(spark, data_dir), model), splits))


# ---------------------------------------------------------------- DuckDB statements

_COLS = [*C.CUMULATIVE_FEATURES, TARGET]
_LONG = f"""{C._RATES_TARGETS},
l AS (UNPIVOT (SELECT season, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _COLS)} FROM rt
               WHERE season IN ('{VERSION_A}', '{VERSION_B}'))
      ON {", ".join(_COLS)} INTO NAME column_name VALUE x),
tagged AS (SELECT column_name, x, season = '{VERSION_A}' AS is_a FROM l WHERE NOT isnan(x))"""

KS_DRIFT_SQL = f"""
WITH {_LONG},
cnt AS (SELECT column_name, x, count_if(is_a) AS ca, count_if(NOT is_a) AS cb FROM tagged GROUP BY ALL),
cum AS (SELECT column_name, sum(ca) OVER w AS cum_a, sum(cb) OVER w AS cum_b,
               sum(ca) OVER (PARTITION BY column_name) AS n_a, sum(cb) OVER (PARTITION BY column_name) AS n_b
        FROM cnt WINDOW w AS (PARTITION BY column_name ORDER BY x)),
d AS (SELECT column_name, CAST(max(n_a) AS BIGINT) AS n_a, CAST(max(n_b) AS BIGINT) AS n_b,
             max(abs(cum_a / n_a - cum_b / n_b)) AS statistic FROM cum GROUP BY column_name),
roles AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, '{'target' if c == TARGET else 'feature'}' AS role" for c in _COLS)}),
full_ AS (SELECT r.column_name, r.role, coalesce(d.n_a, 0) AS n_a, coalesce(d.n_b, 0) AS n_b,
                 CASE WHEN d.n_a > 0 AND d.n_b > 0 THEN d.statistic END AS statistic
          FROM roles r LEFT JOIN d USING (column_name)),
lam AS (SELECT *, statistic * sqrt(n_a * n_b / (n_a + n_b)) AS lam FROM full_),
p AS (SELECT column_name, CASE WHEN statistic IS NULL THEN NULL WHEN lam < 0.2 THEN 1.0
             ELSE least(1.0, greatest(0.0, 2 * sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * k * k * lam * lam)))) END AS p_value
      FROM lam, range(1, 101) t(k) GROUP BY column_name, statistic, lam)
SELECT l.column_name, l.role, l.n_a, l.n_b, l.statistic, p.p_value, coalesce(p.p_value < 0.05, false) AS drift
FROM lam l JOIN p USING (column_name)
"""

MOMENT_SHIFT_SQL = f"""
WITH {_LONG}
SELECT column_name, avg(x) FILTER (WHERE is_a) AS mean_a, stddev_samp(x) FILTER (WHERE is_a) AS std_a,
       avg(x) FILTER (WHERE NOT is_a) AS mean_b, stddev_samp(x) FILTER (WHERE NOT is_a) AS std_b,
       CASE WHEN avg(x) FILTER (WHERE is_a) <> 0
            THEN 100.0 * (avg(x) FILTER (WHERE NOT is_a) - avg(x) FILTER (WHERE is_a)) / avg(x) FILTER (WHERE is_a) END
         AS pct_change
FROM tagged GROUP BY column_name
"""

CORRELATION_SHIFT_SQL = f"""
WITH {C._RATES_TARGETS},
l AS (UNPIVOT (SELECT season, CAST(target_final_points AS DOUBLE) AS y,
                      {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in C.CUMULATIVE_FEATURES)}
               FROM rt WHERE season IN ('{VERSION_A}', '{VERSION_B}'))
      ON {", ".join(C.CUMULATIVE_FEATURES)} INTO NAME column_name VALUE x),
t AS (SELECT column_name, x, y, season = '{VERSION_A}' AS is_a FROM l WHERE y IS NOT NULL),
r AS (SELECT column_name,
             CASE WHEN count(*) FILTER (WHERE is_a) >= 2 AND var_pop(x) FILTER (WHERE is_a) > 0
                       AND var_pop(y) FILTER (WHERE is_a) > 0 THEN corr(y, x) FILTER (WHERE is_a) END AS r_a,
             CASE WHEN count(*) FILTER (WHERE NOT is_a) >= 2 AND var_pop(x) FILTER (WHERE NOT is_a) > 0
                       AND var_pop(y) FILTER (WHERE NOT is_a) > 0 THEN corr(y, x) FILTER (WHERE NOT is_a) END AS r_b
      FROM t GROUP BY column_name)
SELECT column_name, r_a, r_b, r_b - r_a AS change, abs(r_b - r_a) AS abs_change FROM r
"""

RETRAIN_DECISION_SQL = f"""
WITH k AS ({KS_DRIFT_SQL}),
a AS (SELECT count_if(role = 'feature') AS features, count_if(role = 'feature' AND drift) AS drifted,
             coalesce(bool_or(drift) FILTER (WHERE role = 'target'), false) AS target_drift FROM k)
SELECT features, drifted, drifted / features AS drift_share, target_drift,
       target_drift OR drifted / features > 0.3 AS retrain,
       CASE WHEN target_drift THEN 'critical' WHEN drifted / features > 0.5 THEN 'high'
            WHEN drifted / features > 0.3 THEN 'moderate' WHEN drifted / features > 0.1 THEN 'low' ELSE 'minimal' END
         AS severity
FROM a
"""

SIZE_COMPARISON_SQL = f"""
WITH c AS (SELECT count_if(season = '{VERSION_A}') AS rows_a, count_if(season = '{VERSION_B}') AS rows_b FROM match_results)
SELECT rows_a, rows_b, rows_b - rows_a AS difference, CASE WHEN rows_a > 0 THEN rows_b / rows_a END AS ratio,
       CASE WHEN rows_a > 0 THEN 100.0 * (rows_b - rows_a) / rows_a END AS growth_pct
FROM c
"""

SPLIT_DRIFT_SQL = f"""
WITH {C._RATES_TARGETS},
sp AS ({SP.TEMPORAL_SPLIT_SQL}),
wf AS ({FC.weekly_forecasts_sql(FC.DEFAULT_MODEL)}),
l AS (SELECT split, column_name, x FROM (
        UNPIVOT (SELECT sp.split, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _COLS)} FROM rt JOIN sp USING (season)
                 WHERE gameweek >= {SP.MIN_GAMEWEEK}) ON {", ".join(_COLS)} INTO NAME column_name VALUE x)
      UNION ALL
      SELECT sp.split, '{PREDICTION}', predicted_final_points FROM wf JOIN sp USING (season)
      WHERE predicted_final_points IS NOT NULL),
c AS (SELECT column_name, x, {", ".join(f"count_if(split = '{s}') AS {s}" for s in SP.SPLITS)} FROM l GROUP BY ALL),
r AS (SELECT column_name, {", ".join(f"sum({s}) OVER w AS c_{s}, sum({s}) OVER (PARTITION BY column_name) AS n_{s}" for s in SP.SPLITS)}
      FROM c WINDOW w AS (PARTITION BY column_name ORDER BY x)),
g AS ({" UNION ALL ".join(f"SELECT column_name, '{s}' AS split, max(n_train) AS n_train, max(n_{s}) AS n_split, CASE WHEN max(n_train) > 0 AND max(n_{s}) > 0 THEN max(abs(c_train / n_train - c_{s} / n_{s})) END AS statistic FROM r GROUP BY column_name" for s in SP.SPLITS[1:])}),
roles AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, '{role}' AS role, CAST({limit} AS DOUBLE) AS lim" for c, role, limit in [*[(c, "feature", FEATURE_LIMIT) for c in C.CUMULATIVE_FEATURES], (TARGET, "label", LABEL_LIMIT), (PREDICTION, "prediction", "NULL")])})
SELECT o.column_name, o.role, s.split, CAST(coalesce(g.n_train, 0) AS BIGINT) AS n_train,
       CAST(coalesce(g.n_split, 0) AS BIGINT) AS n_split, g.statistic, o.lim AS "limit", g.statistic > o.lim AS drift
FROM roles o CROSS JOIN (VALUES ('val'), ('test')) s(split) LEFT JOIN g ON g.column_name = o.column_name AND g.split = s.split
"""
