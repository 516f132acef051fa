"""Time-ordered train, validation and test splits and their audits.

Seasons are ranked once across all leagues, so no league trains on another
league's test period. The season list is tiny (one entry per year), so it
is built with a global aggregate and joined back; the big side never moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguecast.plans import features as FE
from leaguecast.plans import results as R
from leaguecast.plans import standings as S
from leaguecast.sources import tables

MIN_GAMEWEEK = 10
SPLITS = ("train", "val", "test")


def temporal_split(seasons_of: DataFrame, season_col: str = "season") -> DataFrame:
    """(season, split, season_rank): the last season is test, the one before val,
    all earlier ones train. Fewer than three distinct seasons raise an error
    when the plan runs."""
    listed = seasons_of.select(F.col(season_col).alias("season")).filter(F.col("season").isNotNull()).agg(
        F.sort_array(F.collect_set("season")).alias("_s"))
    too_few = F.raise_error(F.lit("temporal split needs at least 3 distinct seasons")).cast("array<string>")
    enough = F.when(F.size("_s") < 3, too_few).otherwise(F.col("_s"))
    ranked = listed.select(F.size("_s").alias("_n"), F.posexplode(enough).alias("_pos", "season"))
    rank = (F.col("_pos") + 1).cast("int")
    split = (F.when(rank == F.col("_n"), F.lit("test"))
             .when(rank == F.col("_n") - 1, F.lit("val"))
             .otherwise(F.lit("train")))
    return ranked.select("season", split.cast("string").alias("split"), rank.alias("season_rank"))


def with_split(df: DataFrame, splits: DataFrame) -> DataFrame:
    """Attach the split of each row's season (inner: rows of unknown seasons drop)."""
    return df.join(splits.select("season", "split"), "season")


def training_rows(standings: DataFrame, splits: DataFrame, min_gameweek: int = MIN_GAMEWEEK) -> DataFrame:
    """Standings rows from ``min_gameweek`` on, each with its season's split."""
    return with_split(standings.filter(F.col("gameweek") >= min_gameweek), splits)


def split_leakage(rows: DataFrame) -> DataFrame:
    """Per split: rows, duplicate keys within it, and seasons and keys shared with
    another split; ``leak`` when anything is shared."""
    key = ["league", "season", "team", "gameweek"]
    per_key = rows.groupBy(*key, "split").agg(F.count(F.lit(1)).alias("_c"))
    key_splits = per_key.withColumn("_splits", F.count(F.lit(1)).over(Window.partitionBy(*key)))
    per_season = rows.select("season", "split").distinct()
    season_splits = per_season.groupBy("season").agg(F.count(F.lit(1)).alias("_ns"))
    shared_seasons = per_season.join(season_splits, "season").groupBy("split").agg(
        F.count_if(F.col("_ns") > 1).alias("shared_seasons"))
    keys = key_splits.groupBy("split").agg(
        F.sum("_c").alias("rows"),
        F.count_if(F.col("_c") > 1).alias("duplicate_keys"),
        F.count_if(F.col("_splits") > 1).alias("shared_keys"),
    )
    out = keys.join(shared_seasons, "split", "left").select(
        "split", F.col("rows").cast("long"), F.col("duplicate_keys").cast("long"),
        F.coalesce("shared_seasons", F.lit(0)).cast("long").alias("shared_seasons"),
        F.col("shared_keys").cast("long"))
    return out.withColumn("leak", (F.col("shared_seasons") > 0) | (F.col("shared_keys") > 0))


def label_shift(rows: DataFrame) -> DataFrame:
    """Label statistics per split and the relative mean gap to train, graded."""
    splits = rows.select("split").distinct()
    labelled = rows.filter(F.col("target_final_points").isNotNull())
    stats = labelled.groupBy("split").agg(
        F.count(F.lit(1)).alias("label_count"),
        F.avg("target_final_points").alias("label_mean"),
        F.stddev_samp("target_final_points").alias("label_std"),
        F.min("target_final_points").cast("int").alias("label_min"),
        F.max("target_final_points").cast("int").alias("label_max"),
    )
    # At most three rows: the train mean is read with a window over the whole table.
    full = splits.join(stats, "split", "left").withColumn(
        "_train_mean", F.max(F.when(F.col("split") == "train", F.col("label_mean"))).over(Window.partitionBy()))
    gap = F.try_divide(F.abs(F.col("label_mean") - F.col("_train_mean")), F.col("_train_mean"))
    return full.select(
        "split", F.coalesce("label_count", F.lit(0)).cast("long").alias("label_count"),
        "label_mean", "label_std", "label_min", "label_max", gap.alias("mean_gap"),
        F.when(gap < 0.10, "similar").when(gap < 0.20, "moderate").when(gap.isNotNull(), "significant")
        .alias("grade"),
        (gap > 0.20).alias("warn"),
    )


def split_summary(rows: DataFrame) -> DataFrame:
    """Rows, percentage share and sorted seasons of each split."""
    per = rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_set("season")).alias("seasons"))
    # One row per split, so the total is a window over the whole (tiny) table.
    return per.withColumn("_total", F.sum("rows").over(Window.partitionBy())).select(
        "split", F.col("rows").cast("long"), (100.0 * F.col("rows") / F.col("_total")).alias("share_pct"),
        "seasons")


# ---------------------------------------------------------------- jobs

def splits_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return temporal_split(R.clean_results(tables.match_results(spark, data_dir)))


def temporal_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits_from_tables(spark, data_dir)


def _rows(spark, data_dir, with_targets=False):
    _, standings, comps = S.standings_from_tables(spark, data_dir)
    splits = temporal_split(R.clean_results(tables.match_results(spark, data_dir)))
    rows = training_rows(standings, splits)
    if with_targets:
        rows = rows.join(FE.final_targets(standings, comps), ["league", "season", "team"], "left")
    return rows


def split_leakage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_leakage(_rows(spark, data_dir))


def label_shift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_shift(_rows(spark, data_dir, with_targets=True))


def split_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_summary(_rows(spark, data_dir))


# ---------------------------------------------------------------- DuckDB statements

TEMPORAL_SPLIT_SQL = f"""
WITH s AS (SELECT DISTINCT season FROM ({R.CLEAN_RESULTS_SQL})),
r AS (SELECT season, CAST(row_number() OVER (ORDER BY season) AS INTEGER) AS season_rank,
             count(*) OVER () AS n FROM s)
SELECT season, CASE WHEN season_rank = n THEN 'test' WHEN season_rank = n - 1 THEN 'val' ELSE 'train' END AS split,
       season_rank
FROM r
"""

_ROWS_SQL = f"""
standings AS ({S.STANDINGS_SQL}),
splits AS ({TEMPORAL_SPLIT_SQL}),
rows AS (SELECT s.*, p.split FROM standings s JOIN splits p USING (season) WHERE s.gameweek >= 10)"""

SPLIT_LEAKAGE_SQL = f"""
WITH {_ROWS_SQL},
k AS (SELECT league, season, team, gameweek, split, count(*) AS c FROM rows GROUP BY ALL),
ks AS (SELECT *, count(*) OVER (PARTITION BY league, season, team, gameweek) AS nsplits FROM k),
ss AS (SELECT DISTINCT season, split FROM rows),
sn AS (SELECT season, count(*) AS ns FROM ss GROUP BY season),
shs AS (SELECT split, count(*) FILTER (WHERE ns > 1) AS shared_seasons FROM ss JOIN sn USING (season) GROUP BY split),
a AS (SELECT split, CAST(sum(c) AS BIGINT) AS rows, count(*) FILTER (WHERE c > 1) AS duplicate_keys,
             count(*) FILTER (WHERE nsplits > 1) AS shared_keys FROM ks GROUP BY split)
SELECT a.split, a.rows, a.duplicate_keys, coalesce(shs.shared_seasons, 0) AS shared_seasons, a.shared_keys,
       coalesce(shs.shared_seasons, 0) > 0 OR a.shared_keys > 0 AS leak
FROM a LEFT JOIN shs USING (split)
"""

LABEL_SHIFT_SQL = f"""
WITH {_ROWS_SQL},
targets AS ({FE.FINAL_TARGETS_SQL}),
lr AS (SELECT r.split, t.target_final_points AS y FROM rows r
       LEFT JOIN targets t USING (league, season, team)),
sp AS (SELECT DISTINCT split FROM lr),
st AS (SELECT split, count(*) AS label_count, avg(y) AS label_mean, stddev_samp(y) AS label_std,
              CAST(min(y) AS INTEGER) AS label_min, CAST(max(y) AS INTEGER) AS label_max
       FROM lr WHERE y IS NOT NULL GROUP BY split),
j AS (SELECT sp.split, coalesce(st.label_count, 0) AS label_count, st.label_mean, st.label_std, st.label_min,
             st.label_max, (SELECT label_mean FROM st WHERE split = 'train') AS tm
      FROM sp LEFT JOIN st USING (split)),
g AS (SELECT *, CASE WHEN tm <> 0 THEN abs(label_mean - tm) / tm END AS mean_gap FROM j)
SELECT split, label_count, label_mean, label_std, label_min, label_max, mean_gap,
       CASE WHEN mean_gap < 0.10 THEN 'similar' WHEN mean_gap < 0.20 THEN 'moderate'
            WHEN mean_gap IS NOT NULL THEN 'significant' END AS grade,
       mean_gap > 0.20 AS warn
FROM g
"""

SPLIT_SUMMARY_SQL = f"""
WITH {_ROWS_SQL},
a AS (SELECT split, count(*) AS rows, list_sort(list(DISTINCT season)) AS seasons FROM rows GROUP BY split)
SELECT split, rows, 100.0 * rows / sum(rows) OVER () AS share_pct, seasons FROM a
"""
