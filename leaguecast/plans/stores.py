"""Stored outputs and their round trips, and distribution reports for plots.

The store jobs write a table into a new folder under the session's shared
checkpoint directory and return what a reader gets back, so a job proves
the write and the read together: the feature table partitioned by season
and read back one row per panel key; the forecast history partitioned by
run date with its latest copy per league-season; per-season statistics
files whose columns differ, read back as one table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaguecast.functions.columns import combine_single_rows
from leaguecast.plans import checks as C
from leaguecast.plans import drift as D
from leaguecast.plans import features as FE
from leaguecast.plans import forecast as FC
from leaguecast.plans import prepare as PR
from leaguecast.plans import results as R
from leaguecast.plans import splits as SP
from leaguecast.plans import standings, validate
from leaguecast.session import checkpoint_dir, cut_lineage
from leaguecast.sources import tables

HISTOGRAM_BINS = 30


def new_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder for one store under the shared checkpoint directory."""
    return os.path.join(checkpoint_dir(spark), f"{kind}-{uuid.uuid4().hex}")


# ---------------------------------------------------------------- round trips

def feature_store_roundtrip(features: DataFrame, path: str) -> DataFrame:
    """Write the feature table partitioned by season and read it back, one row per key."""
    FE.write_feature_table(features, path)
    back = FE.read_feature_table(features.sparkSession, path)
    return back.select(*features.columns)


def forecast_store_roundtrip(log: DataFrame, path: str) -> DataFrame:
    """Append the forecast log to the history, refresh the latest copy, and read the latest back."""
    latest = FC.forecast_store_latest(log)
    FC.write_forecast_store(log.dropDuplicates(), latest, path)
    return log.sparkSession.read.parquet(f"{path}/latest").select(*latest.columns)


def read_season_csvs(spark: SparkSession, folder: str, stat_columns=tables.STAT_COLUMNS) -> DataFrame:
    """Read per-season statistics CSV folders (``<folder>/season=<label>/``) whose headers
    differ, as one table with a ``season`` column.

    A CSV read applies one header to every file, so each season folder is
    read with its own header and the reads are unioned by name; columns a
    season lacks are null. The season list is the folder listing, one entry
    per year. Known statistic columns are read as doubles, ``match_id`` as a
    long, anything else stays text.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    subs = sorted(st.getPath().getName() for st in fs.listStatus(root)
                  if st.isDirectory() and st.getPath().getName().startswith("season="))
    out = None
    for sub in subs:
        part = spark.read.option("header", "true").csv(os.path.join(folder, sub))
        typed = part.select(*[F.col(c).try_cast("double").alias(c) if c in stat_columns
                              else (F.col(c).try_cast("long").alias(c) if c == "match_id" else F.col(c))
                              for c in part.columns]).withColumn("season", F.lit(sub.split("=", 1)[1]))
        out = typed if out is None else out.unionByName(typed, allowMissingColumns=True)
    for c in stat_columns:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast(T.DoubleType()))
    return out


def write_splits(prepared: DataFrame, path: str) -> None:
    """Store prepared rows partitioned by split."""
    prepared.write.mode("overwrite").partitionBy("split").parquet(path)


def read_split(spark: SparkSession, path: str, split: str | None = None) -> DataFrame:
    """Prepared rows of one split (all when ``split`` is None); the split filter prunes
    folders, so only that split's files are read."""
    df = spark.read.parquet(path)
    return df.filter(F.col("split") == split) if split else df


def split_audit(rows: DataFrame) -> DataFrame:
    """One nested record: per split, leakage counts, label statistics with the mean gap
    and its grade, and size, share and seasons. Each part has one row per split, so
    folding each into one array and combining the three rows stays tiny."""
    leak = SP.split_leakage(rows).agg(F.sort_array(F.collect_list(F.struct(
        "split", "rows", "duplicate_keys", "shared_seasons", "shared_keys", "leak"))).alias("leakage"))
    shift = SP.label_shift(rows).agg(F.sort_array(F.collect_list(F.struct(
        "split", "label_count", "label_mean", "label_std", "mean_gap", "grade"))).alias("label_shift"))
    size = SP.split_summary(rows).agg(F.sort_array(F.collect_list(F.struct(
        "split", "rows", "share_pct", "seasons"))).alias("sizes"))
    return combine_single_rows(leak, shift, size)


def write_reports(reports: dict[str, DataFrame], audit: DataFrame, path: str) -> None:
    """Each report as CSV with a header in its own folder, and the audit as one JSON record."""
    for name, df in reports.items():
        df.coalesce(1).write.mode("overwrite").option("header", "true").csv(os.path.join(path, name))
    audit.coalesce(1).write.mode("overwrite").json(os.path.join(path, "split_audit"))


# Text is quoted and a null is written as \N, so blanks, line breaks and empty text survive the files.
EVOLUTION_CSV = {"header": "true", "quoteAll": "true", "escape": '"', "nullValue": "\\N", "emptyValue": "",
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "lineSep": "\n"}
EVOLUTION_COLUMNS = ["league", "season", "gameweek", "team", "predicted_rank", "predicted_final_points"]


def write_forecast_evolution(weekly: DataFrame, path: str) -> None:
    """Each team's forecast per round as CSV, one folder with one file per league-season.

    Exporting a league-season again replaces its folder and leaves the others.
    """
    (standings.by_league_season(weekly).select(*EVOLUTION_COLUMNS, F.col("league").alias("of_league"), F.col("season").alias("of_season"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**EVOLUTION_CSV)
     .partitionBy("of_league", "of_season").csv(path))


def read_forecast_evolution(spark: SparkSession, path: str) -> DataFrame:
    """The exported forecasts of every league-season."""
    return (spark.read.schema("league string, season string, gameweek int, team string, predicted_rank int, "
                              "predicted_final_points double")
            .options(**EVOLUTION_CSV, multiLine="true").csv(path).select(*EVOLUTION_COLUMNS))


# ---------------------------------------------------------------- distribution reports

def equal_width_histograms(named: dict[str, DataFrame], bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Per measure: ``bins`` equal-width bins from its minimum to maximum (the maximum
    in the last bin), with count and density = count / (n × width). Each input
    frame has one column ``value``."""
    parts = None
    for name, df in named.items():
        p = df.select(F.lit(name).alias("measure"), F.col("value").cast("double").alias("value"))
        parts = p if parts is None else parts.unionByName(p)
    vals = parts.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    rng = vals.groupBy("measure").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"),
                                      F.count(F.lit(1)).alias("_n"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    # One range per measure: a table as small as the list of measures.
    binned = vals.join(F.broadcast(rng), "measure").withColumn(
        "bin", F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(
            F.least(F.floor((F.col("value") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * bins),
                    F.lit(bins - 1))).cast("int"))
    counted = binned.groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("count"))
    every = rng.select("measure", "_lo", "_hi", "_n", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    full = every.join(counted, ["measure", "bin"], "left").withColumn("count", F.coalesce("count", F.lit(0)))
    lower = F.col("_lo") + F.col("bin") * width
    return full.select(
        "measure", "bin", lower.alias("lower"), (lower + width).alias("upper"), F.col("count").cast("long"),
        F.when(width > 0, F.col("count") / (F.col("_n") * width)).alias("density"))


def split_rounds(rows: DataFrame) -> DataFrame:
    """Rows per split and round."""
    return rows.groupBy("split", "gameweek").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- jobs

def feature_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table as read back from its store."""
    return feature_store_roundtrip(FE.build_feature_table_job(spark, data_dir), new_folder(spark, "feature-store"))


def forecast_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest forecast copy per league-season as read back from the forecast store."""
    return forecast_store_roundtrip(tables.forecast_log(spark, data_dir), new_folder(spark, "forecast-store"))


def standings_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standings as stored, partitioned by league and season, and read back."""
    table = standings.build_standings_job(spark, data_dir)
    path = new_folder(spark, "standings")
    standings.write_standings(table, path)
    return spark.read.schema(table.schema).parquet(path).select(*table.columns)


def forecast_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The projected tables as exported to JSON files and read back."""
    rows = FC.forecast_json_export_job(spark, data_dir)
    path = new_folder(spark, "forecast-json")
    FC.write_forecast_json(rows, path)
    return spark.read.schema(rows.schema).json(path).select(*rows.columns)


def forecast_evolution_job(spark: SparkSession, data_dir: str, model: str = FC.DEFAULT_MODEL) -> DataFrame:
    """One model's forecasts over the rounds as exported to CSV and read back."""
    path = new_folder(spark, "forecast-evolution")
    write_forecast_evolution(FC.weekly_forecasts(tables.forecast_log(spark, data_dir), model), path)
    return read_forecast_evolution(spark, path)


def validation_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validation summary as saved in its JSON report and read back."""
    summary = validate.validation_summary_job(spark, data_dir)
    path = new_folder(spark, "validation-report")
    validate.write_validation_report(summary, path)
    return spark.read.schema(summary.schema).json(f"{path}/datasets").select(*summary.columns)


def value_histograms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin histograms of final points, of logged forecast errors and of the pace projection."""
    _, table, comps = FE._inputs(spark, data_dir)
    targets = cut_lineage(FE.final_targets(table, comps))
    fva = FC.forecast_vs_actual(FC.weekly_forecasts(tables.forecast_log(spark, data_dir), FC.DEFAULT_MODEL), targets)
    pace = R.with_rules(table, comps).select(*FE.pace_columns())
    return equal_width_histograms({
        "target_final_points": targets.select(F.col("target_final_points").alias("value")),
        "points_error": fva.select(F.col("points_error").alias("value")),
        "projected_final_points": pace.select(F.col("projected_final_points").alias("value")),
    })


def split_rounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standings rows from round 10 per split and round."""
    return split_rounds(SP._rows(spark, data_dir))


def scaling_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls left, mean and population std of every prepared feature per split."""
    prepared, prep = PR.prepared_from_tables(spark, data_dir)
    return PR.scaling_audit(prepared, prep.features)


def split_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared splits as read back from a store partitioned by split."""
    prepared, _ = PR.prepared_from_tables(spark, data_dir)
    path = new_folder(spark, "split-store")
    write_splits(prepared, path)
    return read_split(spark, path).select(*prepared.columns)


def report_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the drift, moment and correlation reports as CSV and the split audit as
    JSON, and return the audit record as read back."""
    rows = C.rates_with_targets(spark, data_dir)
    audit = split_audit(SP._rows(spark, data_dir, with_targets=True))
    path = new_folder(spark, "reports")
    write_reports({"ks_drift": D.ks_drift(rows), "moment_shift": D.moment_shift(rows),
                   "correlation_shift": D.correlation_shift(rows)}, audit, path)
    return spark.read.schema(audit.schema).json(os.path.join(path, "split_audit"))


# ---------------------------------------------------------------- DuckDB statements

SPLIT_ROUNDS_SQL = f"""
WITH {SP._ROWS_SQL}
SELECT split, gameweek, count(*) AS rows FROM rows GROUP BY split, gameweek
"""

VALUE_HISTOGRAMS_SQL = f"""
WITH t AS ({FE.FINAL_TARGETS_SQL}),
f AS ({FC.FORECAST_VS_ACTUAL_SQL}),
p AS ({FE.PACE_PROJECTION_SQL}),
v AS (SELECT 'target_final_points' AS measure, CAST(target_final_points AS DOUBLE) AS value FROM t
      UNION ALL SELECT 'points_error', CAST(points_error AS DOUBLE) FROM f
      UNION ALL SELECT 'projected_final_points', CAST(projected_final_points AS DOUBLE) FROM p),
x AS (SELECT * FROM v WHERE value IS NOT NULL AND NOT isnan(value)),
r AS (SELECT measure, min(value) AS lo, max(value) AS hi, count(*) AS n FROM x GROUP BY measure),
b AS (SELECT x.measure, CAST(CASE WHEN r.hi = r.lo THEN 0
                                  ELSE least(floor((x.value - r.lo) / (r.hi - r.lo) * 30), 29) END AS INTEGER) AS bin
      FROM x JOIN r USING (measure)),
c AS (SELECT measure, bin, count(*) AS cnt FROM b GROUP BY ALL),
e AS (SELECT r.*, CAST(g.bin AS INTEGER) AS bin FROM r, range(0, 30) g(bin))
SELECT e.measure, e.bin, e.lo + e.bin * ((e.hi - e.lo) / 30) AS lower,
       e.lo + e.bin * ((e.hi - e.lo) / 30) + (e.hi - e.lo) / 30 AS upper, coalesce(c.cnt, 0) AS count,
       CASE WHEN (e.hi - e.lo) / 30 > 0 THEN coalesce(c.cnt, 0) / (e.n * ((e.hi - e.lo) / 30)) END AS density
FROM e LEFT JOIN c USING (measure, bin)
"""

FORECAST_EVOLUTION_SQL = f"""
SELECT league, season, gameweek, team, predicted_rank, predicted_final_points
FROM ({FC.weekly_forecasts_sql(FC.DEFAULT_MODEL)})
"""
