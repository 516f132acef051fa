"""Explicit schemas and readers for the six stored tables.

Reading with a declared schema keeps the plan stable when a file is missing a
column and lets Catalyst push filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The eleven per-side match statistics, in stored column order.
STAT_NAMES = (
    "possession", "total_scoring_att", "ontarget_scoring_att", "total_pass", "accurate_pass",
    "total_tackle", "fouls", "total_offside", "won_contest", "total_corners", "saves",
)

# Stats columns in table order: home_ and away_ of each statistic in turn.
STAT_COLUMNS = tuple(f"{side}_{s}" for s in STAT_NAMES for side in ("home", "away"))

COMPETITIONS = T.StructType([
    T.StructField("league", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("tier", T.IntegerType()),
    T.StructField("n_teams", T.IntegerType()),
    T.StructField("n_rounds", T.IntegerType()),
    T.StructField("win_points", T.IntegerType()),
    T.StructField("draw_points", T.IntegerType()),
    T.StructField("loss_points", T.IntegerType()),
    T.StructField("top_zone", T.IntegerType()),
    T.StructField("relegation_from", T.IntegerType()),
    T.StructField("first_season", T.StringType()),
])

MATCH_RESULTS = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("league", T.StringType()),
    T.StructField("season", T.StringType()),
    T.StructField("gameweek", T.IntegerType()),
    T.StructField("kickoff", T.StringType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("home_goals", T.IntegerType()),
    T.StructField("away_goals", T.IntegerType()),
    T.StructField("result", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

MATCH_STATS = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("league", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in STAT_COLUMNS]
)

FIXTURE_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("league", T.StringType()),
    T.StructField("season", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

STAT_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("match_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

FORECAST_LOG = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("model_version", T.IntegerType()),
    T.StructField("league", T.StringType()),
    T.StructField("season", T.StringType()),
    T.StructField("gameweek", T.IntegerType()),
    T.StructField("team", T.StringType()),
    T.StructField("predicted_final_points", T.DoubleType()),
])

SEASON_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("league", T.StringType()),
    T.StructField("season", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

SCHEMAS = {
    "competitions": COMPETITIONS,
    "match_results": MATCH_RESULTS,
    "match_stats": MATCH_STATS,
    "fixture_payloads": FIXTURE_PAYLOADS,
    "stat_payloads": STAT_PAYLOADS,
    "forecast_log": FORECAST_LOG,
    "season_requests": SEASON_REQUESTS,
    "archive_fixture_payloads": FIXTURE_PAYLOADS,
    "archive_stat_payloads": STAT_PAYLOADS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table: ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stored_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with every column that any of its files has, also those added since it was declared."""
    return spark.read.option("mergeSchema", "true").parquet(table_path(data_dir, name))


def competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "competitions")


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_results")


def match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_stats")


def fixture_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fixture_payloads")


def stat_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stat_payloads")


def forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_log")


def stored_state(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> str:
    """A digest of the paths, sizes and change times of the tables' files: equal while nothing was rewritten."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    seen = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        files = path.getFileSystem(conf).listFiles(path, True)
        while files.hasNext():
            f = files.next()
            seen.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(seen)).encode()).hexdigest()
