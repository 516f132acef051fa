"""Spark session helpers shared by the command line, the jobs and the tests."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "leaguecast") -> SparkSession:
    """A session with adaptive execution on, UTC time and the web UI off.

    Local sessions start shuffles with 8 partitions; a cluster keeps its own
    setting unless ``shuffle_partitions`` is given.
    """
    if shuffle_partitions is None and master.startswith("local["):
        shuffle_partitions = 8
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("LEAGUECAST_DRIVER_MEMORY", "8g"))
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the context's checkpoint folder.

    That is the folder the cluster names in ``spark.checkpoint.dir`` or one set
    through ``setCheckpointDir``. A local session without either gets a fresh
    folder; a cluster session without either is an error, because executors
    could not share a folder made here.
    """
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get(CHECKPOINT_KEY, None)
    if not named and not context.master.startswith(("local[", "local-")) and context.master != "local":
        raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
    context.setCheckpointDir(named or tempfile.mkdtemp(prefix="leaguecast-ckpt-"))
    return context.getCheckpointDir()


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used before repeated model fits so each fit re-reads a stored table
    instead of re-running the feature plan; a lost executor re-reads the
    checkpoint rather than recomputing it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system it names (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a file rather than a folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()
