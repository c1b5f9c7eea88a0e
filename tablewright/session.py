"""Session helpers: building a session, locating shared folders, loading tables."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app: str = "tablewright", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings every job here assumes: UTC, AQE on, UI off.

    ``conf`` adds settings, e.g. ``{"spark.checkpoint.dir": "hdfs:///shared/ckpt"}``.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and reliable checkpoints below it. When the setting
    is absent and the session runs in local mode (tests, a laptop), a fresh
    temporary folder is created and registered; on a cluster the setting is
    required, because a machine-local folder would not be visible to executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured
    if current:
        return current.rsplit("/", 1)[0]
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    configured = tempfile.mkdtemp(prefix="tablewright-")
    sc.setCheckpointDir(configured)
    return configured


# Version of the layout of stored job state (tables, logs, stream checkpoints). It is
# part of every stored path, so state written in another layout is never appended to.
STATE_LAYOUT = "v9"


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``shared_path(spark, "tables", "timeline")``."""
    base = checkpoint_root(spark).rstrip("/")
    return "/".join([base, "tablewright", STATE_LAYOUT, *parts])


def job_path(spark: SparkSession, folder: str, name: str) -> str:
    """Where a job over the input tables in ``folder`` keeps its table ``name``.

    Outputs are namespaced by the input folder, so appends and reruns over one data set
    never mix with those over another.
    """
    place = folder if "://" in folder else os.path.abspath(folder)
    tag = hashlib.sha1(place.encode("utf-8")).hexdigest()[:12]
    return shared_path(spark, "tables", tag, name)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when there is none yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))
