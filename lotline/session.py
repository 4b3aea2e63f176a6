"""Session settings and the shared working folder that jobs write into."""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Session settings the jobs are written for; ``build_session`` applies them, and a caller that
# brings its own session should set the same ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_RUN_ID = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "lotline", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it is the folder every executor can reach). Only a local
    session without the setting gets a private temporary folder, as in tests.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="lotline-")
        spark.sparkContext.setCheckpointDir(base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A stable location under the shared folder, reused across runs (versioned tables)."""
    return "/".join([checkpoint_root(spark), "lotline", *parts])


def run_path(spark: SparkSession, *parts: str) -> str:
    """A location private to this process's run, so writes never touch an earlier run's files."""
    return "/".join([checkpoint_root(spark), "lotline", "runs", _RUN_ID, *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A location under this run's folder that no earlier call has returned."""
    return run_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Cut a DataFrame's lineage by checkpointing it to the shared checkpoint folder.

    Used where one intermediate result feeds several branches of a plan: the branches then read
    the written result instead of each recomputing its scans and shuffles, and a lost executor
    costs a re-read rather than a recomputation from the raw tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def at_once(spark: SparkSession, *steps: Callable) -> list:
    """Run steps that do not need each other's results at the same time; returns their results.

    A step that writes intermediate tables leaves cores idle at its start and end, which the others use.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]
