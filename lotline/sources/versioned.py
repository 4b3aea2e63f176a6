"""Publish-and-read for folders that are replaced as a whole (snapshots, lookups, models).

Each write goes to a new version folder under a root, and only after the write has finished is
an empty ``_PUBLISHED`` marker created in it. Readers take the newest marked version, so they
never see a half-written one, and a rerun replaces what readers get without deleting anything.
Earlier versions stay for readers still using them; removing old versions is left to the
table's retention policy.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

MARKER = "_PUBLISHED"


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path, jvm


def new_version(root: str, label: str | None = None) -> str:
    """A fresh version folder name under ``root``; names sort by creation time."""
    return f"{root.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}{f'-{label}' if label else ''}"


def publish(spark: SparkSession, root: str, write: Callable[[str], None], label: str | None = None) -> str:
    """Run ``write(folder)`` into a new version folder, then mark it readable.

    A ``label`` lets later runs find this version again after others have replaced it.
    """
    folder = new_version(root, label)
    write(folder)
    fs, marker, _ = _filesystem(spark, f"{folder}/{MARKER}")
    fs.create(marker, False).close()
    return folder


def subfolders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders under ``root``, sorted; none if it does not exist."""
    fs, base, _ = _filesystem(spark, root)
    return sorted(s.getPath().getName() for s in fs.listStatus(base) if s.isDirectory()) if fs.exists(base) else []


def latest_of_each(spark: SparkSession, pattern: str) -> dict[str, str]:
    """The newest published version under each folder that fits a glob pattern, in one listing."""
    fs, markers, _ = _filesystem(spark, f"{pattern}/v*/{MARKER}")
    newest: dict[str, str] = {}
    for folder in sorted(str(s.getPath()).rsplit("/", 1)[0] for s in fs.globStatus(markers) or ()):
        newest[folder.rsplit("/", 1)[0]] = folder
    return newest


def latest(spark: SparkSession, root: str, label: str | None = None) -> str | None:
    """The newest published version folder under ``root``, or None; with ``label``, of that label."""
    fs, _, jvm = _filesystem(spark, root)
    for name in reversed(subfolders(spark, root)):
        if (label is None or name.endswith(f"-{label}")) and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}/{MARKER}")):
            return f"{root.rstrip('/')}/{name}"
    return None


def require_latest(spark: SparkSession, root: str) -> str:
    folder = latest(spark, root)
    if folder is None:
        raise FileNotFoundError(f"nothing has been published under {root}")
    return folder
