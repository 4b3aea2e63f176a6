"""Where a job's outputs for one version of the input tables live.

Outputs (models, snapshots, lookups) are kept under a tag of the tables they are made from: every
data file's location, size and modification time, and a hash of the code that makes them. A later run
over the same files and code finds the published models and reuses them; a file added, changed or
removed anywhere under a table, or any change to that code, gives a new tag. Requests are only ever
answered, never learned from, so their tables are not part of it.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from lotline.session import shared_path
from lotline.sources import tables

LEARNED_FROM = ("home_sales", "grade_labels")
_PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
_MAKES_OUTPUTS = ("functions", "operators", "plans", "sources")


def _code_hash() -> str:
    """Hash of every Python source file that outputs may depend on, in a fixed order."""
    digest = hashlib.sha1()
    for part in _MAKES_OUTPUTS:
        for name in sorted(f for f in os.listdir(os.path.join(_PACKAGE, part)) if f.endswith(".py")):
            digest.update(f"{part}/{name}".encode())
            with open(os.path.join(_PACKAGE, part, name), "rb") as handle:
                digest.update(handle.read())
    return digest.hexdigest()


_CODE = _code_hash()


def dataset_tag(spark: SparkSession, tables_dir: str) -> str:
    """A short tag of the learned-from tables' files and of the code."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [os.path.abspath(tables_dir), _CODE]
    for name in LEARNED_FROM:
        path = jvm.org.apache.hadoop.fs.Path(tables.table_path(tables_dir, name))
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            listed, found = fs.listFiles(path, True), []
            while listed.hasNext():
                status = listed.next()
                found.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
            parts += sorted(found)
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def dataset_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A stable location for outputs derived from the tables in ``tables_dir``."""
    return shared_path(spark, "datasets", dataset_tag(spark, tables_dir), *parts)


def stream_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where a stream over the tables in ``tables_dir`` keeps its progress and target.

    It stays the same when tables grow or the code changes, so that a stream resumes.
    """
    place = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:16]
    return shared_path(spark, "streams", place, name)
