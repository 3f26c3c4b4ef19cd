"""Session helpers: the shared work folder and the checkpoint folder.

Jobs write their outputs (assessment tables, quarantines, saved models) below the
folder the cluster names in ``spark.checkpoint.dir``. That setting is read from the
session; only a local session without one gets a fresh temporary folder, so that
tests and single-machine runs work without configuration.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


_fallback_roots: dict[int, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; set on the SparkContext so ``checkpoint()`` works."""
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = _fallback_roots.get(id(sc))
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
        # A local session without the setting gets its own fresh folder.
        root = tempfile.mkdtemp(prefix="lendscope-ckpt-")
        _fallback_roots[id(sc)] = root
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below ``<checkpoint root>/lendscope`` for job outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, "lendscope", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path below the work folder, for outputs of a single run."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def local_path(path: str) -> str | None:
    """The local file-system path of a ``file:`` or plain path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach (through Hadoop's API)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def new_version(path: str) -> str:
    """A place below ``path`` for the next version of an output; earlier ones stay as they are."""
    return f"{path}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, version: str) -> None:
    """Mark a version as complete, so that ``latest_version`` finds it."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{version}/_COMPLETE")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker).close()


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest complete version below ``path``, or None."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/*/_COMPLETE")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return max((str(status.getPath().getParent()) for status in found or []), default=None)
