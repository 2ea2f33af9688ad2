"""Session helpers: where jobs keep checkpoints and scratch output.

Lineage is cut with reliable ``checkpoint()`` calls into the folder named by
``spark.checkpoint.dir``. On a cluster that setting must point at shared
storage (HDFS, S3, ...). Only a local-mode session with no setting falls back
to a fresh temporary folder, which is what tests and laptops use.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting one only where none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    folder = tempfile.mkdtemp(prefix="shelfwright-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the checkpoint folder and read it back.

    Later actions read the written copy, so non-deterministic steps are not
    re-run and a lost executor does not force recomputing the lineage. A
    written table is computed exactly once (an eager ``checkpoint()`` runs
    its plan twice unless cached) and later reads prune columns and push
    filters down.
    """
    spark = df.sparkSession
    path = _join(checkpoint_root(spark), "tables", uuid.uuid4().hex)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def side_by_side(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run actions that don't need each other at the same time; returns their results in order.

    Small jobs leave most of a cluster idle, so their waits overlap. All actions end
    before the first failure is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(action)) for action in actions]
    return [r.result() for r in running]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's output, beside the checkpoints."""
    root = checkpoint_root(spark)
    return _join(root, "output", f"{name}-{uuid.uuid4().hex[:12]}")


#: Empty file that marks a folder as completely written, whatever Spark's own markers are set to.
FINISHED = "_FINISHED"


def write_part(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder``, replacing an unfinished or older copy, and read it back.

    The folder counts as finished (see ``finished_parts``) only once everything is in it.
    """
    df.write.mode("overwrite").parquet(folder)
    spark = df.sparkSession
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, FINISHED)
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, True).close()
    return spark.read.schema(df.schema).parquet(folder)


def finished_parts(spark: SparkSession, path: str, key: str) -> dict[int, str]:
    """Folders ``<key>=<number>`` under ``path`` whose write has finished, by number.

    They are written by ``write_part``, or hold the marker that Spark itself may leave.
    A missing ``path`` has none; any other failure to list it is raised.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    names = [status.getPath().getName() for status in fs.listStatus(root)]
    numbered = {int(n.split("=", 1)[1]): _join(path, n) for n in names if n.startswith(f"{key}=")}
    return {n: numbered[n] for n in sorted(numbered) if is_finished(spark, numbered[n])}


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Whether everything that was to be written to ``folder`` is in it."""
    return any(path_exists(spark, _join(folder, marker)) for marker in (FINISHED, "_SUCCESS"))


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)
