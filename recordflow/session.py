"""Session helpers: shared scratch folders and shipping the package to workers."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import Observation, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc_dir = spark.sparkContext.getCheckpointDir()
        if sc_dir:
            root = sc_dir.rsplit("/", 1)[0]
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique output folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/recordflow-runs/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can open a path on a shared mount."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


_SHIPPED = "_recordflow_shipped"


def ship_package(spark: SparkSession) -> None:
    """Make ``recordflow`` importable in Python workers (for Arrow UDFs).

    The package is zipped once per SparkContext and added with ``addPyFile``,
    which ships it to every executor.  The zip is written into the shared
    folder when that is a mounted path; for remote file systems it is built
    in the driver's working area and served to executors by Spark.
    """
    sc = spark.sparkContext
    if getattr(sc, _SHIPPED, False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = shared_root(spark)
    if "://" in root and not root.startswith("file://"):
        target_dir = tempfile.mkdtemp(prefix="recordflow-pkg-")
    else:
        target_dir = local_path(f"{root}/recordflow-runs")
        os.makedirs(target_dir, exist_ok=True)
    fd, zpath = tempfile.mkstemp(prefix="recordflow-", suffix=".zip", dir=target_dir)
    os.close(fd)
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in dirpath:
                continue
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zpath)
    setattr(sc, _SHIPPED, True)


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a runtime SQL setting for the enclosed statements, then restore it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


@contextmanager
def early_join_filter(spark: SparkSession) -> Iterator[None]:
    """Let Spark drop rows without a partner before a join's shuffle, whatever the size of both sides.

    It tests them with a Bloom filter of the other side, which never exceeds
    ``spark.sql.optimizer.runtime.bloomFilter.maxNumBits`` (8 MB).  The other
    side must be selected by a condition.
    """
    prefix = "spark.sql.optimizer.runtime.bloomFilter"
    with (session_conf(spark, f"{prefix}.applicationSideScanSizeThreshold", "0"),
          session_conf(spark, f"{prefix}.creationSideThreshold", "1TB")):
        yield


def observed(seen: Observation, *names: str) -> dict[str, int]:
    """Counts that an observation took while its rows were written.

    Spark skips the work, and the observation, where it knows that there are no rows; then all are 0.
    """
    try:
        got = seen.get
    except Py4JJavaError:
        got = {}
    return {name: int(got.get(name) or 0) for name in names}
