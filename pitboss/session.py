"""Session-level helpers: the shared work folder and per-job settings."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

from pitboss.model import Tuning

CHECKPOINT_CONF = "spark.checkpoint.dir"
ROWS_PER_TASK_CONF = "pitboss.rowsPerTask"


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Checkpoints, streaming state and intermediate tables go there, so that a
    lost executor never takes needed files with it.  When the setting is
    absent and Spark runs in local mode (tests, a laptop), a private folder is
    created and recorded in the session; on a cluster a missing setting is an
    error, since a machine-local folder would not survive executor loss.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by the cluster before running this job"
            )
        root = tempfile.mkdtemp(prefix="pitboss-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared work root for one run of one job."""
    root = work_root(spark)
    path = f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    hpath, store = _hadoop_path(spark, path)
    store.mkdirs(hpath)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark reads."""
    hpath, store = _hadoop_path(spark, path)
    return store.exists(hpath)


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the tables under ``path`` whose write was completed."""
    hpath, store = _hadoop_path(spark, path)
    if not store.exists(hpath):
        return []
    folders = [status.getPath() for status in store.listStatus(hpath)]
    return [folder.getName() for folder in folders if store.exists(_hadoop_path(spark, f"{folder}/_SUCCESS")[0])]


def _hadoop_path(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def tuning(spark: SparkSession) -> Tuning:
    """Tuning read from the session (``pitboss.rowsPerTask``), else the defaults."""
    rows = spark.conf.get(ROWS_PER_TASK_CONF, None)
    return Tuning(rows_per_task=int(rows)) if rows else Tuning()


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Set session settings for the duration of a block and restore them after."""
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


SHIPPED_CONF = "pitboss.shippedTo"


def ship_package(spark: SparkSession) -> None:
    """Make ``pitboss`` importable by Python workers (stateful streaming stages run there).

    Zips the installed package in memory once per session, writes the archive
    into the shared work folder and adds it with ``addPyFile``; harmless where
    the package is already installed on the workers.
    """
    if spark.conf.get(SHIPPED_CONF, None):
        return
    import io
    import zipfile

    from pyspark import SparkFiles

    import pitboss

    package_dir = os.path.dirname(os.path.abspath(pitboss.__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    name = f"pitboss-{uuid.uuid4().hex[:8]}.zip"
    target = f"{work_root(spark).rstrip('/')}/{name}"
    _write_bytes(spark, target, buffer.getvalue())
    sc = spark.sparkContext
    sc.addPyFile(target)
    # The driver-side runner of stateful streaming stages takes its import path
    # from the environment handed to Python functions, not from addPyFile.
    local = SparkFiles.get(name)
    paths = [local] + [p for p in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    sc.environment["PYTHONPATH"] = os.pathsep.join(paths)
    spark.conf.set(SHIPPED_CONF, target)


def _write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file to any Hadoop-supported path (local, HDFS, object store)."""
    hpath, store = _hadoop_path(spark, path)
    out = store.create(hpath, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
