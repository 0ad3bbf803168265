"""Session helpers: a local session for tests and a shared work folder for jobs."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

LOCAL_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
}


def local_session(app_name: str = "sparkrec", cores: str = "*", conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session with settings fit for small data."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in {**LOCAL_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. Only when no folder is
    configured in a local session (as in tests) a private temporary folder is
    created and registered, so that ``checkpoint()`` and ALS checkpointing work.
    On a cluster a missing setting is an error: a machine-local folder would not
    be visible to executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage; jobs write their "
                               "checkpoints and outputs under it")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sparkrec-ckpt-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return f"{root}/sparkrec-work/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh folder as :func:`new_work_dir` gives, deleted after use where this machine mounts it."""
    folder = new_work_dir(spark, name)
    try:
        yield folder
    finally:
        if path := mounted(spark, folder):
            shutil.rmtree(path, ignore_errors=True)


def mounted(spark: SparkSession, path: str) -> str | None:
    """The path as the machines' own file systems know it, or None if it is in another store."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = found.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(found).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None
