"""Session set-up and the few session settings the jobs read."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job is written against: UTC wall clock, adaptive execution
# (coalesces small shuffles, splits skewed join partitions at run time) and
# ANSI arithmetic (overflow raises instead of wrapping).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "opsledger",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``, which a cluster points at shared
    storage.  On a single machine it may be unset; a folder under the system
    temporary directory is used then and registered with the context.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = None
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        if context is None or not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        import tempfile
        root = tempfile.mkdtemp(prefix="opsledger-ckpt-")
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared checkpoint folder for one run's table."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries made in this context delete their shuffle files as they end.

    Otherwise the files stay until the garbage collector of the driver finds
    them unused, so a job of many steps holds those of all its steps at once.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
