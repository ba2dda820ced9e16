"""Session helpers: building a session, the shared work folder and UTC."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "shoplake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Build (or get) a session configured the way the jobs expect.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time; skew-join splitting handles hot users such as crawlers. The
    session zone is UTC because every date the jobs derive is a UTC date.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if shuffle_partitions or master.startswith("local"):
        # A cluster's own setting holds unless the caller gives one.
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or 8))
    if master.startswith("local") and "spark.sql.warehouse.dir" not in (extra or {}):
        # A local session keeps its catalog files out of the working folder;
        # a cluster session uses the cluster's shared warehouse.
        builder = builder.config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="shoplake-warehouse-"))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC: dates and hours in the reports are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Tables made within lose their shuffle files as soon as they have been
    computed, so that a job of many steps needs the disk of its largest one."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before) if before else spark.conf.unset(name)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir``, a folder every executor can
    reach (Spark also uses it for ``DataFrame.checkpoint``). Only when the
    session names none is a fresh local folder made and registered as the
    context's checkpoint folder; on a cluster, whose executors wouldn't share
    it, that is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and not sc.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="shoplake-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    root = checkpoint_root(spark)
    path = f"{root}/shoplake/{name}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def local_path(path: str) -> str:
    """A filesystem path for ``path`` when it is on the local file system."""
    return path[len("file:"):] if path.startswith("file:") else path
