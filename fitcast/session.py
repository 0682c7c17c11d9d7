"""Session helpers: building a session and locating shared scratch storage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "fitcast",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE is on so that partition counts and skewed joins are re-planned at
    runtime; the UI is off because jobs run non-interactively.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a cluster this must be set (``spark.checkpoint.dir``) and point at
    storage every executor can reach. In local mode, when it is unset, a fresh
    temporary folder is created and recorded in the session so later calls
    agree.
    """
    sc = spark.sparkContext
    path = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not path:
        try:
            path = spark.conf.get(CHECKPOINT_CONF)
        except Exception:
            path = None
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
        return path
    if not sc.master.startswith("local"):
        raise ValueError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="fitcast-ckpt-")
    sc.setCheckpointDir(path)
    spark.conf.set(CHECKPOINT_CONF, path)
    return sc.getCheckpointDir() or path


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name below the shared checkpoint folder."""
    base = shared_dir(spark)
    return os.path.join(base.rstrip("/"), "fitcast", purpose, uuid.uuid4().hex)


_SHIPPED_CONF = "spark.fitcast.pyfiles.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Grouped-map steps run functions of this package on executors. When the
    package is not installed there, a zip of it is added with ``addPyFile``,
    which Spark distributes to every executor.
    """
    sc = spark.sparkContext
    if sc.getConf().get(_SHIPPED_CONF, None) or getattr(sc, "_fitcast_shipped", False):
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="fitcast-pyfiles-"), "fitcast.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, rel)
    sc.addPyFile(out)
    sc._fitcast_shipped = True
