"""Where jobs keep what they write: raw zone, corpus, predictions, metrics, models.

On a cluster the workspace must be shared storage, so it is derived from the
session: ``lyricguard.workspace`` when set, else a ``lyricguard`` folder under
the cluster's ``spark.checkpoint.dir``.  Only a local session without either
setting gets a fresh temporary folder, which is then also registered as its
checkpoint directory.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

WORKSPACE_CONF = "lyricguard.workspace"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, registering one if only the conf names it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage (for example an HDFS or object-store folder)"
        )
    local = tempfile.mkdtemp(prefix="lyricguard-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def workspace_root(spark: SparkSession) -> str:
    """Root folder for job outputs."""
    configured = _conf(spark, WORKSPACE_CONF)
    if configured:
        return configured.rstrip("/")
    ckpt = _conf(spark, "spark.checkpoint.dir")
    if ckpt:
        checkpoint_dir(spark)
        return ckpt.rstrip("/") + "/lyricguard"
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {WORKSPACE_CONF} or spark.checkpoint.dir to a shared folder")
    root = tempfile.mkdtemp(prefix="lyricguard-ws-")
    spark.conf.set(WORKSPACE_CONF, root)
    checkpoint_dir(spark)
    return root


def _slug(text: str) -> str:
    return re.sub(r"[^A-Za-z0-9_.-]+", "_", text.strip("/")) or "data"


def job_dir(spark: SparkSession, source_dir: str, job: str) -> str:
    """Folder of one job run over the tables in ``source_dir``.

    The source folder's name and a digest of its full path are part of the
    path, so runs over different inputs never share outputs or models.
    """
    source = source_dir.rstrip("/")
    digest = hashlib.sha256(source.encode()).hexdigest()[:12]
    return f"{workspace_root(spark)}/{_slug(os.path.basename(source))}-{digest}/{_slug(job)}"
