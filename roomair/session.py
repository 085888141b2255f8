"""Session conventions shared by every job.

All jobs compute with instants in UTC and convert to the rooms' wall clock
explicitly, so the session zone is pinned to UTC.  Jobs that persist state
(streams, training tables, lineage cuts) write below the cluster's shared
checkpoint folder, ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (instants print and truncate in UTC)."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def share_package(spark: SparkSession) -> SparkSession:
    """Let Python workers on this machine import the package from where the driver did.

    Elsewhere the package is installed or sent along with ``--py-files``.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    known = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in known:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([root, *filter(None, known)])
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be set and visible to every executor (HDFS,
    S3, a shared mount).  Only a local-mode session, where the one machine's
    disk is all the storage there is, gets a fresh folder when none is set.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        import tempfile
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="roomair-checkpoints-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example with SparkContext.setCheckpointDir) before running "
            "jobs that persist state")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/roomair/{job}/{uuid.uuid4().hex}"
