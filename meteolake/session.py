"""Session helpers shared by jobs.

Calendar fields (day, month) are computed in UTC without depending on the
session time zone; only text rendering of timestamps uses the session zone,
which jobs pin to UTC with :func:`use_utc`.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_PACKAGE_PARENT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def share_package_path(spark: SparkSession) -> SparkSession:
    """Let Python workers import this package from where the driver found it.

    Python workers start with their own search path; adding the package's
    folder to the workers' environment makes the vectorised helpers
    importable when the package sits on a shared path rather than being
    installed or shipped with ``--py-files``.
    """
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if _PACKAGE_PARENT not in paths:
        env["PYTHONPATH"] = os.pathsep.join([_PACKAGE_PARENT] + paths)
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, as every job of this package expects,
    and make the package importable on Python workers."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return share_package_path(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their stream checkpoints and working tables under it so that
    they survive executor loss. On a cluster the setting must be present and
    name a shared file system; a session that runs in one process and has no
    such folder gets a temporary one.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.partition("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
