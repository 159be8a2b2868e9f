"""Session settings and shared folders used by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
import zlib

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    All dates are UTC calendar dates, so the session time zone must be UTC
    whatever the cluster default is.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def split_hot_users(spark: SparkSession) -> SparkSession:
    """Let Spark split a hot user's join even where that costs another shuffle.

    A distinct count of users right after the join would otherwise keep all events of
    one user in one task.
    """
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables and streaming checkpoints go below it, so they survive the
    loss of any executor. Only a local session without the setting gets a
    fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        configured = sc.getConf().get("spark.checkpoint.dir")
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlens-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output table, below the shared root."""
    return f"{shared_root(spark)}/cohortlens/{name}-{uuid.uuid4().hex[:12]}"


def table_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """The lasting location of a table built from ``data_dir``.

    Spark gives every session a folder of its own below ``spark.checkpoint.dir``;
    tables lie beside those folders, so later sessions find and replace them.
    """
    source = f"{os.path.basename(data_dir.rstrip('/'))}-{zlib.crc32(data_dir.rstrip('/').encode()):08x}"
    return f"{os.path.dirname(shared_root(spark))}/cohortlens-tables/{source}/{name}"
