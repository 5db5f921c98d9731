"""Session settings the jobs rely on and the shared work folder they write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: every timestamp in the warehouse is UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and published tables below it, so the folder must be
    on storage every executor can reach. It is read from the session; deployments
    set it, tests set their own.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: name a shared folder for checkpoints and job output"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def use_shared_checkpoints(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the folder named by ``spark.checkpoint.dir``, if any."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if path and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-reused folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/tessera/{label}-{uuid.uuid4().hex[:12]}"
