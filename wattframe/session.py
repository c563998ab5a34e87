"""Session settings the jobs rely on, and shared locations for lineage cuts and state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All dates, hours and blocks are UTC; pin the session time zone before planning."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster-shared folder for the jobs' state and outputs.

    Streaming checkpoints, keyed tables written by the jobs and saved models go below
    it, so that a lost executor or a restarted driver finds them again. It is the folder
    named in ``spark.checkpoint.dir`` (or set with ``SparkContext.setCheckpointDir``);
    without one, a ``wattframe`` folder in the session's table warehouse, which a
    cluster keeps on shared storage for its managed tables.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise ValueError("set spark.checkpoint.dir to a folder every executor and the driver can reach")
        root = f"{warehouse.rstrip('/')}/wattframe"
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
