"""Spark session settings for running the jobs on one machine, and shared folders."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "hourglass", checkpoint_dir: str | None = None,
) -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE on, no web UI."""
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("HOURGLASS_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), if one is set."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    sc_dir = spark.sparkContext.getCheckpointDir()
    return sc_dir or None


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate results that the session names in ``spark.checkpoint.dir``.

    Only a session on a single machine may do without the setting; it then
    gets a temporary folder.
    """
    if not shared_dir(spark):
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hourglass-checkpoints-"))
    return shared_dir(spark)
