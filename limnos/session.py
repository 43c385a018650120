"""Spark session settings the jobs rely on.

All jobs assume UTC session time (epoch readings and receipt times are UTC), ANSI
mode (casts that cannot succeed must be written as ``try_cast``), and adaptive query
execution, which re-plans joins at runtime: a side whose *measured* size is under
``spark.sql.autoBroadcastJoinThreshold`` becomes a broadcast, and skewed shuffle
partitions (one station can hold a large share of all rows) are split.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "limnos",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the jobs.

    ``master`` is left to the cluster manager when None.  ``shuffle_partitions``
    should be sized so a shuffle partition holds roughly 128-256 MB at the target
    volume; AQE coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, streaming state and stored steps.

    ``spark.checkpoint.dir`` names it; it must be a folder that every executor can reach.  Where it is
    unset, a folder in the session's warehouse is taken and set for the session's checkpoints.
    """
    context = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not value:
        value = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    if not context.getCheckpointDir():
        context.setCheckpointDir(value)
    return value
