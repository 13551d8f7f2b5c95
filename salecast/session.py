"""Spark session helpers.

Jobs never create their own scratch space on a machine-local disk: what they
store lies in the folder that the cluster names in ``spark.checkpoint.dir``
(see :func:`work_root`).
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# At "false", tables hashed on some of their join keys are joined without a new shuffle.
CO_PARTITION_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "salecast", extra: dict | None = None) -> SparkSession:
    """A session with the settings every job here assumes.

    UTC session time, adaptive query execution with skew-join splitting and
    partition coalescing, and the UI off.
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
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables a job stores (typed feeds, panels, models).

    ``spark.checkpoint.dir`` when the cluster names one.  A local session without
    it stores under its warehouse directory; on a cluster that folder would be
    one machine's own disk, so a missing setting is an error there.
    """
    context = spark.sparkContext
    root = context.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not re.fullmatch(r"local(\[[^,]*(,[^,]*)?\])?", context.master):
            raise ValueError(f"{CHECKPOINT_CONF} must name a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/salecast_work"
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root.rstrip("/") + "/rdd_checkpoints")
    return root.rstrip("/")
