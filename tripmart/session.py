"""Session settings the jobs rely on, and where they keep their tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: UTC wall-clock times and lenient parsing that
# returns NULL rather than raising.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.legacy.timeParserPolicy": "CORRECTED",
}

LAKE_CONF = "spark.tripmart.lake.dir"


def ensure_session_settings(spark: SparkSession) -> SparkSession:
    """Pin the settings that results depend on."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, scratch: str | None = None,
                  app_name: str = "tripmart") -> SparkSession:
    """A local session for tests and single-machine runs.

    On a cluster, build the session with the cluster's own settings and call
    :func:`ensure_session_settings` instead.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    if scratch:
        builder = builder.config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        builder = builder.config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        builder = builder.config(LAKE_CONF, os.path.join(scratch, "lake"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return ensure_session_settings(spark)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The cluster's setting is used when present; only when it is unset (as in a
    local test session) is a folder under the warehouse chosen.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None) or os.path.join(_warehouse(spark), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def lake_root(spark: SparkSession) -> str:
    """Folder holding the warehouse's stored tables (bronze, silver, gold, ...).

    ``spark.tripmart.lake.dir`` when set, else a ``tripmart`` folder in the
    session's warehouse directory.
    """
    return spark.conf.get(LAKE_CONF, None) or os.path.join(_warehouse(spark), "tripmart")


def _warehouse(spark: SparkSession) -> str:
    """The warehouse folder. On a cluster it must have been set, as its default is a local one."""
    local = spark.sparkContext.master.startswith("local")
    if not local and not spark.sparkContext.getConf().contains("spark.sql.warehouse.dir"):
        raise ValueError("name a folder that all executors share in spark.checkpoint.dir and spark.tripmart.lake.dir")
    return _strip_scheme(spark.conf.get("spark.sql.warehouse.dir"))


def fresh_name(prefix: str) -> str:
    """A unique name for a folder made by the current run."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path
