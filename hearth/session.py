"""SparkSession defaults for KPI jobs.

All calendar bucketing (months, Monday weeks, days) is defined in UTC, so the
session time zone is pinned to UTC. AQE is on so shuffle partition counts,
join strategies (size-checked broadcast of small sides) and skewed join
partitions are re-planned from runtime statistics.
"""

from __future__ import annotations

import hashlib
import uuid
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession

if TYPE_CHECKING:
    from hearth.sources.catalog import Catalog

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "hearth",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the KPI defaults.

    ``shuffle_partitions`` should be sized so one partition of the largest
    shuffle fits comfortably in executor memory (roughly input bytes / 128 MB
    on a cluster; the number of cores locally). AQE coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in settings.items():
        if not key.startswith("spark.ui") and not key.startswith("spark.driver"):
            try:
                spark.conf.set(key, value)
            except Exception:
                pass
    return spark


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint directory.

    Jobs that cut lineage or keep streaming state write below
    ``spark.checkpoint.dir``. When the setting is absent and Spark runs in
    local mode (tests, a laptop) a fresh local folder is created and set as
    the checkpoint directory; on a cluster an unset directory is an error,
    because executor-local folders do not survive executor loss.
    """
    import os

    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder (e.g. on HDFS or S3)")
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hearth-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    root = root.rstrip("/")
    return "/".join([root, *parts]) if parts else root


def source_dir(spark: SparkSession, name: str, cat: Catalog) -> str:
    """A folder under the shared directory for what job ``name`` keeps about a catalog's tables.

    Catalogs over the same folder of tables get the same one in every run, so that a
    job goes on where it stopped. A catalog without a folder gets a new one.
    """
    key = hashlib.sha256(cat.root.encode()).hexdigest()[:16] if cat.root else uuid.uuid4().hex
    return shared_dir(spark, "hearth", name, key)
