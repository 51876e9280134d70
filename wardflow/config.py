"""Session settings and the shared storage folder that jobs write to.

Jobs that store tables (summaries, reports, run stores, stream state) write under
one root folder.  On a cluster that folder must be shared storage, so the root is
taken from the session:

1. ``spark.wardflow.storeDir`` when set;
2. otherwise ``<spark.checkpoint.dir>/wardflow``.

Only a local-mode session without either setting gets a private folder of its
own, which is also registered as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

STORE_CONF = "spark.wardflow.storeDir"

# Settings that suit these jobs at any scale: adaptive execution re-plans joins
# from measured sizes, coalesces small shuffle partitions and splits skewed ones,
# also where the split costs an extra shuffle above the join (joins that feed an
# aggregation on the same key).
_RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
}


def recommended_conf() -> dict[str, str]:
    """Spark settings the library is designed for."""
    return dict(_RECOMMENDED)


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, creating a private one only in local mode."""
    current = spark.sparkContext.getCheckpointDir() or _conf(spark, "spark.checkpoint.dir")
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running stored jobs"
        )
    local = tempfile.mkdtemp(prefix="wardflow-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def session_store(spark: SparkSession) -> str:
    """Root folder for tables written by jobs."""
    explicit = _conf(spark, STORE_CONF)
    if explicit:
        return explicit.rstrip("/")
    # The configured value, not Spark's own folder below it, which is a new one in every session.
    root = (_conf(spark, "spark.checkpoint.dir") or checkpoint_dir(spark)).rstrip("/")
    return f"{root}/wardflow"


def store_path(spark: SparkSession, *parts: str) -> str:
    """Path of a stored table below the session store."""
    return "/".join([session_store(spark), *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A path below the store that no earlier run has used."""
    return store_path(spark, *parts, uuid.uuid4().hex[:12])
