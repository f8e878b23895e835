"""Spark session settings and the shared output folder.

Jobs that write tables put them under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. Each run gets a
fresh sub-folder, so nothing already there is ever overwritten.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are planned for: adaptive execution re-plans joins from
# real shuffle sizes, splits skewed join partitions and coalesces small ones;
# all times are UTC.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "lotwise",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.sparkContext.getConf().get(key, None)
    if value:
        return value
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``).

    In local mode, where the machine is the whole cluster, an unset value is
    replaced by a fresh temporary folder; on a cluster it must be set.
    """
    ctx_dir = spark.sparkContext.getCheckpointDir()
    root = _conf(spark, CHECKPOINT_CONF)
    if root:
        if not ctx_dir:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; jobs that write tables need a folder "
            "every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="lotwise-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/lotwise-runs/{job}-{stamp}-{uuid.uuid4().hex[:8]}"
