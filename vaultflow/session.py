"""Spark session settings the jobs are designed for.

The jobs are plain DataFrame code and run on any session.  These settings
are what they assume for correct and fast results:

* ``spark.sql.session.timeZone=UTC``: audit and business times are
  ``timestamp_ntz``; a fixed zone keeps any LTZ conversion stable.
* Adaptive query execution with skew-join splitting and partition
  coalescing, so a hot seller or product does not pin one task and small
  shuffles do not leave thousands of empty tasks.
* A cache of generated code large enough for all stages of an incremental
  load, which otherwise compiles them again for every extract.
* ``spark.checkpoint.dir`` names the shared folder where lineage is cut; it
  is read from the cluster's settings; only a local session may do without.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "vaultflow",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Uses the folder the cluster names (``spark.checkpoint.dir``, or the one
    already set on the context) and makes sure ``DataFrame.checkpoint`` uses
    it.  A local session without one gets a fresh local folder; on a cluster
    that would lose data, so it is an error there.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    on_context = sc.getCheckpointDir()
    current = configured or on_context
    if not current:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="vaultflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not on_context:
        sc.setCheckpointDir(current)
    return str(current).rstrip("/")


def scratch_location(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder name under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return f"{base}/{name}-{os.getpid()}-{os.urandom(4).hex()}"
