"""Spark session settings used by the command-line jobs and the tests."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings that matter for these jobs at any scale: adaptive execution
# re-plans joins and coalesces or splits partitions from runtime sizes,
# including skewed join partitions; dates and timestamps are read in UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # The state of streams lies on disk, not in executor memory, and a batch saves only what it changed.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Checkpoints that no table uses any more are deleted.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "lendwise", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder, taken from the session.

    A cluster names a shared folder in `spark.checkpoint.dir`.  Only a local
    session without one gets a fresh private folder, since nothing else can
    read it there anyway.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = configured_checkpoint_dir(spark)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        configured = tempfile.mkdtemp(prefix="lendwise-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
