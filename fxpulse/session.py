"""Session settings and shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "fxpulse") -> SparkSession:
    """A session with the settings the operators assume (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    return prepare(spark)


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, accept repeated JSON keys, and keep the
    state of streams on disk unless the session names another store.

    Tick times are instants and rate audit times hold UTC wall time; minute
    buckets, calendar days and zone-less timestamp text are all read in UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # As other JSON readers do, take the last value of a repeated key.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # By default all of a stream's state lies on the executors' heaps.
    if spark.conf.get(_STATE_STORE, None) is None:
        spark.conf.set(_STATE_STORE, _ON_DISK)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs stage intermediate tables and write their outputs below it, so an
    executor lost mid-job never takes a needed file with it. A local session
    that names no checkpoint folder gets one below its SQL warehouse folder; on
    a cluster that folder may be on the driver's own disk, so the setting is
    required there.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        base = f"{warehouse}/fxpulse-checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder, unique to this run."""
    return f"{shared_dir(spark)}/fxpulse-{name}-{uuid.uuid4().hex[:12]}"
