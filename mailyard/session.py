"""Spark session set-up and the shared work folder.

Jobs that write (syncs, registry snapshots, checkpoints that cut lineage) put
their output under the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared storage visible to every executor.  Only a local-mode
session with that setting unset gets a private folder of its own, so tests
and laptop runs work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[int, str] = {}


def build_session(
    master: str = "local[*]",
    app_name: str = "mailyard",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session configured for the mail jobs: UTC, AQE on, UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # The parse job holds one Arrow batch of whole raw messages per worker.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        # Streaming de-duplication keeps every message key seen: keep it on disk.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session, or takes the checkpoint
    folder that the application has set itself.  When both are unset and the
    master is local, a private folder is created once per SparkContext and
    registered as the checkpoint folder; on a cluster an unset value is an
    error, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.getCheckpointDir() and id(sc._jsc) not in _LOCAL_DIRS:
        return sc.getCheckpointDir().rstrip("/")
    key = id(sc._jsc)
    if key not in _LOCAL_DIRS:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is unset: name a shared folder (HDFS, S3, ...) "
                "for checkpoints and written tables"
            )
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="mailyard-")
        sc.setCheckpointDir(_LOCAL_DIRS[key] + "/checkpoints")
    return _LOCAL_DIRS[key]


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh, unique folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{kind}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    work_root(spark)
