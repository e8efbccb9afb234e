"""Session helpers: building a session for scripts and tests, and locating
the shared folder that stateful jobs (stores, checkpoints, streams) use."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Stream state grows with the number of listeners; RocksDB keeps it on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "ranklens", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    On a cluster pass no master and let spark-submit decide; settings the
    caller already made win over the defaults here."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stateful jobs keep their stores, checkpoints and stream state below it,
    so that every executor (and a restarted driver) sees the same files."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # One machine: every task sees the local disk, so a scratch folder is
        # shared.  A cluster must name its shared folder.
        path = tempfile.mkdtemp(prefix="ranklens-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a stateful job."""
    return f"{shared_dir(spark)}/ranklens/{name}-{uuid.uuid4().hex[:12]}"
