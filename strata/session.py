"""Session helpers: a local session for development and the shared folders jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Settings the jobs are designed around on a large cluster.  Adaptive execution coalesces
# the many shuffle partitions of small stages, splits skewed join partitions (a country or
# delivery holding a third of the rows), and turns joins whose measured side is small into
# broadcasts.  Shuffle partitions are sized for the largest stage (about 128-256 MB each
# after compression at 100 TB input) and coalesced where stages are smaller.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def apply_cluster_settings(spark: SparkSession, overrides: dict[str, str] | None = None) -> None:
    """Apply :data:`CLUSTER_SETTINGS` (and ``overrides``) to a session's SQL configuration.

    Settings that only take effect at context start (checkpoint cleaning) are skipped
    when the context is already running; pass them to the session builder instead.
    """
    for key, value in {**CLUSTER_SETTINGS, **(overrides or {})}.items():
        if spark.conf.isModifiable(key):
            spark.conf.set(key, value)


def local_session(cores: int | str = "*", app_name: str = "strata", **conf: str) -> SparkSession:
    """Build (or reuse) a local session with settings suited to one machine."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in {**_LOCAL_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory).  Only a local session without one gets a fresh temporary folder;
    a cluster must name a shared folder, since executors can be lost and a
    machine-local folder would vanish with them.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if not path:
            if not _is_local(spark):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
                )
            path = tempfile.mkdtemp(prefix="strata-checkpoint-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return path


def fresh_workspace_root(spark: SparkSession, label: str = "run") -> str:
    """A new, unique folder below the checkpoint folder for one run's tables."""
    base = checkpoint_dir(spark)
    return _join(base, f"strata-{label}-{uuid.uuid4().hex[:12]}")


def _join(base: str, name: str) -> str:
    if "://" in base:
        return base.rstrip("/") + "/" + name
    return os.path.join(base, name)
