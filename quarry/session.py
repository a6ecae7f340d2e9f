"""Session construction and the shared working folder.

Jobs that must cut lineage or write intermediate folders (round trips,
checkpoints, streaming progress) use the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that folder must be shared storage, so
it is never invented there: only a local-mode session (a single machine, as in
tests) without one gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_DIR_KEY = "quarry.localWorkDir"


def build_session(master: str = "local[*]", app: str = "quarry", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces small shuffle partitions at run time, and
    splits skewed join partitions; the session time zone is UTC so that
    timestamps print as they are stored. Checkpoint files are removed once the
    checkpointed DataFrame is no longer referenced, so repeated jobs do not
    pile up intermediate data in the shared folder. On a cluster pass the real
    master and a shuffle partition count sized to the data (about 128-256 MB
    per task).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def _is_local(spark: SparkSession) -> bool:
    # "local-cluster[...]" runs executors of its own, which need a shared folder.
    return spark.conf.get("spark.master", "local").split("[")[0] == "local"


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the shared working folder.

    The shared folder is ``spark.checkpoint.dir``. A local-mode session that
    has none gets a fresh folder under the system temporary folder, registered
    as its checkpoint folder; on a cluster a missing setting is an error.
    """
    base = _checkpoint_dir(spark)
    if not base:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        base = spark.conf.get(_LOCAL_DIR_KEY, None)
        if not base:
            base = tempfile.mkdtemp(prefix="quarry-")
            spark.conf.set(_LOCAL_DIR_KEY, base)
        spark.sparkContext.setCheckpointDir(os.path.join(base, "checkpoints"))
    return os.path.join(base.rstrip("/"), f"{purpose}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable (see :func:`work_dir`).

    A ``spark.checkpoint.dir`` set on the session after the context started is
    handed to the context; without any setting a local-mode session gets its
    own folder and a cluster session fails.
    """
    try:
        if spark.sparkContext.getCheckpointDir():
            return
    except Exception:
        pass
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return
    work_dir(spark, "probe")
