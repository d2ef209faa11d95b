"""Session helpers: building a session and finding shared storage.

Intermediate tables (checkpoints, model artifacts, stream state) go under the
folder named by ``spark.checkpoint.dir``. On a cluster that setting must name a
shared file system; only a local-mode session without it gets a private
temporary folder.
"""

from __future__ import annotations

import os
import sys
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "txnrisk", shuffle_partitions: int = 8,
                  driver_memory: str = "8g", extra: dict | None = None) -> SparkSession:
    """A session tuned for these jobs: AQE on, UTC clock, UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def storage_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and artifacts, from ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder, which is
    then recorded in the session so later calls agree.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="txnrisk-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared storage root for one run's output."""
    return os.path.join(storage_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def compile_wide_rows(spark: SparkSession) -> None:
    """From now on, rows of many columns run as compiled code.

    Spark joins a stage's steps in one method. The JVM never compiles methods of more than 8,000 bytes, which some
    40 columns reach, and interprets them instead. With this limit Spark keeps such steps apart. A limit that
    the session's owner has chosen is kept.
    """
    limit = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(limit) == "65535":
        spark.conf.set(limit, "8000")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to reliable shared storage and return the re-read frame.

    Used before iterative MLlib fits and after expensive multi-shuffle plans so a
    lost executor recomputes from the checkpoint, not from the raw scan.
    """
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_by_value(fn) -> None:
    """Make Python functions defined in this package travel with the task itself.

    Executors then need no installed copy of the package to run a pandas UDF or a
    grouped-state function built from library code. Every loaded module of the
    package is registered, since such functions call helpers of other modules.
    """
    from pyspark import cloudpickle

    pkg = __name__.split(".")[0]
    mod = sys.modules.get(getattr(fn, "__module__", "") or "")
    if mod is None or mod.__name__.split(".")[0] != pkg:
        return
    for name, m in list(sys.modules.items()):
        if m is not None and (name == pkg or name.startswith(pkg + ".")):
            cloudpickle.register_pickle_by_value(m)
