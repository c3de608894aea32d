"""Session settings and shared scratch space.

All job entry points call :func:`use_utc` because report times are stored and
rendered as UTC text; the session time zone decides how Spark formats timestamps.

Scratch data (staged partitions, built input, stream checkpoints) lives below the
folder the cluster names in ``spark.checkpoint.dir``. A private temporary folder is
only created when that setting is missing and Spark runs in local mode, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "seawake",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so report times render as stored."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged data.

    Read from ``spark.checkpoint.dir``, else from the context's checkpoint folder. When
    both are unset and Spark runs locally, a fresh temporary folder is registered with the
    context; on a cluster that is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    context = spark.sparkContext
    registered = context._jsc.sc().getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or (registered.get() if registered.isDefined() else None)
    if not root:
        if not (context.master or "").startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="seawake-ckpt-")
    if not registered.isDefined():
        context.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path below the checkpoint root for one run's staged data."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"seawake-{purpose}-{uuid.uuid4().hex}")
