"""Spark session settings and the shared work folder.

Staged tables, checkpoints and stream progress live under the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a private temporary folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app: str = "reelhouse", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs rely on (UTC, ANSI, AQE).

    The cluster's number of shuffle partitions holds unless one is given.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder for staged tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local session without one gets a fresh temporary folder; a cluster
    session without one is an error, since a machine-local folder is not
    visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="reelhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder no earlier run has used, under the shared root."""
    return f"{shared_root(spark)}/reelhouse/{label}-{uuid.uuid4().hex[:12]}"


def cut(df):
    """Materialise a DataFrame in the shared checkpoint folder and cut its lineage.

    Used where a plan would otherwise repeat a shared subtree many times.
    The data survives the loss of executors, unlike a cached copy.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(df, label: str):
    """``df`` written as Parquet in the shared folder and read back.

    Later steps start from the files, so lost executors don't repeat earlier ones,
    an aggregation doesn't inherit a skewed partitioning, and Spark knows the size.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt(df, *keys: str):
    """``df`` dealt by ``keys`` to all shuffle partitions of the session, before an aggregation by these keys.

    For keys that hardly ever repeat within a task. Summing them before the shuffle would
    hold nearly every row of the task in memory and shrink nothing.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
