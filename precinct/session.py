"""Session helpers: building a local session and locating the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(app: str = "precinct", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library expects (AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written intermediate tables and streaming checkpoints live under it so
    that they survive the loss of any executor.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, kind: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{kind}/{uuid.uuid4().hex}"


def materialize(df):
    """Cut the lineage of ``df`` by checkpointing it into the shared folder.

    Later passes (histograms, statistics, training) read the checkpoint
    instead of recomputing the plan, and a lost executor costs no
    recomputation of earlier stages.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
