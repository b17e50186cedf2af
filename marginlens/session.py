"""Where jobs write their tables, and a session for local use.

Jobs that write (catalogs, facts, quarantine tables, reports, stream state)
put their output under the shared folder the cluster names in
``spark.checkpoint.dir``. A fresh sub-folder is taken for every run, so a job
never overwrites or removes anything it did not create in that run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without one
    gets a private temporary folder (set as its checkpoint folder); on a
    cluster a machine-local folder would not be visible to the executors, so
    a missing setting is an error there.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marginlens-"))
    return spark.sparkContext.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` inside the shared folder."""
    return os.path.join(shared_folder(spark), f"{job}-{uuid.uuid4().hex[:12]}")


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, no web UI, UTC."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("marginlens")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # Batch jobs do not need Python call sites in error messages; capturing
        # them costs several JVM round trips for every column function.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
