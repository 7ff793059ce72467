"""Session settings and the workspace folder jobs write into.

Jobs write their tables under the folder named by ``spark.checkpoint.dir``,
which on a cluster must be shared storage that every executor can reach.
Only a local-mode session without that setting gets a private temporary
folder, as tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Day and hour buckets in this library are UTC; make the session agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def workspace(spark: SparkSession) -> str:
    """Return the shared folder for tables and checkpoints of this session.

    The folder comes from ``spark.checkpoint.dir``.  When it is unset and the
    session runs in local mode, a private temporary folder is created and
    registered; on a cluster an unset value is an error, because a folder on
    one machine is not visible to the executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder before running surveylake jobs on a cluster"
        )
    root = tempfile.mkdtemp(prefix="surveylake-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """The path of a fresh folder for one run of ``job``; nothing else writes there, and Spark creates it on writing."""
    return f"{workspace(spark)}/runs/{job}/{uuid.uuid4().hex}"


WORK_DATABASE = "surveylake_work"


def work_table(spark: SparkSession, name: str) -> str:
    """Full name of a table in the database that jobs keep their results in; creates the database if need be."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {WORK_DATABASE} LOCATION '{workspace(spark)}/{WORK_DATABASE}.db'")
    return f"{WORK_DATABASE}.{name}"


def table_path(sf_dir: str, name: str) -> str:
    """Path of one input table in a folder of Parquet tables."""
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, sf_dir: str, name: str):
    """Read one input table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(sf_dir, name))
