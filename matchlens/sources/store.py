"""Folders for job output, and catalog names that point to finished ones.

A table is replaced by writing its new rows in full to a new folder and then
letting its catalog name point there. Readers see the old rows or the new
ones, an interrupted write is never seen, and no input is overwritten while
it is read.

Paths go through the Hadoop FileSystem of the session, so the same code
works for local folders, HDFS and object stores.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one file and not a folder."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only a local-mode session without one gets a fresh temporary
    folder; on a cluster a missing setting is an error, because a
    machine-local folder would not be shared by the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors"
        )
    root = tempfile.mkdtemp(prefix="matchlens-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/matchlens/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    checkpoint_root(spark)


def publish(
    spark: SparkSession, database: str, tables: dict[str, DataFrame], folder: str, partition_by: tuple[str, ...] = ()
) -> dict[str, DataFrame]:
    """Write all tables below ``folder``, then let the catalog names in ``database`` point to them.

    ``folder`` is a new one for each call. A name changes in one step, and only
    after every table is complete. Returns the tables as read back.
    """
    for name, df in tables.items():
        df.write.partitionBy(*partition_by).parquet(f"{folder}/{name}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in tables:
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM parquet.`{folder}/{name}`")
    return {name: spark.read.schema(df.schema).parquet(f"{folder}/{name}") for name, df in tables.items()}


def finished_output(spark: SparkSession, folder: str) -> str | None:
    """The first run below ``folder`` that Spark marked as complete, or None."""
    runs = (f"{folder}/{name}" for name in list_names(spark, folder))
    return next((run for run in runs if path_exists(spark, f"{run}/_SUCCESS")), None)
