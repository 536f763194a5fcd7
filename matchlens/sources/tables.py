"""Reading stored tables and landed API responses.

A dataset root is a folder holding one Parquet dataset per table, named
``<table>.parquet``. Every reader is lazy: nothing is scanned until an
action runs, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators.relational import join_per_key
from .store import path_exists, scratch_dir


class MissingInputError(FileNotFoundError):
    """A required input table does not exist."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def require_inputs(spark: SparkSession, root: str, names: Iterable[str]) -> None:
    """Fail before reading anything when a required input is missing."""
    missing = [n for n in names if not path_exists(spark, table_path(root, n))]
    if missing:
        raise MissingInputError(
            f"missing input table(s) under {root}: {', '.join(sorted(missing))}"
        )


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table as it is, with all its columns and types."""
    return spark.read.parquet(table_path(root, name))


def declared_columns(df: DataFrame, name: str) -> DataFrame:
    """The columns that table ``name`` is declared to have, in that order and type."""
    declared = schemas.TABLE_SCHEMAS.get(name)
    if declared is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared])


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table, failing first if absent."""
    require_inputs(spark, root, [name])
    return read_table(spark, root, name)


class Tables:
    """Lazy accessors for the tables under one dataset root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def path(self, name: str) -> str:
        return table_path(self.root, name)


def landed_once(pages: DataFrame) -> DataFrame:
    """One row per ``fetch_id``: rows landed twice share their id and are copies."""
    return pages.dropDuplicates(["fetch_id"])


def bodies_once(pages: DataFrame) -> DataFrame:
    """Like ``landed_once``, for rows with large bodies: only rows that share their id are shuffled.

    The ids found more than once are stored first, so that Spark knows their
    size and broadcasts them while they are few.
    """
    spark = pages.sparkSession
    path = scratch_dir(spark, "repeated-ids")
    counted = pages.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("n"))
    counted.where("n > 1").select("fetch_id").write.parquet(path)
    repeated = spark.read.schema(counted.select("fetch_id").schema).parquet(path)
    single = join_per_key(pages, repeated, ["fetch_id"], "left_anti")
    return single.unionByName(landed_once(join_per_key(pages, repeated, ["fetch_id"], "left_semi")))


def ok_pages(pages: DataFrame) -> DataFrame:
    """Status-200 responses with a body."""
    return pages.where((F.col("status") == 200) & F.col("body").isNotNull())
