"""Helpers for large tables with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.relational import join_per_key
from ..sources.store import scratch_dir


def landed(df: DataFrame, name: str) -> DataFrame:
    """Write a table that several later steps read to the shared folder, and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: str, order: Sequence[Column], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, for few groups of any size.

    Rows are sorted by range over the whole cluster, so a group that holds
    most of the table is spread over many tasks. Each task numbers its own
    part; the offsets come from one count for each (task, group).
    """
    width = 1 << 33  # monotonically_increasing_id() is the partition times this, plus the row
    placed = landed(
        df.repartitionByRange(F.col(group), *order)
        .sortWithinPartitions(F.col(group), *order)
        .withColumn("_row", F.monotonically_increasing_id()),
        "numbered",
    ).withColumn("_part", F.floor(F.col("_row") / width))
    parts = placed.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        group, "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift")
    )
    return (
        join_per_key(placed, offsets, [group, "_part"])
        .withColumn(name, F.col("_row") + F.col("_shift"))
        .drop("_row", "_part", "_shift")
    )
