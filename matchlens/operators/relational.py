"""Relational building blocks: latest row per key, ordered top-k, unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.store import scratch_dir


def _by_struct(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], newest: bool, valid: str | None
) -> DataFrame:
    payload = [c for c in df.columns if c not in keys and c != valid]
    pick = F.max_by if newest else F.min_by
    ordering = F.struct(*order)
    if valid is not None:
        # A NULL ordering never wins, so invalid rows drop out inside the
        # aggregate instead of through a filter pushed below it.
        ordering = F.when(F.col(valid), ordering)
    agg = pick(F.struct(*payload), ordering).alias("_row")
    out = df.groupBy(*keys).agg(agg)
    if valid is not None:
        out = out.where(F.col("_row").isNotNull())
    return out.select(*keys, "_row.*")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("fetched_at", "fetch_id"),
    valid: str | None = None,
) -> DataFrame:
    """Keep, per key, the row with the largest ``order`` tuple.

    Runs as one aggregate with ``max_by``: each map task keeps only its best
    row per key before the shuffle, so even a key holding a large share of
    the rows sends one row per task. Rows whose boolean column ``valid`` is
    not true are never chosen; keys with no valid row are dropped.
    """
    return _by_struct(df, keys, order, newest=True, valid=valid)


def earliest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("fetched_at", "fetch_id"),
    valid: str | None = None,
) -> DataFrame:
    """Keep, per key, the row with the smallest ``order`` tuple."""
    return _by_struct(df, keys, order, newest=False, valid=valid)


def join_per_key(rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join rows with a table that has one row for each key, hot keys included; null keys match.

    ``per_key`` mostly comes from an aggregate on the same keys, and Spark
    would reuse that aggregate's shuffle for the join, which keeps adaptive
    execution from splitting a hot key of ``rows``. Joining on a struct of
    the keys gives both sides a shuffle of their own right below the join.
    """
    left = rows.withColumn("_key", F.struct(*[F.col(k) for k in keys]))
    right = per_key.withColumn("_key", F.struct(*[F.col(k) for k in keys])).drop(*keys)
    return left.join(right, "_key", how).drop("_key")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write rows to a new scratch folder and read them back: computed once, and their size is known to joins."""
    folder = scratch_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def count_per_key(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` for each combination of ``keys``; combinations with the same first key lie together.

    Later aggregates on the first key thus shrink to about one row for each
    value before they shuffle. Rows are placed by ranges over all keys, so a
    first key with very many combinations is still spread over several tasks.
    """
    placed = rows.select(*keys).repartitionByRange(*keys)
    return placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).sortWithinPartitions(*keys)


def number_values(rows: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Put a whole number in place of each value of ``column``, for jobs that shuffle long keys many times.

    Returns the rows and the values, ``column`` and ``number``. Numbers have
    gaps and keep the order of the values, so the smallest number stands for
    the smallest value. Null stays null.
    """
    spark = rows.sparkSession
    values = (
        rows.where(F.col(column).isNotNull()).select(column).distinct()
        .repartitionByRange(column).sortWithinPartitions(column)
        .withColumn("number", F.monotonically_increasing_id())
    )
    folder = scratch_dir(spark, "numbers")
    values.write.parquet(folder)
    values = spark.read.schema(values.schema).parquet(folder)
    numbered = join_per_key(rows, values, [column], "left").withColumn(column, F.col("number")).drop("number")
    return numbered, values


def order_desc_then_key(measure: str, *keys: str) -> list[Column]:
    """``measure`` descending, then the keys ascending, NULLs last everywhere."""
    return [F.desc_nulls_last(measure)] + [F.asc_nulls_last(k) for k in keys]


def top_k(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """First ``n`` rows in ``order``; planned as a bounded top-k, not a full sort."""
    return df.orderBy(*order).limit(n)


def union_by_name(first: DataFrame, second: DataFrame) -> DataFrame:
    """Stack by column name; missing columns become NULL, ``first``'s columns lead."""
    return first.unionByName(second, allowMissingColumns=True)


def conform(df: DataFrame, aliases: dict[str, str]) -> DataFrame:
    """Rename alternate column names to canonical ones.

    When both the alternate and the canonical name exist, the canonical value
    wins and the alternate fills its NULLs.
    """
    out = df
    for alt, canon in aliases.items():
        if alt not in out.columns:
            continue
        if canon in out.columns:
            out = out.withColumn(canon, F.coalesce(F.col(canon), F.col(alt))).drop(alt)
        else:
            out = out.withColumnRenamed(alt, canon)
    return out


def require_positive_int(name: str, value) -> int:
    """Refuse a count that is not a whole number of at least 1."""
    if isinstance(value, bool) or not isinstance(value, int):
        raise TypeError(f"{name} must be an int, got {type(value).__name__}")
    if value < 1:
        raise ValueError(f"{name} must be at least 1, got {value}")
    return value
