"""Runs over each player's games in time order, without one task per player.

A window partitioned by player would send all of a player's games to one
task, however many there are. Instead the games are range-partitioned on
(player, start, match id), so a heavy player's history is split across
many ordered partitions. Each partition finds its local runs with pandas
(vectorised, inside the task), and the runs cut by a partition boundary
are joined again from per-segment summaries: one row per (player,
partition), numbered with built-in window functions, so the stitching step
is bounded by the number of partitions a player spans.

A run is a maximal sequence of consecutive games where each game
"continues" the previous one: same outcome for streaks, a gap of at most
two hours for sessions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.store import ensure_checkpoint_dir

@dataclass(frozen=True)
class Rule:
    """When a row continues the previous row's run, in two equal forms.

    ``arrays`` compares NumPy vectors inside a task; ``columns`` compares
    Spark columns when runs are joined across partition boundaries.
    """

    arrays: Callable[[np.ndarray, np.ndarray], np.ndarray]
    columns: Callable[[Column, Column], Column]


same_value = Rule(lambda prev, cur: prev == cur, lambda prev, cur: prev == cur)


def gap_at_most(seconds: float) -> Rule:
    return Rule(
        lambda prev, cur: (cur - prev) <= seconds,
        lambda prev, cur: (cur - prev) <= seconds,
    )


RUN_SCHEMA = (
    "key string, pid int, local_no int, first_value double, last_value double, "
    "first_start double, last_start double, games bigint"
)


def _local_runs(continues: Callable[[np.ndarray, np.ndarray], np.ndarray], value: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        df = pd.concat(frames, ignore_index=True)
        keys = df["key"].to_numpy()
        vals = df[value].to_numpy(dtype="float64")
        starts = df["start_s"].to_numpy(dtype="float64")
        new_key = np.ones(len(df), dtype=bool)
        new_key[1:] = keys[1:] != keys[:-1]
        cont = np.zeros(len(df), dtype=bool)
        cont[1:] = continues(vals[:-1], vals[1:])
        new_run = new_key | ~cont
        run_id = np.cumsum(new_run) - 1
        key_id = np.cumsum(new_key) - 1
        first_run_of_key = run_id[new_key][key_id]
        g = pd.DataFrame(
            {
                "run": run_id,
                "key": keys,
                "local_no": run_id - first_run_of_key,
                "value": vals,
                "start": starts,
            }
        ).groupby("run", sort=True)
        out = pd.DataFrame(
            {
                "key": g["key"].first(),
                "pid": TaskContext.get().partitionId(),
                "local_no": g["local_no"].first().astype("int32"),
                "first_value": g["value"].first(),
                "last_value": g["value"].last(),
                "first_start": g["start"].first(),
                "last_start": g["start"].last(),
                "games": g.size().astype("int64"),
            }
        )
        yield out.reset_index(drop=True)

    return run


def runs(
    games: DataFrame,
    key: str,
    value: str,
    rule: Rule,
    order: tuple[str, ...] = ("start_s", "match_id"),
    partitions: int | None = None,
) -> DataFrame:
    """Maximal runs of each key's rows in ``order``.

    ``games`` needs ``key``, a numeric ``value`` the rule compares between
    consecutive rows, a ``start_s`` column (epoch seconds) and the ``order``
    columns. Returns one row per run: ``key``, ``run_no`` (1-based, in
    order), ``first_value``, ``start_s`` and ``last_start_s`` of the run,
    and ``games``. ``partitions`` fixes the number of ordered partitions
    (default: the session's shuffle partitions, adjusted at run time).

    The local runs are checkpointed to the session's checkpoint folder:
    they are read three times, and every reader must see the same
    partition boundaries, which a recomputed range sample would not promise.
    """
    cols = games.select(F.col(key).alias("key"), F.col(value).cast("double").alias("_v"), *order)
    if partitions is None:
        ordered = cols.repartitionByRange("key", *order)
    else:
        ordered = cols.repartitionByRange(partitions, "key", *order)
    ordered = ordered.sortWithinPartitions("key", *order)
    ensure_checkpoint_dir(games.sparkSession)
    ship_package(games.sparkSession)
    local = ordered.mapInPandas(_local_runs(rule.arrays, "_v"), RUN_SCHEMA).checkpoint(eager=True)
    # One row per (key, partition): bounded by the number of partitions per key,
    # so the window below never holds more than that for any key.
    segments = local.groupBy("key", "pid").agg(
        F.min_by("first_value", "local_no").alias("first_value"),
        F.max_by("last_value", "local_no").alias("last_value"),
        F.count(F.lit(1)).alias("n_runs"),
    )
    w = Window.partitionBy("key").orderBy("pid")
    merges = F.coalesce(rule.columns(F.lag("last_value").over(w), F.col("first_value")), F.lit(False))
    offsets = (
        segments.withColumn("_merges", merges.cast("int"))
        .withColumn(
            "offset",
            (
                1
                + F.coalesce(F.sum("n_runs").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                - F.sum("_merges").over(w.rowsBetween(Window.unboundedPreceding, 0))
            ).cast("int"),
        )
        .select("key", "pid", "offset")
    )
    numbered = local.join(offsets, ["key", "pid"]).withColumn(
        "run_no", (F.col("offset") + F.col("local_no")).cast("int")
    )
    return (
        numbered.groupBy("key", "run_no")
        .agg(
            F.min_by("first_value", F.struct("pid", "local_no")).alias("first_value"),
            F.min("first_start").alias("start_s"),
            F.max("last_start").alias("last_start_s"),
            F.sum("games").alias("games"),
        )
        .withColumnRenamed("key", key)
    )
