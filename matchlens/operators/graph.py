"""Iterative graph algorithms over the player-match bipartite graph.

Players are linked through the matches they share. Working on the
bipartite graph (player -> match -> player) keeps every step a join or
aggregate over (match, player) edges, whose count grows with the
participant table, instead of materialising all player pairs of a match.
Rounds end with reliable checkpoints to the session's checkpoint folder,
which cut the lineage (so plans do not grow with the rounds) and let a lost
executor's work be re-read instead of recomputed from the first round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import ensure_checkpoint_dir


def _partitions(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _keep(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Hash-partition a table that every round joins on ``key`` and keep it.

    The partitioning is what lets each round join it without shuffling it
    again; the cache holds it between rounds and its short lineage (a scan
    and an aggregate) is what a lost partition is rebuilt from.
    """
    return df.repartition(partitions, key).persist(StorageLevel.MEMORY_AND_DISK)


def linked_components(links: DataFrame, spread: int = 32) -> DataFrame:
    """Smallest reachable node of every linked node; ``links`` has node columns ``a`` and ``b``.

    Returns ``node`` and ``label``. Each round a node takes the smallest
    label among its neighbours, then the label of its label (pointer
    jumping), so a long chain is resolved in about log(length) rounds. Labels
    only fall, and the rounds end when none changes.

    All nodes of a large component come to share one label. To look that
    label up, they are dealt over ``spread`` copies of it. Only labels that
    have a smaller label themselves are copied, and these soon run out. The
    minimum over neighbours is taken per task before it is shuffled.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    both = (
        links.select(F.col("a").alias("node"), F.col("b").alias("other"))
        .unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
        .where("node != other")
        .distinct()
        .checkpoint()
    )
    labels = both.groupBy("node").agg(F.least("node", F.min("other")).alias("label")).checkpoint()
    changed = not labels.isEmpty()
    while changed:
        nearest = (
            both.join(labels.withColumnRenamed("node", "other"), "other")
            .groupBy("node")
            .agg(F.min("label").alias("near"))
        )
        stepped = labels.join(nearest, "node").select(
            F.pmod(F.xxhash64("node"), F.lit(spread)).cast("int").alias("part"),
            "node",
            F.col("label").alias("old"),
            F.least("label", "near").alias("label"),
        )
        in_use = labels.select(F.col("label").alias("node")).distinct()
        falling = labels.where("label < node").join(in_use, "node", "left_semi")
        hops = falling.select(
            F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("part"),
            F.col("node").alias("label"),
            F.col("label").alias("hop"),
        )
        updated = (
            stepped.join(hops, ["label", "part"], "left")
            .select("node", F.least("label", F.coalesce("hop", "label")).alias("label"), "old")
            .checkpoint()
        )
        changed = not updated.where("label < old").isEmpty()
        labels = updated.drop("old")
    return labels


def win_graph_rank(results: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """Link-analysis score over who beat whom, PageRank style.

    ``results`` has one row per (match_id, puuid, win). Each player splits
    its score evenly over the matches it lost; each match passes what it
    received evenly to its winners; every round adds ``(1 - damping) / n``
    to every player. Mass held by players who never lost is not passed on
    during the rounds; the scores are normalised to sum to 1 at the end. At
    convergence this equals spreading that mass evenly each round (both are
    proportional to the same fixed point), without a global sum per round.

    Loss edges are kept partitioned by loser, win edges by match and the
    player table by player, so a round shuffles only the per-player scores
    and its two partial aggregates. Each round's scores are checkpointed. Rounds end when
    the scores change by no more than ``tolerance`` in total; each one shrinks
    the change at least by the factor ``damping``.
    """
    spark = results.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = _partitions(spark)
    # The three edge tables below are all built from the results.
    results = results.persist(StorageLevel.MEMORY_AND_DISK)
    players = _keep(
        results.groupBy("puuid").agg(F.count_if("win").alias("wins"), F.count_if(~F.col("win")).alias("losses")),
        "puuid",
        n_parts,
    )
    n = players.count()
    if n == 0:
        players.unpersist()
        results.unpersist()
        return players.select("puuid", "wins", "losses", F.lit(0.0).alias("score"))
    win_rows = results.where(F.col("win")).select("match_id", F.col("puuid").alias("winner"))
    winners_per_match = win_rows.groupBy("match_id").agg(F.count(F.lit(1)).alias("n_winners"))
    wins = _keep(win_rows.join(winners_per_match, "match_id"), "match_id", n_parts)
    losses = _keep(
        results.where(~F.col("win"))
        .select("match_id", F.col("puuid").alias("loser"))
        .join(players.select(F.col("puuid").alias("loser"), "losses"), "loser"),
        "loser",
        n_parts,
    )
    scores = players.select("puuid", F.lit(1.0 / n).alias("score")).checkpoint(eager=True)
    try:
        change = 1.0
        while change > tolerance:
            per_match = (
                losses.join(scores.withColumnRenamed("puuid", "loser"), "loser")
                .groupBy("match_id")
                .agg(F.sum(F.col("score") / F.col("losses")).alias("pool"))
            )
            received = (
                wins.join(per_match, "match_id")
                .groupBy("winner")
                .agg(F.sum(F.col("pool") / F.col("n_winners")).alias("got"))
            )
            updated = (
                scores.withColumnRenamed("score", "before")
                .join(received.withColumnRenamed("winner", "puuid"), "puuid", "left")
                .select(
                    "puuid",
                    "before",
                    ((1 - damping) / n + damping * F.coalesce(F.col("got"), F.lit(0.0))).alias("score"),
                )
                .checkpoint(eager=True)
            )
            change = updated.agg(F.sum(F.abs(F.col("score") - F.col("before")))).first()[0]
            scores = updated.drop("before")
        total = scores.agg(F.sum("score")).first()[0]
        result = (
            players.join(scores, "puuid")
            .withColumn("score", F.col("score") / F.lit(total))
            .checkpoint(eager=True)
        )
    finally:
        players.unpersist()
        wins.unpersist()
        losses.unpersist()
        results.unpersist()
    return result
