"""Player communities and a who-beat-whom ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import linked_components, win_graph_rank
from ..operators.relational import join_per_key, number_values


def coplay_components(participants: DataFrame) -> DataFrame:
    """Each player's community: the smallest player id reachable through shared matches.

    The players of a match are linked to its smallest player id, which
    connects them all with one link each. Players go by number until the end,
    as their ids are long and every round shuffles them.
    """
    played, players = number_values(participants.where(F.col("puuid").isNotNull()).select("match_id", "puuid"), "puuid")
    played = played.checkpoint()
    smallest = played.groupBy("match_id").agg(F.min("puuid").alias("first_player"))
    links = join_per_key(played, smallest, ["match_id"]).select(
        F.col("puuid").alias("a"), F.col("first_player").alias("b")
    )
    labels = (
        players.join(linked_components(links).withColumnRenamed("node", "number"), "number", "left")
        .select("puuid", F.coalesce("label", "number").alias("label"))
        .checkpoint()
    )
    # The numbers keep the order of the ids, so a community's smallest id is that of its label.
    sizes = labels.groupBy("label").agg(F.min("puuid").alias("component_id"), F.count(F.lit(1)).alias("component_size"))
    return join_per_key(labels, sizes, ["label"]).select("puuid", "component_id", "component_size")


def rated_results(participants: DataFrame) -> DataFrame:
    """Distinct (match, player, win) results of matches with two clean sides.

    A match counts when it has winners and losers and no player appears on
    both sides.
    """
    results = (
        participants.where(F.col("puuid").isNotNull() & F.col("win").isNotNull())
        .select("match_id", "puuid", "win")
        .distinct()
    )
    clean = (
        results.groupBy("match_id")
        .agg(
            F.count_if("win").alias("_w"),
            F.count_if(~F.col("win")).alias("_l"),
            F.count(F.lit(1)).alias("_rows"),
            F.count_distinct("puuid").alias("_players"),
        )
        .where((F.col("_w") > 0) & (F.col("_l") > 0) & (F.col("_rows") == F.col("_players")))
        .select("match_id")
    )
    return results.join(clean, "match_id", "left_semi")


def player_win_graph_rank(participants: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Players ranked by a PageRank-style score over who beat whom.

    Columns: puuid, wins, losses (rated matches) and score; highest first.
    Players and matches go by number until the end, as every round shuffles them.
    """
    results, players = number_values(participants.select("match_id", "puuid", "win"), "puuid")
    results, _ = number_values(results, "match_id")
    ranked = win_graph_rank(rated_results(results), tolerance=tolerance).withColumnRenamed("puuid", "number")
    return ranked.join(players, "number").select("puuid", "wins", "losses", "score").orderBy(
        F.desc("score"), F.asc("puuid")
    )
