"""Per-player histories: win streaks, play sessions, recent form.

A player's games are the distinct (player, match) pairs of the participant
table, placed in time by the earliest start of the match among the match
rows. Streaks and sessions are runs over that ordered history and use the
skew-safe run operator; recent form is a top-20-per-player cut, which Spark
limits per player before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rate, region_label
from ..operators.relational import join_per_key
from ..operators.sequences import gap_at_most, runs, same_value
from .breakdowns import match_starts
from .documents import latest_documents

SESSION_GAP_SECONDS = 7200


def player_games(participants: DataFrame, matches: DataFrame) -> DataFrame:
    """``(puuid, match_id, start_s, win)`` per distinct player and match with a start.

    ``win`` is true when any of the pair's rows won; ``start_s`` is the
    earliest start of the match in epoch seconds.
    """
    pairs = (
        participants.where(F.col("puuid").isNotNull())
        .groupBy("puuid", "match_id")
        .agg(F.max(F.coalesce(F.col("win"), F.lit(False))).alias("win"))
    )
    # Pairs are grouped anew, so this join has a shuffle of its own on either side.
    return join_per_key(pairs, match_starts(matches), ["match_id"])


def _instant(seconds: str) -> F.Column:
    return F.timestamp_micros(F.round(F.col(seconds) * 1_000_000).cast("bigint"))


def player_win_streaks(
    participants: DataFrame, matches: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Games and the longest runs of consecutive wins and non-wins per player."""
    games = player_games(participants, matches).withColumn("w", F.col("win").cast("int"))
    r = runs(games, "puuid", "w", same_value, partitions=partitions)
    return r.groupBy("puuid").agg(
        F.sum("games").cast("bigint").alias("games"),
        F.coalesce(F.max(F.when(F.col("first_value") == 1, F.col("games"))), F.lit(0)).cast("bigint").alias(
            "longest_win_streak"
        ),
        F.coalesce(F.max(F.when(F.col("first_value") == 0, F.col("games"))), F.lit(0)).cast("bigint").alias(
            "longest_loss_streak"
        ),
    )


def player_sessions(
    participants: DataFrame,
    matches: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    partitions: int | None = None,
) -> DataFrame:
    """Play sessions: a new one starts after more than ``gap_seconds`` without a game start."""
    games = player_games(participants, matches)
    r = runs(games, "puuid", "start_s", gap_at_most(gap_seconds), partitions=partitions)
    return r.select(
        "puuid",
        F.col("run_no").alias("session_no"),
        _instant("start_s").alias("session_start"),
        _instant("last_start_s").alias("last_game_start"),
        F.col("games").cast("bigint").alias("games"),
    )


def player_recent_form(participants: DataFrame, matches: DataFrame, last_n: int = 20) -> DataFrame:
    """Win rate over each player's ``last_n`` latest games.

    ``row_number() <= last_n`` lets Spark keep at most ``last_n`` rows per
    player in each map task before the shuffle, so a heavy player sends a
    bounded number of rows.
    """
    games = player_games(participants, matches)
    w = Window.partitionBy("puuid").orderBy(F.desc("start_s"), F.desc("match_id"))
    recent = games.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= last_n)
    return (
        recent.groupBy("puuid")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count_if("win").alias("wins"),
            F.max("start_s").alias("_last"),
        )
        .select(
            "puuid",
            "games",
            "wins",
            rate(F.col("wins"), F.col("games")).alias("win_rate"),
            _instant("_last").alias("last_game_start"),
        )
    )


def player_directory(players: DataFrame, match_pages: DataFrame) -> DataFrame:
    """Current name, main region and main position of every player that is stored or in a document.

    The name comes from the player's latest game that gives one. A document
    may list a player twice; such a match counts once. Ties go to the text
    that sorts first.
    """
    def player(e: F.Column) -> F.Column:
        fields = {"puuid": "puuid", "game_name": "gameName", "tag_line": "tagLine", "position": "teamPosition"}
        return F.struct(*[e.getItem(key).alias(name) for name, key in fields.items()])

    latest = latest_documents(
        match_pages, start=F.col("doc.info.gameStartTimestamp"), players=F.transform("doc.info.participants", player)
    )
    seen = latest.select("match_id", "start", "players", F.posexplode("players").alias("pos", "p")).select(
        "p.puuid",
        F.nullif("p.position", F.lit("")).alias("position"),
        F.when(F.array_position("players.puuid", F.col("p.puuid")) == F.col("pos") + 1, region_label("match_id")).alias("region"),
        F.when(
            F.col("p.game_name").isNotNull(), F.struct("start", "match_id", -F.col("pos"), "p.game_name", "p.tag_line")
        ).alias("named"),
    )
    known = seen.unionByName(players.select("puuid"), allowMissingColumns=True).where("puuid is not null")
    regions = ("Europe", "Japan", "North America", "Other")
    by_position = known.groupBy("puuid", "position").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("named").alias("named"),
        *[F.count_if(F.col("region") == r).alias(r) for r in regions],
    )
    played = by_position.groupBy("puuid").agg(
        F.max("named").alias("named"),
        F.min(F.when(F.col("position").isNotNull(), F.struct(-F.col("n"), "position"))).alias("main"),
        *[F.sum(r).alias(r) for r in regions],
    )
    matches = sum((F.col(r) for r in regions[1:]), F.col(regions[0]))
    most = F.array_min(F.array(*[F.struct((-F.col(r)).alias("n"), F.lit(r).alias("region")) for r in regions]))
    return played.select(
        "puuid", "named.game_name", "named.tag_line",
        F.when(matches > 0, most["region"]).alias("region"),
        F.col("main.position").alias("main_position"),
        matches.alias("matches"),
    )
