"""Declared schemas of the stored tables and of the landed API documents."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, B, I = T.StringType(), T.LongType(), T.BooleanType(), T.IntegerType()

PLAYERS = T.StructType([T.StructField("puuid", S)])

MATCHES = T.StructType(
    [
        T.StructField("match_id", S),
        T.StructField("game_mode", S),
        T.StructField("game_version", S),
        T.StructField("game_duration", L),
        T.StructField("game_start_ts", L),
    ]
)

PARTICIPANTS = T.StructType(
    [
        T.StructField("match_id", S),
        T.StructField("puuid", S),
        T.StructField("champion", S),
        T.StructField("kills", L),
        T.StructField("deaths", L),
        T.StructField("assists", L),
        T.StructField("gold_earned", L),
        T.StructField("total_damage_to_champions", L),
        T.StructField("vision_score", L),
        T.StructField("win", B),
    ]
)

PERKS = T.StructType(
    [
        T.StructField("primary_style", L),
        T.StructField("sub_style", L),
        T.StructField(
            "stat_perks",
            T.StructType(
                [
                    T.StructField("offense", L),
                    T.StructField("flex", L),
                    T.StructField("defense", L),
                ]
            ),
        ),
    ]
)

# Extra columns an export batch carries beyond the participant table.
BATCH_EXTRA = T.StructType(
    [
        T.StructField("team_id", L),
        T.StructField("team_position", S),
        T.StructField("items", T.ArrayType(L)),
        T.StructField("perks", PERKS),
    ]
)

# Export-specific column names -> canonical participant column names.
PARTICIPANT_ALIASES: dict[str, str] = {
    "gold": "gold_earned",
    "damage": "total_damage_to_champions",
}

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "players": PLAYERS,
    "matches": MATCHES,
    "participants": PARTICIPANTS,
}

# Logical key of each stored table, used by the audits.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "players": ("puuid",),
    "matches": ("match_id",),
    "participants": ("match_id", "puuid"),
}

# Participant element keys the flattening requires, in flattening order, and
# the participant column each one fills.
PARTICIPANT_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("puuid", "puuid", S),
    ("championName", "champion", S),
    ("kills", "kills", L),
    ("deaths", "deaths", L),
    ("assists", "assists", L),
    ("goldEarned", "gold_earned", L),
    ("totalDamageDealtToChampions", "total_damage_to_champions", L),
    ("visionScore", "vision_score", L),
    ("win", "win", B),
]

# Match document: header fields typed, each participant element kept as a
# map of raw JSON values so present-but-null and absent keys stay distinct.
MATCH_DOCUMENT = T.StructType(
    [
        T.StructField(
            "metadata",
            T.StructType([T.StructField("matchId", S)]),
        ),
        T.StructField(
            "info",
            T.StructType(
                [
                    T.StructField("gameMode", S),
                    T.StructField("gameVersion", S),
                    T.StructField("gameDuration", L),
                    T.StructField("gameStartTimestamp", L),
                    T.StructField("participants", T.ArrayType(T.MapType(S, S))),
                ]
            ),
        ),
    ]
)

LADDER_DOCUMENT = T.StructType(
    [
        T.StructField(
            "entries",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("summonerId", S),
                        T.StructField("puuid", S),
                        T.StructField("leaguePoints", L),
                        T.StructField("wins", L),
                        T.StructField("losses", L),
                        T.StructField("rank", S),
                    ]
                )
            ),
        )
    ]
)

SUMMONER_DOCUMENT = T.StructType([T.StructField("puuid", S)])

HISTORY_DOCUMENT = T.ArrayType(S)

# Landed response tables: (source table, request key columns).
LANDED_TABLES: dict[str, tuple[str, ...]] = {
    "ladder_pages": ("region", "queue"),
    "summoner_pages": ("region", "summoner_id"),
    "history_pages": ("routing_region", "puuid"),
    "match_pages": ("routing_region", "match_id"),
}
