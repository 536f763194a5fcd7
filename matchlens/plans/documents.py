"""Reports over landed match documents.

Each document is parsed once, where it is read, and cut down to the few values
that a report needs. Only these travel to the match's task, where the latest
(or earliest) document is chosen; team, lane and pair statistics of one match
are then computed where they lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rate
from ..operators.documents import (
    complete_prefix_length,
    flatten,
    header,
    is_object,
    is_usable,
    participant_value,
    with_document,
)
from ..operators.relational import earliest_per_key, latest_per_key
from ..schemas import PARTICIPANT_FIELDS
from ..sources.tables import bodies_once

TYPES = {name: dtype for _, name, dtype in PARTICIPANT_FIELDS}


def ok_rows(match_pages: DataFrame) -> DataFrame:
    return match_pages.where(F.col("status") == 200)


def parse_match_documents(match_pages: DataFrame) -> DataFrame:
    """One row per landed status-200 document with its parsed header and raw text."""
    docs = with_document(bodies_once(ok_rows(match_pages)))
    parsed = is_object()
    return docs.select(
        "fetch_id",
        "match_id",
        F.coalesce(parsed, F.lit(False)).alias("parsed"),
        F.col("doc.metadata.matchId").alias("doc_match_id"),
        F.col("doc.info.gameMode").alias("game_mode"),
        F.col("doc.info.gameVersion").alias("game_version"),
        F.col("doc.info.gameDuration").alias("game_duration"),
        F.col("doc.info.gameStartTimestamp").alias("game_start_ts"),
        F.size(F.col("doc.info.participants")).alias("participant_count"),
        "body",
    ).withColumn(
        "participant_count",
        F.when(F.col("participant_count") >= 0, F.col("participant_count")),
    )


def flatten_participants(match_pages: DataFrame) -> DataFrame:
    """Participant rows of every status-200 landed row, each row on its own."""
    return flatten(with_document(ok_rows(match_pages).select("body")))


def derive_players(participants: DataFrame) -> DataFrame:
    """Every distinct participant id; NULL is one row of its own."""
    return participants.select("puuid").distinct()


def parsed_documents(match_pages: DataFrame) -> DataFrame:
    """Status-200 landings parsed once, with a ``usable`` flag.

    Usable means the body parsed and has ``info`` and ``metadata.matchId``.
    Callers select on the flag inside aggregates or generators rather than
    with a filter, which the optimizer would push below the parse.
    """
    docs = with_document(ok_rows(match_pages).select("fetch_id", "fetched_at", "body"))
    return docs.withColumn("usable", is_usable())


def derive_matches(match_pages: DataFrame) -> DataFrame:
    """Match header from the earliest usable document of each match id."""
    heads = parsed_documents(match_pages).select(*header(), "fetched_at", "fetch_id", "usable")
    first = earliest_per_key(heads, ["match_id"], valid="usable")
    return first.select("match_id", "game_mode", "game_version", "game_duration", "game_start_ts")


def latest_documents(match_pages: DataFrame, **fields: Column) -> DataFrame:
    """Per match id, ``fields`` of the newest usable document.

    Each field is an expression over the parsed ``doc``. It is worked out
    before the shuffle, so only its value travels, never the document.
    """
    docs = parsed_documents(match_pages)
    cols = [value.alias(name) for name, value in fields.items()]
    slim = docs.select(F.col("doc.metadata.matchId").alias("match_id"), *cols, "fetched_at", "fetch_id", "usable")
    latest = latest_per_key(slim, ["match_id"], valid="usable")
    return latest.drop("fetched_at", "fetch_id")


def latest_document_header(match_pages: DataFrame) -> DataFrame:
    """Five-column match header of the newest usable document per match."""
    docs = parsed_documents(match_pages).select(*header(), "fetched_at", "fetch_id", "usable")
    latest = latest_per_key(docs, ["match_id"], valid="usable")
    return latest.drop("fetched_at", "fetch_id")


def team_totals(match_pages: DataFrame) -> DataFrame:
    """Per match and team of the newest document: players, summed stats, result.

    Every participant element counts, whatever keys it lacks.
    """
    fields = {
        "team_id": ("teamId", "bigint"),
        "kills": ("kills", "bigint"),
        "deaths": ("deaths", "bigint"),
        "assists": ("assists", "bigint"),
        "gold": ("goldEarned", "bigint"),
        "damage": ("totalDamageDealtToChampions", "bigint"),
        "win": ("win", "boolean"),
    }

    def measures(e: Column) -> Column:
        return F.struct(*[e.getItem(key).try_cast(kind).alias(name) for name, (key, kind) in fields.items()])

    latest = latest_documents(match_pages, players=F.transform("doc.info.participants", measures))
    rows = latest.select("match_id", F.inline("players"))
    return rows.groupBy("match_id", "team_id").agg(
        F.count(F.lit(1)).alias("players"),
        F.sum("kills").alias("kills"),
        F.sum("deaths").alias("deaths"),
        F.sum("assists").alias("assists"),
        F.sum("gold").alias("gold"),
        F.sum("damage").alias("damage"),
        F.max("win").alias("win"),
    )


def _latest_rows(match_pages: DataFrame) -> DataFrame:
    """Complete participant rows of each match's newest document, with its game mode.

    One row per element up to the first incomplete one, with team and
    position. The rows stay partitioned by match id from the latest-document
    aggregate, so per-match and per-team work below needs no new shuffle.
    """
    parts = F.col("doc.info.participants")

    def player(e: Column) -> Column:
        return F.struct(
            participant_value(e, "championName", TYPES["champion"]).alias("champion"),
            e.getItem("teamId").try_cast("bigint").alias("team_id"),
            e.getItem("teamPosition").alias("team_position"),
            participant_value(e, "win", TYPES["win"]).alias("win"),
        )

    latest = latest_documents(
        match_pages,
        game_mode=F.col("doc.info.gameMode"),
        players=F.transform(F.slice(parts, 1, complete_prefix_length(parts)), player),
    )
    return latest.select("match_id", "game_mode", F.inline("players"))


def current_champion_rows(match_pages: DataFrame) -> DataFrame:
    """``champion`` and ``win`` of every participant row of each match's newest document."""
    return _latest_rows(match_pages).select("champion", "win")


def champion_duo_win_rates(match_pages: DataFrame) -> DataFrame:
    """Games and wins of each pair of champions that played on one team.

    The distinct champions of a team are listed in order, and each is paired
    with those after it; a list is as short as one document's roster. A pair
    wins when every row of both champions won.
    """
    rows = _latest_rows(match_pages).where(F.col("champion").isNotNull())
    per_champ = rows.groupBy("match_id", "team_id", "champion").agg(
        F.bool_and(F.coalesce(F.col("win"), F.lit(False))).alias("won")
    )
    teams = per_champ.groupBy("match_id", "team_id").agg(
        F.array_sort(F.collect_list(F.struct("champion", "won"))).alias("side")
    )

    def with_later(a: Column, i: Column) -> Column:
        return F.transform(
            F.slice("side", i + 2, F.size("side")),
            lambda b: F.struct(
                a["champion"].alias("champion_a"), b["champion"].alias("champion_b"), (a["won"] & b["won"]).alias("won")
            ),
        )

    pairs = teams.select(F.inline(F.flatten(F.transform("side", with_later))))
    return (
        pairs.groupBy("champion_a", "champion_b")
        .agg(F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"))
        .withColumn("win_rate", rate(F.col("wins"), F.col("games")))
    )


def lane_matchup_win_rates(match_pages: DataFrame, mode: str = "CLASSIC") -> DataFrame:
    """Win rate of each champion against the opposing champion in its position.

    A position counts when exactly one row of team 100 and one of team 200
    hold it; each such lane gives both orientations.
    """
    rows = _latest_rows(match_pages).where(
        (F.col("game_mode") == mode)
        & F.col("team_position").isNotNull()
        & (F.col("team_position") != "")
    )

    def side(team: int) -> Column:
        return F.when(
            F.col("team_id") == team, F.struct(F.col("champion").alias("c"), F.col("win").alias("w"))
        )

    lanes = (
        rows.groupBy("match_id", "team_position")
        .agg(
            F.count_if(F.col("team_id") == 100).alias("n100"),
            F.count_if(F.col("team_id") == 200).alias("n200"),
            F.first(side(100), ignorenulls=True).alias("s100"),
            F.first(side(200), ignorenulls=True).alias("s200"),
        )
        .where((F.col("n100") == 1) & (F.col("n200") == 1))
    )

    def orient(me: str, them: str) -> Column:
        return F.struct(
            F.col(f"{me}.c").alias("champion"),
            F.col(f"{them}.c").alias("opponent"),
            F.coalesce(F.col(f"{me}.w"), F.lit(False)).alias("won"),
        )

    pairs = lanes.select("team_position", F.explode(F.array(orient("s100", "s200"), orient("s200", "s100"))).alias("p"))
    return (
        pairs.groupBy("team_position", F.col("p.champion").alias("champion"), F.col("p.opponent").alias("opponent"))
        .agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("p.won")).alias("wins"))
        .withColumn("win_rate", rate(F.col("wins"), F.col("games")))
    )
