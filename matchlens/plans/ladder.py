"""Ladder, summoner and match-history pages: from landed responses to match ids.

These are the first steps of the extraction job, expressed as joins over
landed responses instead of request loops. A ladder page holds a few
hundred entries, so sorting one page's entries happens inside its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.documents import is_object, string_array, whole_object
from ..operators.relational import latest_per_key, require_positive_int
from ..schemas import LADDER_DOCUMENT, SUMMONER_DOCUMENT
from ..sources.tables import landed_once


def _ok(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("status") == 200)


def ladder_entries(ladder_pages: DataFrame) -> DataFrame:
    """One row per entry of every landed status-200 ladder page."""
    pages = landed_once(_ok(ladder_pages)).select(
        "fetch_id", "region", "queue", "fetched_at", F.from_json(whole_object(), LADDER_DOCUMENT).alias("doc")
    )
    e = F.col("e")
    return pages.select(
        "fetch_id", "region", "queue", "fetched_at", F.posexplode("doc.entries").alias("p", "e")
    ).select(
        "fetch_id",
        "region",
        "queue",
        "fetched_at",
        (F.col("p") + 1).cast("int").alias("pos"),
        e["summonerId"].alias("summoner_id"),
        e["puuid"].alias("puuid"),
        e["leaguePoints"].alias("league_points"),
        e["wins"].alias("wins"),
        e["losses"].alias("losses"),
        e["rank"].alias("rank"),
    )


def _by_points_then_position(a, b):
    pa, pb = a["leaguePoints"], b["leaguePoints"]
    by_pos = F.when(a["pos"] < b["pos"], -1).when(a["pos"] > b["pos"], 1).otherwise(0)
    return (
        F.when(pa.isNull() & pb.isNull(), by_pos)
        .when(pa.isNull(), 1)
        .when(pb.isNull(), -1)
        .when(pa > pb, -1)
        .when(pa < pb, 1)
        .otherwise(by_pos)
    )


def top_ladder_players(
    ladder_pages: DataFrame, region: str = "euw1", queue: str = "RANKED_SOLO_5x5", n: int = 20
) -> DataFrame:
    """Top ``n`` entries of the latest status-200 page of one ladder.

    Entries are ordered by league points descending, ties by position in
    the page; entries without a player id keep their place.
    """
    n = require_positive_int("n", n)
    pages = _ok(ladder_pages).where((F.col("region") == region) & (F.col("queue") == queue))
    latest = latest_per_key(pages.select("region", "queue", "fetched_at", "fetch_id", "body"), ["region", "queue"])
    entries = F.from_json(whole_object(), LADDER_DOCUMENT)["entries"]
    indexed = F.transform(
        entries,
        lambda e, i: F.struct(
            e["puuid"].alias("puuid"),
            e["summonerId"].alias("summonerId"),
            e["leaguePoints"].alias("leaguePoints"),
            i.alias("pos"),
        ),
    )
    ranked = F.slice(F.array_sort(indexed, _by_points_then_position), 1, n)
    return latest.select(F.posexplode(ranked).alias("p", "e")).select(
        (F.col("p") + 1).cast("int").alias("rank_pos"),
        F.col("e.puuid").alias("puuid"),
        F.col("e.summonerId").alias("summoner_id"),
        F.col("e.leaguePoints").alias("league_points"),
    )


def resolve_puuid(ladder_pages: DataFrame, summoner_pages: DataFrame) -> DataFrame:
    """Global player id of each ladder summoner through the latest summoner lookup."""
    ids = (
        ladder_entries(ladder_pages)
        .where(F.col("summoner_id").isNotNull())
        .select("region", "summoner_id")
        .distinct()
    )
    lookups = _ok(summoner_pages).select(
        "region",
        "summoner_id",
        "fetched_at",
        "fetch_id",
        F.from_json(whole_object(), SUMMONER_DOCUMENT)["puuid"].alias("puuid"),
    )
    latest = latest_per_key(lookups, ["region", "summoner_id"]).select("region", "summoner_id", "puuid")
    return ids.join(latest, ["region", "summoner_id"], "left")


def recent_match_ids(history_pages: DataFrame, count: int = 20) -> DataFrame:
    """The first ``count`` ids of each player's latest status-200 history page."""
    count = require_positive_int("count", count)
    pages = _ok(history_pages).select(
        "puuid",
        "fetched_at",
        "fetch_id",
        F.slice(string_array(), 1, count).alias("ids"),
    )
    latest = latest_per_key(pages, ["puuid"])
    return latest.select("puuid", F.posexplode("ids").alias("p", "match_id")).select(
        "puuid", (F.col("p") + 1).cast("int").alias("pos"), "match_id"
    )


def collect_match_ids(
    ladder_pages: DataFrame,
    history_pages: DataFrame,
    region: str = "euw1",
    queue: str = "RANKED_SOLO_5x5",
    players_count: int = 10,
    matches_per_player: int = 5,
) -> DataFrame:
    """Recent ids of the top ladder players, in rank order, repeats kept."""
    require_positive_int("players_count", players_count)
    require_positive_int("matches_per_player", matches_per_player)
    top = top_ladder_players(ladder_pages, region, queue, players_count).where(F.col("puuid").isNotNull())
    ids = recent_match_ids(history_pages, matches_per_player)
    return top.join(ids, "puuid", "inner").select(
        F.col("rank_pos").alias("player_rank"), "puuid", "pos", "match_id"
    )


def latest_match_fetch(match_pages: DataFrame) -> DataFrame:
    """``(match_id, fetch_id)`` of the newest status-200 page per requested match id."""
    pages = _ok(match_pages).select("match_id", "fetched_at", "fetch_id")
    return latest_per_key(pages, ["match_id"], ("fetched_at", "fetch_id")).select("match_id", "fetch_id")


def collect_matches(
    ladder_pages: DataFrame,
    history_pages: DataFrame,
    match_pages: DataFrame,
    region: str = "euw1",
    queue: str = "RANKED_SOLO_5x5",
    players_count: int = 10,
    matches_per_player: int = 5,
) -> DataFrame:
    """Each collected id occurrence with the landing id of its newest document."""
    ids = collect_match_ids(ladder_pages, history_pages, region, queue, players_count, matches_per_player)
    return ids.join(latest_match_fetch(match_pages), "match_id", "inner").select(
        "player_rank", "puuid", "pos", "match_id", "fetch_id"
    )


def ladder_lp_changes(ladder_pages: DataFrame) -> DataFrame:
    """League-point change of each player between consecutive snapshots of a ladder.

    Snapshots of one (region, queue) are ordered by landing time, then id.
    The ordering window runs over page headers only (one small row per
    snapshot); entries are matched to the previous snapshot with joins on
    (page, player). A player listed twice on a page counts with its highest
    points.
    """
    pages = landed_once(_ok(ladder_pages)).select(
        "fetch_id",
        "region",
        "queue",
        "fetched_at",
        is_object().alias("_parsed"),
        F.from_json(whole_object(), LADDER_DOCUMENT)["entries"].alias("entries"),
    )
    w = Window.partitionBy("region", "queue").orderBy("fetched_at", "fetch_id")
    order = pages.select("fetch_id", "region", "queue", "fetched_at", "_parsed").where("_parsed").withColumn(
        "prev_fetch_id", F.lag("fetch_id").over(w)
    )
    points = (
        pages.select("fetch_id", "_parsed", F.explode("entries").alias("e"))
        .where(F.col("_parsed") & F.col("e.puuid").isNotNull())
        .groupBy("fetch_id", F.col("e.puuid").alias("puuid"))
        .agg(F.max("e.leaguePoints").alias("league_points"))
    )
    current = points.join(order.where(F.col("prev_fetch_id").isNotNull()), "fetch_id")
    prev = points.select(
        F.col("fetch_id").alias("prev_fetch_id"), "puuid", F.col("league_points").alias("prev_points")
    )
    return current.join(prev, ["prev_fetch_id", "puuid"], "left").select(
        "region",
        "queue",
        "fetch_id",
        "fetched_at",
        "puuid",
        "league_points",
        "prev_points",
        (F.col("league_points") - F.col("prev_points")).alias("lp_change"),
    )
