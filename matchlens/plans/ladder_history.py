"""Ladders over time, from repeated snapshots of the same leagues."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.documents import whole_object
from ..operators.relational import join_per_key
from ..schemas import LADDER_DOCUMENT
from ..sources.tables import landed_once
from .breakdowns import match_starts


def usable_pages(ladder_snapshots: DataFrame) -> DataFrame:
    """Status-200 pages with an entries array, each landing once."""
    pages = landed_once(ladder_snapshots.where(F.col("status") == 200)).select(
        "league_id", "fetch_id", "fetched_at", F.from_json(whole_object(), LADDER_DOCUMENT)["entries"].alias("entries")
    )
    return pages.where(F.col("entries").isNotNull())


def ladder_membership_periods(ladder_snapshots: DataFrame) -> DataFrame:
    """When each player entered and left a league, and with how many points.

    Usable pages of a league are numbered in order, so a failed page never
    ends a period. A player's pages in a row have the same distance between
    page number and place among the player's own pages. Both orderings cover
    one league's pages at most, however many players there are.
    """
    pages = usable_pages(ladder_snapshots)
    in_order = Window.partitionBy("league_id").orderBy("fetched_at", "fetch_id")
    numbered = pages.select("league_id", "fetch_id", "fetched_at").select(
        "fetch_id", F.row_number().over(in_order).alias("page"), F.lead("fetched_at").over(in_order).alias("next_at")
    )
    listed = (
        pages.select("league_id", "fetch_id", "fetched_at", F.explode("entries").alias("e"))
        .where("e.summonerId is not null")
        .groupBy("league_id", "fetch_id", "fetched_at", F.col("e.summonerId").alias("summoner_id"))
        .agg(F.max("e.leaguePoints").alias("points"))
    )
    player = Window.partitionBy("league_id", "summoner_id")
    rows = join_per_key(listed, numbered, ["fetch_id"]).withColumn(
        "run", F.col("page") - F.row_number().over(player.orderBy("page"))
    )
    periods = rows.groupBy("league_id", "summoner_id", "run").agg(
        F.min("fetched_at").alias("entered_at"),
        F.max("fetched_at").alias("last_seen_at"),
        F.max_by("next_at", "page").alias("left_at"),
        F.count(F.lit(1)).alias("pages"),
        F.min_by("points", "page").alias("first_points"),
        F.max_by("points", "page").alias("last_points"),
        F.max("points").alias("peak_points"),
    )
    return periods.select(
        "league_id", "summoner_id", F.row_number().over(player.orderBy("run")).alias("period_no"), "entered_at",
        "last_seen_at", "left_at", "pages", "first_points", "last_points", "peak_points",
    )


def ladder_points_at_match(participants: DataFrame, matches: DataFrame, ladder_snapshots: DataFrame) -> DataFrame:
    """League points of each player before each match, from the last page that listed the player.

    A player's pages are gathered in one list, which grows with the days that
    ladders were fetched and not with the games. Games then look up the last
    page before their start in it, so a player with many games is spread over
    tasks.
    """
    pairs = participants.where(F.col("puuid").isNotNull()).select("match_id", "puuid").distinct()
    start = F.timestamp_micros(F.round(F.col("start_s") * 1_000_000).cast("bigint"))
    games = join_per_key(pairs, match_starts(matches), ["match_id"]).select("match_id", "puuid", start.alias("game_start"))
    listed = (
        usable_pages(ladder_snapshots)
        .select("league_id", "fetch_id", "fetched_at", F.explode("entries").alias("e"))
        .where("e.puuid is not null")
        .groupBy(F.col("e.puuid").alias("puuid"), "fetched_at", "fetch_id", "league_id")
        .agg(F.max("e.leaguePoints").alias("points"))
        .groupBy("puuid")
        .agg(F.collect_list(F.struct("fetched_at", "fetch_id", "league_id", "points")).alias("pages"))
    )
    last = F.array_max(F.filter("pages", lambda p: p["fetched_at"] < F.col("game_start")))
    return join_per_key(games, listed, ["puuid"], "left").withColumn("last", last).select(
        "match_id", "puuid", "game_start", F.col("last.league_id").alias("league_id"),
        F.col("last.fetched_at").alias("snapshot_at"), F.col("last.points").alias("league_points"),
    )
