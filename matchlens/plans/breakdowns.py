"""Breakdowns of the participant and match tables beyond the dashboard.

Region and patch splits, a region/champion rollup, patch adoption, roles,
approximate distinct counts and quantiles, per-player champion pools,
metric correlations and daily activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import (
    champion_measures,
    epoch_seconds,
    epoch_to_date,
    patch_of,
    rate,
    region_label,
    win_flag,
    wins,
)
from ..operators.relational import join_per_key

METRICS = [
    "kills",
    "deaths",
    "assists",
    "gold_earned",
    "total_damage_to_champions",
    "vision_score",
]


def champion_stats_by_region(participants: DataFrame, min_games: int = 10) -> DataFrame:
    """Champion measures per region, groups with at least ``min_games`` rows."""
    return (
        participants.withColumn("region", region_label("match_id"))
        .groupBy("region", "champion")
        .agg(*champion_measures())
        .where(F.col("games") >= min_games)
    )


def champion_stats_rollup(participants: DataFrame) -> DataFrame:
    """Games and win rate per (region, champion), per region and overall.

    One ``ROLLUP`` aggregate: every level comes from the same partial
    aggregation, so the table is scanned once. ``grouping_id`` tells a
    subtotal row from a NULL champion.
    """
    agg = (
        participants.withColumn("region", region_label("match_id"))
        .rollup("region", "champion")
        .agg(
            F.count(F.lit(1)).alias("games"),
            wins().alias("wins"),
            F.grouping_id().alias("_gid"),
        )
    )
    level = (
        F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0).cast("int")
    )
    return agg.select(
        level.alias("level"),
        "region",
        "champion",
        "games",
        "wins",
        rate(F.col("wins"), F.col("games")).alias("win_rate"),
    )


def champion_win_rate_by_patch(participants: DataFrame, matches: DataFrame) -> DataFrame:
    """Champion games and win rate per patch; every match row a participant joins counts.

    Matches are first reduced to one row per (match, patch) with its number
    of rows, and the participant side is weighted by it: the same counts as
    the row-multiplying join, without materialising repeated match rows.
    """
    per_match = (
        matches.select("match_id", patch_of("game_version").alias("patch"))
        .groupBy("match_id", "patch")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    joined = participants.select("match_id", "champion", "win").join(per_match, "match_id", "inner")
    return (
        joined.groupBy("patch", "champion")
        .agg(
            F.sum("_n").cast("bigint").alias("games"),
            F.sum(F.col("_n") * win_flag()).cast("bigint").alias("wins"),
        )
        .withColumn("win_rate", rate(F.col("wins"), F.col("games")))
    )


def version_adoption_by_day(matches: DataFrame) -> DataFrame:
    """Share of each UTC day's match rows played on each patch.

    The day totals come from a window over the already aggregated
    (day, patch) rows, which hold at most a few hundred rows per day.
    """
    daily = (
        matches.where(F.col("game_start_ts").isNotNull())
        .select(epoch_to_date("game_start_ts").alias("game_date"), patch_of("game_version").alias("patch"))
        .groupBy("game_date", "patch")
        .agg(F.count(F.lit(1)).alias("matches_count"))
    )
    day_total = F.sum("matches_count").over(Window.partitionBy("game_date"))
    return daily.withColumn("share", rate(F.col("matches_count"), day_total))


def role_distribution(batch: DataFrame) -> DataFrame:
    """Rows and share per team position; '' and NULL are separate groups."""
    counts = batch.groupBy("team_position").agg(F.count(F.lit(1)).alias("rows"))
    # The total is a window over the aggregated rows: one per position value.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("team_position", "rows", rate(F.col("rows"), total).alias("share"))


def approx_distinct_players_by_region(participants: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct players per region.

    The sketch is fixed-size per group, so its partial aggregates stay small
    however many players a region has.
    """
    return (
        participants.withColumn("region", region_label("match_id"))
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("participant_rows"),
            F.approx_count_distinct("puuid", rsd).cast("double").alias("approx_players"),
        )
    )


def _quantiles(df: DataFrame, key: str, value: str, qs: list[float], names: list[str], accuracy: int) -> DataFrame:
    pcts = F.percentile_approx(value, qs, accuracy)
    agg = (
        df.where(F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), pcts.alias("_q"))
    )
    return agg.select(
        key, "n", *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(names)]
    )


def approx_duration_quantiles_by_mode(matches: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of match duration per game mode.

    ``percentile_approx`` keeps a bounded summary per group, with rank error
    about 1/accuracy of the group size.
    """
    return _quantiles(matches, "game_mode", "game_duration", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], accuracy)


def approx_damage_quantiles_by_champion(participants: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of damage to champions per champion."""
    return _quantiles(
        participants,
        "champion",
        "total_damage_to_champions",
        [0.25, 0.5, 0.75],
        ["p25", "p50", "p75"],
        accuracy,
    )


def player_champion_pool(participants: DataFrame) -> DataFrame:
    """Each player's champions with games, wins and rank within the pool.

    The window runs over the aggregated (player, champion) rows, so a
    player's partition holds at most one row per champion.
    """
    pool = (
        participants.where(F.col("puuid").isNotNull())
        .groupBy("puuid", "champion")
        .agg(F.count(F.lit(1)).alias("games"), wins().alias("wins"))
        .withColumn("win_rate", rate(F.col("wins"), F.col("games")))
    )
    w = Window.partitionBy("puuid").orderBy(F.desc("games"), F.asc_nulls_last("champion"))
    return pool.withColumn("pool_rank", F.row_number().over(w))


def metric_win_correlation(participants: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Pearson correlation of each metric with winning, in one pass.

    NULL when fewer than two rows pair the metric with a known result, or
    when either side is constant.
    """
    metrics = metrics or METRICS
    y = F.col("win").cast("double")
    aggs = []
    for i, m in enumerate(metrics):
        both = F.col(m).isNotNull() & F.col("win").isNotNull()
        x = F.when(both, F.col(m).cast("double"))
        yy = F.when(both, y)
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.corr(x, yy).alias(f"c{i}"),
            F.var_pop(x).alias(f"vx{i}"),
            F.var_pop(yy).alias(f"vy{i}"),
        ]
    one = participants.agg(*aggs)
    rows = [
        F.struct(
            F.lit(m).alias("metric"),
            F.col(f"n{i}").alias("n"),
            F.when(
                (F.col(f"n{i}") >= 2) & (F.col(f"vx{i}") > 0) & (F.col(f"vy{i}") > 0),
                F.col(f"c{i}"),
            ).alias("correlation"),
        )
        for i, m in enumerate(metrics)
    ]
    return one.select(F.inline(F.array(*rows)))


def match_starts(matches: DataFrame) -> DataFrame:
    """Earliest start (epoch seconds, double) per match id; matches without one drop."""
    return (
        matches.where(F.col("game_start_ts").isNotNull() & F.col("match_id").isNotNull())
        .groupBy("match_id")
        .agg(F.min(epoch_seconds("game_start_ts")).alias("start_s"))
    )


def daily_active_players(participants: DataFrame, matches: DataFrame) -> DataFrame:
    """Distinct players and participant rows per UTC day of the match start."""
    starts = match_starts(matches)
    rows = participants.where(F.col("puuid").isNotNull()).select("match_id", "puuid")
    joined = join_per_key(rows, starts, ["match_id"])
    day = F.date_from_unix_date(F.floor(F.col("start_s") / 86400).cast("int"))
    return joined.groupBy(day.alias("game_date")).agg(
        F.count_distinct("puuid").alias("active_players"),
        F.count(F.lit(1)).alias("participant_rows"),
    )


__all__ = [
    "approx_damage_quantiles_by_champion",
    "approx_distinct_players_by_region",
    "approx_duration_quantiles_by_mode",
    "champion_stats_by_region",
    "champion_stats_rollup",
    "champion_win_rate_by_patch",
    "daily_active_players",
    "match_starts",
    "metric_win_correlation",
    "player_champion_pool",
    "role_distribution",
    "version_adoption_by_day",
]


def champion_pick_rate_by_patch(participants: DataFrame, matches: DataFrame) -> DataFrame:
    """Share of each patch's matches in which each champion was picked.

    ``picks`` = distinct matches of the patch with the champion on any
    team, ``matches`` = distinct matches of the patch with participant rows;
    a match listed under two versions counts in both patches. The patch
    totals hold one row per patch and are joined back on it.
    """
    per_match = matches.select("match_id", patch_of("game_version").alias("patch")).distinct()
    rows = participants.select("match_id", "champion").where(F.col("champion").isNotNull()).distinct()
    picked = rows.join(per_match, "match_id", "inner")
    picks = picked.groupBy("patch", "champion").agg(F.count(F.lit(1)).alias("picks"))
    totals = (
        participants.select("match_id").distinct().join(per_match, "match_id", "inner")
        .groupBy(F.col("patch").alias("_tp")).agg(F.count(F.lit(1)).alias("matches"))
    )
    return picks.join(totals, F.col("patch").eqNullSafe(F.col("_tp"))).select(
        "patch", "champion", "picks", "matches", rate(F.col("picks"), F.col("matches")).alias("pick_rate")
    )


def player_role_stats(batch: DataFrame) -> DataFrame:
    """Games, wins and win rate of each player in each team position of an export batch."""
    return (
        batch.where(F.col("puuid").isNotNull())
        .groupBy("puuid", "team_position")
        .agg(F.count(F.lit(1)).alias("games"), wins().alias("wins"))
        .withColumn("win_rate", rate(F.col("wins"), F.col("games")))
    )
