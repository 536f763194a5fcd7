"""The analytic statements of the match dashboard.

Every function takes DataFrames and returns a lazy DataFrame; the caller
runs the action. Aggregations are hash aggregates with map-side partial
aggregation, top-N cuts are bounded top-k (``TakeOrderedAndProject``)
rather than full sorts, and dimension joins are left to adaptive query
execution, since both dimensions grow with the fact table.

Reports on players take ``games``, the participant rows counted per player
and match (``player_games``). A refresh stores them once for all reports, so
that long player ids are shuffled once and not by every report.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import (
    avg2,
    bool_to_text,
    champion_measures,
    duration_minutes,
    epoch_to_date,
    epoch_to_timestamp,
    kda,
    region_label,
    region_order,
    ratio2,
    short_id,
    win_flag,
    win_rate,
)
from ..operators.relational import (
    count_per_key,
    join_per_key,
    order_desc_then_key,
    require_positive_int,
    stored,
    top_k,
)


def player_games(participants: DataFrame) -> DataFrame:
    """Participant rows per player and match, NULL included, each player's matches together."""
    return count_per_key(participants, "puuid", "match_id")


def overview(
    participants: DataFrame, players: DataFrame, matches: DataFrame, games: DataFrame | None = None
) -> DataFrame:
    """One headline row over participants left-joined to both dimensions.

    The result equals that of the plain left joins, where repeated dimension
    keys multiply participant rows and the mean duration is weighted by
    joined rows. Instead of materialising that product, each dimension is
    first reduced to one row per key (its multiplicity, and for matches the
    duration sum and count). Participant rows take the multiplicity of their
    player and are summed per match before they meet the matches. Only players
    stored more than once multiply rows; they are stored first, so that Spark
    knows their size and broadcasts them while they are few. Distinct values
    are counted apart, as counting several at once would copy every row for
    each of them.
    """
    known = players.where(F.col("puuid").isNotNull())
    copies = known.groupBy("puuid").agg(F.count(F.lit(1)).alias("_nu"))
    repeated = stored(copies.where(F.col("_nu") > 1), "repeated-players")
    m = matches.where(F.col("match_id").isNotNull()).groupBy("match_id").agg(
        F.count(F.lit(1)).alias("_nm"),
        F.sum("game_duration").alias("_dur_sum"),
        F.count("game_duration").alias("_dur_n"),
    )
    nu = F.coalesce(F.col("_nu"), F.lit(1))
    played = join_per_key(participants.select("match_id", "puuid", "win"), repeated, ["puuid"], "left").groupBy("match_id").agg(
        F.sum(nu).alias("_rows"), F.sum(nu * win_flag()).alias("_wins")
    )
    nm = F.coalesce(F.col("_nm"), F.lit(1))
    totals = played.join(m, "match_id", "left").agg(
        F.count("_nm").alias("matches_count"),
        F.coalesce(F.sum(F.col("_rows") * nm), F.lit(0)).cast("bigint").alias("participant_rows"),
        ratio2(F.sum(F.col("_rows") * F.col("_dur_sum")), 60 * F.sum(F.col("_rows") * F.col("_dur_n"))).alias("avg_match_duration_min"),
        ratio2(100 * F.sum(F.col("_wins") * nm), F.sum(F.col("_rows") * nm)).alias("avg_win_rate"),
    )
    seen = (participants if games is None else games).select("puuid").distinct()
    found = seen.join(known, "puuid", "left_semi").agg(F.count(F.lit(1)).alias("players_count"))
    champions = participants.agg(F.count_distinct("champion").alias("champions_count"))
    return totals.crossJoin(F.broadcast(found)).crossJoin(F.broadcast(champions)).select(
        "players_count", "matches_count", "participant_rows", "champions_count", "avg_match_duration_min", "avg_win_rate"
    )


def win_distribution(participants: DataFrame) -> DataFrame:
    """Participant rows per outcome as text; NULL is its own group."""
    return (
        participants.groupBy(bool_to_text("win").alias("win"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.desc_nulls_last("cnt"), F.desc_nulls_last("win"))
    )


def match_details(matches: DataFrame) -> DataFrame:
    """Every match row with its length in minutes and decoded start time."""
    return matches.select(
        "match_id",
        "game_mode",
        "game_version",
        "game_duration",
        "game_start_ts",
        duration_minutes("game_duration").alias("duration_min"),
        epoch_to_timestamp("game_start_ts").alias("game_start_time"),
    )


def duration_histogram(matches: DataFrame, bins: int = 40) -> DataFrame:
    """Counts of match length in minutes over ``bins`` equal bins.

    The global min and max are one small aggregate read first; the rows are
    then bucketed where they lie with those two numbers as constants, and
    only per-bin partial counts are shuffled.
    """
    bins = require_positive_int("bins", bins)
    x = matches.select(duration_minutes("game_duration").alias("x")).where(
        F.col("x").isNotNull()
    )
    lo, hi = x.agg(F.min("x"), F.max("x")).first()
    if lo is None:
        return x.sparkSession.createDataFrame([], "bin int, bin_start double, bin_end double, cnt bigint")
    width = (hi - lo) / bins
    bucket = (
        F.lit(0)
        if width == 0
        else F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1))
    ).cast("int")
    counted = x.groupBy(bucket.alias("bin")).agg(F.count(F.lit(1)).alias("cnt"))
    start = F.lit(lo) + F.col("bin") * F.lit(width)
    return counted.select(
        "bin",
        start.alias("bin_start"),
        (start + F.lit(width)).alias("bin_end"),
        "cnt",
    ).orderBy("bin")


def game_mode_counts(matches: DataFrame) -> DataFrame:
    """Match rows per game mode, most frequent first."""
    return (
        matches.groupBy("game_mode")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(*order_desc_then_key("cnt", "game_mode"))
    )


def top_game_versions(matches: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent full version strings, ties by version."""
    counts = matches.groupBy("game_version").agg(F.count(F.lit(1)).alias("cnt"))
    return top_k(counts, order_desc_then_key("cnt", "game_version"), n)


def matches_by_day(matches: DataFrame) -> DataFrame:
    """Match rows per UTC calendar day, ascending, NULL last."""
    return (
        matches.groupBy(epoch_to_date("game_start_ts").alias("game_date"))
        .agg(F.count(F.lit(1)).alias("matches_count"))
        .orderBy(F.asc_nulls_last("game_date"))
    )


def champion_aggregate(participants: DataFrame) -> DataFrame:
    """All champion measures, one row per champion (NULL included)."""
    return participants.groupBy("champion").agg(*champion_measures())


def champion_stats(participants: DataFrame, min_games: int = 10, top_n: int = 30) -> DataFrame:
    """Per-champion measures for champions with at least ``min_games`` rows, top ``top_n`` by games."""
    require_positive_int("min_games", min_games)
    require_positive_int("top_n", top_n)
    stats = champion_aggregate(participants).where(F.col("games") >= min_games)
    return top_k(stats, order_desc_then_key("games", "champion"), top_n)


def player_stats(
    participants: DataFrame, min_games: int = 5, top_n: int = 30, games: DataFrame | None = None
) -> DataFrame:
    """Per-player measures, top ``top_n`` by distinct games.

    ``games`` counts distinct matches, while sums and means use every row.
    The players are chosen first, so only their rows are summed.
    """
    require_positive_int("min_games", min_games)
    require_positive_int("top_n", top_n)
    games = player_games(participants) if games is None else games
    order = order_desc_then_key("games", "puuid")
    played = games.groupBy("puuid").agg(F.count("match_id").alias("games"))
    chosen = top_k(played.where(F.col("games") >= min_games), order, top_n)
    stats = join_per_key(participants, F.broadcast(chosen), ["puuid"]).groupBy("puuid", "games").agg(
        win_rate().alias("win_rate"),
        F.sum("kills").alias("kills"),
        F.sum("deaths").alias("deaths"),
        F.sum("assists").alias("assists"),
        kda().alias("kda"),
        avg2("gold_earned").alias("avg_gold"),
        avg2("total_damage_to_champions").alias("avg_damage"),
        avg2("vision_score").alias("avg_vision"),
    )
    return top_k(stats, order, top_n).withColumn("puuid_short", short_id("puuid"))


COMBAT_COLUMNS = [
    "champion",
    "games",
    "avg_kills",
    "avg_deaths",
    "avg_assists",
    "avg_damage",
    "avg_gold",
    "avg_vision",
]


def combat_stats(participants: DataFrame, min_games: int = 10, top_n: int = 30) -> DataFrame:
    """Champions with at least ``min_games`` rows, top ``top_n`` by rounded mean damage."""
    stats = champion_aggregate(participants)
    return top_k(
        stats.where(F.col("games") >= min_games),
        order_desc_then_key("avg_damage", "champion"),
        top_n,
    ).select(*COMBAT_COLUMNS)


def vision_ranking(combat: DataFrame) -> DataFrame:
    """The combat report's rows re-ranked by mean vision; no other champion enters."""
    return combat.orderBy(*order_desc_then_key("avg_vision", "champion"))


def region_summary(participants: DataFrame, matches: DataFrame, games: DataFrame | None = None) -> DataFrame:
    """Per-region participant and match summaries, aggregated first, then joined.

    A region present only in matches is dropped; one present only in
    participants takes its match count from participants and has a NULL
    duration. All sides are aggregated to a handful of regions before the
    joins, so the joins themselves are tiny and are broadcast.
    """
    p = (
        participants.select(region_label("match_id").alias("region"), "match_id", "champion", "win")
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("participant_rows"),
            F.count_distinct("match_id").alias("p_matches"),
            F.count_distinct("champion").alias("champions_count"),
            win_rate().alias("win_rate"),
        )
    )
    u = (
        (participants if games is None else games)
        .select(region_label("match_id").alias("region"), "puuid")
        .groupBy("region")
        .agg(F.count_distinct("puuid").alias("players_count"))
    )
    m = (
        matches.select(region_label("match_id").alias("region"), "match_id", "game_duration")
        .groupBy("region")
        .agg(
            F.count_distinct("match_id").alias("m_matches"),
            ratio2(F.sum("game_duration"), 60 * F.count("game_duration")).alias("avg_match_duration_min"),
        )
    )
    # At most one row per region label on each side: a bounded broadcast.
    joined = p.join(F.broadcast(u), "region", "left").join(F.broadcast(m), "region", "left")
    return joined.select(
        "region",
        F.coalesce("m_matches", "p_matches").alias("matches_count"),
        "participant_rows",
        "players_count",
        "champions_count",
        "win_rate",
        "avg_match_duration_min",
    ).orderBy(region_order("region"), F.asc_nulls_last("region"))


def metric_pairs(stats: DataFrame, label: str, x: str, y: str) -> DataFrame:
    """Point set ``(label, x, y, games)`` over an already computed report."""
    return stats.select(
        F.col(label).alias("label"),
        F.col(x).cast("double").alias("x"),
        F.col(y).cast("double").alias("y"),
        F.col("games"),
    )


def champion_damage_vs_win_rate(participants: DataFrame) -> DataFrame:
    return metric_pairs(champion_stats(participants), "champion", "avg_damage", "win_rate")


def player_kda_vs_win_rate(participants: DataFrame) -> DataFrame:
    return metric_pairs(player_stats(participants), "puuid", "kda", "win_rate")


def champion_gold_vs_damage(participants: DataFrame) -> DataFrame:
    return metric_pairs(combat_stats(participants), "champion", "avg_gold", "avg_damage")


__all__ = [
    "champion_aggregate",
    "champion_damage_vs_win_rate",
    "champion_gold_vs_damage",
    "champion_stats",
    "combat_stats",
    "duration_histogram",
    "game_mode_counts",
    "match_details",
    "matches_by_day",
    "metric_pairs",
    "overview",
    "player_games",
    "player_kda_vs_win_rate",
    "player_stats",
    "region_summary",
    "top_game_versions",
    "vision_ranking",
    "win_distribution",
]


def reports(
    participants: DataFrame, players: DataFrame, matches: DataFrame, games: DataFrame | None = None
) -> dict[str, DataFrame]:
    """The reports of one dashboard refresh that are made from the stored tables, by name."""
    return {
        "overview": overview(participants, players, matches, games),
        "win_distribution": win_distribution(participants),
        "match_details": match_details(matches),
        "duration_histogram": duration_histogram(matches),
        "game_mode_counts": game_mode_counts(matches),
        "top_game_versions": top_game_versions(matches),
        "matches_by_day": matches_by_day(matches),
        "champion_stats": champion_stats(participants),
        "player_stats": player_stats(participants, games=games),
        "combat_stats": combat_stats(participants),
        "region_summary": region_summary(participants, matches, games),
    }


def report_views(made: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The point sets and the ranking that show rows of other reports again."""
    return {
        "champion_damage_vs_win_rate": metric_pairs(made["champion_stats"], "champion", "avg_damage", "win_rate"),
        "player_kda_vs_win_rate": metric_pairs(made["player_stats"], "puuid", "kda", "win_rate"),
        "champion_gold_vs_damage": metric_pairs(made["combat_stats"], "champion", "avg_gold", "avg_damage"),
        "vision_ranking": vision_ranking(made["combat_stats"]),
    }


#: Reports whose rows a refresh delivers; the others are views of these.
RESULT_REPORTS = (
    "overview",
    "win_distribution",
    "match_details",
    "game_mode_counts",
    "top_game_versions",
    "matches_by_day",
    "champion_stats",
    "player_stats",
    "combat_stats",
    "duplicate_key_audit",
    "orphan_audit",
    "participants_per_match",
    "region_summary",
)


def write_reports(made: dict[str, DataFrame], folder: str, at_once: int = 8) -> dict[str, DataFrame]:
    """Write every report's rows as a table of its own under ``folder``; returns what reads back.

    Reports don't depend on each other, so several are written at a time.
    """
    def write(item: tuple[str, DataFrame]) -> tuple[str, DataFrame]:
        name, report = item
        report.write.parquet(f"{folder}/{name}")
        return name, report.sparkSession.read.schema(report.schema).parquet(f"{folder}/{name}")

    with ThreadPoolExecutor(at_once) as pool:
        return dict(pool.map(write, made.items()))


def _stacked(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def report_sizes(written: dict[str, DataFrame]) -> DataFrame:
    """``(statement, rows)`` of written reports."""
    return _stacked(
        [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("statement"), "rows") for n, df in written.items()]
    )


def report_values(written: dict[str, DataFrame], headline: str = "overview") -> DataFrame:
    """All rows of written reports in one table, a row for each value.

    ``item`` is the first column as text and ``measure`` names another one,
    whose value stands in ``number`` (timestamps as epoch seconds) or
    ``text``. The ``headline`` report has no item; all its columns are measures.
    """
    frames = []
    for name, df in written.items():
        fields = list(df.schema)[0 if name == headline else 1 :]
        item = F.lit(None) if name == headline else F.col(df.columns[0])
        values = []
        for f in fields:
            is_text = f.dataType.typeName() in ("string", "boolean", "date")
            number = F.lit(None) if is_text else F.col(f.name)
            text = F.col(f.name) if is_text else F.lit(None)
            values.append(
                F.struct(F.lit(f.name).alias("measure"), number.cast("double").alias("number"), text.cast("string").alias("text"))
            )
        rows = df.select(F.lit(name).alias("report"), item.cast("string").alias("item"), F.explode(F.array(*values)).alias("v"))
        frames.append(rows.select("report", "item", "v.*"))
    return _stacked(frames)


def metric_pairs_all(participants: DataFrame) -> DataFrame:
    """The three point sets of the dashboard in one table, named by ``pair``."""
    sets = {
        "damage_vs_win_rate": champion_damage_vs_win_rate(participants),
        "kda_vs_win_rate": player_kda_vs_win_rate(participants),
        "gold_vs_damage": champion_gold_vs_damage(participants),
    }
    return _stacked([df.select(F.lit(name).alias("pair"), "*") for name, df in sets.items()])
