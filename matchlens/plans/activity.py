"""How active players are and stay: daily summaries, retention, and ratings that move once a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.relational import join_per_key, number_values
from ..sources.store import scratch_dir
from .breakdowns import match_starts

WEEK_SECONDS = 7 * 86_400
RANGES = (1, 7, 28)
#: Days of results that are rated by one job.
DAYS_AT_ONCE = 4


def _on_day(start: str = "start_s") -> F.Column:
    return F.date_from_unix_date(F.floor(F.col(start) / 86_400).cast("int"))


def daily_player_summaries(participants: DataFrame, matches: DataFrame) -> DataFrame:
    """One small row for each UTC day: rows, a sketch of the players, and one of the damage values.

    Sketches of several days merge into that of all of them, so any range can
    be answered without the rows.
    """
    rows = participants.where(F.col("puuid").isNotNull()).select("match_id", "puuid", "total_damage_to_champions")
    dated = join_per_key(rows, match_starts(matches), ["match_id"]).withColumn("game_date", _on_day())
    return dated.groupBy("game_date").agg(
        F.count(F.lit(1)).alias("participant_rows"),
        F.hll_sketch_agg("puuid", 14).alias("players"),
        F.expr("kll_sketch_agg_bigint(total_damage_to_champions, 1000)").alias("damage"),
    )


def activity_by_range(summaries: DataFrame, ranges: tuple[int, ...] = RANGES) -> DataFrame:
    """Players and damage over the days up to each date, from daily summaries alone.

    Player counts are within 5 % and damage ranks within 2 % of exact ones.
    """
    dates = summaries.select("game_date")
    spans = F.explode(F.array(*map(F.lit, ranges))).alias("days")
    reached = summaries.select(spans, *summaries.columns).withColumn(
        "game_date", F.explode(F.sequence("game_date", F.date_add("game_date", F.col("days") - 1)))
    )
    merged = reached.join(dates, "game_date", "left_semi").groupBy("game_date", "days").agg(
        F.sum("participant_rows").alias("participant_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("players")).alias("active_players"),
        F.expr("kll_merge_agg_bigint(damage)").alias("damage"),
    )
    known = F.expr("kll_sketch_get_n_bigint(damage)") > 0
    quantile = "kll_sketch_get_quantile_bigint(damage, {}D)"
    return merged.select(
        "game_date", "days", "participant_rows", "active_players",
        *(F.when(known, F.expr(quantile.format(q))).alias(f"damage_p{q * 100:.0f}") for q in (0.5, 0.9)),
    )


def player_retention_curve(participants: DataFrame, matches: DataFrame, lost_after_days: int = 28) -> DataFrame:
    """Share of players still active ``week`` weeks after their first game (Kaplan-Meier).

    A player whose last game is more than ``lost_after_days`` before the latest
    one counts as lost. All others may return, and count as long as they have
    been seen.
    """
    pairs = participants.where(F.col("puuid").isNotNull()).select("match_id", "puuid")
    games = join_per_key(pairs, match_starts(matches), ["match_id"])
    lives = games.groupBy("puuid").agg(F.min("start_s").alias("first_s"), F.max("start_s").alias("last_s"))
    # The latest start is counted from the players' last ones: a row for each last second and week.
    ends = lives.groupBy(F.floor((F.col("last_s") - F.col("first_s")) / WEEK_SECONDS).cast("int").alias("week"), "last_s").agg(
        F.count(F.lit(1)).alias("n")
    )
    latest = ends.agg(F.max("last_s").alias("latest_s"))
    is_lost = F.col("latest_s") - F.col("last_s") > lost_after_days * 86_400
    weeks = ends.join(F.broadcast(latest)).groupBy("week").agg(
        F.sum("n").alias("players"), F.sum(F.when(is_lost, F.col("n")).otherwise(0)).alias("lost")
    )
    later = Window.orderBy(F.desc("week")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    curve = weeks.withColumn("at_risk", F.sum("players").over(later))
    return curve.select(
        "week", "at_risk", "lost", (F.col("players") - F.col("lost")).alias("undecided"),
        F.product(1 - F.col("lost") / F.col("at_risk")).over(earlier).alias("retention"),
    )


def rated_results(participants: DataFrame, matches: DataFrame) -> DataFrame:
    """Rows ``match_id, puuid, win, start_s`` of matches with winners and losers, none of them on both sides."""
    rows = participants.where("puuid is not null and win is not null").select("match_id", "puuid", "win").distinct()
    sides = rows.groupBy("match_id", "puuid").agg(F.max("win").alias("win"), (F.count(F.lit(1)) > 1).alias("both"))
    rated = sides.groupBy("match_id").agg(F.max("both").alias("both"), F.max("win").alias("won"), F.min("win").alias("lost")).where("won and not lost and not both")
    starts = match_starts(matches).join(rated.select("match_id"), "match_id", "left_semi")
    return join_per_key(sides.select("match_id", "puuid", "win"), starts, ["match_id"])


def player_elo_by_period(participants: DataFrame, matches: DataFrame, start: float = 1500.0, step: float = 32.0) -> DataFrame:
    """Player ratings that move once per UTC day, by all of that day's results together.

    A day's ratings depend on those of the days before. Each job rates a few
    days, in as many rounds: a round takes the gains from all matches of these
    days and adds them up per player. The first day is right after one round,
    and each later one after one more. A row is thus read for a few rounds
    only, however many days there are. Players and matches go by number until
    the end, as every round shuffles them.
    """
    spark = participants.sparkSession
    base = scratch_dir(spark, "ratings")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.schema(df.schema).parquet(f"{base}/{name}")

    rows, players = number_values(participants.select("match_id", "puuid", "win"), "puuid")
    results, _ = number_values(rated_results(rows, matches), "match_id")
    day = F.floor(F.col("start_s") / 86_400).cast("int").alias("day")
    results = kept(results.select("match_id", "puuid", "win", day).repartitionByRange("day", "match_id"), "results")
    days = sorted(r["day"] for r in results.select("day").distinct().collect())
    match = Window.partitionBy("match_id")  # as many rows as a match has players
    earlier = Window.partitionBy("puuid").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    ahead = F.avg(F.when(F.col("win"), F.col("rating"))).over(match) - F.avg(F.when(~F.col("win"), F.col("rating"))).over(match)
    gain = step * (1 - 1 / (1 + F.pow(F.lit(10.0), -ahead / 400)))
    ratings = spark.createDataFrame([], "puuid long, rating double, games long")
    for at in range(0, len(days), DAYS_AT_ONCE):
        block = days[at : at + DAYS_AT_ONCE]
        rated = join_per_key(results.where(F.col("day").between(block[0], block[-1])), ratings.drop("games"), ["puuid"], "left")
        rated = rated.withColumn("before", F.coalesce("rating", F.lit(start))).withColumn("rating", F.col("before"))
        for number in range(len(block)):
            if number:
                rated = rated.withColumn("rating", F.col("before") + F.coalesce(F.sum("gain").over(earlier), F.lit(0.0)))
            rated = rated.withColumn("gain", gain).withColumn("gain", F.when(F.col("win"), F.col("gain")).otherwise(-F.col("gain")))
        moved = rated.groupBy("puuid").agg(F.sum("gain").alias("rating"), F.count(F.lit(1)).alias("games"))
        both = ratings.withColumn("rating", F.col("rating") - start).unionByName(moved)
        ratings = kept(both.groupBy("puuid").agg((start + F.sum("rating")).alias("rating"), F.sum("games").alias("games")), f"day-{block[-1]}")
    return ratings.withColumnRenamed("puuid", "number").join(players, "number").select("puuid", "rating", "games")
