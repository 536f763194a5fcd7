"""Running match statistics over a stream of landed documents.

Each stream writes one narrow row for every usable document to an exactly-once
file sink: the match, the landing, and what the statistic needs of the
document. A statistic takes the newest row of each match when it is read, so
late, repeated and replaced documents need no state and rewrite no output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import epoch_seconds, kda, win_rate, wins
from ..operators.documents import complete_prefix_length, is_usable, participant_value, with_document
from ..schemas import PARTICIPANT_FIELDS
from .documents import LANDED_SCHEMA, source_path

CHAMPION_FIELDS = ("champion", "win", "kills", "deaths", "assists")
LANDING = "match_id string, fetched_at timestamp, fetch_id bigint"
CHAMPION_LOG = f"{LANDING}, players array<struct<champion: string, win: boolean, kills: bigint, deaths: bigint, assists: bigint>>"
HOUR_LOG = f"{LANDING}, window_start timestamp"


def document_values(pages: DataFrame, **values: Column) -> DataFrame:
    """Match, landing and ``values``, expressions over the parsed ``doc``, of every usable document."""
    ok = with_document(pages.where(F.col("status") == 200).select("fetch_id", "fetched_at", "body"))
    row = F.struct(
        F.col("doc.metadata.matchId").alias("match_id"),
        "fetched_at",
        "fetch_id",
        *[value.alias(name) for name, value in values.items()],
    )
    # A filter on the parsed document would be pushed below the parse and repeat it.
    return ok.select(F.inline(F.array_compact(F.array(F.when(is_usable(), row)))))


def _run(spark: SparkSession, landing: str, log_dir: str, checkpoint_dir: str, files_per_batch: int, **values: Column) -> None:
    """Log everything landed so far, then stop; a rerun goes on where this one ended."""
    stream = (
        spark.readStream.schema(LANDED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_path(spark, landing))
    )
    query = (
        document_values(stream, **values)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(log_dir)
    )
    query.awaitTermination()


def newest(log: DataFrame, value: str) -> DataFrame:
    """``value`` of each match's newest document; a missing landing time or id is the oldest."""
    # A struct keeps the newest document's value also where that is NULL.
    last = F.max_by(F.struct(value), F.struct("fetched_at", "fetch_id"))
    return log.groupBy("match_id").agg(last.alias("d")).select("match_id", f"d.{value}")


def run_champion_stream(spark: SparkSession, landing: str, log_dir: str, checkpoint_dir: str, files_per_batch: int = 100) -> None:
    """Log the champion, result and combat values of each document's complete participants."""
    parts = F.col("doc.info.participants")
    fields = {name: (key, dtype) for key, name, dtype in PARTICIPANT_FIELDS if name in CHAMPION_FIELDS}
    players = F.transform(
        F.slice(parts, 1, complete_prefix_length(parts)),
        lambda e: F.struct(*[participant_value(e, *fields[name]).alias(name) for name in CHAMPION_FIELDS]),
    )
    _run(spark, landing, log_dir, checkpoint_dir, files_per_batch, players=players)


def champion_stats(spark: SparkSession, log_dir: str) -> DataFrame:
    """Games, wins, win rate and KDA of each champion over all documents logged so far."""
    rows = newest(spark.read.schema(CHAMPION_LOG).parquet(log_dir), "players").select(F.inline("players"))
    return rows.groupBy("champion").agg(
        F.count(F.lit(1)).alias("games"), wins().alias("wins"), win_rate().alias("win_rate"), kda().alias("kda")
    )


def run_hour_stream(spark: SparkSession, landing: str, log_dir: str, checkpoint_dir: str, files_per_batch: int = 100) -> None:
    """Log the UTC hour in which each document's match starts."""
    hour = F.floor(epoch_seconds(F.col("doc.info.gameStartTimestamp")) / 3600) * 3600
    _run(spark, landing, log_dir, checkpoint_dir, files_per_batch, window_start=F.timestamp_seconds(hour.cast("bigint")))


def matches_per_hour(spark: SparkSession, log_dir: str) -> DataFrame:
    """Distinct matches per UTC start hour; matches without a start are left out."""
    starts = newest(spark.read.schema(HOUR_LOG).parquet(log_dir), "window_start")
    return starts.dropna(subset=["window_start"]).groupBy("window_start").agg(F.count(F.lit(1)).alias("matches"))
