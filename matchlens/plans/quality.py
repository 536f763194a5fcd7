"""Data-quality audits and profiles of the stored and landed tables.

Keys are never enforced on write, so these reports say how far the tables
are from their logical keys: duplicate keys, orphan rows, roster
sizes, null shares, landing health and schema drift before a merge.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import composite_key, epoch_to_timestamp, rate
from ..operators.documents import is_usable, with_document
from ..operators.relational import count_per_key, order_desc_then_key, require_positive_int, top_k
from ..sources.tables import landed_once


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_key_audit(
    players: DataFrame, matches: DataFrame, participants: DataFrame, games: DataFrame | None = None
) -> DataFrame:
    """Rows, distinct non-NULL keys and their difference per stored table.

    ``games`` are the participant rows counted per player and match. Each has a
    key of its own, except that ids which contain the separator can give equal
    keys; only those keys are compared again.
    """

    def audit(name: str, df: DataFrame, rows, keys) -> DataFrame:
        return df.agg(rows.alias("rows_count"), keys.alias("unique_key_count")).select(
            F.lit(name).alias("table_name"),
            "rows_count",
            "unique_key_count",
            (F.col("rows_count") - F.col("unique_key_count")).alias("duplicate_key_count"),
        )

    games = count_per_key(participants, "puuid", "match_id") if games is None else games
    key = composite_key("match_id", "puuid")
    unclear = F.col("match_id").contains("|") | F.col("puuid").contains("|")
    every = F.count(F.lit(1))
    return _union_all(
        [
            audit("players", players, every, F.count_distinct("puuid")),
            audit("matches", matches, every, F.count_distinct("match_id")),
            audit(
                "participants",
                games,
                F.coalesce(F.sum("rows"), F.lit(0)),
                F.count(F.when(~unclear, key)) + F.count_distinct(F.when(unclear, key)),
            ),
        ]
    )


def orphan_audit(
    participants: DataFrame, matches: DataFrame, players: DataFrame, games: DataFrame | None = None
) -> DataFrame:
    """Participant rows whose match, or player, is absent from its dimension.

    Participant rows are first counted per key, which collapses a heavily
    repeated key before any shuffle; the distinct keys are anti-joined with
    the dimension's keys and their row counts summed. A NULL key finds no
    partner and so counts as an orphan. Each check always yields its row.
    ``games``, the participant rows already counted per player and match,
    saves counting all of them again for the players.
    """
    each = participants.select("match_id", "puuid", F.lit(1).alias("rows"))

    def orphans(rows: DataFrame, key: str, dim: DataFrame, name: str) -> DataFrame:
        per_key = rows.groupBy(key).agg(F.sum("rows").alias("_rows"))
        missing = per_key.join(dim.select(key), key, "left_anti")
        return missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("problem_rows")).select(
            F.lit(name).alias("check_name"), "problem_rows"
        )

    return _union_all(
        [
            orphans(each, "match_id", matches, "participants_without_match"),
            orphans(each if games is None else games, "puuid", players, "participants_without_player"),
        ]
    )


def participants_per_match(participants: DataFrame) -> DataFrame:
    """How many matches have each roster size (rows per match id), ascending."""
    sizes = participants.groupBy("match_id").agg(F.count(F.lit(1)).alias("participants_count"))
    return (
        sizes.groupBy("participants_count")
        .agg(F.count(F.lit(1)).alias("matches_count"))
        .orderBy("participants_count")
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, every row included."""
    return _union_all(
        [
            df.agg(F.count(F.lit(1)).alias("rows_count")).select(
                F.lit(name).alias("table_name"), "rows_count"
            )
            for name, df in tables.items()
        ]
    )


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, column count and comma-joined column names of each table."""
    return _union_all(
        [
            df.agg(F.count(F.lit(1)).alias("rows_count")).select(
                F.lit(name).alias("table_name"),
                "rows_count",
                F.lit(len(df.columns)).cast("int").alias("columns_count"),
                F.lit(",".join(df.columns)).alias("column_names"),
            )
            for name, df in tables.items()
        ]
    )


def value_counts(df: DataFrame, column: str, k: int | None = None) -> DataFrame:
    """Frequency of each non-NULL value of ``column``, most frequent first."""
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(*order_desc_then_key("cnt", "value"))
    )
    return counts.limit(k) if k is not None else counts


def fetch_status_summary(pages: dict[str, DataFrame]) -> DataFrame:
    """Responses, bodies and attempts per landed table and HTTP status.

    A row landed twice counts once; ``total_attempts`` is NULL for tables
    without an attempts column.
    """
    frames = []
    for name, df in pages.items():
        attempts = F.col("attempts") if "attempts" in df.columns else F.lit(None).cast("bigint")
        # Only whether a body is present travels through the de-duplication.
        once = landed_once(
            df.select("fetch_id", "status", F.col("body").isNotNull().alias("has_body"), attempts.alias("attempts"))
        )
        frames.append(
            once.groupBy("status").agg(
                F.count(F.lit(1)).alias("responses"),
                F.count_if("has_body").alias("with_body"),
                F.sum("attempts").cast("bigint").alias("total_attempts"),
            ).select(F.lit(name).alias("source"), "status", "responses", "with_body", "total_attempts")
        )
    return _union_all(frames)


def schema_drift_report(spark: SparkSession, target: T.StructType, batch: T.StructType) -> DataFrame:
    """Column presence and Spark SQL types of a target table and an incoming batch."""
    t = {f.name: f.dataType.simpleString().lower() for f in target}
    b = {f.name: f.dataType.simpleString().lower() for f in batch}
    names = list(t) + [n for n in b if n not in t]
    rows = [(n, n in t, n in b, t.get(n), b.get(n)) for n in names]
    schema = "column_name string, in_target boolean, in_batch boolean, target_type string, batch_type string"
    return spark.createDataFrame(rows, schema)


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count and share of every column, one scan per table."""
    frames = []
    for name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)],
        )
        pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(df.columns))
        long = counts.selectExpr(
            "_rows AS rows", f"stack({len(df.columns)}, {pairs}) AS (column_name, null_count)"
        )
        frames.append(
            long.select(
                F.lit(name).alias("table_name"),
                "column_name",
                "rows",
                F.col("null_count").cast("bigint").alias("null_count"),
                rate(F.col("null_count"), F.col("rows")).alias("null_share"),
            )
        )
    return _union_all(frames)


def late_document_report(match_pages: DataFrame, late_after_seconds: int = 86400) -> DataFrame:
    """How long after each game ended its document was landed.

    One row per landed usable document with a start and a duration;
    ``is_late`` flags arrivals more than ``late_after_seconds`` after the end.
    """
    # Copies of a landing share fetch_id and body, so they are dropped after
    # parsing, on the narrow result, instead of shuffling whole bodies.
    docs = with_document(
        match_pages.where(F.col("status") == 200).select("fetch_id", "fetched_at", "body")
    )
    start = F.col("doc.info.gameStartTimestamp")
    duration = F.col("doc.info.gameDuration")
    keep = is_usable() & start.isNotNull() & duration.isNotNull()
    game_end = F.timestamp_micros(F.unix_micros(epoch_to_timestamp(start)) + duration * 1_000_000)
    # The condition nulls the row instead of filtering, so the filter after
    # the de-duplication cannot be pushed below the parse.
    row = F.when(
        keep,
        F.struct(
            F.col("doc.metadata.matchId").alias("match_id"),
            game_end.alias("game_end"),
            F.col("fetched_at").alias("fetched_at"),
        ),
    )
    out = (
        landed_once(docs.select("fetch_id", row.alias("r")))
        .where(F.col("r").isNotNull())
        .select("fetch_id", "r.*")
    )
    lateness = F.floor(
        (F.unix_micros("fetched_at") - F.unix_micros("game_end")) / 1_000_000
    ).cast("bigint")
    return out.withColumn("lateness_seconds", lateness).withColumn(
        "is_late", F.col("lateness_seconds") > late_after_seconds
    )


def table_preview(table: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` rows, ordered by every column from left to right, NULL last."""
    require_positive_int("n", n)
    return top_k(table, [F.asc_nulls_last(c) for c in table.columns], n)
