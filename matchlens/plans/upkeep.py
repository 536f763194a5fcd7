"""Keeping the stored tables right: what to fetch next, how far they are from the documents, and their repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.documents import complete_prefix_length, is_usable, participant_value, string_array, with_document
from ..operators.relational import join_per_key
from ..schemas import PARTICIPANT_FIELDS, PARTICIPANTS
from ..sources.store import publish
from . import ingest
from .documents import latest_documents, ok_rows

DETAIL_KEYS = ["match_id", "puuid", "champion"]


def plan_next_match_fetches(history_pages: DataFrame, match_pages: DataFrame) -> DataFrame:
    """Matches that are listed or were asked for and have no usable document yet.

    ``listed_by`` counts the players whose histories list the match,
    ``attempts`` the requests so far, and ``last_status`` is the answer to the
    latest one.
    """
    listed = (
        ok_rows(history_pages)
        .select("puuid", F.explode(string_array()).alias("match_id"))
        .groupBy("match_id")
        .agg(F.count_distinct("puuid").alias("listed_by"))
    )
    read = with_document(match_pages.select("match_id", "fetch_id", "fetched_at", "status", "attempts", "body")).select(
        "match_id", "fetch_id", "fetched_at", "status", "attempts",
        F.coalesce((F.col("status") == 200) & is_usable(), F.lit(False)).alias("usable"),
    )
    asked = (
        read.groupBy("match_id", "fetch_id")
        .agg(*(F.max(c).alias(c) for c in ("fetched_at", "status", "attempts", "usable")))
        .groupBy("match_id")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.max_by("status", F.struct("fetched_at", "fetch_id")).alias("last_status"),
            F.max("usable").alias("usable"),
        )
    )
    return listed.join(asked, "match_id", "full").where("not coalesce(usable, false)").select(
        "match_id",
        F.coalesce("listed_by", F.lit(0)).alias("listed_by"),
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.col("last_status").cast("int").alias("last_status"),
    )


def documented_participants(match_pages: DataFrame) -> DataFrame:
    """Participant rows of each match's latest usable document."""
    parts = F.col("doc.info.participants")
    fields = [(key, name, dtype) for key, name, dtype in PARTICIPANT_FIELDS if name != "match_id"]

    def player(e):
        return F.struct(*[participant_value(e, key, dtype).alias(name) for key, name, dtype in fields])

    rows = latest_documents(match_pages, players=F.transform(F.slice(parts, 1, complete_prefix_length(parts)), player))
    return rows.select("match_id", F.inline("players")).select(*PARTICIPANTS.names)


def reconcile_stored_participants(participants: DataFrame, match_pages: DataFrame) -> DataFrame:
    """Distinct rows of each match in the stored table, in the documents, and in both.

    Both sides are stacked and grouped by the whole row, where nulls are
    equal; rows that repeat are merged before they are shuffled.
    """
    names = PARTICIPANTS.names
    sides = participants.select(*names, F.lit(1).alias("stored"), F.lit(0).alias("landed")).unionByName(
        documented_participants(match_pages).withColumns({"stored": F.lit(0), "landed": F.lit(1)})
    )
    rows = sides.groupBy(*names).agg(F.max("stored").alias("stored"), F.max("landed").alias("landed"))
    counts = rows.groupBy("match_id").agg(
        F.sum("stored").alias("stored_rows"),
        F.sum("landed").alias("landed_rows"),
        F.sum(F.col("stored") * F.col("landed")).alias("common_rows"),
    )
    outcome = (
        F.when(F.col("landed_rows") == 0, "stored only")
        .when(F.col("stored_rows") == 0, "landed only")
        .when((F.col("stored_rows") == F.col("common_rows")) & (F.col("landed_rows") == F.col("common_rows")), "same")
        .otherwise("different")
    )
    return counts.withColumn("outcome", outcome)


def repaired_tables(players: DataFrame, matches: DataFrame, participants: DataFrame) -> dict[str, DataFrame]:
    """The three tables without what the quality audits find, and the participant rows set aside.

    Rows equal in every column are kept once. Participant rows whose match is
    unknown or that have no player go to ``quarantine``, and players that only
    the other rows name are added.
    """
    known = matches.select("match_id").distinct().withColumn("known", F.lit(True))
    marked = join_per_key(participants.distinct(), known, ["match_id"], "left").withColumn(
        "known", F.coalesce("known", F.lit(False)) & F.col("puuid").isNotNull()
    )
    kept = marked.where("known").select(*participants.columns)
    missing = kept.select("puuid").distinct().join(players, "puuid", "left_anti")
    return {
        "participants": kept,
        "players": players.distinct().unionByName(missing, allowMissingColumns=True),
        "matches": matches.distinct(),
        "quarantine": marked.where("not known").select(*participants.columns),
    }


def repair_stored_tables(spark: SparkSession, players: DataFrame, matches: DataFrame, participants: DataFrame, database: str, folder: str) -> dict[str, DataFrame]:
    """Write and publish the repaired tables and the quarantined rows."""
    return publish(spark, database, repaired_tables(players, matches, participants), folder)


def participant_details(match_pages: DataFrame, batch: DataFrame) -> DataFrame:
    """Team, position and farm for each match, player and champion, from documents or else the export batch.

    A value on which the elements or rows of one source disagree is NULL.
    """
    def player(e):
        return F.struct(
            e.getItem("puuid").alias("puuid"),
            e.getItem("championName").alias("champion"),
            e.getItem("teamId").try_cast("bigint").alias("team_id"),
            e.getItem("teamPosition").alias("team_position"),
            e.getItem("totalMinionsKilled").try_cast("bigint").alias("minions_killed"),
        )

    landed = latest_documents(match_pages, players=F.transform("doc.info.participants", player))
    rows = landed.select("match_id", F.inline("players"), F.lit(True).alias("landed")).unionByName(
        batch.select(*DETAIL_KEYS, "team_id", "team_position", F.lit(False).alias("landed")), allowMissingColumns=True
    )

    def agreed(name: str, source) -> F.Column:
        value = F.when(source, F.col(name))
        return F.when(F.min(value) == F.max(value), F.min(value))

    has_document = F.max("landed")
    values = [
        F.when(has_document, agreed(name, F.col("landed"))).otherwise(agreed(name, ~F.col("landed"))).alias(name)
        for name in ("team_id", "team_position", "minions_killed")
    ]
    source = F.when(has_document, "document").otherwise("batch").alias("details_from")
    return rows.dropna(subset=DETAIL_KEYS).groupBy(*DETAIL_KEYS).agg(*values, source)


def backfill_participant_details(
    spark: SparkSession, participants: DataFrame, match_pages: DataFrame, batch: DataFrame, database: str, folder: str
) -> dict[str, DataFrame]:
    """Publish the participant table with its players' details, and how many rows each source filled."""
    filled = join_per_key(participants, participant_details(match_pages, batch), DETAIL_KEYS, "left")
    written = publish(spark, database, {"participants": filled}, folder)
    report = written["participants"].groupBy("details_from").agg(F.count(F.lit(1)).alias("participant_rows"))
    return written | publish(spark, database, {"backfill_report": report}, folder)


REGIONS = ("euw1", "na1", "jp1")


def refresh_regional_dataset(
    spark: SparkSession, pages: dict[str, DataFrame], stored: dict[str, DataFrame], database: str, folder: str, regions: tuple[str, ...] = REGIONS
) -> dict[str, DataFrame]:
    """Extract the matches of each region and merge them into the stored tables.

    ``pages`` has the landed ladder, history and match pages, ``stored`` the
    participants, matches and players. Rows equal in every column are kept
    once. The tables are published together with ``merge_report``: old, new
    and merged rows of each table and the repeats that went.
    """
    found: dict[str, list[DataFrame]] = {name: [] for name in stored}
    for region in regions:
        base = f"{folder}/{region}"
        ingest.run_ingest(
            spark, pages["ladder_pages"], pages["history_pages"], pages["match_pages"], base, ingest.IngestParams(region=region)
        )
        for name in stored:
            found[name].append(ingest.read_output(spark, base, name))
    merged, sizes = {}, []
    for name, old in stored.items():
        new = found[name][0]
        for more in found[name][1:]:
            new = new.unionByName(more)
        merged[name] = old.unionByName(new.select(*old.columns)).distinct()
        sizes.append((name, old.count(), new.count()))
    written = publish(spark, database, merged, f"{folder}/merged")
    rows = [(name, old, new, n := written[name].count(), old + new - n) for name, old, new in sizes]
    schema = "table_name string, old_rows bigint, new_rows bigint, merged_rows bigint, duplicates_removed bigint"
    report = publish(spark, database, {"merge_report": spark.createDataFrame(rows, schema).coalesce(1)}, folder)
    return written | report
