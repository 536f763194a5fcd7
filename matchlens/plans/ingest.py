"""The extraction job: ladder -> top players -> histories -> documents -> tables.

Every input is a table of landed responses, so the job is a chain of joins
over them. The chosen documents (bounded by the job's parameters) are
landed first, once, and every later stage reads that copy. Its outputs (participants, matches, players, rejects, counts)
are each written to a folder of their own; Spark's marks of complete folders
are the job's recorded progress. A restarted job skips every complete output
and recomputes the rest from the same inputs, so after any stop the final
tables equal those of one uninterrupted run, and a half-written output is
never visible.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.documents import flatten, header, reject_reason, with_document
from ..operators.relational import require_positive_int
from ..sources.store import finished_output
from . import ladder

OUTPUTS = ("participants", "matches", "players", "rejects", "counts")

# Internal first stage: the chosen documents, at most
# players_count x matches_per_player rows, landed once for the later stages.
DOCUMENTS = "documents"


@dataclass(frozen=True)
class IngestParams:
    region: str = "euw1"
    queue: str = "RANKED_SOLO_5x5"
    players_count: int = 500
    matches_per_player: int = 10

    def __post_init__(self):
        require_positive_int("players_count", self.players_count)
        require_positive_int("matches_per_player", self.matches_per_player)


class IngestStopped(RuntimeError):
    """Raised when a run is told to stop after a given output (for restarts)."""


def selected_players(ladder_pages: DataFrame, p: IngestParams) -> DataFrame:
    return ladder.top_ladder_players(ladder_pages, p.region, p.queue, p.players_count).where(
        F.col("puuid").isNotNull()
    )


def chosen_documents(ladder_pages, history_pages, match_pages, p: IngestParams) -> DataFrame:
    """Each collected id occurrence with the body of its newest status-200 page."""
    ids = ladder.collect_matches(
        ladder_pages, history_pages, match_pages, p.region, p.queue, p.players_count, p.matches_per_player
    )
    pages = match_pages.where(F.col("status") == 200).select("fetch_id", "body")
    # Bodies that are not wanted go before the copies of the others are looked for.
    pages = pages.join(ids.select("fetch_id").distinct(), "fetch_id", "left_semi").dropDuplicates(["fetch_id"])
    return ids.join(pages, "fetch_id", "inner")


def participants_of(docs: DataFrame) -> DataFrame:
    return flatten(with_document(docs.select("body")))


def matches_of(docs: DataFrame) -> DataFrame:
    """First header row per match id; all occurrences of an id share one document."""
    parsed = with_document(docs.select("fetch_id", "body"))
    keep = F.col("doc.info").isNotNull() & F.col("doc.metadata.matchId").isNotNull()
    heads = parsed.select(F.when(keep, F.struct(*header())).alias("h"), "fetch_id")
    return (
        heads.groupBy(F.col("h.match_id").alias("_k"))
        .agg(F.min_by("h", "fetch_id").alias("h"))
        .where(F.col("_k").isNotNull())
        .select("h.*")
    )


def ingest_rejects(
    ladder_pages, history_pages, match_pages, p: IngestParams, chosen: DataFrame | None = None
) -> DataFrame:
    """What the job skipped: players without history, ids without a document, bad documents.

    ``chosen`` may pass the already selected documents to avoid selecting them again.
    """
    players = selected_players(ladder_pages, p)
    ok_hist = history_pages.where(F.col("status") == 200).select("puuid").distinct()
    no_history = players.join(ok_hist, "puuid", "left_anti").select(
        F.lit("history").alias("stage"), F.col("puuid").alias("item_key"), F.lit("no history").alias("reason")
    )
    ids = ladder.collect_match_ids(
        ladder_pages, history_pages, p.region, p.queue, p.players_count, p.matches_per_player
    )
    ok_pages = match_pages.where(F.col("status") == 200).select("match_id").distinct()
    no_document = ids.join(ok_pages, "match_id", "left_anti").select(
        F.lit("match").alias("stage"), F.col("match_id").alias("item_key"), F.lit("no document").alias("reason")
    )
    if chosen is None:
        chosen = chosen_documents(ladder_pages, history_pages, match_pages, p)
    docs = with_document(chosen.select("body"))
    bad = docs.select(
        F.lit("document").alias("stage"),
        F.coalesce(F.col("doc.metadata.matchId"), F.lit("Unknown")).alias("item_key"),
        reject_reason().alias("reason"),
    )
    bad = bad.where(F.col("reason").isNotNull())
    return no_history.unionByName(no_document).unionByName(bad).distinct()


def run_ingest(
    spark: SparkSession,
    ladder_pages: DataFrame,
    history_pages: DataFrame,
    match_pages: DataFrame,
    base: str,
    params: IngestParams | None = None,
    stop_after: str | None = None,
) -> dict[str, str]:
    """Run (or resume) the extraction job, writing its outputs under ``base``.

    Outputs already complete under ``base`` are kept and skipped. Returns
    the folder of each output. ``stop_after`` names an output after which
    the run stops with ``IngestStopped``.
    """
    p = params or IngestParams()
    written: dict[str, str] = {}

    def stage(name: str, build):
        folder = f"{base}/{name}"
        done = finished_output(spark, folder)
        if done is None:
            done = f"{folder}/{uuid.uuid4().hex}"
            build().write.parquet(done)
        written[name] = done
        if stop_after == name:
            raise IngestStopped(name)

    stage(DOCUMENTS, lambda: chosen_documents(ladder_pages, history_pages, match_pages, p))
    docs = spark.read.parquet(written[DOCUMENTS])
    stage("participants", lambda: participants_of(docs))
    participants = spark.read.parquet(written["participants"])
    stage("matches", lambda: matches_of(docs))
    stage("players", lambda: participants.select("puuid").distinct())
    stage("rejects", lambda: ingest_rejects(ladder_pages, history_pages, match_pages, p, docs))

    def counts() -> DataFrame:
        frames = [
            spark.read.parquet(written[n]).agg(F.count(F.lit(1)).alias("rows_count")).select(
                F.lit(n).alias("table_name"), "rows_count"
            )
            for n in ("participants", "matches", "players", "rejects")
        ]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    stage("counts", counts)
    return written


def read_output(spark: SparkSession, base: str, name: str) -> DataFrame:
    folder = finished_output(spark, f"{base}/{name}")
    if folder is None:
        raise FileNotFoundError(f"no complete {name} under {base}")
    return spark.read.parquet(folder)
