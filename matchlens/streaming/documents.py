"""Streaming ingest of landed match documents.

One Structured Streaming query reads newly landed match pages and appends
to a single log, partitioned by ``kind``:

- ``doc``: one header row per usable document (match id, landing id and
  time, start timestamp),
- ``row``: the document's participant rows (the flattening rule),
- ``quarantine``: status-200 landings that are not usable documents, with
  the reason and the raw body.

The log is a file sink: with its checkpoint, every micro-batch is written
exactly once, so a restarted stream neither loses nor repeats rows. The
current view (each match's newest document wins, earlier documents of the
match are withdrawn) is derived from the log when read: an append-only log
never rewrites earlier output, however often a match is landed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.documents import (
    complete_prefix_length,
    is_usable,
    participant_value,
    reject_reason,
    with_document,
)
from ..schemas import PARTICIPANT_FIELDS, PARTICIPANTS
from ..sources.store import is_file

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("routing_region", T.StringType()),
        T.StructField("match_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

LOG_COLUMNS = (
    ["kind", "fetch_id", "fetched_at", "pos", "game_start_ts", "reason", "body"]
    + PARTICIPANTS.names
)


def source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder, or a glob naming one file."""
    if is_file(spark, path):
        folder, _, name = path.rpartition("/")
        return f"{folder}/{name[:-1]}[{name[-1]}]"
    return path


LOG_TYPES: dict[str, T.DataType] = {
    "kind": T.StringType(),
    "fetch_id": T.LongType(),
    "fetched_at": T.TimestampType(),
    "pos": T.IntegerType(),
    "game_start_ts": T.LongType(),
    "reason": T.StringType(),
    "body": T.StringType(),
    **{f.name: f.dataType for f in PARTICIPANTS},
}


def _entry(**values) -> F.Column:
    """A log entry struct with every log column, absent ones NULL, in log order."""
    return F.struct(
        *[
            (values[n] if n in values else F.lit(None)).cast(LOG_TYPES[n]).alias(n)
            for n in LOG_COLUMNS
        ]
    )


def log_rows(pages: DataFrame) -> DataFrame:
    """Log rows for a set of landed pages; the same function serves batch and stream.

    Each status-200 page is parsed once and gives one array of entries (its
    header or its quarantine entry, then its participant rows), which is
    exploded: no filter on parsed fields, so the parse is never repeated.
    """
    ok = with_document(pages.where(F.col("status") == 200).select("fetch_id", "match_id", "fetched_at", "body"))
    usable = is_usable()
    parts = F.col("doc.info.participants")
    doc_id = F.col("doc.metadata.matchId")
    common = {"fetch_id": F.col("fetch_id"), "fetched_at": F.col("fetched_at")}
    head = F.when(
        usable,
        _entry(kind=F.lit("doc"), match_id=doc_id, game_start_ts=F.col("doc.info.gameStartTimestamp"), **common),
    ).otherwise(
        _entry(
            kind=F.lit("quarantine"),
            match_id=F.col("match_id"),
            reason=F.coalesce(reject_reason(), F.lit("unparsable")),
            body=F.col("body"),
            **common,
        )
    )
    prefix = F.slice(parts, 1, complete_prefix_length(parts))

    def row(e, i):
        values = {name: participant_value(e, key, dtype) for key, name, dtype in PARTICIPANT_FIELDS}
        return _entry(kind=F.lit("row"), pos=i, **{**values, "match_id": doc_id}, **common)

    heads = F.array(head)
    rows = F.coalesce(F.transform(F.when(usable, prefix), row), F.slice(heads, 1, 0))
    return ok.select(F.explode(F.concat(heads, rows)).alias("x")).select("x.*")


def run_document_stream(
    spark: SparkSession,
    landing: str,
    log_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 100,
    available_now: bool = True,
):
    """Start (or resume) the ingest stream from ``landing`` into ``log_dir``.

    With ``available_now`` the stream processes everything landed so far
    in micro-batches of ``files_per_batch`` files, then stops; otherwise it
    keeps running. The returned query is already finished in the first case.
    """
    stream = (
        spark.readStream.schema(LANDED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_path(spark, landing))
    )
    writer = (
        log_rows(stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("kind")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start(log_dir)
    if available_now:
        query.awaitTermination()
    return query


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The committed log; files of unfinished micro-batches are not listed."""
    return spark.read.schema(T.StructType([T.StructField(n, LOG_TYPES[n]) for n in LOG_COLUMNS])).parquet(log_dir)


def latest_documents(log: DataFrame) -> DataFrame:
    """``(match_id, fetch_id, game_start_ts)`` of each match's newest usable document."""
    docs = log.where(F.col("kind") == "doc").select("match_id", "fetch_id", "fetched_at", "game_start_ts")
    return (
        docs.groupBy("match_id")
        .agg(F.max_by(F.struct("fetch_id", "game_start_ts"), F.struct("fetched_at", "fetch_id")).alias("d"))
        .select("match_id", "d.fetch_id", "d.game_start_ts")
    )


def current_participants(log: DataFrame) -> DataFrame:
    """Participant rows of each match's newest usable document, each landing once."""
    rows = log.where(F.col("kind") == "row")
    latest = latest_documents(log).select("match_id", "fetch_id")
    return (
        rows.join(latest, ["match_id", "fetch_id"], "left_semi")
        .dropDuplicates(["fetch_id", "pos"])
        .select(*PARTICIPANTS.names)
    )


def quarantined(log: DataFrame) -> DataFrame:
    return log.where(F.col("kind") == "quarantine").select("fetch_id", "match_id", "fetched_at", "reason", "body")
