"""Merging export batches and landed headers into the stored tables.

A merge stacks the stored rows and the new rows by column name, turns
nested cells into canonical JSON text so equal values compare equal, and
keeps each distinct row once. It is not an upsert: rows that share a key
but differ anywhere all stay. The result is written to a new folder, and the
table's catalog name points there only after the write succeeded, so the
table being read is never overwritten in place (Spark reads lazily, and
overwriting an input would destroy it mid-job).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.relational import conform, latest_per_key, union_by_name
from ..schemas import BATCH_EXTRA, MATCHES, PARTICIPANT_ALIASES, PARTICIPANTS
from ..sources.store import publish

NESTED = (T.StructType, T.MapType, T.ArrayType)


def canonical_json(c) -> F.Column:
    """Compact JSON text with object keys sorted at every depth.

    Null fields are written as ``null``, non-ASCII text is not escaped and a
    NULL cell stays NULL. Converting through a variant sorts the keys.
    """
    return F.to_json(F.to_variant_object(c))


def normalize_nested(df: DataFrame) -> DataFrame:
    """Turn every struct, map and array column into canonical JSON text."""
    return df.select(
        [
            canonical_json(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, NESTED)
            else F.col(f.name)
            for f in df.schema
        ]
    )


def conform_columns(batch: DataFrame) -> DataFrame:
    """Export column names mapped onto the participant schema, canonical order first."""
    renamed = conform(batch, PARTICIPANT_ALIASES)
    lead = [c for c in PARTICIPANTS.names if c in renamed.columns]
    rest = [c for c in BATCH_EXTRA.names if c in renamed.columns]
    other = [c for c in renamed.columns if c not in lead and c not in rest]
    return renamed.select(*lead, *rest, *other)


NESTED_TEXT = ("items", "perks")


def recanonicalize_text(df: DataFrame, columns=NESTED_TEXT) -> DataFrame:
    """Rewrite JSON text cells of ``columns`` in the canonical form.

    Text written by other tools (spaces after separators, keys in insertion
    order) is parsed and written again, so it compares equal to the same
    value converted from a nested column; text that is not JSON is kept.
    """
    out = df
    for c in columns:
        if c in df.columns and df.schema[c].dataType == T.StringType():
            out = out.withColumn(c, F.coalesce(F.to_json(F.try_parse_json(F.col(c))), F.col(c)))
    return out


def merged_participants(old: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored participants plus a batch, nested cells as JSON, whole-row distinct."""
    a = recanonicalize_text(normalize_nested(conform_columns(old)))
    b = recanonicalize_text(normalize_nested(conform_columns(batch)))
    stacked = union_by_name(a, b)
    order = [c for c in PARTICIPANTS.names + BATCH_EXTRA.names if c in stacked.columns]
    order += [c for c in stacked.columns if c not in order]
    return stacked.select(*order).distinct()


@dataclass
class MergeReport:
    table: DataFrame
    old_rows: int
    new_rows: int
    merged_rows: int

    @property
    def duplicates_removed(self) -> int:
        return self.old_rows + self.new_rows - self.merged_rows


def _merge(name: str, merge, old: DataFrame, new: DataFrame, database: str, folder: str) -> MergeReport:
    """Publish ``merge(old, new)`` as table ``name``, and its row counts as ``<name>_merge_report``.

    Input rows are counted while they are merged.
    """
    spark = old.sparkSession
    seen = {side: Observation(f"{side}-{uuid.uuid4().hex}") for side in ("old", "new")}
    rows = F.count(F.lit(1)).alias("rows")
    merged = merge(old.observe(seen["old"], rows), new.observe(seen["new"], rows))
    table = publish(spark, database, {name: merged}, folder)[name]
    report = MergeReport(table, seen["old"].get["rows"], seen["new"].get["rows"], table.count())
    row = (report.old_rows, report.new_rows, report.merged_rows, report.duplicates_removed)
    columns = "old_rows bigint, new_rows bigint, merged_rows bigint, duplicates_removed bigint"
    publish(spark, database, {f"{name}_merge_report": spark.createDataFrame([row], columns).coalesce(1)}, folder)
    return report


def merge_participant_batch(old: DataFrame, batch: DataFrame, database: str, folder: str) -> MergeReport:
    """Merge ``batch`` into the participants ``old`` and publish the result.

    ``old`` may be the published table itself: its name points to the merged
    rows only after these are complete.
    """
    return _merge("participants", merged_participants, old, batch, database, folder)


def merged_players(old: DataFrame, batch: DataFrame) -> DataFrame:
    """Distinct players of the stored table and the batch; NULL is one of them."""
    return old.select("puuid").unionByName(batch.select("puuid")).distinct()


def merge_player_batch(old: DataFrame, batch: DataFrame, database: str, folder: str) -> MergeReport:
    """Merge the distinct players of an export batch into the players ``old`` and publish the result."""
    return _merge("players", merged_players, old, batch.select("puuid").distinct(), database, folder)


def merge_report(old: DataFrame, batch: DataFrame) -> DataFrame:
    """Row and column counts of a participant merge, computed without writing.

    Three counting jobs (old, batch, merged) give one report row.
    """
    merged = merged_participants(old, batch)
    old_rows, new_rows, merged_rows = old.count(), batch.count(), merged.count()
    row = (
        old_rows,
        new_rows,
        merged_rows,
        old_rows + new_rows - merged_rows,
        len(old.columns),
        len(batch.columns),
        len(merged.columns),
    )
    schema = (
        "old_rows bigint, new_rows bigint, merged_rows bigint, duplicates_removed bigint, "
        "old_columns int, new_columns int, merged_columns int"
    )
    return old.sparkSession.createDataFrame([row], schema)


def merged_matches(old: DataFrame, new: DataFrame) -> DataFrame:
    cols = MATCHES.names
    return union_by_name(old.select(*cols), new.select(*cols)).distinct()


def merge_match_batch(old: DataFrame, new: DataFrame, database: str, folder: str) -> MergeReport:
    """Merge new match headers into the matches ``old`` and publish the result."""
    return _merge("matches", merged_matches, old, new, database, folder)


def upserted_matches(stored: DataFrame, headers: DataFrame) -> DataFrame:
    """Stored matches with every id that has a newer header replaced by it.

    ``headers`` holds one row per match id with ``fetched_at``/``fetch_id``
    ordering columns or already reduced to one row per id. Stored rows of
    other ids stay unchanged, repeats included.
    """
    if "fetched_at" in headers.columns:
        headers = latest_per_key(headers, ["match_id"]).drop("fetched_at", "fetch_id")
    headers = headers.select(*MATCHES.names)
    kept = stored.select(*MATCHES.names).join(headers.select("match_id"), "match_id", "left_anti")
    return kept.select(*MATCHES.names).unionByName(headers)


def upsert_matches(old: DataFrame, headers: DataFrame, database: str, folder: str) -> DataFrame:
    """Publish the matches ``old`` with every id that has a newer header replaced by it."""
    return publish(old.sparkSession, database, {"matches": upserted_matches(old, headers)}, folder)["matches"]
