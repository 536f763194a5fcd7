"""Merges, sinks, catalog loads and the extraction job."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from matchlens import jobs, schemas
from matchlens.plans import ingest, merge, storage
from matchlens.plans import merge_sql as msql
from matchlens.plans import storage_sql as ssql
from matchlens.sources.store import list_names, publish
from matchlens.sources.tables import MissingInputError, Tables, scan_table

from . import brute
from .compare import assert_same_bag, duck, duck_rows, spark_rows

ORACLE = {
    "derive_players": (jobs.derive_players, msql.DERIVE_PLAYERS_SQL),
    "derive_matches": (jobs.derive_matches, msql.DERIVE_MATCHES_SQL),
    "merge_match_batch": (jobs.merge_match_batch, msql.MERGE_MATCH_BATCH_SQL),
    "upsert_matches_from_documents": (jobs.upsert_matches_from_documents, msql.UPSERT_MATCHES_FROM_DOCUMENTS_SQL),
    "scan_participants": (jobs.scan_participants, ssql.PARTICIPANT_ROWS_SQL),
    "write_parquet_table": (jobs.write_parquet_table, ssql.PARTICIPANT_ROWS_SQL),
    "write_csv_table": (jobs.write_csv_table, ssql.MATCH_ROWS_SQL),
    "write_partitioned_participants": (jobs.write_partitioned_participants, ssql.PARTICIPANTS_WITH_REGION_SQL),
    "load_tables": (jobs.load_tables, ssql.LOADED_ROW_COUNTS_SQL),
    "load_tables_if_absent": (jobs.load_tables_if_absent, ssql.LOADED_ROW_COUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(ORACLE))
def test_matches_expected_sql(spark, sf001, odd, name):
    job, query = ORACLE[name]
    for root in (sf001, odd):
        assert_same_bag(spark_rows(job(spark, root)), duck_rows(duck(root), query))


def test_normalize_nested_is_canonical_json(spark, odd):
    got = jobs.normalize_nested(spark, odd)
    assert got.columns == Tables(spark, odd).participant_batch.columns
    assert dict(got.dtypes)["items"] == "string" and dict(got.dtypes)["perks"] == "string"
    want = [
        (r["match_id"], brute.canonical(r["items"]), brute.canonical(r["perks"]))
        for r in brute.rows(odd, "participant_batch")
    ]
    assert_same_bag(spark_rows(got.select("match_id", "items", "perks")), want)


def test_normalize_nested_keeps_nulls_and_unicode(spark):
    # Made-up nested values: unordered keys, a null field and non-ASCII text.
    df = spark.createDataFrame(
        [({"b": None, "a": "é"}, [3, 1]), (None, None)],
        "s struct<b:string,a:string>, xs array<bigint>",
    )
    assert spark_rows(merge.normalize_nested(df)) == [('{"a":"é","b":null}', "[3,1]"), (None, None)]


def test_conform_columns_order_and_values(spark, odd):
    got = jobs.conform_columns(spark, odd)
    assert got.columns == schemas.PARTICIPANTS.names + schemas.BATCH_EXTRA.names
    batch = brute.rows(odd, "participant_batch")
    assert got.count() == len(batch)
    assert sorted(r[0] for r in got.select(F.sum("gold_earned")).collect()) == [
        sum(r["gold"] for r in batch if r["gold"] is not None)
    ]


def test_merge_participant_batch_is_idempotent(spark, odd, tmp_root):
    t = Tables(spark, odd)
    first = merge.merge_participant_batch(t.participants, t.participant_batch, "merge_test", f"{tmp_root}/1")
    stored = spark.table("merge_test.participants")
    rows1 = spark_rows(stored)
    second = merge.merge_participant_batch(stored, t.participant_batch, "merge_test", f"{tmp_root}/2")
    rows2 = spark_rows(spark.table("merge_test.participants"))
    assert_same_bag(rows1, rows2)
    assert second.duplicates_removed == second.new_rows
    assert first.merged_rows == len(rows1) == len(set(rows1))
    assert second.table.columns == schemas.PARTICIPANTS.names + schemas.BATCH_EXTRA.names
    shown = spark_rows(spark.table("merge_test.participants_merge_report"))
    assert shown == [(second.old_rows, second.new_rows, second.merged_rows, second.duplicates_removed)]
    report = spark_rows(jobs.merge_report(spark, odd))[0]
    assert report == (first.old_rows, first.new_rows, first.merged_rows, first.duplicates_removed, 10, 14, 14)


def test_merge_keeps_rows_differing_outside_the_key(spark, tmp_root):
    old = spark.createDataFrame([("M_1", "a", "X", 1, 1, 1, 1, 1, 1, True)], schemas.PARTICIPANTS)
    # Same key, different kills, plus an exact copy of the stored row.
    batch = spark.createDataFrame(
        [("M_1", None, "a", "X", None, 2, 1, 1, 1, 1, 1, True, None, None),
         ("M_1", None, "a", "X", None, 1, 1, 1, 1, 1, 1, True, None, None)],
        "match_id string, team_id bigint, puuid string, champion string, team_position string, kills bigint, "
        "deaths bigint, assists bigint, gold bigint, damage bigint, vision_score bigint, win boolean, "
        "items array<bigint>, perks struct<primary_style:bigint>",
    )
    report = merge.merge_participant_batch(old, batch, "merge_small_test", f"{tmp_root}/p")
    assert report.merged_rows == 2 and report.duplicates_removed == 1


def test_failed_write_keeps_all_published_tables(spark, tmp_root):
    publish(spark, "failed_write_test", {"a": spark.range(3), "b": spark.range(4)}, f"{tmp_root}/1")
    bad = spark.range(5).select(F.raise_error(F.lit("boom")).alias("id"))
    with pytest.raises(Exception, match="boom"):
        publish(spark, "failed_write_test", {"a": spark.range(9), "b": bad}, f"{tmp_root}/2")
    assert [spark.table(f"failed_write_test.{name}").count() for name in "ab"] == [3, 4]


def test_scan_fails_before_reading_missing_input(spark, tmp_root):
    with pytest.raises(MissingInputError):
        scan_table(spark, tmp_root, "participants")
    with pytest.raises(MissingInputError):
        storage.load_tables(spark, tmp_root, "matchlens_missing", f"{tmp_root}/cat")
    assert not spark.catalog.tableExists("matchlens_missing.players")


def test_csv_round_trip_with_awkward_text(spark, tmp_root):
    # Made-up text values with a comma, quotes, a line break and an empty string.
    rows = [("A_1", 'say "hi", ok', "1.2\n3", 5, None), ("A_2", "", None, None, 7)]
    df = spark.createDataFrame(rows, schemas.MATCHES)
    back = storage.write_csv_table(df, f"{tmp_root}/csv")
    assert_same_bag(spark_rows(back), rows)
    files = [n for n in list_names(spark, f"{tmp_root}/csv") if n.endswith(".csv")]
    assert files


def test_partitioned_write_prunes_by_region(spark, sf001, tmp_root):
    back = storage.write_partitioned_participants(scan_table(spark, sf001, "participants"), "region_test", f"{tmp_root}/new")
    folder = f"{tmp_root}/new/participants_by_region"
    regions = sorted(n for n in list_names(spark, folder) if n.startswith("region="))
    assert regions == ["region=Europe", "region=Japan", "region=North America", "region=Other"]
    plan = back.where(F.col("region") == "Japan")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "Japan" in plan


def test_load_if_absent_keeps_existing(spark, sf001, sf0001, tmp_root):
    db = "matchlens_keep_test"
    first = dict(spark_rows(storage.load_tables_if_absent(spark, sf0001, db, f"{tmp_root}/a")))
    again = dict(spark_rows(storage.load_tables_if_absent(spark, sf001, db, f"{tmp_root}/b")))
    assert first == again
    fresh = dict(spark_rows(storage.load_tables(spark, sf001, db, f"{tmp_root}/c")))
    assert fresh["participants"] > first["participants"]


def test_ingest_matches_plain_python(spark, sf001, odd):
    for root in (sf001, odd):
        assert_same_bag(spark_rows(jobs.ingest_match_history(spark, root)), brute.ingest_participants(root))


def test_ingest_refuses_bad_parameters():
    with pytest.raises(ValueError):
        ingest.IngestParams(players_count=0)
    with pytest.raises(TypeError):
        ingest.IngestParams(matches_per_player=2.5)


@pytest.mark.parametrize("stop", ["documents", "participants", "matches", "players", "rejects"])
def test_resume_equals_one_uninterrupted_run(spark, odd, tmp_root, stop):
    t = Tables(spark, odd)
    args = (spark, t.ladder_pages, t.history_pages, t.match_pages)
    once = ingest.run_ingest(*args, f"{tmp_root}/once")
    with pytest.raises(ingest.IngestStopped):
        ingest.run_ingest(*args, f"{tmp_root}/resumed", stop_after=stop)
    # An output left half-written by the stop is never visible.
    os.makedirs(f"{tmp_root}/resumed/counts/0000-unfinished/_temporary")
    resumed = ingest.run_ingest(*args, f"{tmp_root}/resumed")
    for name in ingest.OUTPUTS + (ingest.DOCUMENTS,):
        assert_same_bag(spark_rows(spark.read.parquet(once[name])), spark_rows(spark.read.parquet(resumed[name])))
    counts = dict(spark_rows(spark.read.parquet(resumed["counts"])))
    assert counts["participants"] == len(brute.ingest_participants(odd))


def test_match_merge_and_upsert_are_idempotent(spark, odd, tmp_root):
    from matchlens.plans import documents

    t = Tables(spark, odd)
    headers = documents.derive_matches(t.match_pages)
    once = merge.merge_match_batch(t.matches, headers, "match_merge_test", f"{tmp_root}/1").table
    report = merge.merge_match_batch(once, headers, "match_merge_test", f"{tmp_root}/2")
    assert_same_bag(spark_rows(spark.table("match_merge_test.matches")), spark_rows(once))
    assert report.duplicates_removed == report.new_rows

    latest = documents.latest_document_header(t.match_pages)
    upserted = merge.upsert_matches(t.matches, latest, "upsert_test", f"{tmp_root}/3")
    first = spark_rows(upserted)
    merge.upsert_matches(upserted, latest, "upsert_test", f"{tmp_root}/4")
    assert_same_bag(spark_rows(spark.table("upsert_test.matches")), first)
    ids_with_docs = {r[0] for r in spark_rows(latest)}
    per_id = {}
    for r in first:
        per_id[r[0]] = per_id.get(r[0], 0) + 1
    assert all(per_id[i] == 1 for i in ids_with_docs)


def test_merge_recanonicalizes_older_json_text(spark, tmp_root):
    # Made-up stored row whose nested cells were written as spaced, unsorted JSON text.
    old = spark.createDataFrame(
        [("M_1", "a", "X", 1, 1, 1, 1, 1, 1, True, 100, "TOP", "[1, 2]", '{"sub_style": null, "primary_style": 8100}')],
        "match_id string, puuid string, champion string, kills bigint, deaths bigint, assists bigint, "
        "gold_earned bigint, total_damage_to_champions bigint, vision_score bigint, win boolean, "
        "team_id bigint, team_position string, items string, perks string",
    )
    batch = spark.createDataFrame(
        [("M_1", 100, "a", "X", "TOP", 1, 1, 1, 1, 1, 1, True, [1, 2], (8100, None))],
        "match_id string, team_id bigint, puuid string, champion string, team_position string, kills bigint, "
        "deaths bigint, assists bigint, gold bigint, damage bigint, vision_score bigint, win boolean, "
        "items array<bigint>, perks struct<primary_style:bigint,sub_style:bigint>",
    )
    report = merge.merge_participant_batch(old, batch, "merge_text_test", f"{tmp_root}/p")
    assert report.merged_rows == 1
