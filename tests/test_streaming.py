"""The document stream: current view, restarts and quarantine."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchlens import jobs
from matchlens.streaming import documents as stream
from matchlens.streaming import statistics

from . import brute
from .compare import assert_same_bag, spark_rows

CASES = {
    "stream_ingest_match_documents": (jobs.stream_ingest_match_documents, brute.stream_participants),
    "stream_matches_per_hour": (jobs.stream_matches_per_hour, brute.stream_matches_per_hour),
    "stream_champion_stats": (jobs.stream_champion_stats, brute.stream_champion_stats),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_plain_python(spark, sf001, odd, name):
    job, expected = CASES[name]
    for root in (sf001, odd):
        assert_same_bag(spark_rows(job(spark, root)), expected(root))


def _land(rows, folder, name):
    table = pa.Table.from_pylist(rows, schema=pq.read_schema(SOURCE[0]))
    pq.write_table(table, os.path.join(folder, name))


SOURCE = []


def test_restart_neither_loses_nor_repeats(spark, odd, tmp_root):
    path = f"{odd}/match_pages.parquet"
    SOURCE[:] = [path]
    pages = sorted(pq.read_table(path).to_pylist(), key=lambda r: (r["fetched_at"], r["fetch_id"]))
    landing = f"{tmp_root}/landing"
    os.makedirs(landing)
    half = len(pages) // 2
    for i in range(0, half, 50):
        _land(pages[i : i + 50], landing, f"part-{i:06d}.parquet")
    log, ckpt = f"{tmp_root}/log", f"{tmp_root}/ckpt"
    stream.run_document_stream(spark, landing, log, ckpt, files_per_batch=2)
    for i in range(half, len(pages), 50):
        _land(pages[i : i + 50], landing, f"part-{i:06d}.parquet")
    # A page landed again later, in a file of its own.
    _land(pages[:1], landing, "part-zzzzzz.parquet")
    stream.run_document_stream(spark, landing, log, ckpt, files_per_batch=2)
    stream.run_document_stream(spark, landing, log, ckpt, files_per_batch=2)

    once = f"{tmp_root}/once"
    stream.run_document_stream(spark, landing, f"{once}/log", f"{once}/ckpt", files_per_batch=1000)
    a = stream.read_log(spark, log)
    b = stream.read_log(spark, f"{once}/log")
    assert_same_bag(spark_rows(a), spark_rows(b))
    assert_same_bag(spark_rows(stream.current_participants(a)), brute.stream_participants(odd))


def test_quarantine_holds_unusable_documents(spark, odd):
    base = f"{odd}/match_pages.parquet"
    import tempfile

    out = tempfile.mkdtemp(prefix="matchlens-q-")
    stream.run_document_stream(spark, base, f"{out}/log", f"{out}/ckpt")
    q = spark_rows(stream.quarantined(stream.read_log(spark, f"{out}/log")).select("fetch_id", "reason"))
    want = set()
    for r in brute.rows(odd, "match_pages"):
        if r["status"] == 200 and not brute.usable(brute.parse(r["body"])):
            want.add(r["fetch_id"])
    assert {f for f, _ in q} == want
    assert all(reason for _, reason in q)


@pytest.mark.parametrize(
    "run, read, expected",
    [
        (statistics.run_champion_stream, statistics.champion_stats, brute.stream_champion_stats),
        (statistics.run_hour_stream, statistics.matches_per_hour, brute.stream_matches_per_hour),
    ],
)
def test_statistics_follow_the_newest_documents_over_restarts(spark, odd, tmp_root, run, read, expected):
    path = f"{odd}/match_pages.parquet"
    SOURCE[:] = [path]
    pages = sorted(pq.read_table(path).to_pylist(), key=lambda r: (r["fetched_at"], r["fetch_id"]))
    landing = f"{tmp_root}/landing"
    os.makedirs(landing)
    # Newer documents land before older ones, and some pages land twice.
    order = pages[len(pages) // 2 :] + pages[: len(pages) // 2] + pages[:5]
    parts = [order[i : i + 40] for i in range(0, len(order), 40)]
    for half in (parts[::2], parts[1::2], []):
        for part in half:
            _land(part, landing, f"part-{parts.index(part):06d}.parquet")
        run(spark, landing, f"{tmp_root}/log", f"{tmp_root}/ckpt", files_per_batch=3)
    assert_same_bag(spark_rows(read(spark, f"{tmp_root}/log")), expected(odd))


@pytest.mark.parametrize("name", sorted(CASES))
def test_no_landed_pages_give_no_rows(spark, tmp_root, name):
    pages = spark.createDataFrame([], stream.LANDED_SCHEMA)
    pages.coalesce(1).write.parquet(f"{tmp_root}/match_pages.parquet")
    assert spark_rows(CASES[name][0](spark, tmp_root)) == []
