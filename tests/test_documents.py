"""Landed-document and ladder queries against plain-Python versions."""

from __future__ import annotations

import json

import pytest

from matchlens import jobs
from matchlens.operators.documents import flatten, reject_reason, with_document
from matchlens.operators.relational import require_positive_int
from matchlens.plans import ladder

from . import brute
from .compare import assert_same_bag, spark_rows

CASES = {
    "flatten_participants": (jobs.flatten_participants, brute.flatten_participants),
    "derive_matches": (jobs.derive_matches, brute.derive_matches),
    "team_totals": (jobs.team_totals, brute.team_totals),
    "champion_duo_win_rates": (jobs.champion_duo_win_rates, brute.champion_duo_win_rates),
    "lane_matchup_win_rates": (jobs.lane_matchup_win_rates, brute.lane_matchup_win_rates),
    "ladder_entries": (jobs.ladder_entries, brute.ladder_entries),
    "top_ladder_players": (jobs.top_ladder_players, brute.top_ladder_players),
    "resolve_puuid": (jobs.resolve_puuid, brute.resolve_puuid),
    "recent_match_ids": (jobs.recent_match_ids, brute.recent_match_ids),
    "collect_match_ids": (jobs.collect_match_ids, brute.collect_match_ids),
    "collect_matches": (jobs.collect_matches, brute.collect_matches),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_plain_python(spark, sf001, odd, name):
    job, expected = CASES[name]
    for root in (sf001, odd):
        assert_same_bag(spark_rows(job(spark, root)), expected(root))


def _doc(participants, **info):
    info = {"gameMode": "CLASSIC", "participants": participants, **info}
    return json.dumps({"metadata": {"matchId": "EUW1_1"}, "info": info})


def _player(i, **over):
    p = {
        "puuid": f"p{i}",
        "championName": f"C{i}",
        "kills": i,
        "deaths": 1,
        "assists": 2,
        "goldEarned": 100,
        "totalDamageDealtToChampions": 1000,
        "visionScore": 5,
        "win": True,
    }
    p.update(over)
    return p


def test_prefix_rule_and_rejects(spark):
    third_missing = _player(3)
    del third_missing["visionScore"]
    bodies = [
        _doc([_player(1), _player(2, visionScore=None), third_missing, _player(4)]),
        json.dumps({"metadata": {"matchId": "EUW1_2"}}),
        json.dumps({"info": {"participants": []}}),
        '{"metadata": {"matchId": "EUW1_3"}, "info": {"participants": [',
        _doc([]),
        json.dumps({"metadata": {"matchId": "EUW1_4"}, "info": {"gameMode": "ARAM"}}),
    ]
    df = with_document(spark.createDataFrame([(b,) for b in bodies], "body string"))
    got = spark_rows(flatten(df).select("match_id", "puuid", "vision_score"))
    assert got == [("EUW1_1", "p1", 5), ("EUW1_1", "p2", None)]
    reasons = [r[0] for r in spark_rows(df.select(reject_reason()))]
    assert reasons == ["missing visionScore", "missing info", "missing matchId", "unparsable", None, None]


def test_participants_before_one_that_is_no_object_are_kept(spark):
    # Made-up documents with a number, a text, a list and a null among the participants.
    bodies = [_doc([_player(1, items=[1, {"a": 2}]), _player(2), odd, _player(3)]) for odd in (5, '{"puuid": "x"}', [], None)]
    df = with_document(spark.createDataFrame([(b,) for b in bodies], "body string"))
    got = spark_rows(flatten(df).select("puuid", "kills", "win"))
    assert sorted(got) == [("p1", 1, True)] * 4 + [("p2", 2, True)] * 4
    assert {r[0] for r in spark_rows(df.select(reject_reason()))} == {"missing puuid"}
    assert {r[0] for r in spark_rows(df.selectExpr("size(doc.info.participants)"))} == {4}


def test_parse_match_documents_flags(spark, odd):
    rows = spark_rows(jobs.parse_match_documents(spark, odd))
    ids = [r[0] for r in rows]
    assert len(ids) == len(set(ids))
    by_id = {r[0]: r for r in rows}
    pages = [r for r in brute.rows(odd, "match_pages") if r["status"] == 200]
    assert set(by_id) == {r["fetch_id"] for r in pages}
    for r in pages:
        got = by_id[r["fetch_id"]]
        doc = brute.parse(r["body"])
        assert got[2] == (doc is not None)
        assert got[9] == r["body"]
        if doc is not None and isinstance(doc.get("info"), dict):
            parts = doc["info"].get("participants")
            assert got[8] == (len(parts) if parts is not None else None)


def test_count_arguments_are_checked():
    with pytest.raises(ValueError):
        require_positive_int("n", 0)
    with pytest.raises(TypeError):
        require_positive_int("n", "5")
    with pytest.raises(TypeError):
        require_positive_int("n", True)


def test_top_ladder_refuses_bad_n(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/ladder_pages.parquet")
    with pytest.raises(ValueError):
        ladder.top_ladder_players(pages, n=0)
    with pytest.raises(TypeError):
        ladder.top_ladder_players(pages, n=2.5)
