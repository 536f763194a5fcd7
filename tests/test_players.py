"""Per-player histories against plain Python, including a heavy player split across partitions."""

from __future__ import annotations

import pytest

from matchlens import jobs, schemas
from matchlens.plans import players

from . import brute
from .compare import assert_same_bag, spark_rows

CASES = {
    "player_win_streaks": (jobs.player_win_streaks, brute.player_win_streaks),
    "player_sessions": (jobs.player_sessions, brute.player_sessions),
    "player_recent_form": (jobs.player_recent_form, brute.player_recent_form),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_plain_python(spark, sf001, odd, name):
    job, expected = CASES[name]
    for root in (sf001, odd):
        assert_same_bag(spark_rows(job(spark, root)), expected(root))


def test_heavy_player_across_many_partitions(spark, odd):
    p = spark.read.parquet(f"{odd}/participants.parquet").select(*schemas.PARTICIPANTS.names)
    m = spark.read.parquet(f"{odd}/matches.parquet")
    # 64 ordered partitions put the most active players' histories in several of them.
    streaks = players.player_win_streaks(p, m, partitions=64)
    sessions = players.player_sessions(p, m, partitions=64)
    assert_same_bag(spark_rows(streaks), brute.player_win_streaks(odd))
    assert_same_bag(spark_rows(sessions), brute.player_sessions(odd))


def test_single_hot_player_streaks(spark):
    # Made-up history: one player with 300 games in alternating blocks.
    outcomes = ([True] * 7 + [False] * 3) * 30
    parts = [(f"M_{i}", "hot", "X", 1, 1, 1, 1, 1, 1, w) for i, w in enumerate(outcomes)]
    parts.append(("M_0", "cold", "Y", 1, 1, 1, 1, 1, 1, False))
    matches = [(f"M_{i}", "CLASSIC", "1.1", 1800, 1_700_000_000 + 60 * i) for i in range(len(outcomes))]
    p = spark.createDataFrame(parts, schemas.PARTICIPANTS)
    m = spark.createDataFrame(matches, schemas.MATCHES)
    got = sorted(spark_rows(players.player_win_streaks(p, m, partitions=16)))
    assert got == [("cold", 1, 0, 1), ("hot", 300, 7, 3)]
    sessions = spark_rows(players.player_sessions(p, m, partitions=16))
    assert sorted((s[0], s[1], s[4]) for s in sessions) == [("cold", 1, 1), ("hot", 1, 300)]
