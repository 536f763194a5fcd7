"""Dashboard reports: hand-computed golden rows and the expected-result SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from matchlens import jobs, schemas
from matchlens.operators.relational import stored
from matchlens.plans import dashboard, quality
from matchlens.plans import dashboard_sql as sql
from matchlens.sources.tables import Tables

from . import brute, plain_reports
from .compare import assert_same_bag, assert_same_list, duck, duck_rows, spark_rows

# A seven-row fact table with a repeated row, a NULL win, a NULL player, an
# orphan match, a lower-case platform and a match start in seconds.
GOLD_PLAYERS = [("a",), ("b",), ("b",), ("z",)]
GOLD_MATCHES = [
    ("EUW1_1", "CLASSIC", "14.1", 1800, 1704067200000),
    ("EUW1_2", "ARAM", "14.1", 1200, 1704153599),
    ("na1_3", "CLASSIC", "14.2", 2400, 1704153600000),
    ("JP1_4", "CLASSIC", "14.2", None, None),
]
GOLD_PARTICIPANTS = [
    ("EUW1_1", "a", "Ahri", 10, 2, 5, 12000, 30000, 20, True),
    ("EUW1_1", "b", "Garen", 2, 10, 1, 8000, 10000, 10, False),
    ("EUW1_1", "b", "Garen", 2, 10, 1, 8000, 10000, 10, False),
    ("EUW1_2", "a", "Ahri", 4, 4, 4, 10000, 20000, 30, None),
    ("EUW1_2", None, "Ahri", 1, 1, 1, 5000, 4000, 10, False),
    ("na1_3", "c", "Leona", 1, 0, 20, 7000, 5000, 80, True),
    ("KR_9", "a", "Garen", 5, 5, 5, 9000, 16000, 16, True),
]


@pytest.fixture(scope="module")
def gold(spark):
    return (
        spark.createDataFrame(GOLD_PARTICIPANTS, schemas.PARTICIPANTS),
        spark.createDataFrame(GOLD_PLAYERS, schemas.PLAYERS),
        spark.createDataFrame(GOLD_MATCHES, schemas.MATCHES),
    )


def test_overview_golden(gold):
    p, u, m = gold
    assert spark_rows(dashboard.overview(p, u, m)) == [(2, 3, 9, 3, 28.75, 33.33)]


def test_win_distribution_golden(gold):
    p, _, _ = gold
    rows = spark_rows(dashboard.win_distribution(p))
    assert rows == [("true", 3), ("false", 3), (None, 1)]


def test_modes_versions_days_golden(gold):
    _, _, m = gold
    assert spark_rows(dashboard.game_mode_counts(m)) == [("CLASSIC", 3), ("ARAM", 1)]
    assert spark_rows(dashboard.top_game_versions(m)) == [("14.1", 2), ("14.2", 2)]
    assert spark_rows(dashboard.matches_by_day(m)) == [
        (dt.date(2024, 1, 1), 2),
        (dt.date(2024, 1, 2), 1),
        (None, 1),
    ]


def test_champion_stats_golden(gold):
    p, _, _ = gold
    rows = spark_rows(dashboard.champion_stats(p, min_games=1))
    assert rows == [
        ("Ahri", 3, 33.33, 5.0, 2.33, 3.33, 3.57, 9000.0, 18000.0, 20.0),
        ("Garen", 3, 33.33, 3.0, 8.33, 2.33, 0.64, 8333.33, 12000.0, 12.0),
        ("Leona", 1, 100.0, 1.0, 0.0, 20.0, None, 7000.0, 5000.0, 80.0),
    ]


def test_player_stats_golden(gold):
    p, _, _ = gold
    rows = spark_rows(dashboard.player_stats(p, min_games=1))
    assert rows == [
        ("a", 3, 66.67, 19, 11, 14, 3.0, 10333.33, 22000.0, 22.0, "a..."),
        ("b", 1, 0.0, 4, 20, 2, 0.3, 8000.0, 10000.0, 10.0, "b..."),
        ("c", 1, 100.0, 1, 0, 20, None, 7000.0, 5000.0, 80.0, "c..."),
        (None, 1, 0.0, 1, 1, 1, 2.0, 5000.0, 4000.0, 10.0, None),
    ]


def test_region_summary_golden(gold):
    p, _, m = gold
    rows = spark_rows(dashboard.region_summary(p, m))
    assert rows == [
        ("Europe", 2, 5, 2, 2, 20.0, 25.0),
        ("North America", 1, 1, 1, 1, 100.0, 40.0),
        ("Other", 1, 1, 1, 1, 100.0, None),
    ]


def test_vision_ranking_keeps_only_combat_rows(gold):
    p, _, _ = gold
    combat = dashboard.combat_stats(p, min_games=2, top_n=30)
    names = [r[0] for r in spark_rows(dashboard.vision_ranking(combat))]
    assert names == ["Ahri", "Garen"]


def test_histogram_counts_sum_to_non_null(gold):
    _, _, m = gold
    rows = spark_rows(dashboard.duration_histogram(m))
    assert sum(r[3] for r in rows) == 3
    assert rows[0][0] == 0 and rows[-1][0] == 39


SQL = {
    "win_distribution": sql.WIN_DISTRIBUTION_SQL,
    "match_details": sql.MATCH_DETAILS_SQL,
    "duration_histogram": sql.DURATION_HISTOGRAM_SQL,
    "game_mode_counts": sql.GAME_MODE_COUNTS_SQL,
    "top_game_versions": sql.TOP_GAME_VERSIONS_SQL,
    "matches_by_day": sql.MATCHES_BY_DAY_SQL,
}
PLAIN = [
    "overview", "champion_stats", "player_stats", "combat_stats", "vision_ranking", "region_summary",
    "champion_damage_vs_win_rate", "player_kda_vs_win_rate", "champion_gold_vs_damage",
    "champion_stats_by_region", "duplicate_key_audit", "participants_per_match",
]
UNORDERED = {"match_details", "champion_stats_by_region", "duplicate_key_audit"}


def _compare(name, got, want):
    (assert_same_bag if name in UNORDERED or "_vs_" in name else assert_same_list)(got, want)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_expected_sql(spark, sf001, odd, name):
    for root in (sf001, odd):
        _compare(name, spark_rows(getattr(jobs, name)(spark, root)), duck_rows(duck(root), SQL[name]))


@pytest.mark.parametrize("name", PLAIN)
def test_matches_plain_python(spark, sf001, odd, name):
    for root in (sf001, odd):
        tables = [brute.rows(root, t) for t in ("participants", "players", "matches")]
        _compare(name, spark_rows(getattr(jobs, name)(spark, root)), getattr(plain_reports, name)(*tables))


def test_refresh_delivers_every_report(spark, odd):
    values = spark_rows(jobs.dashboard_results(spark, odd))
    shown = {name: spark_rows(getattr(jobs, name)(spark, odd)) for name in {r[0] for r in values}}
    for name, rows in shown.items():
        width = len(rows[0]) - (name != "overview")
        assert sum(r[0] == name for r in values) == len(rows) * width
    rates = {r[1]: r[3] for r in values if r[0] == "champion_stats" and r[2] == "win_rate"}
    assert rates == {r[0]: r[2] for r in shown["champion_stats"]}


def test_overview_does_not_copy_rows_for_its_distinct_counts(spark, sf001):
    plan = jobs.overview(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan


def _physical(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_reports_share_one_shuffle_of_player_ids(spark, sf001):
    t = Tables(spark, sf001)
    counted = dashboard.player_games(t.participants)
    assert counted._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    games = stored(counted, "player-games")
    each = {
        "region_summary": dashboard.region_summary(t.participants, t.matches, games),
        "orphan_audit": quality.orphan_audit(t.participants, t.matches, t.players, games),
        "duplicate_key_audit": quality.duplicate_key_audit(t.players, t.matches, t.participants, games),
    }
    for name, report in each.items():
        scans = [line for line in _physical(report).splitlines() if "/participants.parquet" in line]
        assert not any("puuid#" in line for line in scans), name
        assert_same_bag(spark_rows(report), spark_rows(getattr(jobs, name)(spark, sf001)))


def test_player_stats_sums_only_rows_of_its_players(spark, sf001):
    plan = jobs.player_stats(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    sums = next(i for i, line in enumerate(plan.splitlines()) if "sum(kills" in line)
    assert any("Join Inner" in line for line in plan.splitlines()[sums:])


def test_ids_with_the_separator_can_share_a_key(spark):
    # Made-up ids: the first two rows give the same joined key.
    rows = [("a|b", "c"), ("a", "b|c"), ("a", "b"), ("a", "b"), ("a", None)]
    participants = spark.createDataFrame(rows, "match_id string, puuid string")
    audit = quality.duplicate_key_audit(participants, participants, participants)
    assert spark_rows(audit.where("table_name = 'participants'")) == [("participants", 5, 2, 3)]
