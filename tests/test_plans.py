"""Physical-plan checks: the properties the jobs rely on to scale."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from matchlens import jobs
from matchlens.operators.relational import latest_per_key

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

# Jobs that are pure JVM-side DataFrame plans (no Python evaluation at all).
JVM_ONLY = [
    "overview", "win_distribution", "match_details", "game_mode_counts", "top_game_versions",
    "matches_by_day", "champion_stats", "player_stats", "combat_stats", "vision_ranking",
    "region_summary", "duplicate_key_audit", "orphan_audit", "participants_per_match",
    "value_counts", "fetch_status_summary", "column_null_profile", "late_document_report",
    "champion_stats_by_region", "champion_stats_rollup", "champion_win_rate_by_patch",
    "version_adoption_by_day", "role_distribution", "approx_distinct_players_by_region",
    "approx_duration_quantiles_by_mode", "approx_damage_quantiles_by_champion",
    "player_champion_pool", "metric_win_correlation", "daily_active_players",
    "parse_match_documents", "flatten_participants", "derive_matches", "team_totals",
    "champion_duo_win_rates", "lane_matchup_win_rates", "ladder_entries", "top_ladder_players",
    "resolve_puuid", "recent_match_ids", "collect_match_ids", "collect_matches",
    "normalize_nested", "conform_columns", "player_recent_form", "ladder_lp_changes",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_plan(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize("name", ["champion_stats", "player_stats", "combat_stats", "top_game_versions"])
def test_top_n_is_a_bounded_top_k(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_champion_report_reads_only_its_columns(spark, sf001):
    plan = plan_of(jobs.champion_stats(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "match_id" not in scan and "puuid" not in scan
    assert "champion" in scan and "win" in scan


def test_latest_per_key_combines_before_the_shuffle(spark):
    df = spark.createDataFrame(
        [("k", i, f"v{i}") for i in range(100)] + [("j", 1, "w")], "key string, fetch_id bigint, v string"
    ).withColumn("fetched_at", F.lit(0))
    latest = latest_per_key(df, ["key"])
    plan = plan_of(latest)
    assert "partial_max_by" in plan
    assert sorted(map(tuple, latest.select("key", "fetch_id", "v").collect())) == [("j", 1, "w"), ("k", 99, "v99")]


def test_recent_form_limits_each_player_before_the_shuffle(spark, sf001):
    plan = plan_of(jobs.player_recent_form(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_bodies_landed_once_are_not_shuffled(spark, sf001):
    plan = plan_of(jobs.parse_match_documents(spark, sf001))
    assert plan.count("BroadcastHashJoin") == 2
    # The one shuffle belongs to the rows that share their id.
    single, shared = plan.split("LeftAnti")
    assert "hashpartitioning" not in single and shared.count("hashpartitioning") == 1


def test_only_needed_values_of_documents_are_shuffled(spark, sf001):
    for job in (jobs.team_totals, jobs.champion_duo_win_rates, jobs.lane_matchup_win_rates):
        plan = plan_of(job(spark, sf001))
        assert plan.count("from_json(") == 1
        chosen = [line for line in plan.splitlines() if "partial_max_by" in line]
        assert chosen and not any("doc" in line or "body" in line for line in chosen)


def test_documents_are_parsed_once_per_plan_branch(spark, sf001):
    plan = plan_of(jobs.flatten_participants(spark, sf001))
    assert plan.count("from_json(") == 1
