"""Audits and breakdown reports against golden rows, expected-result SQL and brute force."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from matchlens import jobs, schemas
from matchlens.plans import breakdowns, quality
from matchlens.plans import breakdowns_sql as bsql
from matchlens.plans import quality_sql as qsql

from .compare import assert_same_bag, assert_same_list, duck, duck_rows, spark_rows
from .test_dashboard import GOLD_MATCHES, GOLD_PARTICIPANTS, GOLD_PLAYERS


@pytest.fixture(scope="module")
def gold(spark):
    return (
        spark.createDataFrame(GOLD_PARTICIPANTS, schemas.PARTICIPANTS),
        spark.createDataFrame(GOLD_PLAYERS, schemas.PLAYERS),
        spark.createDataFrame(GOLD_MATCHES, schemas.MATCHES),
    )


def test_audits_golden(gold):
    p, u, m = gold
    assert spark_rows(quality.duplicate_key_audit(u, m, p)) == [
        ("players", 4, 3, 1),
        ("matches", 4, 4, 0),
        ("participants", 7, 5, 2),
    ]
    assert spark_rows(quality.orphan_audit(p, m, u)) == [
        ("participants_without_match", 1),
        ("participants_without_player", 2),
    ]
    assert spark_rows(quality.participants_per_match(p)) == [(1, 2), (2, 1), (3, 1)]


def test_orphan_audit_clean_gives_zero_rows(spark, gold):
    p, u, m = gold
    clean = p.where("puuid IS NOT NULL AND match_id <> 'KR_9'")
    rows = dict(spark_rows(quality.orphan_audit(clean, m, u)))
    assert rows["participants_without_match"] == 0


def test_rollup_levels_sum(gold):
    p, _, _ = gold
    rows = spark_rows(breakdowns.champion_stats_rollup(p))
    by_level = {lvl: sum(r[3] for r in rows if r[0] == lvl) for lvl in (0, 1, 2)}
    assert by_level == {0: 7, 1: 7, 2: 7}
    assert [r for r in rows if r[0] == 0] == [(0, None, None, 7, 3, 42.86)]


def test_schema_drift_report(spark, sf001):
    rows = {r[0]: r[1:] for r in spark_rows(jobs.schema_drift_report(spark, sf001))}
    assert rows["gold_earned"] == (True, False, "bigint", None)
    assert rows["gold"] == (False, True, None, "bigint")
    assert rows["items"] == (False, True, None, "array<bigint>")
    assert rows["match_id"] == (True, True, "string", "string")
    assert rows["perks"][3].startswith("struct<primary_style:bigint")


def _rank_ok(values, got, q, tol=0.01):
    """Whether ``got`` is a value whose 1-based ascending rank lies near q*n.

    The allowed distance is tol*n, but at least one rank: below 100 values
    no integer rank may lie within tol*n of a fractional q*n.
    """
    values = sorted(values)
    n = len(values)
    lo = bisect.bisect_left(values, got) + 1
    hi = bisect.bisect_right(values, got)
    if lo > hi:
        return False
    slack = max(tol * n, 1.0)
    return lo - slack <= q * n <= hi + slack


def test_duration_quantiles_within_rank_tolerance(spark, sf001):
    got = spark_rows(jobs.approx_duration_quantiles_by_mode(spark, sf001))
    m = spark.read.parquet(f"{sf001}/matches.parquet").where("game_duration IS NOT NULL")
    by_mode = {}
    for mode, d in m.select("game_mode", "game_duration").collect():
        by_mode.setdefault(mode, []).append(d)
    assert {r[0] for r in got} == set(by_mode)
    for mode, n, p50, p90, p99 in got:
        vals = by_mode[mode]
        assert n == len(vals)
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert _rank_ok(vals, v, q), (mode, q, v)


def test_damage_quantiles_within_rank_tolerance(spark, odd):
    got = spark_rows(jobs.approx_damage_quantiles_by_champion(spark, odd))
    p = spark.read.parquet(f"{odd}/participants.parquet").where("total_damage_to_champions IS NOT NULL")
    by_champ = {}
    for c, d in p.select("champion", "total_damage_to_champions").collect():
        by_champ.setdefault(c, []).append(d)
    assert {r[0] for r in got} == set(by_champ)
    for champ, n, p25, p50, p75 in got:
        vals = by_champ[champ]
        assert n == len(vals)
        for q, v in ((0.25, p25), (0.5, p50), (0.75, p75)):
            assert _rank_ok(vals, v, q), (champ, q, v)


def test_approx_distinct_within_five_percent(spark, sf001):
    from matchlens.functions import region_label

    got = {r[0]: r[1:] for r in spark_rows(jobs.approx_distinct_players_by_region(spark, sf001))}
    p = spark.read.parquet(f"{sf001}/participants.parquet")
    exact = {
        r[0]: (r[1], r[2])
        for r in p.groupBy(region_label("match_id").alias("r"))
        .agg(F.count(F.lit(1)), F.count_distinct("puuid"))
        .collect()
    }
    assert set(got) == set(exact)
    for region, (rows, approx) in got.items():
        assert rows == exact[region][0]
        assert abs(approx - exact[region][1]) <= 0.05 * exact[region][1]


ORACLE = {
    "orphan_audit": (jobs.orphan_audit, qsql.ORPHAN_AUDIT_SQL, False),
    "table_row_counts": (jobs.table_row_counts, qsql.TABLE_ROW_COUNTS_SQL, False),
    "table_profile": (jobs.table_profile, qsql.TABLE_PROFILE_SQL, False),
    "value_counts": (jobs.value_counts, qsql.VALUE_COUNTS_SQL, True),
    "fetch_status_summary": (jobs.fetch_status_summary, qsql.FETCH_STATUS_SUMMARY_SQL, False),
    "column_null_profile": (jobs.column_null_profile, qsql.COLUMN_NULL_PROFILE_SQL, False),
    "late_document_report": (jobs.late_document_report, qsql.LATE_DOCUMENT_REPORT_SQL, False),
    "champion_stats_rollup": (jobs.champion_stats_rollup, bsql.CHAMPION_STATS_ROLLUP_SQL, False),
    "champion_win_rate_by_patch": (jobs.champion_win_rate_by_patch, bsql.CHAMPION_WIN_RATE_BY_PATCH_SQL, False),
    "version_adoption_by_day": (jobs.version_adoption_by_day, bsql.VERSION_ADOPTION_BY_DAY_SQL, False),
    "role_distribution": (jobs.role_distribution, bsql.ROLE_DISTRIBUTION_SQL, False),
    "player_champion_pool": (jobs.player_champion_pool, bsql.PLAYER_CHAMPION_POOL_SQL, False),
    "metric_win_correlation": (jobs.metric_win_correlation, bsql.METRIC_WIN_CORRELATION_SQL, False),
    "daily_active_players": (jobs.daily_active_players, bsql.DAILY_ACTIVE_PLAYERS_SQL, False),
    "champion_pick_rate_by_patch": (jobs.champion_pick_rate_by_patch, bsql.CHAMPION_PICK_RATE_BY_PATCH_SQL, False),
    "player_role_stats": (jobs.player_role_stats, bsql.PLAYER_ROLE_STATS_SQL, False),
}


@pytest.mark.parametrize("name", sorted(ORACLE))
def test_matches_expected_sql(spark, sf001, odd, name):
    job, query, ordered = ORACLE[name]
    for root in (sf001, odd):
        got = spark_rows(job(spark, root))
        want = duck_rows(duck(root), query)
        if ordered:
            assert_same_list(got, want)
        else:
            assert_same_bag(got, want)
