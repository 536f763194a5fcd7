"""Upkeep of stored tables, ladders over time, player activity and champions against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from matchlens import jobs
from matchlens.plans import activity, champions, documents, ladder, ladder_history, upkeep
from matchlens.plans.quality import orphan_audit

from . import brute
from .compare import assert_same_bag, spark_rows

PLAIN = [
    "backfill_participant_details",
    "player_directory",
    "plan_next_match_fetches",
    "reconcile_stored_participants",
    "ladder_membership_periods",
    "player_elo_by_period",
    "player_retention_curve",
    "champion_item_sets",
]


@pytest.mark.parametrize("name", PLAIN)
def test_matches_plain_python(spark, odd, name):
    assert_same_bag(spark_rows(getattr(jobs, name)(spark, odd)), getattr(brute, name)(odd))


def test_ladder_points_at_match(spark, odd):
    got = [(*r[:2], round(r[2].replace(tzinfo=dt.timezone.utc).timestamp() * 1000), *r[3:]) for r in spark_rows(jobs.ladder_points_at_match(spark, odd))]
    want = brute.ladder_points_at_match(odd)
    assert_same_bag(got, want)
    assert any(r[-1] is not None for r in want)


def test_repair_leaves_nothing_for_the_audits(spark, odd, tmp_root):
    tables = {name: jobs.scan_table(spark, odd, name) for name in ("players", "matches", "participants")}
    once = upkeep.repair_stored_tables(spark, *tables.values(), "repaired_once", f"{tmp_root}/once")
    stored = set(brute.stored_participants(odd))
    kept, aside = (spark_rows(once[name]) for name in ("participants", "quarantine"))
    assert len(kept) + len(aside) == len(stored) and {*kept, *aside} == stored
    assert {r[-1] for r in orphan_audit(once["participants"], once["matches"], once["players"]).collect()} == {0}
    again = upkeep.repaired_tables(once["players"], once["matches"], once["participants"])
    for name in ("players", "matches", "participants"):
        assert_same_bag(spark_rows(again[name]), spark_rows(once[name]))
        assert spark.table(f"repaired_once.{name}").count() == once[name].count()
    assert again["quarantine"].isEmpty()


def test_regional_refresh_keeps_stored_rows_and_settles(spark, odd, tmp_root):
    pages = {name: jobs.scan_table(spark, odd, name) for name in ("ladder_pages", "history_pages", "match_pages")}
    stored = {name: jobs.scan_table(spark, odd, name) for name in ("participants", "matches", "players")}
    once = upkeep.refresh_regional_dataset(spark, pages, stored, "regions_once", f"{tmp_root}/once", ("euw1", "jp1"))
    got = spark_rows(once["participants"])
    assert len(got) == len(set(got)) and set(brute.stored_participants(odd)) <= set(got)
    report = {r[0]: r[1:] for r in spark_rows(once["merge_report"])}
    assert report["participants"][2] == len(got) and report["participants"][0] == stored["participants"].count()
    for old, new, merged, removed in report.values():
        assert old + new - merged == removed
    merged = {name: once[name] for name in stored}
    again = upkeep.refresh_regional_dataset(spark, pages, merged, "regions_again", f"{tmp_root}/again", ("jp1", "euw1"))
    assert_same_bag(spark_rows(again["participants"]), got)


def test_daily_sketches_answer_ranges(spark, odd):
    starts, days = brute.match_starts(odd), {}
    for r in brute.rows(odd, "participants"):
        if r["puuid"] is not None and r["match_id"] in starts:
            days.setdefault(int(starts[r["match_id"]] // 86_400), []).append((r["puuid"], r["total_damage_to_champions"]))
    got = {(r[0], r[1]): r[2:] for r in spark_rows(jobs.player_sketches_by_day(spark, odd))}
    assert len(got) == 3 * len(days)
    for (date, span), (n, players, *quantiles) in got.items():
        last = (date - dt.date(1970, 1, 1)).days
        found = [x for day in range(last - span + 1, last + 1) for x in days.get(day, ())]
        exact = len({p for p, _ in found})
        assert n == len(found) and abs(players - exact) <= max(1, 0.05 * exact)
        damage = np.sort([d for _, d in found if d is not None])
        for q, value in zip((0.5, 0.9), quantiles):
            low, high = np.searchsorted(damage, value, "left") + 1, np.searchsorted(damage, value, "right")
            slack = max(1, 0.02 * len(damage))
            assert low - slack <= q * len(damage) <= high + slack


def test_strengths_are_the_minimum_and_turn_over(spark, odd):
    rows = jobs.scan_table(spark, odd, "participants").where("match_id < 'EUW1_70000004'")
    found = {c: (n, f) for c, n, f in spark_rows(champions.champion_strength_adjusted(rows))}
    games = {}
    for m, p, c, win in {(r["match_id"], r["puuid"], r["champion"], r["win"]) for r in rows.collect()}:
        if c is not None and win is not None:
            games.setdefault(m, []).append((c, 1 if win else -1))
    games = [g for g in games.values() if {s for _, s in g} == {1, -1}]
    # At the minimum the slope is zero for each champion.
    slope = {c: math.log(f) for c, (_, f) in found.items()}
    for game in games:
        weight = 1 / (1 + math.exp(sum(s * math.log(found[c][1]) for c, s in game)))
        for c, s in game:
            slope[c] -= weight * s
    assert max(map(abs, slope.values())) < 1e-4
    assert sum(n for n, _ in found.values()) == sum(map(len, games))
    turned = champions.champion_strength_adjusted(rows.withColumn("win", ~rows["win"]))
    for c, _, factor in spark_rows(turned):
        assert abs(factor * found[c][1] - 1) < 1e-3


def _cost(games, wins):
    g, w = sum(games), sum(wins)
    return -2 * sum(x * math.log(x / g) for x in (w, g - w) if x)


def test_steady_periods_have_the_lowest_cost():
    rng = random.Random(2)
    for _ in range(60):
        games = [rng.randint(1, 40) for _ in range(rng.randint(1, 9))]
        wins = [rng.choice([0, g, g // 2]) for g in games]
        cuts = []
        for mask in range(1 << (len(games) - 1)):
            starts = [0, *(i + 1 for i in range(len(games) - 1) if mask >> i & 1)]
            ends = [*starts[1:], len(games)]
            cuts.append((sum(_cost(games[a:b], wins[a:b]) for a, b in zip(starts, ends)) + 12 * (len(starts) - 1), starts))
        lowest = min(c for c, _ in cuts)
        want = min((len(s), s) for c, s in cuts if c <= lowest + 1e-9)[1]
        assert champions.steady_periods(np.array(games), np.array(wins)) == want


def test_win_rate_shifts_find_a_planted_change(spark):
    players = [(f"m{day}-{i}", f"p{i}", c, (i < 16) if c == "changed" and day >= 10 else (i % 2 == 0)) for day in range(20) for i in range(20) for c in ("changed", "steady")]
    starts = [(f"m{day}-{i}", 1_772_323_200 + day * 86_400) for day in range(20) for i in range(20)]
    rows = spark.createDataFrame(players, "match_id string, puuid string, champion string, win boolean")
    got = champions.champion_win_rate_shifts(rows, spark.createDataFrame(starts, "match_id string, game_start_ts long"))
    assert sorted((r["champion"], r["period_no"], r["first_day"].day, r["games"], r["win_rate"]) for r in got.collect()) == [
        ("changed", 1, 1, 200, 50.0), ("changed", 2, 11, 200, 80.0), ("steady", 1, 1, 400, 50.0),
    ]


def test_synergy_groups_cannot_be_improved(spark, odd):
    rng = np.random.default_rng(6)
    for n in (1, 2, 12, 40):
        surplus = rng.normal(size=(n, n))
        surplus = np.triu(surplus, 1) + np.triu(surplus, 1).T
        group = champions.best_groups(surplus)
        within = np.array([[surplus[i, (group == g) & (np.arange(n) != i)].sum() for g in range(n + 1)] for i in range(n)])
        assert (within.max(1) <= within[np.arange(n), group] + 1e-6).all()
        for a in set(group):
            for b in set(group) - {a}:
                assert surplus[np.ix_(group == a, group == b)].sum() <= 1e-6
    got = spark_rows(jobs.duo_synergy_network(spark, odd))
    assert {r[0] for r in got} == {c for r in brute.champion_duo_win_rates(odd) for c in r[:2]}
    assert all(r[1] == min(o[0] for o in got if o[1] == r[1]) and r[2] == sum(o[1] == r[1] for o in got) for r in got)


def test_json_bodies_are_read_whole(spark):
    landed = "fetch_id long, match_id string, puuid string, region string, queue string, fetched_at timestamp, status int, attempts int, league_id string, body string"

    def pages(*bodies):
        at = dt.datetime(2026, 3, 1)
        return spark.createDataFrame([(i, f"m{i}", f"p{i}", "euw1", "q", at, 200, 1, "l", b) for i, b in enumerate(bodies)], landed)

    document = '{"metadata":{"matchId":"m"},"info":{}}'
    got = documents.parse_match_documents(pages(document + "\r\n", "\t" + document, document + " junk", document + "}", f"[{document}]", document + "]"))
    assert [r["parsed"] for r in got.orderBy("fetch_id").collect()] == [True, True, False, False, False, False]
    lists = pages('["x","y"]\n', "[1,2]", '["x",5]', '["x"] junk', '["x"]]', '["x",null]', "[]", '{"a":1}', '["x"],["y"]')
    assert [r["match_id"] for r in ladder.recent_match_ids(lists).orderBy("pos").collect()] == ["x", "y"]
    ladders = pages('{"entries":[{"summonerId":"s"}]}\n', '{"entries":[{"summonerId":"t"}]} junk')
    assert [r["summoner_id"] for r in ladder.ladder_entries(ladders).collect()] == ["s"]
    assert ladder_history.usable_pages(ladders).count() == 1


def test_empty_tables_give_empty_reports(spark, odd):
    none = {name: jobs.scan_table(spark, odd, name).limit(0) for name in ("participants", "matches", "match_pages", "participant_batch")}
    played = none["participants"], none["matches"]
    for got in (
        activity.player_elo_by_period(*played),
        activity.player_retention_curve(*played),
        champions.champion_win_rate_shifts(*played),
        champions.champion_strength_adjusted(none["participants"]),
        champions.champion_item_sets(none["participant_batch"]),
        champions.duo_synergy_network(none["match_pages"]),
    ):
        assert got.count() == 0


def test_ratings_of_frequent_players_take_one_pass_per_few_days(spark, tmp_path, monkeypatch):
    # Made-up games: two players meet five times a day for twelve days, and "a" wins all but one.
    games = [(f"m{day}-{n}", day, n > 0) for day in range(12) for n in range(5)]
    rows = [(m, p, won == (p == "a")) for m, _, won in games for p in "ab"]
    starts = [(m, 86_400 * (20_000 + day)) for m, day, _ in games]
    monkeypatch.setattr(activity, "scratch_dir", lambda *_: str(tmp_path))
    got = activity.player_elo_by_period(
        spark.createDataFrame(rows, "match_id string, puuid string, win boolean"),
        spark.createDataFrame(starts, "match_id string, game_start_ts long"),
    )
    ahead = 0.0
    for _ in range(12):
        expected = 1 / (1 + 10 ** (-ahead / 400))
        ahead += 2 * 32 * (4 * (1 - expected) - expected)
    want = {"a": (1500 + ahead / 2, 60), "b": (1500 - ahead / 2, 60)}
    assert {r["puuid"]: (round(r["rating"], 6), r["games"]) for r in got.collect()} == {p: (round(r, 6), n) for p, (r, n) in want.items()}
    assert len([d for d in tmp_path.iterdir() if d.name != "results"]) == 3
