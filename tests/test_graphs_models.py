"""Graph algorithms and learned models."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

import pytest

from matchlens import jobs, schemas
from matchlens.operators.graph import linked_components
from matchlens.operators.relational import number_values
from matchlens.plans import graphs

from . import brute
from .compare import assert_same_bag, spark_rows


def test_components_match_union_find(spark, sf001, odd):
    for root in (sf001, odd):
        assert_same_bag(spark_rows(jobs.coplay_components(spark, root)), brute.coplay_components(root))


def test_components_of_a_long_chain(spark):
    # Made-up chain p00-p01-...-p63 plus a separate pair: labels must travel the whole path.
    names = [f"p{i:02d}" for i in range(64)]
    links = spark.createDataFrame([*zip(names, names[1:]), ("q2", "q1"), ("q1", "q1")], "a string, b string")
    got = spark_rows(linked_components(links))
    assert sorted(got) == sorted([(n, "p00") for n in names] + [("q1", "q1"), ("q2", "q1")])


def test_win_graph_rank_stops_near_the_fixed_point(spark, odd):
    got = {r[0]: r[3] for r in spark_rows(jobs.player_win_graph_rank(spark, odd))}
    want = brute.win_graph_fixed_point(odd)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    # The rounds still to come would change the scores by at most tolerance * 0.85 / 0.15.
    assert sum(abs(got[k] - v) for k, v in want.items()) < 6e-3


def test_win_graph_rank_converges_to_the_evenly_spread_fixed_point(spark, sf0001):
    from matchlens.operators.graph import win_graph_rank
    from matchlens.plans.graphs import rated_results

    p = spark.read.parquet(f"{sf0001}/participants.parquet")
    got = {r[0]: r[3] for r in spark_rows(win_graph_rank(rated_results(p), tolerance=1e-4).select("puuid", "wins", "losses", "score"))}
    want = brute.win_graph_fixed_point(sf0001)
    assert set(got) == set(want)
    assert sum(abs(got[k] - v) for k, v in want.items()) < 6e-4


def test_rated_results_drop_unclean_matches(spark):
    # Made-up results: m1 clean, m2 one-sided, m3 has a player on both sides.
    rows = [
        ("m1", "a", "X", 1, 1, 1, 1, 1, 1, True), ("m1", "b", "X", 1, 1, 1, 1, 1, 1, False),
        ("m2", "a", "X", 1, 1, 1, 1, 1, 1, True), ("m2", "c", "X", 1, 1, 1, 1, 1, 1, True),
        ("m3", "a", "X", 1, 1, 1, 1, 1, 1, True), ("m3", "a", "X", 1, 1, 1, 1, 1, 1, False),
        ("m3", "d", "X", 1, 1, 1, 1, 1, 1, False),
    ]
    p = spark.createDataFrame(rows, schemas.PARTICIPANTS)
    assert sorted(spark_rows(graphs.rated_results(p))) == [("m1", "a", True), ("m1", "b", False)]


def test_win_model_counts_and_auc(spark, sf001):
    # The model has to work in a session that has observed a query before.
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("n")).collect()
    (train, test, auc), = spark_rows(jobs.win_probability_model(spark, sf001))
    rows = [r for r in brute.rows(sf001, "participants")
            if r["win"] is not None and all(r[c] is not None for c in
               ("kills", "deaths", "assists", "gold_earned", "total_damage_to_champions", "vision_score"))]
    held = sum(1 for r in rows if r["match_id"][-1] in "01")
    assert (train, test) == (len(rows) - held, held)
    assert auc >= 0.80


def test_archetypes_cover_every_frequent_champion(spark, odd):
    got = spark_rows(jobs.champion_archetype_clusters(spark, odd))
    counts = {}
    for r in brute.rows(odd, "participants"):
        if r["champion"] is not None:
            counts[r["champion"]] = counts.get(r["champion"], 0) + 1
    assert sorted(r[0] for r in got) == sorted(c for c, n in counts.items() if n >= 10)
    assert {r[1] for r in got} <= set(range(5))
    assert all(r[2] == counts[r[0]] for r in got)


def test_numbers_keep_the_order_of_values_and_null(spark):
    rows = spark.createDataFrame([("b", 1), ("a", 2), (None, 3), ("b", 4), ("é", 5)], "key string, n long")
    numbered, values = number_values(rows, "key")
    number = {r["key"]: r["number"] for r in values.collect()}
    assert number["a"] < number["b"] < number["é"]
    assert sorted((r["n"], r["key"]) for r in numbered.collect()) == [(1, number["b"]), (2, number["a"]), (3, None), (4, number["b"]), (5, number["é"])]


@pytest.mark.parametrize("report, rounds", [("coplay_components", "linked_components"), ("player_win_graph_rank", "win_graph_rank")])
def test_rounds_shuffle_numbers_and_not_player_ids(spark, sf0001, monkeypatch, report, rounds):
    seen, run = [], getattr(graphs, rounds)
    monkeypatch.setattr(graphs, rounds, lambda rows, **limits: seen.extend(t for _, t in rows.dtypes) or run(rows, **limits))
    getattr(jobs, report)(spark, sf0001)
    assert seen and "string" not in seen
