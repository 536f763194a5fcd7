"""Scalar expressions and the SQL-over-views operator."""

from __future__ import annotations

import datetime as dt

import pytest

from matchlens import functions as mf
from matchlens import jobs
from matchlens.sources.tables import MissingInputError
from matchlens.sources.views import sql_over_views

from . import brute
from .compare import assert_same_bag, spark_rows


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()[0]


def test_round2_half_away_from_zero(spark):
    # Exact binary halves round away from zero.
    df = spark.createDataFrame([(0.125,), (-0.125,), (0.375,), (1 / 3,), (None,)], "x double")
    assert [r[0] for r in df.select(mf.round2("x")).collect()] == [0.13, -0.13, 0.38, 0.33, None]


def test_round2_agrees_with_sql_engine_on_inexact_values(spark):
    import duckdb

    values = [i / 1000 for i in range(0, 20000, 7)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(mf.round2("x")).collect()]
    want = [r[0] for r in duckdb.sql(
        "SELECT ROUND(x, 2) FROM (SELECT unnest($v) AS x, generate_subscripts($v, 1) AS i) ORDER BY i",
        params={"v": values},
    ).fetchall()]
    assert got == want


def test_safe_divide_and_kda_null_on_zero(spark):
    df = spark.createDataFrame([(1, 0), (3, 2), (None, 1)], "a bigint, b bigint")
    assert [r[0] for r in df.select(mf.safe_divide("a", "b")).collect()] == [None, 1.5, None]


def test_epoch_decoding_threshold(spark):
    ddl = "t bigint"
    assert one(spark, mf.epoch_to_timestamp("t"), 1704067200000, ddl) == dt.datetime(2024, 1, 1)
    assert one(spark, mf.epoch_to_timestamp("t"), 1704067200, ddl) == dt.datetime(2024, 1, 1)
    # Exactly 10^12 is read as seconds (far in the future), so compare as text.
    text = spark.createDataFrame([(10**12,)], ddl).select(mf.epoch_to_timestamp("t").cast("string")).first()[0]
    assert text.startswith("+33658") or text.startswith("33658")
    assert one(spark, mf.epoch_to_date("t"), 1704153599, ddl) == dt.date(2024, 1, 1)
    assert one(spark, mf.epoch_to_date("t"), 1704153600000, ddl) == dt.date(2024, 1, 2)
    assert one(spark, mf.epoch_to_date("t"), None, ddl) is None


def test_region_labels(spark):
    df = spark.createDataFrame([("EUW1_1",), ("euw1_2",), ("NA1_3",), ("JP1_4",), ("KR_5",), ("plain",), (None,)], "m string")
    got = [r[0] for r in df.select(mf.region_label("m")).collect()]
    assert got == ["Europe", "Europe", "North America", "Japan", "Other", "Other", "Other"]
    assert [r[0] for r in df.select(mf.platform_prefix("m")).collect()][:6] == ["EUW1", "EUW1", "NA1", "JP1", "KR", "PLAIN"]


def test_keys_ids_and_text(spark):
    df = spark.createDataFrame([("m", "p", True), ("m", None, None)], "a string, b string, w boolean")
    assert [r[0] for r in df.select(mf.composite_key("a", "b")).collect()] == ["m|p", None]
    assert [r[0] for r in df.select(mf.short_id("a")).collect()] == ["m...", "m..."]
    assert [r[0] for r in df.select(mf.short_id("b")).collect()] == ["p...", None]
    assert [r[0] for r in df.select(mf.bool_to_text("w")).collect()] == ["true", None]


def test_patch_of(spark):
    df = spark.createDataFrame([("16.7.649.7432",), ("14.1",), ("15",), (None,)], "v string")
    assert [r[0] for r in df.select(mf.patch_of("v")).collect()] == ["16.7", "14.1", "15", None]


def test_sql_over_views_with_bound_values(spark, odd):
    rows = [r for r in brute.rows(odd, "participants") if r["win"]]
    gold = sorted(r["gold_earned"] for r in rows if r["gold_earned"] is not None)
    middle = (gold[(len(gold) - 1) // 2] + gold[len(gold) // 2]) / 2
    want = {}
    for r in rows:
        if r["champion"] is not None:
            frugal, wins = want.get(r["champion"], (0, 0))
            want[r["champion"]] = (frugal + (r["gold_earned"] is not None and r["gold_earned"] < middle), wins + 1)
    got = {r[0]: (r[1], r[2]) for r in spark_rows(jobs.sql_over_views(spark, odd))}
    assert got == {c: n for c, n in want.items() if n[1] >= 5}


def test_exact_halves_round_away_from_zero(spark):
    df = spark.createDataFrame([(23, 40), (2300, 160), (-1, 8), (5, 0), (None, 3)], "a long, b long")
    assert [r[0] for r in df.select(mf.ratio2("a", "b")).collect()] == [0.58, 14.38, -0.13, None, None]


def test_sql_over_views_requires_all_tables(spark, tmp_root):
    with pytest.raises(MissingInputError):
        sql_over_views(spark, tmp_root, "SELECT 1")


def test_metric_pairs_union(spark, sf001):
    got = spark_rows(jobs.metric_pairs(spark, sf001))
    for pair, job in (
        ("damage_vs_win_rate", jobs.champion_damage_vs_win_rate),
        ("kda_vs_win_rate", jobs.player_kda_vs_win_rate),
        ("gold_vs_damage", jobs.champion_gold_vs_damage),
    ):
        assert_same_bag([r[1:] for r in got if r[0] == pair], spark_rows(job(spark, sf001)))
    assert {r[0] for r in got} == {"damage_vs_win_rate", "kda_vs_win_rate", "gold_vs_damage"}


def test_package_is_shipped_once_per_application(spark):
    from matchlens.session import ship_package

    ship_package(spark)
    ship_package(spark)
    shipped = [f for f in spark.sparkContext.listFiles if f.endswith("matchlens.zip")]
    assert len(shipped) == 1
