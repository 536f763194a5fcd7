"""Queries over a built table where one key holds a third of the rows.

The rows are made up for the test: one match id carries a third of all
participant rows, one player appears in most matches, dimension keys are
repeated, and NULL keys, NULL results and orphan rows are mixed in. Each
job is compared with its expected-result SQL run by DuckDB on the same rows.
"""

from __future__ import annotations

from functools import partial

import duckdb
import pandas as pd
import pytest

from matchlens import schemas
from matchlens.plans import breakdowns, dashboard, quality
from matchlens.plans import breakdowns_sql as bsql
from matchlens.plans import quality_sql as qsql

from . import plain_reports
from .compare import assert_same_bag, assert_same_list, duck_rows, spark_rows


def _tables():
    participants = []
    for i in range(300):
        match = "EUW1_HOT" if i % 3 == 0 else f"NA1_{i % 40}"
        player = "hot" if i % 2 == 0 else (None if i % 17 == 0 else f"p{i % 23}")
        win = None if i % 11 == 0 else (i % 4 < 2)
        champ = None if i % 29 == 0 else f"C{i % 7}"
        participants.append((match, player, champ, i % 9, i % 5, i % 13, 5000 + i, 10000 + 7 * i, i % 31, win))
    participants.append(("JP1_ORPHAN", "p1", "C1", 1, 0, 1, 1, 1, 1, True))
    players = [("hot",), ("hot",), ("hot",)] + [(f"p{i}",) for i in range(20)] + [(None,)]
    matches = [("EUW1_HOT", "CLASSIC", "16.1.1", 1800, 1_772_000_000_000)] * 5
    matches += [(f"NA1_{i}", "ARAM", f"16.{i % 3}.7", 900 + i, 1_772_000_000 + 3600 * i) for i in range(40)]
    matches += [("NA1_3", "ARAM", "16.9.1", None, None)]
    return participants, players, matches


@pytest.fixture(scope="module")
def hot(spark):
    p, u, m = _tables()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, rows, schema in (
        ("participants", p, schemas.PARTICIPANTS),
        ("players", u, schemas.PLAYERS),
        ("matches", m, schemas.MATCHES),
    ):
        frame = pd.DataFrame(rows, columns=schema.names)
        for f in schema:
            if f.dataType.typeName() == "long":
                frame[f.name] = frame[f.name].astype("Int64")
            elif f.dataType.typeName() == "boolean":
                frame[f.name] = frame[f.name].astype("boolean")
        con.register(f"{name}_frame", frame)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {name}_frame")
    return (
        spark.createDataFrame(p, schemas.PARTICIPANTS),
        spark.createDataFrame(u, schemas.PLAYERS),
        spark.createDataFrame(m, schemas.MATCHES),
        con,
    )


CASES = {
    "overview": (lambda p, u, m: dashboard.overview(p, u, m), plain_reports.overview, False),
    "region_summary": (lambda p, u, m: dashboard.region_summary(p, m), plain_reports.region_summary, True),
    "player_stats": (lambda p, u, m: dashboard.player_stats(p, min_games=1), partial(plain_reports.player_stats, min_games=1), True),
    "orphan_audit": (lambda p, u, m: quality.orphan_audit(p, m, u), qsql.ORPHAN_AUDIT_SQL, False),
    "duplicate_key_audit": (lambda p, u, m: quality.duplicate_key_audit(u, m, p), plain_reports.duplicate_key_audit, False),
    "participants_per_match": (lambda p, u, m: quality.participants_per_match(p), plain_reports.participants_per_match, True),
    "champion_win_rate_by_patch": (
        lambda p, u, m: breakdowns.champion_win_rate_by_patch(p, m), bsql.CHAMPION_WIN_RATE_BY_PATCH_SQL, False
    ),
    "champion_pick_rate_by_patch": (
        lambda p, u, m: breakdowns.champion_pick_rate_by_patch(p, m), bsql.CHAMPION_PICK_RATE_BY_PATCH_SQL, False
    ),
    "daily_active_players": (lambda p, u, m: breakdowns.daily_active_players(p, m), bsql.DAILY_ACTIVE_PLAYERS_SQL, False),
    "player_champion_pool": (lambda p, u, m: breakdowns.player_champion_pool(p), bsql.PLAYER_CHAMPION_POOL_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_hot_key_table_matches_expected_sql(hot, name):
    p, u, m, con = hot
    job, query, ordered = CASES[name]
    got = spark_rows(job(p, u, m))
    if callable(query):
        tables = [[r.asDict() for r in t.collect()] for t in (p, u, m)]
        want = query(*tables)
    else:
        want = duck_rows(con, query)
    if ordered:
        assert_same_list(got, want)
    else:
        assert_same_bag(got, want)
