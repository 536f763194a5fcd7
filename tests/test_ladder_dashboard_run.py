"""League-point changes between ladder snapshots, and the dashboard refresh."""

from __future__ import annotations

import datetime as dt
import json

from matchlens import jobs
from matchlens.plans import dashboard, ladder
from matchlens.sources.tables import Tables

from .compare import assert_same_bag, spark_rows

SCHEMA = "fetch_id bigint, region string, queue string, fetched_at timestamp, status int, body string"


def _page(fid, region, hour, entries, status=200, raw=None):
    body = raw if raw is not None else json.dumps({"entries": entries})
    return (fid, region, "RANKED_SOLO_5x5", dt.datetime(2026, 3, 1, hour), status, body if status == 200 else None)


def test_lp_changes_between_consecutive_snapshots(spark):
    # Made-up snapshots: two ladders, a repeated landing, a failed fetch,
    # an unparsable page, a player listed twice and one leaving the ladder.
    def e(p, lp):
        return {"puuid": p, "leaguePoints": lp}

    rows = [
        _page(1, "euw1", 1, [e("a", 100), e("b", 50)]),
        _page(2, "euw1", 2, [e("a", 120), e("c", 10), e("c", 30), {"leaguePoints": 5}]),
        _page(2, "euw1", 2, [e("a", 120), e("c", 10), e("c", 30), {"leaguePoints": 5}]),
        _page(3, "euw1", 3, [], status=429),
        _page(4, "euw1", 4, [], raw="{not json"),
        _page(5, "euw1", 5, [e("a", 90)]),
        _page(6, "na1", 1, [e("a", 1)]),
    ]
    pages = spark.createDataFrame(rows, SCHEMA)
    got = spark_rows(ladder.ladder_lp_changes(pages).select("region", "fetch_id", "puuid", "league_points", "prev_points", "lp_change"))
    assert_same_bag(
        got,
        [
            ("euw1", 2, "a", 120, 100, 20),
            ("euw1", 2, "c", 30, None, None),
            ("euw1", 5, "a", 90, 120, -30),
        ],
    )


def test_dashboard_run_counts_every_statement(spark, sf001):
    got = dict(spark_rows(jobs.dashboard_run(spark, sf001)))
    t = Tables(spark, sf001)
    each = dashboard.reports(t.participants, t.players, t.matches)
    each |= dashboard.report_views(each)
    assert set(got) == set(each)
    for name, df in each.items():
        assert got[name] == df.count()
