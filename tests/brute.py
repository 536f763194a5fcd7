"""Plain-Python versions of the document and ladder queries, used as expected results in tests.

They read the landed tables with pyarrow, parse bodies with ``json`` and
loop over rows: slow and simple, for small test data only.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pyarrow.parquet as pq

REQUIRED = [
    "puuid",
    "championName",
    "kills",
    "deaths",
    "assists",
    "goldEarned",
    "totalDamageDealtToChampions",
    "visionScore",
    "win",
]


def rows(root: str, table: str) -> list[dict]:
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def parse(body):
    if body is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def usable(doc) -> bool:
    return (
        doc is not None
        and isinstance(doc.get("info"), dict)
        and isinstance(doc.get("metadata"), dict)
        and doc["metadata"].get("matchId") is not None
    )


def participant_rows(doc) -> list[tuple]:
    out = []
    match_id = doc["metadata"]["matchId"]
    for p in doc["info"].get("participants") or []:
        if not isinstance(p, dict) or any(k not in p for k in REQUIRED):
            break
        out.append(
            (
                match_id,
                p["puuid"],
                p["championName"],
                p["kills"],
                p["deaths"],
                p["assists"],
                p["goldEarned"],
                p["totalDamageDealtToChampions"],
                p["visionScore"],
                p["win"],
            )
        )
    return out


def flatten_participants(root: str) -> list[tuple]:
    out = []
    for r in rows(root, "match_pages"):
        if r["status"] != 200:
            continue
        doc = parse(r["body"])
        if usable(doc):
            out.extend(participant_rows(doc))
    return out


def _order(r):
    return (r["fetched_at"], r["fetch_id"])


def latest_usable(root: str) -> dict[str, dict]:
    best: dict[str, tuple] = {}
    for r in rows(root, "match_pages"):
        if r["status"] != 200:
            continue
        doc = parse(r["body"])
        if not usable(doc):
            continue
        key = doc["metadata"]["matchId"]
        if key not in best or _order(r) > best[key][0]:
            best[key] = (_order(r), doc)
    return {k: v[1] for k, v in best.items()}


def derive_matches(root: str) -> list[tuple]:
    first: dict[str, tuple] = {}
    for r in rows(root, "match_pages"):
        if r["status"] != 200:
            continue
        doc = parse(r["body"])
        if not usable(doc):
            continue
        key = doc["metadata"]["matchId"]
        if key not in first or _order(r) < first[key][0]:
            first[key] = (_order(r), doc)
    out = []
    for key, (_, doc) in first.items():
        info = doc["info"]
        out.append(
            (key, info.get("gameMode"), info.get("gameVersion"), info.get("gameDuration"), info.get("gameStartTimestamp"))
        )
    return out


def team_totals(root: str) -> list[tuple]:
    groups: dict[tuple, list] = defaultdict(list)
    for key, doc in latest_usable(root).items():
        for p in doc["info"].get("participants") or []:
            groups[(key, p.get("teamId"))].append(p)
    out = []
    for (key, team), ps in groups.items():

        def total(k):
            vals = [p.get(k) for p in ps if p.get(k) is not None]
            return sum(vals) if vals else None

        wins = [p.get("win") for p in ps if p.get("win") is not None]
        win = None if not wins else any(wins)
        out.append(
            (key, team, len(ps), total("kills"), total("deaths"), total("assists"), total("goldEarned"),
             total("totalDamageDealtToChampions"), win)
        )
    return out


def _complete(doc) -> list[dict]:
    out = []
    for p in doc["info"].get("participants") or []:
        if not isinstance(p, dict) or any(k not in p for k in REQUIRED):
            break
        out.append(p)
    return out


def round2(x: float) -> float:
    """Two places, half away from zero (Python's round() is half-to-even)."""
    scaled = x * 100
    return (math.floor(scaled + 0.5) if scaled >= 0 else -math.floor(-scaled + 0.5)) / 100


def _rate(wins, games):
    return round2(100.0 * wins / games)


def champion_duo_win_rates(root: str) -> list[tuple]:
    stats: dict[tuple, list] = defaultdict(lambda: [0, 0])
    for doc in latest_usable(root).values():
        teams: dict = defaultdict(lambda: defaultdict(list))
        for p in _complete(doc):
            if p["championName"] is not None:
                teams[p.get("teamId")][p["championName"]].append(p["win"] is True)
        for champs in teams.values():
            names = sorted(champs)
            for i, a in enumerate(names):
                for b in names[i + 1 :]:
                    s = stats[(a, b)]
                    s[0] += 1
                    s[1] += int(all(champs[a]) and all(champs[b]))
    return [(a, b, g, w, _rate(w, g)) for (a, b), (g, w) in stats.items()]


def lane_matchup_win_rates(root: str) -> list[tuple]:
    stats: dict[tuple, list] = defaultdict(lambda: [0, 0])
    for doc in latest_usable(root).values():
        if doc["info"].get("gameMode") != "CLASSIC":
            continue
        lanes: dict = defaultdict(lambda: {100: [], 200: []})
        for p in _complete(doc):
            pos = p.get("teamPosition")
            if pos and p.get("teamId") in (100, 200):
                lanes[pos][p["teamId"]].append(p)
        for pos, sides in lanes.items():
            if len(sides[100]) == 1 and len(sides[200]) == 1:
                a, b = sides[100][0], sides[200][0]
                for me, them in ((a, b), (b, a)):
                    s = stats[(pos, me["championName"], them["championName"])]
                    s[0] += 1
                    s[1] += int(me["win"] is True)
    return [(pos, c, o, g, w, _rate(w, g)) for (pos, c, o), (g, w) in stats.items()]


def ladder_entries(root: str) -> list[tuple]:
    seen = set()
    out = []
    for r in rows(root, "ladder_pages"):
        if r["status"] != 200 or r["fetch_id"] in seen:
            continue
        seen.add(r["fetch_id"])
        doc = parse(r["body"])
        if doc is None:
            continue
        for i, e in enumerate(doc.get("entries") or [], start=1):
            out.append(
                (r["fetch_id"], r["region"], r["queue"], r["fetched_at"], i, e.get("summonerId"), e.get("puuid"),
                 e.get("leaguePoints"), e.get("wins"), e.get("losses"), e.get("rank"))
            )
    return out


def top_ladder_players(root: str, region="euw1", queue="RANKED_SOLO_5x5", n=20) -> list[tuple]:
    pages = [r for r in rows(root, "ladder_pages") if r["status"] == 200 and r["region"] == region and r["queue"] == queue]
    if not pages:
        return []
    page = max(pages, key=_order)
    doc = parse(page["body"]) or {}
    entries = list(enumerate(doc.get("entries") or []))
    entries.sort(key=lambda ie: (-(ie[1].get("leaguePoints") or 0) if ie[1].get("leaguePoints") is not None else float("inf"), ie[0]))
    return [
        (k, e.get("puuid"), e.get("summonerId"), e.get("leaguePoints"))
        for k, (_, e) in enumerate(entries[:n], start=1)
    ]


def resolve_puuid(root: str) -> list[tuple]:
    ids = {(e[1], e[5]) for e in ladder_entries(root) if e[5] is not None}
    best: dict = {}
    for r in rows(root, "summoner_pages"):
        if r["status"] != 200:
            continue
        key = (r["region"], r["summoner_id"])
        if key not in best or _order(r) > _order(best[key]):
            best[key] = r
    out = []
    for key in ids:
        doc = parse(best[key]["body"]) if key in best else None
        out.append((key[0], key[1], doc.get("puuid") if doc else None))
    return out


def recent_match_ids(root: str, count=20) -> list[tuple]:
    best: dict = {}
    for r in rows(root, "history_pages"):
        if r["status"] != 200:
            continue
        if r["puuid"] not in best or _order(r) > _order(best[r["puuid"]]):
            best[r["puuid"]] = r
    out = []
    for puuid, r in best.items():
        try:
            ids = json.loads(r["body"]) if r["body"] is not None else None
        except ValueError:
            ids = None
        if not isinstance(ids, list):
            continue
        out.extend((puuid, i, m) for i, m in enumerate(ids[:count], start=1))
    return out


def collect_match_ids(root: str, players_count=10, matches_per_player=5) -> list[tuple]:
    top = [t for t in top_ladder_players(root, n=players_count) if t[1] is not None]
    hist = defaultdict(list)
    for puuid, pos, m in recent_match_ids(root, matches_per_player):
        hist[puuid].append((pos, m))
    return [(rank, puuid, pos, m) for rank, puuid, _, _ in top for pos, m in hist.get(puuid, [])]


def collect_matches(root: str, players_count=10, matches_per_player=5) -> list[tuple]:
    best: dict = {}
    for r in rows(root, "match_pages"):
        if r["status"] != 200:
            continue
        if r["match_id"] not in best or _order(r) > _order(best[r["match_id"]]):
            best[r["match_id"]] = r
    return [
        (rank, puuid, pos, m, best[m]["fetch_id"])
        for rank, puuid, pos, m in collect_match_ids(root, players_count, matches_per_player)
        if m in best
    ]


def ingest_participants(root: str, players_count=500, matches_per_player=10) -> list[tuple]:
    bodies = {r["fetch_id"]: r["body"] for r in rows(root, "match_pages") if r["status"] == 200}
    out = []
    for _, _, _, _, fetch_id in collect_matches(root, players_count, matches_per_player):
        doc = parse(bodies[fetch_id])
        if usable(doc):
            out.extend(participant_rows(doc))
    return out


def canonical(value) -> str | None:
    """Compact JSON with keys sorted at every depth, non-ASCII kept."""
    if value is None:
        return None
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _start_seconds(ts):
    return ts / 1000.0 if ts > 10**12 else float(ts)


def player_games(root: str) -> dict[str, list[tuple]]:
    starts: dict = {}
    for m in rows(root, "matches"):
        if m["game_start_ts"] is not None:
            s = _start_seconds(m["game_start_ts"])
            starts[m["match_id"]] = min(s, starts.get(m["match_id"], s))
    pairs: dict = {}
    for p in rows(root, "participants"):
        if p["puuid"] is None or p["match_id"] not in starts:
            continue
        key = (p["puuid"], p["match_id"])
        pairs[key] = pairs.get(key, False) or (p["win"] is True)
    games = defaultdict(list)
    for (puuid, mid), win in pairs.items():
        games[puuid].append((starts[mid], mid, win))
    for g in games.values():
        g.sort()
    return games


def player_win_streaks(root: str) -> list[tuple]:
    out = []
    for puuid, g in player_games(root).items():
        best = {True: 0, False: 0}
        cur, n = None, 0
        for _, _, w in g:
            n = n + 1 if w == cur else 1
            cur = w
            best[w] = max(best[w], n)
        out.append((puuid, len(g), best[True], best[False]))
    return out


def player_sessions(root: str, gap=7200) -> list[tuple]:
    import datetime as dt

    def instant(s):
        return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=round(s * 1_000_000))

    out = []
    for puuid, g in player_games(root).items():
        sessions = []
        for s, _, _ in g:
            if sessions and s - sessions[-1][1] <= gap:
                sessions[-1][1] = s
                sessions[-1][2] += 1
            else:
                sessions.append([s, s, 1])
        out.extend((puuid, i, instant(a), instant(b), n) for i, (a, b, n) in enumerate(sessions, start=1))
    return out


def player_recent_form(root: str, last_n=20) -> list[tuple]:
    import datetime as dt

    out = []
    for puuid, g in player_games(root).items():
        recent = g[-last_n:]
        wins = sum(1 for *_, w in recent if w)
        last = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=round(recent[-1][0] * 1_000_000))
        out.append((puuid, len(recent), wins, _rate(wins, len(recent)), last))
    return out


def coplay_components(root: str) -> list[tuple]:
    parent: dict = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_match = defaultdict(set)
    for p in rows(root, "participants"):
        if p["puuid"] is not None:
            parent.setdefault(p["puuid"], p["puuid"])
            by_match[p["match_id"]].add(p["puuid"])
    for members in by_match.values():
        members = sorted(members)
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(list)
    for x in parent:
        comp[find(x)].append(x)
    out = []
    for members in comp.values():
        smallest = min(m.encode("utf-8") for m in members).decode("utf-8")
        out.extend((m, smallest, len(members)) for m in members)
    return out


def win_graph_fixed_point(root: str, damping=0.85) -> dict[str, float]:
    """Exact PageRank with never-losing players' mass spread evenly, by a linear solve."""
    import numpy as np

    results = {(p["match_id"], p["puuid"], p["win"]) for p in rows(root, "participants")
               if p["puuid"] is not None and p["win"] is not None}
    by_match = defaultdict(list)
    for m, u, w in results:
        by_match[m].append((u, w))
    players = sorted({u for rs in by_match.values() for u, _ in rs
                      if any(w for _, w in rs) and any(not w for _, w in rs) and len({x for x, _ in rs}) == len(rs)})
    idx = {u: i for i, u in enumerate(players)}
    n = len(players)
    M = np.zeros((n, n))
    losses = np.zeros(n)
    rated = [rs for rs in by_match.values()
             if any(w for _, w in rs) and any(not w for _, w in rs) and len({x for x, _ in rs}) == len(rs)]
    for rs in rated:
        for u, w in rs:
            if not w:
                losses[idx[u]] += 1
    for rs in rated:
        ws = [idx[u] for u, w in rs if w]
        for u, w in rs:
            if not w:
                for j in ws:
                    M[j, idx[u]] += 1.0 / losses[idx[u]] / len(ws)
    dangling = np.where(losses == 0, 1.0 / n, 0.0)
    G = damping * (M + np.outer(np.ones(n), dangling)) + (1 - damping) / n * np.ones((n, n))
    vals, vecs = np.linalg.eig(G)
    v = np.real(vecs[:, np.argmax(np.real(vals))])
    v = v / v.sum()
    return {u: v[i] for u, i in idx.items()}


def stream_participants(root: str) -> list[tuple]:
    return [r for doc in latest_usable(root).values() for r in participant_rows(doc)]


def stream_matches_per_hour(root: str) -> list[tuple]:
    import datetime as dt

    hours = defaultdict(set)
    for key, doc in latest_usable(root).items():
        ts = doc["info"].get("gameStartTimestamp")
        if ts is None:
            continue
        h = int(_start_seconds(ts) // 3600) * 3600
        hours[dt.datetime(1970, 1, 1) + dt.timedelta(seconds=h)].add(key)
    return [(h, len(ms)) for h, ms in hours.items()]


def stream_champion_stats(root: str) -> list[tuple]:
    acc = defaultdict(lambda: [0, 0, 0, 0, 0, False])
    for r in stream_participants(root):
        a = acc[r[2]]
        a[0] += 1
        a[1] += int(r[9] is True)
        if r[3] is not None:
            a[2] += r[3]
        if r[5] is not None:
            a[3] += r[5]
        if r[4] is not None:
            a[4] += r[4]
            a[5] = True
    out = []
    for champ, (g, w, k, s, d, has_d) in acc.items():
        kda = round2((k + s) / d) if has_d and d else None
        out.append((champ, g, w, _rate(w, g), kda))
    return out


# ------------------------------------------------ upkeep, ladders, activity


def strings(body) -> list[str]:
    try:
        found = json.loads(body or "")
    except ValueError:
        return []
    return found if isinstance(found, list) and all(isinstance(x, str) for x in found) else []


def plan_next_match_fetches(root: str) -> list[tuple]:
    listed = defaultdict(set)
    for r in rows(root, "history_pages"):
        if r["status"] == 200:
            for match in strings(r["body"]):
                listed[match].add(r["puuid"])
    asked = defaultdict(dict)
    done = set()
    for r in rows(root, "match_pages"):
        asked[r["match_id"]][r["fetch_id"]] = r
        if r["status"] == 200 and usable(parse(r["body"])):
            done.add(r["match_id"])
    out = []
    for match in (listed.keys() | asked.keys()) - done:
        tries = list(asked.get(match, {}).values())
        last = max(tries, key=_order)["status"] if tries else None
        out.append((match, len(listed.get(match, ())), sum(t["attempts"] for t in tries), last))
    return out


STORED = "match_id puuid champion kills deaths assists gold_earned total_damage_to_champions vision_score win".split()


def stored_participants(root: str) -> list[tuple]:
    return [tuple(r[c] for c in STORED) for r in rows(root, "participants")]


def reconcile_stored_participants(root: str) -> list[tuple]:
    stored, landed = set(stored_participants(root)), set(stream_participants(root))
    out = []
    for match in {r[0] for r in stored | landed}:
        a, b = ({r for r in side if r[0] == match} for side in (stored, landed))
        outcome = "stored only" if not b else "landed only" if not a else "same" if a == b else "different"
        out.append((match, len(a), len(b), len(a & b), outcome))
    return out


def ladder_pages_in_order(root: str) -> dict[str, list[tuple]]:
    """Per league: (fetched_at, fetch_id, entries) of each usable snapshot."""
    leagues = defaultdict(dict)
    for r in rows(root, "ladder_snapshots"):
        doc = parse(r["body"])
        if r["status"] == 200 and doc and isinstance(doc.get("entries"), list):
            leagues[r["league_id"]][r["fetch_id"]] = (r["fetched_at"], r["fetch_id"], doc["entries"])
    return {league: sorted(pages.values(), key=lambda p: p[:2]) for league, pages in leagues.items()}


def _highest(points: list) -> int | None:
    return max((p for p in points if p is not None), default=None)


def _listed(entries: list[dict], key: str) -> dict[str, int | None]:
    points = defaultdict(list)
    for e in entries:
        if e.get(key) is not None:
            points[e[key]].append(e.get("leaguePoints"))
    return {who: _highest(p) for who, p in points.items()}


def ladder_membership_periods(root: str) -> list[tuple]:
    out = []
    for league, pages in ladder_pages_in_order(root).items():
        listed = [_listed(entries, "summonerId") for _, _, entries in pages]
        for who in set().union(*listed):
            number, at = 0, 0
            while at < len(pages):
                if who not in listed[at]:
                    at += 1
                    continue
                stop = at
                while stop < len(pages) and who in listed[stop]:
                    stop += 1
                number += 1
                points = [listed[i][who] for i in range(at, stop)]
                left = pages[stop][0] if stop < len(pages) else None
                out.append((league, who, number, pages[at][0], pages[stop - 1][0], left, stop - at, points[0], points[-1], _highest(points)))
                at = stop
    return out


def match_starts(root: str) -> dict[str, float]:
    starts = defaultdict(list)
    for r in rows(root, "matches"):
        if r["game_start_ts"] is not None:
            starts[r["match_id"]].append(_start_seconds(r["game_start_ts"]))
    return {match: min(found) for match, found in starts.items()}


def ladder_points_at_match(root: str) -> list[tuple]:
    pages = [(at, number, league, _listed(e, "puuid")) for league, found in ladder_pages_in_order(root).items() for at, number, e in found]
    by_player = defaultdict(list)
    for at, number, league, listed in pages:
        for who, points in listed.items():
            by_player[who].append((at.timestamp(), number, league, at, points))
    starts = match_starts(root)
    out = []
    for match, who in {(r["match_id"], r["puuid"]) for r in rows(root, "participants") if r["puuid"] is not None}:
        if match in starts:
            before = [p for p in by_player[who] if p[0] < starts[match]]
            league, at, points = max(before, key=lambda p: p[:2])[2:] if before else (None, None, None)
            out.append((match, who, round(starts[match] * 1000), league, at, points))
    return out


def player_elo_by_period(root: str) -> list[tuple]:
    starts = match_starts(root)
    teams = defaultdict(set)
    for r in rows(root, "participants"):
        if r["puuid"] is not None and r["win"] is not None and r["match_id"] in starts:
            teams[r["match_id"]].add((r["puuid"], r["win"]))
    days = defaultdict(list)
    for match, found in teams.items():
        won, lost = ({p for p, win in found if win is side} for side in (True, False))
        if won and lost and not won & lost:
            days[starts[match] // 86_400].append((won, lost))
    rating, games = defaultdict(lambda: 1500.0), defaultdict(int)
    for day in sorted(days):
        moved = defaultdict(float)
        for won, lost in days[day]:
            ahead = sum(rating[p] for p in won) / len(won) - sum(rating[p] for p in lost) / len(lost)
            gain = 32 * (1 - 1 / (1 + 10 ** (-ahead / 400)))
            for p in won | lost:
                moved[p] += gain if p in won else -gain
                games[p] += 1
        for p, change in moved.items():
            rating[p] += change
    return [(p, rating[p], games[p]) for p in games]


def player_retention_curve(root: str) -> list[tuple]:
    starts = match_starts(root)
    seen = defaultdict(list)
    for r in rows(root, "participants"):
        if r["puuid"] is not None and r["match_id"] in starts:
            seen[r["puuid"]].append(starts[r["match_id"]])
    latest = max((max(s) for s in seen.values()), default=0)
    lives = [(int((max(s) - min(s)) // 604_800), latest - max(s) > 28 * 86_400) for s in seen.values()]
    out, share = [], 1.0
    for week in sorted({w for w, _ in lives}):
        risk, lost = sum(w >= week for w, _ in lives), sum(w == week and gone for w, gone in lives)
        share *= 1 - lost / risk
        out.append((week, risk, lost, sum(w == week for w, _ in lives) - lost, share))
    return out


def champion_item_sets(root: str, least: int = 2) -> list[tuple]:
    from itertools import combinations

    builds = defaultdict(set)
    for r in rows(root, "participant_batch"):
        if r["champion"] is not None and r["items"] is not None:
            builds[r["champion"]].add((r["match_id"], r["puuid"], frozenset(i for i in r["items"] if i is not None)))
    out = []
    for champion, found in builds.items():
        counts = defaultdict(int)
        for *_, items in found:
            for size in range(len(items) + 1):
                for part in combinations(sorted(items), size):
                    counts[part] += 1
        for items, n in counts.items():
            if len(items) > 1 and n >= least:
                for item in items:
                    given = tuple(i for i in items if i != item)
                    sure = n / counts[given]
                    out.append((champion, ",".join(map(str, given)), item, n, n / len(found), sure, sure / (counts[item,] / len(found))))
    return out


def backfill_participant_details(root: str) -> list[tuple]:
    found: dict[str, dict[tuple, list]] = {"document": defaultdict(list), "batch": defaultdict(list)}
    for match_id, doc in latest_usable(root).items():
        for p in doc["info"].get("participants") or []:
            details = (p.get("teamId"), p.get("teamPosition"), p.get("totalMinionsKilled"))
            found["document"][match_id, p.get("puuid"), p.get("championName")].append(details)
    for r in rows(root, "participant_batch"):
        found["batch"][r["match_id"], r["puuid"], r["champion"]].append((r["team_id"], r["team_position"], None))
    out = []
    for r in rows(root, "participants"):
        key = (r["match_id"], r["puuid"], r["champion"])
        source = next((s for s in found if None not in key and key in found[s]), None)
        values = [{v for v in column if v is not None} for column in zip(*found[source][key])] if source else [set()] * 3
        out.append((*r.values(), *(v.pop() if len(v) == 1 else None for v in map(set, values)), source))
    return out


def player_directory(root: str) -> list[tuple]:
    seen = defaultdict(list)
    for r in rows(root, "players"):
        seen[r["puuid"]]
    for match_id, doc in latest_usable(root).items():
        start = doc["info"].get("gameStartTimestamp")
        for pos, p in enumerate(doc["info"].get("participants") or []):
            seen[p.get("puuid")].append((-math.inf if start is None else start, match_id, -pos, p))
    seen.pop(None, None)
    names = {"EUW1": "Europe", "NA1": "North America", "JP1": "Japan"}

    def most(values: list[str]) -> str | None:
        return min(set(values), key=lambda v: (-values.count(v), v), default=None)

    out = []
    for puuid, games in seen.items():
        named = max((g for g in games if g[3].get("gameName") is not None), key=lambda g: g[:3], default=(0, 0, 0, {}))[3]
        matches = {g[1] for g in games}
        region = most([names.get(m.split("_")[0].upper(), "Other") for m in matches])
        position = most([g[3]["teamPosition"] for g in games if g[3].get("teamPosition")])
        out.append((puuid, named.get("gameName"), named.get("tagLine"), region, position, len(matches)))
    return out
