"""Plain-Python versions of the dashboard reports and key audits, used as expected results.

They loop over row dicts and round with exact fractions, halves away from
zero: slow and simple, for small test data only.
"""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

REGIONS = {"EUW1": "Europe", "NA1": "North America", "JP1": "Japan"}
REGION_ORDER = ["Europe", "North America", "Japan", "Other"]


def two_places(num, den):
    if num is None or not den:
        return None
    exact = Fraction(num) / Fraction(den) * 100
    return (1 if exact >= 0 else -1) * int(abs(exact) + Fraction(1, 2)) / 100


def total(rows, column):
    values = [r[column] for r in rows if r[column] is not None]
    return (sum(values) if values else None), len(values)


def mean(rows, column):
    return two_places(*total(rows, column))


def win_rate(rows):
    return two_places(100 * sum(r["win"] is True for r in rows), len(rows))


def kda(rows):
    kills, deaths, assists = (total(rows, c)[0] for c in ("kills", "deaths", "assists"))
    return None if kills is None or assists is None else two_places(kills + assists, deaths)


def grouped(rows, key):
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    return groups


def region(match_id):
    return REGIONS.get((match_id or "").split("_")[0].upper(), "Other")


def top(rows, measure, key, n):
    """Largest measure first, NULL last; ties by key ascending, NULL last."""
    def order(r):
        m, k = r[measure], r[key]
        return (m is None, -(m or 0), k is None, k or "")
    return sorted(rows, key=order)[:n]


def champion_row(champion, rows):
    return (
        champion, len(rows), win_rate(rows), mean(rows, "kills"), mean(rows, "deaths"), mean(rows, "assists"),
        kda(rows), mean(rows, "gold_earned"), mean(rows, "total_damage_to_champions"), mean(rows, "vision_score"),
    )


def champion_stats(participants, players=None, matches=None, min_games=10):
    groups = grouped(participants, lambda r: r["champion"])
    return top([champion_row(c, g) for c, g in groups.items() if len(g) >= min_games], 1, 0, 30)


def champion_stats_by_region(participants, players=None, matches=None):
    groups = grouped(participants, lambda r: (region(r["match_id"]), r["champion"]))
    return [(where, *champion_row(c, g)) for (where, c), g in groups.items() if len(g) >= 10]


def player_stats(participants, players=None, matches=None, min_games=5):
    found = []
    for player, g in grouped(participants, lambda r: r["puuid"]).items():
        games = len({r["match_id"] for r in g} - {None})
        if games >= min_games:
            sums = [total(g, c)[0] for c in ("kills", "deaths", "assists")]
            means = [mean(g, c) for c in ("gold_earned", "total_damage_to_champions", "vision_score")]
            short = None if player is None else player[:12] + "..."
            found.append((player, games, win_rate(g), *sums, kda(g), *means, short))
    return top(found, 1, 0, 30)


def combat_stats(participants, players=None, matches=None):
    columns = ("kills", "deaths", "assists", "total_damage_to_champions", "gold_earned", "vision_score")
    groups = grouped(participants, lambda r: r["champion"])
    rows = [(c, len(g), *(mean(g, x) for x in columns)) for c, g in groups.items() if len(g) >= 10]
    return top(rows, 5, 0, 30)


def vision_ranking(participants, players=None, matches=None):
    return top(combat_stats(participants), 7, 0, 30)


def overview(participants, players, matches):
    known = defaultdict(int)
    for p in players:
        known[p["puuid"]] += 1
    by_match = grouped(matches, lambda m: m["match_id"])
    known.pop(None, None)
    by_match.pop(None, None)
    rows = won = seconds = timed = 0
    for r in participants:
        copies, dim = known.get(r["puuid"], 1), by_match.get(r["match_id"])
        weight = copies * len(dim or [0])
        rows += weight
        won += weight * (r["win"] is True)
        durations = [m["game_duration"] for m in dim or [] if m["game_duration"] is not None]
        seconds += copies * sum(durations)
        timed += copies * len(durations)
    seen = [{r[c] for r in participants} for c in ("puuid", "match_id", "champion")]
    return [(
        len(seen[0] & set(known)), len(seen[1] & set(by_match)), rows, len(seen[2] - {None}),
        two_places(seconds, 60 * timed), two_places(100 * won, rows),
    )]


def region_summary(participants, players, matches):
    by_region = grouped(matches, lambda m: region(m["match_id"]))
    found = []
    for where, g in grouped(participants, lambda r: region(r["match_id"])).items():
        m = by_region.get(where)
        ids, people, champions = ({r[c] for r in g} - {None} for c in ("match_id", "puuid", "champion"))
        seconds, timed = total(m, "game_duration") if m else (None, 0)
        n = len({x["match_id"] for x in m} - {None}) if m else len(ids)
        found.append((where, n, len(g), len(people), len(champions), win_rate(g), two_places(seconds, 60 * timed)))
    return sorted(found, key=lambda r: REGION_ORDER.index(r[0]))


def pairs(rows, x, y, games=1):
    return [(r[0], r[x], r[y], r[games]) for r in rows]


def champion_damage_vs_win_rate(participants, players=None, matches=None):
    return pairs(champion_stats(participants), 8, 2)


def player_kda_vs_win_rate(participants, players=None, matches=None):
    return pairs(player_stats(participants), 6, 2)


def champion_gold_vs_damage(participants, players=None, matches=None):
    return pairs(combat_stats(participants), 6, 5)


def duplicate_key_audit(participants, players, matches):
    def row(name, keys):
        distinct = len(set(keys) - {None})
        return name, len(keys), distinct, len(keys) - distinct

    both = [None if None in (r["match_id"], r["puuid"]) else (r["match_id"], r["puuid"]) for r in participants]
    return [
        row("players", [p["puuid"] for p in players]),
        row("matches", [m["match_id"] for m in matches]),
        row("participants", both),
    ]


def participants_per_match(participants, players=None, matches=None):
    sizes = defaultdict(int)
    for g in grouped(participants, lambda r: r["match_id"]).values():
        sizes[len(g)] += 1
    return sorted(sizes.items())
