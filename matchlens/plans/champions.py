"""What makes champions win: items, strength given the others in a match, changes over time, and good company."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rate
from ..operators.relational import join_per_key
from ..session import ship_package
from .breakdowns import match_starts
from .documents import champion_duo_win_rates, current_champion_rows


def champion_item_sets(participant_batch: DataFrame, min_games: int = 2) -> DataFrame:
    """Items that players of a champion buy together, one row for each next item that a set suggests.

    Every set of two or more items in at least ``min_games`` builds of a
    champion counts. The sets are mined with FP-growth; items are marked with
    their champion, so builds of different champions have nothing in common.
    """
    builds = (
        participant_batch.where("champion is not null and items is not null")
        .select("match_id", "puuid", "champion", F.array_sort(F.array_distinct(F.array_compact("items"))).alias("items"))
        .distinct()
    ).persist()
    marked = F.transform("items", lambda i: F.concat(i.cast("string"), F.lit("|"), F.col("champion")))
    baskets = builds.select(marked.alias("items"))
    n = max(1, baskets.count())
    sets = FPGrowth(minSupport=min(1.0, (min_games - 0.5) / n)).fit(baskets).freqItemsets
    numbers = F.array_sort(F.transform("items", lambda i: F.substring_index(i, "|", 1).cast("bigint")))
    found = sets.select(
        F.expr("substr(items[0], length(substring_index(items[0], '|', 1)) + 2)").alias("champion"), numbers.alias("items"), F.col("freq").alias("games")
    ).persist()
    total = builds.groupBy("champion").agg(F.count(F.lit(1)).alias("builds"))
    single = found.where(F.size("items") == 1).join(total, "champion").select("champion", F.col("items")[0].alias("next_item"), F.col("games").alias("next_games"), "builds")
    given = found.select("champion", F.col("items").alias("given"), F.col("games").alias("given_games"))
    rules = found.where(F.size("items") > 1).select("champion", "games", "items", F.explode("items").alias("next_item"))
    rules = rules.withColumn("given", F.array_remove("items", F.col("next_item"))).drop("items")
    return rules.join(given, ["champion", "given"]).join(single, ["champion", "next_item"]).select(
        "champion",
        F.array_join("given", ",").alias("given_items"),
        "next_item",
        "games",
        (F.col("games") / F.col("builds")).alias("support"),
        (F.col("games") / F.col("given_games")).alias("confidence"),
        (F.col("games") / F.col("given_games") / (F.col("next_games") / F.col("builds"))).alias("lift"),
    )


def champion_strength_adjusted(participants: DataFrame) -> DataFrame:
    """Factor by which each champion changes its side's odds, team mates and opponents accounted for.

    A match is one example: how often each champion was on the winning side,
    less how often on the losing one. A logistic model without intercept and
    with a penalty of half the squared strengths is fitted to all of them.
    Each example also counts the other way round, so that both results occur.
    """
    rows = participants.where("champion is not null and win is not null").select("match_id", "puuid", "champion", "win").distinct()
    sides = rows.groupBy("match_id", "champion").agg(F.count(F.lit(1)).alias("n"), F.count_if("win").alias("won"))
    rated = sides.groupBy("match_id").agg(F.sum("n").alias("all"), F.sum("won").alias("wins")).where("wins > 0 and wins < all")
    sides = join_per_key(sides, rated.select("match_id"), ["match_id"]).persist()
    games = {r["champion"]: r["games"] for r in sides.groupBy("champion").agg(F.sum("n").alias("games")).orderBy("champion").collect()}
    schema = "champion string, games bigint, odds_factor double"
    if not games:
        return participants.sparkSession.createDataFrame([], schema)
    # One number for each champion of the game.
    surplus = F.map_from_entries(F.collect_list(F.struct("champion", (2 * F.col("won") - F.col("n")).cast("double"))))
    matches = sides.groupBy("match_id").agg(surplus.alias("surplus"))
    values = F.transform(F.array(*map(F.lit, games)), lambda c: F.coalesce(F.try_element_at("surplus", c), F.lit(0.0)))
    matches = matches.select(values.alias("values"))
    sign = F.explode(F.array(F.lit(1.0), F.lit(-1.0)))
    examples = matches.select("values", sign.alias("sign")).select(
        array_to_vector(F.transform("values", lambda v: v * F.col("sign"))).alias("features"), (F.col("sign") > 0).cast("double").alias("label")
    ).persist()
    n = examples.count() / 2
    model = LogisticRegression(fitIntercept=False, standardization=False, regParam=1 / n, tol=1e-12, maxIter=500).fit(examples)
    found = [(c, g, float(np.exp(b))) for (c, g), b in zip(games.items(), model.coefficients)]
    examples.unpersist()
    sides.unpersist()
    return participants.sparkSession.createDataFrame(found, schema)


CHANGE_COST = 12.0


def steady_periods(games: np.ndarray, wins: np.ndarray, change_cost: float = CHANGE_COST, slack: float = 1e-9) -> list[int]:
    """First days of the periods of steady win rate with the lowest total cost.

    A period costs -2 times the log-likelihood of its results, each change
    ``change_cost``. Of totals within ``slack`` of the lowest, the one with the
    fewest periods holds, then the one with the earliest changes.
    """
    n = len(games)
    g, w = (np.append(0, np.cumsum(x)).astype(float) for x in (games, wins))

    def cost(start: int) -> np.ndarray:
        """Cost of the periods from ``start`` up to each later day."""
        played, won = g[start + 1 :] - g[start], w[start + 1 :] - w[start]
        lost = played - won
        return -2 * (won * np.log(np.where(won > 0, won, 1) / played) + lost * np.log(np.where(lost > 0, lost, 1) / played))

    costs = [cost(i) for i in range(n)]
    # rest[p][i]: lowest cost of the days from i on, cut into p + 1 periods.
    rest = [np.array([c[-1] for c in costs] + [np.inf])]
    lowest = rest[0][0]
    while len(rest) < n and change_cost * len(rest) < lowest:
        last = rest[-1]
        rest.append(np.array([change_cost + (costs[i] + last[i + 1 :]).min() for i in range(n)] + [np.inf]))
        lowest = min(lowest, rest[-1][0])
    left = next(p for p, totals in enumerate(rest) if totals[0] <= lowest + slack)
    starts, at, spent = [0], 0, 0.0
    while left:
        totals = spent + costs[at] + change_cost + rest[left - 1][at + 1 :]
        stop = int(np.flatnonzero(totals <= lowest + slack)[0])
        spent += costs[at][stop] + change_cost
        at, left = at + stop + 1, left - 1
        starts.append(at)
    return starts


def champion_win_rate_shifts(participants: DataFrame, matches: DataFrame) -> DataFrame:
    """Periods of steady win rate of each champion, by UTC day.

    Results are counted by champion and day first, so a champion's task gets
    one row for each day, however many games there are.
    """
    ship_package(participants.sparkSession)
    rows = participants.where("champion is not null and win is not null").select("match_id", "puuid", "champion", "win").distinct()
    day = F.floor(F.col("start_s") / 86_400).cast("int").alias("day")
    days = join_per_key(rows, match_starts(matches), ["match_id"]).groupBy("champion", day).agg(
        F.count(F.lit(1)).alias("games"), F.count_if("win").alias("wins")
    )

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        starts = steady_periods(rows["games"].to_numpy(), rows["wins"].to_numpy())
        period = np.zeros(len(rows), np.int32)
        period[starts] = 1
        return rows.assign(period_no=np.cumsum(period))

    periods = days.groupBy("champion").applyInPandas(cut, "champion string, day int, games bigint, wins bigint, period_no int")
    return periods.groupBy("champion", "period_no").agg(
        F.date_from_unix_date(F.min("day")).alias("first_day"),
        F.date_from_unix_date(F.max("day")).alias("last_day"),
        F.sum("games").alias("games"),
        F.sum("wins").alias("wins"),
    ).withColumn("win_rate", rate(F.col("wins"), F.col("games")))


def best_groups(surplus: np.ndarray, least: float = 1e-6) -> np.ndarray:
    """Group number of each node, so that no single move and no merger raises the surplus within groups."""
    n = len(surplus)
    group = np.arange(n)
    while True:
        moved = True
        while moved:
            moved = False
            for i in range(n):
                # One more place than groups can take: a group of its own.
                gains = np.bincount(group, surplus[i], n + 1)
                free = next(g for g in range(n + 1) if not (group == g).any())
                gains[free] = 0.0
                best = int(np.argmax(gains))
                if gains[best] > gains[group[i]] + least:
                    group[i], moved = best, True
        group = np.unique(group, return_inverse=True)[1]
        member = np.eye(n)[group]
        between = np.triu(member.T @ surplus @ member, 1)
        a, b = np.unravel_index(int(np.argmax(between)), between.shape)
        if between[a, b] <= least:
            return group
        group[group == b] = a


def duo_synergy_network(match_pages: DataFrame) -> DataFrame:
    """Groups of champions that win together more often than their own win rates suggest.

    The pairs are counted on the cluster. What is left is one number for each
    two champions of the game, and those are grouped in one place, in the order
    of their names.
    """
    spark = match_pages.sparkSession
    own = current_champion_rows(match_pages).groupBy("champion").agg((F.count_if("win") / F.count(F.lit(1))).alias("share"))
    pairs = champion_duo_win_rates(match_pages)
    for side in ("a", "b"):
        pairs = pairs.join(own.select(F.col("champion").alias(f"champion_{side}"), F.col("share").alias(f"share_{side}")), f"champion_{side}")
    surplus = F.col("wins") - F.col("games") * (F.col("share_a") + F.col("share_b")) / 2
    found = pairs.select("champion_a", "champion_b", surplus.alias("surplus")).collect()
    names = sorted({name for r in found for name in r[:2]})
    place = {name: i for i, name in enumerate(names)}
    table = np.zeros((len(names), len(names)))
    for a, b, value in found:
        table[place[a], place[b]] = table[place[b], place[a]] = value
    rows: list[tuple] = []
    if names:
        group = best_groups(table)
        for i, name in enumerate(names):
            members = np.flatnonzero(group == group[i])
            rows.append((name, names[members[0]], len(members), float(table[i, members].sum())))
    return spark.createDataFrame(rows, "champion string, group_name string, group_size bigint, surplus_wins double")
