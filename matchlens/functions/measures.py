"""Aggregate measures used across the match reports.

- ``win_rate``: 100 x share of rows whose ``win`` is true; NULL counts as a loss.
- ``kda``: (sum kills + sum assists) / sum deaths, a ratio of sums, NULL when
  the deaths sum is 0 or NULL.
- ``avg_*``: means that skip NULL.

Every measure is rounded to two places, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .scalar import ratio2


def win_flag(win: str = "win") -> Column:
    """1 when ``win`` is true, else 0 (NULL counts as a loss)."""
    return F.when(F.col(win), 1).otherwise(0)


def wins(win: str = "win") -> Column:
    return F.sum(win_flag(win)).cast("bigint")


def win_rate(win: str = "win") -> Column:
    return ratio2(100 * F.sum(win_flag(win)), F.count(F.lit(1)))


def rate(part: Column, whole: Column) -> Column:
    """100 x part / whole, rounded."""
    return ratio2(100 * part, whole)


def kda(kills: str = "kills", deaths: str = "deaths", assists: str = "assists") -> Column:
    return ratio2(F.sum(kills) + F.sum(assists), F.sum(deaths))


def avg2(c: str) -> Column:
    return ratio2(F.sum(c), F.count(c))


def champion_measures() -> list[Column]:
    """The per-group measures of the champion report, in column order."""
    return [
        F.count(F.lit(1)).alias("games"),
        win_rate().alias("win_rate"),
        avg2("kills").alias("avg_kills"),
        avg2("deaths").alias("avg_deaths"),
        avg2("assists").alias("avg_assists"),
        kda().alias("kda"),
        avg2("gold_earned").alias("avg_gold"),
        avg2("total_damage_to_champions").alias("avg_damage"),
        avg2("vision_score").alias("avg_vision"),
    ]
