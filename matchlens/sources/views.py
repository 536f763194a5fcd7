"""Running SQL over the stored tables by name.

The three stored tables are registered as temporary views of the session
and the caller's statement runs through ``spark.sql`` with bound
parameters (``:name`` markers), so values never need to be pasted into
the SQL text. All three tables must exist before anything runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from .tables import read_table, require_inputs

STORED = ("players", "matches", "participants")


def register_views(spark: SparkSession, root: str, names: Iterable[str] = STORED, prefix: str = "") -> list[str]:
    """Register ``names`` under ``root`` as temporary views; returns the view names."""
    names = list(names)
    require_inputs(spark, root, names)
    views = []
    for name in names:
        view = f"{prefix}{name}"
        read_table(spark, root, name).createOrReplaceTempView(view)
        views.append(view)
    return views


def sql_over_views(
    spark: SparkSession, root: str, statement: str, args: Mapping[str, object] | None = None
) -> DataFrame:
    """Run ``statement`` over the stored tables, registered as views by name."""
    register_views(spark, root)
    return spark.sql(statement, args=dict(args or {}))


# Champions that win without much gold: a question of its own, with bound values.
FRUGAL_CHAMPIONS_SQL = """
WITH typical AS (SELECT percentile(gold_earned, 0.5) AS gold FROM participants WHERE win)
SELECT p.champion, count_if(p.gold_earned < t.gold) AS frugal_wins, count(*) AS wins
FROM participants p CROSS JOIN typical t
WHERE p.win AND p.champion IS NOT NULL
GROUP BY p.champion
HAVING count(*) >= :min_wins
ORDER BY frugal_wins DESC, p.champion
"""
