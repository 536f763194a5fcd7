"""Expected-result SQL (DuckDB dialect) for the exact reports in ``breakdowns.py``."""

from .dashboard_sql import EPOCH_TS, REGION_CASE

# First two dot-separated parts of a version string.
PATCH = """CASE WHEN {col} IS NULL THEN NULL
        WHEN strpos({col}, '.') = 0 THEN {col}
        ELSE split_part({col}, '.', 1) || '.' || split_part({col}, '.', 2) END"""

CHAMPION_STATS_ROLLUP_SQL = f"""
SELECT CAST(2 - GROUPING(region) - GROUPING(champion) AS INTEGER) AS level, region, champion,
       COUNT(*) AS games, CAST(SUM(CASE WHEN win THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       ROUND(100.0 * SUM(CASE WHEN win THEN 1 ELSE 0 END) / COUNT(*), 2) AS win_rate
FROM (SELECT {REGION_CASE.format(col='match_id')} AS region, champion, win FROM participants)
GROUP BY ROLLUP (region, champion)
"""

CHAMPION_WIN_RATE_BY_PATCH_SQL = f"""
SELECT {PATCH.format(col='m.game_version')} AS patch, p.champion, COUNT(*) AS games,
       CAST(SUM(CASE WHEN p.win THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       ROUND(100.0 * SUM(CASE WHEN p.win THEN 1 ELSE 0 END) / COUNT(*), 2) AS win_rate
FROM participants p JOIN matches m ON p.match_id = m.match_id
GROUP BY 1, 2
"""

VERSION_ADOPTION_BY_DAY_SQL = f"""
WITH d AS (
  SELECT CAST({EPOCH_TS.format(col='game_start_ts')} AS DATE) AS game_date,
         {PATCH.format(col='game_version')} AS patch, COUNT(*) AS matches_count
  FROM matches WHERE game_start_ts IS NOT NULL GROUP BY 1, 2)
SELECT game_date, patch, matches_count,
       ROUND(100.0 * matches_count / SUM(matches_count) OVER (PARTITION BY game_date), 2) AS share
FROM d
"""

ROLE_DISTRIBUTION_SQL = """
SELECT team_position, COUNT(*) AS rows,
       ROUND(100.0 * COUNT(*) / (SELECT COUNT(*) FROM participant_batch), 2) AS share
FROM participant_batch GROUP BY team_position
"""

PLAYER_CHAMPION_POOL_SQL = """
WITH g AS (
  SELECT puuid, champion, COUNT(*) AS games,
         CAST(SUM(CASE WHEN win THEN 1 ELSE 0 END) AS BIGINT) AS wins
  FROM participants WHERE puuid IS NOT NULL GROUP BY puuid, champion)
SELECT puuid, champion, games, wins, ROUND(100.0 * wins / games, 2) AS win_rate,
       CAST(ROW_NUMBER() OVER (PARTITION BY puuid ORDER BY games DESC, champion ASC NULLS LAST) AS INTEGER)
         AS pool_rank
FROM g
"""

METRIC_WIN_CORRELATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{m}' AS metric, COUNT(*) AS n,
       CASE WHEN COUNT(*) >= 2 AND var_pop({m}) > 0 AND var_pop(CAST(win AS INTEGER)) > 0
            THEN corr({m}, CAST(win AS INTEGER)) END AS correlation
FROM participants WHERE {m} IS NOT NULL AND win IS NOT NULL"""
    for m in ["kills", "deaths", "assists", "gold_earned", "total_damage_to_champions", "vision_score"]
)

DAILY_ACTIVE_PLAYERS_SQL = f"""
WITH s AS (
  SELECT match_id, min({EPOCH_TS.format(col='game_start_ts')}) AS start_time
  FROM matches WHERE game_start_ts IS NOT NULL GROUP BY match_id)
SELECT CAST(s.start_time AS DATE) AS game_date, COUNT(DISTINCT p.puuid) AS active_players,
       COUNT(*) AS participant_rows
FROM participants p JOIN s ON p.match_id = s.match_id
WHERE p.puuid IS NOT NULL GROUP BY 1
"""

CHAMPION_PICK_RATE_BY_PATCH_SQL = f"""
WITH pm AS (SELECT DISTINCT match_id, {PATCH.format(col='game_version')} AS patch FROM matches),
picks AS (
  SELECT pm.patch, r.champion, COUNT(*) AS picks
  FROM (SELECT DISTINCT match_id, champion FROM participants WHERE champion IS NOT NULL) r
  JOIN pm ON r.match_id = pm.match_id GROUP BY 1, 2),
totals AS (
  SELECT pm.patch, COUNT(*) AS matches
  FROM (SELECT DISTINCT match_id FROM participants) p JOIN pm ON p.match_id = pm.match_id GROUP BY 1)
SELECT picks.patch, champion, picks, matches, ROUND(100.0 * picks / matches, 2) AS pick_rate
FROM picks JOIN totals ON picks.patch IS NOT DISTINCT FROM totals.patch
"""

PLAYER_ROLE_STATS_SQL = """
SELECT puuid, team_position, COUNT(*) AS games,
       CAST(SUM(CASE WHEN win THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       ROUND(100.0 * SUM(CASE WHEN win THEN 1 ELSE 0 END) / COUNT(*), 2) AS win_rate
FROM participant_batch WHERE puuid IS NOT NULL GROUP BY 1, 2
"""
