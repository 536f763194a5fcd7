"""Expected-result SQL (DuckDB dialect) for the writes in ``storage.py``: what reads back."""

from .dashboard_sql import REGION_CASE

PARTICIPANT_ROWS_SQL = """
SELECT match_id, puuid, champion, kills, deaths, assists, gold_earned,
       total_damage_to_champions, vision_score, win
FROM participants
"""

MATCH_ROWS_SQL = """
SELECT match_id, game_mode, game_version, game_duration, game_start_ts FROM matches
"""

PARTICIPANTS_WITH_REGION_SQL = f"""
SELECT match_id, puuid, champion, kills, deaths, assists, gold_earned,
       total_damage_to_champions, vision_score, win, {REGION_CASE.format(col='match_id')} AS region
FROM participants
"""

LOADED_ROW_COUNTS_SQL = """
SELECT 'players' AS table_name, COUNT(*) AS rows_count FROM players
UNION ALL SELECT 'matches', COUNT(*) FROM matches
UNION ALL SELECT 'participants', COUNT(*) FROM participants
"""
