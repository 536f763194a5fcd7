"""Expected-result SQL (DuckDB dialect) for the data-quality reports in ``quality.py``."""

from ..schemas import MATCHES, PARTICIPANTS

ORPHAN_AUDIT_SQL = """
SELECT 'participants_without_match' AS check_name, COUNT(*) AS problem_rows
FROM participants p WHERE NOT EXISTS (SELECT 1 FROM matches m WHERE m.match_id = p.match_id)
UNION ALL
SELECT 'participants_without_player', COUNT(*)
FROM participants p WHERE NOT EXISTS (SELECT 1 FROM players u WHERE u.puuid = p.puuid)
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'players' AS table_name, COUNT(*) AS rows_count FROM players
UNION ALL SELECT 'matches', COUNT(*) FROM matches
UNION ALL SELECT 'participants', COUNT(*) FROM participants
"""

TABLE_PROFILE_SQL = f"""
SELECT 'players' AS table_name, COUNT(*) AS rows_count, 1 AS columns_count, 'puuid' AS column_names FROM players
UNION ALL SELECT 'matches', COUNT(*), {len(MATCHES)}, '{",".join(MATCHES.names)}' FROM matches
UNION ALL SELECT 'participants', COUNT(*), {len(PARTICIPANTS)}, '{",".join(PARTICIPANTS.names)}' FROM participants
"""

VALUE_COUNTS_SQL = """
SELECT champion AS value, COUNT(*) AS cnt FROM participants WHERE champion IS NOT NULL
GROUP BY champion ORDER BY cnt DESC, value
"""

FETCH_STATUS_SUMMARY_SQL = """
SELECT 'ladder_pages' AS source, status, COUNT(*) AS responses, COUNT(body) AS with_body,
       CAST(NULL AS BIGINT) AS total_attempts
FROM (SELECT DISTINCT * FROM ladder_pages) GROUP BY status
UNION ALL
SELECT 'summoner_pages', status, COUNT(*), COUNT(body), CAST(NULL AS BIGINT)
FROM (SELECT DISTINCT * FROM summoner_pages) GROUP BY status
UNION ALL
SELECT 'history_pages', status, COUNT(*), COUNT(body), CAST(SUM(attempts) AS BIGINT)
FROM (SELECT DISTINCT * FROM history_pages) GROUP BY status
UNION ALL
SELECT 'match_pages', status, COUNT(*), COUNT(body), CAST(SUM(attempts) AS BIGINT)
FROM (SELECT DISTINCT * FROM match_pages) GROUP BY status
"""


def _null_profile(table: str, columns: list[str]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) AS rows, "
        f"COUNT(*) - COUNT({c}) AS null_count, "
        f"ROUND(100.0 * (COUNT(*) - COUNT({c})) / COUNT(*), 2) AS null_share FROM {table}"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


COLUMN_NULL_PROFILE_SQL = (
    _null_profile("matches", MATCHES.names)
    + "\nUNION ALL\n"
    + _null_profile("participants", PARTICIPANTS.names)
)

LATE_DOCUMENT_REPORT_SQL = """
WITH d AS (
  SELECT DISTINCT fetch_id, fetched_at, body FROM match_pages
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'),
h AS (
  SELECT fetch_id, fetched_at,
         json_extract_string(body, '$.metadata.matchId') AS match_id,
         json_type(body, '$.info') AS info_type,
         TRY_CAST(json_extract(body, '$.info.gameStartTimestamp') AS BIGINT) AS st,
         TRY_CAST(json_extract(body, '$.info.gameDuration') AS BIGINT) AS dur
  FROM d),
e AS (
  SELECT fetch_id, match_id, fetched_at,
         CASE WHEN st > 1000000000000 THEN epoch_ms(st) ELSE epoch_ms(st * 1000) END
           + to_seconds(dur) AS game_end
  FROM h
  WHERE info_type = 'OBJECT' AND match_id IS NOT NULL AND st IS NOT NULL AND dur IS NOT NULL)
SELECT fetch_id, match_id, game_end, fetched_at,
       CAST(floor((epoch_us(fetched_at) - epoch_us(game_end)) / 1000000.0) AS BIGINT) AS lateness_seconds,
       floor((epoch_us(fetched_at) - epoch_us(game_end)) / 1000000.0) > 86400 AS is_late
FROM e
"""
