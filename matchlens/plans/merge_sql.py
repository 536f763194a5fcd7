"""Expected-result SQL (DuckDB dialect) for the match-table merges in ``merge.py``."""

# Header of every usable landed document (status 200, a JSON object with an
# info object and a matchId), with its landing order columns.
USABLE_HEADERS = """
SELECT json_extract_string(body, '$.metadata.matchId') AS match_id,
       json_extract_string(body, '$.info.gameMode') AS game_mode,
       json_extract_string(body, '$.info.gameVersion') AS game_version,
       TRY_CAST(json_extract(body, '$.info.gameDuration') AS BIGINT) AS game_duration,
       TRY_CAST(json_extract(body, '$.info.gameStartTimestamp') AS BIGINT) AS game_start_ts,
       fetched_at, fetch_id
FROM match_pages
WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
  AND json_type(body, '$.info') = 'OBJECT'
  AND json_extract_string(body, '$.metadata.matchId') IS NOT NULL
"""

DERIVE_MATCHES_SQL = f"""
SELECT match_id, game_mode, game_version, game_duration, game_start_ts
FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY fetched_at, fetch_id) AS rn
      FROM ({USABLE_HEADERS}))
WHERE rn = 1
"""

LATEST_HEADERS_SQL = f"""
SELECT match_id, game_mode, game_version, game_duration, game_start_ts
FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
      FROM ({USABLE_HEADERS}))
WHERE rn = 1
"""

MERGE_MATCH_BATCH_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT match_id, game_mode, game_version, game_duration, game_start_ts FROM matches
  UNION ALL
  {DERIVE_MATCHES_SQL})
"""

UPSERT_MATCHES_FROM_DOCUMENTS_SQL = f"""
WITH h AS ({LATEST_HEADERS_SQL})
SELECT match_id, game_mode, game_version, game_duration, game_start_ts FROM matches m
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.match_id = m.match_id)
UNION ALL
SELECT * FROM h
"""

DERIVE_PLAYERS_SQL = "SELECT DISTINCT puuid FROM participants"
