"""Expected-result SQL (DuckDB dialect) for the dashboard reports.

Each constant states what one report returns, over views named after the
stored tables. The tests run them with DuckDB and compare with the Spark
plans in ``dashboard.py``.
"""

# Region label of a match id, as a reusable SQL fragment.
REGION_CASE = """CASE upper(split_part({col}, '_', 1))
        WHEN 'EUW1' THEN 'Europe' WHEN 'NA1' THEN 'North America'
        WHEN 'JP1' THEN 'Japan' ELSE 'Other' END"""

# Instant of an epoch value that may be milliseconds (above 10^12) or seconds.
EPOCH_TS = """CASE WHEN {col} > 1000000000000 THEN epoch_ms({col})
        ELSE epoch_ms({col} * 1000) END"""

WIN_DISTRIBUTION_SQL = """
SELECT CAST(win AS VARCHAR) AS win, COUNT(*) AS cnt
FROM participants GROUP BY 1 ORDER BY cnt DESC, win DESC NULLS LAST
"""

MATCH_DETAILS_SQL = f"""
SELECT match_id, game_mode, game_version, game_duration, game_start_ts,
       ROUND(game_duration / 60.0, 2) AS duration_min,
       {EPOCH_TS.format(col='game_start_ts')} AS game_start_time
FROM matches
"""

DURATION_HISTOGRAM_SQL = """
WITH x AS (SELECT ROUND(game_duration / 60.0, 2) AS x FROM matches WHERE game_duration IS NOT NULL),
b AS (SELECT min(x) AS lo, (max(x) - min(x)) / 40 AS width FROM x),
binned AS (
  SELECT CAST(CASE WHEN width = 0 THEN 0 ELSE least(floor((x - lo) / width), 39) END AS INTEGER) AS bin,
         lo, width
  FROM x, b)
SELECT bin, lo + bin * width AS bin_start, lo + bin * width + width AS bin_end, COUNT(*) AS cnt
FROM binned GROUP BY bin, lo, width ORDER BY bin
"""

GAME_MODE_COUNTS_SQL = """
SELECT game_mode, COUNT(*) AS cnt FROM matches GROUP BY game_mode
ORDER BY cnt DESC, game_mode NULLS LAST
"""

TOP_GAME_VERSIONS_SQL = """
SELECT game_version, COUNT(*) AS cnt FROM matches GROUP BY game_version
ORDER BY cnt DESC, game_version ASC NULLS LAST LIMIT 20
"""

MATCHES_BY_DAY_SQL = f"""
SELECT CAST({EPOCH_TS.format(col='game_start_ts')} AS DATE) AS game_date,
       COUNT(*) AS matches_count
FROM matches GROUP BY 1 ORDER BY 1 NULLS LAST
"""
