"""Reference SQL (DuckDB dialect) for the merge and history jobs."""

from playmart.plans.star_sql import STAGED_USERS_CTE

UPSERT_USERS_LATEST = "WITH " + STAGED_USERS_CTE + """,
b AS (SELECT * FROM staged_users WHERE user_id IS NOT NULL),
t AS (SELECT DISTINCT user_id, first_name, last_name, gender, level, last_updated
      FROM listener_state),
u AS (SELECT *, 1 AS side FROM t UNION ALL SELECT *, 0 AS side FROM b),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, first_name, last_name, gender
        ORDER BY last_updated DESC NULLS LAST, side DESC) AS rn FROM u)
SELECT user_id, first_name, last_name, gender, level, last_updated FROM r WHERE rn = 1"""

USER_LEVEL_HISTORY = """
WITH e AS (SELECT DISTINCT userId, ts, sessionId, itemInSession, level FROM listen_log
           WHERE userId IS NOT NULL AND ts > 0),
o AS (SELECT *, lag(level) OVER (PARTITION BY userId
        ORDER BY ts, sessionId, itemInSession, level) AS prev FROM e),
s AS (SELECT userId, level, ts, sessionId, itemInSession FROM o
      WHERE prev IS NULL OR prev IS DISTINCT FROM level),
p AS (SELECT *, lead(ts) OVER (PARTITION BY userId
        ORDER BY ts, sessionId, itemInSession, level) AS next_ts FROM s)
SELECT CAST(userId AS BIGINT) AS user_id, level,
       make_timestamp(CAST(ts AS BIGINT) * 1000000) AS valid_from,
       make_timestamp(CAST(next_ts AS BIGINT) * 1000000) AS valid_to,
       next_ts IS NULL AS is_current
FROM p"""

ARTIST_LOCATION_HISTORY = """
WITH y AS (
  SELECT artist_id, year, artist_location AS location, artist_latitude AS latitude,
         artist_longitude AS longitude,
         row_number() OVER (PARTITION BY artist_id, year ORDER BY song_id DESC NULLS LAST,
           artist_location DESC NULLS LAST, artist_latitude DESC NULLS LAST,
           artist_longitude DESC NULLS LAST) AS rn
  FROM song_catalog WHERE artist_id IS NOT NULL AND year > 0),
o AS (SELECT *, lag((location, latitude, longitude)) OVER (PARTITION BY artist_id
        ORDER BY year) AS prev FROM y WHERE rn = 1),
s AS (SELECT * FROM o WHERE prev IS NULL OR prev IS DISTINCT FROM (location, latitude, longitude))
SELECT artist_id, location, latitude, longitude, year AS valid_from_year,
       lead(year) OVER (PARTITION BY artist_id ORDER BY year) AS valid_to_year
FROM s"""
