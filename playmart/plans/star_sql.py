"""Reference SQL (DuckDB dialect) stating what the star builders return.

Each constant runs over views named after the input tables (``listen_log``,
``song_catalog``) and is used by the tests to check the DataFrame plans.
"""

PLAYS_CTE = """plays AS (SELECT * FROM listen_log WHERE page = 'NextSong')"""

SONGS_CTE = """songs AS (
  SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog)"""

STAGED_ARTISTS_CTE = """artist_pick AS (
  SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude,
         row_number() OVER (PARTITION BY artist_id ORDER BY year DESC NULLS LAST,
           song_id DESC NULLS LAST, artist_name DESC NULLS LAST,
           artist_location DESC NULLS LAST, artist_latitude DESC NULLS LAST,
           artist_longitude DESC NULLS LAST) AS rn
  FROM song_catalog WHERE artist_id IS NOT NULL AND year > 0),
staged_artists AS (
  SELECT ids.artist_id, p.artist_name AS name, p.artist_location AS location,
         CASE WHEN p.artist_id IS NULL THEN 0.0 ELSE p.artist_latitude END AS latitude,
         CASE WHEN p.artist_id IS NULL THEN 0.0 ELSE p.artist_longitude END AS longitude,
         CAST(0 AS INTEGER) AS year
  FROM (SELECT DISTINCT artist_id FROM song_catalog WHERE artist_id IS NOT NULL) ids
  LEFT JOIN artist_pick p ON p.artist_id = ids.artist_id AND p.rn = 1),
artists AS (SELECT artist_id, name, location, latitude, longitude FROM staged_artists)"""

STAGED_USERS_CTE = PLAYS_CTE + """,
user_seeds AS (SELECT DISTINCT userId, firstName, lastName, gender FROM plays),
user_pick AS (
  SELECT userId, level, ts, row_number() OVER (PARTITION BY userId ORDER BY
    ts DESC NULLS LAST, sessionId DESC NULLS LAST, itemInSession DESC NULLS LAST,
    level DESC NULLS LAST) AS rn
  FROM plays WHERE userId IS NOT NULL AND ts > 0),
staged_users AS (
  SELECT CAST(s.userId AS BIGINT) AS user_id, s.firstName AS first_name,
         s.lastName AS last_name, s.gender, c.level,
         CAST(COALESCE(c.ts, 0) AS BIGINT) AS last_updated
  FROM user_seeds s LEFT JOIN user_pick c ON c.userId = s.userId AND c.rn = 1),
users AS (SELECT user_id, first_name, last_name, gender, level FROM staged_users)"""

STRICT_USERS_CTE = PLAYS_CTE + """,
strict_pick AS (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS LAST,
    sessionId DESC NULLS LAST, itemInSession DESC NULLS LAST, level DESC NULLS LAST,
    lastName DESC NULLS LAST, firstName DESC NULLS LAST, gender DESC NULLS LAST) AS rn
  FROM plays WHERE userId IS NOT NULL),
users_strict AS (
  SELECT CAST(userId AS BIGINT) AS user_id, firstName AS first_name,
         lastName AS last_name, gender, level
  FROM strict_pick WHERE rn = 1)"""

# Fact rows without ids: plays x title matches x artist-name matches.
FACT_CTE = STAGED_USERS_CTE + ",\n" + SONGS_CTE + ",\n" + STAGED_ARTISTS_CTE + """,
fact AS (
  SELECT make_timestamp(CAST(p.ts AS BIGINT) * 1000000) AS start_time,
         CAST(p.userId AS BIGINT) AS user_id, p.level, s.song_id, s.artist_id,
         p.sessionId AS session_id, p.location, p.userAgent AS user_agent
  FROM plays p
  LEFT JOIN songs s ON p.song = s.title
  LEFT JOIN artists a ON p.artist = a.name)"""

TIME_CTE = PLAYS_CTE + """,
instants AS (SELECT DISTINCT make_timestamp(CAST(ts AS BIGINT) * 1000000) AS start_time FROM plays),
time_dim AS (
  SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
         CAST(day(start_time) AS INTEGER) AS day, CAST(week(start_time) AS INTEGER) AS week,
         CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year,
         CAST(dayofweek(start_time) AS INTEGER) AS weekday
  FROM instants)"""

STAGE_USERS = "WITH " + STAGED_USERS_CTE + "\nSELECT * FROM staged_users"

BUILD_USERS = "WITH " + STAGED_USERS_CTE + "\nSELECT * FROM users"

BUILD_USERS_STRICT = "WITH " + STRICT_USERS_CTE + "\nSELECT * FROM users_strict"

STAGE_ARTISTS = "WITH " + STAGED_ARTISTS_CTE + "\nSELECT * FROM staged_artists"

BUILD_ARTISTS = "WITH " + STAGED_ARTISTS_CTE + "\nSELECT * FROM artists"

BUILD_ARTISTS_STRICT = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude, year
FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY year DESC NULLS LAST,
    song_id DESC NULLS LAST, artist_name DESC NULLS LAST, artist_location DESC NULLS LAST,
    artist_latitude DESC NULLS LAST, artist_longitude DESC NULLS LAST) AS rn
  FROM song_catalog WHERE artist_id IS NOT NULL) t
WHERE rn = 1"""

BUILD_SONGS = "WITH " + SONGS_CTE + "\nSELECT * FROM songs"

BUILD_TIME = "WITH " + TIME_CTE + "\nSELECT * FROM time_dim"
