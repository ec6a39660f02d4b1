"""Reference SQL (DuckDB dialect) for catalog reports, join audits and integrity checks."""

from playmart.plans.star_sql import (
    FACT_CTE, PLAYS_CTE, SONGS_CTE, STAGED_ARTISTS_CTE, TIME_CTE)

ARTIST_CATALOG_SUMMARY = "WITH " + SONGS_CTE + """
SELECT artist_id, count(DISTINCT song_id) AS n_songs, count(*) AS n_versions,
       min(CASE WHEN year > 0 THEN year END) AS first_year,
       max(CASE WHEN year > 0 THEN year END) AS last_year, avg(duration) AS avg_duration
FROM songs WHERE artist_id IS NOT NULL GROUP BY artist_id"""

CATALOG_BY_DECADE = "WITH " + SONGS_CTE + """
SELECT CAST(CASE WHEN year > 0 THEN year - year % 10 END AS INTEGER) AS decade,
       count(DISTINCT song_id) AS n_songs, avg(duration) AS avg_duration
FROM songs GROUP BY 1"""

CONFLICTING_SONG_VERSIONS = """
SELECT song_id, count(DISTINCT (title, artist_id, year, duration)) AS n_versions,
       min(duration) AS min_duration, max(duration) AS max_duration,
       min(year) AS min_year, max(year) AS max_year
FROM song_catalog GROUP BY song_id
HAVING count(DISTINCT (title, artist_id, year, duration)) > 1"""

TITLE_COLLISIONS = "WITH " + PLAYS_CTE + ",\n" + SONGS_CTE + """,
shared AS (SELECT title, count(DISTINCT song_id) AS n_songs, count(*) AS n_song_rows
           FROM songs GROUP BY title HAVING count(DISTINCT song_id) > 1)
SELECT s.title, s.n_songs, s.n_song_rows,
       (SELECT count(*) FROM plays p WHERE p.song = s.title) AS n_plays
FROM shared s"""

ARTIST_NAME_COLLISIONS = "WITH " + PLAYS_CTE + ",\n" + STAGED_ARTISTS_CTE + """,
shared AS (SELECT name, count(*) AS n_artists FROM artists WHERE name IS NOT NULL
           GROUP BY name HAVING count(*) > 1)
SELECT s.name, s.n_artists, (SELECT count(*) FROM plays p WHERE p.artist = s.name) AS n_plays
FROM shared s"""

SONGPLAY_FANOUT_AUDIT = "WITH " + PLAYS_CTE + ",\n" + SONGS_CTE + ",\n" + STAGED_ARTISTS_CTE + """,
f AS (SELECT CAST(greatest((SELECT count(*) FROM songs s WHERE s.title = p.song), 1)
                * greatest((SELECT count(*) FROM artists a WHERE a.name = p.artist), 1) AS BIGINT)
             AS fanout FROM plays p)
SELECT fanout, count(*) AS n_plays, fanout * count(*) AS n_rows FROM f GROUP BY fanout"""

ROLLING_7DAY_SONG_PLAYS = "WITH " + FACT_CTE + """,
d AS (SELECT song_id, CAST(start_time AS DATE) AS day, count(*) AS plays_day FROM fact
      WHERE song_id IS NOT NULL AND start_time IS NOT NULL GROUP BY 1, 2)
SELECT a.song_id, a.day, a.plays_day,
       (SELECT sum(b.plays_day) FROM d b WHERE b.song_id = a.song_id
          AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day) AS plays_7d
FROM d a"""

TRENDING_SONGS_WEEKLY = "WITH " + FACT_CTE + """,
w AS (SELECT CAST(date_trunc('week', start_time) AS DATE) AS week_start, song_id,
             count(*) AS plays FROM fact
      WHERE song_id IS NOT NULL AND start_time IS NOT NULL GROUP BY 1, 2),
j AS (SELECT a.week_start, a.song_id, a.plays, coalesce(b.plays, 0) AS prev_plays
      FROM w a LEFT JOIN w b ON b.song_id = a.song_id
        AND b.week_start = CAST(a.week_start - INTERVAL 7 DAY AS DATE)),
r AS (SELECT *, row_number() OVER (PARTITION BY week_start
        ORDER BY plays - prev_plays DESC, song_id ASC) AS rank FROM j)
SELECT week_start, CAST(rank AS INTEGER) AS rank, song_id, plays, prev_plays FROM r
WHERE rank <= 10"""

KEY_VIOLATIONS = "WITH " + FACT_CTE + ",\n" + TIME_CTE.replace(
    "plays AS (SELECT * FROM listen_log WHERE page = 'NextSong'),\n", "") + """,
numbered AS (SELECT row_number() OVER () AS songplay_id FROM fact),
k AS (
  SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, count(*) AS n_rows
  FROM users GROUP BY user_id HAVING user_id IS NULL OR count(*) > 1
  UNION ALL
  SELECT 'songs', song_id, count(*) FROM songs GROUP BY song_id
  HAVING song_id IS NULL OR count(*) > 1
  UNION ALL
  SELECT 'artists', artist_id, count(*) FROM artists GROUP BY artist_id
  HAVING artist_id IS NULL OR count(*) > 1
  UNION ALL
  SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S'), count(*) FROM time_dim
  GROUP BY start_time HAVING start_time IS NULL OR count(*) > 1
  UNION ALL
  SELECT 'songplays', CAST(songplay_id AS VARCHAR), count(*) FROM numbered
  GROUP BY songplay_id HAVING songplay_id IS NULL OR count(*) > 1)
SELECT * FROM k"""

ORPHAN_KEYS = "WITH " + FACT_CTE + ",\n" + TIME_CTE.replace(
    "plays AS (SELECT * FROM listen_log WHERE page = 'NextSong'),\n", "") + """
SELECT 'user_id' AS fk_column, CAST(user_id AS VARCHAR) AS key_value, count(*) AS n_rows
FROM fact WHERE user_id IS NOT NULL
  AND user_id NOT IN (SELECT user_id FROM listener_state WHERE user_id IS NOT NULL)
GROUP BY user_id
UNION ALL
SELECT 'start_time', strftime(start_time, '%Y-%m-%d %H:%M:%S'), count(*)
FROM fact WHERE start_time IS NOT NULL
  AND start_time NOT IN (SELECT start_time FROM time_dim WHERE start_time IS NOT NULL)
GROUP BY start_time"""

LISTENER_STATE_DRIFT = "WITH " + PLAYS_CTE + """,
l AS (SELECT CAST(userId AS BIGINT) AS user_id, level AS log_level, ts AS log_ts,
        row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS LAST,
          sessionId DESC NULLS LAST, itemInSession DESC NULLS LAST, level DESC NULLS LAST,
          lastName DESC NULLS LAST, firstName DESC NULLS LAST, gender DESC NULLS LAST) AS rn
      FROM plays WHERE userId IS NOT NULL),
s AS (SELECT user_id, level AS stored_level, last_updated AS stored_updated,
        row_number() OVER (PARTITION BY user_id ORDER BY last_updated DESC NULLS LAST,
          last_name DESC NULLS LAST, level DESC NULLS LAST) AS rn
      FROM listener_state)
SELECT s.user_id, s.stored_level, s.stored_updated, l.log_level, l.log_ts,
       l.log_ts > s.stored_updated AS log_newer
FROM s JOIN l ON l.user_id = s.user_id AND l.rn = 1
WHERE s.rn = 1 AND s.stored_level IS DISTINCT FROM l.log_level"""

DUPLICATE_FILE_DELIVERIES = """
WITH f AS (SELECT source_file, min(arrived_at) AS arrived, count(*) AS n_lines,
             string_agg(CAST(line_no AS VARCHAR) || ':' || coalesce(body, '<NULL>'), chr(1)
                        ORDER BY line_no) AS content
           FROM log_json GROUP BY source_file),
o AS (SELECT *, first_value(source_file) OVER (PARTITION BY content
        ORDER BY arrived, source_file) AS original_file FROM f)
SELECT source_file, original_file, n_lines FROM o WHERE source_file <> original_file"""

