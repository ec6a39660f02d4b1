"""Reference SQL (DuckDB dialect) stating what the listening questions return."""

from playmart.plans.star_sql import FACT_CTE, STAGED_USERS_CTE, STRICT_USERS_CTE, TIME_CTE

TOP_SONGS = "WITH " + FACT_CTE + """
SELECT song_id, count(*) AS total_played FROM fact GROUP BY song_id
ORDER BY total_played DESC"""

TOP_SONG_ARTISTS = "WITH " + FACT_CTE + """
SELECT artist_id, song_id, count(*) AS total_played FROM fact GROUP BY artist_id, song_id
ORDER BY total_played DESC"""

TOP_MATCHED_SONGS = "WITH " + FACT_CTE + """,
counts AS (SELECT song_id, count(*) AS total_played FROM fact
           WHERE song_id IS NOT NULL GROUP BY song_id),
ranked AS (SELECT song_id, total_played,
           row_number() OVER (ORDER BY total_played DESC, song_id ASC) AS rank FROM counts)
SELECT CAST(r.rank AS INTEGER) AS rank, r.song_id,
       (SELECT min(title) FROM songs s WHERE s.song_id = r.song_id) AS title, r.total_played
FROM ranked r WHERE r.rank <= 10 ORDER BY r.rank"""

USER_YEAR_FAVORITES = "WITH " + FACT_CTE + """,
counts AS (SELECT user_id, CAST(year(start_time) AS INTEGER) AS year, song_id,
                  count(*) AS total_played
           FROM fact WHERE user_id IS NOT NULL AND start_time IS NOT NULL
             AND song_id IS NOT NULL GROUP BY 1, 2, 3),
ranked AS (SELECT *, rank() OVER (PARTITION BY user_id, year ORDER BY total_played DESC) AS rk
           FROM counts)
SELECT user_id, year, song_id, total_played, CAST(rk AS INTEGER) AS rank FROM ranked
WHERE rk = 1"""

MOST_PLAYED_ARTISTS = "WITH " + FACT_CTE + """
SELECT f.artist_id, a.name, count(*) AS total_played
FROM fact f LEFT JOIN artists a ON a.artist_id = f.artist_id
WHERE f.artist_id IS NOT NULL GROUP BY f.artist_id, a.name
ORDER BY total_played DESC"""

ARTIST_TOP_SONGS = "WITH " + FACT_CTE + """,
counts AS (SELECT artist_id, song_id, count(*) AS total_played FROM fact
           WHERE artist_id IS NOT NULL AND song_id IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, rank() OVER (PARTITION BY artist_id ORDER BY total_played DESC) AS rk
           FROM counts)
SELECT artist_id, song_id, total_played, CAST(rk AS INTEGER) AS rank FROM ranked WHERE rk <= 3"""

USERS_BY_LEVEL = "WITH " + STAGED_USERS_CTE + """
SELECT level, count(DISTINCT user_id) AS n_users FROM users
WHERE user_id IS NOT NULL GROUP BY level"""

USER_COUNT = "WITH " + STAGED_USERS_CTE + """
SELECT count(DISTINCT user_id) AS n_users FROM users"""

GENDER_RATIO = "WITH " + STAGED_USERS_CTE + """,
g AS (SELECT count(DISTINCT CASE WHEN gender = 'M' THEN user_id END) AS n_male,
             count(DISTINCT CASE WHEN gender = 'F' THEN user_id END) AS n_female
      FROM users WHERE user_id IS NOT NULL)
SELECT n_male, n_female,
       CASE WHEN n_female = 0 THEN NULL ELSE CAST(n_male AS DOUBLE) / n_female END AS ratio
FROM g"""

PLAYS_BY_ISO_WEEK = "WITH " + FACT_CTE + ",\n" + TIME_CTE.replace(
    "plays AS (SELECT * FROM listen_log WHERE page = 'NextSong'),\n", "") + """
SELECT t.year, t.week, count(*) AS n_rows, count(DISTINCT f.user_id) AS n_users
FROM fact f JOIN time_dim t ON t.start_time = f.start_time
GROUP BY t.year, t.week"""

PLAYS_BY_GENDER_LEVEL = "WITH " + FACT_CTE + ",\n" + STRICT_USERS_CTE.replace(
    "plays AS (SELECT * FROM listen_log WHERE page = 'NextSong'),\n", "") + """
SELECT u.gender, f.level, count(*) AS n_rows, count(DISTINCT f.user_id) AS n_users
FROM fact f LEFT JOIN users_strict u ON u.user_id = f.user_id
GROUP BY u.gender, f.level"""

TOP_SONG_AWARD = "WITH " + FACT_CTE + """,
c AS (SELECT song_id, artist_id, count(*) AS total_played FROM fact
      WHERE song_id IS NOT NULL AND artist_id IS NOT NULL GROUP BY 1, 2)
SELECT c.artist_id, a.name AS artist_name, c.song_id,
       (SELECT min(title) FROM songs s WHERE s.song_id = c.song_id) AS title, c.total_played
FROM c LEFT JOIN artists a ON a.artist_id = c.artist_id
WHERE c.total_played = (SELECT max(total_played) FROM c)"""
