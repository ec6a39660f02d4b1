"""Reference SQL (DuckDB dialect) stating what the activity analytics return."""

TS = "make_timestamp(CAST(ts AS BIGINT) * 1000000)"
DAY = f"CAST({TS} AS DATE)"
MONTH = f"CAST(date_trunc('month', {DAY}) AS DATE)"

DEDUPE_EVENT_LOG = "SELECT DISTINCT * FROM listen_log"

VALIDATE_EVENT_LOG = """
WITH g AS (
  SELECT *, count(*) AS n FROM listen_log GROUP BY ALL),
f AS (
  SELECT n,
    (ts IS NULL OR ts <= 0) AS ts_missing,
    (page = 'NextSong' AND (song IS NULL OR artist IS NULL OR length IS NULL)) AS play_incomplete,
    (page <> 'NextSong' AND lower(trim(page)) = 'nextsong') AS page_variant,
    (auth = 'Logged In' AND userId IS NULL) AS anonymous_login
  FROM g)
SELECT 'ts_missing' AS rule, CAST(coalesce(sum(CASE WHEN ts_missing THEN n END), 0) AS BIGINT) AS n_rows FROM f
UNION ALL SELECT 'play_incomplete', CAST(coalesce(sum(CASE WHEN play_incomplete THEN n END), 0) AS BIGINT) FROM f
UNION ALL SELECT 'page_variant', CAST(coalesce(sum(CASE WHEN page_variant THEN n END), 0) AS BIGINT) FROM f
UNION ALL SELECT 'anonymous_login', CAST(coalesce(sum(CASE WHEN anonymous_login THEN n END), 0) AS BIGINT) FROM f
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM f"""

_PROFILE_COLUMNS = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName",
                    "length", "level", "location", "method", "page", "registration",
                    "sessionId", "song", "status", "ts", "userAgent", "userId"]

EVENT_LOG_PROFILE = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, "
    f"count(DISTINCT {c}) AS n_distinct FROM listen_log" for c in _PROFILE_COLUMNS)

OUT_OF_ORDER_EVENTS = """
WITH r AS (SELECT DISTINCT sessionId, itemInSession, ts FROM listen_log
           WHERE ts IS NOT NULL AND itemInSession IS NOT NULL),
p AS (SELECT a.sessionId, a.itemInSession, a.ts,
             (SELECT max(b.ts) FROM r b WHERE b.sessionId = a.sessionId
                AND b.itemInSession < a.itemInSession) AS max_prior_ts
      FROM r a)
SELECT sessionId AS session_id, itemInSession AS item_in_session, ts, max_prior_ts
FROM p WHERE max_prior_ts > ts"""

PLAYS_BY_HOUR_WEEKDAY = f"""
SELECT CAST(dayofweek({TS}) AS INTEGER) AS weekday, CAST(hour({TS}) AS INTEGER) AS hour,
       count(*) AS n_plays, count(DISTINCT userId) AS n_users
FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1, 2"""

PLAYS_BY_LOCATION = """
SELECT location, count(*) AS n_plays, count(DISTINCT userId) AS n_users
FROM listen_log WHERE page = 'NextSong' GROUP BY location"""

PLAYS_BY_PLATFORM = """
WITH p AS (
  SELECT userId, strpos(userAgent, '(') AS o,
         substr(userAgent, strpos(userAgent, '(') + 1) AS rest
  FROM listen_log WHERE page = 'NextSong')
SELECT CASE WHEN o > 0 AND strpos(rest, ')') > 0
            THEN substr(rest, 1, strpos(rest, ')') - 1) END AS platform,
       count(*) AS n_plays, count(DISTINCT userId) AS n_users
FROM p GROUP BY 1"""

DAILY_ACTIVE_USERS = f"""
SELECT {DAY} AS day, count(DISTINCT userId) AS n_users, count(*) AS n_plays
FROM listen_log WHERE page = 'NextSong' AND userId IS NOT NULL AND ts > 0 GROUP BY 1"""

MONTHLY_ACTIVE_USERS = f"""
SELECT {MONTH} AS month_start, count(DISTINCT userId) AS n_users, count(*) AS n_events
FROM listen_log WHERE userId IS NOT NULL AND ts > 0 GROUP BY 1"""

LISTENING_TIME_BY_LEVEL_MONTH = f"""
SELECT {MONTH} AS month_start, level, count(*) AS n_plays,
       count(DISTINCT userId) AS n_users, sum(length) AS listen_seconds
FROM listen_log WHERE page = 'NextSong' AND ts > 0 GROUP BY 1, 2"""

ERROR_RATE_DAILY = f"""
SELECT {DAY} AS day, count(*) AS n_events,
       count(CASE WHEN status = '404' OR page = 'Error' THEN 1 END) AS n_errors,
       count(CASE WHEN status = '404' OR page = 'Error' THEN 1 END) / count(*) AS error_rate
FROM listen_log WHERE ts > 0 GROUP BY 1"""

SESSION_SUMMARY = f"""
WITH e AS (SELECT DISTINCT * FROM listen_log)
SELECT sessionId AS session_id, min(userId) AS user_id,
       make_timestamp(CAST(min(CASE WHEN ts > 0 THEN ts END) AS BIGINT) * 1000000) AS first_time,
       make_timestamp(CAST(max(CASE WHEN ts > 0 THEN ts END) AS BIGINT) * 1000000) AS last_time,
       count(*) AS n_events, count(CASE WHEN page = 'NextSong' THEN 1 END) AS n_plays,
       coalesce(sum(CASE WHEN page = 'NextSong' THEN length END), 0.0) AS listen_seconds,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN (song, artist) END) AS n_songs
FROM e GROUP BY sessionId"""

INACTIVITY_SESSIONS = """
WITH e AS (SELECT DISTINCT * FROM listen_log WHERE userId IS NOT NULL AND ts > 0),
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY userId ORDER BY ts) IS NULL
                       OR ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) > 1800
                     THEN 1 ELSE 0 END AS new_session FROM e),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY userId ORDER BY ts
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT userId AS user_id, make_timestamp(CAST(min(ts) AS BIGINT) * 1000000) AS session_start,
       make_timestamp(CAST(max(ts) AS BIGINT) * 1000000) AS session_end,
       count(*) AS n_events, count(CASE WHEN page = 'NextSong' THEN 1 END) AS n_plays
FROM s GROUP BY userId, sid"""

USER_ACTIVITY_SUMMARY = """
WITH e AS (SELECT DISTINCT * FROM listen_log WHERE userId IS NOT NULL)
SELECT userId AS user_id,
       make_timestamp(CAST(min(CASE WHEN ts > 0 THEN ts END) AS BIGINT) * 1000000) AS first_seen,
       make_timestamp(CAST(max(CASE WHEN ts > 0 THEN ts END) AS BIGINT) * 1000000) AS last_seen,
       count(*) AS n_events, count(CASE WHEN page = 'NextSong' THEN 1 END) AS n_plays,
       count(DISTINCT sessionId) AS n_sessions,
       coalesce(sum(CASE WHEN page = 'NextSong' THEN length END), 0.0) AS listen_seconds
FROM e GROUP BY userId"""

UPGRADE_CONVERSION = f"""
WITH e AS (SELECT * FROM listen_log WHERE userId IS NOT NULL AND ts > 0),
f AS (SELECT userId, ts, level, row_number() OVER (PARTITION BY userId
        ORDER BY ts, sessionId, itemInSession, level) AS rn FROM e),
u AS (SELECT userId, bool_or(page = 'SubmitUpgrade') AS upgraded FROM e GROUP BY userId),
b AS (SELECT f.userId, {MONTH} AS cohort_month, u.upgraded FROM f JOIN u USING (userId)
      WHERE f.rn = 1 AND f.level = 'free')
SELECT cohort_month, count(*) AS n_free_start,
       count(CASE WHEN upgraded THEN 1 END) AS n_converted,
       count(CASE WHEN upgraded THEN 1 END) / count(*) AS conversion_rate
FROM b GROUP BY cohort_month"""

RETENTION_COHORTS = f"""
WITH m AS (SELECT DISTINCT userId, {MONTH} AS month FROM listen_log
           WHERE userId IS NOT NULL AND ts > 0),
c AS (SELECT userId, min(month) AS cohort_month FROM m GROUP BY userId),
j AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS month_offset,
             m.userId FROM m JOIN c USING (userId)),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT j.cohort_month, j.month_offset, s.cohort_size, count(*) AS n_active
FROM j JOIN s USING (cohort_month) GROUP BY j.cohort_month, j.month_offset, s.cohort_size"""

CHURNED_USERS = """
WITH c AS (SELECT * FROM listen_log WHERE userId IS NOT NULL AND ts > 0
           AND page = 'CancelConfirmed'),
p AS (SELECT userId, ts AS churn_ts, level, row_number() OVER (PARTITION BY userId
        ORDER BY ts ASC, sessionId DESC NULLS LAST, itemInSession DESC NULLS LAST,
        level DESC NULLS LAST) AS rn FROM c),
ch AS (SELECT userId, churn_ts, level AS last_level FROM p WHERE rn = 1),
d AS (SELECT DISTINCT l.* FROM listen_log l JOIN ch USING (userId))
SELECT ch.userId AS user_id, make_timestamp(CAST(ch.churn_ts AS BIGINT) * 1000000) AS churn_time,
       ch.last_level,
       count(CASE WHEN d.page = 'NextSong' AND d.ts < ch.churn_ts THEN 1 END) AS n_plays,
       CAST(floor((ch.churn_ts - min(CASE WHEN d.ts > 0 THEN d.ts END)) / 86400) AS INTEGER) AS days_active
FROM ch JOIN d USING (userId) GROUP BY ch.userId, ch.churn_ts, ch.last_level"""

LEVEL_SPLIT_MONTHLY = f"""
WITH e AS (SELECT *, {MONTH} AS month_start FROM listen_log WHERE userId IS NOT NULL AND ts > 0),
r AS (SELECT userId, month_start, level, row_number() OVER (PARTITION BY userId, month_start
        ORDER BY ts DESC NULLS LAST, sessionId DESC NULLS LAST, itemInSession DESC NULLS LAST,
        level DESC NULLS LAST) AS rn FROM e)
SELECT month_start, level, count(*) AS n_users FROM r WHERE rn = 1 GROUP BY 1, 2"""

NEW_VS_RETURNING_DAILY = f"""
WITH d AS (SELECT DISTINCT userId, {DAY} AS day FROM listen_log
           WHERE userId IS NOT NULL AND ts > 0),
f AS (SELECT userId, min(day) AS first_day FROM d GROUP BY userId)
SELECT d.day, count(CASE WHEN d.day = f.first_day THEN 1 END) AS n_new,
       count(CASE WHEN d.day > f.first_day THEN 1 END) AS n_returning
FROM d JOIN f USING (userId) GROUP BY d.day"""

SONG_CO_PLAY_PAIRS = """
WITH s AS (SELECT DISTINCT sessionId, song FROM listen_log
           WHERE page = 'NextSong' AND song IS NOT NULL AND sessionId IS NOT NULL)
SELECT a.song AS song_a, b.song AS song_b, count(*) AS n_sessions
FROM s a JOIN s b ON a.sessionId = b.sessionId AND a.song < b.song
GROUP BY a.song, b.song HAVING count(*) >= 2"""

SONG_FEEDBACK = """
WITH e AS (SELECT DISTINCT * FROM listen_log),
p AS (SELECT * FROM e WHERE page = 'NextSong'),
f AS (SELECT row_number() OVER () AS id, * FROM e WHERE page IN ('Like', 'Dislike', 'AddToPlaylist')),
m AS (SELECT f.page, p.song, p.artist, row_number() OVER (PARTITION BY f.id ORDER BY p.itemInSession DESC NULLS LAST,
        p.ts DESC NULLS LAST, p.song DESC NULLS LAST, p.artist DESC NULLS LAST) AS place
      FROM f LEFT JOIN p ON p.sessionId = f.sessionId AND p.itemInSession < f.itemInSession)
SELECT song, artist, count(*) FILTER (page = 'NextSong') AS n_plays, count(*) FILTER (page = 'Like') AS n_likes,
  count(*) FILTER (page = 'Dislike') AS n_dislikes, count(*) FILTER (page = 'AddToPlaylist') AS n_playlist_adds
FROM (SELECT song, artist, page FROM p UNION ALL SELECT song, artist, page FROM m WHERE place = 1)
GROUP BY song, artist
"""

SHARED_ACCOUNTS = """
WITH p AS (SELECT DISTINCT userId, sessionId, ts, ceil(length)::BIGINT AS n FROM listen_log
           WHERE page = 'NextSong' AND userId IS NOT NULL AND ts > 0 AND length > 0 AND isfinite(length)),
c AS (SELECT userId, second, count(DISTINCT sessionId) AS sessions
      FROM (SELECT userId, sessionId, unnest(range(ts, ts + n)) AS second FROM p) GROUP BY userId, second)
SELECT userId AS user_id, count(*) AS listening_seconds, count(*) FILTER (sessions > 1) AS shared_seconds,
  max(sessions) AS max_sessions,
  TIMESTAMP '1970-01-01' + to_seconds(min(second) FILTER (sessions > 1)) AS first_shared
FROM c GROUP BY userId HAVING max(sessions) > 1
"""

LISTENER_YEAR_REVIEW = """
WITH p AS (SELECT *, (TIMESTAMP '1970-01-01' + to_seconds(ts))::DATE AS day
           FROM (SELECT DISTINCT * FROM listen_log) WHERE page = 'NextSong' AND userId IS NOT NULL AND ts > 0),
d AS (SELECT DISTINCT userId, year(day) AS year, day FROM p),
runs AS (SELECT userId, year, count(*) AS n
         FROM (SELECT *, day - row_number() OVER (PARTITION BY userId, year ORDER BY day)::INT AS run FROM d)
         GROUP BY userId, year, run),
fans AS (SELECT userId, year(day) AS year, artist, count(*) AS n FROM p WHERE artist IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY year, artist ORDER BY n DESC) AS fan_rank,
             row_number() OVER (PARTITION BY userId, year ORDER BY n DESC, artist) AS place FROM fans)
SELECT s.userId AS user_id, s.year, n_plays, listen_seconds, n_songs,
  (SELECT max(n) FROM runs WHERE runs.userId = s.userId AND runs.year = s.year) AS longest_streak,
  artist AS top_artist, n AS top_artist_plays, fan_rank
FROM (SELECT userId, year(day) AS year, count(*) AS n_plays, coalesce(sum(length), 0) AS listen_seconds,
        count(DISTINCT (song, artist)) FILTER (song IS NOT NULL) AS n_songs FROM p GROUP BY ALL) s
LEFT JOIN ranked r ON r.userId = s.userId AND r.year = s.year AND place = 1
"""
