"""The star builders and listening questions agree with their reference SQL."""

import pytest

from playmart.jobs import questions, star
from playmart.plans import analytics_sql, star_sql
from tests.compare import assert_same_rows

CASES = [
    (star.stage_users, star_sql.STAGE_USERS),
    (star.stage_artists, star_sql.STAGE_ARTISTS),
    (star.build_songs, star_sql.BUILD_SONGS),
    (star.build_artists, star_sql.BUILD_ARTISTS),
    (star.build_time, star_sql.BUILD_TIME),
    (star.build_users, star_sql.BUILD_USERS),
    (star.build_users_strict, star_sql.BUILD_USERS_STRICT),
    (star.build_artists_strict, star_sql.BUILD_ARTISTS_STRICT),
    (questions.top_songs, analytics_sql.TOP_SONGS),
    (questions.top_song_artists, analytics_sql.TOP_SONG_ARTISTS),
    (questions.top_matched_songs, analytics_sql.TOP_MATCHED_SONGS),
    (questions.user_year_favorites, analytics_sql.USER_YEAR_FAVORITES),
    (questions.most_played_artists, analytics_sql.MOST_PLAYED_ARTISTS),
    (questions.artist_top_songs, analytics_sql.ARTIST_TOP_SONGS),
    (questions.users_by_level, analytics_sql.USERS_BY_LEVEL),
    (questions.user_count, analytics_sql.USER_COUNT),
    (questions.gender_ratio, analytics_sql.GENDER_RATIO),
    (questions.plays_by_iso_week, analytics_sql.PLAYS_BY_ISO_WEEK),
    (questions.plays_by_gender_level, analytics_sql.PLAYS_BY_GENDER_LEVEL),
    (questions.top_song_award, analytics_sql.TOP_SONG_AWARD),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    folder = str(data_root / scale)
    assert_same_rows(job(spark, folder), folder, sql)


def test_ordered_by_count(spark, sf01):
    counts = [r.total_played for r in questions.top_songs(spark, sf01).collect()]
    assert counts == sorted(counts, reverse=True)
