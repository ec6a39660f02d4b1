"""Catalog reports and integrity audits agree with their reference SQL."""

import pytest

from playmart.jobs import catalog
from playmart.plans import catalog_sql
from tests.compare import assert_same_rows

CASES = [
    (catalog.artist_catalog_summary, catalog_sql.ARTIST_CATALOG_SUMMARY),
    (catalog.catalog_by_decade, catalog_sql.CATALOG_BY_DECADE),
    (catalog.conflicting_song_versions, catalog_sql.CONFLICTING_SONG_VERSIONS),
    (catalog.title_collisions, catalog_sql.TITLE_COLLISIONS),
    (catalog.artist_name_collisions, catalog_sql.ARTIST_NAME_COLLISIONS),
    (catalog.songplay_fanout_audit, catalog_sql.SONGPLAY_FANOUT_AUDIT),
    (catalog.rolling_7day_song_plays, catalog_sql.ROLLING_7DAY_SONG_PLAYS),
    (catalog.trending_songs_weekly, catalog_sql.TRENDING_SONGS_WEEKLY),
    (catalog.key_violations, catalog_sql.KEY_VIOLATIONS),
    (catalog.orphan_keys, catalog_sql.ORPHAN_KEYS),
    (catalog.listener_state_drift, catalog_sql.LISTENER_STATE_DRIFT),
    (catalog.duplicate_file_deliveries, catalog_sql.DUPLICATE_FILE_DELIVERIES),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    folder = str(data_root / scale)
    assert_same_rows(job(spark, folder), folder, sql)
