"""The star with provisional songs and artists keeps every play, and a rerun changes nothing."""

from collections import Counter

import pytest

from playmart.jobs import loading as jobs
from playmart.jobs.inputs import listen_log, song_catalog
from playmart.plans import provisional, star


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_play_with_a_song_text_has_a_song(spark, data_root, scale):
    folder = str(data_root / scale)
    events, catalog = listen_log(spark, folder), song_catalog(spark, folder)
    wh = jobs.fresh_warehouse(spark)
    found = provisional.build_complete_star(wh, events, catalog).collect()
    report = {(row.song, row.artist): row for row in found}
    assert len(report) == len(found)

    played = [tuple(row) for row in events.where("page = 'NextSong'").select("song", "artist").collect()]
    assert {pair: row.total_played for pair, row in report.items()} == Counter(played)
    artists = star.build_artists_strict(catalog).collect()
    by_name = {}
    for artist in sorted(artists, key=lambda artist: artist.artist_id, reverse=True):
        by_name[artist.name] = artist.artist_id
    names = {artist.artist_id: artist.name for artist in artists}
    matches = {}
    for song in catalog.collect():
        if song.artist_id is not None and names[song.artist_id] is not None:
            pair, ids = (song.title, names[song.artist_id]), (song.song_id, song.artist_id)
            matches[pair] = min(ids, matches.get(pair, ids))
    catalog_ids = {song.song_id for song in catalog.collect()} | names.keys()
    song_ids, artist_ids = set(), {}
    for (song, artist), row in report.items():
        assert row.is_provisional == (song is not None and (song, artist) not in matches)
        if song is None:
            assert row.song_id is None and row.artist_id is None
        elif not row.is_provisional:
            assert (row.song_id, row.artist_id) == matches[song, artist]
        else:
            assert row.song_id not in catalog_ids | song_ids
            song_ids.add(row.song_id)
            if artist is None:
                assert row.artist_id is None
            elif artist in by_name:
                assert row.artist_id == by_name[artist]
            else:
                assert row.artist_id not in catalog_ids and artist_ids.setdefault(artist, row.artist_id) == row.artist_id
    assert len(set(artist_ids.values())) == len(artist_ids)

    names = ["songs", "artists", "users", "time", "songplays"]
    before = {name: wh.table(name).count() for name in names}
    assert before["songplays"] == len(played) and before["songs"] == star.build_songs(catalog).count() + len(song_ids)
    assert before["artists"] == len(artists) + len(artist_ids)
    assert set(provisional.build_complete_star(wh, events, catalog).collect()) == set(found)
    assert {name: wh.table(name).count() for name in names} == before
