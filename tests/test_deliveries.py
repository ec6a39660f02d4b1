"""Merged deliveries, late lines, unmatched plays and audience estimates on made-up rows."""

import datetime as dt
from playmart.plans import catalog
from playmart.schemas import STG_SONGS


def songs_of(spark, rows, delivered=False):
    """Catalog rows from (song_id, title, artist_id, artist_name, year), with file and arrival if delivered."""
    names = ["song_id", "title", "artist_id", "artist_name", "year", *(["source_file", "arrived_at"] if delivered else [])]
    kinds = {field.name: field.dataType.simpleString() for field in STG_SONGS.fields} | {
        "source_file": "string", "arrived_at": "timestamp_ntz"}
    columns = [*(["source_file", "arrived_at"] if delivered else []), *STG_SONGS.fieldNames()]
    filled = [tuple(dict(zip(names, row)).get(name) for name in columns) for row in rows]
    return spark.createDataFrame(filled, ", ".join(f"{name} {kinds[name]}" for name in columns))


FIRST, LATER = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
CATALOG = [("S1", "one", "A", "Ann", 2000), ("S1", "one!", "A", "Ann", 2000), ("S2", "two", "B", "Bob", 2005),
           ("S3", "three", "C", "Cy", 0)]
DELIVERED = [("S1", "uno", "A", "Anna", 2000, "f1", LATER), ("S1", "eins", "A", "Anja", 2000, "f2", FIRST),
             ("S4", "four", "B", "Bobby", 2006, "f3", FIRST), ("S5", "five", "B", "Rob", 2001, "f4", LATER),
             ("S6", "six", "D", "Di", 0, "f5", LATER), ("S6", "six b", "D", "Dee", 0, "f6", LATER),
             ("S7", "seven", None, "Nobody", 2020, "f7", LATER), (None, "nameless", "C", "Cyd", 1990, "f8", LATER)]


def test_unmatched_plays_tell_near_titles_from_unknown_ones(spark):
    events = spark.createDataFrame(
        [("one", "Ann", 1), (" ONE ", "Ann", 1), (" ONE ", "Ann", 1), (" ONE ", "Ann", None), ("ten", None, 2), ("ten", None, 3),
         (None, "Ann", 1), ("cafe\u0301", "Cy", 4)], "song string, artist string, userId bigint").selectExpr("*", "'NextSong' page")
    titles = songs_of(spark, [*CATALOG, ("S9", "Caf\u00e9", "C", "Cy", 1999)])
    assert {tuple(row) for row in catalog.unmatched_plays_report(events, titles).collect()} == {
        (" ONE ", "Ann", 3, 1, True), ("ten", None, 2, 2, False), ("cafe\u0301", "Cy", 1, 1, True)}
