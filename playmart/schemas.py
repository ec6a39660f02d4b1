"""Typed layouts of every table the warehouse reads or writes.

Every column is nullable: keys are audited by jobs (see ``plans.audits``)
rather than declared, because Parquet tables cannot enforce them.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw activity log, in the log's own column order.
STG_EVENTS = _schema(
    ("artist", StringType()),
    ("auth", StringType()),
    ("firstName", StringType()),
    ("gender", StringType()),
    ("itemInSession", IntegerType()),
    ("lastName", StringType()),
    ("length", DoubleType()),
    ("level", StringType()),
    ("location", StringType()),
    ("method", StringType()),
    ("page", StringType()),
    ("registration", DoubleType()),
    ("sessionId", IntegerType()),
    ("song", StringType()),
    ("status", StringType()),
    ("ts", LongType()),
    ("userAgent", StringType()),
    ("userId", IntegerType()),
)

EVENT_COLUMNS = [f.name for f in STG_EVENTS.fields]

# Raw song catalog, one record per catalog file.
STG_SONGS = _schema(
    ("num_songs", IntegerType()),
    ("artist_id", StringType()),
    ("artist_latitude", DoubleType()),
    ("artist_longitude", DoubleType()),
    ("artist_location", StringType()),
    ("artist_name", StringType()),
    ("song_id", StringType()),
    ("title", StringType()),
    ("duration", DoubleType()),
    ("year", IntegerType()),
)

SONG_COLUMNS = [f.name for f in STG_SONGS.fields]

STG_USERS = _schema(
    ("user_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("gender", StringType()),
    ("level", StringType()),
    ("last_updated", LongType()),
)

STG_ARTISTS = _schema(
    ("artist_id", StringType()),
    ("name", StringType()),
    ("location", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("year", IntegerType()),
)

USERS = _schema(
    ("user_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("gender", StringType()),
    ("level", StringType()),
)

SONGS = _schema(
    ("song_id", StringType()),
    ("title", StringType()),
    ("artist_id", StringType()),
    ("year", IntegerType()),
    ("duration", DoubleType()),
)

ARTISTS = _schema(
    ("artist_id", StringType()),
    ("name", StringType()),
    ("location", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)

TIME = _schema(
    ("start_time", TimestampNTZType()),
    ("hour", IntegerType()),
    ("day", IntegerType()),
    ("week", IntegerType()),
    ("month", IntegerType()),
    ("year", IntegerType()),
    ("weekday", IntegerType()),
)

SONGPLAYS = _schema(
    ("songplay_id", LongType()),
    ("start_time", TimestampNTZType()),
    ("user_id", LongType()),
    ("level", StringType()),
    ("song_id", StringType()),
    ("artist_id", StringType()),
    ("session_id", IntegerType()),
    ("location", StringType()),
    ("user_agent", StringType()),
)

SONGPLAY_COLUMNS = [f.name for f in SONGPLAYS.fields]

# Star tables by name, in the order they are built.
STAR_TABLES = {
    "songs": SONGS,
    "artists": ARTISTS,
    "users": USERS,
    "time": TIME,
    "songplays": SONGPLAYS,
}

ROW_COUNT = _schema(("table_name", StringType()), ("row_count", LongType()))

__all__ = [
    "STG_EVENTS", "STG_SONGS", "STG_USERS", "STG_ARTISTS", "USERS", "SONGS",
    "ARTISTS", "TIME", "SONGPLAYS", "STAR_TABLES", "ROW_COUNT", "EVENT_COLUMNS",
    "SONG_COLUMNS", "SONGPLAY_COLUMNS", "BooleanType", "DateType",
]
