"""JSON loading agrees with a strict line-by-line parse in plain Python."""

import json
import math

import pytest

from playmart.jobs import loading
from playmart.jobs.inputs import log_json, song_json
from playmart.schemas import STG_EVENTS, STG_SONGS
from tests.compare import assert_rows_equal

LIMITS = {"int": (-2**31, 2**31 - 1), "bigint": (-2**63, 2**63 - 1)}


class Raw(str):
    """A JSON number kept as its source text."""


def _pairs(pairs):
    keys = [k.lower() for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("keys equal ignoring case")
    return {k.lower(): v for k, v in pairs}


def parse(body, schema):
    """Typed tuple for a well-formed record, or None when it is malformed."""
    obj = json.loads(body, object_pairs_hook=_pairs, parse_int=Raw, parse_float=Raw,
                     parse_constant=Raw)
    if not isinstance(obj, dict):
        raise ValueError("not an object")
    out = []
    for f in schema.fields:
        v = obj.get(f.name.lower())
        kind = f.dataType.simpleString()
        if kind == "string":
            if isinstance(v, dict | list):
                v = json.dumps(v, separators=(",", ":"))
            elif isinstance(v, bool):
                v = "true" if v else "false"
            out.append(None if v is None else str(v))
            continue
        if v is None or (isinstance(v, str) and not isinstance(v, Raw) and v == ""):
            out.append(None)
            continue
        if isinstance(v, bool) or not isinstance(v, str):
            raise ValueError("not a number")
        text = v.strip()
        if kind == "double":
            out.append(float(text))
        else:
            n = int(text)
            lo, hi = LIMITS[kind]
            if not lo <= n <= hi:
                raise ValueError("out of range")
            out.append(n)
    return tuple(out)


def expected(rows, schema, keep):
    good, bad = [], []
    for r in rows:
        body = r["body"]
        if body is None or not body.strip():
            continue
        try:
            good.append(tuple(r[k] for k in keep) + parse(body, schema))
        except (ValueError, json.JSONDecodeError):
            bad.append(tuple(r[k] for k in keep))
    return good, bad


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_log_lines(spark, data_root, scale):
    folder = str(data_root / scale)
    raw = [r.asDict() for r in log_json(spark, folder).collect()]
    good, bad = expected(raw, STG_EVENTS, ["source_file", "line_no"])
    rows = loading.load_event_log_quarantine(spark, folder)
    got = [tuple(r) for r in rows.collect()]
    assert_rows_equal(got, good)
    assert len(got) + len(bad) == sum(1 for r in raw if r["body"] and r["body"].strip())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_song_files(spark, data_root, scale):
    folder = str(data_root / scale)
    raw = [r.asDict() for r in song_json(spark, folder).collect()]
    good, _ = expected(raw, STG_SONGS, ["source_file"])
    got = [tuple(r) for r in loading.load_song_catalog_quarantine(spark, folder).collect()]
    assert_rows_equal(got, good)


def test_raw_folders_load_from_the_command_line(spark, tmp_path):
    # Made-up log line and catalog file in nested folders.
    from playmart.__main__ import main
    from playmart.warehouse import Warehouse

    logs, songs = tmp_path / "logs/2025/01", tmp_path / "songs/A/B"
    logs.mkdir(parents=True), songs.mkdir(parents=True)
    (logs / "day.json").write_text('{"page": "NextSong", "song": "Hum", "artist": "Ann", "userId": "3", '
                                   '"ts": 1735700000, "level": "free", "sessionId": 1, "itemInSession": 0}\n')
    (songs / "TR1.json").write_text('{"song_id": "SO1", "title": "Hum", "artist_id": "AR1", '
                                    '"artist_name": "Ann", "year": 2001, "duration": 10.5}')
    place = ["--root", str(tmp_path / "root"), "--database", "from_folders"]
    main(["load", "--log-lines", str(tmp_path / "logs"), "--song-files", str(tmp_path / "songs"), *place])
    played = spark.table("from_folders.songplays").collect()
    assert [(row.user_id, row.song_id, row.artist_id) for row in played] == [(3, "SO1", "AR1")]
    main(["reset", *place])
    assert spark.table("from_folders.songplays").count() == 0
