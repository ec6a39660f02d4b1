"""Nearest artist against an all-pairs computation in Python."""

import math

import pytest

from playmart.jobs import catalog
from playmart.jobs.star import build_artists_strict


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nearest_artist_brute_force(spark, data_root, scale):
    folder = str(data_root / scale)
    pts = {r.artist_id: (r.latitude, r.longitude)
           for r in build_artists_strict(spark, folder).collect()
           if r.latitude is not None and r.longitude is not None}
    got = {r.artist_id: (r.nearest_id, r.distance_km)
           for r in catalog.nearest_artist(spark, folder).collect()}
    assert set(got) == (set(pts) if len(pts) > 1 else set())
    for a, (b, d) in got.items():
        best = min((_hav(pts[a], pts[o]), o) for o in pts if o != a)
        assert abs(best[0] - d) < 1e-6
        ties = sorted(o for o in pts if o != a and abs(_hav(pts[a], pts[o]) - best[0]) < 1e-9)
        assert b == ties[0]
