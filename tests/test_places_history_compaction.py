"""Nearest points, price look-ups and compaction on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile
from math import asin, cos, radians, sin, sqrt

import numpy as np
import pytest

from ratelens.operators.nearest import EARTH_RADIUS_KM, nearest_other_owner
from ratelens.plans.rate_history import look_up_rates


def kilometres(a, b) -> float:
    half = sin(radians(b[0] - a[0]) / 2) ** 2 + cos(radians(a[0])) * cos(radians(b[0])) * sin(radians(b[1] - a[1]) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * asin(min(1.0, sqrt(half)))


def test_nearest_equals_brute_force_everywhere(spark):
    rng = np.random.default_rng(1)
    places = [(90.0, 0.0), (90.0, 77.0), (-90.0, 5.0), (0.0, 180.0), (0.0, -180.0), (0.0, 179.999), (0.0, -179.99), (10.0, 10.0)]
    places += [(float(rng.uniform(-90, 90)), float(rng.uniform(-180, 180))) for _ in range(60)]
    places += [(48.0 + float(rng.normal() * 0.002), 11.0 + float(rng.normal() * 0.002)) for _ in range(150)]
    rows = [("abc"[int(rng.integers(3))], int(rng.integers(150)), *places[int(rng.integers(len(places)))]) for _ in range(500)]
    rows += [("alone", 1, 5.0, 5.0), ("alone", 1, 6.0, 6.0), ("far", 1, 0.0, 0.0), ("far", 2, 0.0, 180.0)]
    points: dict = {}
    for group, owner, *place in rows:
        points.setdefault(group, {}).setdefault(owner, set()).add(tuple(place))
    found = nearest_other_owner(spark.createDataFrame(rows, "g string, o long, lat double, lon double"), "g", "o").collect()
    assert len(found) == sum(map(len, points.values()))
    for row in found:
        near = {other: min(kilometres(a, b) for a in points[row.g][row.o] for b in at)
                for other, at in points[row.g].items() if other != row.o}
        if not near:
            assert (row.nearest, row.distance_km) == (None, None)
            continue
        assert row.distance_km == pytest.approx(min(near.values()), rel=1e-7, abs=1e-6)
        equal = [other for other, distance in near.items() if distance <= min(near.values()) + 1e-8]
        assert row.nearest in equal and (row.distance_km > 0 or row.nearest == min(equal))


def test_price_on_a_day(spark):
    identity = "plan_id string, billing_code string, npi long, tin string, billing_class string, negotiated_type string, billing_code_modifier array<string>"
    own = (None, "1", 5, None, "x", None, ["a", None])
    day = lambda n: dt.date(2024, 1, n)
    history = spark.createDataFrame([(*own, day(3), day(5), 1.0), (*own, day(5), day(7), 2.0), (*own, day(9), None, 3.0)],
                                    identity + ", valid_from date, valid_to date, negotiated_rate double")
    asked = spark.createDataFrame([(*own, day(n)) for n in range(1, 12)] + [("p", *own[1:], day(4))], identity + ", day date")
    found = {(r.plan_id, r.day.day): r.negotiated_rate for r in look_up_rates(history, asked).collect()}
    assert found == {**{(None, n): None for n in (1, 2, 7, 8)}, (None, 3): 1.0, (None, 4): 1.0, (None, 5): 2.0,
                     (None, 6): 2.0, **{(None, n): 3.0 for n in (9, 10, 11)}, ("p", 4): None}
