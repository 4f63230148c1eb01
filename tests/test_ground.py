"""Shared ground, specks of the map, moved stations and yearly curves against plain
versions. All shapes and stations are made up."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from terrasight.operators import labels as L
from terrasight.operators import overlap
from terrasight.operators.grid_nearest import nearest_class
from terrasight.operators.overlap import overlapping
from terrasight.operators.stations import station_numbers
from terrasight.plans import landuse
from tests.test_map_geometry import distance

UNIT = 0.001


def ring(corners) -> str:
    return "(" + ", ".join(f"{100 + x * UNIT!r} {14 + y * UNIT!r}" for x, y in [*corners, corners[0]]) + ")"


def rectangle(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]


def test_shared_ground_equals_counting_unit_squares(spark):
    r = random.Random(2)
    shapes = []
    for i in range(60):
        x, y, w, h = r.randrange(40), r.randrange(40), r.choice((3, 4, 9, 30)), r.choice((3, 5, 20))
        outer, hole = rectangle(x, y, x + w, y + h), rectangle(x + 1, y + 1, x + w - 1, y + h - 1)
        ground = {(a, b) for a in range(x, x + w) for b in range(y, y + h)}
        rings = [outer]
        if i % 3 == 0:
            rings.append(hole)
            ground -= {(a, b) for a in range(x + 1, x + w - 1) for b in range(y + 1, y + h - 1)}
        text = ", ".join(ring(c[:: r.choice((1, -1))]) for c in rings)
        if i % 5 == 0:  # a second part, far from the first
            text = f"MULTIPOLYGON(({text}), ({ring(rectangle(100 + i, 0, 101 + i, 1))}))"
            ground |= {(100 + i, 0)}
        else:
            text = f"POLYGON({text})"
        shapes.append((i, r.randrange(1, 4), "multipolygons", text, ground))
    rows = spark.createDataFrame([s[:4] for s in shapes], "row long, class_id int, feature_type string, geometry string")
    found = {(p["a"], p["b"]): (p["share_a"], p["share_b"]) for p in overlapping(L.polygon_features(rows)).collect()}
    wanted = {
        (a[0], b[0]): (len(a[4] & b[4]) / len(a[4]), len(a[4] & b[4]) / len(b[4]))
        for a in shapes for b in shapes if a[1] < b[1] and a[4] & b[4]
    }
    assert found.keys() == wanted.keys() and len(wanted) > 50
    assert all(np.allclose(found[k], wanted[k], atol=1e-9) for k in found)


def test_slanted_and_touching_polygons(spark):
    shapes = [
        (0, 1, ring([(0, 0), (4, 0), (0, 4)])), (1, 2, ring([(4, 4), (0, 4), (4, 0)])),  # a common slanted side
        (2, 3, ring([(0, 0), (4, 4), (0, 4)])),  # half of the first two each
    ]
    rows = spark.createDataFrame([(i, c, "multipolygons", f"POLYGON({t})") for i, c, t in shapes], "row long, class_id int, feature_type string, geometry string")
    found = {(p["a"], p["b"]): (p["share_a"], p["share_b"]) for p in overlapping(L.polygon_features(rows)).collect()}
    assert found.keys() == {(0, 2), (1, 2)} and np.allclose(list(found.values()), 0.5)


def test_polygons_are_measured_together_in_bounded_steps(monkeypatch):
    square = lambda x, w: overlap.signed_edges(np.array([x, x + w, x + w, x, x]), np.array([0.0, 0, w, w, 0]), np.array([5]), np.array([True]))[0].T.tobytes()
    one, other = [square(x, 2.0) for x in range(40)] + [b""], [square(x + x % 4 / 2, 2.0) for x in range(40)] + [square(0, 1.0)]
    wanted = [(2 - x % 4 / 2) * 2 for x in range(40)] + [0]
    for most in (1, 7, 10_000):
        monkeypatch.setattr(overlap, "PAIRS_AT_ONCE", most)
        assert np.allclose(overlap.shared_areas(one, other), wanted)


def test_nearest_cells_equal_all_pairs(spark):
    r = random.Random(4)
    grid = {(x, y) for x in range(-20, 60) for y in range(30)}
    cells = {c: r.randrange(1, 5) for c in grid if c[0] < 25 and r.random() < 0.7}
    places = sorted(c for c in grid if c not in cells and r.random() < 0.3) + [(900, -700)]
    kept = spark.createDataFrame([(*c, k) for c, k in cells.items()], "px int, py int, class_id int")
    found = {(p["px"], p["py"]): p["class_id"] for p in nearest_class(spark.createDataFrame(places, "px int, py int"), kept).collect()}
    assert found == {(x, y): min(((x - a) ** 2 + (y - b) ** 2, k) for (a, b), k in cells.items())[1] for x, y in places}


def test_specks_give_way_and_nothing_else_changes(spark):
    picture = ["1112.", "1311.", "1122.", "1122.", "...4."]
    cells = [(x, y, int(c) if c != "." else None) for y, line in enumerate(picture) for x, c in enumerate(line)]
    table = spark.createDataFrame(cells, "px int, py int, class_id int")
    after = lambda n: {(c["px"], c["py"]): c["class_id"] for c in landuse.without_specks(table, n).collect()}
    before = {(x, y): c for x, y, c in cells}
    assert after(1) == before and after(100) == before  # no speck, and nothing but specks
    assert after(3) == before | {(3, 0): 1, (1, 1): 1, (3, 4): 2}


def test_stations_equal_chains_of_near_positions(spark):
    r = random.Random(6)
    spots = [(name, 14 + r.random() / 8, 100 + r.random() / 8) for name in ("a", "b", None) for _ in range(60)]
    spots += [("a", 14 + i * 0.0088, 179.999) for i in range(6)] + [("a", 14.0, -179.999), ("b", 90.0, 0.0), ("b", 90.0, 70.0), ("b", -0.0089, 0.0), ("b", 0.0, 0.0)]
    group = list(range(len(spots)))
    for i, (n, la, lo) in enumerate(spots):
        for j, (m, lb, lp) in enumerate(spots[:i]):
            if n == m and distance((lo, la), (lp, lb)) <= 1:
                group = [group[j] if g == group[i] else g for g in group]
    rows = spark.createDataFrame([(*s, i) for i, s in enumerate(spots)], "name string, latitude double, longitude double, i int")
    found: dict[int, set] = {}
    for row in station_numbers(rows).collect():
        found.setdefault(row["station"], set()).add(row["i"])
    wanted = {g: {i for i, h in enumerate(group) if h == g} for g in group}
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, wanted.values()))
    assert 10 < len(wanted) < len(spots) - 10


def test_curves_equal_least_squares(spark):
    r = random.Random(8)
    seen = {(cell, 0): [(dt.date(2023, 1, 1) + dt.timedelta(r.randrange(364)), r.random()) for _ in range(n)] for cell, n in enumerate((30, 9, 3))}
    seen[3, 0] = [(dt.date(2023, 5, d), 0.1 * d) for d in range(1, 8)]  # a single week
    rows = spark.createDataFrame([(*c, *s) for c, own in seen.items() for s in own], "px int, py int, acquired date, ndvi double")
    for found in landuse.seasonal_curves(rows).collect():
        own = seen[found["px"], found["py"]]
        days = np.array([d.timetuple().tm_yday for d, _ in own])
        assert (found["n_obs"], found["n_days"]) == (len(own), len(set(days)))
        if len(set(days)) < landuse.MIN_DAYS:
            assert found["mean_ndvi"] is found["amplitude"] is found["peak_day"] is None
            continue
        w = 2 * np.pi * days / landuse.YEAR_DAYS
        m, a, b = np.linalg.lstsq(np.stack([np.ones(len(w)), np.cos(w), np.sin(w)], 1), np.array([v for _, v in own]), rcond=None)[0]
        peak = np.arctan2(b, a) / (2 * np.pi) * landuse.YEAR_DAYS % landuse.YEAR_DAYS
        assert np.allclose([found["mean_ndvi"], found["amplitude"], found["peak_day"]], [m, np.hypot(a, b), peak], rtol=1e-6)


def test_empty_tables(spark):
    no_rows = spark.createDataFrame([], "row long, class_id int, feature_type string, geometry string")
    assert overlapping(L.polygon_features(no_rows)).isEmpty()
    assert station_numbers(spark.createDataFrame([], "name string, latitude double, longitude double")).isEmpty()
    assert landuse.without_specks(spark.createDataFrame([], "px int, py int, class_id int"), 5).isEmpty()
