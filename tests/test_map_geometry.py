"""Outlines, nearest neighbours and polygon coverage against plain versions."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from terrasight import config as C
from terrasight.operators.components import patch_cells
from terrasight.operators.coverage import cell_coverage
from terrasight.operators.geometry import parse_parts
from terrasight.operators.nearest import nearest
from terrasight.operators.outlines import patch_polygons
from terrasight.plans import landuse, places


def rings_of(wkt: str) -> list[list[tuple[float, float]]]:
    return [[tuple(map(float, p.split())) for p in ring.split(", ")] for ring in wkt[len("POLYGON((") : -2].split("), (")]


def twice_area(ring) -> float:
    return sum(ax * by - bx * ay for (ax, ay), (bx, by) in zip(ring, ring[1:]))


def inside(rings, x, y) -> bool:
    hits = sum(1 for r in rings for (ax, ay), (bx, by) in zip(r, r[1:]) if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax)
    return hits % 2 == 1


def test_filling_the_outlines_gives_the_cells_again(spark):
    r = random.Random(7)
    grid = {(x, y): r.choice((1, 1, 1, 2)) for x in range(-4, 14) for y in range(12) if r.random() < 0.95}
    cells = patch_cells(spark.createDataFrame([(x, y, c) for (x, y), c in grid.items()], "px int, py int, class_id int"))
    patches: dict[int, set] = {}
    for row in cells.collect():
        patches.setdefault(row["label"], set()).add((row["px"], row["py"]))
    found = {row["label"]: row for row in patch_polygons(cells, F.col("x").cast("double"), -F.col("y").cast("double")).collect()}
    assert found.keys() == patches.keys() and any(", (" in row["geometry"] for row in found.values())
    for label, own in patches.items():
        rings = rings_of(found[label]["geometry"])
        for i, ring in enumerate(rings):
            assert ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1
            assert (twice_area(ring) > 0) == (i == 0)
        filled = {(x, y) for x in range(-5, 15) for y in range(-1, 13) if inside(rings, x + 0.5, -y - 0.5)}
        assert filled == own
        assert found[label]["n_sides"] == sum((x + dx, y + dy) not in own for x, y in own for dx, dy in ((0, 1), (1, 0), (0, -1), (-1, 0)))


def distance(a, b) -> float:
    (lo, la), (lp, lb) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * C.EARTH_RADIUS_KM * math.asin(math.sqrt(min(h, 1)))


def test_nearest_equals_all_pairs(spark):
    r = random.Random(3)
    spot = lambda: (r.uniform(-180, 180), math.degrees(math.asin(r.uniform(-1, 1))))
    crowd = [(100 + r.random() / 50, 14 + r.random() / 50) for _ in range(120)]
    sites = [(*p, f"s{i % 50:02}", i) for i, p in enumerate([spot() for _ in range(60)] + crowd + [(179.9, 10.0), (0.0, 90.0), (0.0, -90.0), (100.0, 14.0), (100.0, 14.0)])]
    asked = [spot() for _ in range(150)] + [(100 + r.random() / 40, 14 + r.random() / 40) for _ in range(100)] + [(-179.95, 10.0), (77.0, 89.99), (5.0, -90.0), (100.0, 14.0), (100.0, 14.0)]
    rows = nearest(spark.createDataFrame(asked, "lon double, lat double"), spark.createDataFrame(sites, "lon double, lat double, name string, id int"), ["name", "id"]).collect()
    assert len(rows) == len(set(asked))
    for row in rows:
        place = row["lon"], row["lat"]
        best = min((round(distance(place, s[:2]), 9), s[2], s[3]) for s in sites)
        assert (round(row["distance_km"], 6), row["site"]["name"], row["site"]["id"]) == (round(best[0], 6), *best[1:])


def clipped(ring, px, py) -> float:
    """Area of a ring inside one cell: cut by its four sides in turn."""
    for axis, bound, sign in ((0, px, 1), (0, px + 1, -1), (1, py, 1), (1, py + 1, -1)):
        out = []
        for a, b in zip(ring, ring[1:] + ring[:1]):
            da, db = sign * (a[axis] - bound), sign * (b[axis] - bound)
            if da >= 0:
                out.append(a)
            if (da > 0 > db) or (da < 0 < db):
                t = da / (da - db)
                out.append(tuple(a[k] + t * (b[k] - a[k]) for k in (0, 1)))
        ring = out
    return abs(twice_area(ring + ring[:1])) / 2 if ring else 0.0


@pytest.mark.parametrize("turn", [1, -1])
def test_coverage_equals_clipping_each_cell(spark, turn):
    d = 0.01
    shell = [(0.3, 0.2), (6.7, 0.6), (8.0, 4.0), (5.5, 6.9), (3.0, 5.0), (0.5, 7.5)]
    hole = [(2.0, 2.0), (4.5, 2.2), (4.0, 3.9), (2.2, 3.5)]
    tiny = [(1.2, 1.2), (1.3, 1.2), (1.3, 1.4)]
    text = lambda ring: "(" + ", ".join(f"{C.GRID_X0 + x * d!r} {C.GRID_Y0 - y * d!r}" for x, y in (ring + ring[:1])[::turn]) + ")"
    shapes = {1: [shell, hole], 2: [tiny]}
    rows = [(k, f"POLYGON({', '.join(map(text, rings))})") for k, rings in shapes.items()] + [(3, "POLYGON((97 20, 98 20, 97 20))")]
    polygons = spark.createDataFrame(rows, "key int, geometry string").withColumn("_parts", parse_parts(F.col("geometry"), F.lit("POLYGON")))
    found = {(r["key"], r["px"], r["py"]): r["part"] for r in cell_coverage(polygons, "key", d).collect()}
    wanted = {(k, x, y): clipped(rings[0], x, y) - sum(clipped(h, x, y) for h in rings[1:]) for k, rings in shapes.items() for x in range(9) for y in range(8)}
    assert found.keys() == {k for k, v in wanted.items() if v > 1e-9}
    assert all(abs(found[k] - wanted[k]) < 1e-7 for k in found)


def test_map_polygons_cover_the_patches(spark, sf001):
    polygons = {(r["seed_px"], r["seed_py"]): r for r in landuse.land_use_polygons(spark, sf001).collect()}
    patches = {(r["seed_px"], r["seed_py"]): r for r in landuse.class_patches(spark, sf001).collect()}
    assert polygons.keys() == patches.keys()
    d = landuse.cell_size(spark, sf001)
    for seed, row in polygons.items():
        assert row["class_id"] == patches[seed]["class_id"] and row["n_cells"] == patches[seed]["n_cells"]
        assert abs(sum(map(twice_area, rings_of(row["geometry"]))) / 2 / d**2 - row["n_cells"]) < 1e-3


def test_purity_and_means_over_polygons(spark, sf001):
    rows = places.label_purity(spark, sf001).collect()
    points = places.L.stratified_sample(places.L.aoi_candidates(places.map_features(spark, sf001)), C.QUOTA_PER_CLASS, C.SAMPLE_SALT)
    assert len(rows) == points.count()
    assert all((r["purity"] is None) or 0 <= r["purity"] <= 1 + 1e-9 for r in rows) and any(r["purity"] for r in rows)
    means = places.polygon_features(spark, sf001).collect()
    assert all(r["covered"] is None or -1e-9 <= r["covered"] <= 1 + 1e-9 for r in means) and any(r["NDVI"] for r in means)
    assert all(r["B4"] is None for r in means if not r["covered"])


def test_exposure_and_change_count_every_row(spark, sf001):
    exposed = places.urban_air_exposure(spark, sf001)
    classes = places.L.with_tags(places.L.polygon_features(places.map_features(spark, sf001).distinct()))
    assert exposed.count() == classes.where(places.L.class_rule() == places.URBAN).count() == exposed.where("distance_km >= 0").count()
    change = landuse.land_use_change(spark, sf001)
    back = landuse.land_use_change(spark, sf001, earlier=(C._dt.date(2023, 7, 1), C._dt.date(2023, 12, 31)), later=(C._dt.date(2023, 1, 1), C._dt.date(2023, 7, 1)))
    key = lambda r, a, b: (r[a], r[b], r["n_cells"])
    assert {key(r, "class_from", "class_to") for r in change.collect()} == {key(r, "class_to", "class_from") for r in back.collect()}
