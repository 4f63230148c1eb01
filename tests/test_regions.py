"""Polygons as area of interest, against exact arithmetic and against boxes."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrasight import config as C
from terrasight.operators import geometry as G
from terrasight.operators import raster as R
from terrasight.operators import regions
from terrasight.plans import labels, landuse, places, raster

# All shapes below are made up.
RING = "((0 0, 8 0, 8 8, 0 8, 0 0), (2 2, 2 6, 6 6, 6 2, 2 2))"


def meeting(spark, region: str, shapes: list[str]) -> list[bool]:
    rows = spark.createDataFrame(list(enumerate(shapes)), "i int, wkt string").withColumn("kind", G.wkt_kind(F.col("wkt")))
    area = regions.region_from_wkt(spark, region)
    return [r[0] for r in rows.orderBy("i").select(regions.meets(area, G.parse_parts(F.col("wkt"), F.col("kind")))).collect()]


def test_holes_and_touching(spark):
    cases = {
        "POLYGON((3 3, 5 3, 5 5, 3 5, 3 3))": False,  # in the hole
        "POLYGON((2 3, 5 3, 5 5, 2 5, 2 3))": True,  # in the hole, along its edge
        "POLYGON((3 3, 5 3, 6 4, 5 5, 3 3))": True,  # in the hole, a corner on its edge
        "POLYGON((0.5 0.5, 1 0.5, 1 1, 0.5 0.5))": True,  # within
        "POLYGON((-1 -1, 9 -1, 9 9, -1 9, -1 -1))": True,  # around all of it
        "POLYGON((-1 -1, 9 -1, 9 9, -1 9, -1 -1), (-0.5 -0.5, 8.5 -0.5, 8.5 8.5, -0.5 8.5, -0.5 -0.5))": False,  # it lies in this one's hole
        "POLYGON((8 8, 9 8, 9 9, 8 8))": True,  # one common corner
        "POLYGON((8.001 8, 9 8, 9 9, 8.001 8))": False,
        "MULTIPOLYGON(((20 20, 21 20, 21 21, 20 20)), ((1 1, 1 1.5, 1.5 1, 1 1)))": True,  # the second part
        "POLYGON((1 1, 1 7, 7 7, 7 1, 1 1), (1.5 1.5, 6.5 1.5, 6.5 6.5, 1.5 6.5, 1.5 1.5))": True,  # a ring within the ring
    }
    assert dict(zip(cases, meeting(spark, f"POLYGON{RING}", list(cases)), strict=True)) == cases
    turned = "POLYGON((8 8, 8 0, 0 0, 0 8, 8 8), (6 2, 2 2, 2 6, 6 6, 6 2))"
    assert meeting(spark, turned, list(cases)) == list(cases.values())


def test_slanted_edges_in_decimals(spark):
    # 100.45 14.31 to 100.53 14.25: the point at a quarter of the way is on it
    region = "POLYGON((100.45 14.31, 100.53 14.25, 100.65 14.45, 100.45 14.31))"
    assert meeting(spark, region, ["POLYGON((100.47 14.295, 100.46 14.2, 100.45 14.25, 100.47 14.295))", "POLYGON((100.47 14.2949, 100.46 14.2, 100.45 14.25, 100.47 14.2949))"]) == [True, False]


def test_triangles_equal_exact_arithmetic(spark):
    r = random.Random(5)

    def triangle():
        while True:
            a, b, c = [(r.randrange(9), r.randrange(9)) for _ in range(3)]
            if (b[0] - a[0]) * (c[1] - a[1]) != (b[1] - a[1]) * (c[0] - a[0]):
                return a, b, c

    def apart(one, other):
        # two convex shapes are apart if a side of one separates them
        for s in (one, other):
            for i in range(3):
                (ax, ay), (bx, by) = s[i], s[i - 1]
                shadow = [[Fraction(ay - by) * x + Fraction(bx - ax) * y for x, y in t] for t in (one, other)]
                if max(shadow[0]) < min(shadow[1]) or max(shadow[1]) < min(shadow[0]):
                    return True
        return False

    wkt = lambda t: "POLYGON((" + ", ".join(f"{x} {y}" for x, y in (*t, t[0])) + "))"
    shapes = [triangle() for _ in range(300)]
    for _ in range(5):
        region = triangle()
        assert meeting(spark, wkt(region), [wkt(s) for s in shapes]) == [not apart(region, s) for s in shapes]


def test_points_on_edges_are_inside():
    area = regions.Region(0, 0, 8, 8, ((((0, 0), (8, 0), (8, 8), (0, 8), (0, 0)), ((2, 2), (2, 6), (6, 6), (6, 2), (2, 2))),))
    x, y = np.array([0.0, 4, 2, 4, 1, 9]), np.array([0.0, 0, 4, 4, 1, 4])
    assert regions.points_inside(area, x, y).tolist() == [True, True, True, False, True, False]


@pytest.mark.parametrize("text", ["POINT(1 2)", "LINESTRING(0 0, 1 1)", "", "POLYGON((0 0, 1 1", "POLYGON((0 0, 1 0, 1 1, 0 1))"])
def test_other_text_stops(spark, sf0001, text):
    with pytest.raises(ValueError):
        places.district_land_use(spark, sf0001, district=text)


def test_a_box_written_as_polygon_gives_the_same(spark, sf001):
    b = C.DEFAULT_AOI
    box = regions.region_from_wkt(spark, f"POLYGON(({b.west} {b.south}, {b.east} {b.south}, {b.east} {b.north}, {b.west} {b.north}, {b.west} {b.south}))")
    points = lambda aoi: sorted(map(tuple, labels.build_label_points(spark, sf001, aoi).collect()))
    assert points(box) == points(b)
    cells = lambda aoi: sorted(map(tuple, raster.build_feature_raster(spark, sf001, aoi).select("px", "py", "NDVI").collect()))
    assert cells(box) == cells(b)


def test_district_counts(spark, sf001):
    area = regions.region_from_wkt(spark, places.DISTRICT)
    found = {r["class_id"]: r for r in places.district_land_use(spark, sf001).collect()}
    mapped = landuse.build_land_use_map(spark, sf001).toPandas()
    kept = mapped[regions.points_inside(area, mapped.lon.to_numpy(), mapped.lat.to_numpy())]
    assert 0 < len(kept) < len(mapped)
    own = kept.class_id.astype(object).where(kept.class_id.notna(), None).value_counts(dropna=False)
    assert {k: r["n_cells"] for k, r in found.items() if r["n_cells"]} == {None if k is None or k != k else int(k): n for k, n in own.items()}
    assert all((r["area_km2"] > 0) == (r["n_cells"] > 0) for r in found.values())
    assert sum(r["n_features"] for r in found.values()) <= labels.aoi_candidates(spark, sf001).count()
