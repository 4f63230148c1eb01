"""Areas of interest whose outline is a polygon instead of a box.

A `Region` is the box around its outline together with the outline, so it can be
given wherever a job takes a box: scans prune by the box, and the outline decides.
The outline is a parameter of the job and small, so it goes to the tasks with the
code. Tests run over whole Arrow batches, one numpy pass for each of its edges.

The plane is that of longitude and latitude. Touching counts; holes are outside
but for their edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from terrasight.config import Box
from terrasight.operators import geometry as G

#: Degrees between things that touch. Coordinates are rounded when they are read,
#: so a point written on a slanted edge lies this near to it (0.0001 mm).
TOUCHING = 1e-12

Ring = tuple[tuple[float, float], ...]


@dataclass(frozen=True)
class Region(Box):
    """A box around polygons, each of them an outer ring followed by its holes."""

    polygons: tuple[tuple[Ring, ...], ...]

    def edges(self) -> Iterator[tuple[int, float, float, float, float]]:
        """Edges (number of the polygon, ax, ay, bx, by) of all rings."""
        for number, rings in enumerate(self.polygons):
            for ring in rings:
                for (ax, ay), (bx, by) in zip(ring, ring[1:]):
                    yield number, ax, ay, bx, by


def region_from_wkt(spark: SparkSession, wkt: str) -> Region:
    """The region outlined by a WKT POLYGON or MULTIPOLYGON. Raises ValueError for
    any other text and for rings that are not closed."""
    text = F.lit(wkt)
    kind = spark.range(1).select(G.wkt_kind(text)).first()[0]
    if kind not in G.POLYGON_KINDS:
        raise ValueError(f"not a well-formed POLYGON or MULTIPOLYGON: {str(wkt)[:80]!r}")
    parts = spark.range(1).select(G.parse_parts(text, F.lit(kind))).first()[0]
    polygons = tuple(tuple(tuple((v["x"], v["y"]) for v in ring) for ring in rings) for rings in parts)
    if any(len(ring) < 4 or ring[0] != ring[-1] for rings in polygons for ring in rings):
        raise ValueError("every ring needs four vertices or more and must end where it starts")
    xs, ys = zip(*(vertex for rings in polygons for ring in rings for vertex in ring))
    return Region(min(xs), min(ys), max(xs), max(ys), polygons)


def _side(ax, ay, bx, by, x, y):
    """1 or -1 for points on either side of the line from a to b, 0 on it."""
    cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
    return np.where(np.abs(cross) <= TOUCHING * np.hypot(bx - ax, by - ay), 0.0, np.sign(cross))


def _crosses(ax, ay, bx, by, x, y):
    """Whether an edge crosses the ray from a point to the east."""
    rise = np.where(by == ay, 1.0, by - ay)
    return ((ay > y) != (by > y)) & (x < (bx - ax) * (y - ay) / rise + ax)


def points_inside(region: Region, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether each point lies in the region or on an edge of it."""
    odd = np.zeros((len(region.polygons), len(x)), bool)
    on_edge = np.zeros(len(x), bool)
    for number, ax, ay, bx, by in region.edges():
        odd[number] ^= _crosses(ax, ay, bx, by, x, y)
        near = (x >= min(ax, bx) - TOUCHING) & (x <= max(ax, bx) + TOUCHING) & (y >= min(ay, by) - TOUCHING) & (y <= max(ay, by) + TOUCHING)
        on_edge |= near & (_side(ax, ay, bx, by, x, y) == 0)
    return odd.any(axis=0) | on_edge


def shapes_meeting(region: Region, x: np.ndarray, y: np.ndarray, rings: np.ndarray, polygons: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    """Whether each shape meets the region. Shapes follow one another as vertices
    (x, y), `rings` as vertices of each ring, `polygons` as rings of each polygon
    and `shapes` as polygons of each shape.

    Two shapes meet if their edges do. If no edges meet, one of them holds a
    whole ring of the other, so one vertex of each ring settles it.
    """
    polygon_of_ring = np.repeat(np.arange(len(polygons)), polygons)
    shape_of = np.repeat(np.arange(len(shapes)), shapes)
    first = np.cumsum(rings) - rings
    ring_of = np.repeat(np.arange(len(rings)), rings)
    start = np.flatnonzero(ring_of[:-1] == ring_of[1:])
    polygon = polygon_of_ring[ring_of[start]]
    px, py, qx, qy = x[start], y[start], x[start + 1], y[start + 1]
    west, east, south, north = np.minimum(px, qx), np.maximum(px, qx), np.minimum(py, qy), np.maximum(py, qy)
    met = np.zeros(len(shapes), bool)
    met[shape_of[polygon_of_ring[points_inside(region, x[first], y[first])]]] = True
    for _, ax, ay, bx, by in region.edges():
        near = (west <= max(ax, bx) + TOUCHING) & (east >= min(ax, bx) - TOUCHING) & (south <= max(ay, by) + TOUCHING) & (north >= min(ay, by) - TOUCHING)
        i = np.flatnonzero(near)
        straddled = _side(ax, ay, bx, by, px[i], py[i]) * _side(ax, ay, bx, by, qx[i], qy[i]) <= 0
        straddles = _side(px[i], py[i], qx[i], qy[i], ax, ay) * _side(px[i], py[i], qx[i], qy[i], bx, by) <= 0
        met[shape_of[polygon[i[straddled & straddles]]]] = True
    for ring in (ring for own in region.polygons for ring in own):
        crossed = np.bincount(polygon[_crosses(px, py, qx, qy, *ring[0])], minlength=len(polygons))
        met[shape_of[crossed % 2 == 1]] = True
    return met


def inside(region: Region, lon: Column, lat: Column) -> Column:
    """Whether the point (lon, lat) lies in the region or on an edge of it."""

    @F.pandas_udf("boolean")
    def test(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series(points_inside(region, x.to_numpy(), y.to_numpy()))

    return test(lon, lat)


def meets(region: Region, parts: Column) -> Column:
    """Whether a parsed (multi)polygon meets the region."""

    @F.pandas_udf("boolean")
    def test(x: pd.Series, y: pd.Series, rings: pd.Series, polygons: pd.Series) -> pd.Series:
        if not len(x):
            return pd.Series([], dtype=bool)
        flat = [np.concatenate(c.to_list()) for c in (x, y, rings, polygons)]
        return pd.Series(shapes_meeting(region, *flat, polygons.map(len).to_numpy()))

    vertices = G.all_vertices(parts)
    return test(
        F.transform(vertices, lambda v: v["x"]), F.transform(vertices, lambda v: v["y"]),
        F.transform(F.flatten(parts), lambda ring: F.size(ring)), F.transform(parts, lambda rings: F.size(rings)),
    )
