"""Polygons that lie on the same ground, with the exact area that they share.

Polygons are found by a join on grid cells. A polygon has cells as wide as itself,
so it lies in four of them at most, whatever its size; smaller ones look it up in
the cells of its level. The ground below each edge, down to a common base, counts
with the sign of the edge's direction; so the shared area is a sum over pairs of
edges, holes and parts included.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasight.operators import geometry as G

#: Width in degrees of the smallest cells; each level doubles it.
FINEST = 2.0**-12
#: Pairs of edges that are measured at once, which takes about 60 MB.
PAIRS_AT_ONCE = 500_000
EDGE_BYTES = 5 * 8
#: Polygons that share less of the smaller one only touch: coordinates are rounded.
LEAST_SHARE = 5e-7
BOX = ("min_lon", "min_lat", "max_lon", "max_lat")


def _cells(level: Column) -> Column:
    """Cells (cx, cy) of `level` that a row's box meets."""
    width = F.lit(FINEST) * F.pow(F.lit(2.0), level)
    along = lambda low, high: F.sequence(F.floor(F.col(low) / width), F.floor(F.col(high) / width))
    return F.flatten(F.transform(along("min_lon", "max_lon"), lambda x: F.transform(along("min_lat", "max_lat"), lambda y: F.struct(x.alias("cx"), y.alias("cy")))))


def boxes_meeting(boxes: DataFrame) -> DataFrame:
    """Pairs (a, b) of rows of `boxes` (row, class_id and a box) whose boxes share
    ground and whose classes differ, a having the smaller class."""
    extent = F.greatest(F.col("max_lon") - F.col("min_lon"), F.col("max_lat") - F.col("min_lat"), F.lit(FINEST))
    sized = boxes.where("class_id IS NOT NULL").withColumn("level", F.ceil(F.log2(extent / FINEST)).cast("int"))
    # a level stands for a doubling of size, so there are a few dozen at most
    levels = F.array(*[F.lit(r[0]) for r in sized.select("level").distinct().collect()]).cast("array<int>")
    whole = F.struct("row", "class_id", "level", *BOX)
    home = sized.select("level", whole.alias("h"), F.explode(_cells(F.col("level"))).alias("c")).select("level", "c.*", "h")
    at_levels = sized.withColumn("at", F.explode(F.filter(levels, lambda k: k >= F.col("level"))))
    asking = at_levels.select(F.col("at").alias("level"), whole.alias("p"), F.explode(_cells(F.col("at"))).alias("c")).select("level", "c.*", "p")
    low = {axis: F.greatest(f"p.min_{axis}", f"h.min_{axis}") for axis in ("lon", "lat")}
    width = F.lit(FINEST) * F.pow(F.lit(2.0), F.col("level"))
    met = asking.join(home, ["level", "cx", "cy"]).where(
        (F.col("p.class_id") != F.col("h.class_id"))
        & ((F.col("p.level") < F.col("h.level")) | (F.col("p.row") < F.col("h.row")))
        & (low["lon"] < F.least("p.max_lon", "h.max_lon")) & (low["lat"] < F.least("p.max_lat", "h.max_lat"))
        # boxes that meet in several cells are taken in the first one
        & (F.floor(low["lon"] / width) == F.col("cx")) & (F.floor(low["lat"] / width) == F.col("cy"))
    )
    first = F.col("p.class_id") < F.col("h.class_id")
    return met.select(F.when(first, F.col("p.row")).otherwise(F.col("h.row")).alias("a"), F.when(first, F.col("h.row")).otherwise(F.col("p.row")).alias("b"))


def signed_edges(x: np.ndarray, y: np.ndarray, rings: np.ndarray, shells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges (west x, its y, east x, its y, sign) of polygons and the ring of each,
    such that the signs of all edges above a point add up to 1 inside a polygon and
    to 0 outside. `rings` has the vertices of each ring, `shells` whether it is an
    outer one."""
    first = np.cumsum(rings) - rings
    begins = np.ones(len(x), bool)
    begins[first + rings - 1] = False  # a ring ends where it began
    i = np.flatnonzero(begins)
    ring = np.repeat(np.arange(len(rings)), rings)[i]
    ax, ay, bx, by = x[i], y[i], x[i + 1], y[i + 1]
    ox, oy = x[first][ring], y[first][ring]
    turn = np.sign(np.bincount(ring, (ax - ox) * (by - oy) - (bx - ox) * (ay - oy), len(rings)))
    sign = np.sign(ax - bx) * (turn * np.where(shells, 1, -1))[ring]
    east = ax < bx
    edges = np.stack([np.where(east, ax, bx), np.where(east, ay, by), np.where(east, bx, ax), np.where(east, by, ay), sign])
    return edges[:, sign != 0], ring[sign != 0]


def shared_areas(one: Sequence[bytes], other: Sequence[bytes]) -> np.ndarray:
    """Area that each polygon of `one` has in common with the polygon at the same
    place of `other`. Polygons are given as packed signed edges. All pairs are
    measured together, as most have few edges."""
    total = np.zeros(len(one))
    some = np.array([i for i, (p, q) in enumerate(zip(one, other, strict=True)) if p and q], np.int64)
    if not len(some):
        return total
    sides = []
    for packed in (one, other):
        edges = np.frombuffer(b"".join([packed[i] for i in some])).reshape(-1, 5).T
        size = np.array([len(packed[i]) // EDGE_BYTES for i in some])
        sides.append((edges, np.repeat(np.arange(len(some)), size), np.cumsum(size) - size))
    west = np.maximum(*[np.minimum.reduceat(edges[0], first) for edges, _, first in sides])
    east = np.minimum(*[np.maximum.reduceat(edges[2], first) for edges, _, first in sides])
    base = sides[0][0][1][sides[0][2]]
    # only edges above or below the other polygon matter
    near = [(edges[0] < east[pair]) & (edges[2] > west[pair]) for edges, pair, _ in sides]
    (a, pair), (b, pair_b) = ((edges[:, k], pair[k]) for (edges, pair, _), k in zip(sides, near, strict=True))
    size = np.bincount(pair_b, minlength=len(some))
    against, first = size[pair], (np.cumsum(size) - size)[pair]  # edges of b that each edge of a meets
    ends, start = np.cumsum(against), 0
    while start < len(pair):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] - against[start] + PAIRS_AT_ONCE, "right")))
        n = against[start:stop]
        i = np.repeat(np.arange(start, stop), n)
        j = np.arange(len(i)) - np.repeat(np.cumsum(n) - n - first[start:stop], n)
        start = stop
        both = (a[0][i] < b[2][j]) & (a[2][i] > b[0][j])
        i, j = i[both], j[both]
        at, e, f = pair[i], a[:, i], b[:, j]
        left, right = np.maximum(e[0], f[0]), np.minimum(e[2], f[2])
        height = lambda g, x: g[1] + (g[3] - g[1]) * ((x - g[0]) / (g[2] - g[0])) - base[at]
        el, er = height(e, left), height(e, right)
        dl, dr = height(f, left) - el, height(f, right) - er
        low, high = np.minimum(dl, dr), np.maximum(dl, dr)
        # mean of the part of the gap that lies below zero, where f is the lower edge
        crossing = (low < 0) & (high > 0)
        below = np.where(crossing, -(low**2) / (2 * np.where(crossing, high - low, 1.0)), np.minimum(low + high, 0) / 2)
        total[some] += np.bincount(at, e[4] * f[4] * (right - left) * ((el + er) / 2 + below), len(some))
    return total


def with_edges(polygons: DataFrame) -> DataFrame:
    """(row, edges, area) of `polygons` (row, _parts), the signed edges packed."""
    vertices = G.all_vertices(F.col("_parts"))

    @F.pandas_udf("edges binary, area double")
    def edges_of(x: pd.Series, y: pd.Series, rings: pd.Series, shells: pd.Series) -> pd.DataFrame:
        if x.empty:
            return pd.DataFrame({"edges": [], "area": []})
        edges, ring = signed_edges(*[np.concatenate(c.to_list()) for c in (x, y, rings, shells)])
        row = np.repeat(np.arange(len(x)), [len(r) for r in rings])[ring]
        base = np.array([v[0] for v in y])[row]
        area = np.bincount(row, edges[4] * (edges[2] - edges[0]) * ((edges[1] + edges[3]) / 2 - base), len(x))
        packed, ends = edges.T.tobytes(), np.cumsum(np.bincount(row, minlength=len(x))) * EDGE_BYTES
        return pd.DataFrame({"edges": [packed[i:j] for i, j in zip([0, *ends[:-1]], ends, strict=True)], "area": area})

    found = edges_of(
        F.transform(vertices, lambda v: v["x"]), F.transform(vertices, lambda v: v["y"]),
        F.transform(F.flatten("_parts"), lambda ring: F.size(ring)),
        F.flatten(F.transform("_parts", lambda part: F.transform(part, lambda ring, i: i == 0))),
    )
    return polygons.select("row", found.alias("e")).select("row", "e.*")


def with_shared_area(pairs: DataFrame, polygons: DataFrame) -> DataFrame:
    """`pairs` (a, b) of rows of `polygons` (row, _parts) with the areas of both and
    the area that they share."""

    @F.pandas_udf("double")
    def measure(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series(shared_areas(one.to_list(), other.to_list()))

    # each polygon's edges are found once, however many others it meets
    shapes = with_edges(polygons).checkpoint()
    mine = shapes.toDF("a", "edges_a", "area_a")
    theirs = shapes.toDF("b", "edges_b", "area_b")
    measured = pairs.join(mine, "a").join(theirs, "b")
    return measured.select("a", "b", "area_a", "area_b", measure("edges_a", "edges_b").alias("shared"))


def overlapping(polygons: DataFrame) -> DataFrame:
    """Pairs (a, b) of rows of `polygons` (row, class_id, _parts and `_` with each
    side of the box) of different classes that share ground, a having the smaller
    class, with the part of each that is shared. Touching is no sharing."""
    pairs = boxes_meeting(polygons.select("row", "class_id", *[F.col(f"_{c}").alias(c) for c in BOX]))
    found = with_shared_area(pairs, polygons).where(F.col("shared") > LEAST_SHARE * F.least("area_a", "area_b"))
    return found.where("area_a > 0 AND area_b > 0").select("a", "b", (F.col("shared") / F.col("area_a")).alias("share_a"), (F.col("shared") / F.col("area_b")).alias("share_b"))
