"""Exact area of polygons inside grid cells.

Each edge is cut where it crosses a grid line. A piece adds the area between itself
and the east side of its own cell, and its height times a whole cell to every cell
further east in its row, northward and southward pieces with opposite signs. What is
left in each cell is its part of the polygon, holes and all. Cells between two edges
are filled from the running sum along the row, not one edge at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrasight import config as C

#: Parts of a cell below this are rounding errors of the running sums.
LEAST = 1e-10


def _crossings(a: Column, b: Column) -> Column:
    """Where, from 0 to 1, the way from `a` to `b` passes whole numbers."""
    low, high = F.floor(F.least(a, b)) + 1, F.ceil(F.greatest(a, b)) - 1
    return F.when(low <= high, F.transform(F.sequence(low, high), lambda k: (k - a) / (b - a))).otherwise(F.array().cast("array<double>"))


def ring_edges(polygons: DataFrame, key: str, d: float) -> DataFrame:
    """(key, x0, y0, x1, y1) in cells of `d` degrees for each edge of `polygons`
    (key, _parts), turned such that outer rings count as ground and holes do not."""
    x, y = lambda v: (v["x"] - C.GRID_X0) / d, lambda v: (C.GRID_Y0 - v["y"]) / d
    rings = polygons.select(key, F.explode("_parts").alias("part")).select(key, F.posexplode("part").alias("at", "ring"))
    n = F.size("ring")
    pairs = F.zip_with(F.slice("ring", 1, n - 1), F.slice("ring", 2, n - 1), lambda a, b: F.struct(x(a).alias("x0"), y(a).alias("y0"), x(b).alias("x1"), y(b).alias("y1")))
    edges = F.struct(F.col("ring")[0]["x"].alias("ox"), F.col("ring")[0]["y"].alias("oy"))
    turned = rings.select(key, "at", pairs.alias("edges"), edges.alias("o"))
    ox, oy = x({"x": F.col("o.ox")}), y({"y": F.col("o.oy")})
    # the sum is taken from the ring's first corner, where small shapes lose no digits
    area = F.aggregate("edges", F.lit(0.0), lambda s, e: s + (e["x0"] - ox) * (e["y1"] - oy) - (e["x1"] - ox) * (e["y0"] - oy))
    sign = F.signum(area) * F.when(F.col("at") == 0, 1.0).otherwise(-1.0)
    return turned.select(key, sign.alias("sign"), F.explode("edges").alias("e")).select(key, "sign", "e.*")


def cell_coverage(polygons: DataFrame, key: str, d: float) -> DataFrame:
    """(key, px, py, part): the part of each cell that each polygon covers, 1 for a
    whole cell. `polygons` has one row for each `key` and its `_parts`; those
    without area have no rows."""
    e = {c: F.col(c) for c in ("x0", "y0", "x1", "y1")}
    cuts = F.array_sort(F.array_distinct(F.concat(F.array(F.lit(0.0), F.lit(1.0)), _crossings(e["x0"], e["x1"]), _crossings(e["y0"], e["y1"]))))
    edges = ring_edges(polygons, key, d).where("y0 != y1").withColumn("cuts", cuts)
    pieces = edges.select("*", F.explode(F.zip_with(F.slice("cuts", 1, F.size("cuts") - 1), F.slice("cuts", 2, F.size("cuts") - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))).alias("t"))
    middle = (F.col("t.a") + F.col("t.b")) / 2
    at_x, at_y = e["x0"] + (e["x1"] - e["x0"]) * middle, e["y0"] + (e["y1"] - e["y0"]) * middle
    height = F.col("sign") * (e["y0"] - e["y1"]) * (F.col("t.b") - F.col("t.a"))
    placed = pieces.select(key, F.floor(at_x).alias("px"), F.floor(at_y).alias("py"), height.alias("height"), (height * (F.floor(at_x) + 1 - at_x)).alias("own"))
    met = placed.groupBy(key, "px", "py").agg(F.sum("height").alias("height"), F.sum("own").alias("own"))
    row = Window.partitionBy(key, "py").orderBy("px")
    summed = met.select(key, "px", "py", "own", F.sum("height").over(row).alias("east"), F.coalesce(F.sum("height").over(row.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("west"), F.lead("px").over(row).alias("until"))
    here = F.array(F.struct(F.col("px").alias("px"), (F.col("west") + F.col("own")).alias("part")))
    between = F.when((F.abs("east") > LEAST) & (F.col("until") > F.col("px") + 1), F.transform(F.sequence(F.col("px") + 1, F.col("until") - 1), lambda p: F.struct(p.alias("px"), F.col("east").alias("part"))))
    cells = summed.select(key, "py", F.explode(F.concat(here, F.coalesce(between, F.array().cast("array<struct<px:bigint,part:double>>")))).alias("c"))
    return cells.select(key, F.col("c.px").cast("int").alias("px"), F.col("py").cast("int").alias("py"), F.col("c.part").alias("part")).where(F.abs("part") > LEAST)
