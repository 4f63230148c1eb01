"""Outlines of raster patches as polygons.

Every cell side with no cell of the same patch beyond it is a directed step from
one grid corner to the next, with the patch on its left. Each step knows the one
that follows. To find the steps of a ring and their order, each looks ahead twice
as far in every round (pointer doubling), so a ring of n sides needs log2(n) joins
and is gathered only to write its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasight.sources import storage

EAST, NORTH, WEST, SOUTH = range(4)
_OFFSET, _SHIFT = 1 << 29, 1 << 30


def _step_id(x: Column, y: Column, direction: Column) -> Column:
    return ((y.cast("long") + _OFFSET) * _SHIFT + (x.cast("long") + _OFFSET)) * 4 + direction


def boundary_steps(cells: DataFrame) -> DataFrame:
    """(label, x, y, direction) of the boundary of each patch of `cells` (px, py,
    label). Corner (x, y) is the north-west one of cell (x, y); y grows southwards."""
    x, y = F.col("px"), F.col("py")
    side = lambda sx, sy, direction, across, sideways: F.struct(sx.alias("x"), sy.alias("y"), F.lit(direction).alias("direction"), across.alias("side_x"), sideways.alias("side_y"), F.lit(direction % 2).alias("upright"))
    sides = [side(x, y + 1, EAST, x, y + 1), side(x + 1, y + 1, NORTH, x + 1, y), side(x + 1, y, WEST, x, y), side(x, y, SOUTH, x, y)]
    all_sides = cells.select("label", F.explode(F.array(*sides)).alias("s")).select("label", "s.*")
    once = all_sides.groupBy("label", "side_x", "side_y", "upright").agg(F.count("*").alias("n"), *[F.first(c).alias(c) for c in ("x", "y", "direction")])
    return once.where("n = 1").select("label", "x", "y", "direction")


def following_steps(steps: DataFrame) -> DataFrame:
    """`steps` with their `id`, that of the `next` one, and whether it turns there.

    Where two cells of a patch touch at a corner only, two steps leave it. The
    right turn keeps to the ground outside the patch, so no ring meets a corner
    twice."""
    dx = F.when(F.col("direction") == EAST, 1).when(F.col("direction") == WEST, -1).otherwise(0)
    dy = F.when(F.col("direction") == SOUTH, 1).when(F.col("direction") == NORTH, -1).otherwise(0)
    leaving = steps.groupBy("label", F.col("x").alias("end_x"), F.col("y").alias("end_y")).agg(F.collect_set("direction").alias("ways"))
    met = steps.withColumns({"end_x": F.col("x") + dx, "end_y": F.col("y") + dy}).join(leaving, ["label", "end_x", "end_y"])
    turned = [(F.col("direction") + k) % 4 for k in (3, 0, 1)]
    way = F.coalesce(*[F.when(F.array_contains("ways", t), t) for t in turned])
    return met.select("label", "x", "y", "direction", _step_id(F.col("x"), F.col("y"), F.col("direction")).alias("id"), _step_id(F.col("end_x"), F.col("end_y"), way).alias("next"), (way != F.col("direction")).alias("turns"))


def ring_positions(steps: DataFrame) -> DataFrame:
    """(id, ring, ahead) for `steps` (id, next): the least id on the step's ring,
    and how many steps on it comes."""
    storage.checkpoint_dir(steps.sparkSession)
    seen = steps.select("id", "next", F.col("id").alias("ring"), F.lit(0).cast("long").alias("ahead"), F.lit(True).alias("moved")).checkpoint()
    reach = 1
    while True:
        far = seen.select(F.col("id").alias("next"), F.col("next").alias("far_next"), F.col("ring").alias("far_ring"), F.col("ahead").alias("far_ahead"))
        less = F.col("far_ring") < F.col("ring")
        seen = seen.join(far, "next").select(
            "id", F.col("far_next").alias("next"), F.least("ring", "far_ring").alias("ring"),
            F.when(less, F.col("far_ahead") + reach).otherwise(F.col("ahead")).alias("ahead"), less.alias("moved"),
        ).checkpoint()
        if seen.where("moved").isEmpty():
            return seen.select("id", "ring", "ahead")
        reach *= 2


def patch_polygons(cells: DataFrame, lon: Column, lat: Column) -> DataFrame:
    """(label, n_sides, geometry) for each patch of `cells` (px, py, label): its
    boundary sides and its outline as WKT. `lon` and `lat` tell the position of the
    grid corner (x, y). The outer ring is first and counter-clockwise, holes are
    clockwise; only corners are written. The cells of a patch must hang together by
    their sides."""
    steps = following_steps(boundary_steps(cells)).checkpoint()
    placed = steps.join(ring_positions(steps), "id")
    # twice the area would also count sideways steps; northward less southward x is enough
    area = F.sum(F.when(F.col("direction") == NORTH, F.col("x")).when(F.col("direction") == SOUTH, -F.col("x")).otherwise(0))
    rings = placed.groupBy("label", "ring").agg(area.alias("area"), F.count("*").alias("sides"))
    # a step's end is a corner if the ring turns there: it is the start of the next step
    x, y = F.col("x"), F.col("y")
    end_x = x + F.when(F.col("direction") == EAST, 1).when(F.col("direction") == WEST, -1).otherwise(0)
    end_y = y + F.when(F.col("direction") == SOUTH, 1).when(F.col("direction") == NORTH, -1).otherwise(0)
    corners = placed.where("turns").select("ring", "ahead", end_x.alias("x"), end_y.alias("y"))
    point = F.concat_ws(" ", lon.cast("string"), lat.cast("string"))
    texts = corners.groupBy("ring").agg(F.array_sort(F.collect_list(F.struct((-F.col("ahead")).alias("at"), point.alias("point")))).alias("p"))
    closed = F.concat(F.lit("("), F.array_join(F.concat(F.col("p.point"), F.array(F.col("p")[0]["point"])), ", "), F.lit(")"))
    whole = rings.join(texts.select("ring", closed.alias("text")), "ring").groupBy("label").agg(F.sum("sides").alias("n_sides"), F.array_sort(F.collect_list(F.struct((F.col("area") < 0).alias("hole"), "ring", "text"))).alias("r"))
    return whole.select("label", "n_sides", F.concat(F.lit("POLYGON("), F.array_join(F.col("r.text"), ", "), F.lit(")")).alias("geometry"))
