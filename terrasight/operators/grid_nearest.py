"""Nearest cells of a raster grid, exactly and without comparing all pairs.

Cells that may be found are held in a tree of square blocks, each split into 16. A
search goes down the tree, one join per level, and keeps the blocks that can hold a
cell as near as the nearest one seen so far. Distances are whole numbers (squares),
so ties are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrasight.sources import storage

SPLIT = 4


def rim(cells: DataFrame) -> DataFrame:
    """The rows of `cells` (px, py and others) with a neighbour (to the north, east,
    south or west) that is not in `cells`. What is nearest to a place outside
    `cells` is always one of them."""
    row, column = Window.partitionBy("py").orderBy("px"), Window.partitionBy("px").orderBy("py")
    apart = lambda at, over: (F.lag(at).over(over).eqNullSafe(F.col(at) - 1) & F.lead(at).over(over).eqNullSafe(F.col(at) + 1))
    marked = cells.withColumn("_in_row", apart("px", row)).withColumn("_in_column", apart("py", column))
    return marked.where("NOT (_in_row AND _in_column)").drop("_in_row", "_in_column")


def nearest_class(places: DataFrame, cells: DataFrame) -> DataFrame:
    """`places` (px, py) with the class of the nearest of `cells` (px, py, class_id),
    the smallest class of those equally near. No place may be one of `cells`; each
    place and cell stands once. Without cells the result is empty."""
    storage.checkpoint_dir(places.sparkSession)
    sites = rim(cells.select("px", "py", "class_id")).checkpoint()
    west, east, north, south = sites.agg(F.min("px"), F.max("px"), F.min("py"), F.max("py")).first()
    if west is None:
        return places.select("px", "py", F.lit(None).cast("int").alias("class_id")).limit(0)
    x, y = F.col("px").cast("long") - west, F.col("py").cast("long") - north
    sites = sites.select(x.alias("x"), y.alias("y"), "class_id")
    width = 1
    while width <= max(east - west, south - north):
        width *= SPLIT
    searching = places.select(x.alias("x"), y.alias("y"), F.lit(0).cast("long").alias("bx"), F.lit(0).cast("long").alias("by"))
    block = lambda at, size: F.floor(F.col(at) / size)
    square = lambda a, b: a * a + b * b
    while width > 1:
        inner = width // SPLIT
        blocks = sites.groupBy(block("x", width).alias("bx"), block("y", width).alias("by"), block("x", inner).alias("cx"), block("y", inner).alias("cy"))
        blocks = blocks.agg(F.first(F.struct("x", "y")).alias("seen"))

        def gap(at: str, child: str) -> Column:
            low = F.col(child) * inner
            return F.greatest(low - F.col(at), F.col(at) - low - (inner - 1), F.lit(0))

        least, seen = square(gap("x", "cx"), gap("y", "cy")), square(F.col("seen.x") - F.col("x"), F.col("seen.y") - F.col("y"))
        met = searching.join(blocks, ["bx", "by"]).select("x", "y", "cx", "cy", least.alias("least"), seen.alias("far"))
        near = met.withColumn("best", F.min("far").over(Window.partitionBy("x", "y"))).where("least <= best")
        searching, width = near.select("x", "y", F.col("cx").alias("bx"), F.col("cy").alias("by")).checkpoint(), inner
    found = searching.join(sites.select(F.col("x").alias("bx"), F.col("y").alias("by"), "class_id"), ["bx", "by"])
    away = square(F.col("bx") - F.col("x"), F.col("by") - F.col("y"))
    nearest = found.groupBy("x", "y").agg(F.min(F.struct(away.alias("away"), "class_id"))["class_id"].alias("class_id"))
    return nearest.select((F.col("x") + west).cast("int").alias("px"), (F.col("y") + north).cast("int").alias("py"), "class_id")
