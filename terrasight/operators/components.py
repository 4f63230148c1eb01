"""Connected patches of equal class on a raster grid.

Cells are graph nodes; two cells are linked when they share a class and an
edge (4-neighbourhood). Components are found with the alternating
large-star / small-star contraction of Kiveris et al., "Connected Components
in MapReduce and Beyond" (SoCC 2014), which needs O(log^2 n) rounds of
joins and aggregations and never gathers a component into one task beyond
what a grouped aggregate does. Each round's edge table is checkpointed to the
session's shared checkpoint folder, so lineage stays short and a lost
executor only repeats the current round.

A node id orders cells by (py, px), so a component's smallest id is its cell
with the smallest py, then the smallest px. Horizontal runs are merged before
the iterations, which shrinks the graph by the typical run length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrasight.sources import storage

_OFFSET = 1 << 30
_SHIFT = 1 << 32


def cell_id(px, py):
    return (py.cast("long") + F.lit(_OFFSET)) * F.lit(_SHIFT) + (px.cast("long") + F.lit(_OFFSET))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    mins = both.groupBy("u").agg(F.min("v").alias("mv"))
    return (
        both.where(F.col("v") > F.col("u"))
        .join(mins, "u")
        .select(F.col("v").alias("u"), F.least(F.col("mv"), F.col("u")).alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(F.col("u") != F.col("v"))
    mins = oriented.groupBy("u").agg(F.min("v").alias("m"))
    moved = oriented.join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where(F.col("u") != F.col("v"))
    return moved.unionByName(mins.select("u", F.col("m").alias("v"))).distinct()


def _digest(edges: DataFrame) -> tuple:
    """Count and order-free hash sum of an edge table."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, label) with label the smallest node id of the node's component,
    for every node that has at least one edge."""
    spark = edges.sparkSession
    storage.checkpoint_dir(spark)
    current = edges.select("u", "v").distinct().checkpoint()
    before = _digest(current)
    while True:
        nxt = _small_star(_large_star(current)).checkpoint()
        # Edges are distinct, so equal counts and hash sums mean equal sets.
        after = _digest(nxt)
        current = nxt
        if after == before:
            break
        before = after
    both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.groupBy(F.col("u").alias("node")).agg(F.least(F.min("v"), F.col("u")).alias("label"))


def patch_cells(cells: DataFrame) -> DataFrame:
    """Each of the (px, py, class_id) cells with the `label` of its patch.

    Cells are first merged into horizontal runs (consecutive px of one class
    within a raster row), using a window over each row, so the iterative
    phase works on runs instead of cells. A run's node is its first cell,
    which is also its smallest (py, px) id, so component minima are unchanged.
    Vertical links come from an equi-join of each cell with the cell below:
    one candidate per adjacent pair, never all pairs of runs in two rows.
    """
    row = Window.partitionBy("py").orderBy("px")
    prev_px, prev_cls = F.lag("px").over(row), F.lag("class_id").over(row)
    starts = prev_px.isNull() | (prev_px != F.col("px") - 1) | (prev_cls != F.col("class_id"))
    marked = cells.select("px", "py", "class_id", F.when(starts, F.col("px")).alias("_x0"))
    x0 = F.max("_x0").over(row.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nodes = marked.select("px", "py", "class_id", cell_id(x0, F.col("py")).alias("node"))
    below = nodes.select("px", (F.col("py") - 1).alias("py"), "class_id", F.col("node").alias("v"))
    edges = (
        nodes.join(below, ["px", "py", "class_id"])
        .where(F.col("node") != F.col("v"))
        .select(F.col("node").alias("u"), "v")
    )
    labels = component_labels(edges)
    return nodes.join(labels, "node", "left").select("px", "py", "class_id", F.coalesce("label", "node").alias("label"))


def seed_cell(label):
    """px and py of the cell that gives a patch its label: of those with the
    smallest py, the one with the smallest px."""
    py = (F.floor(label / F.lit(_SHIFT)) - F.lit(_OFFSET)).cast("int")
    px = (F.pmod(label, F.lit(_SHIFT)) - F.lit(_OFFSET)).cast("int")
    return px, py


def connected_components(cells: DataFrame) -> DataFrame:
    """Patches of (px, py, class_id) cells: seed cell, class, size and bounds."""
    patches = patch_cells(cells).groupBy("label").agg(
        F.first("class_id").alias("class_id"),
        F.count(F.lit(1)).alias("n_cells"),
        F.min("px").alias("min_px"), F.max("px").alias("max_px"),
        F.min("py").alias("min_py"), F.max("py").alias("max_py"),
    )
    seed_px, seed_py = seed_cell(F.col("label"))
    return patches.select(
        seed_px.alias("seed_px"), seed_py.alias("seed_py"), "class_id", "n_cells", "min_px", "max_px", "min_py", "max_py"
    )
