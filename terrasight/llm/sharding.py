"""Placement of documents in shards by a weighted hash tree.

A document descends from the root through regions and racks to a shard. At each
node every child draws a number from a hash of the document's key and the
child's name, stretched by the child's weight; the best draw wins. A change of
weights therefore moves documents only between the subtrees whose weights
change: a shard added as a region of its own takes documents only into itself.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrasight.llm.common import read, saved

#: Bytes that a row takes besides its text.
ROW_BYTES = 16


@dataclass(frozen=True)
class Node:
    """A shard (with its number) or a node with children. Names are unique."""

    name: str
    weight: float = 1.0
    shard: int | None = None
    children: tuple[Node, ...] = ()


def inner(name: str, children: list[Node]) -> Node:
    return Node(name, sum(c.weight for c in children), None, tuple(children))


def uniform_tree(shards: int, per_rack: int = 2, racks: int = 4) -> Node:
    """A tree of equal shards, filled rack by rack and region by region. A count
    that fills whole regions grows by one shard in a new region."""
    leaves = [Node(f"shard{i}", shard=i) for i in range(shards)]
    rack_nodes = [inner(f"rack{i}", leaves[i * per_rack : (i + 1) * per_rack]) for i in range(math.ceil(shards / per_rack))]
    regions = [inner(f"region{i}", rack_nodes[i * racks : (i + 1) * racks]) for i in range(math.ceil(len(rack_nodes) / racks))]
    return inner("root", regions)


def place(tree: Node, key: Column) -> Column:
    """Number of the shard that `key` descends to. Null keys share one shard."""
    if tree.shard is not None:
        return F.lit(tree.shard)

    def draw(child: Node) -> Column:
        # the draw of weight w is the first arrival of a stream of rate w: the least wins with chance w / sum
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(child.name)), 11).cast("double") + 1.0) / 2.0**53
        return -F.log(uniform) / F.lit(float(child.weight))

    if len(tree.children) == 1:
        return place(tree.children[0], key)
    draws = F.array(*[F.struct(draw(c).alias("at"), F.lit(i).alias("child")) for i, c in enumerate(tree.children)])
    chosen = F.array_min(draws)["child"]
    below = [place(c, key) for c in tree.children]
    return F.transform(F.array(chosen), lambda c: _case(c, below))[0]


def _case(chosen: Column, branches: list[Column]) -> Column:
    """The branch numbered `chosen`; the others are not evaluated."""
    out = F.when(chosen == 0, branches[0])
    for i, branch in enumerate(branches[1:-1], 1):
        out = out.when(chosen == i, branch)
    return out.otherwise(branches[-1])


def number_within(rows: DataFrame, group: str, slot: str, rows_per_block: int = 200_000) -> DataFrame:
    """`rows` with a gapless number from 0 within each `group`.

    A group may hold any share of the rows, so it is numbered in blocks of about
    `rows_per_block` rows, cut by a hash of the row, and each block starts where
    the ones before it end. Equal rows are dealt out by where they were read.
    """
    n = rows.count()
    blocks = max(16, math.ceil(n / rows_per_block))
    dealt = saved(rows.withColumn("_block", F.pmod(F.xxhash64(*rows.columns, F.monotonically_increasing_id()), F.lit(blocks)).cast("int")))
    sizes = dealt.groupBy(group, "_block").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    order = Window.partitionBy(group, "_block").orderBy(*[c for c in rows.columns if c != group])
    return (
        dealt.withColumn("_at", F.row_number().over(order) - 1)
        .join(starts, [group, "_block"])
        .withColumn(slot, (F.col("_start") + F.col("_at")).cast("long"))
        .drop("_block", "_at", "_start")
    )


def assign_shards(docs: DataFrame, tree: Node, grown: Node | None = None) -> DataFrame:
    """Shard and place in the shard of every row of `docs` (doc_id, text).

    The document's key alone decides the shard, so copies of a row share it. A
    null text counts as empty. With `grown`, `grown_shard` is the shard in that
    tree, else null.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        place(tree, F.col("doc_id")).cast("int").alias("shard"),
        (place(grown, F.col("doc_id")) if grown else F.lit(None)).cast("int").alias("grown_shard"),
    )
    columns = ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    return number_within(placed, "shard", "slot").select(*columns)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Place all documents in shards, and show where one more shard would take them."""
    return assign_shards(read(spark, data_dir, "documents"), uniform_tree(shards), uniform_tree(shards + 1))
