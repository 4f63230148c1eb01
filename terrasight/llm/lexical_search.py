"""Ranks all documents for each item of a query set by their shared terms.

The score is BM25 in whole numbers: a term's weight times its impact in the
document, summed over the item's terms. Items are taken in blocks of bounded size.
For each block the documents are first reduced to the counts of the block's terms.
Then scores come from dense matrix products in float64: a tile of items, on just the
terms that these items have, times the impacts of a tile of documents. Tiles are so
narrow that every partial sum stays below 2^53, so the products are exact whole
numbers, which are added up as 64-bit integers.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrasight.llm.common import read, saved

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
GAP = re.compile("[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
#: Texts are split into terms in pieces of about so many characters.
PIECE = 1 << 20
#: A block of items holds about so many characters; a longer item is its own block.
BLOCK_CHARS = 1 << 22
ITEMS, DOCS, TERMS = 256, 1024, 4096  # a tile's items, documents and terms
MOST_IMPACT = 1_000_000  # 10^9 tf / (1000 tf + 8 m) is below 10^6


def pieces(text: str) -> Iterator[str]:
    """`text` in pieces that end between terms."""
    start = 0
    while len(text) - start > PIECE:
        gap = GAP.search(text, start + PIECE)
        if not gap:
            break
        yield text[start : gap.end()]
        start = gap.end()
    yield text[start:]


def item_terms(items: DataFrame) -> DataFrame:
    """The distinct (item_id, term) of `items` (item_id, text)."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(pc.ascii_lower(batch.column("text"))):
                terms = sorted({t for piece in pieces(text.as_py() or "") for t in TERM.findall(piece)})
                yield pa.RecordBatch.from_arrays([pa.array([batch.column("item_id")[i].as_py()] * len(terms), pa.string()), pa.array(terms, pa.string())], ["item_id", "term"])

    return items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).mapInArrow(split, "item_id string, term string").distinct()


def counted_terms(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """(doc_id, n, terms, tfs) of each row of `docs` (doc_id, text): its number of
    terms, and which terms of `vocabulary` it has how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = {term: i for i, term in enumerate(shared.value)}
        place = places.get
        for batch in batches:
            lengths, terms, tfs = [], [], []
            for text in pc.ascii_lower(batch.column("text")):
                n, found = 0, {}
                for piece in pieces(text.as_py() or ""):
                    words = TERM.findall(piece)
                    n += len(words)
                    for at in map(place, words):
                        if at is not None:
                            found[at] = found.get(at, 0) + 1
                lengths.append(n)
                terms.append(np.fromiter(found.keys(), np.int32, len(found)))
                tfs.append(np.fromiter(found.values(), np.int32, len(found)))
            listed = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(terms, listed), pa.array(tfs, listed)], ["doc_id", "n", "terms", "tfs"])

    typed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return typed.mapInArrow(count, "doc_id long, n long, terms array<int>, tfs array<int>")


class ItemTile:
    """Items with the weights of just their own terms, as dense matrices whose
    products with impacts stay exact."""

    def __init__(self, weights: dict[str, list[tuple[int, int]]], vocabulary: int):
        self.items = list(weights)
        own = np.unique([term for pairs in weights.values() for term, _ in pairs])
        most = max([w for pairs in weights.values() for _, w in pairs], default=1)
        width = min(TERMS, 2**53 // (MOST_IMPACT * max(most, 1)))
        self.column = np.full(vocabulary, -1, np.int64)
        self.column[own] = np.arange(len(own))
        whole = np.zeros((len(own), len(self.items)))
        for i, pairs in enumerate(weights.values()):
            for term, weight in pairs:
                whole[self.column[term], i] = weight
        self.parts = [whole[at : at + width] for at in range(0, len(own), width)]

    def scores(self, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray, docs: int) -> np.ndarray:
        """Scores of `docs` documents (rows) for each item (columns). The
        document `rows[j]` has the term `terms[j]` with `impacts[j]`."""
        columns = self.column[terms]
        total, start = np.zeros((docs, len(self.items)), np.int64), 0
        for part in self.parts:
            here = (columns >= start) & (columns < start + len(part))
            tile = np.zeros((docs, len(part)))
            tile[rows[here], columns[here] - start] = impacts[here]
            total += (tile @ part).astype(np.int64)
            start += len(part)
        return total


def best(scores: np.ndarray, ids: np.ndarray, owners: np.ndarray, k: int) -> np.ndarray:
    """Positions of the `k` best of each owner: highest score, then least id."""
    order = np.lexsort((ids, -scores, owners))
    sorted_owners = owners[order]
    starts = np.searchsorted(sorted_owners, sorted_owners)
    return order[np.arange(len(order)) - starts < k]


def ranked_block(docs: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    """(item_id, doc_id, score): for each item of `terms` (item_id, term), a block
    of bounded size, at least the `k` best rows of `docs`."""
    spark = docs.sparkSession
    pairs = terms.collect()
    vocabulary = sorted({p["term"] for p in pairs})
    place = {term: i for i, term in enumerate(vocabulary)}
    counts = saved(counted_terms(docs, vocabulary))
    total = counts.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    n_docs, n_terms = total["docs"], max(total["terms"], 1)
    frequency = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    by_item: dict[str, list[tuple[int, int]]] = {}
    for p in sorted(pairs, key=lambda p: (p["item_id"] is None, p["item_id"] or "", p["term"])):
        if df := frequency.get(place[p["term"]]):
            by_item.setdefault(p["item_id"], []).append((place[p["term"]], math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))))
    names = list(by_item)
    tiles = spark.sparkContext.broadcast([{x: by_item[x] for x in names[i : i + ITEMS]} for i in range(0, len(names), ITEMS)])
    size = len(vocabulary)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = [ItemTile(weights, size) for weights in tiles.value]
        kept = [(np.empty(0, np.int64),) * 3 for _ in items]  # item, doc_id, score
        for batch in (b.slice(at, DOCS) for b in batches for at in range(0, b.num_rows, DOCS)):
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            n = batch.column("n").to_numpy(zero_copy_only=False)
            lists = batch.column("terms")
            rows = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
            term, tf = lists.flatten().to_numpy(), batch.column("tfs").flatten().to_numpy().astype(np.int64)
            m = 100 - 90 + (90 * n * n_docs) // n_terms
            impacts = (1_000_000_000 * tf) // (1000 * tf + 8 * m[rows])
            for i, tile in enumerate(items):
                scores = tile.scores(rows, term, impacts, len(ids))
                # k documents of this tile alone are at least as good as the floor
                floor = np.partition(scores, -k, axis=0)[-k] if len(ids) > k else np.zeros(scores.shape[1], np.int64)
                doc, item = np.nonzero(scores >= np.maximum(floor, 1))
                owner, doc_id, score = (np.concatenate(x) for x in zip(kept[i], (item, ids[doc], scores[doc, item]), strict=True))
                top = best(score, doc_id, owner, k)
                kept[i] = owner[top], doc_id[top], score[top]
        for tile, (owner, doc_id, score) in zip(items, kept, strict=True):
            yield pa.RecordBatch.from_arrays([pa.array([tile.items[o] for o in owner], pa.string()), pa.array(doc_id), pa.array(score)], ["item_id", "doc_id", "score"])

    return counts.where(F.size("terms") > 0).mapInArrow(search, "item_id string, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the `k` rows of `docs` (doc_id, text) that
    match each item of `items` (item_id, text) best, those with equal scores by
    doc_id, with no score of 0.

    Items without a term that some document has get no row. Rows with one item_id,
    or with none, count as one item that has the terms of all. Null texts have no
    terms. `docs` must have whole-numbered ids; repeated rows are ranked each.
    """
    kind = items.schema["item_id"].dataType
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("n")).first()["n"]
    blocks = chars // BLOCK_CHARS + 1
    terms = item_terms(items)
    parts = [terms] if blocks == 1 else [part.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b) for part in [saved(terms)] for b in range(blocks)]
    found = reduce(DataFrame.unionByName, [ranked_block(docs, part, k) for part in parts])
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id"))
    ranked = found.withColumn("rank", place).where(F.col("rank") <= k)
    return ranked.select(F.col("item_id").cast(kind), "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search(read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark"))
