"""Near-duplicate documents by DartMinHash signatures.

A document is a weighted set of five-word shingles. Each shingle owns a region
as wide as its weight, on which darts land at hashed times; every dart belongs
to one coordinate of the signature, which keeps its earliest dart. Two documents
agree in a coordinate with the chance of their weighted Jaccard similarity. One
pass throws only about k log k darts, however many shingles there are.

Coordinates are joined in bands. The members of a bucket are first compared with
its most central one. Members that this leaves in different classes are compared
with each other if they share what sets them apart from the central one, as all
similar ones do. Every link is checked on the whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrasight.llm.common import let, read, saved
from terrasight.operators.components import component_labels

SHINGLE = 5
BANDS, ROWS = 20, 4
#: If more texts share a difference, they are compared with one of them first.
CROWD = 20
#: Shingle sets with so many members together, about 8 MB, are sent to every task.
SMALL_SETS = 2_000_000
#: Words whose shingles are hashed at once, which takes about 60 MB.
PIECE = 250_000
SPACES = r"[\x20\x09-\x0D]+"

ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambled bits of 64-bit numbers (the splitmix64 finaliser)."""
    x = x + ODD
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def earliest_darts(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, sets: int, k: int) -> np.ndarray:
    """The earliest dart of each of k coordinates, for each of `sets` weighted sets:
    its time in the upper half of the number, its name in the lower one. The
    darts of a union of sets are the least of theirs.

    Element i has the hash `elements[i]` and the whole-numbered weight
    `weights[i]` in set `owner[i]`. Sets without elements get the greatest number.
    """
    unit = np.repeat(np.arange(len(elements)), weights)
    number = np.arange(len(unit)) - np.repeat(np.cumsum(weights) - weights, weights)
    regions, owners = mix(elements[unit] + mix(number.astype(np.uint64))), owner[unit]
    total = np.bincount(owners, minlength=sets)
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    best = np.full(sets * k, empty, np.uint64)
    until = k * (np.log(k) + 3) / np.maximum(total, 1)
    left = total > 0
    while left.any():
        mine = left[owners]
        region, of, time = regions[mine], owners[mine], np.zeros(int(mine.sum()))
        throw = 0
        while len(region):
            throw += 1
            dart = mix(region ^ np.uint64(throw * int(ODD) % 2**64))
            time = time - np.log(((dart >> np.uint64(11)).astype(np.float64) + 1.0) / 2.0**53)
            landed = time <= until[of]
            region, of, time, dart = region[landed], of[landed], time[landed], mix(dart[landed])
            place = of * k + (dart % np.uint64(k)).astype(np.int64)
            early = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
            np.minimum.at(best, place, early | (dart >> np.uint64(32)))
        left &= (best.reshape(sets, k) == empty).any(axis=1)
        until = np.where(left, until * 2, until)
    return best.reshape(sets, k)


def word_hashes(text: Column | str) -> Column:
    return F.transform(F.array_remove(F.split(text, SPACES), ""), lambda w: F.xxhash64(w))


def weighted_shingles(words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, weight (occurrences) and owner of the shingles of each list of word
    hashes. A list shorter than a shingle is one shingle."""
    sizes = np.array([len(w) for w in words])
    padded = np.concatenate([np.concatenate([w, np.zeros(SHINGLE - len(w), np.int64)]) if 0 < len(w) < SHINGLE else w for w in words] or [np.empty(0, np.int64)])
    held = np.where(sizes > 0, np.maximum(sizes, SHINGLE), 0)
    if not len(padded):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    padded = padded.astype(np.int64).view(np.uint64)
    owner = np.repeat(np.arange(len(words)), held)
    last = np.cumsum(held)[owner]
    hashed = np.zeros(len(padded), np.uint64)
    for i in range(SHINGLE):
        hashed = mix(hashed ^ np.roll(padded, -i))
    whole = np.arange(len(padded)) + SHINGLE <= last
    pairs = np.stack([owner[whole].astype(np.uint64), hashed[whole]])
    order = np.lexsort(pairs[::-1])
    pairs = pairs[:, order]
    new = np.concatenate(([True], (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)))
    starts = np.flatnonzero(new)
    return pairs[1][new], np.diff(np.append(starts, pairs.shape[1])), pairs[0][new].astype(np.int64)


def word_pieces(sizes: list[int]) -> Iterator[list[tuple[int, int, int]]]:
    """Groups of (text, from word, to word) that cover all shingles of texts with
    so many words, in order. A group has at most PIECE words; a longer text is cut
    into pieces that overlap by a shingle less one word."""
    group, words = [], 0
    for text, size in enumerate(sizes):
        for start in range(0, max(size - SHINGLE + 1, 1), PIECE - SHINGLE + 1):
            end = min(start + PIECE, size)
            if group and words + end - start > PIECE:
                yield group
                group, words = [], 0
            group.append((text, start, end))
            words += end - start
    if group:
        yield group


def signatures(words: list[np.ndarray]) -> np.ndarray:
    """Names of the earliest darts of each text, given as word hashes. Every
    distinct shingle weighs one, as the similarity is that of sets."""
    best = np.full((len(words), BANDS * ROWS), 0xFFFFFFFFFFFFFFFF, np.uint64)
    for group in word_pieces([len(w) for w in words]):
        elements, _, owner = weighted_shingles([words[text][start:end] for text, start, end in group])
        darts = earliest_darts(elements, np.ones(len(elements), np.int64), owner, len(group), BANDS * ROWS)
        np.minimum.at(best, [text for text, _, _ in group], darts)
    return best & np.uint64(0xFFFFFFFF)


def band_keys(text: Column | str) -> Column:
    """Band hashes of each text; none for texts without words."""

    @F.pandas_udf("array<bigint>")
    def bands(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            words = [w if w is not None else np.empty(0, np.int64) for w in batch]
            signature = signatures(words)
            keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(words), 1))
            for row in range(ROWS):
                keys = mix(keys ^ mix(signature[:, row::ROWS]))
            yield pd.Series([k if len(w) else k[:0] for k, w in zip(keys.view(np.int64), words, strict=True)], dtype=object)

    return bands(word_hashes(text))


def shingle_set(text: Column | str) -> Column:
    """Hashes of the distinct shingles of a text."""
    grams = lambda w: F.array_distinct(F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE, F.lit(0))), lambda i: F.hash(*[F.get(w, i + j) for j in range(SHINGLE)])))
    return let(word_hashes(text), grams)


def text_id(text: Column) -> Column:
    return F.xxhash64(text, F.length(text))


def bucket_centres(texts: DataFrame) -> DataFrame:
    """Each text of `texts` (text_id, bands) with the most central member of each
    of its buckets. A member is central if its buckets hold many others, as an
    original among its edited copies is. The pairs grow with the members of a
    bucket, not their square."""
    members = texts.select("text_id", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = members.join(sizes, "band")
    scores = shared.groupBy("text_id").agg(F.sum("n").alias("score"))
    scored = shared.select("text_id", "band").join(scores, "text_id")
    middle = scored.groupBy("band").agg(F.max(F.struct("score", "text_id"))["text_id"].alias("centre"))
    return shared.select("text_id", "band").join(middle, "band").where("text_id != centre").select("text_id", "centre").distinct()


def with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """`pairs` (text_id, centre) with the shingle sets a and b of the two."""
    mine = sets.select("text_id", F.col("shingles").alias("a"))
    theirs = sets.select(F.col("text_id").alias("centre"), F.col("shingles").alias("b"))
    return pairs.join(mine, "text_id").join(theirs, "centre")


def measured(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """`pairs` with the sizes of both shingle sets, the shingles in common, and
    whether the sets are similar enough."""
    counted = with_sets(pairs, sets).select("text_id", "centre", F.size("a").alias("size"), F.size("b").alias("centre_size"), F.size(F.array_intersect("a", "b")).alias("common"))
    return counted.withColumn("linked", F.col("common") >= threshold * (F.col("size") + F.col("centre_size") - F.col("common")))


def sharing_differences(centred: DataFrame, labels: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Rows (centre, shingle, text_id, label, linked, excess, left, first) such that
    any two texts measured against one centre (`centred`) that can be similar
    enough, and that `labels` doesn't join already, have a row for the same shingle.

    Let D(x) be the shingles that only one of x and the centre c has. Sets x and
    y are similar enough if D(x) and D(y) share at least (e(x) + e(y)) / 2
    shingles, where e(x) = |D(x)| - k |x| and k = (1 - threshold) / (1 + threshold).
    A text is linked to c if e(x) <= k |c|. If e(x) + e(y) <= 0, both are linked
    to c and so joined; all other pairs must share some of their differences. If
    these are sorted, rarest first, a shared one stands so early in both that the
    last ones need no look. So a crowd of texts that differ from their template
    each in its own way makes no pairs.
    """
    k = (1 - threshold) / (1 + threshold)
    joined = centred.join(labels.withColumnRenamed("node", "text_id"), "text_id", "left").withColumn("label", F.coalesce("label", "text_id"))
    placed = joined.withColumn("excess", F.col("size") + F.col("centre_size") - 2 * F.col("common") - k * F.col("size"))
    crowds = placed.groupBy("centre").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.min("excess").alias("least")).where("low < high")
    # shingles shared at least with a text that is not linked to the centre, and with any
    needed = lambda other: F.greatest(F.lit(1), F.ceil((F.col("excess") + other) / 2 - 1e-6))
    asked = placed.join(crowds, "centre").select("text_id", "centre", "label", "linked", "excess", needed(k * F.col("centre_size")).alias("with_unlinked"), needed(F.col("least")).alias("with_any"))
    differences = F.concat(F.array_except("a", "b"), F.array_except("b", "a"))
    apart = saved(with_sets(asked, sets).select(*asked.columns, F.explode(differences).alias("shingle")))
    shared = apart.groupBy("centre", "shingle").agg(F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    text = Window.partitionBy("centre", "text_id")
    ranked = apart.join(shared.select("centre", "shingle", "n"), ["centre", "shingle"])
    ranked = ranked.withColumn("left", F.count("*").over(text) - F.row_number().over(text.orderBy("n", "shingle")) + 1)
    early = saved(ranked.where(F.col("left") >= F.when(F.col("linked"), F.col("with_unlinked")).otherwise(F.least("with_any", "with_unlinked"))))
    return early.select("centre", "shingle", "text_id", "label", "linked", "excess", "left", (F.col("left") >= F.col("with_unlinked")).alias("first"))


def pairs_in_crowds(shared: DataFrame) -> DataFrame:
    """One pair for each text of `shared` that shares a difference with a crowd: it
    and the crowd's first text, if their labels differ."""
    crowds = shared.groupBy("centre", "shingle").agg(F.count("*").alias("n"), F.min(F.struct("label", "text_id")).alias("other")).where(F.col("n") > CROWD)
    met = shared.join(crowds, ["centre", "shingle"]).where("label != other.label")
    chosen = met.groupBy("text_id").agg(F.max(F.struct("n", "other")).alias("largest")).select("text_id", F.col("largest.other.text_id").alias("first"))
    return chosen.select(F.least("text_id", "first").alias("text_id"), F.greatest("text_id", "first").alias("centre")).distinct()


def pairs_apart(shared: DataFrame) -> DataFrame:
    """All pairs of `shared` whose labels differ and that can be similar enough.

    Differences are sorted alike for all texts of a centre. So where two texts first
    meet, they have at most as many in common as either has `left` from there on,
    and that must reach the mean of their excesses. Copies that were edited at
    random rarely pass."""
    one, other = shared.where("first").alias("x"), shared.where("not linked").alias("y")
    can_be = F.least("x.left", "y.left") >= (F.col("x.excess") + F.col("y.excess")) / 2 - 1e-6
    met = one.join(other, ["centre", "shingle"]).where(can_be & F.expr("x.label != y.label and (x.linked or y.first)"))
    return met.select(F.least("x.text_id", "y.text_id").alias("text_id"), F.greatest("x.text_id", "y.text_id").alias("centre")).distinct()


def sets_of(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The shingle sets of the texts in `pairs`, to be sent to every task if they
    are small: a crowd's many pairs then don't carry their sets through a shuffle."""
    ends = pairs.select(F.explode(F.array("text_id", "centre")).alias("text_id")).distinct()
    needed = saved(sets.join(ends, "text_id", "left_semi"))
    shingles = needed.agg(F.sum(F.size("shingles"))).first()[0] or 0
    return F.broadcast(needed) if shingles <= SMALL_SETS else needed


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Class of every row of `docs` (doc_id, text): the least doc_id among the
    documents that it is linked to, directly or through others. Documents are
    linked if their texts are equal or the Jaccard similarity of their five-word
    shingles is at least `threshold`.

    Equal texts are joined by their hash first and compared only once. A null
    text counts as empty, and all texts without words but of equal characters
    are one class. Repeated rows share a class.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", text_id(F.col("text")))
    signed = saved(rows.select("doc_id", "text_id", band_keys("text").alias("bands")))
    texts = signed.groupBy("text_id").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    pairs = saved(bucket_centres(texts))
    ends = pairs.select(F.explode(F.array("text_id", "centre")).alias("text_id")).distinct()
    compared = texts.join(ends, "text_id", "left_semi").select(F.struct("doc_id", "text_id").alias("chosen"))
    keyed = rows.select(F.struct("doc_id", "text_id").alias("key"), "text")
    chosen = keyed.join(compared, keyed["key"].eqNullSafe(compared["chosen"]), "left_semi")
    sets = saved(chosen.select("key.text_id", shingle_set("text").alias("shingles")).dropDuplicates(["text_id"]))
    centred = saved(measured(pairs, sets, threshold))
    links = lambda found: found.where("linked").select(F.col("text_id").alias("u"), F.col("centre").alias("v"))
    labels = component_labels(links(centred))
    shared = sharing_differences(centred, labels, sets, threshold)
    joined = lambda labels, pairs: component_labels(labels.where("node != label").toDF("u", "v").unionByName(links(measured(pairs, sets, threshold))))
    crowded = saved(pairs_in_crowds(shared))
    if not crowded.isEmpty():
        # most of a crowd is alike: one text joins it, and only those still apart make pairs
        labels = joined(labels, crowded)
        new = labels.select(F.col("node").alias("text_id"), F.col("label").alias("new"))
        shared = shared.join(new, "text_id", "left").withColumn("label", F.coalesce("new", "label")).drop("new")
    apart = saved(pairs_apart(shared))
    sets = sets_of(apart, sets)
    labels = joined(labels, apart)
    grouped = texts.select("text_id", "doc_id").join(labels.withColumnRenamed("node", "text_id"), "text_id", "left")
    grouped = grouped.withColumn("label", F.coalesce("label", "text_id"))
    first = grouped.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    classes = grouped.join(first, "label").select("text_id", "class_id")
    return signed.select("doc_id", "text_id").join(classes, "text_id").select("doc_id", "class_id", "text_id")


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row of `docs` (doc_id, text and any others) for each class of near
    duplicates: the one with the least doc_id."""
    classes = near_duplicate_classes(docs.select("doc_id", "text"), threshold)
    first = classes.where("doc_id <=> class_id").select(F.struct("doc_id", "text_id").alias("kept")).distinct()
    keyed = docs.select(F.struct("doc_id", text_id(F.coalesce("text", F.lit(""))).alias("text_id")).alias("key"), F.struct(*docs.columns).alias("doc"))
    chosen = keyed.join(first, keyed["key"].eqNullSafe(first["kept"]), "left_semi")
    return chosen.dropDuplicates(["key"]).select("doc.*")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read(spark, data_dir, "documents")).select("doc_id", "class_id")
