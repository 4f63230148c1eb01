"""Removal of benchmark text from training documents.

Both sides are winnowed: of every window of consecutive word groups only the
group with the least hash is kept as a fingerprint. Whatever stretch of
`WINDOW` words two texts share, they keep the same fingerprint in it, so a join
of the few fingerprints finds every shared stretch. Each hit is then extended
word by word, and only runs of a whole window count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasight.llm.common import let, read, saved

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What stands between words: ASCII characters other than digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

WINDOW = 13
GROUP = 5
#: Groups in a window, and words of context to each side of a fingerprint.
GROUPS = WINDOW - GROUP + 1
REACH = WINDOW - GROUP
SPAN = GROUP + 2 * REACH

#: Words of a text that are searched together. Each match carries its piece along, so
#: long texts are cut; pieces overlap so far that every window lies in one of them.
PIECE = 2_000

#: Numbers of benchmark fingerprints that are broadcast at once (8 bytes each);
#: a larger benchmark is joined in several parts.
MAX_BROADCAST_NUMBERS = 8_000_000


def words(text: Column) -> Column:
    """Words of a text, A-Z not yet in lower case; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN), "")


def folded(word: Column) -> Column:
    """A word with A-Z, and only these, in lower case."""
    return F.translate(word, UPPER, UPPER.lower())


def marked(hashed: Column, position: Column) -> Column:
    """Hash and position in one number that sorts by the hash first."""
    return F.shiftleft(hashed.cast("long"), 32) + position


def fingerprints(word_list: Column) -> Column:
    """Winnowed fingerprints of a list of words: `marked` hashes of word groups.
    Lists shorter than a window have none."""

    def winnow(hashes: Column) -> Column:
        groups = F.transform(
            F.sequence(F.lit(0), F.size(hashes) - GROUP),
            lambda i: marked(F.hash(*[F.get(hashes, i + j) for j in range(GROUP)]), i),
        )
        return let(groups, lambda g: F.array_distinct(F.transform(F.sequence(F.lit(1), F.size(g) - GROUPS + 1), lambda i: F.array_min(F.slice(g, i, GROUPS)))))

    # lower() may fold more than A-Z: that only adds hits, which the word-by-word check drops
    hashes = F.transform(word_list, lambda w: F.hash(F.lower(w)))
    return F.when(F.size(word_list) >= WINDOW, let(hashes, winnow)).otherwise(F.array().cast("array<bigint>"))


def context(word_list: Column, first: Column, count: int | Column) -> Column:
    """Hashes of `count` folded words from index `first`; null where the text
    has no such word."""
    return F.transform(
        F.sequence(first, first + count - 1),
        lambda i: F.when((i >= 0) & (i < F.size(word_list)), F.xxhash64(folded(F.get(word_list, i)))),
    )


def benchmark_fingerprints(items: DataFrame) -> DataFrame:
    """Fingerprints of benchmark items (item_id, text) with the words around
    them (`around`, of which `before` come first) and the items they stand for.

    An item shorter than a window is a window as a whole, of `whole` words, and
    its longest word is its fingerprint. Items without words have none; those
    without an id count as benchmark text of no item.
    """
    listed = items.select("item_id", words(F.col("text")).alias("w")).withColumn("n", F.size("w"))
    long = listed.where(F.col("n") >= WINDOW).select("item_id", "w", F.explode(fingerprints(F.col("w"))).alias("f"))
    long = long.select("item_id", "w", *parts_of("f"))
    long = long.select("item_id", "hash", "position", context(F.col("w"), F.col("position") - REACH, SPAN).alias("around"), F.lit(REACH).alias("before"), F.lit(0).alias("whole"))
    longest = F.array_max(F.transform("w", lambda w, i: F.struct(F.length(w).alias("length"), (-i).alias("at"))))
    short = listed.where(F.col("n").between(1, WINDOW - 1)).withColumn("at", -longest["at"])
    short = short.select("item_id", F.hash(F.lower(F.get("w", F.col("at")))).alias("hash"), F.col("at").alias("position"), context(F.col("w"), F.lit(0), F.col("n")).alias("around"), F.col("at").alias("before"), F.col("n").alias("whole"))
    # a stretch that many items share is compared once
    return long.unionAll(short).groupBy("hash", "around", "before", "whole").agg(F.collect_set("item_id").alias("items"))


def parts_of(mark: str) -> tuple[Column, Column]:
    """Hash and position of a `marked` number."""
    return F.shiftright(mark, 32).cast("int").alias("hash"), F.col(mark).bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("position")


def shared_span(word_list: Column, position: Column) -> Column:
    """First and last word of the run that a text shares with a benchmark
    fingerprint, if it spans a whole window; else null. The fingerprint was found at
    `position` of a piece that starts at the text's word `offset`."""
    start, offset = position - F.col("before"), F.col("offset")

    def run(same: Column) -> Column:
        # the fingerprint's words are REACH .. REACH + GROUP - 1 of the context
        left = F.coalesce(F.array_max(F.transform(F.sequence(F.lit(0), F.lit(REACH)), lambda i: F.when(~F.get(same, i), i))) + 1, F.lit(0))
        right = F.coalesce(F.array_min(F.transform(F.sequence(F.lit(REACH), F.lit(SPAN - 1)), lambda i: F.when(~F.get(same, i), i))) - 1, F.lit(SPAN - 1))
        return F.when(right - left + 1 >= WINDOW, F.struct((offset + start + left).alias("first"), (offset + start + right).alias("last")))

    extended = let(F.zip_with(context(word_list, start, SPAN), "around", lambda a, b: F.coalesce(a == b, F.lit(False))), run)
    whole = F.col("whole")
    entire = F.when(context(word_list, start, whole) == F.col("around"), F.struct((offset + start).alias("first"), (offset + start + whole - 1).alias("last")))
    return F.when(whole == 0, extended).otherwise(entire)


def contamination(docs: DataFrame, benchmark: DataFrame, keys: list[str], least_percent: int = 5) -> DataFrame:
    """Per row of `docs`: its `keys`, the number of words, of words inside
    windows shared with `benchmark` (item_id, text), the items these come from
    (sorted as text), and `contaminated`: some word is hit, and at least
    `least_percent` of all are.

    Texts that are null or without words hit nothing. Repeated rows are judged
    one by one. What is exchanged are keys and hits, never texts, so a passage
    in very many documents is spread as the documents are.
    """
    prints = saved(benchmark_fingerprints(benchmark))
    held = prints.agg(F.sum(F.size("around") + F.size("items") + 4), F.coalesce(F.max("whole"), F.lit(0))).first()
    parts = max(1, math.ceil((held[0] or 0) / MAX_BROADCAST_NUMBERS))
    key = F.struct(*keys).alias("key")
    starts = lambda w: F.sequence(F.lit(0), F.greatest(F.size(w) - WINDOW, F.lit(0)), F.lit(PIECE - WINDOW + 1))
    pieces = lambda w: F.transform(starts(w), lambda i: F.struct(F.size(w).alias("n_words"), i.alias("offset"), F.slice(w, i + 1, PIECE).alias("w")))
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), key, "text")
    listed = numbered.select("row", "key", F.inline(let(words(F.col("text")), pieces)))
    marks = fingerprints(F.col("w"))
    if held[1]:  # short items are found by single words
        marks = F.concat(marks, F.transform("w", lambda w, i: marked(F.hash(F.lower(w)), i)))
    # one more mark without a hash carries each row through the join
    marks = F.concat(marks, F.array(F.lit(None).cast("bigint")))
    spread = listed.select("row", "key", "n_words", "w", "offset", F.explode(marks).alias("f")).select("row", "key", "n_words", "w", "offset", *parts_of("f"))
    found = None
    for part in range(parts):
        some = F.broadcast(prints.where(F.pmod("hash", F.lit(parts)) == part).withColumnRenamed("hash", "theirs"))
        joined = spread.join(some, F.col("hash") == F.col("theirs"), "left").where("hash IS NULL OR theirs IS NOT NULL")
        checked = joined.select("row", "key", "n_words", "items", F.when(F.col("theirs").isNotNull(), shared_span(F.col("w"), F.col("position"))).alias("span"), "hash")
        checked = checked.where("hash IS NULL OR span IS NOT NULL")
        found = checked if found is None else found.unionAll(checked)
    gathered = found.groupBy("row", "key", "n_words").agg(F.array_sort(F.collect_set("span")).alias("spans"), F.collect_set(F.when(F.col("span").isNotNull(), F.col("items"))).alias("items"))
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(-1).alias("end"), F.lit(0).alias("n")),
        lambda at, s: F.struct(F.greatest(at["end"], s["last"]).alias("end"), (at["n"] + F.greatest(F.lit(0), s["last"] - F.greatest(at["end"], s["first"] - 1))).alias("n")),
    )["n"]
    items = F.array_sort(F.transform(F.array_distinct(F.flatten("items")), lambda i: i.cast("string")))
    counted = gathered.select("key.*", F.col("n_words").cast("long").alias("n_words"), covered.cast("long").alias("n_hit"), items.alias("items"))
    return counted.withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= least_percent * F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` (doc_id, text and any others) that are not contaminated."""
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_key"), F.struct(*docs.columns).alias("doc"))
    bad = contamination(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"), benchmark, ["doc_id", "text_hash"])
    bad = bad.where("contaminated").select(F.struct("doc_id", "text_hash").alias("bad_key")).distinct()
    return keyed.join(bad, keyed["doc_key"].eqNullSafe(bad["bad_key"]), "left_anti").select("doc.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    docs, benchmark = read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    found = contamination(docs, benchmark, ["doc_id"])
    listed = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), listed.alias("items_sha256"), "contaminated")
