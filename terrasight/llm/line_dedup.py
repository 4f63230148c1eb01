"""Removal of runs of lines that already stand in an earlier place.

Documents are winnowed by lines: every window of consecutive lines that spans
`min_words` words keeps its least line hash as a fingerprint. Two texts that
share a run of that many words share a fingerprint in it, whether the run is one
long line or many short ones. Windows whose fingerprint occurs once cannot
repeat and are dropped; the others are extended over their lines, forward and
backward, and compared whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrasight.llm.common import read

SPACES = r"[\x20\x09-\x0D]+"
KEY = ["doc_id", "text_hash"]


def hashed_lines(docs: DataFrame) -> DataFrame:
    """Lines with a word: their hashes and the words before and up to them.
    Repeated rows of a document count as one document."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    counted = lines.select(*KEY, "pos", F.xxhash64("line").alias("line_hash"), F.size(F.array_remove(F.split("line", SPACES), "")).alias("n"))
    single = counted.where("n > 0").repartition(*KEY).dropDuplicates([*KEY, "pos"])
    so_far = Window.partitionBy(*KEY).orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    return single.withColumn("end", F.sum("n").over(so_far)).withColumn("start", F.col("end") - F.col("n"))


def line_windows(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest run of at least `min_words` words from each line on, and the
    shortest up to each line, with fingerprint, place and hash of the content."""
    document = Window.partitionBy(*KEY)
    # the lines that start fewer than min_words words after a line's start
    forward = document.orderBy("start").rangeBetween(0, min_words - 1)
    backward = document.orderBy(F.col("end")).rangeBetween(-(min_words - 1), 0)

    def run(over) -> list:
        least = F.min(F.struct("line_hash", "start")).over(over)
        return [
            F.min("pos").over(over).alias("first"),
            F.max("pos").over(over).alias("last"),
            (F.max("end").over(over) - F.min("start").over(over)).alias("words"),
            least["line_hash"].alias("fingerprint"),
            least["start"].alias("fingerprint_at"),
            F.xxhash64(F.collect_list("line_hash").over(over)).alias("content"),
        ]

    both = lines.select(*KEY, F.struct(*run(forward)).alias("f"), F.struct(*run(backward)).alias("b"))
    return both.select(*KEY, F.explode(F.array("f", "b")).alias("w")).select(*KEY, "w.*").where(F.col("words") >= min_words)


def repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Runs of lines (first, last) of each document that stand in an earlier
    document, or earlier in the same one."""
    windows = line_windows(hashed_lines(docs), min_words)
    place = F.struct(*KEY, "fingerprint_at")
    shared = windows.groupBy("fingerprint").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a < b").select("fingerprint")
    candidates = windows.join(shared, "fingerprint", "left_semi").withColumn("at", F.struct(*KEY, "first"))
    earliest = candidates.groupBy("content").agg(F.min("at").alias("original"), F.max("at").alias("latest")).where("original < latest")
    later = candidates.join(earliest.select("content", "original"), "content").where("original < at")
    return later.groupBy(*KEY).agg(F.collect_set(F.struct("first", "last")).alias("runs"))


def dedup_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """`docs` (doc_id, text and any others) without the lines of repeated runs.

    A run is one or more consecutive lines of together at least `min_words`
    words; lines without a word are skipped when runs are compared and go with
    the run around them. Its first copy, in the order of doc_id and place,
    stays. Every row stays too, with an empty text if nothing is left. Null
    texts stay null, rows that repeat a document entirely are treated alike, and
    a null doc_id sorts first. `removed_lines` counts the lines taken out; if
    `docs` has a column of that name, this one stays and the count is left out.
    """
    runs = repeated_runs(docs.select("doc_id", "text"), min_words)
    runs = runs.select(F.struct(*KEY).alias("run_key"), "runs")
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_key"), F.struct(*docs.columns).alias("doc"))
    joined = keyed.join(runs, keyed["doc_key"].eqNullSafe(runs["run_key"]), "left")
    lines = F.split("doc.text", "\n")
    gone = F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["first"], r["last"]))))
    marked = joined.select("doc", lines.alias("lines"), gone.alias("gone"))
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone"), lambda i: F.get("lines", i))
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns]
    if "removed_lines" not in map(str.lower, docs.columns):
        columns.append(F.coalesce(F.when(F.col("gone").isNotNull(), F.size("gone")), F.lit(0)).alias("removed_lines"))
    return marked.select(*columns)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the runs of lines that earlier ones hold."""
    return dedup_lines(read(spark, data_dir, "documents").select("doc_id", "text"))
