"""Removal of byte strings that stand in an earlier place.

Every string of `LENGTH` bytes holds an anchor: the byte group with the least
hash in it. Equal strings have equal anchors, so only strings whose anchor
occurs twice can repeat. Neighbouring strings with one anchor form a stretch.
Stretches that repeat as a whole are found by their digests. Different stretches
with one anchor are cut out and gathered, and a suffix array of each gathering
puts equal strings side by side.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrasight.llm.common import read
from terrasight.llm.suffix_sorting import common_prefixes, suffix_array

LENGTH = 100
ANCHOR = 32
ANCHORS = LENGTH - ANCHOR + 1
#: A string has at least so many bytes before or after its anchor.
SIDE = (LENGTH - ANCHOR + 1) // 2

#: Bytes whose strings are looked at together, which bounds a worker's memory.
BLOCK = 1 << 20
#: Low bits of a hash that make room for a place in a block.
PLACES = np.uint64((1 << 21) - 1)

#: The strings of an anchor with more different stretches than this are gathered
#: one by one, each with its own copies only, and by a digest instead of their bytes.
CROWDED = 1_000


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of pairs of hashes."""
    x = left * np.uint64(0xBF58476D1CE4E5B9) + right
    return (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of the anchor of the string that starts at each byte of `data`, but
    for the last LENGTH - 1, and the hashes of all groups of ANCHOR bytes. Of
    equal groups the first is taken."""
    hashed, size = _joined(data.astype(np.uint64) + np.uint64(1), np.full(1, 7, np.uint64)), 1
    while size < ANCHOR:
        hashed, size = _joined(hashed[:-size], hashed[size:]), 2 * size
    least, size = hashed & ~PLACES | np.arange(len(hashed), dtype=np.uint64), 1
    while 2 * size <= ANCHORS:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    rest = ANCHORS - size
    return (np.minimum(least[: len(least) - rest], least[rest:]) & PLACES).astype(np.int64), hashed


def _digests(hashed: np.ndarray, first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each stretch, from the hashes of groups that cover it."""
    digest, last = n.astype(np.uint64), n + LENGTH - 1 - ANCHOR
    for step in range(0, ANCHORS + LENGTH, ANCHOR):
        digest = _joined(digest, hashed[first + np.minimum(step, last)])
    return digest


def _stretches(column: pa.StringArray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of string starts with one anchor: row, first start, number, distance
    to the anchor, anchor and digest."""
    column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.empty(0, np.uint8)
    for at in range(int(offsets[0]), int(offsets[-1]) - LENGTH + 1, BLOCK):
        place, hashed = anchors(data[at : min(at + BLOCK + LENGTH - 1, int(offsets[-1]))])
        starts = np.arange(at, at + len(place))
        row = np.searchsorted(offsets, starts, side="right") - 1
        inside = starts + LENGTH <= offsets[row + 1]
        place, starts, row = place[inside], starts[inside], row[inside]
        if len(place):
            new = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (row[1:] != row[:-1]))))
            n = np.diff(np.append(new, len(place)))
            place, starts, row = place[new], starts[new], row[new]
            yield row, starts - offsets[row], n, place - (starts - at), hashed[place], _digests(hashed, starts - at, n)


def _ranks(batch: pa.RecordBatch) -> np.ndarray:
    """Rank of each row by doc_id and doc_key; repeated rows share one."""
    order = pc.sort_indices(batch, sort_keys=[("doc_id", "ascending"), ("doc_key", "ascending")], null_placement="at_start").to_numpy()
    keys = batch.column("doc_key").to_numpy(zero_copy_only=False)[order]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(np.concatenate(([0], keys[1:] != keys[:-1])))
    return ranks


def _merged(row: np.ndarray, start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches sorted by row and start, those that follow each other made one."""
    if not len(row):
        return row, start, n
    new = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (start[1:] != start[:-1] + n[:-1]))))
    return row[new], start[new], np.add.reduceat(n, new)


STRETCH = "anchor long, digest long, doc_id {}, doc_key long, start int, n int, at int"


def anchored_stretches(docs: DataFrame) -> DataFrame:
    """Stretches of `docs` (doc_id, doc_key, text): `n` strings from byte `start`
    on that share an anchor, `at` bytes further.

    Of equal stretches in one block only the first is listed as such; the others
    have no digest and are known to repeat. So a passage that very many documents
    hold is not gathered in one place as often.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranks, keys = _ranks(batch), batch.column("doc_key").to_numpy(zero_copy_only=False)

            def listed(row: np.ndarray, start: np.ndarray, n: np.ndarray, at: np.ndarray, anchor: np.ndarray, digest: pa.Array) -> pa.RecordBatch:
                ints = [pa.array(x.astype(np.int32)) for x in (start, n, at)]
                return pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), digest, batch.column("doc_id").take(pa.array(row)), pa.array(keys[row]), *ints], names)

            for row, start, n, at, anchor, digest in _stretches(batch.column("text")):
                both = _joined(anchor, digest)
                order = np.lexsort((start, ranks[row], both))
                new = np.concatenate(([True], both[order][1:] != both[order][:-1]))
                original = np.empty(len(order), np.int64)
                original[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
                first = original == np.arange(len(order))
                yield listed(row[first], start[first], n[first], at[first], anchor[first], pa.array(digest[first].view(np.int64)))
                later = (ranks[row] != ranks[row[original]]) | (start != start[original])
                row, start, n = _merged(row[later], start[later], n[later])
                yield listed(row, start, n, np.zeros(len(row)), keys[row], pa.nulls(len(row), pa.int64()))

    schema = STRETCH.format(docs.schema["doc_id"].dataType.simpleString())
    names = [c.split()[0] for c in schema.split(", ")]
    return docs.select("doc_id", "doc_key", "text").mapInArrow(cut, schema)


def repeated_strings(snippets: list[bytes]) -> list[np.ndarray]:
    """For each of several different snippets, in the order of their places,
    which of its strings of LENGTH bytes start earlier, there or before."""
    text: list[int] = []
    begins = []
    for i, snippet in enumerate(snippets):
        begins.append(len(text))
        text += snippet
        text.append(256 + i)  # occurs once, so no common prefix crosses it
    order = suffix_array(text)
    common = common_prefixes(text, order)
    repeated = np.zeros(len(text), bool)
    least = -1
    for at, start in enumerate(order):
        if common[at] < LENGTH:
            least = start
        elif start < least:
            repeated[least], least = True, start
        else:
            repeated[start] = True
    return [repeated[b : b + max(0, len(s) - LENGTH + 1)] for b, s in zip(begins, snippets, strict=True)]


PLACE = ["doc_id", "doc_key", "start"]
SPANS = pa.schema([("doc_key", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])


def _spans(key: int, start: int, repeated: np.ndarray) -> Iterator[dict[str, int]]:
    """Byte spans covered by runs of repeated strings."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], repeated, [False])).astype(np.int8)))
    for a, b in edges.reshape(-1, 2):
        yield {"doc_key": key, "first": start + int(a), "last": start + int(b) - 1 + LENGTH - 1}


def _sides(snippet: bytes, at: int) -> list[tuple[bool, bytes]]:
    """The bytes next to a snippet's anchor, as far as a shared string must reach
    on one side or the other."""
    before, after = snippet[max(0, at - SIDE) : at], snippet[at + ANCHOR : at + ANCHOR + SIDE]
    return [(left, side) for left, side in ((True, before), (False, after)) if len(side) == SIDE]


def resolve(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated byte spans of snippets (anchor, place, n, at, snippet) that come
    sorted by anchor and place. Holds the different snippets of one anchor at a
    time. Rows without a snippet are repeated as a whole.

    Within a snippet no string repeats, as equal strings have their anchor at the
    same distance.
    """
    anchor, first = None, {}

    def finish() -> Iterator[dict[str, int]]:
        if len(first) < 2:
            return
        sides = {snippet: _sides(snippet, at) for snippet, (*_, at) in first.items()}
        held = Counter(side for both in sides.values() for side in both)
        alike = [snippet for snippet, both in sides.items() if any(held[side] > 1 for side in both)]
        if alike:
            for snippet, repeated in zip(alike, repeated_strings(alike), strict=True):
                _, key, start, _ = first[snippet]
                yield from _spans(key, start, repeated)

    for batch in rows:
        out: list[dict[str, int]] = []
        for a, doc_id, key, start, n, at, snippet in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if snippet is None:
                out.append({"doc_key": key, "first": start, "last": start + n + LENGTH - 2})
                continue
            if a != anchor:
                out += finish()
                anchor, first = a, {}
            place = (doc_id, key, start, at)
            original = first.get(snippet)
            if original is None and not any(snippet in earlier for earlier in first):
                first[snippet] = place
            elif original != place:  # all its strings also start in an earlier snippet
                out.append({"doc_key": key, "first": start, "last": start + n + LENGTH - 2})
        yield pa.RecordBatch.from_pylist(out, SPANS)
    yield pa.RecordBatch.from_pylist(list(finish()), SPANS)


def cut_snippets(docs: DataFrame) -> DataFrame:
    """Rows for `resolve` from `docs` (doc_id, doc_key, text, stretches): the bytes
    of stretches with an anchor, and joined stretches known to repeat."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, texts, lists = (batch.column(i) for i in range(4))
            row, marks = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists)
            start, n = (marks.field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("start", "n"))
            known = marks.field("anchor").is_null().to_numpy(zero_copy_only=False)
            order = np.flatnonzero(known)
            order = order[np.lexsort((start[order], row[order]))]
            of, begin, many = _merged(row[order], start[order], n[order])
            key = keys.take(pa.array(of))
            nothing = pa.nulls(len(of), pa.binary())
            yield pa.RecordBatch.from_arrays([key, ids.take(pa.array(of)), key, pa.array(begin.astype(np.int32)), pa.array(many.astype(np.int32)), pa.array(np.zeros(len(of), np.int32)), nothing], names)
            out, data, at_row = [], b"", -1
            chosen = pa.array(np.flatnonzero(~known))
            for r, mark in zip(row[~known].tolist(), marks.take(chosen).to_pylist(), strict=True):
                if r != at_row:
                    at_row, data = r, texts[r].as_py().encode("utf-8")
                    doc = {"doc_id": ids[r].as_py(), "doc_key": keys[r].as_py()}
                first, end = mark["start"], mark["start"] + mark["n"]
                if not mark["crowded"]:
                    out.append(doc | {"anchor": mark["anchor"], "start": first, "n": mark["n"], "at": mark["at"], "snippet": data[first : end + LENGTH - 1]})
                    continue
                for i in range(first, end):
                    digest = hashlib.blake2b(data[i : i + LENGTH], digest_size=16).digest()
                    out.append(doc | {"anchor": int.from_bytes(digest[:8], "little", signed=True), "start": i, "n": 1, "at": 0, "snippet": digest[8:]})
            yield pa.RecordBatch.from_pylist(out, pa.schema([("anchor", pa.int64()), ("doc_id", ids.type), ("doc_key", pa.int64()), ("start", pa.int32()), ("n", pa.int32()), ("at", pa.int32()), ("snippet", pa.binary())]))

    names = ["anchor", *PLACE, "n", "at", "snippet"]
    return docs.mapInArrow(cut, f"anchor long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, doc_key long, start int, n int, at int, snippet binary")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte spans (first, last) of each of `docs` (doc_key, doc_id, text) that
    are covered by strings of LENGTH bytes which also start earlier."""
    equal = Window.partitionBy("anchor", "digest").orderBy(*PLACE)
    # one exchange by anchor serves both windows
    ranked = anchored_stretches(docs).repartition("anchor").withColumn("original", F.col("digest").isNotNull() & (F.rank().over(equal) == 1))
    counted = ranked.withColumn("different", F.sum(F.col("original").cast("int")).over(Window.partitionBy("anchor")))
    wanted = counted.where("NOT original OR different > 1")
    mark = F.struct("start", "n", "at", F.when(F.col("original"), F.col("anchor")).alias("anchor"), (F.col("different") > CROWDED).alias("crowded"))
    marks = wanted.groupBy("doc_key").agg(F.collect_set(mark).alias("stretches"))
    pieces = cut_snippets(docs.join(marks, "doc_key").select("doc_id", "doc_key", "text", "stretches"))
    return pieces.repartition("anchor").sortWithinPartitions("anchor", *PLACE).mapInArrow(resolve, "doc_key long, first long, last long")


def cut_spans(text: Column, spans: Column) -> Column:
    """Bytes of each text, removed bytes, maximal removed runs, and the bytes
    that are left."""

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for t, found in zip(texts, spans, strict=True):
            data = (t or "").encode("utf-8")
            kept, at, runs = [], 0, 0
            for span in sorted((s["first"], s["last"] + 1) for s in (found if found is not None else ())):
                if span[0] > at or not runs:
                    kept.append(data[at : span[0]])
                    runs += 1
                at = max(at, span[1])
            kept.append(data[at:])
            left = b"".join(kept)
            rows.append((len(data), len(data) - len(left), runs, left))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return cut(text, spans)


def dedup_strings(docs: DataFrame) -> DataFrame:
    """`doc_id` of every row of `docs` (doc_id, text) with the size of its text
    in bytes, the bytes and runs removed, and what is left (`kept`).

    A byte goes if a string of LENGTH bytes around it also starts in a document
    of a smaller doc_id, or earlier in the same one; strings are judged on the
    input, not on what is left. Null texts count as empty. Repeated rows count as
    one document and get the same result.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("doc_key"), "doc_id", "text")
    spans = repeated_spans(keyed).groupBy("doc_key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    return keyed.join(spans, "doc_key", "left").select("doc_id", cut_spans(F.col("text"), F.col("spans")).alias("c")).select("doc_id", "c.*")


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in an earlier place, and a digest of the rest."""
    return dedup_strings(read(spark, data_dir, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
