"""Chat formatting of records with different layouts.

A record's layout is the set of its nested field paths. A hash of that set, its
fingerprint, selects a declarative mapping that says where the turns are; all
layouts end as canonical turns (role, text). The turns are then written in one
template in which no text can imitate a turn mark, and which can be read back
without loss.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

TURNS = "array<struct<role string, text string>>"


@dataclass(frozen=True)
class Mapping:
    """Where the turns of a layout are.

    `fields`: pairs (role, path of its text), in order. Or `each`: path of a
    list whose items hold a role at `role` and a text at `text`; "" as `each`
    means that the record itself is one such item. `optional` paths may be
    missing. `roles` renames roles to canonical ones.
    """

    fields: tuple[tuple[str, str], ...] = ()
    each: str | None = None
    role: str = "role"
    text: str = "content"
    optional: tuple[str, ...] = ()
    roles: tuple[tuple[str, str], ...] = (("human", "user"), ("gpt", "assistant"), ("bot", "assistant"), ("model", "assistant"))

    def layouts(self) -> Iterator[frozenset[str]]:
        """Every set of field paths that the mapping fits."""
        inside = f"{self.each}[]." if self.each else ""
        needed = {p for _, p in self.fields} if self.each is None else {inside + self.role, inside + self.text}
        extra = list(self.optional)
        for bits in range(1 << len(extra)):
            yield frozenset(needed - set(extra)) | {p for i, p in enumerate(extra) if bits >> i & 1}


MAPPINGS = (
    Mapping(each="", role="role", text="text"),
    Mapping(each="messages", role="role", text="content"),
    Mapping(each="conversations", role="from", text="value"),
    Mapping(each="turns", role="speaker", text="text"),
    Mapping(fields=(("user", "prompt"), ("assistant", "completion"))),
    Mapping(fields=(("user", "prompt"), ("assistant", "response"))),
    Mapping(fields=(("user", "question"), ("assistant", "answer"))),
    Mapping(fields=(("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")), optional=("system", "input")),
)


def fingerprint(paths: Iterable[str]) -> str:
    """Hash of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode("utf-8", "replace")).hexdigest()[:16]


def field_paths(value: object, prefix: str = "") -> set[str]:
    """Paths of all leaves of a JSON value, with [] for list items."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{prefix}.{k}" if prefix else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, prefix + "[]") for v in value))
    return {prefix}


def mapping_table(mappings: Iterable[Mapping] = MAPPINGS) -> dict[str, Mapping]:
    return {fingerprint(layout): m for m in mappings for layout in m.layouts()}


def _text(value: object) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def canonical_turns(record: dict, mapping: Mapping) -> list[tuple[str, str]]:
    """Turns of a record; empty optional fields give no turn."""
    roles = dict(mapping.roles)
    if mapping.each is None:
        return [(role, _text(record.get(p))) for role, p in mapping.fields if p not in mapping.optional or record.get(p)]
    items = [record] if mapping.each == "" else record[mapping.each]
    return [(roles.get(r := _text(i.get(mapping.role)), r), _text(i.get(mapping.text))) for i in items]


def turns_of_json(record: Column | str, mappings: Iterable[Mapping] = MAPPINGS) -> Column:
    """Canonical turns of each JSON record; null for text that is no JSON object
    or has a layout without a mapping."""
    table = mapping_table(mappings)

    @F.pandas_udf(TURNS)
    def turns(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for item in batch:
                try:
                    value = json.loads(item) if item else None
                except ValueError:
                    value = None
                mapping = table.get(fingerprint(field_paths(value))) if isinstance(value, dict) else None
                out.append([{"role": r, "text": t} for r, t in canonical_turns(value, mapping)] if mapping else None)
            yield pd.Series(out, dtype=object)

    return turns(record)


def schema_paths(schema: T.DataType, prefix: str = "") -> set[str]:
    """Paths of all leaves of a table's schema, as `field_paths` writes them."""
    if isinstance(schema, T.StructType):
        return set().union(*(schema_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name) for f in schema.fields))
    if isinstance(schema, T.ArrayType):
        return schema_paths(schema.elementType, prefix + "[]")
    return {prefix}


def turns_of_columns(record: Column, schema: T.StructType, mappings: Iterable[Mapping] = MAPPINGS) -> Column:
    """Canonical turns of a struct column whose schema is the layout. The
    mapping is chosen once for the table, so rows need no Python."""
    mapping = mapping_table(mappings).get(fingerprint(schema_paths(schema)))
    if mapping is None:
        raise ValueError(f"no mapping for the layout {sorted(schema_paths(schema))}")
    text = lambda value: F.coalesce(value.cast("string"), F.lit(""))

    def turn(item: Column) -> Column:
        role = text(item[mapping.role])
        for old, new in mapping.roles:
            role = F.when(role == old, new).otherwise(role)
        return F.struct(role.alias("role"), text(item[mapping.text]).alias("text"))

    if mapping.each == "":
        return F.array(turn(record))
    if mapping.each:
        return F.transform(record[mapping.each], turn)
    present = []
    for role, path in mapping.fields:
        if path in schema_paths(schema):
            said = F.struct(F.lit(role).alias("role"), text(record[path]).alias("text"))
            present.append(F.when(said["text"] != "", said) if path in mapping.optional else said)
    return F.filter(F.array(*present), lambda t: t.isNotNull())


def escape(text: str) -> str:
    r"""`text` without any `<|`: a backslash goes in between, one more where
    some stand there already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turn(role: str, text: str) -> str:
    """One turn in the template. The role's line ends at the first newline, so a
    newline in a role is written as `<|n|>`, which no escaped text holds."""
    return f"{START}{escape(role).replace(chr(10), '<|n|>')}\n{escape(text)}{END}\n"


TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def read_turns(formatted: str) -> Iterator[tuple[str, str, tuple[int, int]]]:
    """Role and text of each turn of a formatted conversation, and the span of
    characters that a model learns from (empty but for assistant turns)."""
    for m in TURN.finditer(formatted):
        role = unescape(m[1].replace("<|n|>", "\n"))
        yield role, unescape(m[2]), m.span(2) if role == LEARNED_ROLE else (m.start(2), m.start(2))


def format_conversations(turns: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per turn of `turns` (key, order columns, role, text): the number
    of the turn, its formatted text, and the span in it under the loss mask.

    The rows of a conversation stand together, in order, in one partition: a
    conversation's text is the formatted texts one after another. A conversation
    of any length passes through turn by turn and is never held whole. Null
    roles and texts count as empty. Turns at the same place are ordered by role
    and text, and repeated rows are turns of their own.
    """
    schema = T.StructType([turns.schema["role"], turns.schema["text"]])
    layout = turns_of_columns(F.struct("role", "text"), schema)
    canonical = turns.select(F.col(key).alias("key"), *[F.col(c).alias(f"order{i}") for i, c in enumerate(order)], F.explode(layout).alias("t"))
    rows = canonical.select("key", *[f"order{i}" for i in range(len(order))], "t.*")
    sorted_rows = rows.repartition("key").sortWithinPartitions("key", *[f"order{i}" for i in range(len(order))], "role", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: object = write  # equals no key
        number = 0
        for batch in batches:
            numbers, texts, starts, ends = [], [], [], []
            for k, role, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                number = number + 1 if k == before else 0
                before = k
                texts.append(format_turn(role, text))
                (_, _, (start, end)), = read_turns(texts[-1])
                numbers.append(number)
                starts.append(start)
                ends.append(end)
            arrays = [batch.column(0), pa.array(numbers, pa.int64()), pa.array(texts, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, ["key", "n", "formatted", "loss_start", "loss_end"])

    kind = rows.schema["key"].dataType.simpleString()
    return sorted_rows.select("key", "role", "text").mapInArrow(write, f"key {kind}, n long, formatted string, loss_start long, loss_end long")


DIGESTS = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)


@dataclass
class RunningDigest:
    """Digests of one conversation, fed turn by turn."""

    conv_id: int | None
    n_turns: int = 0
    loss_chars: int = 0
    formatted_chars: int = 0

    def __post_init__(self) -> None:
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, end: int) -> None:
        (role, text, _), = read_turns(formatted)
        learned = unescape(formatted[start:end])
        self.turns.update(f"{role}\n{text}\n".encode())
        self.loss.update(learned.encode())
        self.n_turns += 1
        self.loss_chars += len(learned)
        self.formatted_chars += len(formatted)

    def row(self) -> dict[str, object]:
        return {
            "conv_id": self.conv_id,
            "n_turns": self.n_turns,
            "turns_sha256": self.turns.hexdigest(),
            "loss_chars": self.loss_chars,
            "loss_sha256": self.loss.hexdigest(),
            "formatted_chars": self.formatted_chars,
        }


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation of `conversations` (conv_id, turn, role, text): turns,
    characters and digests, all read back from its formatted text."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: RunningDigest | None = None
        for batch in batches:
            out = []
            for k, n, text, start, end in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if n == 0:
                    out += [current.row()] if current else []
                    current = RunningDigest(k)
                current.add(text, start, end)
            yield pa.RecordBatch.from_pylist(out, DIGESTS)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], DIGESTS)

    formatted = format_conversations(conversations, "conv_id", ["turn"])
    return formatted.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
