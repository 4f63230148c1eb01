"""SentencePiece BPE encoding and decoding of whole texts.

Encoding does not replay the merges over the text. For every prefix of a word
exactly one token can end the prefix's encoding. The encoder walks the word
once, asks an Aho-Corasick automaton which tokens end at each position, and
keeps the one that is compatible with the token stored for the prefix before
it: a pair is compatible if merging its joined characters gives the same pair
back. The ids are then recovered from the last prefix to the first.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasight.llm.common import read

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"

#: Bounds of the per-worker caches: words, pairs of one first piece, and
#: characters of a cached word.
MAX_WORDS, MAX_PAIRS, MAX_CACHED_LENGTH = 400_000, 2_000, 40

#: Stands for the place before the first character.
START = -1


def splitter(pieces: Iterable[str]) -> Callable[[str], list[str]] | None:
    """A function that cuts a text where no piece of the vocabulary can cross:
    into words of letters and digits and runs of everything else, each with the
    spaces before it. None for a vocabulary with pieces across such cuts.
    """
    pieces = list(pieces)
    odd = ""
    for _ in range(2):
        word, other = rf"[^\W_{odd}]", rf"(?:[^\w{SPACE}]|[_{odd}])"
        crossing = re.compile(f"{word}{other}|{other}{word}|[^{SPACE}]{SPACE}")
        crossed = [p for p in pieces if crossing.search(p)]
        if not crossed:
            return re.compile(f"{SPACE}*(?:{word}+|{other}+)|{SPACE}+").findall
        # signs such as a raised 2 count as digits but stand with punctuation
        odd = "".join(sorted({c for p in crossed for c in p if c.isalnum() and not c.isalpha() and not c.isdecimal()}))
    return None


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class Codec:
    """Encoder and decoder of one BPE model with byte fallback.

    `model` is the serialized model file. Models with another text
    normalisation than the identity are refused.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        norm, kinds = proto.normalizer_spec, proto.SentencePiece
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE or not proto.trainer_spec.byte_fallback:
            raise ValueError("only BPE models with byte fallback are supported")
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.escape_whitespaces or not norm.add_dummy_prefix:
            raise ValueError("only models that leave the text as it is are supported")
        if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces):
            raise ValueError("user-defined and unused pieces are not supported")
        letters = {p.piece for p in proto.pieces if len(p.piece) == 1}
        if any(c not in letters for p in proto.pieces if p.type == kinds.NORMAL for c in p.piece):
            raise ValueError("each character of a piece must be a piece itself")
        self.end_id = proto.trainer_spec.eos_id
        self.pieces = [p.piece for p in proto.pieces]
        self.sizes = [len(p) for p in self.pieces]
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.byte_ids = [0] * 256
        self.surface = [b""] * len(proto.pieces)
        automaton = ahocorasick.Automaton()
        for i, p in enumerate(proto.pieces):
            if p.type == kinds.NORMAL:
                self.scores[p.piece], self.ids[p.piece] = p.score, i
                self.surface[i] = p.piece.replace(SPACE, " ").encode("utf-8")
                automaton.add_word(p.piece, (i, len(p.piece)))
            elif p.type == kinds.BYTE:
                value = int(p.piece[3:-1], 16)
                self.surface[i], self.byte_ids[value] = bytes([value]), i
            elif p.type == kinds.UNKNOWN:
                self.surface[i] = proto.trainer_spec.unk_surface.encode("utf-8")
        automaton.make_automaton()
        self.matches = automaton.iter
        cut = splitter(self.scores)
        self.cuts, self.split = cut is not None, cut or (lambda text: [text])
        self._fits: list[dict[int, bool]] = [{} for _ in range(len(proto.pieces) + 1)]
        self._words: dict[str, list[int]] = {}

    def merge(self, text: str) -> list[str]:
        """Pieces of `text` by the definition: join the neighbours whose joined
        piece scores highest, the leftmost first, until none can be joined."""
        part: list[str | None] = list(text)
        left, right = list(range(-1, len(part) - 1)), list(range(1, len(part) + 1))
        queue: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and right[i] < len(part):
                joined = part[i] + part[right[i]]
                if joined in self.scores:
                    heapq.heappush(queue, (-self.scores[joined], i, joined))

        for i in range(len(part) - 1):
            offer(i)
        while queue:
            _, i, joined = heapq.heappop(queue)
            j = right[i]
            if part[i] is None or j >= len(part) or part[i] + part[j] != joined:
                continue
            part[i], part[j], right[i] = joined, None, right[j]
            if right[j] < len(part):
                left[right[j]] = i
            offer(left[i])
            offer(i)
        return [p for p in part if p is not None]

    def compatible(self, first: int, second: int) -> bool:
        """Whether two pieces stay as they are when they stand together; with
        `START` first, whether the second stays as it is alone."""
        a, b = "" if first == START else self.pieces[first], self.pieces[second]
        return self.merge(a + b) == ([a, b] if a else [b]) if not a or a + b not in self.ids else False

    def word_ids(self, word: str) -> list[int]:
        """Ids of a word, from the table of each prefix's last piece."""
        last: list[int | None] = [None] * len(word)
        last.append(START)  # also found at index -1, before the first character
        fits = self._fits
        for end, (piece, size) in self.matches(word):
            if last[end] is None:
                before = last[end - size]
                if before is None:
                    return self._mixed_ids(word)
                known = fits[before].get(piece)
                if known is None:
                    if len(fits[before]) >= MAX_PAIRS:
                        fits[before].clear()
                    known = fits[before][piece] = self.compatible(before, piece)
                if known:
                    last[end] = piece
        ids, end = [], len(word) - 1
        while end >= 0:
            piece = last[end]
            if piece is None:
                return self._mixed_ids(word)
            ids.append(piece)
            end -= self.sizes[piece]
        ids.reverse()
        return ids

    def _mixed_ids(self, word: str) -> list[int]:
        """Ids of a word with characters that no piece holds: these stand alone,
        as the ids of their bytes, and the parts between them as usual."""
        ids: list[int] = []
        for known, part in groupby(word, self.ids.__contains__):
            text = "".join(part)
            ids += self.word_ids(text) if known else [self.byte_ids[b] for b in text.encode("utf-8")]
        return ids

    def _spaced_ids(self, text: str) -> list[int]:
        """Ids of any text whose spaces are already written as `SPACE`."""
        ids: list[int] = []
        for word in self.split(text):
            if SPACE * 2 in word:  # pieces of several spaces share one score, so that neighbours do not settle their order
                for piece in self.merge(word):
                    ids += [self.ids[piece]] if piece in self.ids else self._mixed_ids(piece)
            else:
                ids += self.word_ids(word)
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of `text`, with the end id last."""
        ids: list[int] = []
        if not text:
            return [self.end_id]
        if not self.cuts or "  " in text or text[-1] == " " or text[0] == " " or SPACE in text:
            ids = self._spaced_ids(SPACE + text.replace(" ", SPACE))
        else:
            words = self._words
            for word in text.split(" "):
                known = words.get(word)
                if known is None:
                    known = self._spaced_ids(SPACE + word)
                    if len(word) <= MAX_CACHED_LENGTH:
                        if len(words) >= MAX_WORDS:
                            words.clear()
                        words[word] = known
                ids += known
        ids.append(self.end_id)
        return ids

    def decode(self, ids: list[int]) -> str:
        """Text of `ids`: the space before the first word goes, control ids give
        nothing, and bytes that are not UTF-8 become replacement characters."""
        text = b"".join([self.surface[i] for i in ids]).decode("utf-8", errors="replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def _codec(model: bytes) -> Codec:
    return Codec(model)


def _model(path: str | None) -> bytes:
    with open(path or default_model_path(), "rb") as f:
        return f.read()


def encode(text: Column, model_path: str | None = None) -> Column:
    """Ids of each text (array of int), ending in the end id. Null counts as the
    empty text. The model file is read once, on the driver."""
    model = _model(model_path)

    @F.pandas_udf("array<int>")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(model)
        for batch in texts:
            yield pd.Series([codec.encode(t or "") for t in batch], dtype=object)

    return ids(text)


def decode(ids: Column, model_path: str | None = None) -> Column:
    """Text of each array of ids; null stays null."""
    model = _model(model_path)

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(model)
        for batch in batches:
            yield pd.Series([None if i is None else codec.decode(list(i)) for i in batch], dtype=object)

    return texts(ids)


def encode_and_decode(text: Column, model_path: str | None = None) -> Column:
    """Struct of the `ids` of each text and the `text` decoded from them, as `encode`
    and `decode` give them. One Python worker does both, with one copy of the
    vocabulary in its memory."""
    model = _model(model_path)

    @F.pandas_udf("ids array<int>, text string")
    def both(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(model)
        for batch in texts:
            ids = [codec.encode(t or "") for t in batch]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "text": pd.Series([codec.decode(i) for i in ids], dtype=object)})

    return both(text)


def round_trip_digests(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Per row of `docs` (doc_id, text): the number of ids of its text, and
    SHA-256 digests of the ids and of the text decoded from them.

    Both directions run in one pass, so the ids never leave the Python worker.
    Null counts as the empty text; repeated rows each give a row; other columns
    are not looked at.
    """
    model = _model(model_path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(model)
        numbers = [str(i) for i in range(len(codec.surface))]
        for batch in texts:
            rows = []
            for text in batch:
                ids = codec.encode(text or "")
                listed = " ".join([numbers[i] for i in ids])
                rows.append((len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(codec.decode(ids).encode("utf-8")).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    return round_trip_digests(read(spark, data_dir, "documents"))
