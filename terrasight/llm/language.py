"""Language identification by cross-parsing.

Each language is a suffix automaton over labelled text. A text is parsed
against it greedily: every phrase is the longest stretch that occurs in the
labelled text. The language that explains the text in the fewest phrases per
letter wins.

The automata are tables of numbers, so one step moves thousands of texts at
once. Texts are cut into lanes of `LANE` characters to keep the steps few; a
phrase ends where its lane ends, equally for all languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrasight.llm.common import read

LANE = 512
#: Lanes that are parsed together, which bounds a worker's memory.
LANES_AT_ONCE = 32_768
UNDETERMINED = "und"
#: Marks a step that ends a phrase.
CUT = np.int32(1 << 30)


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """For each code point its lower-case letter, 32 (space) for anything else."""
    table = np.full(0x110000, 32, np.int32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


def fold(text: str) -> np.ndarray:
    """Code points of the text's letters in lower case, with each run of other
    characters as one space."""
    points = _folded()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    gap = points == 32
    return points[~(gap & np.concatenate(([True], gap[:-1])))]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for s in symbols:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and s not in steps[p]:
            steps[p][s] = new
            p = link[p]
        if p >= 0:
            q = steps[p][s]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                twin = len(steps)
                steps.append(dict(steps[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = twin
                while p >= 0 and steps[p].get(s) == q:
                    steps[p][s] = twin
                    p = link[p]
        last = new
    return steps


class LanguageModel:
    """Automata of all languages over one alphabet.

    Symbol 0 is any character that no labelled text holds. A step without a
    transition ends the phrase and starts the next one at the root, which the
    tables hold as one number.
    """

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        texts = {lang: fold(text) for lang, text in samples.items()}
        self.alphabet = np.unique(np.concatenate([*texts.values(), [32]]).astype(np.int32))
        self.tables = []
        for lang in self.languages:
            steps = suffix_automaton(self.symbols(texts[lang]).tolist())
            table = np.full((len(steps), len(self.alphabet) + 1), -1, np.int32)
            for state, moves in enumerate(steps):
                table[state, list(moves)] = list(moves.values())
            restart = np.where(table[0] >= 0, table[0], 0) | CUT
            self.tables.append(np.where(table >= 0, table, restart).ravel())

    def symbols(self, points: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.alphabet, points).clip(max=len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == points, at + 1, 0).astype(np.int32)

    def phrases(self, lanes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Phrases of each lane in each language. `lanes` is symbol by lane, the
        longest lanes first."""
        width = len(self.alphabet) + 1
        counts = np.zeros((len(self.languages), lanes.shape[1]), np.int32)
        active = np.searchsorted(-lengths, -np.arange(lanes.shape[0]), side="left")
        for table, count in zip(self.tables, counts, strict=True):
            state = np.zeros(lanes.shape[1], np.int32)
            for row, n in zip(lanes, active, strict=True):
                if not n:
                    break
                step = table[state[:n] * width + row[:n]]
                count[:n] += step >> 30
                state[:n] = step & (CUT - 1)
        return counts

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language of each text and how clearly it won: the share of phrases
        that it saves against the second best."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        folded = [self.symbols(fold(t)) if t else np.empty(0, np.int32) for t in texts]
        lettered = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts], bool)
        owner = np.repeat(np.arange(len(texts)), [-(-len(f) // LANE) for f in folded])
        pieces = [f[i : i + LANE] for f in folded for i in range(0, len(f), LANE)]
        totals = np.ones((len(self.languages), len(texts)), np.int64)
        for start in range(0, len(pieces), LANES_AT_ONCE):
            part = pieces[start : start + LANES_AT_ONCE]
            lengths = np.array([len(p) for p in part])
            order = np.argsort(-lengths, kind="stable")
            lanes = np.zeros((len(part), LANE), np.int32)
            for at, i in enumerate(order):
                lanes[at, : lengths[i]] = part[i]
            counts = self.phrases(np.ascontiguousarray(lanes.T), lengths[order])
            for lang, total in enumerate(totals):
                total += np.bincount(owner[start : start + len(part)][order], counts[lang], len(texts)).astype(np.int64)
        best = np.argmin(totals, axis=0)
        two = np.sort(totals, axis=0)[:2]
        margin = 1 - two[0] / two[-1] if len(self.languages) > 1 else np.ones(len(texts))
        names = [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered, strict=True)]
        return names, np.where(lettered, margin, 0.0).tolist()


def labelled_sample(docs: DataFrame, chars_per_language: int, rows_per_language: int) -> dict[str, str]:
    """Text of each language: whole texts of `docs` (doc_id, text, lang) in the
    order of a hash of their ids, the last one cut at `chars_per_language`.

    At most `rows_per_language` texts of a language are read. Rows without text
    or language are left out.
    """
    spark = docs.sparkSession
    labelled = docs.where("lang IS NOT NULL AND length(trim(text)) > 0")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = labelled.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= rows_per_language)
    keys = spark.createDataFrame(picked.collect(), "doc_id long, lang string, n int")
    texts = labelled.join(F.broadcast(keys), ["doc_id", "lang"]).select("lang", "n", F.substring("text", 1, chars_per_language).alias("text"))
    sample: dict[str, str] = {}
    for r in sorted(texts.collect()):
        if len(sample.get(r["lang"], "")) < chars_per_language:
            sample[r["lang"]] = (sample.get(r["lang"], "") + " " + r["text"])[: chars_per_language + 1]
    return sample


def train(docs: DataFrame, chars_per_language: int = 20_000, rows_per_language: int = 100) -> LanguageModel:
    """Build the automata from a bounded sample of labelled rows; an automaton
    has at most two states per sampled character. Without labelled text the model
    knows no language, and every text is `und`."""
    return LanguageModel(labelled_sample(docs, chars_per_language, rows_per_language))


def predict(text: Column | str, model: LanguageModel, spark: SparkSession) -> Column:
    """Language and score (0 to 1) of each whole text, as a struct. Texts that
    are null or hold no letter are `und` with score 0."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def languages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores = shared.value.predict(batch.tolist())
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    return languages(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, learning from three quarters of the
    documents; the quarter held out shows the accuracy."""
    docs = read(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2, F.lit(False))
    model = train(docs.where(~held_out).select("doc_id", "text", "lang"))
    return docs.select("doc_id", held_out.alias("held_out"), predict("text", model, spark).alias("p")).select("doc_id", "held_out", "p.*")
