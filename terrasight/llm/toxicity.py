"""Scores documents for toxicity with gradient-boosted trees over dense features.

The features are counted over the whole text: how dense words of two lexicons are
(a short list of common insults, and words learnt from labelled text), how many of
them stand near a second-person pronoun, and the rates of capitals, punctuation and
disguised words such as `id1ot`. Isotonic regression on rows that the trees haven't
seen turns their margin into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrasight.llm.common import read, saved

# common insults: English, German, French, Spanish
INSULTS = (
    "idiot", "idiots", "moron", "morons", "stupid", "dumb", "loser", "losers", "scum", "trash", "worthless", "pathetic",
    "disgusting", "clown", "imbecile", "bastard", "bitch", "asshole",
    "idioten", "trottel", "dummkopf", "arschloch", "abschaum", "versager",
    "idiote", "imbécile", "crétin", "connard", "ordure",
    "idiota", "imbécil", "estúpido", "estúpida", "cabrón", "escoria",
)
# second-person pronouns of the same languages
YOU = ("you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "toi", "te", "ton", "ta", "vous", "votre", "tú", "ti", "usted", "ustedes", "vosotros")

WORD = r"[^\W\d_]+"
WORDS = re.compile(WORD)
DISGUISED = re.compile(rf"{WORD}(?:[0-9@$!*.+_-]{WORD})+")
CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]")
SHOUTED = re.compile(r"\b[A-ZÀ-ÖØ-Þ]{3,}\b")
MARKS = re.compile(r"[!?]")
LETTER_FOR = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "@": "a", "$": "s", "!": "i", "*": None, ".": None, "+": None, "_": None, "-": None})

#: Labelled rows that the model is fitted on; more are sampled by a hash of the text.
MOST_ROWS = 20_000
STEMS = (4, 5, 6, 7)  # so many first letters of a longer word can stand for all its forms
NEAR = 5  # words between an insult and a pronoun that count as near
PIECE = 1 << 20


def pieces(text: str) -> Iterator[str]:
    """`text` in pieces of about a million characters that end at white space."""
    start = 0
    while len(text) - start > PIECE:
        gap = re.compile(r"\s").search(text, start + PIECE)
        if not gap:
            break
        yield text[start : gap.end()]
        start = gap.end()
    yield text[start:]


class Lexicon:
    """Words, and stems written `abcd*` for all longer words that begin so."""

    def __init__(self, entries: Iterable[str]):
        self.words = frozenset(entries)
        self.heads = frozenset(e.rstrip("*")[: STEMS[0]] for e in self.words)

    def __contains__(self, word: str) -> bool:
        return word[: STEMS[0]] in self.heads and (word in self.words or any(word[:n] + "*" in self.words for n in STEMS if n < len(word)))


def text_features(text: str, lexicons: list[Lexicon]) -> list[float]:
    """The features of one text; all zero for a text without words."""
    n = chars = capitals = shouted = marks = disguised = hidden = 0
    you: list[int] = []
    hits: list[list[int]] = [[] for _ in lexicons]
    distinct: set[str] = set()
    heads = frozenset().union(*(lexicon.heads for lexicon in lexicons))
    for piece in pieces(text):
        words: list[str] = []
        for token in piece.lower().split():
            if token.isalpha():
                words.append(token)
                continue
            parts = WORDS.findall(token)
            words += parts
            if len(parts) > 1 and (odd := DISGUISED.findall(token)):
                disguised += len(odd)
                hidden += sum(w.translate(LETTER_FOR) in lexicon for w in odd for lexicon in lexicons)
        maybe = [w for w in set(words) if w[: STEMS[0]] in heads]
        for own, lexicon in zip(hits, lexicons, strict=True):
            if here := {w for w in maybe if w in lexicon}:
                own += [n + i for i, w in enumerate(words) if w in here]
                distinct |= here
        if hits[0] or hits[-1]:
            you += [n + i for i, w in enumerate(words) if w in YOU_SET]
        n += len(words)
        chars += len(piece)
        capitals += len(CAPITALS.findall(piece))
        shouted += len(SHOUTED.findall(piece))
        marks += len(MARKS.findall(piece))
    insults = np.unique(np.concatenate([np.array(h, np.int64) for h in hits]))
    near = 0
    if len(you) and len(insults):
        after = np.searchsorted(you, insults)
        at = np.array([-NEAR * 9, *you, n + NEAR * 9])
        near = int((np.minimum(insults - at[after], at[after + 1] - insults) <= NEAR).sum())
    words, signs = max(n, 1), max(chars, 1)
    return [*(len(h) / words for h in hits), *(float(len(h)) for h in hits), float(len(distinct)), float(hidden), near / max(len(insults), 1), capitals / signs, shouted / words, marks / signs, disguised / words, float(np.log1p(n))]


YOU_SET = frozenset(YOU)


def features(text: Column | str, learnt: frozenset[str]) -> Column:
    """The features of each text as a vector. A null text counts as empty."""

    @F.pandas_udf("array<double>")
    def count(texts: pd.Series) -> pd.Series:
        lexicons = [Lexicon(INSULTS), Lexicon(learnt)]
        return pd.Series([text_features(t or "", lexicons) for t in texts], dtype=object)

    return array_to_vector(count(text))


def learnt_lexicon(labelled: DataFrame, most: int = 500, least_contexts: int = 6, times: float = 20.0) -> frozenset[str]:
    """Up to `most` words and stems of `labelled` (text, label) that stand in toxic
    texts at least `times` as often as in others. They count once for each word that
    they follow, so what many copies of one text repeat doesn't get in."""
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: w != "")
    steps = F.transform(F.sequence(F.lit(1), F.size("w") - 1), lambda i: F.struct(F.get("w", i).alias("word"), F.get("w", i - 1).alias("before")))
    pairs = labelled.select("label", words.alias("w")).where(F.size("w") > 1).select("label", F.explode(steps).alias("p"))
    stem = lambda n: F.when(F.length("p.word") > n, F.concat(F.substring("p.word", 1, n), F.lit("*")))
    forms = F.explode(F.array_compact(F.array("p.word", *map(stem, STEMS))))
    pairs = pairs.select("label", forms.alias("word"), "p.before").groupBy("word", "before").agg(F.max("label").alias("toxic"), F.min("label").alias("all_toxic"))
    counts = pairs.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("all_toxic")).alias("clean"))
    strong = counts.where((F.col("toxic") >= least_contexts) & (F.col("toxic") >= times * (F.col("clean") + 0.1)))
    return frozenset(r["word"] for r in strong.orderBy(F.col("toxic").desc(), "word").limit(most).collect())


@dataclass
class ToxicityModel:
    """`trees` and `scale` are missing if the labels were all alike; then every
    text gets the score `otherwise`."""

    lexicon: frozenset[str]
    trees: GBTClassificationModel | None
    scale: IsotonicRegressionModel | None
    otherwise: float

    def scored(self, docs: DataFrame) -> DataFrame:
        """`docs` (text and others but `score`) with a score from 0 to 1."""
        if not self.trees:
            return docs.withColumn("score", F.lit(self.otherwise))
        # a struct of its own keeps the model's columns apart from those of docs
        packed = docs.select(F.struct(*docs.columns).alias("row"), features("text", self.lexicon).alias("features"))
        judged = self.scale.transform(margins(self.trees, packed))
        return judged.select("row.*", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def margins(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("margin", vector_to_array("rawPrediction")[1])


def fit(labelled: DataFrame, most_rows: int = MOST_ROWS) -> ToxicityModel:
    """A model fitted on `labelled` (text, label), label 1 meaning toxic. Rows
    without a label are left out. Equal texts count once for each label. Of more
    than `most_rows` rows, those with the least hash of their text are taken."""
    rows = labelled.select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label")).where("label in (0, 1)")
    rows = rows.withColumn("key", F.xxhash64("text", "label")).dropDuplicates(["key"])
    rows = saved(rows.orderBy("key").limit(most_rows).repartition(16, "key"))
    share = rows.agg(F.coalesce(F.avg("label"), F.lit(0.0)).alias("share")).first()["share"]
    if share in (0.0, 1.0):
        return ToxicityModel(frozenset(), None, None, share)
    # the scale is learnt on rows that neither the lexicon nor the trees have seen
    rows = rows.withColumn("part", F.pmod("key", F.lit(4)))
    lexicon = learnt_lexicon(rows.where("part != 0"))
    counted = saved(rows.select("key", F.col("label").cast("double").alias("label"), "part", features("text", lexicon).alias("features")))
    model = GBTClassifier(maxIter=30, maxDepth=3, stepSize=0.2, seed=7)
    known = counted.where("part != 0")
    trees = model.fit(known if known.select("label").distinct().count() == 2 else counted)
    unseen = counted.where("part = 0")
    unseen = unseen if unseen.select("label").distinct().count() == 2 else counted
    scale = IsotonicRegression(featuresCol="margin", predictionCol="score").fit(margins(trees, unseen).select("margin", "label"))
    return ToxicityModel(lexicon, trees, scale, share)


def labelled_texts(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """(text, label) of the rows that `fit` takes of `docs` (doc_id, text) and
    `labels` (doc_id, label). They are chosen by hashes, so only the chosen texts
    leave the task that reads them."""
    key = lambda label: F.xxhash64(F.coalesce("text", F.lit("")), F.lit(label))
    hashed = docs.select("doc_id", F.array(key(0), key(1)).alias("keys"))
    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("label in (0, 1)")
    keyed = hashed.join(known, "doc_id").select("doc_id", "label", F.get("keys", F.col("label")).alias("key"))
    chosen = keyed.groupBy("key").agg(F.min(F.struct("doc_id", "label")).alias("row")).orderBy("key").limit(most_rows)
    return docs.join(F.broadcast(chosen.select("row.*")), "doc_id").select("text", "label")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from what the labels of two thirds of them teach."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = fit(labelled_texts(docs.where(~held_out), labels))
    scored = model.scored(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
