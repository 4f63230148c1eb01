"""Benchmark text in documents, against a plain search for every window."""

from __future__ import annotations

import random
import re

import pytest

from terrasight.llm import decontamination, language


def by_hand(text: str | None, items: list[tuple[int | None, str | None]]) -> tuple[int, int, list[str]]:
    """Words, hit words and items of a text."""
    split = lambda t: [w for w in re.split(decontamination.BETWEEN, (t or "").translate(str.maketrans(decontamination.UPPER, decontamination.UPPER.lower()))) if w]
    own, hit, found = split(text), set(), set()
    for item_id, item in items:
        words = split(item)
        n = min(len(words), decontamination.WINDOW)
        windows = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()
        starts = [i for i in range(len(own) - n + 1) if tuple(own[i : i + n]) in windows]
        hit |= {i + k for i in starts for k in range(n)}
        found |= {str(item_id)} if starts and item_id is not None else set()
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("piece", [14, 40, 2_000])
def test_hits_equal_a_plain_search(spark, monkeypatch, piece):
    monkeypatch.setattr(decontamination, "PIECE", piece)
    r = random.Random(piece)
    word = lambda: r.choice(("a", "B", "cc", "É", "d1"))
    items = [(i, " ".join(word() for _ in range(r.choice((2, 5, 12, 13, 14, 40))))) for i in range(25)]
    items += [(None, " ".join(word() for _ in range(20))), (30, None), (31, "?!"), (3, items[4][1])]
    texts = []
    for i in range(60):
        words = [f"own{r.randrange(9)}" if r.random() < 0.3 else word() for _ in range(r.choice((0, 3, 12, 13, 90, 300)))]
        for _ in range(r.randrange(3)):
            part, at = items[r.randrange(26)][1].split(" "), r.randrange(len(words) + 1)
            words[at:at] = part[r.randrange(3) :]
        texts.append((i, ", ".join(words).swapcase()))
    texts += [(100, None), (101, items[25][1]), (101, items[25][1])]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string"), ["doc_id"]).collect()
    key = lambda row: (row[0], row[1:])
    assert sorted(((f["doc_id"], f["n_words"], f["n_hit"], f["items"]) for f in found), key=key) == sorted(((i, *by_hand(t, items)) for i, t in texts), key=key)


def test_without_labelled_text_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, "aa")], "doc_id long, text string, lang string")
    model = language.train(docs)
    assert [tuple(r["p"]) for r in docs.select(language.predict("text", model, spark).alias("p")).collect()] == [("und", 0.0)] * 2
