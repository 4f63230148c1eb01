import math
import re
from collections import Counter

from terrasight.llm.lexical_search import search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_hand(docs, items, k):
    counts = {i: Counter(terms(t)) for i, t in docs}
    full = {i: c for i, c in counts.items() if c}
    total = sum(sum(c.values()) for c in full.values())
    df = Counter(t for c in full.values() for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    rows = []
    for item, own in wanted.items():
        scored = []
        for i, c in full.items():
            m = 100 - 90 + (90 * sum(c.values()) * len(full)) // total
            score = sum(math.floor(1000 * math.log((2 * len(full) + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * m)) for t in own if t in c)
            if score:
                scored.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows, key=str)


# texts are made up for the test
DOCS = [(i, f"alpha{i % 7} Beta gamma{i % 3} " * (1 + i % 4) + "the " * (i % 5)) for i in range(60)]
DOCS += [(100, None), (101, ""), (102, "... !!"), (103, "ÉCOLE École école"), (104, "alpha1 " * 30_000)]
ITEMS = [("a", "ALPHA1 beta"), ("b", "gamma2, the; the"), ("c", None), ("d", "unknown"), ("e", "École"), ("a", "gamma0"), (None, "alpha3")]


def test_scores_and_ties_equal_a_plain_version(spark, monkeypatch):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    for k in (3, 10):
        assert sorted(map(tuple, search(docs, items, k).collect()), key=str) == by_hand(DOCS, ITEMS, k)


def test_blocks_of_items_give_the_same(spark, monkeypatch):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    monkeypatch.setattr("terrasight.llm.lexical_search.BLOCK_CHARS", 20)
    assert sorted(map(tuple, search(docs, items).collect()), key=str) == by_hand(DOCS, ITEMS, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0
