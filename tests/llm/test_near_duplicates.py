import numpy as np

from terrasight.llm import near_duplicates
from terrasight.llm.near_duplicates import near_duplicate_classes, signatures


def shingles(text):
    w = text.split()
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))}


def by_hand(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in texts:
        for j in texts:
            if i < j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in texts}


def template_pages(n):
    """Made-up pages: one template with three notes of eleven words, taken from a few."""
    words = [f"t{i}" for i in range(160)]
    return {i: " ".join([*words[:80], *(f"n{(i + k) % 9}x{j}" for k in range(3) for j in range(4)), *words[80:], *(f"own{i % 40}y{j}" for j in range(6))]) for i in range(n)}


def test_pieces_of_words_give_the_same_signature(monkeypatch):
    r = np.random.default_rng(5)
    words = [r.integers(0, 500, n) for n in (9000, 0, 3, 5, 400, 1001)]
    whole = signatures(words)
    monkeypatch.setattr(near_duplicates, "PIECE", 400)
    assert (signatures(words) == whole).all()
    assert all(sum(end - start for _, start, end in group) <= 400 for group in near_duplicates.word_pieces([len(w) for w in words]))


def test_a_crowd_of_one_template_makes_few_pairs(spark, monkeypatch):
    counted = []
    measure = near_duplicates.measured
    monkeypatch.setattr(near_duplicates, "measured", lambda pairs, *rest: (counted.append(pairs.count()), measure(pairs, *rest))[1])
    pages = template_pages(240)
    docs = spark.createDataFrame(list(pages.items()), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs).collect()}
    assert found == by_hand(pages)
    assert sum(counted) <= 30 * len(pages), counted


def edited_copies(n):
    """Made-up copies of one text, each with up to four words changed at random."""
    r = np.random.default_rng(3)
    copies = {}
    for i in range(n):
        words = [f"w{j}" for j in range(140)]
        for at in r.integers(0, len(words), r.integers(1, 5)):
            words[at] = f"changed{r.integers(0, 30)}"
        copies[i] = " ".join(words[: r.integers(110, 141)])
    return copies


def test_copies_edited_at_random_are_rarely_paired(spark, monkeypatch):
    counted = []
    measure = near_duplicates.measured
    monkeypatch.setattr(near_duplicates, "measured", lambda pairs, *rest: (counted.append(pairs.count()), measure(pairs, *rest))[1])
    copies = edited_copies(300)
    found = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(spark.createDataFrame(list(copies.items()), "doc_id long, text string")).collect()}
    assert found == by_hand(copies)
    assert sum(counted) <= 30 * len(copies), counted
