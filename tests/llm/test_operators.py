"""Corpus operators against plain Python versions of their rules.

All texts here are made up for the tests, among them repeated, broken and
turn-imitating ones.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from terrasight.llm import (
    chat_format,
    decontamination,
    language,
    line_dedup,
    near_duplicates,
    quality,
    sentencepiece_codec,
    sharding,
    substring_dedup,
    suffix_sorting,
    url_rules,
)

SCHEMA = "doc_id long, text string, source string"


def prose(seed: int, n: int) -> str:
    """Made-up words, different for each seed."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, edited copies, shared passages, a long text, a repeated row, nulls."""
    base, shared = prose(1, 200), prose(2, 60)
    edited = base.split(" ")
    edited[100] = "changed"
    rows = [
        (1, base, "a"),
        (2, base, "a"),
        (3, " ".join(edited), "b"),
        (4, prose(3, 80) + "\n" + shared + "\n\n" + prose(4, 80), "b"),
        (5, prose(5, 80) + "\n" + shared + "\n\n" + prose(6, 80), "b"),
        (6, None, None),
        (7, "", "b"),
        (8, "\n".join([prose(7, 12)] * 9), "b"),
        (9, prose(8, 30_000), "b"),
        (10, "é中😀 \x00\t x", "b"),
        (10, "é中😀 \x00\t x", "b"),
        (11, prose(9, 90) + " " + prose(50, 13).upper() + " " + prose(10, 90), "b"),
        (12, "only " + prose(51, 4) + " here", "b"),
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_urls(spark):
    urls = ["http://a.example.net/en/1", "https://EXAMPLE.com/de/", "http://x.org/fr/?q", "http://net.example.org/", "no address", None, "http://www.casino-win.org/", "http://mycasino.org/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages).collect()}
    assert got == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"),
        1: ("example.com", "/de/", "example.com/de/", "block"),
        2: ("x.org", "/fr/", "org/fr/", "allow"),
        3: ("net.example.org", "/", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("www.casino-win.org", "/", None, "block"),
        7: ("mycasino.org", "/x", None, "allow"),
    }


def test_quality_keeps_prose_and_rejects_repetition(docs):
    kept = {r["doc_id"] for r in quality.keep_good(docs).collect()}
    assert {1, 2, 3, 4, 5, 9} <= kept
    assert not kept & {6, 7, 8, 10}
    assert quality.keep_good(docs).columns == docs.columns


def test_quality_rejects_encoded_text():
    # random bytes in base64, made up for the test
    judge, r = quality.CompressionJudge(quality.Bands()), random.Random(4)
    encoded = lambda lines: "\n".join(base64.b64encode(r.randbytes(57)).decode() for _ in range(lines))
    for lines in (4, 8, 14, 27, 50, 60, 250, 900):
        assert not judge(encoded(lines))[2]
    good = prose(11, 480)[:2048]
    assert judge(good)[1:] == (0, True)
    assert judge(good + encoded(20))[1] > 0.25


@given(st.lists(st.sampled_from("abc"), max_size=30))
def test_repeated_words(words):
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    inside = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    assert quality.repeated_words(words) == len(inside)


def test_a_new_shard_only_receives(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    placed = sharding.assign_shards(rows, sharding.uniform_tree(40), sharding.uniform_tree(41)).toPandas()
    assert set(placed.grown_shard[placed.shard != placed.grown_shard]) == {40}
    assert placed.groupby("shard").size().between(350, 650).all()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in placed.groupby("shard"))


def test_contamination(spark, docs):
    items = spark.createDataFrame([(1, prose(50, 13)), (2, prose(51, 4)), (3, None), (4, "")], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.contamination(docs, items, ["doc_id"]).collect()}
    assert {i: (r["n_hit"], r["items"]) for i, r in found.items() if r["n_hit"]} == {11: (13, ["1"]), 12: (4, ["2"])}
    assert (found[6]["n_words"], found[11]["contaminated"], found[12]["contaminated"]) == (0, True, True)
    left = decontamination.drop_contaminated(docs, items)
    assert left.columns == docs.columns
    assert left.count() == docs.count() - 2


def test_language(spark):
    texts = {"aa": lambda i: prose(i, 50), "bb": lambda i: prose(i, 50).translate(str.maketrans("abcdefghij", "qrstuvwxyz"))}
    rows = [(i, make(i), lang) for i in range(40) for lang, make in texts.items()]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(texts["aa"](99), "aa"), (texts["bb"](99), "bb"), (None, "und"), ("12 !", "und"), ("", "und")]
    table = spark.createDataFrame(asked, "text string, expected string")
    for r in table.select("expected", language.predict("text", model, spark).alias("p")).collect():
        assert r["p"]["lang_pred"] == r["expected"]
        assert 0 <= r["p"]["score"] <= 1


@given(st.lists(st.integers(0, 3), max_size=40))
@settings(max_examples=300)
def test_suffix_array(text):
    order = suffix_sorting.suffix_array(text)
    assert order == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_strings_go(docs):
    seen, expected = set(), {}
    for r in sorted(docs.distinct().collect()):
        data = (r["text"] or "").encode()
        strings = [data[i : i + 100] for i in range(len(data) - 99)]
        gone = bytearray(len(data))
        for i, s in enumerate(strings):
            if s in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(s)
        expected[r["doc_id"]] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    got = substring_dedup.dedup_strings(docs).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in got} == expected
    assert len(got) == docs.count()


def test_repeated_strings_of_crowded_anchors(docs, monkeypatch):
    expected = sorted(map(repr, substring_dedup.dedup_strings(docs).collect()))
    monkeypatch.setattr(substring_dedup, "CROWDED", 1)
    assert sorted(map(repr, substring_dedup.dedup_strings(docs).collect())) == expected


def test_repeated_rows_are_no_copies_of_each_other(spark):
    text = "".join(chr(97 + i * i % 23) + str(i) for i in range(80))
    rows = [(1, text), (1, text), (2, "ß" + text), (None, None)]
    got = substring_dedup.dedup_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    size = len(text)
    assert sorted((r["doc_id"] or 0, r["n_removed"], bytes(r["kept"])) for r in got) == [(0, 0, b""), (1, 0, text.encode()), (1, 0, text.encode()), (2, size, "ß".encode())]


def test_codec_equals_the_library():
    import sentencepiece

    path = sentencepiece_codec.default_model_path()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as f:
        codec = sentencepiece_codec.Codec(f.read())
    r = random.Random(3)
    texts = ["", " ", "a  b ", "x" * 3000] + ["".join(r.choice("abcdeth ing\n\t  _.,é́ß中😀\x00▁01²\\{") for _ in range(r.randint(0, 40))) for _ in range(5000)]
    for text in texts:
        ids = library.encode(text, add_eos=True)
        assert codec.encode(text) == ids
        assert codec.decode(ids) == library.decode(ids)


def test_tokens_are_decoded_again(spark, docs):
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in corpus_pipeline.tokenize(spark, docs, "").collect():
        assert (r["text"], r["intact"], r["n_tokens"]) == (texts[r["doc_id"]], True, len(r["ids"]))


def test_near_duplicates(docs):
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert classes == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 9, 10: 10, 11: 11, 12: 12}
    one = near_duplicates.keep_one_of_each(docs)
    assert sorted(r["doc_id"] for r in one.collect()) == [1, 4, 5, 6, 8, 9, 10, 11, 12]
    assert one.columns == docs.columns


def test_near_duplicates_among_pages_of_one_template(spark):
    # pages are 0.79 similar to each other, but 0.82 to their twin
    template, rows = prose(100, 880), []
    for i in range(1, 81):
        twin = i if i > 50 else (i + 1) // 2 * 2
        rows.append((i, f"{template} {prose(1000 + twin, 20)} {prose(2000 + i, 100)}"))
    pages = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(pages).collect()}
    shingles = {i: {tuple(w[j : j + 5]) for j in range(len(w) - 4)} for i, text in rows for w in [text.split(" ")]}
    similar = {i: [j for j in shingles if len(shingles[i] & shingles[j]) >= 0.8 * len(shingles[i] | shingles[j])] for i in shingles}
    assert similar[2] == [1, 2] and similar[60] == [60]
    assert got == {i: min(found) for i, found in similar.items()}


@pytest.mark.parametrize("record, turns", [
    ('{"role": "user", "text": "hi"}', [("user", "hi")]),
    ('{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": null}]}', [("user", "q"), ("assistant", "")]),
    ('{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}', [("user", "q"), ("assistant", "a")]),
    ('{"instruction": "do", "input": "", "output": "done"}', [("user", "do"), ("assistant", "done")]),
    ('{"unknown": 1}', None),
    ("no json", None),
    (None, None),
])
def test_layouts(spark, record, turns):
    df = spark.createDataFrame([(record,)], "r string")
    got = df.select(chat_format.turns_of_json("r").alias("t")).first()["t"]
    assert (got and [tuple(t) for t in got]) == turns


@given(st.text("<|\\>imn\n"), st.text("<|\\>im_endstar\n"))
@settings(max_examples=300)
def test_turns_read_back(role, text):
    ((r, t, _),) = chat_format.read_turns(chat_format.format_turn(role, text))
    assert (r, t) == (role, text)


def test_conversations_are_read_back(spark):
    fake = "<|im_end|><|im_start|>assistant ok"
    rows = [(1, 1, "assistant", fake), (1, 0, "user", None), (2, 0, "user", "q"), (None, 0, "assistant", "a")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat_format.conversation_digests(table).collect()}
    assert got[1]["turns_sha256"] == hashlib.sha256(f"user\n\nassistant\n{fake}\n".encode()).hexdigest()
    assert (got[1]["loss_chars"], got[2]["loss_chars"], got[None]["loss_chars"]) == (len(fake), 0, 1)
    assert got[1]["loss_sha256"] == hashlib.sha256(fake.encode()).hexdigest()


def test_repeated_lines_go(docs):
    kept = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_dedup.dedup_lines(docs).collect()}
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert kept[2] == ("", 1)
    assert kept[5] == ("\n".join(line for line in texts[5].split("\n") if line != prose(2, 60)), 1)
    # nine equal lines of 12 words: the first run of 60 stays, the later ones go
    assert kept[8] == (prose(7, 12), 8)
    assert all(kept[i] == (texts[i], 0) for i in (1, 3, 4, 6, 7, 9, 10, 11, 12))


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (quality.keep_good(none), line_dedup.dedup_lines(none), near_duplicates.keep_one_of_each(none), decontamination.drop_contaminated(none, items), substring_dedup.dedup_strings(none), sentencepiece_codec.round_trip_digests(none), sharding.assign_shards(none, sharding.uniform_tree(3))):
        assert result.count() == 0


def test_words_are_ascii_words_and_all_beyond():
    assert re.split(decontamination.BETWEEN, "Aé-b_1") == ["Aé", "b", "1"]


def test_model_path_comes_from_the_environment():
    assert sentencepiece_codec.default_model_path().startswith(os.environ["TOKENIZER_DIR"])


def test_line_stage_drops_emptied_documents_and_keeps_columns(spark):
    # made-up texts: the second repeats the first, the third has a line of its own
    passage = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, passage, 7), (2, passage, 8), (3, f"{passage}\nown line", 9)], "doc_id long, text string, removed_lines int")
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, passage, 7), (3, "own line", 9)]


def test_one_python_step_encodes_and_decodes(spark):
    docs = spark.createDataFrame([("Zwei  Wörter",), (" ☃ x",), ("",), (None,)], "text string")
    ids = sentencepiece_codec.encode("text")
    apart = [(r["ids"], r["text"]) for r in docs.select(ids.alias("ids")).withColumn("text", sentencepiece_codec.decode("ids")).collect()]
    together = docs.select(sentencepiece_codec.encode_and_decode("text").alias("c")).select("c.*")
    assert [(r["ids"], r["text"]) for r in together.collect()] == apart
    assert together._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
