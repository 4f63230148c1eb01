import os

from pyspark.sql import functions as F

from terrasight.llm.toxicity import INSULTS, Lexicon, document_toxicity, fit, labelled_texts, text_features


def test_features_of_made_up_texts():
    lexicons = [Lexicon(INSULTS), Lexicon({"zonk", "blarg*"})]
    plain = text_features("What a fine day. We walk home.", lexicons)
    assert plain[:4] == [0, 0, 0, 0] and plain[5] == 0
    rude = text_features("YOU are an idiot! Such an 1d.i0t zonk, id1ot", lexicons)
    assert rude[2] == 1 and rude[3] == 1 and rude[4] == 2 and rude[5] == 1 and rude[6] == 0.5
    assert text_features("blarg blarging blargs", lexicons)[3] == 2
    assert text_features("", lexicons) == text_features(" .", lexicons)[:-1] + [0.0]
    long = text_features("word " * 300_000 + "you idiot", lexicons)
    assert long[2] == 1 and long[6] == 1


def test_accuracy_on_documents_kept_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = document_toxicity(spark, folder)
    truth = spark.read.parquet(f"{folder}/labels.parquet")
    held = scored.where("held_out").join(truth, "doc_id")
    row = held.agg(F.count_if(F.expr("predicted = 1 and toxic = 1")).alias("hit"), F.count_if(F.expr("predicted = 1")).alias("said"), F.count_if(F.expr("toxic = 1")).alias("true")).first()
    # some documents are labelled toxic for words that no other document has
    assert row["hit"] >= 0.85 * row["true"] and row["hit"] >= 0.95 * row["said"]


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (2, "", 5), (3, "idiot " * 1000, 5)], "doc_id long, text string, label int")
    for labelled, score in ((docs.limit(0), 0.0), (docs.withColumn("label", F.lit(1)), 1.0), (docs, 0.0)):
        rows = fit(labelled).scored(docs).collect()
        assert len(rows) == 4 and {r["score"] for r in rows} == {score}
    mixed = docs.withColumn("label", (F.col("doc_id") == 3).cast("int"))
    extra = docs.withColumns({"features": F.lit(1), "margin": F.lit(2)})
    rows = {r["doc_id"]: r for r in fit(mixed).scored(extra).collect()}
    assert rows[3]["score"] > rows[2]["score"] and rows[3]["margin"] == 2


def test_only_chosen_texts_are_taken(spark):
    docs = spark.createDataFrame([(i, f"made-up text {i % 40}" if i % 9 else None) for i in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, (None, 0, 1, 2)[i % 4]) for i in range(200)], "doc_id long, label int")
    key = F.xxhash64(F.coalesce("text", F.lit("")), "label")
    known = docs.join(labels, "doc_id").where("label in (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), "label", key.alias("key")).distinct()
    for most in (7, 1_000):
        wanted = [tuple(r) for r in known.orderBy("key").limit(most).select("text", "label").collect()]
        found = [(r["text"] or "", r["label"]) for r in labelled_texts(docs, labels, most).collect()]
        assert sorted(found) == sorted(wanted)
