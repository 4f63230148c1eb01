"""Model jobs: tree versioning, reloading, export round trip."""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections import Counter

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from terrasight import config as C
from terrasight.operators import forest as RF
from terrasight.plans import models
from terrasight.plans.raster import build_training_samples
from terrasight.sources import storage


def test_unknown_version_fails(spark, sf001):
    with pytest.raises(ValueError, match="rf_nope"):
        models.forest_load(spark, sf001, version="rf_nope")


def test_version_replace_keeps_other_versions_and_is_idempotent(spark, sf001):
    store = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "trees")
    first = models.forest_version_replace(spark, sf001, store_path=store).toPandas()
    second = models.forest_version_replace(spark, sf001, store_path=store).toPandas()
    key = ["model_version", "tree_index"]
    assert first.sort_values(key).reset_index(drop=True).equals(second.sort_values(key).reset_index(drop=True))
    counts = first.groupby("model_version").size().to_dict()
    assert counts == {"rf_v0": 3, "rf_v1": 100, "rf_v2_trial": 3}
    assert set(first["n_written"]) == {3}


def test_replace_version_on_missing_table(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "trees")
    # Made-up single-leaf trees.
    v1 = spark.createDataFrame([(i, '[{"id":0,"class":1}]') for i in range(3)], "tree_index long, tree_string string")
    v2 = spark.createDataFrame([(i, '[{"id":0,"class":2}]') for i in range(2)], "tree_index long, tree_string string")
    models.replace_version(spark, v1, store, "v1")
    models.replace_version(spark, v2, store, "v2")
    table, n = models.replace_version(spark, v1.limit(1), store, "v1")
    got = table.groupBy("model_version").count().toPandas().set_index("model_version")["count"].to_dict()
    assert (got, n) == ({"v1": 1, "v2": 2}, 1)


def test_exported_trees_reproduce_model_predictions(spark, sf001):
    """Majority vote over the exported trees equals the trained model's prediction
    on every row, also where rows of different classes have equal features."""
    path = storage.output_path(spark, "models/roundtrip")
    samples = build_training_samples(spark, sf001)
    # made-up labels: each tenth point a second time, with another class
    twice = samples.unionByName(samples.where("point_id % 10 = 0").withColumn("class_id", F.col("class_id") % 4 + 1)).checkpoint()
    split, model = models._train(twice, path, 20, C.SEED)
    forest = RF.pack_forest([r["tree_string"] for r in RF.export_trees(spark, path).orderBy("tree_index").collect()])
    mine = RF.classify(twice, RF.scorer(forest), out="mine")
    va = VectorAssembler(inputCols=list(C.FEATURES), outputCol="features")
    both = model.transform(va.transform(mine)).select("mine", F.col("prediction").cast("int").alias("ml"))
    assert both.count() > 220
    assert both.where(F.col("mine") != F.col("ml")).count() == 0
    assert abs(sum(v for _, v, _ in RF.importances(model)) - 1) < 1e-9
    split.unpersist()


def test_folds_hold_whole_cells(spark, sf001):
    rows = models.spatial_cross_validation(spark, sf001, num_trees=5).collect()
    points = models.build_points_to_cells(spark, sf001, models.build_label_points(spark, sf001)).join(
        models.build_feature_raster(spark, sf001).where(models.R.feature_complete()), ["px", "py"]
    )
    folds = Counter()
    for r in points.select("px", "py").collect():
        digest = hashlib.md5(f"{r['px']}_{r['py']}_42_fold".encode()).hexdigest()
        folds[int(5 * int(digest[:13], 16) / 2**52) + 1] += 1
    assert {r["fold"]: r["n_test"] for r in rows} == folds
    assert all(r["n_train"] + r["n_test"] == sum(folds.values()) for r in rows)
    assert all(0 <= r["overall_accuracy"] <= 1 and abs(r["overall_accuracy"] * r["n_test"] % 1 - 0.5) > 0.499 for r in rows)
