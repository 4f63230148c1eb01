"""The land-use chain over saved tables: what each step saves, and what stops it."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from terrasight import config as C
from terrasight.config import Box
from terrasight.operators import forest as RF
from terrasight.operators import labels as L
from terrasight.plans import labels, landuse, models, raster, rebuild
from terrasight.sources.tables import land_classes, rf_model_trees


@pytest.fixture(scope="module")
def built(spark, sf001):
    base = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "tables")
    result = rebuild.land_use_rebuild(spark, sf001, "rf_new", num_trees=10, tables_dir=base).toPandas()
    return base, result, lambda name: spark.read.parquet(f"{base}/{name}")


def test_each_table_follows_from_the_one_before(spark, sf001, built):
    base, result, table = built
    points = table("sample_points").collect()
    assert sorted(map(tuple, points)) == sorted(map(tuple, labels.build_label_points(spark, sf001).collect()))
    assert max(Counter(p["class_id"] for p in points).values()) <= C.QUOTA_PER_CLASS

    d = raster.cell_size(spark, sf001)
    place = lambda p: (int((p["lon"] - C.GRID_X0) // d), int((C.GRID_Y0 - p["lat"]) // d))
    cells = {(r["px"], r["py"]): [r[f] for f in C.FEATURES] for r in table("feature_raster").collect()}
    whole = lambda v: all(x is not None and x == x for x in v)
    names = dict(land_classes(spark, sf001).select("class_id", "class_name").collect())
    expected = [(p["point_id"], p["class_id"], names[p["class_id"]], *cells[place(p)]) for p in points if whole(cells.get(place(p), [None]))]
    assert sorted(map(tuple, table("training_samples").collect())) == sorted(expected)

    trees = [r["tree_string"] for r in table("rf_model_trees").where("model_version = 'rf_new'").orderBy("tree_index").collect()]
    assert len(trees) == 10
    rows = table("feature_raster").toPandas()
    complete = rows.dropna(subset=list(C.FEATURES))
    voted, _ = RF.vote(RF.pack_forest(trees), complete[list(C.FEATURES)].to_numpy())
    classes = dict(zip(zip(complete.px, complete.py), voted))
    per_cell = Counter(map(place, points))
    assert len(result) == len(rows)
    for r in result.itertuples():
        own = classes.get((r.px, r.py))
        assert (own is None and r.class_name is None) if r.class_id != r.class_id else (own == r.class_id and names[own] == r.class_name)
        assert r.n_points == per_cell[r.px, r.py]


def test_other_versions_stay_and_a_repeated_run_changes_nothing_else(spark, sf001, built):
    base, result, table = built
    given = sorted(map(tuple, rf_model_trees(spark, sf001).distinct().collect()))
    others = lambda: sorted(map(tuple, table("rf_model_trees").where("model_version != 'rf_new'").select("model_version", "tree_index", "tree_string").collect()))
    assert others() == given
    record = table("model_metrics").first()
    matrix = json.loads(record["confusion_matrix_json"])["matrix"]
    assert (record["model_version"], record["test_count"]) == ("rf_new", sum(map(sum, matrix)))
    assert record["train_count"] + record["test_count"] == table("training_samples").count()
    assert record["overall_accuracy"] == pytest.approx(sum(matrix[i][i] for i in range(len(matrix))) / record["test_count"])
    assert json.loads(record["variable_importance_json"]).keys() == set(C.FEATURES)
    again = rebuild.land_use_rebuild(spark, sf001, "rf_new", num_trees=10, tables_dir=base).toPandas()
    key = ["px", "py"]
    assert again.sort_values(key).reset_index(drop=True).equals(result.sort_values(key).reset_index(drop=True))
    assert others() == given and table("model_metrics").count() == 2


def test_empty_input_stops(spark, sf001):
    base = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "tables")
    with pytest.raises(ValueError, match="empty"):
        rebuild.land_use_rebuild(spark, sf001, aoi=Box(-10, -10, -9.9, -9.9), tables_dir=base)
    none = raster.build_training_samples(spark, sf001).where("false")
    with pytest.raises(ValueError, match="no train rows"):
        models.train_and_evaluate(spark, sf001, samples=none, store_path=f"{base}/t", metrics_path=f"{base}/m")


def test_reports_on_made_up_rows(spark, sf001):
    classes = land_classes(spark, sf001)
    points = spark.createDataFrame([(1,), (1,), (2,)], "class_id int")
    report = {r["class_id"]: (r["n"], r["expected"], r["flagged"]) for r in L.quota_report(points, classes, 2).collect()}
    assert report[1] == (2, 2, False) and report[2] == (1, 2, True) and report[3] == (0, 2, True)
    assert report[None] == (3, 2 * (len(report) - 1), True)
    # one value missing in the first row, one not a number in the second
    values = [[None] + [1.0] * 9, [1.0, float("nan")] + [1.0] * 8, [1.0] * 10]
    samples = spark.createDataFrame([tuple(v) for v in values], ", ".join(f"{f} double" for f in C.FEATURES))
    profile = {r["feature"]: (r["n_missing"], r["n_rows"]) for r in raster.null_profile(samples).collect()}
    assert profile == {f: (int(i < 2), 3) for i, f in enumerate(C.FEATURES)} | {"_any": (2, 3)}


def test_counts_and_layers_follow_their_tables(spark, sf001):
    found = labels.aoi_candidates(spark, sf001).toPandas()
    counts = {r["class_id"]: (r["n_candidates"], r["share"]) for r in labels.candidate_class_counts(spark, sf001).collect()}
    known = found.class_id.notna().sum()
    for class_id, (n, share) in counts.items():
        assert n == (found.class_id.isna() if class_id is None else found.class_id == class_id).sum()
        assert share is None if class_id is None else share == pytest.approx(n / known)
    samples = raster.build_training_samples(spark, sf001).toPandas()
    assert dict(raster.class_balance(spark, sf001).collect()) == samples.class_name.value_counts().to_dict()
    scheme = {r["class_id"]: r for r in land_classes(spark, sf001).collect()}
    points = {(p["point_id"], p["lon"]): p for p in labels.build_label_points(spark, sf001).collect()}
    markers = labels.label_point_markers(spark, sf001).collect()
    assert len(markers) >= len(points)
    for m in markers:
        c = scheme[points[m["point_id"], m["lon"]]["class_id"]]
        assert (m["layer"], m["color"]) == (f"Samples: {c['class_name']}", c["color"])
        assert m["tooltip"] == f"{c['label_th']} ({c['class_name']}) point_id={m['point_id']}"
    colours = landuse.class_palette(spark, sf001).select("class_id", "color").distinct().collect()
    assert all(r["color"] == (scheme[r["class_id"]]["color"] if r["class_id"] else None) for r in colours)
