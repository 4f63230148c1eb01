"""Hand-built edge cases for the column functions and operators, on small
DataFrames the tests create themselves."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrasight.config import Box
from terrasight.functions import columns as FC
from terrasight.functions.hashing import fingerprint64_array, fingerprint64_bytes, unit_fraction
from terrasight.operators import forest as RF
from terrasight.operators import geometry as G
from terrasight.operators import labels as L
from terrasight.operators import raster as R
from terrasight.operators.components import connected_components
from terrasight.plans.models import accuracy_from, kappa_from


def test_fingerprint_known_values():
    # Published FarmHash Fingerprint64 values of these strings.
    assert fingerprint64_bytes(b"1footrue") == -1541654101129638711
    assert fingerprint64_bytes(b"2applefalse") == 2794438866806483259
    assert fingerprint64_bytes(b"3true") == -4880158226897771312


def test_fingerprint_vectorised_matches_scalar():
    rng = np.random.default_rng(7)
    words = ["".join(rng.choice(list("0123456789_ab"), size=n)) for n in rng.integers(0, 100, 2000)]
    got = fingerprint64_array(pd.Series(words)).tolist()
    assert got == [fingerprint64_bytes(w.encode()) for w in words]


def test_unit_fraction_example(spark):
    row = spark.range(1).select(unit_fraction(F.lit(7).cast("long"), "_42").alias("u")).first()
    assert row["u"] == pytest.approx(0.6244681795342799, abs=1e-15)


def test_pm25_bands(spark):
    values = [12.0, 12.01, 35.4, 55.4, 150.4, 250.4, 250.41, -999.0, float("inf"), float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r["l"] for r in df.select(FC.pm25_band(F.col("v"))["label"].alias("l")).collect()]
    assert got == [
        "Good", "Moderate", "Moderate", "Unhealthy (sensitive groups)", "Unhealthy", "Very Unhealthy",
        "Hazardous", "Good", "Hazardous", "Unknown", "Unknown",
    ]


def test_two_decimals_rounds_exact_binary_value(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (float("nan"),), (None,), (-999.0,)], "v double")
    got = [r["t"] for r in df.select(FC.two_decimals(F.col("v")).alias("t")).collect()]
    assert got == ["2.67", "0.12", "nan", "nan", "-999.00"]


def test_utc_text_keeps_microseconds_only_when_set(spark):
    df = spark.sql(
        "SELECT TIMESTAMP'2023-05-01 10:00:00' AS a, TIMESTAMP'2023-05-01 10:00:00.000120' AS b"
    )
    row = df.select(FC.utc_iso_text(F.col("a")).alias("a"), FC.utc_iso_text(F.col("b")).alias("b")).first()
    assert row["a"] == "2023-05-01 10:00:00+00:00"
    assert row["b"] == "2023-05-01 10:00:00.000120+00:00"


def test_spectral_indices_examples(spark):
    df = spark.createDataFrame([(0.05, 0.08, 0.10, 0.40, 0.20)], "b2 double, b3 double, b4 double, b8 double, b11 double")
    row = df.select(
        FC.normalized_difference(F.col("b8"), F.col("b4")).alias("ndvi"),
        FC.normalized_difference(F.col("b3"), F.col("b8")).alias("ndwi"),
        FC.normalized_difference(F.col("b11"), F.col("b8")).alias("ndbi"),
        FC.evi(F.col("b2"), F.col("b4"), F.col("b8")).alias("evi"),
    ).first()
    assert row["ndvi"] == pytest.approx(0.6)
    assert row["ndwi"] == pytest.approx(-2 / 3)
    assert row["ndbi"] == pytest.approx(-1 / 3)
    assert row["evi"] == pytest.approx(6 / 13)
    z = spark.createDataFrame([(0.0, 0.0, -0.1, None)], "a double, b double, c double, d double").select(
        FC.normalized_difference(F.col("a"), F.col("b")).alias("zero"),
        FC.normalized_difference(F.col("a"), F.col("c")).alias("neg"),
        FC.normalized_difference(F.col("a"), F.col("d")).alias("null"),
    ).first()
    assert (z["zero"], z["neg"], z["null"]) == (0.0, None, None)


def test_true_color_stretch(spark):
    df = spark.createDataFrame([(-0.1,), (0.0,), (0.3,), (0.9,), (None,)], "v double")
    got = [r["c"] for r in df.select(FC.stretch_channel(F.col("v")).alias("c")).collect()]
    assert got == [0, 0, 255, 255, None]


def test_cloud_mask_bits(spark):
    df = spark.createDataFrame([(0,), (1,), (1024,), (2048,), (3072,), (None,)], "q int")
    got = [r["c"] for r in df.select(R.is_clear(F.col("q")).alias("c")).collect()]
    assert got == [True, True, False, False, False, False]


def _parts(spark, wkts):
    df = spark.createDataFrame([(w,) for w in wkts], "g string")
    return df.select("g", G.wkt_kind(F.col("g")).alias("k")).withColumn("p", G.parse_parts(F.col("g"), F.col("k")))


def test_centroid_with_hole_ignores_winding(spark):
    ccw = "POLYGON((0 0, 4 0, 4 4, 0 4, 0 0), (0.5 0.5, 0.5 1.5, 1.5 1.5, 1.5 0.5, 0.5 0.5))"
    cw = "POLYGON((0 0, 0 4, 4 4, 4 0, 0 0), (0.5 0.5, 1.5 0.5, 1.5 1.5, 0.5 1.5, 0.5 0.5))"
    rows = G.with_centroid(_parts(spark, [ccw, cw]), "p").collect()
    for r in rows:
        assert r["lon"] == pytest.approx(31 / 15)
        assert r["lat"] == pytest.approx(31 / 15)
        assert r["area"] == pytest.approx(15.0)


def test_centroid_multipolygon_and_zero_area(spark):
    mp = "MULTIPOLYGON(((0 0, 1 0, 1 1, 0 1, 0 0)), ((2 0, 4 0, 4 2, 2 2, 2 0)))"
    flat = "POLYGON((1 1, 2 1, 3 1, 1 1))"
    rows = G.with_centroid(_parts(spark, [mp, flat]), "p").collect()
    assert (rows[0]["lon"], rows[0]["lat"]) == (pytest.approx(2.5), pytest.approx(0.9))
    assert (rows[1]["lon"], rows[1]["lat"], rows[1]["area"]) == (pytest.approx(2.0), 1.0, 0.0)


def test_polygon_box_intersection(spark):
    box = Box(west=3.0, south=3.0, east=5.0, north=5.0)
    wkts = [
        "POLYGON((0 0, 4 0, 0 4, 0 0))",  # bounding boxes overlap, shapes do not
        "POLYGON((0 0, 3 0, 3 3, 0 3, 0 0))",  # touches the box corner
        "POLYGON((0 0, 10 0, 10 10, 0 10, 0 0))",  # contains the box
        "POLYGON((0 0, 10 0, 10 10, 0 10, 0 0), (2 2, 6 2, 6 6, 2 6, 2 2))",  # box inside the hole
        "POLYGON((3.5 3.5, 4 3.5, 4 4, 3.5 3.5))",  # inside the box
        "not wkt at all",
    ]
    df = _parts(spark, wkts)
    got = [r["hit"] for r in df.select(F.when(F.col("k").isNotNull(), G.polygon_meets_box(F.col("p"), box)).alias("hit")).collect()]
    assert got == [False, True, True, False, True, None]


def test_wkt_counts_and_bbox(spark):
    df = _parts(spark, ["MULTILINESTRING((1 2, 3 4), (5 6, 7 8, 9 10))", "POINT(1.5 -2)", "POLYGON((0 0,1 0,1 1,0 0))"])
    cnt = G.counts(F.col("p"), F.col("k"))
    bb = G.bbox(F.col("p"))
    rows = df.select("k", *[v.alias(k) for k, v in cnt.items()], *[v.alias(k) for k, v in bb.items()]).collect()
    assert [(r["k"], r["n_parts"], r["n_rings"], r["n_vertices"]) for r in rows] == [
        ("MULTILINESTRING", 2, 0, 5), ("POINT", 1, 0, 1), ("POLYGON", 1, 1, 4)
    ]
    assert (rows[0]["min_lon"], rows[0]["max_lat"]) == (1.0, 10.0)


def test_class_rules_first_match_wins(spark):
    schema = T.StructType([T.StructField("all_tags", T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])))])
    rows = [
        ([("natural", "water"), ("building", "yes")],),
        ([("building", "no"), ("landuse", "forest")],),
        ([("landuse", "orchard")],),
        ([("landuse", "quarry")],),
        ([],),
        ([("landuse", "Forest")],),
    ]
    df = spark.createDataFrame(rows, schema)
    got = [r["c"] for r in L.with_tags(df).select(L.class_rule().alias("c")).collect()]
    assert got == [1, 2, 3, None, None, None]


def test_stratified_sample_is_prefix_and_ignores_partitioning(spark):
    rows = [(i, 1 + i % 3, f"POLYGON(({i} 0, {i} 1, {i + 1} 1, {i} 0))") for i in range(300)]
    rows += [(5, 3, "POLYGON((9 9, 9 8, 8 8, 9 9))")]  # a feature id shared by two rows
    df = spark.createDataFrame(rows, "feature_id long, class_id int, geometry string")
    small = {(r["feature_id"], r["class_id"], r["rank"]) for r in L.stratified_sample(df, 20, "_42").collect()}
    big = {(r["feature_id"], r["class_id"], r["rank"]) for r in L.stratified_sample(df.repartition(7), 21, "_42").collect()}
    assert small <= big
    assert len(small) == 60
    # Brute force: sort each class by (hash, geometry) in Python.
    expect = set()
    for c in (1, 2, 3):
        members = sorted(
            (fingerprint64_bytes(f"{f}_42".encode()), g, f) for f, k, g in rows if k == c
        )
        expect |= {(f, c, i + 1) for i, (_, _, f) in enumerate(members[:20])}
    assert small == expect


def test_kappa_and_accuracy_example(spark):
    m = spark.createDataFrame([(1, 1, 20), (1, 2, 5), (2, 1, 10), (2, 2, 15)], "actual int, predicted int, n long")
    assert accuracy_from(m).first()["overall_accuracy"] == pytest.approx(0.7)
    assert kappa_from(m).first()["kappa"] == pytest.approx(0.4)
    empty = spark.createDataFrame([(1, 1, 0)], "actual int, predicted int, n long")
    assert kappa_from(empty).first()["kappa"] is None


def test_majority_vote_ties_to_smallest_class():
    # Made-up trees: two stumps on B2 voting 2 and 3, one leaf voting 3, one voting 2.
    stump = '[{"id":0,"feature":"B2","threshold":0.5,"left":1,"right":2},{"id":1,"class":2},{"id":2,"class":3}]'
    trees = [stump, '[{"id":0,"class":3}]', '[{"id":0,"class":2}]']
    forest = RF.pack_forest(trees)
    x = np.zeros((2, 10))
    x[0, 0] = 0.5  # left: votes 2, 3, 2 -> 2
    x[1, 0] = 0.9  # right: votes 3, 3, 2 -> 3
    cls, votes = RF.vote(forest, x)
    assert cls.tolist() == [2, 3] and votes.tolist() == [2, 2]
    tie = RF.pack_forest(['[{"id":0,"class":4}]', '[{"id":0,"class":1}]'])
    assert RF.vote(tie, np.zeros((1, 10)))[0].tolist() == [1]


def test_scorer_null_features_give_null(spark):
    forest = RF.pack_forest(['[{"id":0,"feature":"NDVI","threshold":0.1,"left":1,"right":2},{"id":1,"class":1},{"id":2,"class":4}]'])
    cols = ", ".join(f"{f} double" for f in RF.C.FEATURES)
    df = spark.createDataFrame(
        [tuple([0.0] * 10), tuple([0.0] * 6 + [0.5, 0.0, 0.0, 0.0]), tuple([None] + [0.0] * 9), tuple([float("nan")] + [0.0] * 9)],
        cols,
    )
    got = [r["class_id"] for r in RF.classify(df, RF.scorer(forest)).collect()]
    assert got == [1, 4, None, None]


def _snake(h: int, w: int) -> np.ndarray:
    """Class 1 on a serpentine path, class 2 elsewhere: one patch of long
    diameter, many short runs."""
    g = np.full((h, w), 2)
    for y in range(0, h, 2):
        g[y, :] = 1
        if y + 1 < h:
            g[y + 1, (w - 1) if (y // 2) % 2 == 0 else 0] = 1
    return g


@pytest.mark.parametrize("shape", ["random", "snake"])
def test_connected_components_brute_force(spark, shape):
    rng = np.random.default_rng(3)
    grid = rng.integers(1, 4, size=(15, 17)) if shape == "random" else _snake(15, 17)
    h, w = grid.shape
    cells = [(int(x), int(y), int(grid[y, x])) for y in range(h) for x in range(w) if shape == "snake" or (x * 7 + y) % 13]
    got = {
        (r["seed_px"], r["seed_py"]): (r["class_id"], r["n_cells"])
        for r in connected_components(spark.createDataFrame(cells, "px int, py int, class_id int")).collect()
    }
    # Brute force flood fill in Python.
    present = {(x, y): c for x, y, c in cells}
    seen, expect = set(), {}
    for (x, y) in sorted(present, key=lambda p: (p[1], p[0])):
        if (x, y) in seen:
            continue
        stack, comp = [(x, y)], []
        seen.add((x, y))
        while stack:
            cx, cy = stack.pop()
            comp.append((cx, cy))
            for nx, ny in ((cx + 1, cy), (cx - 1, cy), (cx, cy + 1), (cx, cy - 1)):
                if (nx, ny) in present and (nx, ny) not in seen and present[(nx, ny)] == present[(x, y)]:
                    seen.add((nx, ny))
                    stack.append((nx, ny))
        seed = min(comp, key=lambda p: (p[1], p[0]))
        expect[seed] = (present[(x, y)], len(comp))
    assert got == expect


def test_tile_coordinates(spark):
    df = spark.createDataFrame([(100.5, 14.3, 10)], "lon double, lat double, z int")
    t = FC.tile_columns(F.col("lon"), F.col("lat"), F.col("z"))
    r = df.select(*[v.alias(k) for k, v in t.items()]).first()
    n = 2 ** 10
    x = (100.5 + 180) / 360 * n
    p = math.radians(14.3)
    y = (1 - math.log(math.tan(p) + 1 / math.cos(p)) / math.pi) / 2 * n
    assert (r["tile_x"], r["tile_y"], r["col"], r["row"]) == (math.floor(x), math.floor(y), math.floor(x * 256) % 256, math.floor(y * 256) % 256)


def test_not_null_columns_fail_the_write(spark):
    import os
    import tempfile

    from pyspark.errors import PySparkException

    from terrasight.sources import storage

    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    df = spark.createDataFrame([("v1", 0), (None, 1)], "model_version string, tree_index long")
    with pytest.raises(PySparkException, match="must not be NULL"):
        storage.require_not_null(df, ["model_version"], "trees").write.parquet(path)
