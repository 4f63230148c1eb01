"""Geometries as long as real maps have them, and text around them."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from terrasight.operators import geometry as G
from terrasight.operators.forest import UnknownModelVersion
from terrasight.plans import air_quality, landuse, models
from terrasight.streaming import jobs
from tests.compare import assert_same


def ring(n: int) -> str:
    """A made-up closed ring of n + 1 vertices on a circle."""
    at = [(math.cos(2 * math.pi * i / n), math.sin(2 * math.pi * i / n)) for i in range(n)]
    return "(" + ", ".join(f"{x:.9f} {y:.9f}" for x, y in [*at, at[0]]) + ")"


@pytest.mark.parametrize(
    "kind, text",
    [
        ("POLYGON", lambda r: f"POLYGON ({r})"),
        ("MULTIPOLYGON", lambda r: f"MULTIPOLYGON (({r}), ({r}))"),
        ("LINESTRING", lambda r: f"LINESTRING {r}"),
    ],
)
def test_long_geometries_parse(spark, kind, text):
    df = spark.createDataFrame([(text(ring(50_000)),)], "wkt string")
    row = df.select(G.wkt_kind(F.col("wkt")).alias("k"), G.parse_parts(F.col("wkt"), G.wkt_kind(F.col("wkt"))).alias("p")).first()
    assert row["k"] == kind
    assert len(row["p"][0][0]) == 50_001


def test_white_space_around_a_geometry(spark):
    df = spark.createDataFrame([("\n\t POINT\n(1\n 2) \n",)], "wkt string")
    row = df.select(G.wkt_kind(F.col("wkt")).alias("k"), G.parse_parts(F.col("wkt"), G.wkt_kind(F.col("wkt"))).alias("p")).first()
    assert (row["k"], tuple(row["p"][0][0][0])) == ("POINT", (1.0, 2.0))


def test_a_later_training_leaves_earlier_trees_readable(spark, sf0001):
    first = models.forest_train(spark, sf0001, num_trees=2)
    before = sorted(first.select("tree_index", "tree_string").collect())
    models.forest_train(spark, sf0001, num_trees=3, seed=7)
    assert sorted(first.select("tree_index", "tree_string").collect()) == before


def test_unknown_source_version_raises(spark, sf0001):
    with pytest.raises(UnknownModelVersion):
        models.forest_version_replace(spark, sf0001, source_version="rf_none")


def test_a_stopped_copy_of_the_tree_store_is_made_anew(spark, sf0001):
    store = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "trees")
    os.makedirs(store)  # as a copy leaves it that was stopped before its first file
    table = models.forest_version_replace(spark, sf0001, store_path=store)
    assert {r["model_version"] for r in table.select("model_version").distinct().collect()} == {"rf_v0", "rf_v1", "rf_v2_trial"}


def test_streams_of_two_inputs_keep_apart(spark, sf001, sf0001):
    for folder in (sf0001, sf001, sf0001):
        assert_same(jobs.stream_latest_readings(spark, folder), air_quality.latest_readings(spark, folder).toPandas())


def test_map_and_tiles_read_the_pixels_once(spark, sf0001):
    for job in (landuse.build_land_use_map, landuse.true_color_tiles):
        plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("QA60#") and plan.count("Relation") <= 3
        assert sum("QA60" in line for line in plan.splitlines() if "Relation" in line) == 1
