"""The whole land-use chain over saved tables: label points, feature raster,
training table, forest and map, each step reading what the last one saved."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasight import config as C
from terrasight.config import Box
from terrasight.operators import forest as RF
from terrasight.plans import labels, models, raster
from terrasight.sources import storage
from terrasight.sources.tables import MODEL_METRICS, RF_MODEL_TREES, land_classes, rf_model_trees


def land_use_rebuild(
    spark: SparkSession, data_dir: str, version: str = C.MODEL_VERSION, aoi: Box = C.DEFAULT_AOI,
    num_trees: int = C.NUM_TREES, tables_dir: str | None = None,
) -> DataFrame:
    """Class of every cell of the AOI under a forest trained in this run, with the
    label points that lie in the cell.

    The tables of the chain are folders of `tables_dir`, created when absent:
    sample_points, feature_raster and training_samples are replaced whole,
    rf_model_trees keeps its other versions, and model_metrics gains one record.
    So a run that was stopped can be repeated. A step whose input is empty stops
    with an error.
    """
    name = f"land_use-{hashlib.md5(data_dir.encode()).hexdigest()[:16]}"
    base = tables_dir or storage.output_path(spark, name)
    trees_path, metrics_path = f"{base}/rf_model_trees", f"{base}/model_metrics"
    models.seed_tree_store(spark, rf_model_trees(spark, data_dir), trees_path)
    storage.ensure_table(spark, metrics_path, MODEL_METRICS)

    points = labels.label_points(spark, data_dir, aoi, table_path=f"{base}/sample_points")
    features = raster.feature_raster(spark, data_dir, aoi, table_path=f"{base}/feature_raster")
    samples = raster.training_samples(spark, data_dir, aoi, f"{base}/training_samples", points, features)
    models.train_and_evaluate(
        spark, data_dir, version, num_trees, store_path=trees_path, metrics_path=metrics_path, samples=samples
    )
    score = RF.load_scorer(spark.read.schema(RF_MODEL_TREES).parquet(trees_path), version)

    mapped = RF.classify(features, score).select("px", "py", "class_id")
    labelled = raster.build_points_to_cells(spark, data_dir, points, aoi).groupBy("px", "py").agg(F.count("*").alias("n_points"))
    names = F.broadcast(land_classes(spark, data_dir).select("class_id", "class_name", "color"))
    return mapped.join(names, "class_id", "left").join(labelled, ["px", "py"], "left").select(
        "px", "py", "class_id", "class_name", "color", F.coalesce("n_points", F.lit(0).cast("long")).alias("n_points")
    )
