"""Declared schemas and readers for the input tables.

Every input is read with its declared schema so that a file written by a
different producer (or a table with inferred types) cannot silently change a
column's type. Readers return lazy DataFrames; filters and projections applied
by the jobs are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AIR_READINGS = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("pollutant", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("averaged_over_in_hours", T.DoubleType()),
    ]
)

TAG = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])

MAP_FEATURES = T.StructType(
    [
        T.StructField("osm_id", T.LongType()),
        T.StructField("osm_way_id", T.LongType()),
        T.StructField("feature_type", T.StringType()),
        T.StructField("all_tags", T.ArrayType(TAG)),
        T.StructField("geometry", T.StringType()),
        T.StructField("osm_version", T.LongType()),
        T.StructField("osm_timestamp", T.TimestampType()),
    ]
)

SCENES = T.StructType(
    [
        T.StructField("scene_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("tile_id", T.StringType()),
        T.StructField("acquired", T.DateType()),
        T.StructField("cloudy_pixel_percentage", T.DoubleType()),
        T.StructField("west", T.DoubleType()),
        T.StructField("south", T.DoubleType()),
        T.StructField("east", T.DoubleType()),
        T.StructField("north", T.DoubleType()),
        T.StructField("pixel_deg", T.DoubleType()),
    ]
)

PIXELS = T.StructType(
    [T.StructField("scene_id", T.LongType()), T.StructField("px", T.IntegerType()), T.StructField("py", T.IntegerType())]
    + [T.StructField(b, T.IntegerType()) for b in ("B2", "B3", "B4", "B8", "B11", "B12", "QA60")]
)

LAND_CLASSES = T.StructType(
    [
        T.StructField("class_id", T.IntegerType()),
        T.StructField("class_name", T.StringType()),
        T.StructField("label_th", T.StringType()),
        T.StructField("color", T.StringType()),
    ]
)

RF_MODEL_TREES = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("tree_index", T.LongType()),
        T.StructField("tree_string", T.StringType()),
    ]
)

MODEL_METRICS = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("train_count", T.LongType()),
        T.StructField("test_count", T.LongType()),
        T.StructField("overall_accuracy", T.DoubleType()),
        T.StructField("kappa", T.DoubleType()),
        T.StructField("confusion_matrix_json", T.StringType()),
        T.StructField("variable_importance_json", T.StringType()),
    ]
)

SCHEMAS = {
    "air_readings": AIR_READINGS,
    "map_features": MAP_FEATURES,
    "scenes": SCENES,
    "pixels": PIXELS,
    "land_classes": LAND_CLASSES,
    "rf_model_trees": RF_MODEL_TREES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` inside a data folder: `<dir>/<name>.parquet`."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of `data_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def air_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "air_readings")


def map_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "map_features")


def scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scenes")


def pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pixels")


def land_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "land_classes")


def rf_model_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rf_model_trees")
