"""Model jobs: split, train, export, version, reload, evaluate."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrasight import config as C
from terrasight.config import Box
from terrasight.functions.hashing import unit_fraction
from terrasight.operators import forest as RF
from terrasight.plans.labels import build_label_points
from terrasight.plans.raster import build_feature_raster, build_points_to_cells, build_training_samples
from terrasight.operators import raster as R
from terrasight.sources import storage
from terrasight.sources.tables import MODEL_METRICS, RF_MODEL_TREES, land_classes, rf_model_trees

log = logging.getLogger("terrasight")

# Declared NOT NULL columns of the two model tables.
TREES_NOT_NULL = ["model_version", "tree_index", "tree_string"]
METRICS_NOT_NULL = ("model_version", "trained_at")


def split_rows(samples: DataFrame, salt: str = C.SPLIT_SALT, fraction: float = C.TRAIN_FRACTION) -> DataFrame:
    """Add u in [0, 1) from md5(point_id || salt) and split = train | test."""
    u = unit_fraction(F.col("point_id"), salt)
    return samples.withColumn("u", u).withColumn(
        "split", F.when(F.col("u") < F.lit(fraction), F.lit("train")).otherwise(F.lit("test"))
    )


def train_test_split(spark: SparkSession, data_dir: str, aoi: Box = C.DEFAULT_AOI) -> DataFrame:
    """Repeatable train/test split of the training table by a salted hash."""
    return split_rows(build_training_samples(spark, data_dir, aoi)).select("point_id", "class_id", "u", "split")


def forest_load(spark: SparkSession, data_dir: str, version: str = C.MODEL_VERSION) -> DataFrame:
    """Trees of one saved version in index order; fails on an unknown version."""
    return RF.version_trees(rf_model_trees(spark, data_dir), version)


def _scored_samples(spark: SparkSession, data_dir: str, version: str) -> DataFrame:
    score = RF.load_scorer(rf_model_trees(spark, data_dir), version)
    samples = split_rows(build_training_samples(spark, data_dir))
    return RF.classify(samples, score, out="classification", with_votes=True)


def classify_samples(spark: SparkSession, data_dir: str, version: str = C.MODEL_VERSION) -> DataFrame:
    """Majority-vote class of every training row under a saved forest."""
    return _scored_samples(spark, data_dir, version).select("point_id", "class_id", "split", "classification", "votes")


def confusion_from(scored_test: DataFrame, classes: DataFrame) -> DataFrame:
    """Zero-filled actual x predicted counts over the class scheme."""
    counts = (
        scored_test.where(F.col("classification").isNotNull())
        .groupBy(F.col("class_id").alias("actual"), F.col("classification").alias("predicted"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # The class scheme is a fixed handful of rows: its id list is read once and
    # every (actual, predicted) pair is generated from it.
    ids = sorted(r["class_id"] for r in classes.select("class_id").collect())
    names = classes.select("class_id", "class_name")
    grid = (
        names.select(F.col("class_id").alias("actual"), F.col("class_name").alias("actual_name"),
                     F.explode(F.array(*[F.lit(i) for i in ids])).alias("predicted"))
        .join(names.select(F.col("class_id").alias("predicted"), F.col("class_name").alias("predicted_name")), "predicted")
    )
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", "actual_name", "predicted_name", F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n")
    )


def confusion_matrix(spark: SparkSession, data_dir: str, version: str = C.MODEL_VERSION) -> DataFrame:
    """Test-split confusion matrix of a saved forest."""
    test = _scored_samples(spark, data_dir, version).where(F.col("split") == "test")
    return confusion_from(test, land_classes(spark, data_dir))


def accuracy_from(matrix: DataFrame) -> DataFrame:
    return matrix.agg(
        F.sum("n").cast("long").alias("n_test"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).cast("long").alias("n_correct"),
    ).withColumn("overall_accuracy", F.when(F.col("n_test") > 0, F.col("n_correct") / F.col("n_test")))


def kappa_from(matrix: DataFrame) -> DataFrame:
    """po, pe and Cohen's kappa, in doubles; NULL when N = 0 or pe = 1."""
    rows = matrix.groupBy(F.col("actual").alias("k")).agg(F.sum("n").alias("row_total"))
    cols = matrix.groupBy(F.col("predicted").alias("k")).agg(F.sum("n").alias("col_total"))
    diag = matrix.where(F.col("actual") == F.col("predicted")).select(F.col("actual").alias("k"), F.col("n").alias("diag"))
    per_k = rows.join(cols, "k", "full").join(diag, "k", "left").fillna(0)
    agg = per_k.agg(
        F.sum("row_total").cast("double").alias("N"),
        F.sum("diag").cast("double").alias("d"),
        F.sum(F.col("row_total").cast("double") * F.col("col_total").cast("double")).alias("rc"),
    )
    po = F.when(F.col("N") > 0, F.col("d") / F.col("N"))
    pe = F.when(F.col("N") > 0, F.col("rc") / (F.col("N") * F.col("N")))
    return agg.select(po.alias("po"), pe.alias("pe")).select(
        "po", "pe", F.when(F.col("pe") != 1.0, (F.col("po") - F.col("pe")) / (F.lit(1.0) - F.col("pe"))).alias("kappa")
    )


def overall_accuracy(spark: SparkSession, data_dir: str, version: str = C.MODEL_VERSION) -> DataFrame:
    """Share of correctly classified test rows under a saved forest."""
    return accuracy_from(confusion_matrix(spark, data_dir, version))


def cohen_kappa(spark: SparkSession, data_dir: str, version: str = C.MODEL_VERSION) -> DataFrame:
    """Cohen's kappa of the test confusion matrix of a saved forest."""
    return kappa_from(confusion_matrix(spark, data_dir, version))


def matrix_json(matrix: DataFrame) -> DataFrame:
    """One row: {"class_order": [names by id], "matrix": [[n by predicted] by actual]}."""
    rows = matrix.groupBy("actual", "actual_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("predicted", "n"))), lambda s: s["n"]).alias("row")
    )
    packed = rows.agg(F.array_sort(F.collect_list(F.struct("actual", "actual_name", "row"))).alias("r"))
    return packed.select(
        F.to_json(
            F.struct(
                F.transform("r", lambda s: s["actual_name"]).alias("class_order"),
                F.transform("r", lambda s: s["row"]).alias("matrix"),
            )
        ).alias("confusion_matrix_json")
    )


METRICS_RECORD = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("train_count", T.LongType()),
        T.StructField("test_count", T.LongType()),
        T.StructField("overall_accuracy", T.DoubleType()),
        T.StructField("kappa", T.DoubleType()),
        T.StructField("confusion_matrix_json", T.StringType()),
    ]
)


def _metrics_record(spark: SparkSession, version: str, split: DataFrame, matrix: DataFrame) -> DataFrame:
    """One metrics row assembled from one-row aggregates (each read as a scalar)."""
    counts = split.agg(
        F.count_if(F.col("split") == "train").alias("train_count"), F.count_if(F.col("split") == "test").alias("test_count")
    ).first()
    row = (
        version,
        counts["train_count"],
        counts["test_count"],
        accuracy_from(matrix).first()["overall_accuracy"],
        kappa_from(matrix).first()["kappa"],
        matrix_json(matrix).first()["confusion_matrix_json"],
    )
    return spark.createDataFrame([row], METRICS_RECORD)


def evaluate_saved_forest(
    spark: SparkSession, data_dir: str, version: str = C.MODEL_VERSION, metrics_path: str | None = None
) -> DataFrame:
    """Evaluate a saved version on the test split and append its metrics
    record (stamped with the run time) to `model_metrics`."""
    scored = _scored_samples(spark, data_dir, version).persist()
    matrix = confusion_from(scored.where(F.col("split") == "test"), land_classes(spark, data_dir))
    record = _metrics_record(spark, version, scored, matrix)
    logged = record.select(
        "model_version", F.current_timestamp().alias("trained_at"), "train_count", "test_count",
        "overall_accuracy", "kappa", "confusion_matrix_json", F.lit(None).cast("string").alias("variable_importance_json"),
    )
    storage.append_table(
        logged, metrics_path or storage.output_path(spark, "model_metrics"), MODEL_METRICS, not_null=METRICS_NOT_NULL
    )
    scored.unpersist()
    return record


# --- training ------------------------------------------------------------------


def _train(samples: DataFrame, model_path: str, num_trees: int, seed: int):
    split = split_rows(samples).persist()
    train = split.where(F.col("split") == "train")
    if train.isEmpty():
        raise ValueError("train: the training table has no train rows")
    model = RF.train_forest(train, model_path, num_trees=num_trees, seed=seed)
    return split, model


def _model_path(spark: SparkSession, version: str) -> str:
    """A folder of this run alone: a later run of the same version leaves the
    trees that an earlier one returned as they are."""
    return storage.output_path(spark, f"models/{version}-{uuid.uuid4().hex}")


def forest_train(
    spark: SparkSession, data_dir: str, num_trees: int = C.NUM_TREES, seed: int = C.SEED, version: str = C.MODEL_VERSION
) -> DataFrame:
    """Train the forest on the train split; one row per tree in the saved
    JSON node format."""
    path = _model_path(spark, version)
    split, _ = _train(build_training_samples(spark, data_dir), path, num_trees, seed)
    split.unpersist()
    return RF.export_trees(spark, path)


def forest_export(spark: SparkSession, data_dir: str, version: str = C.MODEL_VERSION) -> DataFrame:
    """Trained forest as one text row per tree under a model version."""
    trees = forest_train(spark, data_dir, version=version)
    return trees.select(F.lit(version).alias("model_version"), "tree_index", "tree_string")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each of the ten features in the trained forest."""
    split, model = _train(build_training_samples(spark, data_dir), _model_path(spark, C.MODEL_VERSION), C.NUM_TREES, C.SEED)
    split.unpersist()
    schema = T.StructType(
        [T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType()), T.StructField("rank", T.IntegerType())]
    )
    return spark.createDataFrame(RF.importances(model), schema)


def replace_version(spark: SparkSession, new_trees: DataFrame, store_path: str, version: str) -> tuple[DataFrame, int]:
    """Save `new_trees` (tree_index, tree_string) under `version` in the tree
    table at `store_path`, replacing only that version's rows. A missing
    table counts as empty. Returns the table afterwards and the trees saved."""
    rows = storage.require_not_null(
        new_trees.select(F.col("tree_index").cast("long"), F.col("tree_string"), F.lit(version).alias("model_version")),
        TREES_NOT_NULL, "rf_model_trees",
    ).persist()
    n = rows.count()
    storage.ensure_table(spark, store_path, RF_MODEL_TREES, partition_by="model_version")
    table = storage.replace_partition(rows, store_path, "model_version", RF_MODEL_TREES)
    rows.unpersist()
    return table, n


def seed_tree_store(spark: SparkSession, trees: DataFrame, path: str) -> None:
    """Start a writable tree table at `path` as a copy of the given trees. A
    table that is there stays as it is; a copy that was stopped is made anew."""
    if not storage.path_exists(spark, f"{path}/_SUCCESS"):
        trees.dropDuplicates(["model_version", "tree_index"]).write.mode("overwrite").partitionBy("model_version").parquet(path)


def forest_version_replace(
    spark: SparkSession, data_dir: str, source_version: str = "rf_v2_trial", target_version: str = "rf_v0",
    store_path: str | None = None,
) -> DataFrame:
    """Save the source version's trees under the target version in a tree
    table seeded from the given trees, keeping every other version. Without a
    `store_path` each run starts a table of its own from the input as it is now.
    Raises UnknownModelVersion when the source version has no trees."""
    path = store_path or storage.output_path(spark, f"tree_store-{uuid.uuid4().hex}")
    trees = rf_model_trees(spark, data_dir)
    source = RF.version_trees(trees, source_version)
    seed_tree_store(spark, trees, path)
    table, n = replace_version(spark, source.select("tree_index", "tree_string"), path, target_version)
    return table.select("model_version", "tree_index", "tree_string", F.lit(n).cast("long").alias("n_written"))


def train_and_evaluate(
    spark: SparkSession, data_dir: str, version: str = C.MODEL_VERSION, num_trees: int = C.NUM_TREES,
    seed: int = C.SEED, store_path: str | None = None, metrics_path: str | None = None, samples: DataFrame | None = None,
) -> DataFrame:
    """Split, train, save the trees under `version` (other versions kept),
    score the test rows with the saved trees, and append one metrics record.
    `samples` (a saved training table) is built when not given."""
    path = _model_path(spark, version)
    split, model = _train(samples if samples is not None else build_training_samples(spark, data_dir), path, num_trees, seed)
    counts = split.agg(F.count_if(F.col("split") == "train").alias("tr"), F.count_if(F.col("split") == "test").alias("te")).first()
    log.info("train_and_evaluate: %s train rows, %s test rows", counts["tr"], counts["te"])
    trees = RF.export_trees(spark, path).persist()
    store = store_path or storage.output_path(spark, "rf_model_trees")
    seed_tree_store(spark, rf_model_trees(spark, data_dir), store)
    replace_version(spark, trees.select("tree_index", "tree_string"), store, version)
    score = RF.scorer(RF.pack_forest([r["tree_string"] for r in trees.orderBy("tree_index").collect()]))
    # Scored once: the matrix, accuracy, kappa and JSON all read it.
    scored = RF.classify(split, score, out="classification").persist()
    matrix = confusion_from(scored.where(F.col("split") == "test"), land_classes(spark, data_dir)).persist()
    imp = {f: v for f, v, _ in RF.importances(model)}
    record = _metrics_record(spark, version, split, matrix).select(
        "model_version", F.current_timestamp().alias("trained_at"), "train_count", "test_count",
        "overall_accuracy", "kappa", "confusion_matrix_json",
        F.to_json(F.create_map(*[x for f, v in imp.items() for x in (F.lit(f), F.lit(v))])).alias("variable_importance_json"),
    )
    rows = record.collect()
    result = spark.createDataFrame(rows, MODEL_METRICS)
    storage.append_table(
        result, metrics_path or storage.output_path(spark, "model_metrics"), MODEL_METRICS, not_null=METRICS_NOT_NULL
    )
    for df in (matrix, scored, trees, split):
        df.unpersist()
    return result


def spatial_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 5, num_trees: int = C.NUM_TREES, seed: int = C.SEED, aoi: Box = C.DEFAULT_AOI
) -> DataFrame:
    """Accuracy and kappa of the forest on ground that it has not seen: whole
    pixel cells are dealt to folds by a hash, and each fold is classified by a
    forest trained on the others. Both are NULL if the others have no rows."""
    storage.checkpoint_dir(spark)
    cells = build_points_to_cells(spark, data_dir, build_label_points(spark, data_dir, aoi), aoi).checkpoint()
    raster = build_feature_raster(spark, data_dir, aoi, cells=cells).select("px", "py", *C.FEATURES)
    samples = cells.select("point_id", "class_id", "px", "py").join(raster, ["px", "py"]).where(R.feature_complete())
    u = unit_fraction(F.concat_ws("_", "px", "py"), f"_{C.SEED}_fold")
    dealt = samples.withColumn("fold", (F.floor(u * folds) + 1).cast("int")).checkpoint()
    classes = land_classes(spark, data_dir)
    counts = dict(dealt.groupBy("fold").count().collect())
    rows = []
    for fold, n_test in sorted(counts.items()):
        n_train, accuracy, kappa = sum(counts.values()) - n_test, None, None
        if n_train:
            path = _model_path(spark, f"fold-{fold}")
            RF.train_forest(dealt.where(F.col("fold") != fold), path, num_trees=num_trees, seed=seed)
            trees = RF.export_trees(spark, path).orderBy("tree_index").collect()
            scored = RF.classify(dealt.where(F.col("fold") == fold), RF.scorer(RF.pack_forest([t["tree_string"] for t in trees])), out="classification")
            matrix = confusion_from(scored, classes).checkpoint()
            accuracy, kappa = accuracy_from(matrix).first()["overall_accuracy"], kappa_from(matrix).first()["kappa"]
        rows.append((fold, n_train, n_test, accuracy, kappa))
    return spark.createDataFrame(rows, "fold int, n_train bigint, n_test bigint, overall_accuracy double, kappa double")


def sampling_loss_report(spark: SparkSession, data_dir: str, aoi: Box = C.DEFAULT_AOI) -> DataFrame:
    """Label points kept at each stage from sampling to the split."""
    points = build_label_points(spark, data_dir, aoi).persist()
    cells = build_points_to_cells(spark, data_dir, points, aoi)
    raster = build_feature_raster(spark, data_dir, aoi).persist()
    sampled = cells.join(raster.select("px", "py", *C.FEATURES), ["px", "py"], "inner").persist()
    complete = sampled.where(R.feature_complete())
    split = split_rows(complete)
    counts = split.agg(F.count_if(F.col("split") == "train").alias("tr"), F.count_if(F.col("split") == "test").alias("te")).first()
    row = (
        points.count(),
        cells.where("in_aoi").count(),
        sampled.count(),
        complete.count(),
        counts["tr"],
        counts["te"],
    )
    schema = "n_points bigint, n_in_aoi bigint, n_sampled bigint, n_complete bigint, n_train bigint, n_test bigint"
    result = spark.createDataFrame([row], schema)
    for df in (sampled, raster, points):
        df.unpersist()
    return result



# --- reference SQL (DuckDB dialect) over the input tables as views -------------

FOREST_LOAD_SQL = """SELECT tree_index, (row_number() OVER (ORDER BY tree_index) - 1)::INTEGER AS position, tree_string
FROM (SELECT DISTINCT * FROM rf_model_trees WHERE model_version = 'rf_v1')"""
