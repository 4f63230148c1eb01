"""Random-forest land-cover classifier: training with MLlib, tree export in a
portable JSON node format, reloading, and scoring by majority vote.

A saved tree is a JSON list of nodes: split nodes
`{"id", "feature", "threshold", "left", "right"}` and leaves `{"id", "class"}`,
node 0 the root; a sample goes left when its feature value is <= threshold.

Scoring: the trees of one version are a small, fixed-size model (a few
thousand nodes), so they are read once on the driver, packed into numpy node
arrays and shipped with the task closure, like any MLlib model broadcast. Rows
are scored in Arrow batches by a pandas UDF that walks all rows of a batch
down each tree at once; there is no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from terrasight import config as C
from terrasight.sources import storage

NODE_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("id", T.IntegerType()),
            T.StructField("feature", T.StringType()),
            T.StructField("threshold", T.DoubleType()),
            T.StructField("left", T.IntegerType()),
            T.StructField("right", T.IntegerType()),
            T.StructField("class", T.IntegerType()),
        ]
    )
)

# Training rows of one partition; few rows still use several cores.
ROWS_PER_PARTITION, MIN_PARTITIONS = 100_000, 8
# Split candidates per feature. Label sets are small (classes x quota), so
# every distinct value can be a threshold; trees then grow until their leaves
# are pure wherever the features separate the classes.
MAX_BINS = 4096

VOTE_TYPE = T.StructType([T.StructField("classification", T.IntegerType()), T.StructField("votes", T.IntegerType())])


class UnknownModelVersion(ValueError):
    """No saved tree has the requested model version."""


def version_trees(trees: DataFrame, version: str) -> DataFrame:
    """Trees of one version in index order, with `position` (0-based rank of
    tree_index). Raises UnknownModelVersion when the version has no rows."""
    rows = trees.where(F.col("model_version") == F.lit(version)).dropDuplicates(["model_version", "tree_index"])
    if rows.isEmpty():
        raise UnknownModelVersion(f"unknown model version {version!r}: no saved trees")
    # A version holds one row per tree (tens to hundreds): a single-partition
    # window over it is cheap.
    pos = F.row_number().over(Window.orderBy("tree_index")) - 1
    return rows.select("tree_index", pos.cast("int").alias("position"), "tree_string")


@dataclass(frozen=True)
class PackedForest:
    """Node arrays of every tree, concatenated; tree t's nodes start at roots[t]."""

    feature: np.ndarray  # int16, -1 for leaves
    threshold: np.ndarray  # float64
    left: np.ndarray  # int32, global node index
    right: np.ndarray  # int32
    leaf_class: np.ndarray  # int32
    roots: np.ndarray  # int32
    classes: np.ndarray  # sorted class ids
    depth: int


def pack_forest(tree_strings: Sequence[str], features: Sequence[str] = C.FEATURES) -> PackedForest:
    """Pack JSON node lists into flat arrays for vectorised scoring."""
    index = {f: i for i, f in enumerate(features)}
    feat, thr, left, right, cls, roots = [], [], [], [], [], []
    depth = 0
    for text in tree_strings:
        nodes = json.loads(text)
        base = len(feat)
        pos = {int(n["id"]): base + k for k, n in enumerate(nodes)}
        roots.append(pos[0])
        for n in nodes:
            if "class" in n:
                feat.append(-1)
                thr.append(0.0)
                left.append(-1)
                right.append(-1)
                cls.append(int(n["class"]))
            else:
                feat.append(index[n["feature"]])
                thr.append(float(n["threshold"]))
                left.append(pos[int(n["left"])])
                right.append(pos[int(n["right"])])
                cls.append(-1)
        depth = max(depth, len(nodes))
    leaf_classes = sorted({c for c in cls if c >= 0})
    return PackedForest(
        feature=np.asarray(feat, dtype=np.int16),
        threshold=np.asarray(thr, dtype=np.float64),
        left=np.asarray(left, dtype=np.int32),
        right=np.asarray(right, dtype=np.int32),
        leaf_class=np.asarray(cls, dtype=np.int32),
        roots=np.asarray(roots, dtype=np.int32),
        classes=np.asarray(leaf_classes, dtype=np.int32),
        depth=depth,
    )


def vote(forest: PackedForest, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Majority vote of all trees for the rows of `x` (n x features): the class
    with most votes, ties to the smallest class id, and its vote count."""
    n = x.shape[0]
    rows = np.arange(n)
    counts = np.zeros((n, len(forest.classes)), dtype=np.int32)
    class_pos = {int(c): i for i, c in enumerate(forest.classes)}
    lookup = np.full(int(forest.classes.max()) + 1 if len(forest.classes) else 1, -1, dtype=np.int32)
    for c, i in class_pos.items():
        lookup[c] = i
    for root in forest.roots:
        node = np.full(n, root, dtype=np.int32)
        for _ in range(forest.depth):
            f = forest.feature[node]
            active = f >= 0
            if not active.any():
                break
            value = x[rows, np.where(active, f, 0)]
            go_left = value <= forest.threshold[node]
            node = np.where(active, np.where(go_left, forest.left[node], forest.right[node]), node)
        np.add.at(counts, (rows, lookup[forest.leaf_class[node]]), 1)
    best = counts.argmax(axis=1)
    return forest.classes[best], counts[rows, best]


def scorer(forest: PackedForest, features: Sequence[str] = C.FEATURES):
    """A Column function: (feature columns...) -> struct(classification, votes),
    NULL for rows with any NULL or NaN feature."""

    @pandas_udf(VOTE_TYPE)
    def score(*cols: pd.Series) -> pd.DataFrame:
        x = np.column_stack([c.to_numpy(dtype=np.float64, na_value=np.nan) for c in cols])
        valid = ~np.isnan(x).any(axis=1)
        cls = pd.array([None] * len(x), dtype="Int32")
        votes = pd.array([None] * len(x), dtype="Int32")
        if valid.any():
            c, v = vote(forest, x[valid])
            cls[valid] = c
            votes[valid] = v
        return pd.DataFrame({"classification": cls, "votes": votes})

    def apply(df_cols: Sequence[Column] | None = None) -> Column:
        cols = df_cols if df_cols is not None else [F.col(f) for f in features]
        return score(*cols)

    return apply


def load_scorer(trees: DataFrame, version: str):
    """Scorer for one saved version (raises UnknownModelVersion)."""
    rows = version_trees(trees, version).orderBy("tree_index").select("tree_string").collect()
    return scorer(pack_forest([r["tree_string"] for r in rows]))


def classify(df: DataFrame, score, out: str = "class_id", with_votes: bool = False) -> DataFrame:
    """Add the majority-vote class (and optionally its vote count)."""
    v = score()
    scored = df.withColumn("_vote", v)
    cols = [F.col("_vote.classification").alias(out)]
    if with_votes:
        cols.append(F.col("_vote.votes").alias("votes"))
    return scored.select(*[c for c in df.columns], *cols)


# --- training and export (MLlib) ---------------------------------------------


def train_forest(
    train: DataFrame, model_path: str, num_trees: int = C.NUM_TREES, seed: int = C.SEED, max_depth: int = 30, max_bins: int = MAX_BINS
):
    """Fit an MLlib random forest on class_id from the ten features and save it at
    `model_path`. Rows are hash-partitioned by point and sorted first, so the
    per-partition bootstrap (seeded by partition index) does not depend on how the
    input happened to be partitioned. A feature with more than `max_bins` distinct
    values is split at sampled thresholds only, and leaves may then hold several
    classes. The model classifies by majority vote, as its exported trees do."""
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    partitions = max(MIN_PARTITIONS, -(-train.count() // ROWS_PER_PARTITION))
    ordered = train.repartition(partitions, "point_id").sortWithinPartitions("point_id", "class_id", *C.FEATURES)
    assembled = (
        VectorAssembler(inputCols=list(C.FEATURES), outputCol="features")
        .transform(ordered)
        .withColumn("label", F.col("class_id").cast("double"))
    )
    # Deep trees: keep each row's node ids cached between levels, checkpointed
    # to the shared checkpoint folder so the lineage stays short.
    storage.checkpoint_dir(train.sparkSession)
    rf = RandomForestClassifier(
        numTrees=num_trees, seed=seed, maxDepth=max_depth, maxBins=max_bins, minInstancesPerNode=1, minInfoGain=0.0,
        cacheNodeIds=True, checkpointInterval=10, maxMemoryInMB=512,
        featuresCol="features", labelCol="label",
    )
    return save_voting(rf.fit(assembled), model_path)


def save_voting(model, path: str):
    """Save `model` at `path` with one whole vote for each tree, and return it so.

    MLlib adds up the class shares of the leaves that a row reaches. Leaves of
    several classes, as of equal features with different labels, then count in
    part, which a saved tree with one class for each leaf can't repeat. So each
    leaf gives all of its share to the class that it predicts."""
    from pyspark.ml.classification import RandomForestClassificationModel

    model.write().overwrite().save(path)
    spark = SparkSession.active()
    # read in full before its files are replaced
    nodes = spark.read.parquet(f"{path}/data").checkpoint()
    node = F.col("nodeData")
    whole = F.transform(node["impurityStats"], lambda _, i: (i == node["prediction"]).cast("double"))
    leaves = node.withField("impurityStats", F.when(node["leftChild"] < 0, whole).otherwise(node["impurityStats"]))
    nodes.withColumn("nodeData", leaves).write.mode("overwrite").parquet(f"{path}/data")
    return RandomForestClassificationModel.load(path)


def export_trees(spark: SparkSession, model_path: str, features: Sequence[str] = C.FEATURES) -> DataFrame:
    """One row per tree (tree_index, n_nodes, tree_string) of the forest saved at
    `model_path`, read from its node table (treeID, nodeData)."""
    nodes = spark.read.parquet(f"{model_path}/data")
    names = F.array(*[F.lit(f) for f in features])
    nd = F.col("nodeData")
    is_split = nd["leftChild"] >= 0
    node = F.struct(
        nd["id"].alias("id"),
        F.when(is_split, F.element_at(names, nd["split"]["featureIndex"] + 1)).alias("feature"),
        F.when(is_split, nd["split"]["leftCategoriesOrThreshold"][0]).alias("threshold"),
        F.when(is_split, nd["leftChild"]).alias("left"),
        F.when(is_split, nd["rightChild"]).alias("right"),
        F.when(~is_split, nd["prediction"].cast("int")).alias("class"),
    )
    per_tree = nodes.groupBy("treeID").agg(F.array_sort(F.collect_list(node)).alias("nodes"))
    return per_tree.select(
        F.col("treeID").cast("long").alias("tree_index"),
        F.size("nodes").cast("long").alias("n_nodes"),
        F.to_json("nodes").alias("tree_string"),
    )


def importances(model, features: Sequence[str] = C.FEATURES) -> list[tuple[str, float, int]]:
    """(feature, importance, rank) with rank 1 the highest; ties by feature order."""
    values = [float(v) for v in model.featureImportances.toArray()]
    order = sorted(range(len(features)), key=lambda i: (-values[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return [(features[i], values[i], rank[i]) for i in range(len(features))]
