"""Land-cover label points from tagged map polygons.

Steps: pivot the class tags out of each feature's key/value list, classify by
ordered tag rules, keep polygons meeting the area of interest (bounding box
first, exact test second), draw a repeatable stratified sample per class by a
seeded FarmHash key, and place each sampled polygon at its centroid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasight import config as C
from terrasight.config import Box
from terrasight.functions.hashing import fingerprint64
from terrasight.operators import geometry as G
from terrasight.operators.ranking import top_n_per_group
from terrasight.operators.regions import Region, meets

TAG_COLUMNS = tuple(f"{k}_tag" for k in C.TAG_KEYS)


def feature_id() -> Column:
    """Node/relation id, else way id."""
    return F.coalesce(F.col("osm_id"), F.col("osm_way_id"))


def tag_value(tags: Column, key: str) -> Column:
    """Value of the tag whose key equals `key` exactly, NULL when absent."""
    return F.get(F.filter(tags, lambda t: t["key"] == F.lit(key)), 0)["value"]


def with_tags(df: DataFrame) -> DataFrame:
    return df.select("*", *[tag_value(F.col("all_tags"), k).alias(f"{k}_tag") for k in C.TAG_KEYS])


def class_rule(rules=C.CLASS_RULES) -> Column:
    """Land-cover class id from the pivoted tag columns: the first rule with a
    matching alternative wins; values compare exactly; NULL when none match."""
    expr = None
    for class_id, alternatives in rules:
        test = None
        for key, values in alternatives:
            tag = F.col(f"{key}_tag")
            alt = tag.isNotNull() if values is None else tag.isin(*values)
            alt = F.coalesce(alt, F.lit(False))
            test = alt if test is None else test | alt
        expr = F.when(test, F.lit(class_id)) if expr is None else expr.when(test, F.lit(class_id))
    return expr.otherwise(F.lit(None)).cast("int")


def polygon_features(features: DataFrame) -> DataFrame:
    """Rows of feature type 'multipolygons' whose geometry is a well-formed
    POLYGON or MULTIPOLYGON, with parsed parts and bounding box."""
    kind = G.wkt_kind(F.col("geometry"))
    polys = G.materialize(features.where(F.col("feature_type") == F.lit(C.POLYGON_FEATURE_TYPE)), {"_kind": kind})
    polys = polys.where(F.col("_kind").isin(*G.POLYGON_KINDS))
    polys = G.materialize(polys, {"_parts": G.parse_parts(F.col("geometry"), F.col("_kind"))})
    bb = G.bbox(F.col("_parts"))
    return G.materialize(polys, {f"_{k}": v for k, v in bb.items()})


def _bb_cols() -> dict[str, Column]:
    return {k: F.col(f"_{k}") for k in ("min_lon", "min_lat", "max_lon", "max_lat")}


def aoi_candidates(features: DataFrame, aoi: Box = C.DEFAULT_AOI) -> DataFrame:
    """Distinct polygon features meeting the AOI (a box or a `Region`), with tags,
    class and the parsed geometry (kept in `_parts` for the centroid step)."""
    source_cols = features.columns
    near = polygon_features(features).where(G.bbox_overlaps(_bb_cols(), aoi))
    if isinstance(aoi, Region):
        hits = near.where(meets(aoi, F.col("_parts")))
    else:
        # A bounding box wholly inside the AOI needs no exact test, so the
        # interpreted edge test runs only on polygons crossing its edge.
        hits = near.where(G.bbox_within(_bb_cols(), aoi) | G.polygon_meets_box(F.col("_parts"), aoi))
    # Identical repeated rows count once; de-duplicate only the (few) hits.
    tagged = with_tags(hits.dropDuplicates(source_cols))
    return tagged.select(
        feature_id().alias("feature_id"), *TAG_COLUMNS, class_rule().alias("class_id"), "geometry", "_parts"
    )


def sample_key(fid: Column, salt: str) -> Column:
    return fingerprint64(F.concat(fid.cast("string"), F.lit(salt)))


def stratified_sample(
    candidates: DataFrame, n: int, salt: str, group_keys: Sequence[str] = ("class_id",)
) -> DataFrame:
    """First n classified candidates per group in seeded-hash order (shared
    feature ids ordered by geometry text); adds `rank`. A group with fewer
    candidates keeps all of them."""
    # The parsed geometry is dropped before the shuffle (the text travels for
    # the tie-break anyway) and parsed again only for the sampled rows.
    keyed = (
        candidates.drop("_parts").where(F.col("class_id").isNotNull()).withColumn("_key", sample_key(F.col("feature_id"), salt))
    )
    order = [F.col("_key").asc(), F.col("geometry").asc()]
    ranked = top_n_per_group(keyed, list(group_keys), order, n, rank_col="rank")
    return ranked.drop("_key").withColumn("rank", F.col("rank").cast("int"))


def label_points(sample: DataFrame, classes: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Sampled candidates placed at the centroid of their whole geometry, with
    class names from the (small, fixed) class scheme."""
    sample = G.materialize(sample, {"_kind": G.wkt_kind(F.col("geometry"))})
    sample = G.materialize(sample, {"_parts": G.parse_parts(F.col("geometry"), F.col("_kind"))})
    points = G.with_centroid(sample).select(*extra_keys, F.col("feature_id").alias("point_id"), "lon", "lat", "class_id")
    names = F.broadcast(classes.select("class_id", "class_name"))
    return points.join(names, "class_id", "left").select(*extra_keys, "point_id", "lon", "lat", "class_id", "class_name")


def quota_report(points: DataFrame, classes: DataFrame, quota: int) -> DataFrame:
    """Points per class of the scheme against the quota (missing classes count
    0 and are flagged), plus a total row with class_id NULL."""
    counts = points.groupBy("class_id").agg(F.count(F.lit(1)).alias("n"))
    per_class = (
        classes.select("class_id", "class_name")
        .join(counts, "class_id", "left")
        .select(
            "class_id", "class_name",
            F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"),
            F.lit(quota).cast("long").alias("expected"),
        )
        .withColumn("flagged", F.col("n") != F.col("expected"))
    )
    total = per_class.agg(
        F.lit(None).cast("int").alias("class_id"),
        F.lit("total").alias("class_name"),
        F.sum("n").cast("long").alias("n"),
        F.sum("expected").cast("long").alias("expected"),
        F.bool_or("flagged").alias("flagged"),
    )
    return per_class.unionByName(total)
