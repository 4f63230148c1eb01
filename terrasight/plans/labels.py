"""Label-point jobs over `map_features` and the class scheme."""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrasight import config as C
from terrasight.config import Box
from terrasight.operators import geometry as G
from terrasight.operators import labels as L
from terrasight.sources import storage
from terrasight.sources.tables import land_classes, map_features, scenes

log = logging.getLogger("terrasight")

LABEL_COLUMNS = ("point_id", "lon", "lat", "class_id", "class_name")


def geometry_ingest(
    spark: SparkSession, data_dir: str, table_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Parse every feature geometry: kind, part/ring/vertex counts and bounding
    box. Text that is not well-formed WKT of a supported kind goes to a
    quarantine table with the raw text; the parsed table is written with its
    bounding-box columns so later spatial filters can prune on them."""
    raw = G.materialize(map_features(spark, data_dir), {"kind": G.wkt_kind(F.col("geometry"))})
    storage.overwrite_table(
        raw.where(F.col("kind").isNull()).select(
            L.feature_id().alias("feature_id"), "feature_type", F.col("geometry").alias("raw_geometry")
        ),
        quarantine_path or storage.output_path(spark, "geometry_quarantine"),
    )
    parsed = G.materialize(raw.where(F.col("kind").isNotNull()), {"_parts": G.parse_parts(F.col("geometry"), F.col("kind"))})
    cnt = G.counts(F.col("_parts"), F.col("kind"))
    bb = G.bbox(F.col("_parts"))
    table = parsed.select(
        L.feature_id().alias("feature_id"),
        "feature_type",
        "kind",
        *[v.alias(k) for k, v in cnt.items()],
        *[v.alias(k) for k, v in bb.items()],
        "geometry",
    )
    written = storage.overwrite_table(table, table_path or storage.output_path(spark, "geometries"))
    return written.drop("geometry")


def polygon_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-weighted planar centroid and area of every polygon feature."""
    polys = G.with_centroid(L.polygon_features(map_features(spark, data_dir)))
    return polys.select(L.feature_id().alias("feature_id"), "lon", "lat", "area")


def tag_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four class tag values of every feature, NULL when absent."""
    tagged = L.with_tags(map_features(spark, data_dir))
    return tagged.select(
        L.feature_id().alias("feature_id"), "feature_type", *L.TAG_COLUMNS, F.size("all_tags").alias("n_tags")
    )


def feature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every distinct polygon-type feature everywhere, counted per class."""
    features = map_features(spark, data_dir).where(F.col("feature_type") == F.lit(C.POLYGON_FEATURE_TYPE))
    classified = L.with_tags(features.distinct()).select(
        L.class_rule().alias("class_id"), L.feature_id().alias("feature_id")
    )
    counts = classified.groupBy("class_id").agg(
        F.count(F.lit(1)).alias("n_features"), F.count_distinct("feature_id").alias("n_distinct_ids")
    )
    names = F.broadcast(land_classes(spark, data_dir).select("class_id", "class_name"))
    return counts.join(names, "class_id", "left").select("class_id", "class_name", "n_features", "n_distinct_ids")


def _candidates(spark: SparkSession, data_dir: str, aoi: Box) -> DataFrame:
    return L.aoi_candidates(map_features(spark, data_dir), aoi)


def aoi_candidates(spark: SparkSession, data_dir: str, aoi: Box = C.DEFAULT_AOI) -> DataFrame:
    """Polygon features meeting the AOI, with class tags and land-cover class."""
    return _candidates(spark, data_dir, aoi).select("feature_id", *L.TAG_COLUMNS, "class_id", "geometry")


def candidate_class_counts(spark: SparkSession, data_dir: str, aoi: Box = C.DEFAULT_AOI) -> DataFrame:
    """Candidates per class inside the AOI, with each class's share of the
    classified candidates."""
    counts = _candidates(spark, data_dir, aoi).groupBy("class_id").agg(F.count(F.lit(1)).alias("n_candidates"))
    # One row per class: a global window over a handful of rows.
    total = F.sum(F.when(F.col("class_id").isNotNull(), F.col("n_candidates"))).over(Window.partitionBy())
    names = F.broadcast(land_classes(spark, data_dir).select("class_id", "class_name"))
    return counts.join(names, "class_id", "left").select(
        "class_id",
        "class_name",
        "n_candidates",
        F.when(F.col("class_id").isNotNull(), F.col("n_candidates") / total).alias("share"),
    )


def stratified_sample(
    spark: SparkSession, data_dir: str, n: int = C.QUOTA_PER_CLASS, salt: str = C.SAMPLE_SALT, aoi: Box = C.DEFAULT_AOI
) -> DataFrame:
    """First n candidates per class in seeded FarmHash order, with their rank."""
    return L.stratified_sample(_candidates(spark, data_dir, aoi), n, salt).select("feature_id", "class_id", "rank")


def build_label_points(
    spark: SparkSession, data_dir: str, aoi: Box = C.DEFAULT_AOI, n: int = C.QUOTA_PER_CLASS, salt: str = C.SAMPLE_SALT
) -> DataFrame:
    """Label points (lazy, nothing written): the stratified sample of the AOI's
    classified candidates at their centroids."""
    sample = L.stratified_sample(_candidates(spark, data_dir, aoi), n, salt)
    return L.label_points(sample, land_classes(spark, data_dir))


def label_points(
    spark: SparkSession, data_dir: str, aoi: Box = C.DEFAULT_AOI, n: int = C.QUOTA_PER_CLASS,
    salt: str = C.SAMPLE_SALT, table_path: str | None = None,
) -> DataFrame:
    """Build the label points and replace the label table `sample_points`
    (created when absent) with them; logs points per class against the quota."""
    points = build_label_points(spark, data_dir, aoi, n, salt)
    written = storage.overwrite_table(points, table_path or storage.output_path(spark, "sample_points"))
    for row in L.quota_report(written, land_classes(spark, data_dir), n).collect():
        log.info(
            "label_points: %s n=%s expected=%s%s",
            row["class_name"], row["n"], row["expected"], " FLAGGED" if row["flagged"] else "",
        )
    return written


def class_quota_report(
    spark: SparkSession, data_dir: str, n: int = C.QUOTA_PER_CLASS, aoi: Box = C.DEFAULT_AOI
) -> DataFrame:
    """Label points per class against the quota, with flags and a total row."""
    return L.quota_report(build_label_points(spark, data_dir, aoi, n), land_classes(spark, data_dir), n)


def label_point_markers(spark: SparkSession, data_dir: str, aoi: Box = C.DEFAULT_AOI) -> DataFrame:
    """Map layer records of the label points, one layer per class with points."""
    points = build_label_points(spark, data_dir, aoi)
    classes = F.broadcast(land_classes(spark, data_dir).select("class_id", "label_th", "color"))
    return points.join(classes, "class_id", "left").select(
        F.concat(F.lit("Samples: "), F.col("class_name")).alias("layer"),
        "point_id",
        "class_id",
        "lon",
        "lat",
        "color",
        F.lit(C.SAMPLE_RADIUS).alias("radius"),
        F.concat(
            F.col("label_th"), F.lit(" ("), F.col("class_name"), F.lit(") point_id="), F.col("point_id").cast("string")
        ).alias("tooltip"),
    )


def tile_boxes(scene_table: DataFrame) -> DataFrame:
    """Per tile, the box spanning all its scenes' footprints."""
    return scene_table.groupBy("tile_id").agg(
        F.min("west").alias("west"), F.min("south").alias("south"),
        F.max("east").alias("east"), F.max("north").alias("north"),
    )


def label_points_per_tile(
    spark: SparkSession, data_dir: str, n: int = C.QUOTA_PER_CLASS, salt: str = C.SAMPLE_SALT, grid_deg: float = 1.0
) -> DataFrame:
    """Label points for every imagery tile at once, each tile's scene
    footprints spanning its own AOI.

    Features and tile boxes are matched by a spatial equi-join: both are
    assigned to the `grid_deg` grid cells their boxes cover, joined on the
    cell, and a pair is kept only in the cell holding the south-west corner
    of the two boxes' overlap, so it is tested once without a distinct.
    """
    boxes = tile_boxes(scenes(spark, data_dir))
    features = map_features(spark, data_dir)
    source_cols = features.columns
    polys = L.polygon_features(features)

    def cells(df: DataFrame, w: str, s: str, e: str, n_: str) -> DataFrame:
        gx = F.explode(F.sequence(F.floor(F.col(w) / grid_deg), F.floor(F.col(e) / grid_deg)))
        gy = F.explode(F.sequence(F.floor(F.col(s) / grid_deg), F.floor(F.col(n_) / grid_deg)))
        return df.withColumn("_gx", gx).withColumn("_gy", gy)

    tiles = cells(boxes, "west", "south", "east", "north")
    feats = cells(polys, "_min_lon", "_min_lat", "_max_lon", "_max_lat")
    pairs = feats.join(tiles, ["_gx", "_gy"], "inner")
    ref_x = F.floor(F.greatest(F.col("_min_lon"), F.col("west")) / grid_deg)
    ref_y = F.floor(F.greatest(F.col("_min_lat"), F.col("south")) / grid_deg)
    box = {"west": F.col("west"), "south": F.col("south"), "east": F.col("east"), "north": F.col("north")}
    hits = (
        pairs.where((F.col("_gx") == ref_x) & (F.col("_gy") == ref_y))
        .where(G.bbox_overlaps({k: F.col(f"_{k}") for k in ("min_lon", "min_lat", "max_lon", "max_lat")}, box))
        .where(
            G.bbox_within({k: F.col(f"_{k}") for k in ("min_lon", "min_lat", "max_lon", "max_lat")}, box)
            | G.polygon_meets_box(F.col("_parts"), box)
        )
        .dropDuplicates(["tile_id", *source_cols])
    )
    candidates = L.with_tags(hits).select(
        "tile_id", L.feature_id().alias("feature_id"), L.class_rule().alias("class_id"), "geometry", "_parts"
    )
    sample = L.stratified_sample(candidates, n, salt, group_keys=("tile_id", "class_id"))
    return L.label_points(sample, land_classes(spark, data_dir), extra_keys=("tile_id",))


# --- reference SQL (DuckDB dialect) over the input tables as views -------------


def _tag_sql(key: str) -> str:
    return f"(SELECT u.value FROM unnest(all_tags) AS t(u) WHERE u.key = '{key}' LIMIT 1)"


TAG_PIVOT_SQL = f"""SELECT coalesce(osm_id, osm_way_id) AS feature_id, feature_type,
  {_tag_sql("natural")} AS natural_tag, {_tag_sql("waterway")} AS waterway_tag,
  {_tag_sql("landuse")} AS landuse_tag, {_tag_sql("building")} AS building_tag,
  len(all_tags)::INTEGER AS n_tags
FROM map_features"""

FEATURE_CLASSES_SQL = f"""WITH f AS (
  SELECT DISTINCT * FROM map_features WHERE feature_type = 'multipolygons'),
tagged AS (
  SELECT coalesce(osm_id, osm_way_id) AS feature_id, {_tag_sql("natural")} AS n,
         {_tag_sql("waterway")} AS w, {_tag_sql("landuse")} AS l, {_tag_sql("building")} AS b FROM f),
classified AS (
  SELECT feature_id, CASE
    WHEN n = 'water' OR w IS NOT NULL OR l = 'reservoir' THEN 1
    WHEN b IS NOT NULL OR l IN ('residential', 'commercial', 'industrial') THEN 2
    WHEN l IN ('farmland', 'meadow', 'orchard', 'vineyard') THEN 3
    WHEN l = 'forest' OR n = 'wood' THEN 4 END AS class_id FROM tagged)
SELECT c.class_id, k.class_name, count(*)::BIGINT AS n_features, count(DISTINCT c.feature_id)::BIGINT AS n_distinct_ids
FROM classified c LEFT JOIN land_classes k ON k.class_id = c.class_id GROUP BY c.class_id, k.class_name"""


def _wkt_sql_patterns() -> str:
    # this dialect's matcher never goes back, and has no possessive repeats
    plain = {k: re.sub(r"([+*?])\+", r"\1", p) for k, p in G.WKT_PATTERNS.items()}
    return " OR ".join(
        f"(upper(regexp_extract(geometry, '^\\s*([A-Za-z]+)', 1)) = '{k}' AND regexp_matches(geometry, '{p}'))"
        for k, p in plain.items()
    )


GEOMETRY_INGEST_SQL = f"""WITH g AS (
  SELECT coalesce(osm_id, osm_way_id) AS feature_id, feature_type,
    upper(regexp_extract(geometry, '^\\s*([A-Za-z]+)', 1)) AS kind,
    list_transform(regexp_extract_all(geometry, '[-+]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][-+]?\\d+)?'), lambda v: v::DOUBLE) AS nums,
    regexp_replace(geometry, '\\s+', '', 'g') AS tight
  FROM map_features WHERE {_wkt_sql_patterns()})
SELECT feature_id, feature_type, kind,
  (CASE WHEN kind IN ('MULTIPOLYGON') THEN len(string_split(tight, ')),((')) 
        WHEN kind = 'MULTILINESTRING' THEN len(string_split(tight, '),(')) ELSE 1 END)::INTEGER AS n_parts,
  (CASE WHEN kind IN ('POLYGON', 'MULTIPOLYGON') THEN len(regexp_extract_all(tight, '\\),\\(')) + 1 ELSE 0 END)::INTEGER AS n_rings,
  (len(nums) / 2)::INTEGER AS n_vertices,
  list_min(list_slice(nums, 1, len(nums), 2)) AS min_lon, list_min(list_slice(nums, 2, len(nums), 2)) AS min_lat,
  list_max(list_slice(nums, 1, len(nums), 2)) AS max_lon, list_max(list_slice(nums, 2, len(nums), 2)) AS max_lat
FROM g"""
