"""Jobs that join map polygons with stations or with the imagery below them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasight import config as C
from terrasight.config import Box
from terrasight.operators import geometry as G
from terrasight.operators import labels as L
from terrasight.operators.coverage import cell_coverage
from terrasight.operators.nearest import nearest
from terrasight.operators.overlap import overlapping
from terrasight.operators.regions import region_from_wkt
from terrasight.operators.spread import spread
from terrasight.plans.air_quality import station_status
from terrasight.plans.landuse import build_land_use_map, cell_area_km2, classify_raster
from terrasight.plans.raster import build_feature_raster, cell_size, cell_sizes
from terrasight.sources import storage
from terrasight.sources.tables import land_classes, map_features

URBAN = 2
#: Parsing so many polygons takes a few seconds.
POLYGONS_A_TASK = 5_000

# A made-up district north of Bangkok with a hole in it.
DISTRICT = (
    "POLYGON((100.45 14.3107, 100.5313 14.25, 100.65 14.2911, 100.6109 14.45, 100.4907 14.4303, 100.45 14.3107), "
    "(100.5407 14.3307, 100.5407 14.3713, 100.5813 14.3713, 100.5813 14.3307, 100.5407 14.3307))"
)


def urban_air_exposure(spark: SparkSession, data_dir: str, country: str = C.DEFAULT_COUNTRY) -> DataFrame:
    """Every built-up polygon with the PM2.5 rating of the nearest rated station
    and its distance. Without a station these are NULL."""
    storage.checkpoint_dir(spark)
    built = L.with_tags(map_features(spark, data_dir).distinct()).where(L.class_rule() == URBAN)
    places = G.with_centroid(L.polygon_features(built)).select(L.feature_id().alias("feature_id"), "lon", "lat").checkpoint()
    rated = station_status(spark, data_dir, country).where(F.col("pm25").isNotNull() & ~F.isnan("pm25"))
    stations = rated.select(F.col("longitude").alias("lon"), F.col("latitude").alias("lat"), "location", "city", "pm25", "label")
    found = nearest(places, stations.where(~F.isnan("lon") & ~F.isnan("lat")), ["location", "city"])
    return places.join(found, ["lon", "lat"], "left").select(
        "feature_id", "lon", "lat", "site.location", "site.city", "site.pm25", "site.label", "distance_km"
    )


def _numbered(polygons: DataFrame) -> DataFrame:
    """`polygons` (geometry and others) saved with a number for each row, and parsed."""
    storage.checkpoint_dir(polygons.sparkSession)
    rows = polygons.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    kinds = G.materialize(rows, {"_kind": G.wkt_kind(F.col("geometry"))})
    return G.materialize(kinds, {"_parts": G.parse_parts(F.col("geometry"), F.col("_kind"))})


def label_purity(spark: SparkSession, data_dir: str, version: str = C.MODEL_VERSION, aoi: Box = C.DEFAULT_AOI) -> DataFrame:
    """For each label point, the map's class at the point and the share of its
    polygon's area that has this class on the map."""
    d = cell_size(spark, data_dir, aoi)
    sample = L.stratified_sample(L.aoi_candidates(map_features(spark, data_dir), aoi), C.QUOTA_PER_CLASS, C.SAMPLE_SALT)
    points = G.with_centroid(_numbered(sample.select("feature_id", "class_id", "geometry"))).checkpoint()
    classes = classify_raster(spark, data_dir, version).where("class_id is not null").withColumnRenamed("class_id", "map_class").checkpoint()
    at = points.select("row", F.floor((F.col("lon") - C.GRID_X0) / d).cast("int").alias("px"), F.floor((C.GRID_Y0 - F.col("lat")) / d).cast("int").alias("py"))
    predicted = at.join(classes, ["px", "py"]).select("row", F.col("map_class").alias("predicted_class"))
    parts = cell_coverage(points, "row", d).join(classes, ["px", "py"], "left").join(predicted, "row")
    alike = F.when(F.col("map_class") == F.col("predicted_class"), F.col("part")).otherwise(0.0)
    covered = parts.groupBy("row").agg(F.sum(alike).alias("alike"), F.sum("part").alias("whole"))
    pure = F.when(F.col("area") > 0, F.col("alike") / F.col("whole"))
    return points.join(predicted, "row", "left").join(covered, "row", "left").select(F.col("feature_id").alias("point_id"), "class_id", "predicted_class", pure.alias("purity"))


def polygon_features(spark: SparkSession, data_dir: str, aoi: Box = C.DEFAULT_AOI) -> DataFrame:
    """The ten imagery features of each polygon in the area of interest, averaged
    over its whole ground, each cell weighing as much as the polygon covers of it."""
    d = cell_size(spark, data_dir, aoi)
    polygons = _numbered(L.aoi_candidates(map_features(spark, data_dir), aoi).select("feature_id", "class_id", "geometry"))
    raster = build_feature_raster(spark, data_dir, aoi).select("px", "py", *C.FEATURES, F.lit(True).alias("mapped"))
    cells = cell_coverage(polygons, "row", d).join(raster, ["px", "py"], "left")

    def mean(f: str):
        there = F.when(F.col(f).isNotNull() & ~F.isnan(f), F.col("part"))
        return (F.sum(there * F.col(f)) / F.sum(there)).alias(f)

    means = cells.groupBy("row").agg((F.coalesce(F.sum(F.when(F.col("mapped"), F.col("part"))), F.lit(0.0)) / F.sum("part")).alias("covered"), *map(mean, C.FEATURES))
    return polygons.select("row", "feature_id", "class_id").join(means, "row", "left").select("feature_id", "class_id", "covered", *C.FEATURES)


def district_land_use(spark: SparkSession, data_dir: str, district: str = DISTRICT, version: str = C.MODEL_VERSION) -> DataFrame:
    """Tagged polygons and mapped ground of each land-use class in a district, given
    as a WKT polygon. Polygons count if they touch the district, cells if their
    centre lies in it. Unclassified ones are counted under a NULL class."""
    region = region_from_wkt(spark, district)
    found = L.aoi_candidates(map_features(spark, data_dir), region).groupBy("class_id").agg(F.count("*").alias("n_features"))
    # without imagery there are no cells, so their size doesn't matter
    d = 0.0 if cell_sizes(spark, data_dir, region).isEmpty() else cell_size(spark, data_dir, region)
    cells = build_land_use_map(spark, data_dir, version, region).groupBy("class_id").agg(
        F.count("*").alias("n_cells"), F.sum(cell_area_km2(F.col("py"), d)).alias("area_km2")
    )
    both = found.unionByName(cells, allowMissingColumns=True).groupBy("class_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in (("n_features", "long"), ("n_cells", "long"), ("area_km2", "double"))]
    )
    names = F.broadcast(land_classes(spark, data_dir).select("class_id", "class_name"))
    return both.join(names, "class_id", "left").select("class_id", "class_name", "n_features", "n_cells", "area_km2")


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of tagged polygons of different classes that lie on the same ground,
    with the part of each that is shared. As labels they would contradict each other."""
    storage.checkpoint_dir(spark)
    features = spread(map_features(spark, data_dir), "geometry", rows_a_task=POLYGONS_A_TASK).distinct()
    tagged = L.with_tags(features).withColumn("class_id", L.class_rule()).where("class_id IS NOT NULL")
    polygons = L.polygon_features(tagged).select(
        F.monotonically_increasing_id().alias("row"), L.feature_id().alias("feature_id"), "class_id", "_parts", "_min_lon", "_min_lat", "_max_lon", "_max_lat"
    ).checkpoint()
    end = lambda side: polygons.select(F.col("row").alias(side), F.col("feature_id").alias(f"feature_{side}"), F.col("class_id").alias(f"class_{side}"))
    return overlapping(polygons).join(end("a"), "a").join(end("b"), "b").select(
        "feature_a", "class_a", "feature_b", "class_b", "share_a", "share_b"
    )
