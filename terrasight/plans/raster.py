"""Imagery jobs: scene selection, cloud masking, composites, indices, the
shared feature raster, and sampling it at the label points."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasight import config as C
from terrasight.config import Box
from terrasight.functions.columns import normalized_difference, reflectance
from terrasight.operators import raster as R
from terrasight.plans.labels import build_label_points
from terrasight.sources import storage
from terrasight.sources.tables import land_classes, pixels, scenes

log = logging.getLogger("terrasight")

FEATURE_COLUMNS = ("px", "py", "lon", "lat", *C.FEATURES)


def scenes_in_window(
    spark: SparkSession, data_dir: str, aoi: Box = C.DEFAULT_AOI, start: dt.date = C.WINDOW_START,
    end: dt.date = C.WINDOW_END, max_cloud: float = C.MAX_CLOUD,
) -> DataFrame:
    """Scenes touching the AOI, acquired in the window, under the cloud limit."""
    return R.scenes_in_window(scenes(spark, data_dir), aoi, start, end, max_cloud)


def clear_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pixel rows of every scene not masked by the cloud/cirrus bits."""
    return pixels(spark, data_dir).where(R.is_clear(F.col(C.QA_BAND))).dropDuplicates(list(R.PIXEL_KEY))


def observations(
    spark: SparkSession, data_dir: str, aoi: Box = C.DEFAULT_AOI, start: dt.date = C.WINDOW_START,
    end: dt.date = C.WINDOW_END, max_cloud: float = C.MAX_CLOUD, cells: DataFrame | None = None,
) -> DataFrame:
    """Distinct pixel rows of the window's scenes inside the AOI (clear or not),
    of the given cells only if there are any given."""
    kept = R.scenes_in_window(scenes(spark, data_dir), aoi, start, end, max_cloud)
    return R.aoi_observations(pixels(spark, data_dir), kept, aoi, cells)


def build_composite(spark: SparkSession, data_dir: str, aoi: Box = C.DEFAULT_AOI, **window) -> DataFrame:
    return R.per_cell_median(observations(spark, data_dir, aoi, **window))


def median_composite(spark: SparkSession, data_dir: str, aoi: Box = C.DEFAULT_AOI) -> DataFrame:
    """Per-cell median of each band over the window's clear observations."""
    comp = R.with_centre(build_composite(spark, data_dir, aoi))
    return comp.select("px", "py", "lon", "lat", "n_obs", *C.BANDS)


def approx_median_composite(
    spark: SparkSession, data_dir: str, aoi: Box = C.DEFAULT_AOI, accuracy: int = 1000
) -> DataFrame:
    """Median composite with bounded per-cell state (quantile sketch), for
    very deep scene stacks; rank error at most 1/accuracy of the count."""
    comp = R.per_cell_median(observations(spark, data_dir, aoi), approx_accuracy=accuracy)
    return comp.select("px", "py", "n_obs", *C.BANDS)


def spectral_indices(spark: SparkSession, data_dir: str, aoi: Box = C.DEFAULT_AOI) -> DataFrame:
    """NDVI, EVI, NDWI and NDBI per composite cell."""
    return R.spectral_indices(build_composite(spark, data_dir, aoi)).select("px", "py", *C.INDICES)


def build_feature_raster(spark: SparkSession, data_dir: str, aoi: Box = C.DEFAULT_AOI, **window) -> DataFrame:
    """The ten-feature image of the AOI (lazy, nothing written)."""
    return R.feature_image(build_composite(spark, data_dir, aoi, **window))


def feature_raster(
    spark: SparkSession, data_dir: str, aoi: Box = C.DEFAULT_AOI, table_path: str | None = None
) -> DataFrame:
    """Build the feature raster once and write it (whole-table replace) for
    reuse by sampling and mapping; returns the table as written."""
    path = table_path or storage.output_path(spark, "feature_raster")
    return storage.overwrite_table(build_feature_raster(spark, data_dir, aoi), path)


def clear_observation_counts(spark: SparkSession, data_dir: str, aoi: Box = C.DEFAULT_AOI) -> DataFrame:
    """Per AOI cell: distinct rows of the window's scenes, clear rows, and
    clear rows with all six bands."""
    return R.observation_counts(observations(spark, data_dir, aoi))


def scene_cloud_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported cloud share of each scene against the share of its distinct
    pixel rows that the QA bits mask."""
    px = pixels(spark, data_dir).dropDuplicates(list(R.PIXEL_KEY))
    per_scene = px.groupBy("scene_id").agg(
        F.count(F.lit(1)).alias("n_pixels"), F.count_if(~R.is_clear(F.col(C.QA_BAND))).alias("n_masked")
    )
    sc = scenes(spark, data_dir).select("scene_id", "acquired", "cloudy_pixel_percentage")
    joined = sc.join(per_scene, "scene_id", "left")
    n_pixels = F.coalesce(F.col("n_pixels"), F.lit(0).cast("long"))
    n_masked = F.coalesce(F.col("n_masked"), F.lit(0).cast("long"))
    pct = F.when(n_pixels > 0, F.lit(100.0) * n_masked / n_pixels)
    return joined.select(
        "scene_id", "acquired", n_pixels.alias("n_pixels"), n_masked.alias("n_masked"), pct.alias("masked_pct"),
        F.col("cloudy_pixel_percentage").alias("reported"), (pct - F.col("cloudy_pixel_percentage")).alias("diff"),
    )


def monthly_composites(spark: SparkSession, data_dir: str, aoi: Box = C.DEFAULT_AOI) -> DataFrame:
    """Per calendar month, the per-cell median composite of that month."""
    obs = observations(spark, data_dir, aoi).withColumn("month", F.trunc("acquired", "month"))
    comp = R.per_cell_median(obs, keys=("month", "px", "py"))
    return comp.select("month", "px", "py", "n_obs", *C.BANDS)


def scene_ndvi_series(spark: SparkSession, data_dir: str, aoi: Box = C.DEFAULT_AOI) -> DataFrame:
    """NDVI of every clear observation in the AOI, from that row's own bands."""
    obs = observations(spark, data_dir, aoi).where(R.is_clear(F.col(C.QA_BAND)))
    ndvi = normalized_difference(reflectance(F.col("B8")), reflectance(F.col("B4")))
    return obs.select("scene_id", "acquired", "px", "py", ndvi.alias("ndvi"))


def true_color(spark: SparkSession, data_dir: str, aoi: Box = C.DEFAULT_AOI) -> DataFrame:
    """8-bit true-colour channels per composite cell."""
    return R.true_color(build_feature_raster(spark, data_dir, aoi))


def cell_sizes(spark: SparkSession, data_dir: str, aoi: Box = C.DEFAULT_AOI) -> DataFrame:
    """Distinct cell sizes of the window's scenes (one row in practice)."""
    return R.scenes_in_window(scenes(spark, data_dir), aoi).select(F.col("pixel_deg").alias("d")).distinct()


def cell_size(spark: SparkSession, data_dir: str, aoi: Box = C.DEFAULT_AOI) -> float:
    """The one cell size shared by the window's scenes. The lookup reads a
    handful of distinct values; several sizes would make cell ids ambiguous."""
    sizes = [r["d"] for r in cell_sizes(spark, data_dir, aoi).limit(2).collect()]
    if len(sizes) != 1:
        raise ValueError(f"the window's scenes must share one cell size, found {sizes or 'none'}")
    return float(sizes[0])


def build_points_to_cells(spark: SparkSession, data_dir: str, points: DataFrame, aoi: Box = C.DEFAULT_AOI) -> DataFrame:
    d = F.lit(cell_size(spark, data_dir, aoi))
    located = points.select(
        "point_id", "class_id", "lon", "lat",
        F.floor((F.col("lon") - F.lit(C.GRID_X0)) / d).cast("int").alias("px"),
        F.floor((F.lit(C.GRID_Y0) - F.col("lat")) / d).cast("int").alias("py"),
    )
    return located.withColumn("in_aoi", R.centre_in_aoi(F.col("px"), F.col("py"), d, aoi))


def points_to_cells(spark: SparkSession, data_dir: str, aoi: Box = C.DEFAULT_AOI) -> DataFrame:
    """Grid cell of every label point, and whether its centre is in the AOI."""
    return build_points_to_cells(spark, data_dir, build_label_points(spark, data_dir, aoi), aoi)


def build_samples(
    spark: SparkSession, data_dir: str, aoi: Box = C.DEFAULT_AOI, features: DataFrame | None = None,
    points: DataFrame | None = None,
) -> DataFrame:
    """Features of each label point's cell. `features` (a saved feature raster)
    and `points` (saved label points) are built when not given."""
    located = points if points is not None else build_label_points(spark, data_dir, aoi)
    # The few points are used twice: to pick the cells, and to join them.
    storage.checkpoint_dir(spark)
    cells = build_points_to_cells(spark, data_dir, located, aoi).checkpoint()
    # Only the label points' cells are composited.
    raster = features if features is not None else build_feature_raster(spark, data_dir, aoi, cells=cells)
    return cells.join(raster.select("px", "py", *C.FEATURES), ["px", "py"], "inner").select(
        "point_id", "class_id", *C.FEATURES
    )


def sample_at_points(spark: SparkSession, data_dir: str, aoi: Box = C.DEFAULT_AOI) -> DataFrame:
    """The ten features of each label point's cell; points off the raster drop."""
    return build_samples(spark, data_dir, aoi)


def feature_null_profile(spark: SparkSession, data_dir: str, aoi: Box = C.DEFAULT_AOI) -> DataFrame:
    """Missing (NULL or NaN) values per feature among the sampled points, plus
    the number of points missing any feature."""
    return null_profile(build_samples(spark, data_dir, aoi))


def null_profile(samples: DataFrame) -> DataFrame:
    missing = {f: F.col(f).isNull() | F.isnan(F.col(f)) for f in C.FEATURES}
    any_missing = F.lit(False)
    for m in missing.values():
        any_missing = any_missing | m
    wide = samples.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(m).alias(f) for f, m in missing.items()],
        F.count_if(any_missing).alias("_any"),
    )
    names = [*C.FEATURES, "_any"]
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("n_missing")) for n in names]))
    return wide.select(stacked.alias("s"), "n_rows").select("s.feature", "s.n_missing", "n_rows")


def build_training_samples(spark: SparkSession, data_dir: str, aoi: Box = C.DEFAULT_AOI) -> DataFrame:
    samples = build_samples(spark, data_dir, aoi)
    names = F.broadcast(land_classes(spark, data_dir).select("class_id", "class_name"))
    return (
        samples.where(R.feature_complete())
        .join(names, "class_id", "left")
        .select("point_id", "class_id", "class_name", *C.FEATURES)
    )


def training_samples(
    spark: SparkSession, data_dir: str, aoi: Box = C.DEFAULT_AOI, table_path: str | None = None,
    points: DataFrame | None = None, features: DataFrame | None = None,
) -> DataFrame:
    """Label points with complete composite features and class names, written
    as the training table. `points` and `features` (saved label points and a saved
    feature raster) are built when not given. Fails on an empty label table; logs points sampled
    of points loaded, missing values per feature, and rows per class."""
    points = (points if points is not None else build_label_points(spark, data_dir, aoi)).persist()
    loaded = points.count()
    if not loaded:
        raise ValueError("training_samples: the label table is empty")
    samples = build_samples(spark, data_dir, aoi, features, points).persist()
    log.info("training_samples: %s of %s label points sampled", samples.count(), loaded)
    for row in null_profile(samples).collect():
        log.info("training_samples: %s missing=%s of %s", row["feature"], row["n_missing"], row["n_rows"])
    names = F.broadcast(land_classes(spark, data_dir).select("class_id", "class_name"))
    table = samples.where(R.feature_complete()).join(names, "class_id", "left").select(
        "point_id", "class_id", "class_name", *C.FEATURES
    )
    written = storage.overwrite_table(table, table_path or storage.output_path(spark, "training_samples"))
    samples.unpersist()
    points.unpersist()
    for row in written.groupBy("class_name").count().collect():
        log.info("training_samples: class %s rows=%s", row["class_name"], row["count"])
    return written


def class_balance(spark: SparkSession, data_dir: str, aoi: Box = C.DEFAULT_AOI) -> DataFrame:
    """Training rows per class name."""
    return build_training_samples(spark, data_dir, aoi).groupBy("class_name").agg(F.count(F.lit(1)).alias("n_rows"))


def pixels_ingest(
    spark: SparkSession, data_dir: str, table_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Pixel rows of known scenes, de-duplicated, with the scene's date; rows of
    unknown scenes go to a quarantine table. Both tables are replaced whole."""
    sc = scenes(spark, data_dir).select("scene_id", "acquired")
    side = R.broadcast_if_small(sc, R.MAX_BROADCAST_SCENES)
    raw = pixels(spark, data_dir)
    storage.overwrite_table(
        raw.join(side, "scene_id", "left_anti"), quarantine_path or storage.output_path(spark, "pixels_quarantine")
    )
    clean = raw.join(side, "scene_id", "inner").dropDuplicates(list(R.PIXEL_KEY)).select(
        "scene_id", "acquired", "px", "py", *C.BANDS, C.QA_BAND
    )
    return storage.overwrite_table(clean, table_path or storage.output_path(spark, "pixels_clean"))


def scene_inventory(
    spark: SparkSession, data_dir: str, start: dt.date = C.WINDOW_START, end: dt.date = C.WINDOW_END,
    max_cloud: float = C.MAX_CLOUD,
) -> DataFrame:
    """Scenes per tile and month, how many pass the date and cloud filters,
    and their mean and highest cloud share."""
    sc = scenes(spark, data_dir)
    usable = (F.col("acquired") >= F.lit(start)) & (F.col("acquired") < F.lit(end)) & (
        F.col("cloudy_pixel_percentage") < F.lit(float(max_cloud))
    )
    return sc.groupBy("tile_id", F.trunc("acquired", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_scenes"),
        F.count_if(usable).alias("n_usable"),
        F.avg("cloudy_pixel_percentage").alias("mean_cloud"),
        F.max("cloudy_pixel_percentage").alias("max_cloud_seen"),
    )



def composite_quality(spark: SparkSession, data_dir: str, aoi: Box = C.DEFAULT_AOI) -> DataFrame:
    """Per AOI cell: clear observations and the interquartile range of each
    band over them, to flag cells whose median rests on few or scattered
    scenes. Exact quartiles (interpolated), NULL band values ignored."""
    clear = observations(spark, data_dir, aoi).where(R.is_clear(F.col(C.QA_BAND)))
    iqr = [
        (F.percentile(F.col(b).cast("double"), F.lit(0.75)) - F.percentile(F.col(b).cast("double"), F.lit(0.25))).alias(f"{b}_iqr")
        for b in C.BANDS
    ]
    return clear.groupBy("px", "py").agg(F.count(F.lit(1)).alias("n_clear"), *iqr)


# --- reference SQL (DuckDB dialect) over the input tables as views -------------

SCENES_IN_WINDOW_SQL = """SELECT * FROM scenes
WHERE west <= 100.65 AND east >= 100.45 AND south <= 14.45 AND north >= 14.25
  AND acquired >= DATE '2023-01-01' AND acquired < DATE '2023-12-31' AND cloudy_pixel_percentage < 20"""

CLEAR_PIXELS_SQL = """SELECT DISTINCT * FROM pixels WHERE QA60 IS NOT NULL AND (QA60 & 3072) = 0"""

_AOI_OBS = f"""obs AS (
  SELECT DISTINCT p.*, s.acquired, s.pixel_deg AS d
  FROM pixels p JOIN ({SCENES_IN_WINDOW_SQL}) s USING (scene_id)
  WHERE 97 + (p.px + 0.5) * s.pixel_deg BETWEEN 100.45 AND 100.65
    AND 21 - (p.py + 0.5) * s.pixel_deg BETWEEN 14.25 AND 14.45)"""

MEDIAN_COMPOSITE_SQL = f"""WITH {_AOI_OBS}
SELECT px, py, 97 + (px + 0.5) * max(d) AS lon, 21 - (py + 0.5) * max(d) AS lat, count(*)::BIGINT AS n_obs,
  median(B2::DOUBLE) AS B2, median(B3::DOUBLE) AS B3, median(B4::DOUBLE) AS B4,
  median(B8::DOUBLE) AS B8, median(B11::DOUBLE) AS B11, median(B12::DOUBLE) AS B12
FROM obs WHERE QA60 IS NOT NULL AND (QA60 & 3072) = 0 GROUP BY px, py"""

CLEAR_OBSERVATION_COUNTS_SQL = f"""WITH {_AOI_OBS}
SELECT px, py, count(*)::BIGINT AS n_rows,
  count(*) FILTER (WHERE QA60 IS NOT NULL AND (QA60 & 3072) = 0)::BIGINT AS n_clear,
  count(*) FILTER (WHERE QA60 IS NOT NULL AND (QA60 & 3072) = 0 AND B2 IS NOT NULL AND B3 IS NOT NULL
    AND B4 IS NOT NULL AND B8 IS NOT NULL AND B11 IS NOT NULL AND B12 IS NOT NULL)::BIGINT AS n_complete
FROM obs GROUP BY px, py"""

SCENE_CLOUD_CHECK_SQL = """WITH px AS (SELECT DISTINCT * FROM pixels),
per AS (SELECT scene_id, count(*) AS n, count(*) FILTER (WHERE QA60 IS NULL OR (QA60 & 3072) <> 0) AS m
        FROM px GROUP BY scene_id)
SELECT s.scene_id, s.acquired, coalesce(per.n, 0)::BIGINT AS n_pixels, coalesce(per.m, 0)::BIGINT AS n_masked,
  CASE WHEN per.n > 0 THEN 100.0 * per.m / per.n END AS masked_pct, s.cloudy_pixel_percentage AS reported,
  CASE WHEN per.n > 0 THEN 100.0 * per.m / per.n END - s.cloudy_pixel_percentage AS diff
FROM scenes s LEFT JOIN per USING (scene_id)"""

SCENE_INVENTORY_SQL = """SELECT tile_id, date_trunc('month', acquired)::DATE AS month, count(*)::BIGINT AS n_scenes,
  count(*) FILTER (WHERE acquired >= DATE '2023-01-01' AND acquired < DATE '2023-12-31'
                     AND cloudy_pixel_percentage < 20)::BIGINT AS n_usable,
  avg(cloudy_pixel_percentage) AS mean_cloud, max(cloudy_pixel_percentage) AS max_cloud_seen
FROM scenes GROUP BY tile_id, date_trunc('month', acquired)"""

PIXELS_INGEST_SQL = """SELECT DISTINCT p.scene_id, s.acquired, p.px, p.py, p.B2, p.B3, p.B4, p.B8, p.B11, p.B12, p.QA60
FROM pixels p JOIN scenes s USING (scene_id)"""

COMPOSITE_QUALITY_SQL = f"""WITH {_AOI_OBS}
SELECT px, py, count(*)::BIGINT AS n_clear,
  {", ".join(f"quantile_cont({b}::DOUBLE, 0.75) - quantile_cont({b}::DOUBLE, 0.25) AS {b}_iqr" for b in ("B2", "B3", "B4", "B8", "B11", "B12"))}
FROM obs WHERE QA60 IS NOT NULL AND (QA60 & 3072) = 0 GROUP BY px, py"""

_CLEAR = "QA60 IS NOT NULL AND (QA60 & 3072) = 0"


def _nd_sql(a: str, b: str) -> str:
    return (f"CASE WHEN {a} IS NULL OR {b} IS NULL OR {a} < 0 OR {b} < 0 THEN NULL "
            f"WHEN {a} + {b} = 0 THEN 0.0 ELSE ({a} - {b}) / ({a} + {b}) END")


_EVI_SQL = ("CASE WHEN r2 IS NULL OR r4 IS NULL OR r8 IS NULL THEN NULL "
            "WHEN r8 + 6.0 * r4 - 7.5 * r2 + 1.0 = 0 THEN 0.0 "
            "ELSE 2.5 * ((r8 - r4) / (r8 + 6.0 * r4 - 7.5 * r2 + 1.0)) END")

MONTHLY_COMPOSITES_SQL = f"""WITH {_AOI_OBS}
SELECT date_trunc('month', acquired)::DATE AS month, px, py, count(*)::BIGINT AS n_obs,
  median(B2::DOUBLE) AS B2, median(B3::DOUBLE) AS B3, median(B4::DOUBLE) AS B4,
  median(B8::DOUBLE) AS B8, median(B11::DOUBLE) AS B11, median(B12::DOUBLE) AS B12
FROM obs WHERE {_CLEAR} GROUP BY date_trunc('month', acquired), px, py"""

_REFLECTANCE = f"""comp AS ({MEDIAN_COMPOSITE_SQL}),
refl AS (SELECT px, py, lon, lat, B2 * 0.0001::DOUBLE AS r2, B3 * 0.0001::DOUBLE AS r3, B4 * 0.0001::DOUBLE AS r4,
  B8 * 0.0001::DOUBLE AS r8, B11 * 0.0001::DOUBLE AS r11, B12 * 0.0001::DOUBLE AS r12 FROM comp)"""

SPECTRAL_INDICES_SQL = f"""WITH {_REFLECTANCE}
SELECT px, py, {_nd_sql("r8", "r4")} AS NDVI, {_EVI_SQL} AS EVI, {_nd_sql("r3", "r8")} AS NDWI,
  {_nd_sql("r11", "r8")} AS NDBI FROM refl"""

FEATURE_RASTER_SQL = f"""WITH {_REFLECTANCE}
SELECT px, py, lon, lat, r2 AS B2, r3 AS B3, r4 AS B4, r8 AS B8, r11 AS B11, r12 AS B12,
  {_nd_sql("r8", "r4")} AS NDVI, {_EVI_SQL} AS EVI, {_nd_sql("r3", "r8")} AS NDWI, {_nd_sql("r11", "r8")} AS NDBI
FROM refl"""


def _stretch_sql(v: str) -> str:
    return f"CASE WHEN {v} IS NULL THEN NULL ELSE floor(255.0 * least(greatest({v} / 0.3, 0.0), 1.0) + 0.5)::INTEGER END"


TRUE_COLOR_SQL = f"""WITH {_REFLECTANCE}
SELECT px, py, {_stretch_sql("r4")} AS r, {_stretch_sql("r3")} AS g, {_stretch_sql("r2")} AS b FROM refl"""

SCENE_NDVI_SERIES_SQL = f"""WITH {_AOI_OBS},
refl AS (SELECT scene_id, acquired, px, py, B4 * 0.0001::DOUBLE AS r4, B8 * 0.0001::DOUBLE AS r8 FROM obs WHERE {_CLEAR})
SELECT scene_id, acquired, px, py, {_nd_sql("r8", "r4")} AS ndvi FROM refl"""
