"""Land-use map jobs: classify the feature raster with a saved forest and
derive the map tables (palette, true colour, legend, tiles, areas, patches)."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrasight import config as C
from terrasight.config import Box
from terrasight.functions.columns import tile_columns
from terrasight.operators import forest as RF
from terrasight.operators import raster as R
from terrasight.operators.components import connected_components, patch_cells, seed_cell
from terrasight.operators.grid_nearest import nearest_class
from terrasight.operators.outlines import patch_polygons
from terrasight.plans.labels import build_label_points, label_point_markers, tile_boxes
from terrasight.plans.raster import build_feature_raster, build_points_to_cells, cell_size, scene_ndvi_series
from terrasight.sources import storage
from terrasight.sources.tables import land_classes, pixels, rf_model_trees, scenes


def _classified(spark: SparkSession, data_dir: str, version: str, aoi: Box = C.DEFAULT_AOI) -> DataFrame:
    score = RF.load_scorer(rf_model_trees(spark, data_dir), version)
    return RF.classify(build_feature_raster(spark, data_dir, aoi), score, out="class_id")


def classify_raster(spark: SparkSession, data_dir: str, version: str = C.MODEL_VERSION) -> DataFrame:
    """Majority-vote class of every feature-raster cell (NULL when a feature
    is missing)."""
    return _classified(spark, data_dir, version).select("px", "py", "class_id")


def _decorate(classified: DataFrame, classes: DataFrame) -> DataFrame:
    names = F.broadcast(classes.select("class_id", "class_name", "color"))
    return (
        R.true_color(classified, "lon", "lat", "class_id")
        .join(names, "class_id", "left")
        .select("px", "py", "lon", "lat", "class_id", "class_name", "color", "r", "g", "b")
    )


def build_land_use_map(spark: SparkSession, data_dir: str, version: str = C.MODEL_VERSION, aoi: Box = C.DEFAULT_AOI) -> DataFrame:
    return _decorate(_classified(spark, data_dir, version, aoi), land_classes(spark, data_dir))


def land_use_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legend entries from the class scheme, ordered by class id."""
    rank = F.row_number().over(Window.orderBy("class_id"))
    return land_classes(spark, data_dir).select(
        rank.cast("int").alias("rank"), "class_id", "color",
        F.concat(F.col("label_th"), F.lit(" ("), F.col("class_name"), F.lit(")")).alias("text"),
    )


def land_use_map(
    spark: SparkSession, data_dir: str, version: str = C.MODEL_VERSION, aoi: Box = C.DEFAULT_AOI,
    out_dir: str | None = None,
) -> DataFrame:
    """Classify the AOI with a saved forest (never retrained) and write the
    map tables: classified pixels with class colour and true colour, label
    point layers (one folder per class with points) and the legend."""
    base = out_dir or storage.output_path(spark, "land_use_map")
    classified = storage.overwrite_table(build_land_use_map(spark, data_dir, version, aoi), f"{base}/classified_pixels")
    storage.overwrite_table(classified.select("px", "py", "lon", "lat", "r", "g", "b"), f"{base}/true_color_layer")
    storage.overwrite_table(classified.select("px", "py", "lon", "lat", "class_id", "color"), f"{base}/class_layer")
    markers = label_point_markers(spark, data_dir, aoi)
    markers.write.mode("overwrite").partitionBy("layer").parquet(f"{base}/label_point_layers")
    storage.overwrite_table(land_use_legend(spark, data_dir), f"{base}/legend")
    return classified


def class_palette(spark: SparkSession, data_dir: str, version: str = C.MODEL_VERSION) -> DataFrame:
    """Palette colour of each classified cell."""
    classes = F.broadcast(land_classes(spark, data_dir).select("class_id", "color"))
    return classify_raster(spark, data_dir, version).join(classes, "class_id", "left").select("px", "py", "class_id", "color")


def cell_area_km2(py, d: float):
    """Area on the sphere of a grid cell of `d` degrees in row `py`."""
    size = F.lit(d)
    north, south = F.radians(F.lit(C.GRID_Y0) - py * size), F.radians(F.lit(C.GRID_Y0) - (py + 1) * size)
    return F.lit(C.EARTH_RADIUS_KM ** 2) * F.radians(size) * (F.sin(north) - F.sin(south))


def land_use_area(spark: SparkSession, data_dir: str, version: str = C.MODEL_VERSION, aoi: Box = C.DEFAULT_AOI) -> DataFrame:
    """Cell count, spherical area and share of each class in the map."""
    m = build_land_use_map(spark, data_dir, version, aoi)
    area = cell_area_km2(F.col("py"), cell_size(spark, data_dir, aoi))
    per_class = m.groupBy("class_id").agg(
        F.first("class_name", ignorenulls=True).alias("class_name"),
        F.count(F.lit(1)).alias("n_cells"),
        F.sum(area).alias("area_km2"),
    )
    total = F.sum("n_cells").over(Window.partitionBy())
    return per_class.select("class_id", "class_name", "n_cells", "area_km2", (F.col("n_cells") / total).alias("share"))


def map_vs_labels_agreement(spark: SparkSession, data_dir: str, version: str = C.MODEL_VERSION, aoi: Box = C.DEFAULT_AOI) -> DataFrame:
    """Label class against map class at every label point's cell."""
    cells = build_points_to_cells(spark, data_dir, build_label_points(spark, data_dir, aoi), aoi)
    m = _classified(spark, data_dir, version, aoi).select("px", "py", F.col("class_id").alias("map_class"))
    joined = cells.join(m, ["px", "py"], "left")
    return joined.groupBy(F.col("class_id").alias("label_class"), "map_class").agg(
        F.count(F.lit(1)).alias("n_points")
    ).withColumn("agree", F.coalesce(F.col("label_class") == F.col("map_class"), F.lit(False)))


def model_version_diff(
    spark: SparkSession, data_dir: str, version_a: str = "rf_v0", version_b: str = C.MODEL_VERSION
) -> DataFrame:
    """Cells per (class under version_a, class under version_b)."""
    trees = rf_model_trees(spark, data_dir)
    sa, sb = RF.load_scorer(trees, version_a), RF.load_scorer(trees, version_b)
    raster = build_feature_raster(spark, data_dir)
    both = RF.classify(RF.classify(raster, sa, out="class_a"), sb, out="class_b")
    return both.groupBy("class_a", "class_b").agg(F.count(F.lit(1)).alias("n_cells"))


def tile_land_use_summary(
    spark: SparkSession, data_dir: str, version: str = C.MODEL_VERSION, start: dt.date = C.WINDOW_START,
    end: dt.date = C.WINDOW_END, max_cloud: float = C.MAX_CLOUD,
) -> DataFrame:
    """Classify every imagery tile at once, each tile's own scenes composited
    over the box spanning its footprints, and count cells per tile and class.

    All tiles run in one plan: pixel rows join their (broadcast, size-checked)
    scene, keep cells whose centre lies in their tile's box, and the median
    groups by (tile_id, px, py).
    """
    sc = scenes(spark, data_dir)
    boxes = tile_boxes(sc)
    kept = (
        sc.where(
            (F.col("acquired") >= F.lit(start)) & (F.col("acquired") < F.lit(end))
            & (F.col("cloudy_pixel_percentage") < F.lit(float(max_cloud)))
        )
        .select("scene_id", "tile_id", "acquired", "pixel_deg")
        .join(boxes, "tile_id", "inner")
    )
    side = R.broadcast_if_small(kept, R.MAX_BROADCAST_SCENES)
    rows = pixels(spark, data_dir).join(side, "scene_id", "inner")
    lon, lat = R.cell_centre(F.col("px"), F.col("py"), F.col("pixel_deg"))
    in_box = (lon >= F.col("west")) & (lon <= F.col("east")) & (lat >= F.col("south")) & (lat <= F.col("north"))
    obs = rows.where(in_box).repartition("tile_id", "px", "py").dropDuplicates(["tile_id", *R.PIXEL_KEY])
    comp = R.per_cell_median(obs, keys=("tile_id", "px", "py"))
    features = R.spectral_indices(comp).select(
        "tile_id", "px", "py", *[R.reflectance(F.col(b)).alias(b) for b in C.BANDS], *C.INDICES
    )
    classified = RF.classify(features, RF.load_scorer(rf_model_trees(spark, data_dir), version), out="class_id")
    counts = classified.groupBy("tile_id", "class_id").agg(F.count(F.lit(1)).alias("n_cells"))
    total = F.sum("n_cells").over(Window.partitionBy("tile_id"))
    return counts.select("tile_id", "class_id", "n_cells", (F.col("n_cells") / total).alias("share"))


TILE_PIXEL = ("tile_x", "tile_y", "col", "row")


def _per_tile_pixel(cells: DataFrame, zmin: int, zmax: int, *totals: Column) -> DataFrame:
    """`totals` over the cells of every tile pixel of each zoom level.

    Pixels nest: all cells of a pixel lie in one pixel of the coarsest level. So
    cells are shuffled once, by that pixel, and repeated for the levels after."""
    coarsest = tile_columns(F.col("lon"), F.col("lat"), F.lit(zmin))
    outer = [f"outer_{k}" for k in TILE_PIXEL]
    placed = cells.withColumns({f"outer_{k}": v for k, v in coarsest.items()}).repartition(*outer)
    zoomed = placed.withColumn("zoom", F.explode(F.sequence(F.lit(zmin), F.lit(zmax))))
    tiled = zoomed.withColumns(tile_columns(F.col("lon"), F.col("lat"), F.col("zoom")))
    return tiled.groupBy(*outer, "zoom", *TILE_PIXEL).agg(*totals).drop(*outer)


def class_tile_pyramid(
    spark: SparkSession, data_dir: str, version: str = C.MODEL_VERSION,
    zmin: int = C.TILE_ZOOMS[0], zmax: int = C.TILE_ZOOMS[1],
) -> DataFrame:
    """Web-map tiles of the class map per zoom level; each tile pixel keeps
    its most common class (ties to the smallest id)."""
    cells = _classified(spark, data_dir, version).where(F.col("class_id").isNotNull()).select("lon", "lat", "class_id")
    return _per_tile_pixel(
        cells, zmin, zmax, F.mode("class_id", deterministic=True).alias("class_id"), F.count(F.lit(1)).alias("n_cells")
    )


def true_color_tiles(
    spark: SparkSession, data_dir: str, zmin: int = C.TILE_ZOOMS[0], zmax: int = C.TILE_ZOOMS[1]
) -> DataFrame:
    """Web-map tiles of the true-colour composite, channels averaged per tile pixel."""
    cells = R.true_color(build_feature_raster(spark, data_dir), "lon", "lat")
    return _per_tile_pixel(
        cells, zmin, zmax, F.avg("r").alias("r"), F.avg("g").alias("g"), F.avg("b").alias("b"), F.count(F.lit(1)).alias("n_cells")
    )


def class_patches(spark: SparkSession, data_dir: str, version: str = C.MODEL_VERSION) -> DataFrame:
    """Connected patches of equal class (4-neighbour) in the class map."""
    cells = _classified(spark, data_dir, version).where(F.col("class_id").isNotNull()).select("px", "py", "class_id")
    return connected_components(cells)


def land_use_polygons(spark: SparkSession, data_dir: str, version: str = C.MODEL_VERSION, aoi: Box = C.DEFAULT_AOI) -> DataFrame:
    """One polygon for each connected patch of the class map, to be loaded as a
    vector layer, with its class, cells and the cell sides on its outline."""
    storage.checkpoint_dir(spark)
    mapped = _classified(spark, data_dir, version, aoi).where(F.col("class_id").isNotNull())
    cells = patch_cells(mapped.select("px", "py", "class_id")).checkpoint()
    d = F.lit(cell_size(spark, data_dir, aoi))
    outlines = patch_polygons(cells, F.lit(C.GRID_X0) + F.col("x") * d, F.lit(C.GRID_Y0) - F.col("y") * d)
    patches = cells.groupBy("label").agg(F.first("class_id").alias("class_id"), F.count(F.lit(1)).alias("n_cells"))
    names = F.broadcast(land_classes(spark, data_dir).select("class_id", "class_name"))
    seed_px, seed_py = seed_cell(F.col("label"))
    return patches.join(outlines, "label").join(names, "class_id", "left").select(
        seed_px.alias("seed_px"), seed_py.alias("seed_py"), "class_id", "class_name", "n_cells", "n_sides", "geometry"
    )


def land_use_change(
    spark: SparkSession, data_dir: str, version: str = C.MODEL_VERSION,
    earlier: tuple[dt.date, dt.date] = (dt.date(2023, 1, 1), dt.date(2023, 7, 1)),
    later: tuple[dt.date, dt.date] = (dt.date(2023, 7, 1), dt.date(2023, 12, 31)), aoi: Box = C.DEFAULT_AOI,
) -> DataFrame:
    """Cells and area for each pair of classes that a cell has in two periods, each
    classified from its own imagery. Ends of periods are exclusive."""
    score = RF.load_scorer(rf_model_trees(spark, data_dir), version)

    def mapped(period: tuple[dt.date, dt.date], name: str) -> DataFrame:
        raster = build_feature_raster(spark, data_dir, aoi, start=period[0], end=period[1])
        return RF.classify(raster, score, out=name).select("px", "py", name)

    d = cell_size(spark, data_dir, aoi)
    both = mapped(earlier, "class_from").join(mapped(later, "class_to"), ["px", "py"], "full")
    return both.groupBy("class_from", "class_to").agg(F.count(F.lit(1)).alias("n_cells"), F.sum(cell_area_km2(F.col("py"), d)).alias("area_km2"))


def without_specks(cells: DataFrame, min_cells: int) -> DataFrame:
    """`cells` (px, py, class_id) with each patch of fewer than `min_cells` cells given
    to the classes nearest to it. Cells without a class keep none."""
    storage.checkpoint_dir(cells.sparkSession)
    patches = patch_cells(cells.where("class_id IS NOT NULL")).checkpoint()
    small = patches.groupBy("label").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < min_cells).select("label")
    specks = patches.join(small, "label", "left_semi").select("px", "py")
    kept = patches.join(small, "label", "left_anti").select("px", "py", "class_id")
    given = nearest_class(specks, kept).withColumnRenamed("class_id", "given")
    return cells.join(given, ["px", "py"], "left").select("px", "py", F.coalesce("given", "class_id").alias("class_id"))


def land_use_generalized(
    spark: SparkSession, data_dir: str, min_cells: int = 5, version: str = C.MODEL_VERSION, aoi: Box = C.DEFAULT_AOI
) -> DataFrame:
    """The class map for publication: patches below `min_cells` cells give way to the
    land use around them. `map_class` is the class before."""
    storage.checkpoint_dir(spark)
    cells = _classified(spark, data_dir, version, aoi).select("px", "py", "class_id").checkpoint()
    names = F.broadcast(land_classes(spark, data_dir).select("class_id", "class_name", "color"))
    before = cells.withColumnRenamed("class_id", "map_class")
    return before.join(without_specks(cells, min_cells), ["px", "py"]).join(names, "class_id", "left").select(
        "px", "py", "map_class", "class_id", "class_name", "color"
    )


#: Days of the year that a cell must have been seen on before a curve is fitted.
MIN_DAYS = 6
YEAR_DAYS = 365.25


def seasonal_curves(series: DataFrame) -> DataFrame:
    """The yearly wave m + a cos(w) + b sin(w) that fits each cell's `series`
    (px, py, acquired, ndvi) best by least squares: its mean, height and peak. One
    pass gathers the moments around the means, which keep their digits."""
    day = F.dayofyear("acquired")
    angle = F.lit(2 * math.pi / YEAR_DAYS) * day
    waves = series.select("px", "py", "ndvi", day.alias("day"), F.cos(angle).alias("c"), F.sin(angle).alias("s"))
    together = [F.covar_pop(a, b).alias(a + b) for a, b in (("c", "c"), ("c", "s"), ("s", "s"), ("c", "ndvi"), ("s", "ndvi"))]
    moments = waves.groupBy("px", "py").agg(
        F.count(F.lit(1)).alias("n_obs"), F.size(F.collect_set("day")).cast("long").alias("n_days"),
        F.avg("ndvi").alias("y"), F.avg("c").alias("c"), F.avg("s").alias("s"), *together,
    )
    det = F.nullif(F.col("cc") * F.col("ss") - F.col("cs") * F.col("cs"), F.lit(0.0))
    solved = moments.withColumns({
        "a": F.when(F.col("n_days") >= MIN_DAYS, (F.col("cndvi") * F.col("ss") - F.col("sndvi") * F.col("cs")) / det),
        "b": F.when(F.col("n_days") >= MIN_DAYS, (F.col("sndvi") * F.col("cc") - F.col("cndvi") * F.col("cs")) / det),
    })
    peak = F.atan2("b", "a") * F.lit(YEAR_DAYS / (2 * math.pi))
    peak = F.when(peak < 0, peak + YEAR_DAYS).otherwise(peak)
    return solved.select(
        "px", "py", "n_obs", "n_days", (F.col("y") - F.col("a") * F.col("c") - F.col("b") * F.col("s")).alias("mean_ndvi"),
        F.hypot("a", "b").alias("amplitude"), F.when(peak >= YEAR_DAYS, 0.0).otherwise(peak).alias("peak_day"),
    )


def greenness_calendar(spark: SparkSession, data_dir: str, version: str = C.MODEL_VERSION, aoi: Box = C.DEFAULT_AOI) -> DataFrame:
    """When in the year and how strongly every cell turns green, beside its mapped
    class: crops swing, woods and built-up ground hardly do."""
    curves = seasonal_curves(scene_ndvi_series(spark, data_dir, aoi).where("ndvi IS NOT NULL"))
    classes = _classified(spark, data_dir, version, aoi).select("px", "py", "class_id")
    return curves.join(classes, ["px", "py"], "left").select(
        "px", "py", "class_id", "n_obs", "n_days", "mean_ndvi", "amplitude", "peak_day"
    )


# --- reference SQL (DuckDB dialect) over the input tables as views -------------

LAND_USE_LEGEND_SQL = """SELECT row_number() OVER (ORDER BY class_id)::INTEGER AS rank, class_id, color,
  label_th || ' (' || class_name || ')' AS text FROM land_classes"""
