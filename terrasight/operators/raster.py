"""Raster algebra over pixel tables.

An image collection is a `scenes` dimension (footprint, date, cloud share,
cell size) and a `pixels` fact keyed by (scene_id, px, py). All scenes share
one global grid: cell (px, py) spans lon [X0 + px*d, X0 + (px+1)*d) and lat
(Y0 - (py+1)*d, Y0 - py*d].

The composite pipeline is: select scenes (small, broadcast behind a size
check) -> keep pixel rows of those scenes whose cell centre is in the AOI
(literal px/py ranges reach the Parquet scan) -> drop repeated rows -> mask
clouds by the QA bits -> per-cell median. The de-duplication and the median
share one hash partitioning on (px, py), so the whole composite costs a single
shuffle of the AOI's pixel rows.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasight import config as C
from terrasight.config import Box
from terrasight.functions.columns import evi, normalized_difference, reflectance, stretch_channel
from terrasight.operators.regions import Region, inside

PIXEL_KEY = ("scene_id", "px", "py")

# A broadcast side must stay well under executor memory; a scene row is ~100 B.
MAX_BROADCAST_SCENES = 2_000_000
# Scene ids are also pushed to the scan as an IN list when there are few.
MAX_PUSHED_SCENE_IDS = 1000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """`df` with a broadcast hint when its row count is at most `max_rows`
    (counted, not guessed); otherwise left to a shuffle join."""
    return F.broadcast(df) if df.count() <= max_rows else df


def scenes_in_window(
    scenes: DataFrame, aoi: Box = C.DEFAULT_AOI, start: dt.date = C.WINDOW_START,
    end: dt.date = C.WINDOW_END, max_cloud: float = C.MAX_CLOUD,
) -> DataFrame:
    """Scenes whose footprint meets the AOI (touching counts), acquired in
    [start, end), with cloud share strictly under `max_cloud` (NULL dropped)."""
    return scenes.where(
        (F.col("west") <= F.lit(aoi.east)) & (F.col("east") >= F.lit(aoi.west))
        & (F.col("south") <= F.lit(aoi.north)) & (F.col("north") >= F.lit(aoi.south))
        & (F.col("acquired") >= F.lit(start)) & (F.col("acquired") < F.lit(end))
        & (F.col("cloudy_pixel_percentage") < F.lit(float(max_cloud)))
    )


def is_clear(qa: Column) -> Column:
    """QA60 present with neither the opaque-cloud nor the cirrus bit set."""
    return qa.isNotNull() & ((qa.bitwiseAND(F.lit(C.CLOUD_BITS))) == 0)


def cell_centre(px: Column, py: Column, d: Column) -> tuple[Column, Column]:
    return F.lit(C.GRID_X0) + (px + F.lit(0.5)) * d, F.lit(C.GRID_Y0) - (py + F.lit(0.5)) * d


def centre_in_aoi(px: Column, py: Column, d: Column, aoi: Box) -> Column:
    """Whether a cell's centre lies in the AOI, a box or a `Region`."""
    lon, lat = cell_centre(px, py, d)
    in_box = (lon >= F.lit(aoi.west)) & (lon <= F.lit(aoi.east)) & (lat >= F.lit(aoi.south)) & (lat <= F.lit(aoi.north))
    return in_box & inside(aoi, lon, lat) if isinstance(aoi, Region) else in_box


def _cell_range_filter(cell_sizes: list[float], aoi: Box) -> Column | None:
    """Literal px/py ranges (one pair per cell size, widened by a cell) that
    contain every cell whose centre lies in the AOI; Parquet prunes on them."""
    clauses = None
    for d in cell_sizes:
        px_lo = math.floor((aoi.west - C.GRID_X0) / d - 0.5) - 1
        px_hi = math.ceil((aoi.east - C.GRID_X0) / d - 0.5) + 1
        py_lo = math.floor((C.GRID_Y0 - aoi.north) / d - 0.5) - 1
        py_hi = math.ceil((C.GRID_Y0 - aoi.south) / d - 0.5) + 1
        clause = F.col("px").between(px_lo, px_hi) & F.col("py").between(py_lo, py_hi)
        clauses = clause if clauses is None else clauses | clause
    return clauses


def aoi_observations(
    pixels: DataFrame, kept_scenes: DataFrame, aoi: Box = C.DEFAULT_AOI, cells: DataFrame | None = None
) -> DataFrame:
    """Distinct pixel rows of the kept scenes whose cell centre lies in the
    AOI, with the scene's `acquired` and `pixel_deg`; one shuffle on (px, py).
    With `cells` (px, py), only the rows of these cells.

    The kept-scene list is small by construction (a date window over the
    scenes touching one AOI); its distinct cell sizes and (when few) its ids
    are read on the driver to form literal filters for the scan.
    """
    kept = kept_scenes.select("scene_id", "acquired", "pixel_deg")
    meta = kept.agg(F.collect_set("pixel_deg").alias("d"), F.count(F.lit(1)).alias("n")).first()
    sizes = [float(x) for x in (meta["d"] or [])]
    rows = pixels
    if sizes:
        rows = rows.where(_cell_range_filter(sizes, aoi))
    if meta["n"] <= MAX_PUSHED_SCENE_IDS:
        ids = [r["scene_id"] for r in kept.select("scene_id").collect()]
        rows = rows.where(F.col("scene_id").isin(ids) if ids else F.lit(False))
    side = F.broadcast(kept) if meta["n"] <= MAX_BROADCAST_SCENES else kept
    joined = rows.join(side, "scene_id", "inner")
    in_aoi = joined.where(centre_in_aoi(F.col("px"), F.col("py"), F.col("pixel_deg"), aoi))
    if cells is not None:
        in_aoi = in_aoi.join(cells.select("px", "py").distinct(), ["px", "py"], "left_semi")
    # Rows equal in (scene_id, px, py) are copies; partitioning on (px, py)
    # serves both this de-duplication and the per-cell aggregate after it.
    return in_aoi.repartition("px", "py").dropDuplicates(list(PIXEL_KEY))


def per_cell_median(
    obs: DataFrame, keys: tuple[str, ...] = ("px", "py"), approx_accuracy: int | None = None, extra: Sequence[Column] = ()
) -> DataFrame:
    """Per-cell median of each band over the clear observations (NULL band
    values ignored): exact (middle value or mean of the middle pair) by
    default, or `percentile_approx` with rank error 1/approx_accuracy. `extra`
    are further aggregates of these observations."""
    clear = obs.where(is_clear(F.col(C.QA_BAND)))

    def med(b: str) -> Column:
        v = F.col(b).cast("double")
        if approx_accuracy is None:
            return F.median(v).alias(b)
        # The sketch answers with stored values: the lower middle from the
        # values, the upper middle from their negation. Their mean is the exact
        # median while the sketch is exact (small stacks) and stays within the
        # rank error beyond.
        lower = F.percentile_approx(v, F.lit(0.5), F.lit(approx_accuracy))
        upper = -F.percentile_approx(-v, F.lit(0.5), F.lit(approx_accuracy))
        return ((lower + upper) / 2.0).alias(b)

    return clear.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_obs"), F.max("pixel_deg").alias("pixel_deg"), *[med(b) for b in C.BANDS], *extra
    )


def with_centre(df: DataFrame) -> DataFrame:
    lon, lat = cell_centre(F.col("px"), F.col("py"), F.col("pixel_deg"))
    return df.withColumn("lon", lon).withColumn("lat", lat)


def spectral_indices(composite: DataFrame) -> DataFrame:
    """NDVI, EVI, NDWI, NDBI from the composite's reflectance."""
    r = {b: reflectance(F.col(b)) for b in C.BANDS}
    return composite.select(
        "*",
        normalized_difference(r["B8"], r["B4"]).alias("NDVI"),
        evi(r["B2"], r["B4"], r["B8"]).alias("EVI"),
        normalized_difference(r["B3"], r["B8"]).alias("NDWI"),
        normalized_difference(r["B11"], r["B8"]).alias("NDBI"),
    )


def feature_image(composite: DataFrame) -> DataFrame:
    """Ten features per cell, in the shared order: six reflectance bands, then
    the four indices computed from the composite (not per scene)."""
    with_idx = spectral_indices(with_centre(composite))
    return with_idx.select(
        "px", "py", "lon", "lat", *[reflectance(F.col(b)).alias(b) for b in C.BANDS], *C.INDICES
    )


def true_color(features: DataFrame, *keep: str) -> DataFrame:
    """r, g, b from B4, B3, B2 reflectance stretched over [0, 0.3], with the
    cell and the columns named in `keep`."""
    return features.select(
        "px", "py", *keep,
        stretch_channel(F.col("B4")).alias("r"),
        stretch_channel(F.col("B3")).alias("g"),
        stretch_channel(F.col("B2")).alias("b"),
    )


def observation_counts(obs: DataFrame, *extra: Column) -> DataFrame:
    """Per cell: distinct rows, clear rows, clear rows with all six bands, and the
    aggregates `extra`."""
    clear = is_clear(F.col(C.QA_BAND))
    complete = clear
    for b in C.BANDS:
        complete = complete & F.col(b).isNotNull()
    return obs.groupBy("px", "py").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(clear).alias("n_clear"),
        F.count_if(complete).alias("n_complete"),
        *extra,
    )


def feature_complete() -> Column:
    """All ten features present and not NaN."""
    test = F.lit(True)
    for f in C.FEATURES:
        test = test & F.col(f).isNotNull() & ~F.isnan(F.col(f))
    return test
