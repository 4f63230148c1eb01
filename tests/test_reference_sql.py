"""Each query with reference SQL returns the same rows as that SQL run by
DuckDB over the same Parquet tables (sf0.01 and the odd-rows copy)."""

from __future__ import annotations

import os

import pytest

from terrasight.plans import air_quality, labels, landuse, models, raster
from terrasight.streaming import jobs as streaming
from tests.compare import assert_same, duckdb_frame

CASES = [
    ("latest_readings", air_quality.latest_readings, air_quality.LATEST_READINGS_SQL),
    ("station_status", air_quality.station_status, air_quality.STATION_STATUS_SQL),
    ("distinct_stations", air_quality.distinct_stations, air_quality.DISTINCT_STATIONS_SQL),
    ("pm25_reading_bands", air_quality.pm25_reading_bands, air_quality.PM25_READING_BANDS_SQL),
    ("latest_pollutants_wide", air_quality.latest_pollutants_wide, air_quality.LATEST_POLLUTANTS_WIDE_SQL),
    ("stations_per_band", air_quality.stations_per_band, air_quality.STATIONS_PER_BAND_SQL),
    ("pm25_episodes", air_quality.pm25_episodes, air_quality.PM25_EPISODES_SQL),
    ("readings_ingest", air_quality.readings_ingest, air_quality.READINGS_INGEST_SQL),
    ("tag_pivot", labels.tag_pivot, labels.TAG_PIVOT_SQL),
    ("geometry_ingest", labels.geometry_ingest, labels.GEOMETRY_INGEST_SQL),
    ("feature_classes", labels.feature_classes, labels.FEATURE_CLASSES_SQL),
    ("scenes_in_window", raster.scenes_in_window, raster.SCENES_IN_WINDOW_SQL),
    ("clear_pixels", raster.clear_pixels, raster.CLEAR_PIXELS_SQL),
    ("median_composite", raster.median_composite, raster.MEDIAN_COMPOSITE_SQL),
    ("clear_observation_counts", raster.clear_observation_counts, raster.CLEAR_OBSERVATION_COUNTS_SQL),
    ("scene_cloud_check", raster.scene_cloud_check, raster.SCENE_CLOUD_CHECK_SQL),
    ("scene_inventory", raster.scene_inventory, raster.SCENE_INVENTORY_SQL),
    ("pixels_ingest", raster.pixels_ingest, raster.PIXELS_INGEST_SQL),
    ("land_use_legend", landuse.land_use_legend, landuse.LAND_USE_LEGEND_SQL),
    ("forest_load", models.forest_load, models.FOREST_LOAD_SQL),
    ("station_band_history", air_quality.station_band_history, air_quality.STATION_BAND_HISTORY_SQL),
    ("composite_quality", raster.composite_quality, raster.COMPOSITE_QUALITY_SQL),
    ("monthly_composites", raster.monthly_composites, raster.MONTHLY_COMPOSITES_SQL),
    ("spectral_indices", raster.spectral_indices, raster.SPECTRAL_INDICES_SQL),
    ("feature_raster", raster.feature_raster, raster.FEATURE_RASTER_SQL),
    ("true_color", raster.true_color, raster.TRUE_COLOR_SQL),
    ("scene_ndvi_series", raster.scene_ndvi_series, raster.SCENE_NDVI_SERIES_SQL),
    ("all_country_snapshot", air_quality.all_country_snapshot, air_quality.ALL_COUNTRY_SNAPSHOT_SQL),
    ("station_popups", air_quality.station_popups, air_quality.STATION_POPUPS_SQL),
    ("station_markers", air_quality.station_markers, air_quality.STATION_MARKERS_SQL),
    ("air_quality_snapshot", air_quality.air_quality_snapshot, air_quality.AIR_QUALITY_SNAPSHOT_SQL),
    ("stream_latest_readings", streaming.stream_latest_readings, air_quality.LATEST_READINGS_SQL),
    ("stream_station_status", streaming.stream_station_status, air_quality.STATION_STATUS_SQL),
    ("stream_hourly_pm25", streaming.stream_hourly_pm25, streaming.STREAM_HOURLY_PM25_SQL),
    ("stream_clear_observation_counts", streaming.stream_clear_observation_counts, raster.CLEAR_OBSERVATION_COUNTS_SQL),
    ("stream_feature_raster", streaming.stream_feature_raster, raster.FEATURE_RASTER_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, query, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    assert_same(query(spark, data_dir), duckdb_frame(data_dir, sql))
