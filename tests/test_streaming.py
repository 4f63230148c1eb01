"""Streaming jobs: a restart after new files arrive resumes from the
checkpoint and ends equal to the batch job over all rows, without counting
any row twice."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from terrasight.plans import air_quality
from terrasight.sources.tables import AIR_READINGS
from terrasight.streaming import jobs
from tests.compare import assert_same


def test_latest_and_hourly_survive_restart(spark, sf001):
    readings = spark.read.schema(AIR_READINGS).parquet(os.path.join(sf001, "air_readings.parquet"))
    rows = readings.withColumn("_half", F.pmod(F.xxhash64(*readings.columns), F.lit(2)))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = os.path.join(work, "air_readings.parquet")
    # First file arrives, the stream runs and stops.
    rows.where("_half = 0").drop("_half").coalesce(1).write.mode("append").parquet(table)
    latest_path, hourly_path = os.path.join(work, "latest"), os.path.join(work, "hourly")
    jobs.stream_latest_readings(spark, work, table_path=latest_path)
    first = jobs.stream_hourly_pm25(spark, work, table_path=hourly_path).agg(F.sum("n_readings")).first()[0]
    # Second file arrives (with repeats of rows of the first), the job restarts.
    rows.drop("_half").coalesce(1).write.mode("append").parquet(table)
    latest = jobs.stream_latest_readings(spark, work, table_path=latest_path)
    hourly = jobs.stream_hourly_pm25(spark, work, table_path=hourly_path)
    assert_same(latest, air_quality.latest_readings(spark, work).toPandas())
    batch_hourly = (
        spark.read.schema(AIR_READINGS).parquet(table)
        .where("pollutant = 'pm25' AND value IS NOT NULL AND NOT isnan(value) AND value >= 0")
        .distinct()
        .groupBy("country", "location", F.date_trunc("hour", "timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n_readings"), F.avg("value").alias("mean_pm25"))
    )
    assert_same(hourly, batch_hourly.toPandas())
    assert first < hourly.agg(F.sum("n_readings")).first()[0]


def test_pixel_streams_survive_restart(spark, sf001):
    from terrasight.plans import raster
    from terrasight.sources.tables import PIXELS, SCENES

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.schema(SCENES).parquet(os.path.join(sf001, "scenes.parquet")).write.parquet(os.path.join(work, "scenes.parquet"))
    pixels = spark.read.schema(PIXELS).parquet(os.path.join(sf001, "pixels.parquet"))
    table = os.path.join(work, "pixels.parquet")
    # Two arrivals split by scene; the second repeats some rows of the first.
    pixels.where("scene_id % 2 = 0").coalesce(1).write.mode("append").parquet(table)
    counts_path, raster_path = os.path.join(work, "counts"), os.path.join(work, "raster")
    jobs.stream_clear_observation_counts(spark, work, table_path=counts_path)
    jobs.stream_feature_raster(spark, work, table_path=raster_path)
    pixels.where("scene_id % 2 = 1 OR px % 5 = 0").coalesce(1).write.mode("append").parquet(table)
    counts = jobs.stream_clear_observation_counts(spark, work, table_path=counts_path)
    feats = jobs.stream_feature_raster(spark, work, table_path=raster_path)
    assert_same(counts.select("px", "py", "n_rows", "n_clear", "n_complete"), raster.clear_observation_counts(spark, sf001).toPandas())
    assert_same(feats.select(*raster.FEATURE_COLUMNS), raster.build_feature_raster(spark, sf001).toPandas())


def test_only_touched_partitions_are_rewritten(spark):
    """Made-up readings: the second file moves one station and adds no other."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table, latest_path, status_path = (os.path.join(work, n) for n in ("air_readings.parquet", "latest", "status"))

    def arrive(rows):
        values = ", ".join(f"('{name}', 'Town', 'TH', 'pm25', {value}D, 'µg/m³', timestamp'2024-01-0{day} 00:00:00', {lat}D, 100D, 'made up', 1D)" for name, value, day, lat in rows)
        spark.sql(f"select * from values {values}").toDF(*AIR_READINGS.names).coalesce(1).write.mode("append").parquet(table)

    def files(path):
        return {os.path.relpath(os.path.join(d, f), path) for d, _, names in os.walk(path) for f in names if f.startswith("part-")}

    def run():
        latest = jobs.stream_latest_readings(spark, work, table_path=latest_path)
        status = jobs.stream_station_status(spark, work, table_path=status_path)
        assert_same(latest, air_quality.latest_readings(spark, work).toPandas())
        assert_same(status, air_quality.station_status(spark, work).toPandas())
        return files(latest_path), files(status_path)

    arrive([(f"Station {i}", 10 + i, 1, 14) for i in range(40)])
    before = run()
    arrive([("Station 7", 90, 2, 15)])
    for old, new in zip(before, run(), strict=True):
        assert len(old) > 10
        assert len(old - new) == len(new - old) == 1
        assert os.path.dirname(*(old - new)) == os.path.dirname(*(new - old))
    # nothing new: nothing changes
    assert run() == run()
