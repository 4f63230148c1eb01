"""Incremental jobs: input tables read as a stream of Parquet files (oldest
first), state kept by Structured Streaming in a checkpoint on shared storage.

Every job runs its stream until all files that have arrived are processed
(`availableNow`), so the same function serves a scheduled catch-up run and a
restart after a stop: the checkpoint records which files were consumed and the
state of each aggregate, so rows are neither lost nor counted twice. Late rows
are never dropped (no watermark): "latest" is a max over an ordered struct,
which a late row can only replace when it wins the ranking.

Result tables are stored in hash partitions of their keys, and a micro-batch
rewrites only the partitions with a key that it has touched. These are written in
full from the aggregate (output mode `complete`), never merged with what is stored:
so replaying a batch after a failure writes the same table, and groups that no
longer exist disappear.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasight import config as C
from terrasight.config import Box
from terrasight.operators import air_quality as aq
from terrasight.operators import raster as R
from terrasight.sources import storage
from terrasight.sources.tables import AIR_READINGS, PIXELS, read_table


def read_stream(spark: SparkSession, data_dir: str, name: str, schema, files_per_batch: int = 64) -> DataFrame:
    """The table `name` of `data_dir` as a file stream, oldest file first, with the
    time at which a row's micro-batch began (the same when it is replayed) as
    `arrived`.

    A table stored as a folder (`<name>.parquet/part-*`) streams its part
    files as they arrive; a table stored as a single file streams that file.
    """
    path = os.path.join(data_dir, f"{name}.parquet")
    reader = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
    )
    if storage.is_directory(spark, path):
        rows = reader.parquet(path)
    else:
        rows = reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return rows.withColumn("arrived", F.current_timestamp())


def _key(job: str, *params) -> str:
    return f"{job}-{hashlib.md5('|'.join(map(str, (job, *params))).encode()).hexdigest()[:16]}"


def _checkpoint(spark: SparkSession, job: str, *params) -> str:
    return f"{storage.checkpoint_dir(spark).rstrip('/')}/streams/{_key(job, *params)}"


def _result_path(spark: SparkSession, job: str, *params) -> str:
    """Default folder of a stream's result: one for each input and setting, as
    its checkpoint has one, so that a table always belongs to its state."""
    return storage.output_path(spark, f"streams/{_key(job, *params)}")


#: Hash partitions of a result table. A batch that touches few keys rewrites as
#: many of them at most.
PARTITIONS = 64
#: Cells of one raster block, in each direction, share a partition.
BLOCK = 64


def last_arrival() -> Column:
    """Time of the last micro-batch with a row for a key."""
    return F.max("arrived").alias("arrived")


def _by_block() -> list[Column]:
    return [F.floor(F.col("px") / BLOCK), F.floor(F.col("py") / BLOCK)]


def _keep_current(
    state: DataFrame, keys: list[Column], path: str, checkpoint: str, result: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> DataFrame:
    """Process all files that have arrived and return the table at `path`:
    `result` of the aggregate `state`, which carries `last_arrival`, stored in
    partitions by the hash of `keys`. `result` may only combine rows of equal
    `keys`, and must leave one at least of these."""
    part = F.pmod(F.xxhash64(*keys), F.lit(PARTITIONS)).cast("int")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("part", part).persist()
        # Where a clock was set back, keys of earlier batches are among these.
        touched = [r["part"] for r in rows.where("arrived >= now").select("part").distinct().collect()]
        if touched:
            changed = rows.where(F.col("part").isin(touched)).drop("arrived", "now")
            table = result(changed.drop("part")).withColumn("part", part)
            table.repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path)
        rows.unpersist()

    query = (
        state.withColumn("now", F.current_timestamp()).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return storage.read_or_empty(state.sparkSession, path, result(state.drop("arrived")).schema).drop("part")


def _latest_state(spark: SparkSession, data_dir: str, country: str) -> DataFrame:
    """Streaming max per (location, pollutant) of the ranking struct."""
    rows = read_stream(spark, data_dir, "air_readings", AIR_READINGS).where(
        (F.col("country") == F.lit(country)) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    # Struct order = ranking: newest timestamp, then greatest value (NULL
    # lowest, NaN highest, as Spark orders doubles); rows tied on both are
    # interchangeable, the rest of the row only makes the choice stable.
    row = F.struct(*aq.READING_COLUMNS)
    rank_key = F.struct(F.col("timestamp"), F.col("value"), row)
    return rows.groupBy("location", "pollutant").agg(F.max_by(row, rank_key).alias("row"), last_arrival()).select("row.*", "arrived")


def stream_latest_readings(
    spark: SparkSession, data_dir: str, country: str = C.DEFAULT_COUNTRY, table_path: str | None = None
) -> DataFrame:
    """Keep the newest reading per station and pollutant of one country up to
    date as reading files arrive."""
    path = table_path or _result_path(spark, "latest", data_dir, country)
    state = _latest_state(spark, data_dir, country)
    return _keep_current(state, [F.col("location")], path, _checkpoint(spark, "latest", data_dir, country, path))


def stream_station_status(
    spark: SparkSession, data_dir: str, country: str = C.DEFAULT_COUNTRY, table_path: str | None = None
) -> DataFrame:
    """Keep every station's PM2.5 rating current as reading files arrive;
    groups that no longer exist disappear from the table."""
    path = table_path or _result_path(spark, "status", data_dir, country)
    state = _latest_state(spark, data_dir, country)
    rated = lambda latest: aq.station_groups(latest).drop("n_readings")
    return _keep_current(state, [F.col("location")], path, _checkpoint(spark, "status", data_dir, country, path), rated)


def stream_hourly_pm25(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Hourly mean PM2.5 per country and station from the reading stream.
    Exact repeats count once however far apart they arrive, so the
    de-duplication state keeps every distinct counted row."""
    path = table_path or _result_path(spark, "hourly", data_dir)
    rows = read_stream(spark, data_dir, "air_readings", AIR_READINGS).where(
        (F.col("pollutant") == F.lit(C.PM25)) & F.col("value").isNotNull() & ~F.isnan("value") & (F.col("value") >= 0)
    )
    hourly = (
        rows.dropDuplicates(list(aq.READING_COLUMNS))
        .groupBy("country", "location", utc_hour(F.col("timestamp")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("n_readings"), F.avg("value").alias("mean_pm25"), last_arrival())
    )
    return _keep_current(hourly, [F.col("country"), F.col("hour")], path, _checkpoint(spark, "hourly", data_dir, path))


def utc_hour(ts):
    """The timestamp truncated to its UTC hour, whatever the session zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def _stream_observations(spark: SparkSession, data_dir: str, aoi: Box) -> DataFrame:
    """Pixel rows of the window's scenes inside the AOI, from the pixel stream
    joined to the (static, small) kept-scene table, repeats dropped."""
    sc = read_table(spark, data_dir, "scenes")
    kept = R.scenes_in_window(sc, aoi).select("scene_id", "acquired", "pixel_deg")
    side = R.broadcast_if_small(kept, R.MAX_BROADCAST_SCENES)
    rows = read_stream(spark, data_dir, "pixels", PIXELS).join(side, "scene_id", "inner")
    in_aoi = rows.where(R.centre_in_aoi(F.col("px"), F.col("py"), F.col("pixel_deg"), aoi))
    return in_aoi.dropDuplicates(list(R.PIXEL_KEY))


def stream_clear_observation_counts(
    spark: SparkSession, data_dir: str, aoi: Box = C.DEFAULT_AOI, table_path: str | None = None
) -> DataFrame:
    """Per-cell kept / clear / complete observation counts, kept current as
    pixel files arrive."""
    path = table_path or _result_path(spark, "obs_counts", data_dir, aoi)
    counts = R.observation_counts(_stream_observations(spark, data_dir, aoi), last_arrival())
    return _keep_current(counts, _by_block(), path, _checkpoint(spark, "obs_counts", data_dir, aoi, path))


def stream_feature_raster(
    spark: SparkSession, data_dir: str, aoi: Box = C.DEFAULT_AOI, table_path: str | None = None
) -> DataFrame:
    """The feature raster, recomputed for every cell that receives an
    observation as pixel files arrive; the per-cell median state holds the
    cell's clear observations."""
    path = table_path or _result_path(spark, "feature_raster", data_dir, aoi)
    composite = R.per_cell_median(_stream_observations(spark, data_dir, aoi), extra=[last_arrival()])
    return _keep_current(composite, _by_block(), path, _checkpoint(spark, "feature_raster", data_dir, aoi, path), R.feature_image)


# --- reference SQL (DuckDB dialect) over the input tables as views -------------

STREAM_HOURLY_PM25_SQL = """SELECT country, location,
  to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS hour,
  count(*)::BIGINT AS n_readings, avg(value) AS mean_pm25
FROM (SELECT DISTINCT * FROM air_readings
      WHERE pollutant = 'pm25' AND value IS NOT NULL AND NOT isnan(value::VARCHAR::DOUBLE) AND value >= 0)
GROUP BY country, location, to_timestamp(floor(epoch("timestamp") / 3600) * 3600)"""
