"""Air-quality jobs over the `air_readings` feed.

Each job is a function of (spark, data_dir, **parameters) returning a
DataFrame. Jobs with a sink write their table and return it as written.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrasight import config as C
from terrasight.functions.columns import band_dimension_rows, pm25_band, utc_wall_clock
from terrasight.operators import air_quality as aq
from terrasight.operators.spread import spread
from terrasight.operators.stations import station_numbers
from terrasight.sources import storage
from terrasight.sources.tables import AIR_READINGS, air_readings

log = logging.getLogger("terrasight")

#: Finding the repeats among so many readings takes a task about 100 MB.
READINGS_A_TASK = 200_000


def _latest(spark: SparkSession, data_dir: str, country: str) -> DataFrame:
    candidates = aq.country_candidates(spark, air_readings(spark, data_dir), country)
    return aq.latest_readings(candidates)


def latest_readings(spark: SparkSession, data_dir: str, country: str = C.DEFAULT_COUNTRY) -> DataFrame:
    """Newest reading per (location, pollutant) of one country, among readings
    with coordinates."""
    return _latest(spark, data_dir, country)


def station_status(spark: SparkSession, data_dir: str, country: str = C.DEFAULT_COUNTRY) -> DataFrame:
    """One rated row per station group of one country, by PM2.5 band."""
    return aq.station_groups(_latest(spark, data_dir, country)).drop("n_readings")


def station_popups(spark: SparkSession, data_dir: str, country: str = C.DEFAULT_COUNTRY) -> DataFrame:
    """Popup text listing each station's latest readings."""
    return aq.station_popups(_latest(spark, data_dir, country))


def distinct_stations(spark: SparkSession, data_dir: str, country: str = C.DEFAULT_COUNTRY) -> DataFrame:
    """Exact number of distinct station names among the latest readings (NULL
    city included) and the number of latest rows."""
    return _latest(spark, data_dir, country).agg(
        F.count_distinct("location").alias("n_stations"), F.count(F.lit(1)).alias("n_latest")
    )


def station_markers(spark: SparkSession, data_dir: str, country: str = C.DEFAULT_COUNTRY) -> DataFrame:
    """Marker records (position, colour, tooltip, popup) for the rated stations."""
    return aq.station_markers(aq.station_snapshot(_latest(spark, data_dir, country)))


def marker_clusters(
    spark: SparkSession, data_dir: str, country: str = C.DEFAULT_COUNTRY,
    zmin: int = C.CLUSTER_ZOOMS[0], zmax: int = C.CLUSTER_ZOOMS[1],
) -> DataFrame:
    """Station markers grouped into web-map tiles per zoom level."""
    return aq.marker_clusters(station_markers(spark, data_dir, country), zmin, zmax)


def stations_per_band(spark: SparkSession, data_dir: str, country: str = C.DEFAULT_COUNTRY) -> DataFrame:
    """Rated stations per rating, all eight ratings listed (0 when none)."""
    counts = station_status(spark, data_dir, country).groupBy("label").agg(F.count(F.lit(1)).alias("n_stations"))
    schema = T.StructType(
        [T.StructField("rank", T.IntegerType()), T.StructField("label", T.StringType()), T.StructField("color", T.StringType())]
    )
    bands = spark.createDataFrame(band_dimension_rows(), schema)
    return (
        bands.join(F.broadcast(counts), "label", "left")
        .select("rank", "label", "color", F.coalesce(F.col("n_stations"), F.lit(0).cast("long")).alias("n_stations"))
    )


def all_country_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest readings and PM2.5 rating of every station of every country."""
    candidates = air_readings(spark, data_dir).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    latest = aq.latest_readings(candidates, keys=("country", "location", "pollutant"))
    return aq.station_groups(latest, extra_keys=("country",))


def latest_pollutants_wide(spark: SparkSession, data_dir: str, country: str = C.DEFAULT_COUNTRY) -> DataFrame:
    """One row per station group with one column per known pollutant."""
    latest = _latest(spark, data_dir, country).where(F.col("city").isNotNull())
    return latest.groupBy(*aq.STATION_KEYS).agg(
        *[F.max(F.when(F.col("pollutant") == F.lit(p), F.col("value"))).alias(p) for p in C.WIDE_POLLUTANTS],
        F.count(F.lit(1)).alias("n_pollutants"),
    )


def pm25_reading_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every PM2.5 reading of every country rated by PM2.5 band."""
    rows = air_readings(spark, data_dir).where(F.col("pollutant") == F.lit(C.PM25))
    band = pm25_band(F.col("value"))
    return rows.select(
        "location", "country", "timestamp", "value",
        band["color"].alias("color"), band["label"].alias("label"), band["band_rank"].alias("band_rank"),
    )


def approx_distinct_stations(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct station names per country (relative
    standard deviation `rsd`), with the exact row count."""
    return air_readings(spark, data_dir).groupBy("country").agg(
        F.approx_count_distinct("location", rsd).cast("double").alias("n_stations"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_pm25_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate PM2.5 median, 90th and 99th percentile per country; the rank
    error is at most 1/accuracy of the count."""
    values = air_readings(spark, data_dir).where(
        (F.col("pollutant") == F.lit(C.PM25)) & F.col("value").isNotNull() & ~F.isnan("value")
    )
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (
        values.groupBy("country")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("country", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def air_quality_snapshot(
    spark: SparkSession, data_dir: str, country: str = C.DEFAULT_COUNTRY, layer_path: str | None = None
) -> DataFrame:
    """Rate every station of one country, attach its latest readings, and write
    the station layer table (replacing the previous one).

    Stops cleanly, writing nothing, when the country has no candidate rows.
    Rows fetched and distinct stations are counted while the layer is written.
    """
    candidates = aq.country_candidates(spark, air_readings(spark, data_dir), country)
    if candidates.isEmpty():
        log.info("air_quality_snapshot: no readings for country %r; nothing written", country)
        return aq.station_snapshot(aq.latest_readings(candidates)).limit(0)
    # One row per station and pollutant: small next to the feed, so it is kept
    # for the write and the report instead of being ranked twice.
    latest = aq.latest_readings(candidates).persist()
    snapshot = aq.station_snapshot(latest)
    path = layer_path or storage.output_path(spark, "station_layer")
    written = storage.overwrite_table(snapshot, path)
    stats = latest.agg(
        F.count(F.lit(1)).alias("rows_fetched"), F.count_distinct("location").alias("stations")
    ).first()
    latest.unpersist()
    log.info(
        "air_quality_snapshot: %s latest rows fetched, %s distinct stations",
        stats["rows_fetched"], stats["stations"],
    )
    return written


def readings_ingest(
    spark: SparkSession, data_dir: str, clean_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Load raw readings with the declared schema, quarantine unusable rows
    with a reason, and write the distinct usable rows (replacing the table)."""
    # repeats meet in one task, so that no task holds more than its share of the rows
    raw = spread(air_readings(spark, data_dir), "location", "timestamp", "value", rows_a_task=READINGS_A_TASK)
    key_missing = F.col("location").isNull() | F.col("pollutant").isNull() | F.col("timestamp").isNull()
    value_missing = F.col("value").isNull() | F.isnan("value")
    reason = F.when(key_missing, F.lit("missing_key")).when(value_missing, F.lit("missing_value"))
    tagged = raw.withColumn("reason", reason)
    quarantine = tagged.where(F.col("reason").isNotNull())
    clean = tagged.where(F.col("reason").isNull()).drop("reason").distinct()
    storage.overwrite_table(quarantine, quarantine_path or storage.output_path(spark, "readings_quarantine"))
    return storage.overwrite_table(clean, clean_path or storage.output_path(spark, "readings_clean"), AIR_READINGS)



def station_band_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, station and calendar month: distinct PM2.5 readings in each
    band (rank 0 Unknown .. 6 Hazardous), for history and trend maps. Exact
    repeated rows count once."""
    rows = air_readings(spark, data_dir).where(F.col("pollutant") == F.lit(C.PM25)).distinct()
    band = pm25_band(F.col("value"))
    month = F.trunc(utc_wall_clock(F.col("timestamp")).cast("date"), "month")
    return rows.groupBy("country", "location", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        *[F.count_if(band["band_rank"] == F.lit(r)).alias(f"n_band_{r}") for r in range(len(C.PM25_BANDS) + 1)],
    )


def hourly_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean PM2.5 per country and station, exact repeats counted once."""
    value = F.col("value")
    rows = air_readings(spark, data_dir).where((F.col("pollutant") == F.lit(C.PM25)) & value.isNotNull() & ~F.isnan(value) & (value >= 0))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    return rows.distinct().groupBy("country", "location", hour.alias("hour")).agg(F.avg("value").alias("mean_pm25"))


def pm25_episodes(spark: SparkSession, data_dir: str, max_gap_hours: int = 24, above: float = C.PM25_BANDS[2][0]) -> DataFrame:
    """Spells of bad air per country and station: bad hours with no other measured
    hour between them and at most `max_gap_hours` from one to the next.

    A station has at most 8,784 hours a year however often it reports, so its
    hours are ordered in one task; means are computed before, from parts.
    """
    close = 1e-9  # means this near to a bound are equal to it
    station = Window.partitionBy("country", "location").orderBy("hour")
    bad = F.col("mean_pm25") > above + close
    hours = hourly_pm25(spark, data_dir).withColumn("bad", bad).withColumns({"before": F.lag("hour").over(station), "bad_before": F.lag("bad").over(station)})
    gap = F.unix_seconds("hour") - F.unix_seconds("before")
    begins = F.when(F.col("bad_before") & (gap <= max_gap_hours * 3600), 0).otherwise(1)
    spells = hours.where("bad").withColumn("spell", F.sum(begins).over(station))
    found = spells.groupBy("country", "location", "spell").agg(
        F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"), F.count(F.lit(1)).alias("n_hours"), F.max("mean_pm25").alias("peak_pm25")
    )
    label = pm25_band(F.col("peak_pm25") - close)["label"]
    return found.select("country", "location", "first_hour", "last_hour", "n_hours", "peak_pm25", label.alias("label"))


def station_register(spark: SparkSession, data_dir: str, km: float = 1.0) -> DataFrame:
    """Every physical station of all countries once, with its newest position, city
    and country. Positions of one name at most `km` apart, directly or through
    others, are one station; stations that only share a name are parted."""
    placed = air_readings(spark, data_dir).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ~F.isnan("latitude") & ~F.isnan("longitude")
    )
    newest = F.max(F.struct("timestamp", "latitude", "longitude", "city", "country")).alias("newest")
    positions = placed.distinct().groupBy(F.trim("location").alias("name"), "latitude", "longitude").agg(
        newest, F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
    return station_numbers(positions, km).groupBy("station").agg(
        F.first("name").alias("location"), F.max("newest").alias("newest"), F.count(F.lit(1)).alias("n_positions"),
        F.sum("n").alias("n_readings"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
    ).select("location", "newest.latitude", "newest.longitude", "newest.city", "newest.country", "n_positions", "n_readings", "first_seen", "last_seen")


# --- reference SQL (DuckDB dialect) over the input tables as views -------------

_LATEST_TH = """
latest AS (
  SELECT location, city, country, pollutant, value, unit, "timestamp", latitude, longitude,
         source_name, averaged_over_in_hours
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY location, pollutant
      ORDER BY "timestamp" DESC NULLS LAST, value DESC NULLS LAST, location, city NULLS LAST,
               country NULLS LAST, pollutant, unit NULLS LAST, latitude NULLS LAST,
               longitude NULLS LAST, source_name NULLS LAST, averaged_over_in_hours NULLS LAST) AS rn
    FROM air_readings
    WHERE country = 'TH' AND latitude IS NOT NULL AND longitude IS NOT NULL) ranked
  WHERE rn = 1)"""

# NaN is tested after a text round trip: DuckDB misreads some stored NaN bit
# patterns in Parquet as ordinary numbers.
_BAND_CASE = """CASE WHEN {v} IS NULL OR isnan({v}::VARCHAR::DOUBLE) THEN '{u}'
  WHEN {v} <= 12.0 THEN '{a}' WHEN {v} <= 35.4 THEN '{b}' WHEN {v} <= 55.4 THEN '{c}'
  WHEN {v} <= 150.4 THEN '{d}' WHEN {v} <= 250.4 THEN '{e}' WHEN {v} <= 'inf'::DOUBLE THEN '{f}'
  ELSE '{u}' END"""
_COLOR_CASE = _BAND_CASE.format(v="{v}", u="gray", a="green", b="yellow", c="orange", d="red", e="purple", f="darkred")
_LABEL_CASE = _BAND_CASE.format(
    v="{v}", u="Unknown", a="Good", b="Moderate", c="Unhealthy (sensitive groups)", d="Unhealthy",
    e="Very Unhealthy", f="Hazardous",
)

LATEST_READINGS_SQL = f"WITH {_LATEST_TH} SELECT * FROM latest"

STATION_STATUS_SQL = f"""WITH {_LATEST_TH},
groups AS (
  SELECT location, city, latitude, longitude,
         max(CASE WHEN pollutant = 'pm25' THEN value END) AS pm25,
         bool_or(pollutant = 'pm25') AS has_pm25
  FROM latest WHERE city IS NOT NULL GROUP BY location, city, latitude, longitude)
SELECT location, city, latitude, longitude, pm25, has_pm25,
  CASE WHEN has_pm25 THEN {_COLOR_CASE.format(v="pm25")} ELSE 'gray' END AS color,
  CASE WHEN has_pm25 THEN {_LABEL_CASE.format(v="pm25")} ELSE 'No PM2.5 data' END AS label
FROM groups"""

DISTINCT_STATIONS_SQL = f"""WITH {_LATEST_TH}
SELECT count(DISTINCT location)::BIGINT AS n_stations, count(*)::BIGINT AS n_latest FROM latest"""

PM25_READING_BANDS_SQL = f"""SELECT location, country, "timestamp", value,
  {_COLOR_CASE.format(v="value")} AS color, {_LABEL_CASE.format(v="value")} AS label,
  CASE WHEN value IS NULL OR isnan(value::VARCHAR::DOUBLE) THEN 0 WHEN value <= 12.0 THEN 1 WHEN value <= 35.4 THEN 2
       WHEN value <= 55.4 THEN 3 WHEN value <= 150.4 THEN 4 WHEN value <= 250.4 THEN 5
       WHEN value <= 'inf'::DOUBLE THEN 6 ELSE 0 END AS band_rank
FROM air_readings WHERE pollutant = 'pm25'"""

LATEST_POLLUTANTS_WIDE_SQL = f"""WITH {_LATEST_TH}
SELECT location, city, latitude, longitude,
  max(CASE WHEN pollutant = 'pm25' THEN value END) AS pm25, max(CASE WHEN pollutant = 'pm10' THEN value END) AS pm10,
  max(CASE WHEN pollutant = 'o3' THEN value END) AS o3, max(CASE WHEN pollutant = 'no2' THEN value END) AS no2,
  max(CASE WHEN pollutant = 'so2' THEN value END) AS so2, max(CASE WHEN pollutant = 'co' THEN value END) AS co,
  max(CASE WHEN pollutant = 'bc' THEN value END) AS bc, count(*)::BIGINT AS n_pollutants
FROM latest WHERE city IS NOT NULL GROUP BY location, city, latitude, longitude"""

STATIONS_PER_BAND_SQL = f"""WITH status AS ({STATION_STATUS_SQL}),
bands(rank, label, color) AS (VALUES (1, 'Good', 'green'), (2, 'Moderate', 'yellow'),
  (3, 'Unhealthy (sensitive groups)', 'orange'), (4, 'Unhealthy', 'red'), (5, 'Very Unhealthy', 'purple'),
  (6, 'Hazardous', 'darkred'), (7, 'Unknown', 'gray'), (8, 'No PM2.5 data', 'gray'))
SELECT b.rank, b.label, b.color, count(s.label)::BIGINT AS n_stations
FROM bands b LEFT JOIN status s ON s.label = b.label GROUP BY b.rank, b.label, b.color"""

READINGS_INGEST_SQL = """SELECT DISTINCT * FROM air_readings
WHERE location IS NOT NULL AND pollutant IS NOT NULL AND "timestamp" IS NOT NULL
  AND value IS NOT NULL AND NOT isnan(value::VARCHAR::DOUBLE)"""

STATION_BAND_HISTORY_SQL = f"""WITH r AS (SELECT DISTINCT * FROM air_readings WHERE pollutant = 'pm25'),
b AS (SELECT country, location, date_trunc('month', "timestamp" AT TIME ZONE 'UTC')::DATE AS month,
  CASE WHEN value IS NULL OR isnan(value::VARCHAR::DOUBLE) THEN 0 WHEN value <= 12.0 THEN 1 WHEN value <= 35.4 THEN 2
       WHEN value <= 55.4 THEN 3 WHEN value <= 150.4 THEN 4 WHEN value <= 250.4 THEN 5
       WHEN value <= 'inf'::DOUBLE THEN 6 ELSE 0 END AS k FROM r)
SELECT country, location, month, count(*)::BIGINT AS n_readings,
  {", ".join(f"count(*) FILTER (WHERE k = {i})::BIGINT AS n_band_{i}" for i in range(7))}
FROM b GROUP BY country, location, month"""

ALL_COUNTRY_SNAPSHOT_SQL = f"""WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY country, location, pollutant
      ORDER BY "timestamp" DESC NULLS LAST, value DESC NULLS LAST, location, city NULLS LAST,
               country NULLS LAST, pollutant, unit NULLS LAST, latitude NULLS LAST,
               longitude NULLS LAST, source_name NULLS LAST, averaged_over_in_hours NULLS LAST) AS rn
    FROM air_readings WHERE latitude IS NOT NULL AND longitude IS NOT NULL) ranked
  WHERE rn = 1),
groups AS (
  SELECT country, location, city, latitude, longitude,
         max(CASE WHEN pollutant = 'pm25' THEN value END) AS pm25,
         bool_or(pollutant = 'pm25') AS has_pm25, count(*)::BIGINT AS n_readings
  FROM latest WHERE city IS NOT NULL GROUP BY country, location, city, latitude, longitude)
SELECT country, location, city, latitude, longitude, pm25, has_pm25,
  CASE WHEN has_pm25 THEN {_COLOR_CASE.format(v="pm25")} ELSE 'gray' END AS color,
  CASE WHEN has_pm25 THEN {_LABEL_CASE.format(v="pm25")} ELSE 'No PM2.5 data' END AS label,
  n_readings
FROM groups"""

_POPUP_ROW = """'<tr><td>' || pollutant || '</td><td>'
  || CASE WHEN value IS NULL OR isnan(value::VARCHAR::DOUBLE) THEN 'nan' ELSE printf('%.2f', value) END
  || ' ' || coalesce(unit, 'None') || '</td><td>'
  || strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
  || CASE WHEN epoch_us("timestamp") % 1000000 <> 0
          THEN '.' || lpad(CAST(epoch_us("timestamp") % 1000000 AS VARCHAR), 6, '0') ELSE '' END
  || '+00:00</td></tr>'"""

STATION_POPUPS_SQL = f"""WITH {_LATEST_TH}
SELECT location, city, latitude, longitude, count(*)::BIGINT AS n_readings,
  '<b>' || location || '</b><br>' || city || '<br><table border="1" cellspacing="0" cellpadding="3" style="margin-top:4px">'
  || '<tr><th>Pollutant</th><th>Value</th><th>Timestamp (UTC)</th></tr>'
  || string_agg({_POPUP_ROW}, '' ORDER BY pollutant) || '</table>' AS popup
FROM latest WHERE city IS NOT NULL GROUP BY location, city, latitude, longitude"""

STATION_MARKERS_SQL = f"""WITH status AS ({STATION_STATUS_SQL}), popups AS ({STATION_POPUPS_SQL})
SELECT 'Stations' AS layer, s.location, s.city, s.longitude AS lon, s.latitude AS lat, s.color, 7 AS radius,
  0.85 AS fill_opacity, s.location || ' (' || s.label || ')' AS tooltip, p.popup
FROM status s JOIN popups p USING (location, city, latitude, longitude)"""

AIR_QUALITY_SNAPSHOT_SQL = f"""WITH {_LATEST_TH}, status AS ({STATION_STATUS_SQL}), popups AS ({STATION_POPUPS_SQL})
SELECT s.location, s.city, s.latitude, s.longitude, s.pm25, s.has_pm25, s.color, s.label,
  s.location || ' (' || s.label || ')' AS tooltip, p.popup, p.n_readings
FROM status s JOIN popups p USING (location, city, latitude, longitude)"""

PM25_EPISODES_SQL = """WITH hourly AS (
  SELECT country, location, to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS hour, avg(value) AS mean_pm25
  FROM (SELECT DISTINCT * FROM air_readings
        WHERE pollutant = 'pm25' AND value IS NOT NULL AND NOT isnan(value::VARCHAR::DOUBLE) AND value >= 0)
  GROUP BY ALL),
marked AS (
  SELECT *, mean_pm25 > 55.4 + 1e-9 AS bad, lag(hour) OVER w AS before, lag(mean_pm25) OVER w > 55.4 + 1e-9 AS bad_before
  FROM hourly WINDOW w AS (PARTITION BY country, location ORDER BY hour)),
spells AS (
  SELECT *, sum(CASE WHEN bad_before AND hour - before <= INTERVAL 24 HOUR THEN 0 ELSE 1 END)
    OVER (PARTITION BY country, location ORDER BY hour) AS spell FROM marked WHERE bad)
SELECT country, location, min(hour) AS first_hour, max(hour) AS last_hour, count(*)::BIGINT AS n_hours,
  max(mean_pm25) AS peak_pm25,
  CASE WHEN max(mean_pm25) <= 150.4 + 1e-9 THEN 'Unhealthy' WHEN max(mean_pm25) <= 250.4 + 1e-9 THEN 'Very Unhealthy'
       ELSE 'Hazardous' END AS label
FROM spells GROUP BY country, location, spell"""
